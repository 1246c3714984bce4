"""Character n-gram submissions against an exact small solver, and the feature audit against NumPy."""

import duckdb
import numpy as np
import pytest
import xxhash
from quillmark.plans.text import feature_separation, text_feature_audit

CURRENT = """
SELECT essay_id, batch, coalesce(text, '') AS text, label FROM (
  SELECT * FROM '{0}/essays.parquet' QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1)
LEFT JOIN (SELECT essay_id, label FROM '{0}/essay_labels.parquet'
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1) USING (essay_id)"""


def hashed(text):
    row = np.zeros(32768)
    for n in (3, 4, 5):
        for i in range(len(text) - n + 1):
            row[xxhash.xxh64_intdigest(text[i:i + n].encode(), 42) % 32768] += 1
    return row / (np.linalg.norm(row) or 1)


def measures(value, batch, label):
    machine, human = value[label == 1], value[label == 0]
    pairs = np.sign(machine[:, None] - human[None]) / 2 + 0.5
    train, test = (np.sort(value[batch == b]) for b in ("train", "test"))
    upto = [np.searchsorted(s, value, "right") / len(s) if len(s) else np.nan for s in (train, test)]
    mean = lambda v, f: float(f(v)) if v.size else None
    gap = float(np.max(np.abs(upto[0] - upto[1])))
    return mean(pairs, np.mean), mean(human, np.median), mean(machine, np.median), None if np.isnan(gap) else gap


def test_audit_without_one_class_or_side(spark):
    rows = spark.createDataFrame([("train", 1, 2.0), ("train", 1, 4.0), ("train", None, 9.0)], "batch string, label int, f double")
    assert [tuple(r) for r in feature_separation(rows, ["f"]).collect()] == [("f", None, None, 3.0, None)]
