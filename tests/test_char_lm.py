"""Character language-model odds against a brute-force Python count on the same essays and folds."""

import math

import duckdb
import pytest
from quillmark.operators import charlm
from quillmark.plans import text


def test_model_in_parts_and_counts_once_a_gram(spark, monkeypatch):
    rows = [(f"e{i}", ("abcab" if i % 2 else "cabbá𝒳ab") * 30, i % 2, i % 3) for i in range(12)] + [("new", "abcabd𝒳", None, None), ("short", "ab", None, None)]
    essays = spark.createDataFrame(rows, "essay_id string, text string, label int, fold int").coalesce(1)
    counts = charlm.gram_counts(essays, 3, 3)
    grams = {t[i:i + 3] for _, t, label, _ in rows if label is not None for i in range(len(t) - 2)}
    assert counts.filter("kind = 0").count() == len(grams)
    whole = {r["essay_id"]: r for r in charlm.log_odds(essays, 3, 3).collect()}
    monkeypatch.setattr(charlm, "MOST_KEYS", 5)
    parts = {r["essay_id"]: r for r in charlm.log_odds(essays, 3, 3).collect()}
    assert whole.keys() == parts.keys() == {r[0] for r in rows}
    for e, r in whole.items():
        assert parts[e]["total_log_odds"] == pytest.approx(r["total_log_odds"], abs=1e-9)
        assert parts[e]["n_grams"] == r["n_grams"]
    assert whole["short"]["n_grams"] == 0 and whole["new"]["total_log_odds"] != 0
