"""The feature check report against counts computed with DuckDB on the same tables."""

import duckdb
import pytest

from conftest import data_dir
from learner_data import RESOLVE_SQL
from quillmark.plans import vectors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_checks_count_rows_and_vectors(spark, folder):
    root = data_dir() / folder
    con = duckdb.connect()
    for t in ("essays", "essay_labels", "essay_vectors", "frozen_splits", "submission_template"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    for stmt in RESOLVE_SQL.split(";"):
        if stmt.strip():
            con.execute(stmt)
    want = dict(con.execute("""
        SELECT c.batch, count(*) FROM cur c GROUP BY c.batch""").fetchall())
    no_vec = dict(con.execute("""
        SELECT c.batch, count(*) FILTER (WHERE v.essay_id IS NULL) FROM cur c
        LEFT JOIN (SELECT DISTINCT essay_id FROM essay_vectors) v USING (essay_id) GROUP BY c.batch""").fetchall())
    labels = dict(con.execute("SELECT label, count(*) FROM labelled GROUP BY label").fetchall())
    got = {r["side"]: r for r in vectors.feature_checks(spark, str(root)).collect()}
    for side, n in want.items():
        assert got[side]["n_rows"] == n
        assert got[side]["n_without_vector"] == no_vec[side]
    assert got["train"]["n_label_0"] == labels.get(0, 0)
    assert got["train"]["n_label_1"] == labels.get(1, 0)
    assert got["train"]["both_labels_present"] == (labels.get(0, 0) > 0 and labels.get(1, 0) > 0)
    for r in got.values():
        invalid = sum(r[c] for c in r.asDict() if c.startswith("n_") and c not in (
            "n_rows", "n_without_vector", "n_label_0", "n_label_1"))
        assert r["ok"] == (r["both_labels_present"] or r["side"] != "train") * (invalid == 0)
