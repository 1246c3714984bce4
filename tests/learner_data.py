"""Learner inputs resolved independently with DuckDB and NumPy, for brute-force comparisons."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np

WIDTH = 5000

RESOLVE_SQL = """
CREATE VIEW cur AS
  SELECT essay_id, batch FROM essays WHERE batch IN ('train', 'test')
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1;
CREATE VIEW lab AS
  SELECT essay_id, label FROM essay_labels
  QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1;
CREATE VIEW labelled AS
  SELECT c.essay_id, l.label::INT AS label FROM cur c JOIN lab l USING (essay_id)
  WHERE c.batch = 'train' AND l.label IN (0, 1);
CREATE VIEW vv AS
  SELECT essay_id, any_value(term_ids) AS term_ids, any_value(weights) AS weights
  FROM essay_vectors GROUP BY essay_id;
CREATE VIEW valid AS
  SELECT * FROM vv
  WHERE len(term_ids) = len(weights)
    AND coalesce(list_bool_and(list_transform(term_ids, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 5000)), true)
    AND coalesce(list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND x >= 0)), true)
    AND (len(term_ids) < 2 OR list_bool_and(list_transform(range(2, len(term_ids) + 1), lambda i: term_ids[i] > term_ids[i - 1])))
    AND essay_id IN (SELECT essay_id FROM essays);
CREATE VIEW parts AS
  SELECT essay_id, any_value(split) AS split, min(fold) AS fold FROM frozen_splits
  GROUP BY essay_id HAVING count(DISTINCT split) = 1 AND count(DISTINCT fold) <= 1;
"""


class LearnerData:
    def __init__(self, root: str | Path):
        self.con = duckdb.connect()
        for t in ("essays", "essay_labels", "essay_vectors", "frozen_splits", "submission_template"):
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(root) / (t + '.parquet')}')")
        for stmt in RESOLVE_SQL.split(";"):
            if stmt.strip():
                self.con.execute(stmt)

    def rows(self, sql: str):
        """(ids, extra columns, dense X) for ``sql`` returning essay_id plus extra columns."""
        df = self.con.execute(
            f"SELECT q.*, v.term_ids, v.weights FROM ({sql}) q LEFT JOIN valid v USING (essay_id) ORDER BY essay_id").df()
        x = np.zeros((len(df), WIDTH))
        for i, (t, w) in enumerate(zip(df["term_ids"], df["weights"])):
            if isinstance(t, (list, np.ndarray)) and len(t):
                x[i, np.asarray(t, dtype=int) - 1] = np.asarray(w, dtype=float)
        return df.drop(columns=["term_ids", "weights"]), x

    def training(self):
        return self.rows("SELECT essay_id, label FROM labelled")

    def fit(self):
        return self.rows("SELECT l.essay_id, l.label, p.fold FROM labelled l JOIN parts p USING (essay_id) "
                         "WHERE p.split = 'fit' AND p.fold BETWEEN 0 AND 4")

    def holdout(self):
        return self.rows("SELECT l.essay_id, l.label FROM labelled l JOIN parts p USING (essay_id) "
                         "WHERE p.split = 'holdout'")

    def template(self):
        return self.rows("SELECT DISTINCT essay_id FROM submission_template")

    def test(self):
        return self.rows("SELECT essay_id FROM cur WHERE batch = 'test'")


def macro_f1(y, p) -> float:
    out = []
    for c in (0, 1):
        tp = np.sum((y == c) & (p == c))
        fp = np.sum((y != c) & (p == c))
        fn = np.sum((y == c) & (p != c))
        out.append(0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn))
    return float(np.mean(out))
