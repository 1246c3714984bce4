"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "quillmark" / "plans" / "sql"

TABLES = ("essays", "essay_labels", "essay_vectors", "model_scores", "tuning_trials",
          "frozen_splits", "submission_template", "prompts")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None
                          for v in rec))
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x is None:
        return (2, "")
    if isinstance(x, float):
        return (0, f"{x:+030.6f}")
    return (1, str(x))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= max(1e-6, rel * max(abs(a), abs(b)))
    return a == b


def compare(spark_df, sql: str, root: str, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the DuckDB result (empty when they agree)."""
    got = spark_df.toPandas()
    want = run_duckdb(sql, root)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} != {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
    else:
        common = list(want.columns)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} duckdb {len(want)}")
    g, w = normalise(got, common), normalise(want, common)
    bad = 0
    for a, b in zip(g, w):
        if not _close(a, b, rel):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
    if bad > 3:
        problems.append(f"... {bad} differing rows in all")
    return problems
