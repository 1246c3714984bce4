"""Importing wide feature files: one sparse feature table for both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import workspace
from ..sources.csv import read_aligned


def import_wide_features(spark: SparkSession, train_path: str, test_path: str, terms: dict[str, int] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """One sparse row for each essay of a wide training file and a wide test file.

    Columns are matched by name, whatever their order, and only those of both files are
    kept, so that a learner never sees a feature that one side lacks; the label is never
    one. Writes ``features`` and ``unmatched``, the columns that only one file has.
    """
    run = workspace.run_dir(spark, "wide_features", out_dir)
    rows, unmatched = read_aligned(spark, train_path, test_path, terms=terms)
    workspace.write_parquet(unmatched, f"{run}/unmatched")
    return workspace.materialize(spark, rows, f"{run}/features")
