"""Readers for the essay tables.

Every job reads a folder that holds one Parquet dataset per table, named
``<table>.parquet``. Reads are lazy, so later projections and filters reach the
Parquet scan (column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ESSAY_TABLES = (
    "essays",
    "essay_labels",
    "essay_vectors",
    "model_scores",
    "tuning_trials",
    "frozen_splits",
    "submission_template",
    "prompts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handles on the tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in ESSAY_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
