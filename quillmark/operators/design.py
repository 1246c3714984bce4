"""Learner inputs: labelled rows, template rows and stored splits with their sparse vectors.

Every learner reads rows of (essay_id, [label], term_ids, weights). A row without
a valid supplied vector gets empty lists, which reads as the all-zero feature row,
so no essay is dropped for lacking a vector. Joins are keyed by essay_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from . import prep


def _empty(kind: str) -> Column:
    return F.array().cast(f"array<{kind}>")


def with_vectors(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """``rows`` plus term_ids and weights from ``vectors`` (empty lists when absent)."""
    return (rows.join(vectors.select("essay_id", "term_ids", "weights"), "essay_id", "left")
            .withColumn("term_ids", F.coalesce("term_ids", _empty("int")))
            .withColumn("weights", F.coalesce("weights", _empty("float"))))


def supplied_vectors(t: Tables) -> DataFrame:
    """Valid supplied vectors of ids that have an essay, one per essay_id."""
    return prep.valid_vectors(t.essay_vectors, t.essays)


def training_rows(t: Tables) -> DataFrame:
    """(essay_id, label, term_ids, weights) of every labelled training essay."""
    return with_vectors(prep.labelled_essays(t.essays, t.essay_labels), supplied_vectors(t))


def template_rows(t: Tables) -> DataFrame:
    """(essay_id, term_ids, weights) of every submission template id."""
    ids = t.submission_template.select("essay_id").distinct()
    return with_vectors(ids, supplied_vectors(t))


def test_rows(t: Tables) -> DataFrame:
    """(essay_id, term_ids, weights) of every current test essay."""
    return with_vectors(prep.test_essays(t.essays), supplied_vectors(t))


def stored_parts(splits: DataFrame) -> DataFrame:
    """(essay_id, split, fold) of ids listed in exactly one split; conflicting ids are left out."""
    per_id = splits.groupBy("essay_id").agg(
        F.count_distinct("split").alias("n_split"),
        F.first("split").alias("split"),
        F.min("fold").alias("fold"),
        F.count_distinct("fold").alias("n_fold"))
    return (per_id.filter((F.col("n_split") == 1) & (F.col("n_fold") <= 1))
            .select("essay_id", "split", F.col("fold").cast("int").alias("fold")))


def fit_rows(t: Tables, k: int = 5) -> DataFrame:
    """Labelled rows stored only in split 'fit', with their fold 0..k-1."""
    parts = stored_parts(t.frozen_splits).filter(
        (F.col("split") == "fit") & F.col("fold").between(0, k - 1))
    return training_rows(t).join(parts.select("essay_id", "fold"), "essay_id")


def holdout_rows(t: Tables) -> DataFrame:
    """Labelled rows stored only in split 'holdout'."""
    parts = stored_parts(t.frozen_splits).filter(F.col("split") == "holdout")
    return training_rows(t).join(parts.select("essay_id"), "essay_id", "left_semi")
