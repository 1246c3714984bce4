"""Column expressions shared by many operators.

All of them are built-in Spark SQL functions, so they run inside whole-stage
codegen with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOCAB_SIZE = 5000


def seeded_hash(purpose: str, seed: int | str, key: str | Column) -> Column:
    """First 13 hex digits of md5('<purpose>:<seed>:<key>') as a bigint.

    The purpose tag keeps splits, folds, bags and samples independent, and the value
    depends only on the key, so repartitioning or reordering never changes it.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """2TP / (2TP + FP + FN), 0 when the class is absent from labels and predictions."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def macro_f1_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Mean of the two per-class F1 scores (class 0 swaps the roles of TP and TN)."""
    return (f1_from_counts(tp, fp, fn) + f1_from_counts(tn, fn, fp)) / 2


def noise_verdict(ratio: Column) -> Column:
    """How a mean difference of ``ratio`` standard errors reads: 'real', 'suggestive' or 'noise'."""
    return F.when(F.abs(ratio) >= 2, "real").when(F.abs(ratio) >= 1, "suggestive").otherwise("noise")


def confusion_sums(label: str = "label", prediction: str = "prediction",
                   weight: str | None = None) -> list[Column]:
    """tp, fp, fn, tn aggregate columns, optionally weighted."""
    w = F.col(weight) if weight else F.lit(1)
    y, p = F.col(label), F.col(prediction)

    def cell(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).alias(name)

    return [
        cell((y == 1) & (p == 1), "tp"),
        cell((y == 0) & (p == 1), "fp"),
        cell((y == 1) & (p == 0), "fn"),
        cell((y == 0) & (p == 0), "tn"),
    ]


def default_prediction(kind: str = "kind", score: str = "score") -> Column:
    """Label 1 when a probability is >= 0.5 or a margin is >= 0; a score on the cut-off is positive."""
    cut = F.when(F.col(kind) == "margin", F.lit(0.0)).otherwise(F.lit(0.5))
    return F.when(F.col(score).isNull(), F.lit(None).cast("int")).otherwise(
        (F.col(score) >= cut).cast("int"))


def valid_vector(term_ids: str = "term_ids", weights: str = "weights",
                 width: int = VOCAB_SIZE) -> Column:
    """True for equal-length lists, strictly ascending ids in 1..width, finite non-negative weights."""
    t, w = F.col(term_ids), F.col(weights)
    ascending = F.when(F.size(t) < 2, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(1), F.size(t) - 1),
                 lambda i: F.get(t, i) > F.get(t, i - 1)))
    in_range = F.forall(t, lambda x: x.isNotNull() & (x >= 1) & (x <= width))
    finite = F.forall(w, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= 0)
                      & (x < F.lit(float("inf"))))
    return (t.isNotNull() & w.isNotNull() & (F.size(t) == F.size(w))
            & in_range & finite & ascending)


def vector_problem(term_ids: str = "term_ids", weights: str = "weights",
                   width: int = VOCAB_SIZE) -> Column:
    """The first reason a vector row is invalid, or NULL when it is valid."""
    t, w = F.col(term_ids), F.col(weights)
    ascending = F.when(F.size(t) < 2, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(1), F.size(t) - 1),
                 lambda i: F.get(t, i) > F.get(t, i - 1)))
    return (F.when(F.size(t) != F.size(w), F.lit("length_mismatch"))
            .when(~F.forall(t, lambda x: x.isNotNull() & (x >= 1) & (x <= width)),
                  F.lit("term_out_of_range"))
            .when(~ascending, F.lit("terms_not_ascending"))
            .when(~F.forall(w, lambda x: x.isNotNull() & ~F.isnan(x)
                            & (x < F.lit(float("inf"))) & (x > F.lit(float("-inf")))),
                  F.lit("weight_not_finite"))
            .when(~F.forall(w, lambda x: x >= 0), F.lit("weight_negative")))
