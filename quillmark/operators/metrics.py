"""Classification metrics as grouped aggregations.

Every metric takes the grouping columns (run, member, fold, slice, bootstrap
replicate, ...) as an argument, so one code path serves all of them. Each metric is
a single ``groupBy`` with map-side partial aggregation: only one small row per group
and task is shuffled, whatever the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.expressions import (
    confusion_sums,
    f1_from_counts,
    macro_f1_from_counts,
    ratio_or_zero,
    safe_ratio,
)


def confusion_counts(rows: DataFrame, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """tp, fp, fn, tn and n_rows per group."""
    return rows.groupBy(*by).agg(*confusion_sums(weight=weight), F.count(F.lit(1)).alias("n_rows"))


def confusion_matrix(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group and (label, prediction) cell, empty cells 0."""
    counts = confusion_counts(rows, by)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return (counts.select(*by, F.inline(cells))
            .select(*by, "label", "prediction", F.col("n").cast("bigint").alias("n")))


def binary_metrics(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall and false-positive rate; NULL on a zero denominator."""
    c = confusion_counts(rows, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        *by,
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(fp, fp + tn).alias("fpr"),
    )


def macro_f1(rows: DataFrame, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """n_rows, f1_0, f1_1 and macro_f1 per group (an absent class scores 0)."""
    c = confusion_counts(rows, by, weight)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        *by,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        f1_from_counts(tn, fn, fp).alias("f1_0"),
        f1_from_counts(tp, fp, fn).alias("f1_1"),
        macro_f1_from_counts(tp, fp, fn, tn).alias("macro_f1"),
    )


def classification_report(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted means."""
    c = confusion_counts(rows, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n_rows"))
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), f1_from_counts(tp, fp, fn)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), f1_from_counts(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    entries = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", F.lit(None), F.lit(None), ratio_or_zero(tp + tn, n), n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        entry("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(*by, F.inline(entries))


def log_loss(rows: DataFrame, by: Sequence[str], eps: float = 1e-15) -> DataFrame:
    """Mean cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    loss = -(y * F.ln(p) + (1 - y) * F.ln(1 - p))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"))


def roc_auc(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ordered correctly, ties half.

    Rows are first collapsed to class counts per distinct score (partial
    aggregation), then a running count of negatives below each score gives the
    pair count without forming pairs. Scores are counted within narrow buckets
    first and the few buckets of a group afterwards, so no task holds a whole group.
    """
    per_score = rows.groupBy(*by, "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"))
    # atan keeps the order of scores and bounds them, so there are at most about 3,000 buckets
    per_score = per_score.withColumn("bucket", F.floor(F.atan("score") * 1000))

    def neg_below(order: str, *group: str):
        w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(w), F.lit(0))

    per_bucket = (per_score.withColumn("below", neg_below("score", *by, "bucket")).groupBy(*by, "bucket")
                  .agg(F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("good"),
                       F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    out = per_bucket.withColumn("below", neg_below("bucket", *by)).groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("good") + F.col("pos") * F.col("below")).alias("good"))
    return out.select(
        *by, F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("good") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def label_distribution(rows: DataFrame, by: Sequence[str], label: str = "label") -> DataFrame:
    """Count and share of labels 0 and 1 per group (0 when a label is absent)."""
    c = rows.groupBy(*by).agg(
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("n1"),
        F.count(F.lit(1)).alias("total"))
    cells = F.array(F.struct(F.lit(0).alias("label"), F.col("n0").alias("n")),
                    F.struct(F.lit(1).alias("label"), F.col("n1").alias("n")))
    return (c.select(*by, "total", F.inline(cells))
            .select(*by, "label", F.col("n").cast("bigint").alias("n"),
                    safe_ratio(F.col("n"), F.col("total")).alias("share")))
