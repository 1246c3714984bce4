"""Resolve the raw deliveries into current, valid rows.

Every downstream job starts here: the current version of each essay, the current
label of each essay, the valid term vectors, and deduplicated model scores joined
to labels. Each resolution is one aggregation keyed by the entity id, so it costs a
single shuffle with map-side partial aggregation, however many copies a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import default_prediction, valid_vector, vector_problem

ESSAY_COLUMNS = ["essay_id", "prompt_id", "batch", "text", "written_at", "received_at"]
BATCHES = ("train", "test")


def text_partitions(df: DataFrame) -> int:
    """Partition count for text-heavy work: the session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def current_essays(essays: DataFrame, keep_unknown_batch: bool = False) -> DataFrame:
    """One row per essay_id: the delivery with the latest received_at.

    Adds ``versions`` (distinct received_at values of the id) and ``usable`` (the
    text holds a character that is not Unicode whitespace). Null text becomes ''.
    Rows whose batch is not 'train' or 'test' are dropped unless asked to keep them.

    The deliveries are hash-partitioned on essay_id into a fixed number of
    partitions before the aggregation, which reuses that partitioning. Text is
    small on disk but costly to analyse, so adaptive execution would otherwise
    merge the whole table into a task or two; a fixed count keeps the feature
    work spread over the cluster at the price of no extra exchange.
    """
    src = essays if keep_unknown_batch else essays.filter(F.col("batch").isin(*BATCHES))
    src = src.repartition(text_partitions(src), "essay_id")
    latest = (src.groupBy("essay_id")
              .agg(F.max_by(F.struct(*[c for c in ESSAY_COLUMNS if c != "essay_id"]),
                            F.col("received_at")).alias("r"),
                   F.size(F.collect_set("received_at")).alias("versions")))
    text = F.coalesce(F.col("r.text"), F.lit(""))
    return latest.select(
        "essay_id",
        F.col("r.prompt_id").alias("prompt_id"),
        F.col("r.batch").alias("batch"),
        text.alias("text"),
        F.col("r.written_at").alias("written_at"),
        F.col("r.received_at").alias("received_at"),
        text.rlike(r"(?U)[^\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]").alias("usable"),
        F.col("versions").cast("int").alias("versions"),
    )


def current_columns(essays: DataFrame, *columns: str) -> DataFrame:
    """essay_id and the named short columns of each essay's latest delivery.

    For jobs that don't need the text: only these columns are read and shuffled, with
    map-side combining.
    """
    return (essays.filter(F.col("batch").isin(*BATCHES)).groupBy("essay_id")
            .agg(F.max_by(F.struct(*columns), F.col("received_at")).alias("r"))
            .select("essay_id", "r.*"))


def current_labels(labels: DataFrame) -> DataFrame:
    """One row per essay_id: the label row with the latest labeled_at.

    ``label`` is returned as recorded (it may be NULL or outside {0, 1});
    ``n_records`` counts the distinct labeled_at values of the id.
    """
    return (labels.groupBy("essay_id")
            .agg(F.max_by(F.struct("label", "labeled_at"), F.col("labeled_at")).alias("r"),
                 F.size(F.collect_set("labeled_at")).alias("n_records"))
            .select("essay_id", F.col("r.label").alias("label"),
                    F.col("r.labeled_at").alias("labeled_at"),
                    F.col("n_records").cast("int").alias("n_records")))


def valid_labels(labels: DataFrame) -> DataFrame:
    """essay_id, label for ids whose current label is 0 or 1 (no essay check)."""
    return (current_labels(labels).filter(F.col("label").isin(0, 1))
            .select("essay_id", F.col("label").cast("int").alias("label")))


def labelled_essays(essays: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: current essays with batch 'train' and a current label of 0 or 1."""
    train = current_columns(essays, "batch").filter(F.col("batch") == "train").select("essay_id")
    return train.join(valid_labels(labels), "essay_id")


def test_essays(essays: DataFrame) -> DataFrame:
    """essay_id of current essays with batch 'test'."""
    return current_columns(essays, "batch").filter(F.col("batch") == "test").select("essay_id")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One vector row per essay_id (rows equal in essay_id are copies)."""
    return (vectors.groupBy("essay_id")
            .agg(F.first("term_ids").alias("term_ids"), F.first("weights").alias("weights")))


def valid_vectors(vectors: DataFrame, essays: DataFrame | None = None) -> DataFrame:
    """Valid vectors, repeats once, optionally only ids that have an essays row.

    The result is read as a 5000-wide feature row with absent terms 0.
    """
    out = distinct_vectors(vectors).filter(valid_vector())
    if essays is not None:
        out = out.join(essays.select("essay_id").distinct(), "essay_id", "left_semi")
    return out


def vector_quarantine(vectors: DataFrame, essays: DataFrame) -> DataFrame:
    """Vector rows that are invalid, or whose id has no essay, with the reason."""
    ids = essays.select("essay_id").distinct().withColumn("has_essay", F.lit(True))
    return (distinct_vectors(vectors)
            .join(ids, "essay_id", "left")
            .withColumn("reason", F.coalesce(
                vector_problem(), F.when(F.col("has_essay").isNull(), F.lit("no_essay"))))
            .filter(F.col("reason").isNotNull())
            .select("essay_id", "term_ids", "weights", "reason"))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """model_scores with exact repeats once (rows equal in run_id, member, essay_id).

    Filter first: repeats are equal in every column, and filters then reach the scan.
    """
    return scores.dropDuplicates(["run_id", "member", "essay_id"])


def oof_scores(scores: DataFrame, labels: DataFrame, kind: str | None = None) -> DataFrame:
    """Out-of-fold scored rows joined to the current 0/1 label, with the default prediction.

    Columns: run_id, model, kind, member, fold, essay_id, score, label, prediction.
    """
    rows = scores.filter(F.col("fold").isNotNull() & F.col("score").isNotNull())
    if kind:
        rows = rows.filter(F.col("kind") == kind)
    return (distinct_scores(rows).join(valid_labels(labels), "essay_id")
            .withColumn("prediction", default_prediction())
            .select("run_id", "model", "kind", "member", "fold", "essay_id", "score",
                    "label", "prediction"))


def test_scores(scores: DataFrame, kind: str | None = None) -> DataFrame:
    """Test-essay scores (fold NULL), repeats once, null scores dropped, with the default prediction."""
    rows = scores.filter(F.col("fold").isNull() & F.col("score").isNotNull())
    if kind:
        rows = rows.filter(F.col("kind") == kind)
    return (distinct_scores(rows).withColumn("prediction", default_prediction())
            .select("run_id", "model", "kind", "member", "essay_id", "score", "prediction"))
