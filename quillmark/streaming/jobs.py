"""Streaming jobs: essay and label upserts, and scoring test essays as their vectors arrive.

Each job reads its table as a stream, handles every micro-batch with
``foreachBatch`` (keyed, idempotent upserts into bucketed tables, see
``streaming.upsert``) and keeps its progress in a checkpoint folder, so a
restarted job resumes where it stopped. The functions run the stream over
everything available, stop, and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import valid_vector, vector_problem
from ..operators import bayes as NB
from ..operators import design, prep
from ..sources import workspace
from ..sources.tables import Tables, read_table, table_path
from . import upsert as U

ESSAY_STATE = T.StructType([
    T.StructField("essay_id", T.StringType()), T.StructField("prompt_id", T.LongType()),
    T.StructField("batch", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("versions", T.IntegerType()),
    T.StructField("seen", T.ArrayType(T.TimestampType())),
])

LABEL_STATE = T.StructType([
    T.StructField("essay_id", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()), T.StructField("n_records", T.IntegerType()),
    T.StructField("seen", T.ArrayType(T.TimestampType())),
])


def _state_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else workspace.run_dir(spark, job)


def merge_essays(old: DataFrame, new: DataFrame) -> DataFrame:
    """Latest received_at wins; ``seen`` is the set of received_at values of the id."""
    fresh = new.select("essay_id", "prompt_id", "batch", F.coalesce("text", F.lit("")).alias("text"),
                       "written_at", "received_at", F.array("received_at").alias("seen"))
    rows = old.select("essay_id", "prompt_id", "batch", "text", "written_at", "received_at", "seen").unionByName(fresh)
    latest = rows.groupBy("essay_id").agg(
        F.max_by(F.struct("prompt_id", "batch", "text", "written_at", "received_at"), F.col("received_at")).alias("r"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))
    return latest.select("essay_id", "r.prompt_id", "r.batch", "r.text", "r.written_at", "r.received_at",
                         F.size("seen").cast("int").alias("versions"), "seen")


def stream_ingest_essays(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Upsert essay deliveries, read as a stream, into the current-essay table keyed by essay_id.

    Rows with a batch other than 'train' or 'test' go to the quarantine folder of
    their micro-batch. Returns the essay table after everything available.
    """
    base = _state_dir(spark, "stream_ingest_essays", state_dir)
    schema = read_table(spark, root, "essays").schema
    stream = U.read_table_stream(spark, table_path(root, "essays"), schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("batch").isin(*prep.BATCHES))
        bad = batch.filter(~F.coalesce(F.col("batch").isin(*prep.BATCHES), F.lit(False)))
        bad.withColumn("reason", F.lit("unknown_batch")).write.mode("overwrite").parquet(
            f"{base}/quarantine/batch_id={batch_id}")
        U.upsert_buckets(ok, f"{base}/essays", f"{base}/staging/essays/{batch_id}", "essay_id",
                         merge_essays, ESSAY_STATE)

    U.run_available(stream, handle, f"{base}/checkpoint")
    return U.stored(spark, f"{base}/essays", U.with_bucket(ESSAY_STATE)).select(
        "essay_id", "prompt_id", "batch", "text", "written_at", "received_at", "versions")


def merge_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Latest labeled_at wins, whatever its value; ``seen`` collects labeled_at values."""
    fresh = new.select("essay_id", F.col("label").cast("int").alias("label"), "labeled_at",
                       F.array("labeled_at").alias("seen"))
    rows = old.select("essay_id", "label", "labeled_at", "seen").unionByName(fresh)
    latest = rows.groupBy("essay_id").agg(
        F.max_by(F.struct("label", "labeled_at"), F.col("labeled_at")).alias("r"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))
    return latest.select("essay_id", "r.label", "r.labeled_at", F.size("seen").cast("int").alias("n_records"),
                         "seen")


def stream_label_upserts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge label records, read as a stream, into the label table keyed by essay_id.

    The stored record of an id is its latest one; the served table holds ids
    whose latest label is 0 or 1 and that have a training essay. Ids whose
    latest record is invalid or unmatched are listed in the quarantine view.
    """
    base = _state_dir(spark, "stream_label_upserts", state_dir)
    schema = read_table(spark, root, "essay_labels").schema
    stream = U.read_table_stream(spark, table_path(root, "essay_labels"), schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        U.upsert_buckets(batch, f"{base}/labels", f"{base}/staging/labels/{batch_id}", "essay_id",
                         merge_labels, LABEL_STATE)

    U.run_available(stream, handle, f"{base}/checkpoint")
    state = U.stored(spark, f"{base}/labels", U.with_bucket(LABEL_STATE))
    essays = Tables(spark, root).essays
    train_ids = essays.filter(F.col("batch") == "train").select("essay_id").distinct().withColumn("train", F.lit(True))
    tagged = state.join(train_ids, "essay_id", "left").withColumn(
        "reason", F.when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), F.lit("invalid"))
        .when(F.col("train").isNull(), F.lit("no_training_essay")))
    workspace.write_parquet(tagged.filter(F.col("reason").isNotNull())
                            .select("essay_id", "label", "labeled_at", "reason"), f"{base}/quarantine")
    return tagged.filter(F.col("reason").isNull()).select("essay_id", "label", "labeled_at", "n_records")


PREDICTIONS = T.StructType([
    T.StructField("essay_id", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])


def stream_score_essays(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Score test essays with complement naive Bayes (alpha 1, no normalisation) as their vectors stream in.

    The model is fitted once in batch on the labelled essays. Each micro-batch
    drops repeats, quarantines invalid vectors, keeps current test essays and
    appends scores for ids not yet in the prediction table (keyed by essay_id).
    """
    base = _state_dir(spark, "stream_score_essays", state_dir)
    t = Tables(spark, root)
    _, sums = NB.class_term_sums(design.training_rows(t))
    deltas = NB.delta_weights(sums[0], [(1.0, False)])
    # Looked up by every micro-batch, so resolved once.
    tests = workspace.materialize(spark, prep.test_essays(t.essays), workspace.run_dir(spark, "test_essays"))
    schema = t.essay_vectors.schema
    stream = U.read_table_stream(spark, table_path(root, "essay_vectors"), schema)

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new.join(old.select("essay_id"), "essay_id", "left_anti"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prep.distinct_vectors(batch)
        (rows.filter(~valid_vector()).withColumn("reason", vector_problem())
         .write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}"))
        good = rows.filter(valid_vector()).join(tests, "essay_id", "left_semi")
        scored = NB.score_deltas(good, deltas[None], ["essay_id"]).select(
            "essay_id", NB.confidence(F.col("delta")[0]).alias("score"),
            NB.prediction(F.col("delta")[0]).alias("label"))
        U.upsert_buckets(scored, f"{base}/predictions", f"{base}/staging/predictions/{batch_id}",
                         "essay_id", merge, PREDICTIONS)

    U.run_available(stream, handle, f"{base}/checkpoint")
    return U.stored(spark, f"{base}/predictions", U.with_bucket(PREDICTIONS)).select(
        "essay_id", "score", "label")
