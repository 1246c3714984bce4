"""Ingest jobs: raw deliveries in, clean keyed tables and quarantines out.

Each job writes its tables into a fresh run folder under the shared workspace
(``spark.checkpoint.dir``, or an explicit ``out_dir``) and returns a scan of the
main table, so later actions read files instead of recomputing. Writes are whole
overwrites of new folders, so a stopped run leaves no partial table behind and a
rerun never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prep
from ..sources import workspace
from ..sources.tables import Tables


def upsert_essays(current: DataFrame | None, seen: DataFrame | None,
                  deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new deliveries into the current-essay table.

    ``seen`` holds the distinct (essay_id, received_at) keys already ingested, so
    ``versions`` stays exact when a delivery is repeated. Merging old output with
    new deliveries gives the same table as one run over the union of inputs.
    """
    fresh = deliveries.filter(F.col("batch").isin(*prep.BATCHES))
    keys = fresh.select("essay_id", "received_at")
    if seen is not None:
        keys = keys.unionByName(seen.select("essay_id", "received_at"))
    seen_out = keys.distinct()
    rows = fresh.select(*prep.ESSAY_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*prep.ESSAY_COLUMNS))
    latest = prep.current_essays(rows).drop("versions")
    versions = seen_out.groupBy("essay_id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    out = latest.join(versions, "essay_id").select(
        "essay_id", "prompt_id", "batch", "text", "written_at", "received_at", "usable", "versions")
    return out, seen_out


def ingest_essays(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current version of every essay; rows with an unknown batch go to quarantine.

    Writes ``essays`` (keyed by essay_id), ``seen`` (ingested delivery keys, for
    later incremental merges), ``quarantine`` and a one-row ``report`` with the
    counts of repeated deliveries and corrections.
    """
    raw = Tables(spark, root).essays
    run = workspace.run_dir(spark, "ingest_essays", out_dir)
    current, seen = upsert_essays(None, None, raw)
    current = workspace.materialize(spark, current, f"{run}/essays")
    workspace.write_parquet(seen, f"{run}/seen")
    quarantine = (raw.filter(~F.coalesce(F.col("batch").isin(*prep.BATCHES), F.lit(False)))
                  .withColumn("reason", F.lit("unknown_batch")))
    workspace.write_parquet(quarantine, f"{run}/quarantine")
    valid = raw.filter(F.col("batch").isin(*prep.BATCHES))
    report = valid.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("essay_id", "received_at").alias("n_deliveries"),
        F.count_distinct("essay_id").alias("n_essays"))
    report = report.select(
        "n_rows", "n_essays",
        (F.col("n_rows") - F.col("n_deliveries")).alias("n_repeats"),
        (F.col("n_deliveries") - F.col("n_essays")).alias("n_corrections"))
    workspace.write_parquet(report, f"{run}/report")
    return current


def resolve_labels(labels: DataFrame, essays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(label table, quarantine) from raw label records and raw essays."""
    cur = prep.current_labels(labels)
    train_ids = (essays.filter(F.col("batch") == "train").select("essay_id").distinct()
                 .withColumn("is_train", F.lit(True)))
    any_ids = essays.select("essay_id").distinct().withColumn("has_essay", F.lit(True))
    joined = cur.join(any_ids, "essay_id", "left").join(train_ids, "essay_id", "left")
    reason = (F.when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), F.lit("invalid"))
              .when(F.col("has_essay").isNull(), F.lit("no_essay"))
              .when(F.col("is_train").isNull(), F.lit("not_training")))
    tagged = joined.withColumn("reason", reason)
    table = tagged.filter(F.col("reason").isNull()).select(
        "essay_id", F.col("label").cast("int").alias("label"), "labeled_at",
        (F.col("n_records") > 1).alias("relabeled"))
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "essay_id", "label", "labeled_at", "reason")
    return table, quarantine


def ingest_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current 0/1 label of every training essay; left-out ids are quarantined with a reason."""
    t = Tables(spark, root)
    run = workspace.run_dir(spark, "ingest_labels", out_dir)
    table, quarantine = resolve_labels(t.essay_labels, t.essays)
    out = workspace.materialize(spark, table, f"{run}/labels")
    workspace.write_parquet(quarantine, f"{run}/quarantine")
    return out


def resolve_vectors(vectors: DataFrame, essays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(vector table, quarantine, essays without a vector)."""
    table = (prep.valid_vectors(vectors, essays)
             .select("essay_id", "term_ids", "weights",
                     F.size("term_ids").cast("int").alias("n_terms"),
                     (F.size("term_ids") == 0).alias("is_empty")))
    quarantine = prep.vector_quarantine(vectors, essays)
    lacking = (prep.current_columns(essays, "batch")
               .join(vectors.select("essay_id"), "essay_id", "left_anti"))
    return table, quarantine, lacking


def ingest_term_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validated supplied term vectors, one per essay, with invalid and orphan rows quarantined."""
    t = Tables(spark, root)
    run = workspace.run_dir(spark, "ingest_term_vectors", out_dir)
    table, quarantine, lacking = resolve_vectors(t.essay_vectors, t.essays)
    out = workspace.materialize(spark, table, f"{run}/vectors")
    workspace.write_parquet(quarantine, f"{run}/quarantine")
    workspace.write_parquet(lacking, f"{run}/essays_without_vector")
    return out
