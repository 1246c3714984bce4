"""Keyed upserts from Structured Streaming micro-batches into bucketed Parquet tables.

A keyed table is stored partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
Each micro-batch merges its rows with the stored rows of the buckets it touches
only, stages the merged buckets under a folder named for the batch, and then
replaces exactly those buckets (dynamic partition overwrite). Every merge used
here is idempotent (latest-wins by timestamp, set unions of seen keys), so a
micro-batch replayed after a restart rewrites the same rows: the stream's
checkpoint keeps the source offsets, and replays neither lose nor repeat rows.

Keys are spread over all buckets, so a micro-batch rewrites about the whole table. A
micro-batch therefore takes a set share of what the source holds, not a set number of
files: the number of rewrites stays the same however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import path_exists

BUCKETS = 64
#: A micro-batch takes at least this many bytes, and at least this share of the source.
BATCH_BYTES, BATCH_SHARE = 1 << 30, 0.5


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def with_bucket(schema: T.StructType) -> T.StructType:
    """``schema`` plus the integer ``bucket`` column (a new object; the argument is unchanged)."""
    fields = [f for f in schema.fields if f.name != "bucket"]
    return T.StructType(fields + [T.StructField("bucket", T.IntegerType())])


def stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty one of ``schema`` before the first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert_buckets(batch: DataFrame, path: str, staging: str, key: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame], schema,
                   buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the bucketed table at ``path``.

    ``merge(stored_rows, new_rows)`` returns the merged rows of the touched
    buckets, with ``schema``'s columns (``bucket`` excluded). ``staging`` must be
    unique to the micro-batch. If it is complete, the batch was stopped while its buckets
    were being replaced: the table may lack some then, so they are taken from there as they
    are and not merged again. The first batch replaces nothing, so it is written directly.
    """
    spark = batch.sparkSession
    if not path_exists(spark, path):
        first = merge(spark.createDataFrame([], with_bucket(schema)).drop("bucket"), batch)
        write_buckets(first.withColumn("bucket", bucket_of(key, buckets)), path)
        return
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        if not stage_buckets(batch, path, staging, key, merge, schema, buckets):
            return
    write_buckets(spark.read.schema(with_bucket(schema)).parquet(staging), path)


def write_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` has."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def stage_buckets(batch: DataFrame, path: str, staging: str, key: str,
                  merge: Callable[[DataFrame, DataFrame], DataFrame], schema, buckets: int) -> bool:
    """Write the merged rows of the buckets that ``batch`` touches to ``staging``; false if it touches none."""
    spark = batch.sparkSession
    new = batch.withColumn("bucket", bucket_of(key, buckets))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return False
    old = stored(spark, path, with_bucket(schema))
    old = old.filter(F.col("bucket").isin(touched))
    merged = merge(old.drop("bucket"), new.drop("bucket")).withColumn("bucket", bucket_of(key, buckets))
    merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    return True


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches and stop; resumes from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_table_stream(spark: SparkSession, path: str, schema, batch_bytes: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of files, or a single file (its folder, glob-filtered).

    A micro-batch takes files of about ``batch_bytes``, by default as BATCH_BYTES and BATCH_SHARE say.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = batch_bytes or max(BATCH_BYTES, int(fs.getContentSummary(jvm_path).getLength() * BATCH_SHARE) + 1)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", size)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
