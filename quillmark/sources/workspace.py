"""Where jobs write their tables.

Jobs write results (submissions, quarantines, reusable feature tables) under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared storage
that every executor can reach. A job may instead be given an explicit ``out_dir``.
Each run writes into its own fresh sub-folder, so a DataFrame returned by an
earlier run keeps reading consistent files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder, or pass out_dir to the job"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``."""
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/quillmark"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of what was written.

    This cuts the lineage: later actions read the files instead of recomputing
    (and, after an executor loss, recover from the shared files).
    """
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def write_submission(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a headed ``id,label`` CSV: one file, or one in the folder of each partition value."""
    by = partition_by or []
    rows = df.select(*by, F.col("essay_id").alias("id"), "label")
    # Two short columns, and whoever takes a submission expects a single file.
    writer = ((rows.repartition(*by) if by else rows.coalesce(1)).write.mode("overwrite")
              .option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
