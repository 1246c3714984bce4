"""A local SparkSession for trying the jobs on one machine.

On a cluster, use the session the platform provides and set
``spark.checkpoint.dir`` to shared storage; the jobs read every setting from
the session they are given.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "quillmark") -> SparkSession:
    """A local session with AQE on, the UI off and UTC timestamps.

    When ``spark.checkpoint.dir`` is unset, a fresh local folder is used, which is
    only suitable on a single machine.
    """
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.driver.memory", "8g")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` (set by the cluster) wins; otherwise the context's
    checkpoint folder; only when neither is set is a fresh local folder taken,
    which suits a single machine only.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    path = tempfile.mkdtemp(prefix="quillmark-")
    spark.sparkContext.setCheckpointDir(path)
    return path
