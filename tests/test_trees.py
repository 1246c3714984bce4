"""Tree jobs: out-of-bag bookkeeping recomputed in Python, and coverage and ranges of the outputs."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quillmark.operators import trees as vectors


def poisson_draw(seed, bag, essay_id, cap=12):
    h = int(hashlib.md5(f"bag:{seed}:{bag}:{essay_id}".encode()).hexdigest()[:13], 16)
    u = (h + 0.5) / 16 ** 13
    cdf = 0.0
    for k in range(cap):
        cdf += math.exp(-1.0) / math.factorial(k)
        if u < cdf:
            return k
    return cap


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


def test_small_files_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_TASK", 15)
    rows = spark.range(100).select(F.col("id").cast("string").alias("essay_id"), F.array(F.lit(1)).alias("term_ids"),
                                   F.array(F.lit(1.0)).alias("weights"))
    # Reads many small files in one task, as a cluster does with more files than cores.
    monkeypatch.setattr(vectors, "text_partitions", lambda _: 32)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert vectors.vector_rows(rows, ["essay_id"]).rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
