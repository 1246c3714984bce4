"""Running counts and exact quantiles within groups, however large a group is.

Equal values are counted together first. The distinct values are then written once,
dealt to ranges of about equal size by Spark's range partitioning, so a hot group is
spread over many ranges. Counts of earlier ranges come from a table with one row per
group and range, and only a single range is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources import workspace
from .prep import text_partitions


def running_counts(rows: DataFrame, by: Sequence[str], value: str, counts: Sequence[str]) -> DataFrame:
    """One row per group and distinct ``value``: each of ``counts`` summed, and as ``upto_<name>`` up to this value.

    ``part`` numbers the range that a row lies in. Group columns must not be null.
    """
    by, spark = list(by), rows.sparkSession
    per_value = rows.groupBy(*by, value).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    ranges = (per_value.repartitionByRange(text_partitions(rows), *by, value)
              .withColumn("part", F.spark_partition_id()))
    saved = workspace.materialize(spark, ranges, f"{workspace.run_dir(spark, 'running_counts')}/values")
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (saved.groupBy(*by, "part").agg(*[F.sum(c).alias(c) for c in counts])
              .select(*by, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts]))
    within = Window.partitionBy(*by, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return saved.join(before, [*by, "part"]).select(
        *by, "part", value, *counts, *[(F.col(f"before_{c}") + F.sum(c).over(within)).alias(f"upto_{c}") for c in counts])


def exact_quantiles(rows: DataFrame, by: Sequence[str], value: str, levels: Sequence[float]) -> DataFrame:
    """(group..., level, quantile): quantiles of the non-null values, interpolated linearly between neighbours.

    The two ranks that a level lies between are looked up in the range that holds them. Each
    range is walked once from its largest value down, which meets a rank right after the value that covers it.
    """
    by = list(by)
    running = running_counts(rows.filter(F.col(value).isNotNull()).select(*by, value, F.lit(1).alias("n")), by, value, ["n"])
    ends = running.groupBy(*by, "part").agg(F.max("upto_n").alias("end"))
    position = F.col("level") * (F.col("total") - 1)
    ranks = (ends.groupBy(*by).agg(F.max("end").alias("total"))
             .select(*by, "total", F.explode(F.array(*[F.lit(float(x)) for x in levels])).alias("level"))
             .select(*by, "level", position.alias("position"))
             .select("*", F.explode(F.array(F.floor("position"), F.ceil("position"))).alias("rank")).distinct())
    placed = (ranks.join(ends, by).filter(F.col("end") > F.col("rank"))
              .groupBy(*by, "level", "position", "rank").agg(F.min("part").alias("part")))
    walk = (Window.partitionBy(*by, "part").orderBy(F.desc("rank"), F.col("level").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    covered = running.select(*by, "part", (F.col("upto_n") - 1).alias("rank"), F.col(value).cast("double").alias("found"))
    found = (covered.unionByName(placed, allowMissingColumns=True)
             .withColumn("found", F.last("found", ignorenulls=True).over(walk)).filter(F.col("level").isNotNull()))
    low, high = F.min_by("found", "rank"), F.max_by("found", "rank")
    share = F.first("position") - F.min("rank")
    return found.groupBy(*by, "level").agg(
        F.when(low == high, low).otherwise((1 - share) * low + share * high).alias("quantile"))
