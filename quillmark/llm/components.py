"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node in ``links`` (columns a, b).

    Each step links a node's larger neighbours, and then its smaller ones, to the smallest
    neighbour, until only stars are left; that takes a number of steps that grows with the
    logarithm of the longest chain. The links are never more than at the start, no node's
    neighbours are gathered, and each step is written to shared storage.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = materialize(spark, ordered(links.select("a", "b")), f"{folder}/start")
    step, seen = 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        nearest = edges_to_smallest(ordered(larger))
        step += 1
        new = materialize(spark, nearest, f"{folder}/step-{step}")
        edges, before, seen = new, seen, signature(new)
        if seen == before:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component")).distinct()


def ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def edges_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and itself, linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return ordered(others.union(least.select("a", F.col("least").alias("b"))))


def signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    row = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
