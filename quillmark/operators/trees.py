"""Tree ensembles and MLlib learners on the term vectors.

MLlib learners read a vector column, which holds sparse rows as they are. Forests expose no
out-of-bag scores, so bagging is explicit: each bag draws Poisson(1) row weights
from a seeded hash of (bag, essay_id), a sub-forest is fitted on the weighted
rows without further resampling, and a row is out of bag for every bag that gave
it weight 0. The bag weights depend only on the id, so a refit after a lost
executor sees the same bags.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from contextvars import ContextVar
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import VOCAB_SIZE, seeded_hash
from ..sources import workspace
from .prep import text_partitions

MAX_POISSON = 12
VECTORS_PER_TASK = 20_000


def vector_rows(rows: DataFrame, keep: Sequence[str], width: int = VOCAB_SIZE,
                extra: Sequence[str] = ()) -> DataFrame:
    """``keep`` (with essay_id) plus ``features``: the sparse row, then the ``extra`` columns, as an MLlib vector.

    Vectors are as long on disk and in memory as their own terms. They are written as the
    structure that MLlib stores, spread by essay_id, and read back as vectors. Learners expand
    a task's rows, so a table of many rows is dealt to more tasks than its size on disk asks for.
    """
    indices, values = F.transform("term_ids", lambda t: t - 1), F.col("weights").cast("array<double>")
    if width == 0:
        indices, values = F.array().cast("array<int>"), F.array().cast("array<double>")
    if extra:
        indices = F.concat(indices, F.array(*[F.lit(width + k) for k in range(len(extra))]))
        values = F.concat(values, F.array(*[F.col(c).cast("double") for c in extra]))
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(width + len(extra)).alias("size"),
                      indices.alias("indices"), values.alias("values"))
    spark, parts = rows.sparkSession, text_partitions(rows)
    folder = f"{workspace.run_dir(spark, 'vectors')}/rows"
    workspace.write_parquet(rows.select(*keep, vector.alias("features")).repartition(parts, "essay_id"), folder)
    fields = [T.StructField(c, rows.schema[c].dataType) for c in keep]
    out = spark.read.schema(T.StructType([*fields, T.StructField("features", VectorUDT())])).parquet(folder)
    tasks = math.ceil(out.count() / VECTORS_PER_TASK)
    # Spark reads several small files in one task, so there may be far fewer tasks than files.
    return out.repartition(tasks, "essay_id") if tasks > out.rdd.getNumPartitions() else out


def poisson_weight(bag: int, seed: int, key: str = "essay_id") -> Column:
    """A Poisson(1) draw from a seeded hash of (bag, key), by inverting the CDF."""
    u = (seeded_hash("bag", f"{seed}:{bag}", key) + F.lit(0.5)) / F.lit(float(16 ** 13))
    expr = F.lit(MAX_POISSON)
    cdf = 0.0
    bounds = []
    for k in range(MAX_POISSON):
        cdf += math.exp(-1.0) / math.factorial(k)
        bounds.append((k, cdf))
    for k, c in reversed(bounds):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr.cast("double")


def positive_probability(pred: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


@dataclass
class ForestSpec:
    trees_per_bag: int = 10
    impurity: str = "gini"
    max_depth: int = 12
    max_bins: int = 32
    feature_subset: str = "sqrt"
    min_instances: int = 1


def fit_bagged_forest(train: DataFrame, n_bags: int, spec: ForestSpec, seed: int = 0,
                      weight: str | None = None):
    """One weighted sub-forest per bag; returns the list of models.

    ``train`` holds essay_id, label and features (cached by the caller). Each
    bag's row weight is its Poisson draw times the optional row ``weight``.
    """
    models = []
    for bag in range(n_bags):
        w = poisson_weight(bag, seed)
        if weight:
            w = w * F.col(weight)
        bagged = train.withColumn("bag_w", w).filter(F.col("bag_w") > 0)
        rf = RandomForestClassifier(
            labelCol="label", featuresCol="features", weightCol="bag_w",
            numTrees=spec.trees_per_bag, bootstrap=False, impurity=spec.impurity,
            maxDepth=spec.max_depth, maxBins=spec.max_bins,
            featureSubsetStrategy=spec.feature_subset,
            minInstancesPerNode=spec.min_instances, seed=seed * 100003 + bag)
        models.append(rf.fit(bagged))
    return models


def bag_scores(models, rows: DataFrame, keep: Sequence[str], seed: int = 0) -> DataFrame:
    """Long table (keep..., bag, in_bag, score): every bag's class-1 probability for every row."""
    parts = []
    for bag, m in enumerate(models):
        pred = m.transform(rows)
        parts.append(pred.select(*keep, F.lit(bag).alias("bag"),
                                 (poisson_weight(bag, seed) > 0).alias("in_bag"),
                                 positive_probability(pred).alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oob_scores(long_scores: DataFrame, keep: Sequence[str], max_bag: int | None = None) -> DataFrame:
    """Mean score over the bags that left the row out (bags < max_bag); rows with none are dropped."""
    rows = long_scores.filter(~F.col("in_bag"))
    if max_bag is not None:
        rows = rows.filter(F.col("bag") < max_bag)
    return rows.groupBy(*keep).agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_bags"))


def total_nodes(models) -> int:
    return int(sum(t.numNodes for m in models for t in m.trees))


def combined_importance(models, width: int) -> np.ndarray:
    """Mean of the normalised importances of the models."""
    acc = np.zeros(width)
    for m in models:
        acc += m.featureImportances.toArray()[:width]
    s = acc.sum()
    return acc / s if s > 0 else acc


def logistic_fit(train: DataFrame, reg: float, weight: str | None = None, max_iter: int = 500,
                 tol: float = 1e-9):
    return LogisticRegression(labelCol="label", featuresCol="features", weightCol=weight,
                              regParam=reg, elasticNetParam=0.0, standardization=False,
                              maxIter=max_iter, tol=tol, fitIntercept=True).fit(train) if weight else \
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg,
                           elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=tol).fit(train)


def svm_fit(train: DataFrame, reg: float, weight: str, max_iter: int = 1000, tol: float = 1e-9):
    return LinearSVC(labelCol="label", featuresCol="features", weightCol=weight, regParam=reg,
                     standardization=False, maxIter=max_iter, tol=tol, fitIntercept=True).fit(train)


_KEPT: ContextVar[list[DataFrame | RDD] | None] = ContextVar("kept", default=None)


def releasing(job):
    """Run ``job`` and then drop the in-memory copies it made (its written files remain, so later reads still work)."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        kept: list[DataFrame | RDD] = []
        token = _KEPT.set(kept)
        try:
            return job(*args, **kwargs)
        finally:
            _KEPT.reset(token)
            for df in kept:
                df.unpersist()
    return run


def in_memory[Rows: (DataFrame, RDD)](df: Rows) -> Rows:
    """Keep ``df``, which is cheap to read or work out again, in memory until the job around it ends."""
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (kept := _KEPT.get()) is not None:
        kept.append(out)
    return out


def cache(df: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` under the shared workspace and keep the scan in memory (short lineage)."""
    spark = df.sparkSession
    run = workspace.run_dir(spark, job, out_dir)
    return in_memory(workspace.materialize(spark, df, f"{run}/rows"))
