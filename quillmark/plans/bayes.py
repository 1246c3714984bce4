"""Complement naive Bayes jobs on the supplied term vectors.

All fits of a job come from one aggregation of term sums per (fold, class); the
grid and the fold models are derived from it, and every row is scored against all
the models it needs in a single pass over its partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes as NB
from ..operators import design
from ..operators import metrics as M
from ..operators import thresholds as TH
from ..operators.submission import publish
from ..sources import workspace
from ..sources.tables import Tables


def _grid_table(spark: SparkSession, grid) -> DataFrame:
    return spark.createDataFrame([(i, float(a), bool(n)) for i, (a, n) in enumerate(grid)],
                                 "config int, alpha double, norm boolean")


def _explode_models(scored: DataFrame, keep: list[str]) -> DataFrame:
    return scored.select(*keep, F.posexplode("delta").alias("config", "delta")).select(
        *keep, F.col("config").cast("int").alias("config"),
        NB.prediction(F.col("delta")).alias("prediction"),
        NB.confidence(F.col("delta")).alias("score"))


def holdout_grid_search_cnb(spark: SparkSession, root: str) -> DataFrame:
    """Holdout macro-F1 of every (alpha, norm) setting, at the default decision and at a tuned cut-off."""
    t = Tables(spark, root)
    grid = NB.GRID
    _, sums = NB.class_term_sums(design.fit_rows(t))
    deltas = NB.delta_weights(sums[0], grid)
    hold = design.holdout_rows(t)
    rows = _explode_models(NB.score_deltas(hold, deltas[None], ["essay_id", "label"]),
                           ["essay_id", "label"])
    plain = M.macro_f1(rows, ["config"]).select("config", "macro_f1")
    tuned = TH.grid_threshold(rows, ["config"]).select(
        "config", F.col("threshold").alias("tuned_threshold"), F.col("macro_f1").alias("tuned_macro_f1"))
    return (F.broadcast(_grid_table(spark, grid)).join(plain, "config", "left").join(tuned, "config", "left")
            .select("alpha", "norm", "macro_f1", "tuned_threshold", "tuned_macro_f1"))


def _fold_index(rows: DataFrame, folds: list) -> DataFrame:
    """Add ``g``, the position of the row's fold among the fitted fold models."""
    lookup = F.create_map(*[x for i, f in enumerate(folds) for x in (F.lit(f), F.lit(i))])
    return rows.withColumn("g", F.element_at(lookup, F.col("fold")))


def cross_val_scores_cnb(spark: SparkSession, root: str, alpha: float = 1.0, norm: bool = False,
                         k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold confidence of each fit essay; mean confidence of the k fold models for each test essay.

    Fold f's model is fitted on every fold but f, from the same per-fold sums.
    Saved keyed by (essay_id, role) for reuse.
    """
    t = Tables(spark, root)
    fit = design.fit_rows(t, k)
    folds, sums = NB.class_term_sums(fit, group="fold")
    total = sums.sum(axis=0)
    models = np.array([NB.delta_weights(total - sums[i], [(alpha, norm)])[0] for i in range(len(folds))])
    oof = (NB.score_deltas(_fold_index(fit, folds), models[:, None, :], ["essay_id"], group="g")
           .select("essay_id", F.lit("oof").alias("role"),
                   NB.confidence(F.col("delta")[0]).alias("score")))
    mean_conf = F.aggregate(F.transform("delta", NB.confidence), F.lit(0.0),
                            lambda a, x: a + x) / F.size("delta")
    test = (NB.score_deltas(design.test_rows(t), models[None], ["essay_id"])
            .select("essay_id", F.lit("test").alias("role"), mean_conf.alias("score")))
    run = workspace.run_dir(spark, "cross_val_scores_cnb", out_dir)
    return workspace.materialize(spark, oof.unionByName(test), f"{run}/scores")


def cnb_submission_job(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Choose (alpha, norm) by mean fold macro-F1 on the stored folds, refit on all labelled essays,
    and label every template essay.

    Writes the headed essay_id,label file, a report of the chosen setting and its
    score, and the check of the labels against the template.
    """
    t = Tables(spark, root)
    grid = NB.GRID
    fit = design.fit_rows(t, k)
    folds, sums = NB.class_term_sums(fit, group="fold")
    total = sums.sum(axis=0)
    per_fold = np.array([NB.delta_weights(total - sums[i], grid) for i in range(len(folds))])
    scored = _explode_models(NB.score_deltas(_fold_index(fit, folds), per_fold, ["essay_id", "label", "fold"], group="g"),
                             ["essay_id", "label", "fold"])
    fold_f1 = M.macro_f1(scored, ["config", "fold"])
    # Summed in fold order, so that equal settings get equal means and the first of them wins.
    by_fold = fold_f1.groupBy("config").agg(F.array_sort(F.collect_list(F.struct("fold", "macro_f1"))).alias("f"))
    mean_f1 = by_fold.select("config", (F.aggregate("f", F.lit(0.0), lambda total, x: total + x["macro_f1"])
                                        / F.size("f")).alias("mean_macro_f1"))
    best = mean_f1.orderBy(F.col("mean_macro_f1").desc(), F.col("config")).first()
    alpha, norm = grid[best["config"]]
    _, all_sums = NB.class_term_sums(design.training_rows(t))
    final = NB.delta_weights(all_sums[0], [(alpha, norm)])
    labels = (NB.score_deltas(design.template_rows(t), final[None], ["essay_id"])
              .select("essay_id", NB.prediction(F.col("delta")[0]).alias("label")))
    report = spark.createDataFrame([(float(alpha), bool(norm), float(best["mean_macro_f1"]))],
                                   "alpha double, norm boolean, mean_macro_f1 double")
    return publish(spark, "cnb_submission_job", labels, t.submission_template, report, out_dir,
                   extra={"grid": F.broadcast(_grid_table(spark, grid)).join(mean_f1, "config")})
