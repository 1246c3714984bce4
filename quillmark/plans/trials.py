"""Jobs over the tuning-trial log: merging, ranking, summaries and sensitivity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources import workspace
from ..sources.tables import Tables

SETTINGS = ["alpha", "norm", "learning_rate", "reg_lambda", "positive_cost", "num_leaves",
            "n_estimators", "max_features"]
TRIAL_COLUMNS = ["trial_id", "run_id", "model", "trial", *SETTINGS, "mean_macro_f1", "fold_std",
                 "threshold", "fit_seconds", "nodes", "status", "started_at"]


def merge_trial_logs(*logs: DataFrame) -> DataFrame:
    """One row per trial_id from logs whose writers may have differing columns.

    A column missing from one writer is NULL there. Rows equal in trial_id are
    copies; ``n_copies`` counts the rows that carried the trial.
    """
    allrows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)
    for c in TRIAL_COLUMNS:
        if c not in allrows.columns:
            allrows = allrows.withColumn(c, F.lit(None))
    rest = [c for c in TRIAL_COLUMNS if c != "trial_id"]
    merged = allrows.groupBy("trial_id").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in rest],
        F.count(F.lit(1)).cast("int").alias("n_copies"))
    return merged.select("trial_id", *rest, "n_copies")


def trial_log_merge(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Merge the delivered trial rows into the clean log at ``log_path`` (a new log when None) and return the log."""
    log_path = log_path or f"{workspace.run_dir(spark, 'trial_log_merge')}/trials"
    return append_trials(spark, log_path, Tables(spark, root).tuning_trials)


def append_trials(spark: SparkSession, log_path: str, *new_trials: DataFrame) -> DataFrame:
    """Add the trials that the log at ``log_path`` lacks, creating it if absent, and return the log.

    Trials already logged stay as they are, so rows sent again, or sent again in full after
    a stop half way, change nothing.
    """
    if workspace.path_exists(spark, log_path):
        logged = spark.read.parquet(log_path)
        # the empty log gives its column types to writers that lack a column
        merged = merge_trial_logs(logged.drop("n_copies").limit(0), *new_trials)
        merged = merged.join(logged.select("trial_id"), "trial_id", "left_anti")
    else:
        merged = merge_trial_logs(*new_trials)
    merged.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def _ok_trials(spark: SparkSession, root: str) -> DataFrame:
    trials = Tables(spark, root).tuning_trials.dropDuplicates(["trial_id"])
    return trials.filter((F.col("status") == "ok") & F.col("mean_macro_f1").isNotNull())


def top_trials(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k finished trials per model family, with the gap to the next and the spread."""
    ok = _ok_trials(spark, root)
    w = Window.partitionBy("model").orderBy(F.col("mean_macro_f1").desc(), F.col("trial_id"))
    ranked = (ok.withColumn("rank", F.row_number().over(w))
              .withColumn("gap", F.col("mean_macro_f1") - F.lead("mean_macro_f1").over(w)))
    kept = ranked.filter(F.col("rank") <= k)
    spread = kept.groupBy("model").agg(
        (F.max("mean_macro_f1") - F.min("mean_macro_f1")).alias("spread"))
    return (kept.join(spread, "model")
            .select("model", F.col("rank").cast("int"), "trial_id", "run_id", "mean_macro_f1",
                    "fold_std", "gap", "spread"))


def trial_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model family: trial counts, worst and best score, and the best trial's settings."""
    trials = Tables(spark, root).tuning_trials.dropDuplicates(["trial_id"])
    is_ok = (F.col("status") == "ok")
    okf1 = F.when(is_ok, F.col("mean_macro_f1"))
    best_key = F.when(is_ok & F.col("mean_macro_f1").isNotNull(),
                      F.struct(F.col("mean_macro_f1"), -F.col("trial_id")))
    keep = ["trial_id", *SETTINGS, "threshold"]
    agg = trials.groupBy("model").agg(
        F.count_distinct("trial_id").alias("n_trials"),
        F.count_distinct(F.when(is_ok, F.col("trial_id"))).alias("n_ok"),
        F.min(okf1).alias("worst_f1"), F.max(okf1).alias("best_f1"),
        F.max_by(F.struct(*keep), best_key).alias("best"),
        F.sum("fit_seconds").alias("total_fit_seconds"))
    return agg.select(
        "model", F.col("n_trials").cast("bigint"), F.col("n_ok").cast("bigint"), "worst_f1", "best_f1",
        F.when(F.col("best_f1").isNotNull(), F.col("best.trial_id")).alias("best_trial_id"),
        *[F.when(F.col("best_f1").isNotNull(), F.col(f"best.{c}")).alias(c) for c in SETTINGS + ["threshold"]],
        "total_fit_seconds")


def param_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Whether varying each setting moves mean macro-F1 by more than twice the fold noise."""
    ok = _ok_trials(spark, root)
    noise = ok.groupBy("model").agg(F.avg("fold_std").alias("noise"))
    pairs = F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).cast("string").alias("value"))
                      for s in SETTINGS])
    long = ok.select("model", "mean_macro_f1", F.inline(pairs))
    present = long.groupBy("model", "setting").agg(F.count("value").alias("n_nonnull"))
    means = long.groupBy("model", "setting", "value").agg(F.avg("mean_macro_f1").alias("m"))
    spread = means.groupBy("model", "setting").agg(
        F.count(F.lit(1)).alias("n_values"), (F.max("m") - F.min("m")).alias("spread"))
    out = (spread.join(present.filter(F.col("n_nonnull") > 0), ["model", "setting"])
           .join(noise, "model"))
    return out.select("model", "setting", F.col("n_values").cast("bigint"), "spread", "noise",
                      (F.col("spread") > 2 * F.col("noise")).alias("matters"))
