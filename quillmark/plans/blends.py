"""Choosing among model families on the stored holdout: which blends to accept and which family to ship.

A family's score of an essay is the mean over its runs and members. All families, blends and
pairwise comparisons are counted in one aggregation over the essays; only those counts reach
the Spark driver, where the tests are computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import confusion_sums, macro_f1_from_counts
from ..operators import prep
from ..operators.ordered import exact_quantiles
from ..operators.significance import mcnemar_from_counts
from ..operators.submission import publish
from ..sources.tables import Tables

FAMILIES = ("cnb", "forest", "gbdt", "logreg")


def family_scores(scores: DataFrame, families: Sequence[str]) -> DataFrame:
    """essay_id and one column per family: its mean score, null where it has none."""
    return (prep.distinct_scores(scores.filter(F.col("score").isNotNull() & F.col("model").isin(*families)))
            .groupBy("essay_id").agg(*[F.avg(F.when(F.col("model") == f, F.col("score"))).alias(f) for f in families]))


def judged_essays(t: Tables, families: Sequence[str], kind: str | None = None) -> DataFrame:
    """Essays that every family scored out of fold, with their label and their only stored split."""
    rows = t.model_scores.filter(F.col("fold").isNotNull())
    if kind:
        rows = rows.filter(F.col("kind") == kind)
    splits = (t.frozen_splits.groupBy("essay_id").agg(F.count(F.lit(1)).alias("n"), F.first("split").alias("split"))
              .filter(F.col("n") == 1).drop("n"))
    return (family_scores(rows, families).dropna(subset=list(families))
            .join(prep.valid_labels(t.essay_labels), "essay_id").join(splits, "essay_id"))


def compared(rows: DataFrame, predictions: dict[str, Column], rivals: Sequence[str]) -> DataFrame:
    """Per split and name in ``predictions``: macro_f1, and per rival how often only this one (only_name) or only the rival is right."""
    right = {name: p == F.col("label") for name, p in predictions.items()}
    cells = [F.struct(F.lit(name).alias("name"), p.cast("int").alias("prediction"), right[name].alias("right"))
             for name, p in predictions.items()]
    long = (rows.select("split", "label", *[right[r].alias(f"right_{r}") for r in rivals], F.explode(F.array(*cells)).alias("c"))
            .select("split", "label", *[f"right_{r}" for r in rivals], "c.*"))
    counts = long.groupBy("split", "name").agg(
        *confusion_sums(),
        *[F.count_if(F.col("right") & ~F.col(f"right_{r}")).alias(f"ahead_{r}") for r in rivals],
        *[F.count_if(~F.col("right") & F.col(f"right_{r}")).alias(f"behind_{r}") for r in rivals])
    return counts.withColumn("macro_f1", macro_f1_from_counts(*[F.col(c) for c in ("tp", "fp", "fn", "tn")]))


def best_of(macro_f1: dict[str, float]) -> str:
    """The name with the highest score, the first alphabetically on a tie."""
    return min(macro_f1, key=lambda name: (-macro_f1[name], name))


def blend_acceptance_job(spark: SparkSession, root: str, families: Sequence[str] = FAMILIES,
                         level: float = 0.05) -> DataFrame:
    """Every equal-weight blend of two or more families against the best single one, on holdout essays.

    The best single family is chosen on the essays of split 'fit'. A blend is accepted if it leads
    and McNemar's test calls the difference significant at ``level``. Without essays to judge on,
    no blend is returned.
    """
    families = sorted(families)
    blends = {"+".join(names): names for k in range(1, len(families) + 1) for names in combinations(families, k)}
    predictions = {name: (sum((F.col(f) for f in names[1:]), F.col(names[0])) / len(names) >= 0.5)
                   .cast("int") for name, names in blends.items()}
    rows = compared(judged_essays(Tables(spark, root), families, "probability"), predictions, families).collect()
    fit = {r["name"]: r["macro_f1"] for r in rows if r["split"] == "fit" and r["name"] in families}
    held = {r["name"]: r for r in rows if r["split"] == "holdout"}
    out = []
    if fit and held:
        baseline = best_of(fit)
        for name in (n for n in blends if n not in families):
            r = held[name]
            n_b, n_c = int(r[f"ahead_{baseline}"]), int(r[f"behind_{baseline}"])
            lead, p_value = r["macro_f1"] - held[baseline]["macro_f1"], round(mcnemar_from_counts(n_b, n_c)[2], 6)
            out.append((name, baseline, r["macro_f1"], lead, n_b, n_c, p_value, lead > 0 and p_value < level))
    return spark.createDataFrame(out, "blend string, baseline string, macro_f1 double, lead double, n_b bigint, "
                                      "n_c bigint, p_value double, accepted boolean")


def release_job(spark: SparkSession, root: str, level: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """Label the template with the cheapest family that isn't significantly worse than the best on holdout essays.

    Cost is the median fitting time of a family's finished trials; families without any are
    dearest. Writes the submission, the template check and a report of every family. A template
    essay without a score keeps null score and label.
    """
    t = Tables(spark, root)
    cuts = {r["model"]: 0.5 if r["kind"] == "probability" else 0.0
            for r in t.model_scores.select("model", "kind").distinct().collect()}
    families = sorted(cuts)
    predictions = {f: (F.col(f) >= cuts[f]).cast("int") for f in families}
    rows = judged_essays(t, families).filter(F.col("split") == "holdout")
    held = {r["name"]: r for r in compared(rows, predictions, families).collect()}
    if not held:
        raise ValueError("no holdout essay was scored by every model family")
    best = best_of({f: held[f]["macro_f1"] for f in families})
    trials = t.tuning_trials.filter(F.col("status") == "ok").dropDuplicates(["trial_id"])
    cost = {r["model"]: r["quantile"] for r in exact_quantiles(trials, ["model"], "fit_seconds", [0.5]).collect()}
    p_value = {f: mcnemar_from_counts(int(held[f][f"ahead_{best}"]), int(held[f][f"behind_{best}"]))[2] for f in families}
    eligible = [f for f in families if f == best or p_value[f] >= level]
    chosen = min(eligible, key=lambda f: (cost.get(f, float("inf")), f))
    report = spark.createDataFrame(
        [(f, held[f]["macro_f1"], p_value[f], cost.get(f), f in eligible, f == chosen) for f in families],
        "model string, macro_f1 double, p_value double, cost double, eligible boolean, chosen boolean")
    scores = family_scores(t.model_scores.filter(F.col("fold").isNull()), [chosen])
    labels = (t.submission_template.select("essay_id").distinct().join(scores, "essay_id", "left")
              .select("essay_id", F.lit(chosen).alias("model"), F.col(chosen).alias("score"),
                      (F.col(chosen) >= cuts[chosen]).cast("int").alias("label")))
    return publish(spark, "release_job", labels, t.submission_template, report, out_dir)
