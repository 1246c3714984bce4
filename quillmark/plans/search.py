"""Random hyper-parameter search with the one-standard-error rule, on complement naive Bayes.

Settings are drawn from a linear range (the decision cut-off), a log range (the
smoothing alpha) and an integer range (how many leading vocabulary terms are
kept). Every trial is scored by cross-validation on a capped, seeded sample of
the stored 'fit' rows; all trials and folds come from one aggregation of
per-fold term sums and one scoring pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import VOCAB_SIZE
from ..operators import bayes as NB
from ..operators import design
from ..operators import metrics as M
from ..sources.tables import Tables
from .splits import sample_rows

# Search space: name -> (kind, low, high).
SPACE = {
    "alpha": ("log", 0.01, 20.0),
    "n_terms": ("int", 500, VOCAB_SIZE),
    "cutoff": ("linear", 0.3, 0.7),
}


def draw_settings(n_trials: int, seed: int, space: dict = SPACE) -> list[dict]:
    """Seeded draws: uniform on linear ranges, log-uniform on log ranges, uniform integers on int ranges."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        s = {}
        for name, (kind, lo, hi) in space.items():
            if kind == "log":
                s[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            elif kind == "int":
                s[name] = int(rng.integers(lo, hi + 1))
            else:
                s[name] = float(rng.uniform(lo, hi))
        out.append(s)
    return out


def truncated_deltas(class_sums: np.ndarray, alpha: float, n_terms: int) -> np.ndarray:
    """Complement naive Bayes (no normalisation) on the first n_terms terms; later terms weigh 0."""
    width = class_sums.shape[1]
    kept = class_sums[:, :n_terms]
    complement = kept[::-1]
    w = np.log((alpha + complement) / (alpha * n_terms + complement.sum(axis=1, keepdims=True)))
    out = np.zeros(width)
    out[:n_terms] = w[1] - w[0]
    return out


def at_limit(value: float, kind: str, lo: float, hi: float, margin: float = 0.05) -> bool:
    """True when ``value`` lies within ``margin`` of its range's span from either end."""
    if kind == "log":
        value, lo, hi = math.log(value), math.log(lo), math.log(hi)
    span = hi - lo
    return value <= lo + margin * span or value >= hi - margin * span


def random_search(spark: SparkSession, root: str, n_trials: int = 40, sample: int = 6000,
                  k: int = 5, seed: int = 0) -> DataFrame:
    """One row per trial: settings, mean and population std of fold macro-F1, and the decisions.

    ``is_best`` marks the highest mean; ``one_se_choice`` marks the simplest trial
    (fewest terms, then most smoothing) whose mean is within one standard error
    (fold std / sqrt(k)) of the best; ``best_at_limit`` names the settings of the
    best trial that sit at an end of their range, suggesting a wider range.
    """
    t = Tables(spark, root)
    fit = sample_rows(design.fit_rows(t, k), sample, seed).drop("h")
    folds, sums = NB.class_term_sums(fit, group="fold")
    total = sums.sum(axis=0)
    trials = draw_settings(n_trials, seed)
    deltas = np.array([[truncated_deltas(total - sums[i], s["alpha"], s["n_terms"]) for s in trials]
                       for i in range(len(folds))])
    lookup = F.create_map(*[x for i, f in enumerate(folds) for x in (F.lit(f), F.lit(i))])
    scored = NB.score_deltas(fit.withColumn("g", F.element_at(lookup, F.col("fold"))), deltas,
                             ["essay_id", "label", "fold"], group="g")
    cut = F.array(*[F.lit(s["cutoff"]) for s in trials])
    long = scored.select("essay_id", "label", "fold", F.posexplode("delta").alias("trial", "delta")).withColumn(
        "prediction", (NB.confidence(F.col("delta")) >= F.element_at(cut, F.col("trial") + 1)).cast("int"))
    per_fold = M.macro_f1(long, ["trial", "fold"])
    summary = {r["trial"]: r for r in per_fold.groupBy("trial").agg(
        F.avg("macro_f1").alias("mean_macro_f1"), F.stddev_pop("macro_f1").alias("fold_std")).collect()}
    best = max(summary, key=lambda i: (summary[i]["mean_macro_f1"], -i))
    se = (summary[best]["fold_std"] or 0.0) / math.sqrt(max(len(folds), 1))
    near = [i for i in summary if summary[i]["mean_macro_f1"] >= summary[best]["mean_macro_f1"] - se]
    choice = min(near, key=lambda i: (trials[i]["n_terms"], -trials[i]["alpha"], i))
    limits = ",".join(n for n, (kind, lo, hi) in SPACE.items() if at_limit(trials[best][n], kind, lo, hi))
    rows = [(i, s["alpha"], s["n_terms"], s["cutoff"], float(summary[i]["mean_macro_f1"]),
             float(summary[i]["fold_std"]), i == best, i == choice, limits if i == best else None)
            for i, s in enumerate(trials) if i in summary]
    return spark.createDataFrame(rows, "trial int, alpha double, n_terms int, cutoff double, mean_macro_f1 double, "
                                       "fold_std double, is_best boolean, one_se_choice boolean, best_at_limit string")
