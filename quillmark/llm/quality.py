"""Document quality learned from preference pairs (Bradley-Terry).

A good document should beat a poor one: with a linear score s, the chance that a beats b is
sigmoid(s(a) - s(b)), so the weights follow from logistic regression on feature differences
of (good, poor) pairs. The cut lies half-way between a low quantile of the scores of good
documents and a high one of poor documents, so few good documents are lost. Weights and cut
follow from all labelled documents. Features and scores are built-in SQL functions, so
scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import exact_quantiles
from ..sources.workspace import materialize, run_dir
from .columns import without

CUT_SCORE = 0.7


@dataclass(frozen=True)
class QualitySpec:
    """``group`` is about how many documents of the larger class meet in one task to form pairs.

    ``least_partners`` is how many of the rarer class join them, or all that there are.
    """

    group: int = 20_000
    least_partners: int = 1000
    pairs_for_each: int = 10
    good_quantile: float = 0.001
    poor_quantile: float = 0.98
    ridge: float = 1e-3
    seed: int = 7


def share(text: Column, characters: str) -> Column:
    """Square root of the share of characters of ``text`` in a regex class; 0 for no text."""
    rest = F.length(F.regexp_replace(text, f"[{characters}]+", ""))
    return F.sqrt(1 - rest / F.greatest(F.length(text), F.lit(1)))


def feature_columns(text: Column) -> dict[str, Column]:
    """Measures of form that hold for any language; all are 0 or small for an empty text."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n = F.greatest(F.size(words), F.lit(1))
    pieces = F.filter(F.split(text, r"[.\n]+"), lambda s: F.length(s) > 1)
    return {
        "size": F.log1p(F.size(words)),
        "symbols": share(text, r"#*$%&|<>=_{}@\\^~\[\]"),
        "capitals": share(text, r"\p{Lu}"),
        "digits": share(text, r"\p{N}"),
        "shouts": share(text, "!?"),
        "stops": share(text, ".,;:"),
        "letters": F.lit(1.0) - share(text, r"^\p{L}"),
        "spaces": share(text, r"\s"),
        "word_length": F.length(text) / (n + 1) / F.lit(10.0),
        "variety": F.log1p(F.size(F.array_distinct(words))) / F.log1p(n + 1),
        "new_pieces": F.size(F.array_distinct(pieces)) / F.greatest(F.size(pieces), F.lit(1)),
    }


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature, the intercept, and nothing that grows with the corpus."""

    weights: dict[str, float]
    intercept: float

    def score(self, features: Column) -> Column:
        """0 to 1; documents at the cut score CUT_SCORE."""
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            total = total + F.lit(weight) * features[name]
        return 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))


def with_features(docs: DataFrame, text: str, out: str) -> DataFrame:
    columns = feature_columns(F.coalesce(F.col(text), F.lit("")))
    return docs.withColumn(out, F.struct(*[c.cast("double").alias(n) for n, c in columns.items()]))


def pairs(good: np.ndarray, poor: np.ndarray, spec: QualitySpec, seed: int) -> np.ndarray:
    """Differences of (good, poor) pairs; every row of the larger side is in ``spec.pairs_for_each`` of them."""
    draw = np.random.default_rng(seed)
    size = spec.pairs_for_each * max(len(good), len(poor))

    def deal(n: int) -> np.ndarray:
        return np.argsort(draw.random((-(-size // n), n)), axis=1).reshape(-1)[:size]

    return good[deal(len(good))] - poor[deal(len(poor))]


def loss_terms(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of pairs, then the summed gradient and curvature of their logistic loss, in one row."""
    p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
    curvature = (difference * (p * (1 - p))[:, None]).T @ difference
    return np.concatenate([[len(difference)], difference.T @ p, curvature.reshape(-1)])


def newton(terms: Callable[[np.ndarray], np.ndarray], width: int, ridge: float) -> np.ndarray:
    """Weights of the least logistic loss with a ridge; ``terms`` gives the sums of ``loss_terms`` at some weights."""
    weights = np.zeros(width)
    for _ in range(40):
        total = terms(weights)
        gradient, curvature = total[1:width + 1] / total[0], total[width + 1:].reshape(width, width) / total[0]
        step = np.linalg.solve(curvature + ridge * np.eye(width), gradient - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_pairs(good: np.ndarray, poor: np.ndarray, spec: QualitySpec) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on differences of pairs, by Newton steps with a ridge."""
    difference = pairs(good, poor, spec, spec.seed)
    return newton(lambda weights: loss_terms(difference, weights), good.shape[1], spec.ridge)


def fit_groups(groups: DataFrame, scale: np.ndarray, spec: QualitySpec) -> np.ndarray:
    """``fit_pairs`` over rows of (group, good, poor), each side the flat features of its documents."""
    width = len(scale)

    def terms(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                for group, good, poor in zip(batch["group"], batch["good"], batch["poor"], strict=True):
                    if len(good) and len(poor):
                        sides = (np.asarray(side).reshape(-1, width) / scale for side in (good, poor))
                        total += loss_terms(pairs(*sides, spec, spec.seed + int(group)), weights)
            yield pd.DataFrame({"total": [total]})

        return np.sum([r["total"] for r in groups.mapInPandas(run, "total array<double>").collect()], axis=0)

    return newton(terms, width, spec.ridge)


def fit(docs: DataFrame, labels: DataFrame, spec: QualitySpec = QualitySpec(), key: str = "doc_id",
        text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from all documents whose ``label`` is 1 (good) or 0 (poor).

    Documents are dealt to groups by a hash of their key, and pairs are formed within a
    group. If one class is rare, its documents are in several groups, so that every
    document of the other finds a partner. With one class missing, every document gets
    the cut score.
    """
    spark = docs.sparkSession
    known = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("__key")).agg(F.min(label).cast("int").alias("label")))
    names = list(feature_columns(F.lit("")))
    cut = float(np.log(CUT_SCORE / (1 - CUT_SCORE))) + 1e-9
    # Documents are measured before they meet their labels, so that no text is shuffled.
    measured = with_features(docs.select(key, text), text, "__f").drop(text)
    labelled = measured.join(known.hint("shuffle_hash"), F.col(key) == F.col("__key"))
    folder = run_dir(spark, "quality")
    rows = materialize(spark, labelled.select("label", F.xxhash64("__key", F.lit(spec.seed)).alias("hash"),
                                              F.array(*[F.col(f"__f.{n}") for n in names]).alias("features")),
                       f"{folder}/features")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(dict.fromkeys(names, 0.0), cut)
    spread = rows.agg(*[F.stddev_pop(F.col("features")[k]) for k in range(len(names))]).first()
    scale = np.array([s if s >= 1e-9 else 1.0 for s in spread])

    n_groups = -(-max(counts.values()) // spec.group)
    copies = {k: min(n_groups, -(-n_groups * spec.least_partners // n)) for k, n in counts.items()}
    places = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1)
    dealt = rows.select("label", "features", F.explode(places).alias("copy"), "hash").withColumn(
        "group", F.pmod(F.pmod("hash", F.lit(n_groups)) + F.col("copy"), F.lit(n_groups)))
    # A set order, so that the same documents always form the same pairs.
    good, poor = (F.flatten(F.sort_array(F.collect_list(F.when(F.col("label") == k, F.col("features"))))) for k in (1, 0))
    groups = materialize(spark, dealt.groupBy("group").agg(good.alias("good"), poor.alias("poor")), f"{folder}/groups")
    weights = fit_groups(groups, scale, spec) / scale

    margin = sum((F.lit(float(w)) * F.col("features")[k] for k, w in enumerate(weights)), F.lit(0.0))
    ends = {1: spec.good_quantile, 0: spec.poor_quantile}
    found = exact_quantiles(rows.select("label", margin.alias("margin")), ["label"], "margin", list(ends.values()))
    threshold = sum(r["quantile"] for r in found.collect() if r["level"] == ends[r["label"]]) / 2
    return QualityModel(dict(zip(names, map(float, weights), strict=True)), cut - float(threshold))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1; below CUT_SCORE a document should go.

    Every row is kept and whole texts are scored; null counts as empty and gets a score
    too. A column already called ``out`` is replaced, other columns stay.
    """
    rows = with_features(without(docs, [out]), text, "__features")
    return rows.withColumn(out, model.score(F.col("__features"))).drop("__features")


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that no model may learn labels from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score and verdict for each document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    scored = with_quality(docs, fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
