"""Per-class character language models and the log-odds features they give each essay.

A model of order n counts, per class, each character n-gram and its (n-1)-char
context over the training essays, with add-one smoothing over the training
alphabet: P_c(ch | ctx) = (count_c(ctx + ch) + 1) / (count_c(ctx) + V). An
essay's total log-odds sums log P_1 - log P_0 over its n-grams; the mean divides
by their number. Training essays are scored out of fold: fold f's model is the
all-fold counts minus fold f's, so an essay never scores itself.

Tasks count the n-grams of many essays at a time and send one row for each
distinct one. The summed counts are as large as the language's stock of n-grams,
not as the essays, so every task gets them and scores its essays where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trees import cache

#: Characters that a task holds before it counts them.
MOST_CHARACTERS = 4_000_000
#: N-grams and contexts that a scoring task holds; larger models are taken in parts.
MOST_KEYS = 4_000_000
GRAM, CONTEXT, CHARACTER = range(3)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def gram_keys(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit key of each run of ``n`` characters: the characters themselves up to three, a hash of more."""
    base = np.uint64(1 << 21 if n <= 3 else 0x9E3779B97F4A7C15)
    keys = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        keys = keys * base + codes[k:k + len(keys)]
    return keys.view(np.int64)


def gram_counts(essays: DataFrame, order: int, folds: int) -> DataFrame:
    """(kind, key, n0, n1, ...): how often each n-gram, context and character occurs; n(2f + c) is for fold f and class c."""
    columns = [f"n{i}" for i in range(2 * folds)]

    def counted(waiting: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        groups = np.repeat([group for group, _ in waiting], [len(codes) - order + 1 for _, codes in waiting])
        characters = np.repeat([group for group, _ in waiting], [len(codes) for _, codes in waiting])
        for kind, keys, group in (
                (GRAM, [gram_keys(codes, order) for _, codes in waiting], groups),
                (CONTEXT, [gram_keys(codes[:-1], order - 1) for _, codes in waiting], groups),
                (CHARACTER, [codes.view(np.int64) for _, codes in waiting], characters)):
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(place * len(columns) + group, minlength=len(found) * len(columns)).reshape(len(found), -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), kind, np.int32)), pa.array(found),
                                              *[pa.array(np.ascontiguousarray(c)) for c in counts.T]], names=["kind", "key", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text, label, fold in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                codes = code_points(text)
                if len(codes) >= order:
                    waiting.append((2 * fold + label, codes))
                    size += len(codes)
                if size > MOST_CHARACTERS:
                    yield from counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from counted(waiting)

    schema = "kind int, key long, " + ", ".join(f"{c} long" for c in columns)
    return (essays.filter(F.col("label").isNotNull() & F.col("fold").isNotNull()).select("text", "label", "fold")
            .mapInArrow(run, schema).groupBy("kind", "key").agg(*[F.sum(c).alias(c) for c in columns]))


def class_odds(counts: pa.Table, kind: int, smoothing: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising keys of one kind, and for each fold left out, then for none, log((count_1 + s) / (count_0 + s))."""
    rows = counts.filter(pc.equal(counts["kind"], kind)).sort_by("key")
    n = np.stack([rows[c].to_numpy() for c in rows.column_names[2:]])
    left = [n[c::2].sum(axis=0) - np.vstack([n[c::2], np.zeros_like(n[:1])]) for c in (0, 1)]
    return rows["key"].to_numpy(), np.log(left[1] + smoothing) - np.log(left[0] + smoothing)


def log_odds(essays: DataFrame, order: int = 3, folds: int = 5) -> DataFrame:
    """(essay_id, mean_log_odds, total_log_odds, n_grams) for essays (essay_id, text, label, fold).

    ``label`` and ``fold`` are NULL for essays that are only scored; labelled
    essays with a fold, 0 to ``folds`` - 1, are scored by the model of the other folds.
    """
    counts = cache(gram_counts(essays, order, folds), "char_lm_odds")
    alphabet = counts.filter(F.col("kind") == CHARACTER).count() or 1
    model = counts.filter(F.col("kind") != CHARACTER)
    parts = max(1, math.ceil(model.count() / MOST_KEYS))

    def scored(part: int) -> DataFrame:
        table = model.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toArrow()
        grams, contexts = class_odds(table, GRAM, 1), class_odds(table, CONTEXT, alphabet)

        def total(model: tuple[np.ndarray, np.ndarray], keys: np.ndarray, fold: int) -> float:
            known, odds = model
            if not len(known):
                return 0.0
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            return odds[fold][place[known[place] == keys]].sum()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                totals, sizes = [], []
                for text, fold in zip(batch["text"].to_pylist(), batch["fold"].to_pylist(), strict=True):
                    codes, fold = code_points(text), folds if fold is None else fold
                    sizes.append(max(len(codes) - order + 1, 0))
                    totals.append(total(grams, gram_keys(codes, order), fold)
                                  - total(contexts, gram_keys(codes[:-1], order - 1), fold) if sizes[-1] else 0.0)
                yield pa.RecordBatch.from_arrays([batch["essay_id"], pa.array(totals, pa.float64()), pa.array(sizes, pa.int64())],
                                                 names=["essay_id", "total_log_odds", "n_grams"])

        return essays.select("essay_id", "text", "fold").mapInArrow(run, "essay_id string, total_log_odds double, n_grams long")

    found = scored(0)
    for part in range(1, parts):
        found = found.unionByName(scored(part))
    if parts > 1:
        found = found.groupBy("essay_id").agg(F.sum("total_log_odds").alias("total_log_odds"), F.first("n_grams").alias("n_grams"))
    mean = F.when(F.col("n_grams") > 0, F.col("total_log_odds") / F.col("n_grams")).otherwise(F.lit(0.0))
    return found.select("essay_id", mean.alias("mean_log_odds"), "total_log_odds", "n_grams")
