"""Complement naive Bayes: class-by-term sums in Spark, weights from the model-sized sums.

Fitting is one aggregation: the sum of every term's weight per (group, class),
where a group is a fold (or the whole training set). Every model of a grid and
every fold's model is then derived from those sums, since the rows outside fold f
are the total minus fold f. The sums table has at most groups x 2 x width cells,
so it is the only thing that reaches the Spark driver.

For class c, N(c, j) sums term j over rows not in class c, and
w(c, j) = ln((alpha + N(c, j)) / (alpha * width + sum_j N(c, j))); with ``norm``
each class's weights are divided by sum_j |w(c, j)|. A row's score for class c is
x . w(c); the lowest score wins, a tie goes to class 0, and the confidence of
class 1 is the softmax of the negated scores, 1 / (1 + exp(s1 - s0)).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import VOCAB_SIZE
from .blocks import block_scores
from .vectors import to_long

# Smoothing values and normalisation flags searched for complement naive Bayes,
# in search order: each alpha with norm true, then false.
ALPHAS = [0.01, 0.05, 0.1, 0.5, 1.0, 2.0, 5.0, 8.0, 10.0, 12.0, 15.0, 20.0]
GRID = [(a, norm) for a in ALPHAS for norm in (True, False)]


def class_term_sums(rows: DataFrame, group: str | None = None,
                    width: int = VOCAB_SIZE) -> tuple[list, np.ndarray]:
    """(group values, S) with S[g, c, j - 1] = sum of term j over rows of group g and class c.

    The aggregation combines map-side, so each task ships at most one partial sum
    per (group, class, term) whatever the number of rows.
    """
    keys = [group] if group else []
    sums = (to_long(rows, keep=keys + ["label"])
            .groupBy(*keys, "label", "term_id").agg(F.sum(F.col("value").cast("double")).alias("s"))
            .toArrow())
    label = sums.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
    term = sums.column("term_id").to_numpy(zero_copy_only=False).astype(np.int64)
    value = sums.column("s").to_numpy(zero_copy_only=False)
    if group:
        gvals = sums.column(group).to_pylist()
        groups = sorted(set(gvals))
        pos = {g: i for i, g in enumerate(groups)}
        gidx = np.array([pos[g] for g in gvals], dtype=np.int64)
    else:
        groups = [0]
        gidx = np.zeros(len(label), dtype=np.int64)
    out = np.zeros((len(groups), 2, width))
    out[gidx, label, term - 1] = value
    return groups, out


def cnb_weights(class_sums: np.ndarray, alpha: float, norm: bool) -> np.ndarray:
    """(2, width) weights from per-class term sums (2, width)."""
    width = class_sums.shape[1]
    complement = class_sums[::-1]  # rows not in class c are the other class
    w = np.log((alpha + complement) / (alpha * width + complement.sum(axis=1, keepdims=True)))
    if norm:
        w = w / np.abs(w).sum(axis=1, keepdims=True)
    return w


def delta_weights(class_sums: np.ndarray, grid: Sequence[tuple[float, bool]]) -> np.ndarray:
    """(len(grid), width): w(1) - w(0) per setting, so x . delta = s1 - s0."""
    out = []
    for alpha, norm in grid:
        w = cnb_weights(class_sums, alpha, norm)
        out.append(w[1] - w[0])
    return np.array(out)


def score_deltas(rows: DataFrame, deltas: np.ndarray, keep: Sequence[str],
                 group: str | None = None) -> DataFrame:
    """``keep`` plus ``delta``: array of s1 - s0 per model (deltas shaped (G, M, width))."""
    return block_scores(rows, deltas, keep, group=group, out="delta")


def prediction(delta: Column) -> Column:
    """Class 1 only when its score is strictly lower."""
    return (delta < 0).cast("int")


def confidence(delta: Column) -> Column:
    """Confidence of class 1: 1 / (1 + exp(s1 - s0))."""
    return 1.0 / (1.0 + F.exp(delta))
