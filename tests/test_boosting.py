"""Boosted trees on made-up rows with a signal: splits and leaves by their formulas, falling losses, pseudo-labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quillmark.operators import metrics


def made_up_rows(n):
    """Rows of four terms, some absent; the label says whether the first two weigh more than 1 together."""
    draw = random.Random(3)
    for k in range(n):
        x = [draw.random() * (draw.random() < 0.9) for _ in range(4)]
        terms = [j for j in range(4) if x[j]]
        yield (f"e{k}", int(x[0] + x[1] > 1), 1.0 + k % 3, k % 10 == 0, [j + 1 for j in terms], [x[j] for j in terms])


def table(spark, n):
    return spark.createDataFrame(list(made_up_rows(n)), "essay_id string, label int, weight double, is_val boolean, "
                                                        "term_ids array<int>, weights array<float>").cache()


def test_auc_counts_every_pair(spark):
    draw = random.Random(4)
    rows = [(g, draw.choice([-7.5, -0.1, 0.0, 0.25, 0.2501, 0.9, 40.0]) if g else draw.random(), draw.randrange(2))
            for g in (0, 1) for _ in range(150)]
    got = {r.g: r for r in metrics.roc_auc(spark.createDataFrame(rows, "g int, score double, label int"), ["g"]).collect()}
    for g in (0, 1):
        pos, neg = ([s for h, s, y in rows if h == g and y == label] for label in (1, 0))
        good = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert (got[g].n_pos, got[g].n_neg) == (len(pos), len(neg))
        assert got[g].auc == pytest.approx(good / (len(pos) * len(neg)), rel=1e-12)
