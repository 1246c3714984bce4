"""The class-weighted hinge-loss baseline reaches the optimum: its primal objective matches the
dual optimum found by a sequential minimal optimisation solver in NumPy (strong duality)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from learner_data import LearnerData
from quillmark.operators import design, trees as TR
from quillmark.sources.tables import Tables


def smo_dual(k, s, cap, eps=1e-9, max_iter=200000):
    """max sum(a) - a'Qa/2 with 0 <= a <= cap and s'a = 0, Q = (s s') * K."""
    n = len(s)
    q = (s[:, None] * s[None, :]) * k
    a = np.zeros(n)
    g = -np.ones(n)  # gradient of a'Qa/2 - sum(a)
    for _ in range(max_iter):
        up = ((s > 0) & (a < cap)) | ((s < 0) & (a > 0))
        low = ((s > 0) & (a > 0)) | ((s < 0) & (a < cap))
        v = -s * g
        i = np.where(up)[0][np.argmax(v[up])]
        j = np.where(low)[0][np.argmin(v[low])]
        if v[i] - v[j] < eps:
            break
        quad = max(q[i, i] + q[j, j] - 2 * s[i] * s[j] * q[i, j], 1e-12)
        step = (v[i] - v[j]) / quad
        # move a_i by s_i * t and a_j by -s_j * t, keeping s'a fixed and the box
        t_max_i = (cap[i] - a[i]) if s[i] > 0 else a[i]
        t_max_j = a[j] if s[j] > 0 else (cap[j] - a[j])
        t = min(step, t_max_i, t_max_j)
        da_i, da_j = s[i] * t, -s[j] * t
        a[i] += da_i
        a[j] += da_j
        g += q[:, i] * da_i + q[:, j] * da_j
    return a.sum() - 0.5 * a @ q @ a


def test_hinge_baseline_objective_is_optimal(spark):
    root = str(data_dir() / "sf0.01")
    d = LearnerData(root)
    tr, x = d.training()
    s = 2.0 * tr["label"].to_numpy() - 1
    n, n1 = len(s), (s > 0).sum()
    a = np.where(s > 0, n / (2 * n1), n / (2 * (n - n1)))
    c = 1.0
    dual = smo_dual(x @ x.T, s, c * a)
    t = Tables(spark, root)
    rows = design.training_rows(t)
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    rows = rows.join(counts, "label").withColumn("w", F.lit(float(n)) / (2.0 * F.col("n_c")))
    train = TR.vector_rows(rows, ["essay_id", "label", "w"])
    model = TR.svm_fit(train, reg=1.0 / (c * n), weight="w", max_iter=500, tol=1e-10)
    w = model.coefficients.toArray()
    b = model.intercept
    primal = w @ w / 2 + c * np.sum(a * np.maximum(0.0, 1 - s * (x @ w + b)))
    assert primal == pytest.approx(dual, rel=2e-3)
