"""Components, projections and exact deviations against NumPy on the same vectors."""

import math
import os

import numpy as np
import pytest

from quillmark.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenvectors(size):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((200, size)) * np.geomspace(100, 1, size)
    square = np.cov(rows.T).reshape(size, size)
    values, vectors = whitening.leading_eigenvectors(square, min(4, size))
    want = np.linalg.eigvalsh(square)[::-1][:4]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(square @ vectors.T, vectors.T * values, atol=1e-11 * want[0])


def test_equal_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((30, 30)))
    for spread in ([5.0] * 3 + [1.0] * 27, [5.0, 5.0 - 1e-12, 5.0 - 1e-9] + [1.0] * 27, [1.0] * 30):
        square = turn @ np.diag(spread) @ turn.T
        values, vectors = whitening.leading_eigenvectors((square + square.T) / 2, 4)
        assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
        assert np.allclose(square @ vectors.T, vectors.T * values, atol=1e-12)
    assert len(whitening.leading_eigenvectors(np.zeros((5, 5)), 4)[0]) == 0
    assert len(whitening.leading_eigenvectors(np.ones((5, 5)), 4)[0]) == 1


def check(rows, found):
    """Compare with the same figures from all vectors held at once."""
    usable = {r.vec_id: [math.floor(256 * float(c)) for c in r.embedding] for r in rows
              if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    known = np.array(sorted(set(map(tuple, usable.values()))))
    n, sums = len(known), known.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(known.T, bias=True))
    values, vectors = values[::-1], vectors.T[::-1]
    assert len(found) == 4 * len(usable)
    signs = {}
    for r in found:
        x, k = np.array(usable[r.vec_id]), r.component - 1
        want = (x - sums / n) @ vectors[k] / np.sqrt(values[k])
        if abs(want) > 1e-3:
            signs.setdefault(k, np.sign(want * r.whitened))
            assert abs(signs[k] * r.whitened - want) < 1e-8
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-8


def test_stored_embeddings(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        if os.path.exists(path):
            check(spark.read.parquet(f"{path}/embeddings.parquet").collect(),
                  whitening.embedding_components(spark, path).collect())


def test_odd_vectors(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(k, draw.standard_normal(6).tolist(), k) for k in range(50)]
    rows += [(k, [0.5] * 6, 0) for k in range(50, 90)]
    unusable = [(90, None, 1), (91, [0.0, None], 1), (92, [float("nan")] * 6, 1), (93, [float("-inf")] * 6, None)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>, deviation int")
    table.write.parquet(f"{tmp_path}/odd/embeddings.parquet")
    check(table.collect(), whitening.embedding_components(spark, f"{tmp_path}/odd").collect())
    for name, kept in (("none", "false"), ("unusable", "vec_id >= 90"), ("one", "vec_id = 50")):
        table.filter(kept).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.embedding_components(spark, f"{tmp_path}/{name}").collect() == []


def test_short_and_large_vectors(spark):
    rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [10**9, 0, 0]), (5, None)]
    table = spark.createDataFrame(rows, "id long, x array<bigint>")
    model = whitening.fit(table, "x")
    assert model.n == 4 and list(model.sums) == [10**9 + 5, 2, 3]
    found = {r.id: r for r in whitening.with_whitened(table, "x", model).collect()}
    assert found[2].deviation == (16 - 10**9 - 5) ** 2 + 4 + 9
    assert found[4].deviation == (3 * 10**9 - 5) ** 2 + 4 + 9 if (3 * 10**9 - 5) ** 2 < 2**63 else found[4].deviation is None
    assert found[5].whitened is None and found[5].deviation is None
