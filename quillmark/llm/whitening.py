"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Spark sums the covariance of the distinct vectors. It is a small square matrix (as wide as a
vector is long), whose leading eigenvectors are found here: Householder reflections make the
matrix tridiagonal, counting sign changes brackets each eigenvalue until it is exact to the
last bit, and inverse iteration gives the vectors, made orthogonal to each other within
clusters of close eigenvalues. The components then go to every task, which projects its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir
from .columns import add_columns

#: Steps to one unit; whole numbers make the sums exact in any order.
GRID = 256


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: their number, sums, components and identity error.

    ``sums`` holds Python integers, as a sum of many vectors can exceed 64 bits.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened coordinates of each row."""
        return centred(vectors, self.n, self.sums) @ self.components.T / np.sqrt(self.eigenvalues)


def on_grid(vector: Column | str) -> Column:
    """Each entry as the whole number of steps below it; null where the vector or an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return vectors - sums.astype(float) / n


def summed_products(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of ``rows_of(vectors)``, added up in tasks first and then entry row by entry row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = rows_of(matrix(batch.column(0), width))
            total = total + rows.T @ rows
        if np.ndim(total):
            size = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)),
                 pa.array(total.ravel())], names=["i", "j", "value"])

    entries = vectors.select("x").mapInArrow(run, "i long, j long, value double")
    found = entries.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    square = np.zeros((int(found.i.max()) + 1,) * 2)
    square[found.i, found.j] = found.value
    return (square + square.T) / 2


def fit(vectors: DataFrame, column: str, count: int = 4) -> Whitening | None:
    """Learn ``count`` components from the distinct vectors of ``column``, whole numbers as ``on_grid`` gives them.

    Null vectors are left out and shorter ones end in zeros. Components without variance are
    left out, too. None if there is no vector. What reaches this process is as large as the
    square of a vector's length, however many vectors there are.
    """
    spark = vectors.sparkSession
    known = vectors.filter(F.col(column).isNotNull()).select(F.col(column).alias("x")).distinct()
    known = materialize(spark, known, f"{run_dir(spark, 'whitening')}/distinct")
    n, width = known.agg(F.count("x"), F.max(F.size("x"))).first()
    if not n:
        return None
    places = known.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    exact = {r.place: int(r.total) for r in places.agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()}
    sums = np.array([exact.get(k, 0) for k in range(width)], object)
    if not width:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    covariance = summed_products(known, width, lambda x: centred(x, n, sums)) / n
    values, components = leading_eigenvectors(covariance, min(count, width))
    found = Whitening(n, sums, components, values, float(np.trace(covariance)), 0.0)
    if not len(values):
        return found
    error = summed_products(known, width, found.project) / n - np.eye(len(values))
    return replace(found, identity_error=float(np.abs(error).max()))


def tridiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead there."""
    a, mirrors = square.copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, shift: float, tiny: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the shifted matrix (Sturm's count)."""
    below, pivot = 0, 1.0
    for k, value in enumerate(diagonal):
        pivot = value - shift - (beside[k - 1] ** 2 / pivot if k else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def leading_eigenvectors(square: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out.
    """
    size = len(square)
    diagonal, beside, mirrors = tridiagonal(square)
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    lowest, highest = float((diagonal - reach).min()), float((diagonal + reach).max())
    scale = max(abs(lowest), abs(highest))
    if scale == 0:
        return np.zeros(0), np.zeros((0, size))
    tiny, precision = scale * np.finfo(float).tiny ** 0.5, scale * np.finfo(float).eps
    values = []
    for rank in range(1, count + 1):
        low, high = lowest - precision, highest + precision
        while low < (middle := (low + high) / 2) < high and high - low > precision / 4:
            if count_below(diagonal, beside, middle, tiny) > size - rank:
                high = middle
            else:
                low = middle
        values.append((low + high) / 2)
    values = [v for v in values if v > precision * size * 4]

    vectors, start = [], np.random.default_rng(0)
    full = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    for k, value in enumerate(values):
        # Close eigenvalues: shift each a little further, and keep its vector orthogonal to the others.
        near = [j for j in range(k) if values[j] - value < 1e-3 * scale]
        shifted = full - (value - precision * 2 * len(near)) * np.eye(size)
        shifted[np.diag_indices(size)] += precision / 8
        vector = start.standard_normal(size)
        for _ in range(5):
            for _ in range(2):
                for j in near:
                    vector -= (vectors[j] @ vector) * vectors[j]
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
        for j in near:
            vector -= (vectors[j] @ vector) * vectors[j]
        vectors.append(vector / np.linalg.norm(vector))
    components = np.array(vectors).reshape(len(values), size)
    for k in range(len(mirrors) - 1, -1, -1):
        components[:, k + 1:] -= 2 * np.outer(components[:, k + 1:] @ mirrors[k], mirrors[k])
    return np.array(values), components


def squared_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum of (n * x - sum)**2 of each row, exactly; null beyond a 64-bit integer."""
    largest = n * max(int(np.abs(vectors).max(initial=0)), 1) + max(abs(int(s)) for s in sums)
    if largest ** 2 * len(sums) < 2**63:
        return ((vectors * n - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    totals = ((vectors.astype(object) * n - sums) ** 2).sum(axis=1).tolist()
    return [t if t < 2**63 else None for t in totals]


def with_whitened(df: DataFrame, column: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """``df`` with ``out``, the vector's projections, and ``deviation``, its exact distance from the mean.

    ``column`` holds vectors as ``on_grid`` gives them; rows where it is null get nulls. Columns
    called ``out`` or ``deviation`` are replaced.
    """
    width, place = len(model.sums), df.columns.index(column)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = batch.column(place)
        given = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened, deviation = [None] * len(vectors), [None] * len(vectors)
        if given.any():
            rows = matrix(vectors.filter(pa.array(given)), width)
            found = zip(np.flatnonzero(given), model.project(rows).tolist() if width else [[]] * len(rows),
                        squared_deviations(rows, model.n, model.sums) if width else [0] * len(rows), strict=True)
            for row, projected, squares in found:
                whitened[row], deviation[row] = projected, squares
        return [pa.array(whitened, pa.list_(pa.float64())), pa.array(deviation, pa.int64())]

    return add_columns(df, f"{out} array<double>, deviation long", columns)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each usable embedding's projection on the four leading components, with how much they explain."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", on_grid("embedding").alias("x"))
    rows = rows.filter("x is not null")
    model = fit(rows, "x")
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], empty)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues]).cast("array<double>")
    return (with_whitened(rows, "x", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
