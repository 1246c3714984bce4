"""Dense linear algebra on Arrow batches of sparse rows, inside executor tasks.

A sparse row is (term_ids, weights) with 1-based, ascending term ids. Tasks read
their rows as Arrow batches (``mapInArrow``), turn a few hundred rows at a time
into a dense block, and multiply it with a model-sized weight matrix that the
closure carries. Memory per task is bounded by the block size times the width,
whatever the partition size, and only scores (or gradient sums) leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_ROWS = 512


def csr_parts(batch: pa.RecordBatch, ids: str = "term_ids",
              values: str = "weights") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(indptr, 0-based column indices, values) of a batch's sparse rows."""
    t = batch.column(batch.schema.get_field_index(ids))
    w = batch.column(batch.schema.get_field_index(values))
    t_off = t.offsets.to_numpy()
    w_off = w.offsets.to_numpy()
    cols = t.values.to_numpy(zero_copy_only=False)[t_off[0]:t_off[-1]].astype(np.int64) - 1
    vals = w.values.to_numpy(zero_copy_only=False)[w_off[0]:w_off[-1]].astype(np.float64)
    return (t_off - t_off[0]).astype(np.int64), cols, vals


def dense_block(indptr: np.ndarray, cols: np.ndarray, vals: np.ndarray,
                start: int, stop: int, width: int) -> np.ndarray:
    """Rows start..stop-1 as a dense (rows, width) float64 array."""
    lo, hi = indptr[start], indptr[stop]
    out = np.zeros((stop - start, width))
    counts = np.diff(indptr[start:stop + 1])
    rows = np.repeat(np.arange(stop - start), counts)
    out[rows, cols[lo:hi]] = vals[lo:hi]
    return out


#: Row starts, 0-based columns and values of some sparse rows.
SparseBlock = tuple[np.ndarray, np.ndarray, np.ndarray]


def sparse_block(indptr: np.ndarray, cols: np.ndarray, vals: np.ndarray, start: int, stop: int) -> SparseBlock:
    """Rows start..stop-1 as they are."""
    lo, hi = indptr[start], indptr[stop]
    return indptr[start:stop + 1] - lo, cols[lo:hi], vals[lo:hi]


def times(block: SparseBlock, matrix: np.ndarray) -> np.ndarray:
    """The rows times a dense (width, models) matrix; the work follows the rows' own terms."""
    indptr, cols, vals = block
    out = np.zeros((len(indptr) - 1, matrix.shape[1]))
    filled = np.flatnonzero(np.diff(indptr))
    if len(filled):
        out[filled] = np.add.reduceat(vals[:, None] * matrix[cols], indptr[filled], axis=0)
    return out


def transposed_times(block: SparseBlock, matrix: np.ndarray, width: int) -> np.ndarray:
    """The transposed rows times a dense (rows, models) matrix."""
    indptr, cols, vals = block
    rows = np.repeat(np.arange(len(indptr) - 1), np.diff(indptr))
    return np.stack([np.bincount(cols, vals * column[rows], width) for column in matrix.T], axis=1)


def _list_column(matrix: np.ndarray) -> pa.Array:
    n, m = matrix.shape
    offsets = pa.array((np.arange(n + 1) * m).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1), pa.float64()))


def block_scores(df: DataFrame, weights: np.ndarray, keep: Sequence[str],
                 group: str | None = None, out: str = "scores") -> DataFrame:
    """``keep`` columns plus ``out``: array of x . weights[g, m] for every model m.

    ``weights`` has shape (G, M, width); a row uses the G-slice named by its
    ``group`` column (0 when no group column is given). The matrix is model-sized
    (bounded by the grid and the vocabulary, not by the data), so it travels in
    the task closure.
    """
    w3 = np.asarray(weights, dtype=np.float64)
    if w3.ndim == 2:
        w3 = w3[None, :, :]
    n_models = w3.shape[1]
    keep = list(keep)
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    wt = np.ascontiguousarray(np.transpose(w3, (0, 2, 1)))  # (G, d, M)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            indptr, cols, vals = csr_parts(batch)
            if group is None:
                g = np.zeros(n, dtype=np.int64)
            else:
                g = batch.column(batch.schema.get_field_index(group)).to_numpy(
                    zero_copy_only=False).astype(np.int64)
            res = np.zeros((n, n_models))
            for start in range(0, n, BLOCK_ROWS):
                stop = min(n, start + BLOCK_ROWS)
                block = sparse_block(indptr, cols, vals, start, stop)
                gb = g[start:stop]
                for gi in np.unique(gb):
                    sel = np.nonzero(gb == gi)[0]
                    res[start + sel] = times(block, wt[gi])[sel]
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(arrays + [_list_column(res)], names=keep + [out])

    return df.select(*dict.fromkeys(keep + ["term_ids", "weights"] + ([group] if group else []))).mapInArrow(run, schema)
