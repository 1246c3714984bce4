"""The prefix tree of conversations: which openings are shared, by whom, and what sharing saves.

Every turn gets a digest of the conversation up to it, so a conversation is a row of digests
and conversations with a common opening stand side by side once the rows are sorted. Sorted
rows are cut into blocks. In a block, the lengths of the openings that neighbours share (their
longest common prefixes) go into a sparse table of range minima; each opening then finds how
far it reaches to the left and to the right by two binary searches of its own. Openings that
reach over the edge of a block are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir

ID = 16
#: A turn in a key: the digest of the conversation up to it, and the bytes of its text.
STEP = np.dtype([("id", f"V{ID}"), ("size", ">i8")])
#: Turns after which a block is closed, however few its conversations.
BLOCK_TURNS = 1 << 18
ROOT = bytes(ID)

PARTS = ("block string, node binary, depth long, parent binary, parent_conv_id long, whole boolean, whole_parent boolean, "
         "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and key, the steps of the conversation one after another.

    Only digests of texts are shuffled. A conversation's turns are read in order and only
    its key, 24 bytes a turn, is held.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(True).alias("said"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), digest.alias("digest"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(False).alias("said")), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, key = None, ROOT, bytearray()
        for batch in batches:
            done = []
            for conv_id, said, _, role, text, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv_id != current:
                    done += [(current, bytes(key))] if current is not None else []
                    current, last, key = conv_id, ROOT, bytearray()
                if said:
                    last = blake2b(last + text + role.encode(), digest_size=ID).digest()
                    key += last + size.to_bytes(8, "big")
            yield keys(done)
        yield keys([(current, bytes(key))] if current is not None else [])

    def keys(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.binary())], names=["conv_id", "key"])

    return rows.mapInArrow(run, "conv_id long, key binary")


def sorted_blocks(sequences: DataFrame, block_rows: int) -> DataFrame:
    """Distinct keys in order, in blocks of ``block_rows``: run, block, previous key, and the keys, counts and smallest ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, previous, waiting, size = TaskContext.get().partitionId(), 0, None, [], 0

        def close() -> pa.RecordBatch:
            keys, counts, firsts = zip(*waiting, strict=True)
            values = [number, block, previous, keys[-1], keys, counts, firsts]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()),
                     pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)],
                                              names=["run", "block", "previous", "last", "keys", "counts", "firsts"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append(row)
                size += len(row[0]) // STEP.itemsize + 1
                if len(waiting) >= block_rows or size >= BLOCK_TURNS:
                    yield close()
                    block, previous, waiting, size = block + 1, row[0], [], 0
        if waiting:
            yield close()

    ordered = sequences.select("key", "n", "first").repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "run long, block long, previous binary, last binary, "
                                   "keys array<binary>, counts array<long>, firsts array<long>")


class RangeMinimum:
    """Minima of any range of an array, from a table of the minima of all runs of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of values[start:end] for each pair; no range may be empty."""
        level = np.frexp(end - start)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k, minima in enumerate(self.levels):
            here = np.flatnonzero(level == k)
            found[here] = np.minimum(minima[start[here]], minima[end[here] - (1 << k)])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from ``start`` on (or before it) are at least ``least``, by binary search."""
        place = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            minima = self.levels[k]
            at = place if forward else place - (1 << k)
            inside = (at >= 0) & (at < len(minima))
            inside[inside] = minima[at[inside]] >= least[inside]
            place[inside] += (1 << k) if forward else -(1 << k)
        return np.abs(place - start)


def common_steps(a: bytes, b: bytes) -> int:
    """The number of steps with which both keys begin."""
    n = min(len(a), len(b)) // STEP.itemsize
    x, y = (np.frombuffer(k, np.uint8, n * STEP.itemsize).reshape(n, STEP.itemsize) for k in (a, b))
    different = np.flatnonzero((x != y).any(axis=1))
    return int(different[0]) if len(different) else n


def block_nodes(previous: bytes | None, keys: list[bytes], counts: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    """Every opening in a block of sorted distinct keys, with its figures within the block.

    An opening that comes from the block before adds only what is new here, so that the
    figures of its parts can be summed. ``whole`` says that no other block can hold a part.
    """
    rows = len(keys)
    lengths = np.array([len(k) // STEP.itemsize for k in keys], np.int64)
    shared = np.array([-1 if previous is None else common_steps(previous, keys[0])]
                      + [common_steps(a, b) for a, b in zip(keys, keys[1:], strict=False)], np.int64)
    extends = np.concatenate([[previous is not None and shared[0] * STEP.itemsize == len(previous)],
                              shared[1:] == lengths[:-1]])
    steps = np.frombuffer(b"".join(keys), STEP)
    begin = np.cumsum(lengths) - lengths
    size = np.concatenate([[0], np.cumsum(steps["size"].astype(np.int64))])

    # The openings: all those of the first key, and of each other key those that its neighbour lacks.
    lowest = np.where(np.arange(rows) == 0, 0, shared + 1)
    number = lengths - lowest + 1
    offset = np.cumsum(number) - number
    row = np.repeat(np.arange(rows), number)
    depth = np.arange(len(row)) - offset[row] + lowest[row]

    table, least = RangeMinimum(shared), RangeMinimum(firsts)

    def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First key, and the one after the last, that begin as ``row`` does up to ``depth``."""
        left = row - table.reach(row + 1, depth, forward=False)
        return np.maximum(left, 0), row + 1 + table.reach(row + 1, depth, forward=True)

    start, end = extent(row, depth)
    parent_start, parent_end = extent(row, np.maximum(depth - 1, 0))
    continued = (start == 0) & (shared[0] >= depth)
    inner = np.where(continued, start, start + 1)

    def total(values: np.ndarray, start: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[start]

    own = size[begin + lengths] - size[begin]
    before = size[begin[row] + np.maximum(depth - 1, 0)] - size[begin[row]]
    n_convs = total(counts, start)
    new = own - (size[begin + np.maximum(shared, 0)] - size[begin])
    distinct = total(new, inner) + np.where(continued, 0, own[start] - before)
    begun = np.flatnonzero((depth > 0) & ~continued)
    parent = offset[parent_start] + np.maximum(depth - 1, 0) - lowest[parent_start]

    ids = np.full(len(row), np.void(ROOT), f"V{ID}")
    parents = ids.copy()
    ids[depth > 0] = steps["id"][(begin[row] + depth - 1)[depth > 0]]
    parents[depth > 1] = steps["id"][(begin[row] + depth - 2)[depth > 1]]
    return {
        "node": ids, "depth": depth, "parent": parents, "parent_conv_id": least.of(parent_start, parent_end),
        "whole": (start > 0) & (end < rows), "whole_parent": (parent_start > 0) & (parent_end < rows),
        "conv_id": least.of(start, end), "n_convs": n_convs,
        "n_children": np.bincount(parent[begun], minlength=len(row)),
        "n_leaves": end - start - total(extends.astype(np.int64), inner),
        "saved_tokens": total(counts * own, start) - n_convs * before - distinct,
    }


def prefix_parts(blocks: DataFrame) -> DataFrame:
    """The openings of each block, with the columns of ``PARTS``."""
    names = [field.split()[0] for field in PARTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, previous, keys, counts, firsts = (c[row] for c in batch.columns)
                found = block_nodes(previous.as_py(), keys.as_py(), *(v.values.to_numpy() for v in (counts, firsts)))
                n = len(found["depth"])
                columns = {"block": pa.array([block.as_py()] * n, pa.string())}
                for name, values in found.items():
                    if values.dtype.kind == "V":
                        fixed = pa.Array.from_buffers(pa.binary(ID), n, [None, pa.py_buffer(values.tobytes())])
                        columns[name] = fixed.cast(pa.binary())
                    else:
                        columns[name] = pa.array(values)
                yield pa.RecordBatch.from_arrays([columns[c] for c in names], names=names)

    return blocks.select("block", "previous", "keys", "counts", "firsts").mapInArrow(run, PARTS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                block_rows: int = 8192) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of all openings, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``conversations``
    may name more conv_ids, which count even if they have no turn. Turns are ordered by turn
    (null first), then role and a digest of the text; repeated rows stay, null roles and texts
    count as empty, and turns without a conv_id belong to no conversation. Without
    conversations both tables are empty.

    A node is the opening that some conversations share: node (its digest, zeros for the
    root), depth in turns, conv_id (the smallest of its conversations), parent and
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children
    in its subtree, itself included) and saved_tokens, the bytes of text that need not be
    read again if each node of its subtree is read once. The second table has conv_id and node.

    Copies of a conversation are counted before the sort, so that any number of them is one
    row there. A node's parts meet by its digest: a few for each block and turn.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix_tree")
    keys = materialize(spark, conversation_keys(turns, conversations), f"{folder}/keys")
    sequences = keys.groupBy("key").agg(F.count("key").alias("n"), F.min("conv_id").alias("first"))
    sequences = materialize(spark, sequences, f"{folder}/sequences")
    blocks = materialize(spark, sorted_blocks(sequences, block_rows), f"{folder}/blocks")

    # A run's first block continues the run before it: one row for each task of the sort.
    ends = blocks.groupBy("run").agg(F.max_by("last", "block").alias("last"))
    ends = ends.select("run", F.lit(0).cast("long").alias("block"), F.lag("last").over(Window.orderBy("run")).alias("end"))
    linked = blocks.join(ends, ["run", "block"], "left").select(
        F.concat_ws("-", "run", "block").alias("block"), F.coalesce("previous", "end").alias("previous"),
        "keys", "counts", "firsts")
    parts = materialize(spark, prefix_parts(linked), f"{folder}/parts")

    columns = ["node", "depth", "parent", "conv_id", *TOTALS]
    cut = parts.filter("not whole")
    joined = cut.groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in TOTALS])
    joined = materialize(spark, joined, f"{folder}/joined")
    # Each block asks once for a parent that reaches over its edge, however many children it has there.
    known = cut.select("block", "node").join(joined.select("node", "conv_id"), "node")
    known = known.select("block", F.col("node").alias("parent"), F.col("conv_id").alias("joined_conv_id"))
    inner = parts.filter("whole and whole_parent").select(*columns, "parent_conv_id").unionByName(
        parts.filter("whole and not whole_parent").join(known, ["block", "parent"])
        .select(*columns, F.col("joined_conv_id").alias("parent_conv_id")))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    edge = joined.join(above, "parent", "left").select(
        *columns, F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"))
    nodes = inner.unionByName(edge).withColumn("parent", F.when(F.col("depth") > 0, F.col("parent")))
    last = F.expr(f"if(length(key) = 0, unhex(repeat('00', {ID})), "
                  f"substring(key, length(key) - {STEP.itemsize - 1}, {ID}))")
    return nodes, keys.select("conv_id", last.alias("node"))


def member_digests(ends: DataFrame, together: int = 4096) -> DataFrame:
    """node and ends_sha256, the SHA-256 of the ascending conv_ids that end there, joined by commas.

    Ids are joined into long strings where they are sorted; a node's strings are then hashed
    one after another, so that a node with any number of conversations is never held whole.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = (c.to_pylist() for c in batch.columns)
            starts = [k for k in range(len(ids)) if k == 0 or nodes[k] != nodes[k - 1] or k % together == 0]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[k] for k in starts], pa.binary()), pa.array([ids[k] for k in starts], pa.int64()),
                 pa.array(texts, pa.string())], names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            done = []
            for node, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if current is not None else []
                    current, state = node, sha256()
                state.update(ids.encode())
            yield hashes(done)
        yield hashes([(current, state.hexdigest())] if current is not None else [])

    def hashes(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    strings = ordered.mapInArrow(join, "node binary, first long, ids string")
    return (strings.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def tree_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree with ends_sha256, a digest of the conversations that end at each."""
    nodes, ends = prefix_tree(turns, conversations)
    nothing = F.lit(sha256(b"").hexdigest())
    return nodes.join(member_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", *TOTALS, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
