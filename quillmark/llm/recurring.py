"""Which hashes occur at two places or more in a corpus, told to the documents that hold them.

Documents are dealt into groups by a hash of their row. Hashes travel as packed arrays,
eight bytes each, to the part of the hash space they belong to, and those found more than
once travel back to the groups they came from. Copies within one batch are merged before
they are sent, so a passage found everywhere does not flood its part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a group, and hashes in a part.
GROUP_BYTES, PART_HASHES = 6 << 20, 4 << 20


@dataclass(frozen=True)
class Deal:
    """How many groups of documents and parts of the hash space there are; both grow with the corpus."""

    groups: int
    parts: int


def deal_for(docs: DataFrame, text: str, hashes_per_byte: float) -> Deal:
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return Deal(1 + size // GROUP_BYTES, 1 + int(size * hashes_per_byte) // PART_HASHES)


def with_group(docs: DataFrame, deal: Deal) -> DataFrame:
    """``docs`` with column grp, a hash of the whole row."""
    columns = [c for c, kind in docs.dtypes if not kind.startswith("map")]
    return docs.withColumn("grp", F.pmod(F.xxhash64(*columns), F.lit(deal.groups)).cast("int"))


def recurring_hashes(docs: DataFrame, text: str, hashes: Callable[[bytes], np.ndarray], deal: Deal) -> DataFrame:
    """grp and found: packed hashes that occur at least twice in all of ``docs`` and at least once in the group.

    A group may have several rows. ``docs`` has column grp.
    """
    parts = np.uint64(deal.parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            rows = []
            for group, arrays in waiting.items():
                found, n = np.unique(np.concatenate(arrays), return_counts=True)
                part = (found >> np.uint64(20)) % parts
                order = np.argsort(part, kind="stable")
                found, n, part = found[order], n[order], part[order]
                edges = np.searchsorted(part, np.arange(deal.parts + 1))
                for k in np.flatnonzero(np.diff(edges)):
                    own, many = found[edges[k]:edges[k + 1]], n[edges[k]:edges[k + 1]] > 1
                    rows.append((k, group, own[~many].tobytes(), own[many].tobytes()))
            waiting.clear()
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(kinds)],
                                              names=["part", "grp", "once", "more"])

        for batch in batches:
            for group, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                found = hashes(value.as_py() or b"")
                if len(found):
                    waiting.setdefault(group, []).append(found)
                    size += len(found)
                if size > PART_HASHES:
                    yield flush()
                    size = 0
        yield flush()

    def meet(rows: pa.Table) -> pa.Table:
        groups = np.repeat(rows.column("grp").to_numpy(), 2)
        arrays = [np.frombuffer(x.as_py(), np.uint64) for pair in zip(rows.column("once"), rows.column("more"), strict=True)
                  for x in pair]
        sizes = np.array([len(a) for a in arrays])
        found = np.concatenate(arrays)
        _, at = np.unique(found, return_inverse=True)
        weight = np.repeat(np.tile([1, 2], len(rows)), sizes)
        again = np.bincount(at, weight)[at] > 1
        found, groups = found[again], np.repeat(groups, sizes)[again]
        order = np.argsort(groups, kind="stable")
        found, groups = found[order], groups[order]
        names, starts = np.unique(groups, return_index=True)
        return pa.table({"grp": pa.array(names, pa.int32()),
                         "found": pa.array([np.unique(x).tobytes() for x in np.split(found, starts[1:])][:len(names)],
                                           pa.binary())})

    sent = docs.select("grp", text).mapInArrow(send, "part int, grp int, once binary, more binary")
    return sent.groupBy("part").applyInArrow(meet, "grp int, found binary")


def map_with_found(docs: DataFrame, found: DataFrame, function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
                   schema: str, prepare: Callable[[np.ndarray], np.ndarray] = np.unique) -> DataFrame:
    """``function`` over batches of each group's documents, with what was found for the group.

    The packed numbers found for a group come before its documents, which then stream
    through; ``prepare`` gets all of a group's numbers once, and by default sorts them.
    """
    names = docs.columns
    told = found.select(F.col("grp"), "found", *[F.lit(None).cast(docs.schema[c].dataType).alias(c)
                                                 for c in names if c != "grp"])
    rows = docs.withColumn("found", F.lit(None).cast("binary")).select("grp", "found", *[c for c in names if c != "grp"])
    dealt = (rows.withColumn("later", F.lit(1)).union(told.withColumn("later", F.lit(0)))
             .repartition("grp").sortWithinPartitions("grp", "later"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, known, ready = None, [], None
        for batch in batches:
            groups = batch.column(0).to_numpy()
            later = batch.column(batch.num_columns - 1).to_numpy()
            edges = [0, *(np.flatnonzero((np.diff(groups) != 0) | (np.diff(later) != 0)) + 1), len(groups)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if groups[a] != group:
                    group, known, ready = groups[a], [np.zeros(0, np.uint64)], None
                if not later[a]:
                    known += [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(1)[a:b]]
                else:
                    ready = prepare(np.concatenate(known)) if ready is None else ready
                    yield function(batch.slice(a, b - a), ready)

    return dealt.mapInArrow(run, schema)


def contains(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(wanted), bool)
    return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted
