"""Removal of byte strings that occur earlier, by a distributed merge sort of suffixes.

Suffixes are taken at anchors only: of every ``size`` consecutive bytes, the 32-byte run of
the smallest hash. Equal strings have equal anchors at the same offset, so nothing is lost,
and anchors whose run occurs once are left out. Tasks sort their suffixes into runs and send
them front-coded, each without the prefix it shares with the one before. The receiving task
combines runs with a loser tree that keeps the common prefixes and never compares them
again. Suffixes that end up side by side then show which strings occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir
from .phrases import runs_of
from .recurring import contains, deal_for, map_with_found, recurring_hashes, with_group
from .words import byte_windows

RUN = 32
SUFFIXES = ("part int, shared binary, tail_sizes binary, tails binary, left_sizes binary, lefts binary, places binary, "
            "known binary")


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the smallest runs in every ``size`` bytes of ``text``."""
    hashes = byte_windows(np.frombuffer(text, np.uint8), RUN)
    width = size - RUN + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    return chosen, hashes[chosen]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes are equal, of which ``known`` are known to be."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    while high - known > 1:
        middle = (known + high) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle
    return known


def merge_runs(runs: list[Iterator[tuple[bytes, int, object]]]) -> Iterator[tuple[bytes, int, object]]:
    """Merge sorted runs of (string, prefix shared with the one before, payload) into one such run.

    Inner nodes of the tree hold losers. Each waiting string knows the prefix that it shares
    with the last winner: the longer one comes first, and only equal ones compare further.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    heads = [h and [h[0], 0, h[2]] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix that it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if x[1] != y[1]:
            return (a, b) if x[1] > y[1] else (b, a)
        shared = common_prefix(x[0], y[0], x[1])
        first, last = (a, b) if x[0][shared:shared + 1] <= y[0][shared:shared + 1] else (b, a)
        heads[last][1] = shared
        return first, last

    winners = list(range(size))
    for level in range(size.bit_length() - 1):
        width = size >> (level + 1)
        pairs = [play(winners[2 * k], winners[2 * k + 1]) for k in range(width)]
        winners = [w for w, _ in pairs]
        losers[width:2 * width] = [x for _, x in pairs]
    best = winners[0]
    while heads[best] is not None:
        yield tuple(heads[best])
        new = next(runs[best], None)
        heads[best] = new and list(new)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def pack_run(part: int, rows: list[tuple[bytes, bytes, tuple]]) -> tuple:
    """One front-coded row of SUFFIXES from sorted (suffix, left context, place) of one group of documents.

    Of equal suffixes with equal left contexts only the earliest is sent. The others occur
    earlier as a whole, so just their ends travel along: copies of one text stay small.
    """
    before, shared, tails, lefts, places, known = b"", [], [], [], [], []
    left_before = None
    for suffix, left, place in rows:
        if suffix == before and left == left_before:
            if place != places[-1]:
                known.append((place[2], place[3] - len(left), place[3] + len(suffix)))
            continue
        shared.append(common_prefix(before, suffix))
        tails.append(suffix[shared[-1]:])
        lefts.append(left)
        places.append(place)
        before, left_before = suffix, left
    return (part, np.array(shared, np.uint16).tobytes(), np.array([len(t) for t in tails], np.uint16).tobytes(),
            b"".join(tails), np.array([len(x) for x in lefts], np.uint16).tobytes(), b"".join(lefts),
            np.array(places, np.int64).tobytes(), np.array(known, np.int64).tobytes())


def unpack_run(row: dict) -> Iterator[tuple[bytes, int, tuple]]:
    before, tail, left = b"", 0, 0
    shared, tails, lefts = (np.frombuffer(row[c], np.uint16).tolist() for c in ("shared", "tail_sizes", "left_sizes"))
    places = np.frombuffer(row["places"], np.int64).reshape(-1, 4).tolist()
    for prefix, n, m, place in zip(shared, tails, lefts, places, strict=True):
        before = before[:prefix] + row["tails"][tail:tail + n]
        yield before, prefix, (row["lefts"][left:left + m], place)
        tail, left = tail + n, left + m


def earlier_strings(rows: list[tuple[bytes, int, tuple]], size: int) -> np.ndarray:
    """group, row, start and end of what occurs earlier, for sorted (suffix, shared prefix, (left context, place)).

    A string of ``size`` bytes that starts ``back`` bytes before its anchor is equal to another
    if the suffixes share the rest and the left contexts end in the same ``back`` bytes. For
    each ``back`` the suffixes fall into classes of equal strings; all but the earliest of a
    class are found. One suffix's strings all hold its anchor, so they are one span.
    """
    places = np.array([place for _, _, (_, place) in rows], np.int64).reshape(-1, 4)
    if len(rows) < 2:
        return places[:0]
    prefix, length = (np.array([r[1] if k else len(r[0]) for r in rows]) for k in (1, 0))
    by_age = np.lexsort(places[:, :0:-1].T)
    age = np.zeros(len(rows), np.int64)
    age[by_age[1:]] = np.cumsum((np.diff(places[by_age, 1:], axis=0) != 0).any(axis=1))

    width = size - RUN
    lefts = [left[::-1] for _, _, (left, _) in rows]
    left_length = np.array([len(x) for x in lefts])
    by_left = np.array(sorted(range(len(rows)), key=lefts.__getitem__))
    padded = np.frombuffer(b"".join(lefts[k].ljust(width + 1, b"\0") for k in by_left), np.uint8).reshape(-1, width + 1)
    differ = padded[1:] != padded[:-1]
    differ[:, width] = True
    left_prefix = np.concatenate([[0], differ.argmax(axis=1)])

    least, most = np.full(len(rows), size), np.full(len(rows), -1)
    left_class = np.zeros(len(rows), np.int64)
    for back in range(width + 1):
        able = by_age[((length >= size - back) & (left_length >= back))[by_age]]
        left_class[by_left] = np.cumsum(left_prefix < back)
        same = (np.cumsum(prefix < size - back) * (len(rows) + 1) + left_class)[able]
        order = np.argsort(same, kind="stable")
        able, same = able[order], same[order]
        first = np.flatnonzero(np.diff(same, prepend=-1))
        oldest = np.repeat(age[able[first]], np.diff(first, append=len(able)))
        again = able[age[able] > oldest]
        least[again] = np.minimum(least[again], back)
        most[again] = back
    found = np.flatnonzero(most >= 0)
    group, _, row, at = places[found].T
    return np.column_stack([group, row, at - most[found], at + size - least[found]])


def merge_part(rows: pa.Table, size: int) -> pa.Table:
    """grp and found (packed row, start and end) of the strings that occur earlier, from runs of one part."""
    runs = rows.to_pylist()
    spans = earlier_strings(list(merge_runs([unpack_run(r) for r in runs])), size)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    groups, starts = np.unique(spans[:, 0], return_index=True)
    found = [(g, x[:, 1:].tobytes()) for g, x in zip(groups.tolist(), np.split(spans, starts[1:]))]
    found += [(np.frombuffer(r["places"], np.int64, 1)[0], r["known"]) for r in runs if r["known"]]
    return pa.table({"grp": pa.array([g for g, _ in found], pa.int32()), "found": pa.array([x for _, x in found], pa.binary())})


def without_repeats(docs: DataFrame, size: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes, n_removed, n_spans and kept (binary): each text less every string of ``size`` bytes that occurs earlier.

    Earlier means under a smaller key, or further to the front of the same text; the first
    occurrence stays. Null texts are empty and a null key comes first. Rows equal in key and
    text are one document and get equal results; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    deal = deal_for(docs, "text", 0.03)
    parts = np.uint64(1 + deal.groups * 4)
    docs = with_group(docs.withColumn("row", F.xxhash64("key", "text")), deal)
    repeated = recurring_hashes(docs, "text", lambda t: anchors(t, size)[1], deal)

    def sort(batch: pa.RecordBatch, known: np.ndarray) -> pa.RecordBatch:
        by_part: dict[int, list] = {}
        names = [batch.schema.get_field_index(c) for c in ("grp", "key", "row", "text")]
        columns = [batch.column(k) for k in names]
        for group, own, row, value in zip(*(c.to_pylist() for c in columns[:3]), columns[3].cast(pa.binary()), strict=True):
            value = value.as_py() or b""
            at, hashes = anchors(value, size)
            again = contains(known, hashes)
            for a, part in zip(at[again].tolist(), ((hashes[again] >> np.uint64(16)) % parts).tolist(), strict=True):
                by_part.setdefault(part, []).append(
                    (value[a:a + size], value[max(0, a - size + RUN):a], (group, -2**63 if own is None else own, row, a)))
        runs = [pack_run(part, sorted(rows)) for part, rows in by_part.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in runs], pa.int32() if not k else pa.binary()) for k in range(8)],
            names=[c.split()[0] for c in SUFFIXES.split(", ")])

    suffixes = map_with_found(docs, repeated, sort, SUFFIXES)
    strings = suffixes.groupBy("part").applyInArrow(lambda rows: merge_part(rows, size), "grp int, found binary")
    strings = materialize(spark, strings, run_dir(spark, "repeated_strings"))

    def by_row(packed: np.ndarray) -> np.ndarray:
        table = packed.view(np.int64).reshape(-1, 3)
        return table[np.argsort(table[:, 0], kind="stable")]

    def cut(batch: pa.RecordBatch, spans: np.ndarray) -> pa.RecordBatch:
        rows = []
        own = batch.column(batch.schema.get_field_index("row")).to_numpy()
        texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        edges = zip(np.searchsorted(spans[:, 0], own), np.searchsorted(spans[:, 0], own, "right"), strict=True)
        for value, (a, b) in zip(texts, edges, strict=True):
            value = value.as_py() or b""
            change = np.zeros(len(value) + 1, np.int64)
            np.add.at(change, spans[a:b, 1], 1)
            np.add.at(change, spans[a:b, 2], -1)
            gone = np.cumsum(change)[:-1] > 0
            rows.append((len(value), int(gone.sum()), len(runs_of(gone)), np.frombuffer(value, np.uint8)[~gone].tobytes()))
        return pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("key")),
             *[pa.array([r[k] for r in rows], pa.binary() if k == 3 else pa.int64()) for k in range(4)]],
            names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["key"].dataType.simpleString()
    return map_with_found(docs, strings, cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary",
                          by_row).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document occur earlier, in how many spans, and a digest of the rest."""
    rows = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
