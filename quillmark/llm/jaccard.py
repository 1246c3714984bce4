"""Linking texts whose word shingles overlap by a given Jaccard similarity, without loss.

Two sets that are similar enough share an element among the first few of each, under any
one order of all elements. Candidates are looked up under an order that puts rare shingles
first, so that passages found in very many texts bring few together, and must then also
share first elements under further orders before their overlap is counted. Before any text moves, a pair
must also pass a comparison of how many shingles each set has in each of 256 parts of the hash space.

Texts with equal sets are one node. Inside a group of near copies not all pairs are formed:
each text is first compared with the one that it shares most with, and only texts still in different
components are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir
from .components import connected_components
from .words import mix, shingles

#: Cells of the table of approximate shingle counts, and the rows it is split into.
CELLS, PARTS = 1 << 20, 64


@dataclass(frozen=True)
class JaccardSpec:
    """``percent``: the least similarity. ``orders``: how many orders must agree on a pair."""

    words: int = 5
    percent: int = 80
    orders: int = 3
    #: Texts up to this many are looked up by a broadcast of their row ids (about 100 MB), more by shuffle.
    broadcast_rows: int = 2_000_000
    #: Comparisons with one text that a task makes before another task shares them.
    comparisons: int = 2_000

    def first(self, size: int) -> int:
        """How many first elements of a set of ``size`` must hold a shared one."""
        return size - -(-self.percent * size // 100) + 1


def add_counts(groups: DataFrame, *keys: str) -> DataFrame:
    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in rows.column("counts"))
        return pa.table({k: rows.column(k).slice(0, 1) for k in ("part", "share")} | {"counts": [total.tobytes()]})

    return groups.groupBy(*keys).applyInArrow(add, "part int, share int, counts binary")


def shingle_ranks(docs: DataFrame, text: str, spec: JaccardSpec) -> np.ndarray:
    """A commonness class for each cell of shingle hashes: 0 for the usual load, more for heavy cells.

    All shingles of all texts are counted, in a table of fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size, task = np.zeros(CELLS, np.int64), [], 0, 0
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                found = shingles(value.as_py(), spec.words)
                waiting.append(found >> np.uint64(44))
                size += len(found)
                task = (task + len(found) * 31) % 64
                if size > CELLS:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=CELLS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=CELLS)
        parts = [p.tobytes() for p in np.split(total, PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()),
                                          "share": pa.array([task] * PARTS, pa.int32()), "counts": parts})

    counted = docs.select(text).mapInArrow(count, "part int, share int, counts binary")
    rows = add_counts(add_counts(counted, "part", "share"), "part").collect()
    total = np.zeros(CELLS, np.int64)
    for r in rows:
        size = CELLS // PARTS
        total[r.part * size:(r.part + 1) * size] = np.frombuffer(r.counts, np.int64)
    return np.maximum(0, 3 * np.log2(np.maximum(total, 1) / max(1.0, total.mean()))).astype(np.uint8)


def spectrum(found: np.ndarray) -> bytes:
    """How many shingles lie in each of 256 parts of the hash space, up to 255."""
    parts = np.bincount(((found >> np.uint64(36)) & np.uint64(255)).astype(np.int64), minlength=256)
    return np.minimum(parts, 255).astype(np.uint8).tobytes()


def alike(pairs: DataFrame, nodes: DataFrame, spec: JaccardSpec) -> DataFrame:
    """The ``pairs`` (a, b) whose sets can be similar enough, judged by their spectra.

    Spectra differ by no more than the number of elements that only one of two sets has, so no link is lost.
    """
    known = nodes.groupBy("node").agg(F.any_value("spectrum").alias("spectrum"), F.any_value("size").alias("size"))
    # A set that very many are compared with is dealt out to several tasks; there are few of those.
    busy = (pairs.groupBy("b").agg(F.ceil(F.count("a") / spec.comparisons).alias("shares")).filter("shares > 1"))
    share = F.coalesce("shares", F.lit(1))
    leaders = known.join(busy.withColumnRenamed("b", "node"), "node", "left").select(
        F.col("node").alias("b"), F.explode(F.sequence(F.lit(1), share)).alias("share"),
        F.col("spectrum").alias("b_spectrum"), F.col("size").alias("b_size"))
    members = known.select(F.col("node").alias("a"), F.col("spectrum").alias("a_spectrum"), F.col("size").alias("a_size"))
    pairs = (pairs.join(busy, "b", "left").withColumn("share", F.pmod(F.xxhash64("a"), share) + 1)
             .join(members, "a").join(leaders, ["b", "share"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)
                    for k in (2, 3))
            sizes = batch.column(4).to_numpy() + batch.column(5).to_numpy()
            # With d elements in one set only, the sets share (sizes - d) / 2 of (sizes + d) / 2.
            d = np.abs(a - b).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * (sizes - d) >= spec.percent * (sizes + d)))

    return pairs.select("a", "b", "a_spectrum", "b_spectrum", "a_size", "b_size").mapInArrow(compare, "a long, b long")


def in_order(found: np.ndarray, ranks: np.ndarray, order: int) -> np.ndarray:
    """The shingles by commonness and then by a hash of their own for each order."""
    key = mix(found ^ np.uint64(order * 0x9E3779B9 + 1)) >> np.uint64(8)
    return found[np.argsort(key | (ranks[found >> np.uint64(44)].astype(np.uint64) << np.uint64(56)))]


def describe(docs: DataFrame, text: str, ranks: np.ndarray, spec: JaccardSpec) -> DataFrame:
    """``docs`` with size, node (a hash of the shingle set, null for none), its spectrum and first (its first elements)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, spectra, firsts = [], [], [], []
            for value in batch.column(batch.schema.get_field_index(text)).cast(pa.binary()):
                found = shingles(value.as_py(), spec.words)
                sizes.append(len(found))
                nodes.append(int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                             if len(found) else None)
                spectra.append(spectrum(found))
                firsts.append(in_order(found, shared.value, 0)[:spec.first(len(found))].view(np.int64)
                              if len(found) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in kept]
                + [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(spectra, pa.binary()),
                   pa.array(firsts, pa.list_(pa.int64()))],
                names=[*kept, "size", "node", "spectrum", "first"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{fields}, size long, node long, spectrum binary, first array<long>")


def may_link(a: str, b: str, spec: JaccardSpec) -> Column:
    """Whether the elements left in both sets from a shared one on are enough for a link."""
    needed = spec.percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return ((100 + spec.percent) * (F.col(f"{a}.size") - F.col(f"{a}.at")) >= needed) & (
        (100 + spec.percent) * (F.col(f"{b}.size") - F.col(f"{b}.at")) >= needed)


def shared_elements(nodes: DataFrame) -> DataFrame:
    """element, own and other (at, size, node) for first elements found in different sets.

    ``other`` is the set with the fewest rarer elements: among near copies, the least edited.
    """
    # Dealt by element once, for both the groups and the join.
    firsts = nodes.select("node", "size", F.posexplode("first").alias("at", "element")).select(
        "element", F.struct("at", "size", "node").alias("own")).repartition("element")
    several = (firsts.groupBy("element")
               .agg(F.min("own").alias("other"), F.min("own.node").alias("least"), F.max("own.node").alias("last"))
               .filter("least != last").drop("least", "last"))
    return firsts.join(several, "element").distinct()


def verified(pairs: DataFrame, docs: DataFrame, rows: DataFrame, ranks: np.ndarray, text: str,
             spec: JaccardSpec) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets share first elements in every order and overlap enough.

    ``rows`` names one row of ``docs`` for each node. The text of each b comes first, then
    the texts compared with it; a b with many is dealt out to several tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    pairs = materialize(docs.sparkSession, pairs, run_dir(docs.sparkSession, "jaccard_candidates"))
    shares = pairs.groupBy("b").agg(F.ceil(F.count("a") / spec.comparisons).alias("shares"))
    leaders = shares.select(F.col("b").alias("node"), "b", F.explode(F.sequence(F.lit(1), "shares")).alias("share"))
    members = pairs.join(shares, "b").select(
        F.col("a").alias("node"), "b", (F.pmod(F.xxhash64("a"), F.col("shares")) + 1).alias("share"))
    wanted = leaders.union(members).join(rows, "node").select("row", "node", "b", "share")
    wanted = materialize(docs.sparkSession, wanted, run_dir(docs.sparkSession, "jaccard_pairs"))
    small = wanted.count() <= spec.broadcast_rows
    texts = docs.select("row", text).join(F.broadcast(wanted) if small else wanted.hint("shuffle_hash"), "row")
    dealt = (texts.repartition("b", "share").withColumn("later", F.col("node") != F.col("b"))
             .sortWithinPartitions("b", "share", "later", "node").select("b", "node", text))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, orders, mine = None, [], np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for b, node, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).cast(pa.binary()), strict=True):
                if node == b and leader == b:
                    continue
                found = shingles(value.as_py(), spec.words)
                firsts = (in_order(found, shared.value, k)[:spec.first(len(found))] for k in range(1, spec.orders))
                if node == b:
                    leader, mine, orders = b, found, list(firsts)
                elif all(len(np.intersect1d(x, y, True)) for x, y in zip(orders, firsts, strict=True)):
                    common = len(np.intersect1d(mine, found, True))
                    if 100 * common >= spec.percent * (len(mine) + len(found) - common):
                        links.append((node, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def link_components(docs: DataFrame, text: str = "text", spec: JaccardSpec = JaccardSpec()) -> DataFrame:
    """``docs`` without ``text``, with size (of the shingle set) and component (null for texts without words).

    Two texts link when their sets of lower-cased word shingles are similar enough, and
    texts joined by a chain of links share a component.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard")
    docs = docs.withColumn("row", F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")]))
    ranks = shingle_ranks(docs, text, spec)
    sets = materialize(spark, describe(docs, text, ranks, spec), f"{folder}/sets")
    nodes = sets.filter(F.col("node").isNotNull())
    rows = nodes.groupBy("node").agg(F.min("row").alias("row"))
    shared = materialize(spark, shared_elements(nodes), f"{folder}/shared")

    met = shared.filter((F.col("own.node") != F.col("other.node")) & may_link("own", "other", spec)).groupBy(
        F.col("own.node").alias("a"), F.col("other.node").alias("b")).count()
    first = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    first = materialize(spark, first, f"{folder}/nearest")
    links = materialize(spark, verified(alike(first, nodes, spec), docs, rows, ranks, text, spec), f"{folder}/first")

    parts = connected_components(links)
    placed = (shared.select("element", "own", F.col("own.node").alias("node")).join(parts, "node", "left")
              .select("element", "own", F.coalesce("component", "node").alias("part")))
    split = (placed.groupBy("element").agg(F.min("part").alias("main"), F.max("part").alias("last"))
             .filter("main != last").drop("last"))
    placed = placed.join(split, "element")
    one = placed.filter("part != main").select("element", F.col("own").alias("x"), F.col("part").alias("x_part"))
    two = placed.select("element", F.col("own").alias("y"), F.col("part").alias("y_part"), "main")
    across = one.join(two, "element").filter(
        (F.col("x_part") != F.col("y_part")) & may_link("x", "y", spec)
        & ((F.col("y_part") == F.col("main")) | (F.col("x.node") > F.col("y.node"))))
    second = (across.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
              .join(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"))
    second = materialize(spark, second, f"{folder}/across")
    more = verified(alike(second, nodes, spec), docs, rows, ranks, text, spec)
    final = connected_components(links.union(more))
    return (sets.drop("first", "spectrum", "row").join(final, "node", "left")
            .withColumn("component", F.coalesce("component", "node")).drop("node"))


def with_component(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   spec: JaccardSpec = JaccardSpec()) -> DataFrame:
    """key, n_shingles and component_id (the smallest key reachable by links) for each row of ``docs``.

    Repeated rows stay repeated. Null and empty texts have no shingles and link with
    nothing, so their component is their own key; where all keys of a component are null,
    it is null. Other columns are ignored.
    """
    found = link_components(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", spec)
    # Both are written, so that the join can send few components to every task or split a large one.
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard_components")
    found = materialize(spark, found, f"{folder}/rows")
    least = found.filter("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    least = materialize(spark, least, f"{folder}/least")
    return found.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                spec: JaccardSpec = JaccardSpec()) -> DataFrame:
    """``docs`` with only the smallest key of each component.

    Rows that repeat that key all stay, and so do rows without a key.
    """
    ids = with_component(docs, key, text, spec).filter(~F.col(key).eqNullSafe(F.col("component_id")))
    gone = ids.select(F.col(key).alias("__gone")).distinct()
    return docs.join(gone, F.col(key) == F.col("__gone"), "left_anti")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return with_component(spark.read.parquet(f"{sf_dir}/documents.parquet"))
