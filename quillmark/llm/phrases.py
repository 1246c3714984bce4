"""Removal of passages that recur word by word, located with Aho-Corasick automata.

Runs of words whose hash is found at two places or more confirm which passages recur. Cut into
pieces, they are compiled into automata, one for each few megabytes of text, and all documents
stream through theirs, which finds every occurrence by its words, in time linear in the text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .recurring import contains, deal_for, map_with_found, recurring_hashes, with_group
from .words import word_windows, words

#: Text that shares one automaton.
SHARD_BYTES = 3 << 20


def runs_of(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)


def removed_words(texts: list[bytes], known: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text a flag for each word: whether it lies in a passage of ``size`` words or more that recurs."""
    found, lines, starts = ahocorasick.Automaton(), [], []
    for text in texts:
        parts = text.split()
        hashes = words(text)[0]
        lines.append((b" " + b" ".join(parts) + b" ").decode("latin-1"))
        starts.append(np.cumsum([0, *(len(p) + 1 for p in parts)]))
        for a, b in runs_of(contains(known, word_windows(hashes, size))):
            # Pieces of equal length in words never nest, so at most one match ends at any word.
            for first in (*range(a, b - 1, size), b - 1):
                passage = lines[-1][starts[-1][first]:starts[-1][first + size] + 1]
                found.add_word(passage, len(passage))
    if len(found):
        found.make_automaton()
    flags = []
    for line, begin in zip(lines, starts, strict=True):
        change = np.zeros(len(begin), np.int64)
        matches = np.array([last - length + 1 for last, length in found.iter(line)] if len(found) else [], np.int64)
        at = np.searchsorted(begin, matches)
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        flags.append(np.cumsum(change)[:-1] > 0)
    return flags


def without_recurring(docs: DataFrame, size: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, n_removed and kept: each text's words less those in recurring passages, joined by one space.

    A word goes if it lies in ``size`` consecutive words that also start anywhere else, in
    any document; all copies go, the first too. Words are runs without ASCII white space.
    Null and empty texts have no words; repeated rows are copies of each other like any
    documents; other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    deal = deal_for(docs, "text", 1 / 6)
    docs = with_group(docs, deal)
    found = recurring_hashes(docs, "text", lambda t: word_windows(words(t)[0], size), deal)

    def clean(batch: pa.RecordBatch, known: np.ndarray) -> pa.RecordBatch:
        keys = batch.column(batch.schema.get_field_index("key"))
        texts = [t.as_py() or b"" for t in batch.column(batch.schema.get_field_index("text")).cast(pa.binary())]
        shard = np.cumsum([len(t) for t in texts]) // SHARD_BYTES
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(texts)]
        rows = []
        for a, b in zip(edges, edges[1:]):
            for value, gone in zip(texts[a:b], removed_words(texts[a:b], known, size), strict=True):
                kept = b" ".join([w for w, g in zip(value.split(), gone.tolist(), strict=True) if not g])
                rows.append((len(gone), int(gone.sum()), kept))
        return pa.RecordBatch.from_arrays(
            [keys, pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept"])

    kind = docs.schema["key"].dataType.simpleString()
    return map_with_found(docs, found, clean, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed(
        "key", key)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in recurring passages, and a digest of the rest."""
    rows = without_recurring(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
