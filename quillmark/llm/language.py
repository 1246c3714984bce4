"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of one public vocabulary. A word's
probability is the sum, over all ways to cut it into pieces, of the product of their
probabilities; a forward algorithm gives it without listing them. The piece probabilities
are learned by expectation maximisation, with Spark summing the expected counts.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir
from .columns import add_columns
from .quality import held_out

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORD_START = "▁"
#: Longer words are scored in runs of so many characters, which keeps products within a double's range.
LONGEST = 32
#: Words whose scores a Python worker remembers, and new words that are scored together.
REMEMBERED, TOGETHER = 700_000, 20_000


@dataclass(frozen=True)
class LanguageSpec:
    """``sample`` bounds the documents of each language that the pieces are learned from."""

    sample: int = 600
    rounds: int = 4
    smoothing: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """``pieces`` has a column of probabilities for each language; its last row is for unknown characters."""

    languages: tuple[str, ...]
    priors: np.ndarray
    pieces: np.ndarray


class Pieces:
    """A list of pieces as a tree of their beginnings, which many strings can walk down at once."""

    def __init__(self, pieces: list[str]):
        number = {"": 0}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                number.setdefault(piece[:k], len(number))
        links = sorted((number[start[:-1]] << 21 | ord(start[-1]), node) for start, node in number.items() if start)
        self.links, self.nodes = np.array(links, np.int64).reshape(-1, 2).T.copy()
        self.size = len(pieces)
        self.piece_at = np.full(len(number), -1)
        self.piece_at[[number[piece] for piece in pieces]] = np.arange(len(pieces))

    def __len__(self) -> int:
        return self.size

    def follow(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node that each character leads to, or -1 where no piece goes on like that."""
        wanted = nodes << 21 | characters
        found = np.minimum(np.searchsorted(self.links, wanted), len(self.links) - 1)
        return np.where(self.links[found] == wanted, self.nodes[found], -1)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Pieces:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    return Pieces(pieces)


class Lattice:
    """All pieces in a list of words, grouped by end and length so that each group adds in one step."""

    def __init__(self, words: list[str], pieces: Pieces):
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        row = np.repeat(np.arange(len(words)), self.lengths)
        start = np.arange(len(row)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        at, node, length, found = np.arange(len(row)), np.zeros(len(row), np.int64), 0, []
        while len(at):
            node = pieces.follow(node, characters[at + length])
            length += 1
            piece = np.where(node < 0, -1, pieces.piece_at[node])
            if length == 1:
                piece[piece < 0] = len(pieces)
            some = piece >= 0
            found.append((start[at[some]] + length, start[at[some]], row[at[some]], piece[some]))
            onward = (node >= 0) & (start[at] + length < self.lengths[row[at]])
            at, node = at[onward], node[onward]
        self.steps = []
        if found:
            ends, starts, rows, ids = (np.concatenate(x) for x in zip(*found, strict=True))
            step = (ends * (LONGEST + 1) + starts).astype(np.int16)
            order = np.argsort(step, kind="stable")
            edges = np.flatnonzero(np.diff(step[order], prepend=-1))
            for own in np.split(order, edges[1:]):
                self.steps.append((starts[own[0]], ends[own[0]], rows[own], ids[own]))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Summed probability of each word's first k characters, for each column of ``p``."""
        sums = np.zeros((self.lengths.max(initial=0) + 1, len(self.lengths), p.shape[1]))
        sums[0] = 1
        for start, end, rows, ids in self.steps:
            sums[end, rows] += sums[start, rows] * p[ids]
        return sums

    def totals(self, sums: np.ndarray) -> np.ndarray:
        return sums[self.lengths, np.arange(len(self.lengths))]

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times; ``p`` has one column."""
        sums = self.forward(p)
        rest = np.zeros_like(sums)
        rest[self.lengths, np.arange(len(self.lengths)), 0] = counts / self.totals(sums)[:, 0]
        found = np.zeros(len(p))
        for start, end, rows, ids in reversed(self.steps):
            onward = rest[end, rows, 0] * p[ids, 0]
            np.add.at(found, ids, onward * sums[start, rows, 0])
            rest[start, rows, 0] += onward
        return found


def runs(word: str) -> list[str]:
    word = WORD_START + word
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]


class Scorer:
    """Log-probabilities of texts, remembering those of words."""

    def __init__(self, model: LanguageModel, pieces: Pieces):
        self.model, self.pieces = model, pieces
        self.forget()

    def forget(self) -> None:
        self.known, self.scores = {}, np.zeros((0, len(self.model.languages)))

    def learn(self, words: list[str]) -> None:
        parts = [(k, run) for k, word in enumerate(words) for run in runs(word)]
        lattice = Lattice([run for _, run in parts], self.pieces)
        found = np.zeros((len(words), len(self.model.languages)))
        np.add.at(found, [k for k, _ in parts], np.log(lattice.totals(lattice.forward(self.model.pieces))))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.scores = np.concatenate([self.scores, found])

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language and its probability for each text."""
        split = [(text or "").split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            self.learn(new[at:at + TOGETHER])
        for text, words in zip(texts, split, strict=True):
            if not self.model.languages or not any(map(str.isalpha, text or "")):
                yield UNDETERMINED, 0.0
                continue
            total = np.log(self.model.priors) + self.scores[[self.known[w] for w in words]].sum(axis=0)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, vocabulary_model: bytes, spec: LanguageSpec = LanguageSpec(), key: str = "doc_id",
        text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from documents with a language; of each, about ``spec.sample`` are chosen by a hash of the key."""
    spark = docs.sparkSession
    known = docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    languages, pieces = tuple(sorted(counts)), vocabulary(vocabulary_model)
    p = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    if not languages:
        return LanguageModel((), np.zeros(0), p)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, spec.sample / counts[k])])
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003 < share[F.col(language)])
    words = (chosen.select(F.col(language).alias("lang"), F.explode(F.split(text, r"(?U)\s+")).alias("word"))
             .filter("word != ''").groupBy("lang", "word").count())
    words = materialize(spark, words.repartition("word"), run_dir(spark, "language_words"))
    for _ in range(spec.rounds):
        p = improved(words, p, languages, vocabulary_model, spec)
    total = sum(counts.values())
    return LanguageModel(languages, np.array([counts[k] / total for k in languages]), p)


def improved(words: DataFrame, p: np.ndarray, languages: tuple[str, ...], vocabulary_model: bytes,
             spec: LanguageSpec) -> np.ndarray:
    """One round of expectation maximisation over word counts."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(vocabulary_model)
        for batch in batches:
            rows = defaultdict(list)
            for language, word, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows[languages.index(language)] += [(run, count) for run in runs(word)]
            for k, own in rows.items():
                found = Lattice([run for run, _ in own], pieces).expected(p[:, k:k + 1], np.array([n for _, n in own]))
                ids = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({"k": np.full(len(ids), k), "piece": ids, "n": found[ids]})

    sums = words.mapInArrow(expect, "k long, piece long, n double").groupBy("k", "piece").agg(F.sum("n")).toPandas()
    new = np.full_like(p, spec.smoothing)
    new[sums["piece"], sums["k"]] += sums["sum(n)"]
    return new / new.sum(axis=0)


@lru_cache(maxsize=1)
def scorer(vocabulary_model: bytes, languages: tuple[str, ...], priors: bytes, pieces: bytes) -> Scorer:
    """One scorer for each model and Python worker."""
    known = vocabulary(vocabulary_model)
    table = np.frombuffer(pieces).reshape(len(known) + 1, len(languages))
    return Scorer(LanguageModel(languages, np.frombuffer(priors), table), known)


def with_language(docs: DataFrame, model: LanguageModel, vocabulary_model: bytes, text: str = "text",
                  language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text, and its probability.

    Texts that are null or have no letter are ``und`` with score 0. Every row is kept;
    columns already called like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary_model, model.languages, model.priors.tobytes(), model.pieces.tobytes()))

    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        own, found = scorer(*shared.value), []
        texts = batch.column(batch.schema.get_field_index(text))
        for at in range(0, len(texts), 250):
            found += own.predict(texts[at:at + 250].to_pylist())
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_columns(docs, f"`{language}` string, `{score}` double", column)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the given ones."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        pieces = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(~held_out()), pieces)
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model, pieces).drop("text")
