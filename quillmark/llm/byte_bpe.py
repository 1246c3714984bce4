"""Byte-level BPE encoding and decoding with sentencepiece.

A rank file (one base64 token and its rank per line) is turned into a sentencepiece BPE
model without any training: every byte becomes one character, every token a piece whose
score is its negative rank, and normalisation is switched off. Sentencepiece then merges
the adjacent pair of the lowest rank first, leftmost on ties, as byte-level BPE demands.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import add_columns

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Splits text into pre-tokens; merges never cross them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes are written as the characters from here on: letters, none of them a space.
FIRST_CHARACTER = 0x100
#: Pre-tokens whose ids a Python worker remembers, and the longest one it keeps.
REMEMBERED, LONGEST_REMEMBERED = 250_000, 48


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order. Ranks must be 0, 1, 2, ... without gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path} has gaps or repeats in its ranks")
    return [token for _, token in ranked]


def to_characters(token: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + b) for b in token)


def to_bytes(piece: str) -> bytes:
    return bytes(ord(c) - FIRST_CHARACTER for c in piece)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=to_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes text to little-endian unsigned 32-bit ids and decodes them to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size() - 1
        self.pieces = [to_bytes(self.processor.id_to_piece(i)) for i in range(size)]
        self.table = pa.array(self.pieces, pa.large_binary())
        # A token that merging alone cannot reach still stands for the pre-token equal to it.
        self.whole = {token: i for i, token in enumerate(self.pieces)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        parts = self.split(text or "")
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        new = list(set(parts).difference(known))
        if not new:
            return b"".join([known[p] for p in parts])
        raw = [p.encode() for p in new]
        merged = self.processor.encode([to_characters(r) for r in raw], num_threads=1)
        found = {p: pack([self.whole[r]] if r in self.whole else ids)
                 for p, r, ids in zip(new, raw, merged, strict=True)}
        known.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST_REMEMBERED)
        return b"".join([known[p] if p in known else found[p] for p in parts])

    def decode(self, ids: bytes | None) -> bytes:
        if not ids:
            return b""
        # The pieces taken lie one after another in a single buffer.
        taken = self.table.take(pa.array(np.frombuffer(ids, "<u4")))
        _, ends, data = taken.buffers()
        return data[:np.frombuffer(ends, np.int64)[len(taken)]].to_pybytes()


def pack(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=2)
def coder(model: bytes) -> ByteBpe:
    """One coder for each model and Python worker."""
    return ByteBpe(model)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a binary column of token ids, four little-endian bytes each.

    Every row is kept and whole texts are encoded; null and empty texts give no ids. A
    column already called ``ids`` is replaced, other columns stay.
    """
    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = coder(model)
        texts = batch.column(batch.schema.get_field_index(text))
        return [pa.array([bpe.encode(t.as_py()) for t in texts], pa.binary())]

    return add_columns(docs, f"`{ids}` binary", column)


def decode(rows: DataFrame, model: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the UTF-8 bytes that the ids in column ``ids`` stand for; null ids give none."""
    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe = coder(model)
        return [pa.array([bpe.decode(t.as_py()) for t in batch.column(batch.schema.get_field_index(ids))],
                         pa.binary())]

    return add_columns(rows, f"`{out}` binary", column)


def default_model(folder: str | None = None) -> bytes:
    """The model of the multilingual rank file in ``folder`` (else in TOKENIZER_DIR)."""
    return sentencepiece_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    model = default_model()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, model).select("doc_id", "token_ids")
    return decode(coded, model).select(
        "doc_id",
        F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
