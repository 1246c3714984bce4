"""Byte-level BPE against the tiktoken library, and decoding as an exact round trip."""

import hashlib
import os

import pytest
import tiktoken

from quillmark.llm import byte_bpe

TEXTS = ["", None, "a", "  two  spaces \n\n\tand tabs  ", "It's 12345 o'clock, they'll say: 'DON'T'",
         "naïve café ñandú größer    end", "日本語テキスト 🙂👩‍👩‍👧 ​﻿", "</s><|endoftext|>", "\x00\x01",
         "a" * 5000, " " * 3000 + "x", "word " * 2000, "é" * 999]


@pytest.fixture(scope="module")
def model():
    return byte_bpe.default_model()


@pytest.fixture(scope="module")
def reference():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(reference, text):
    return b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(text or ""))


def test_ids_and_round_trip(spark, model, reference):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS * 2)],
                                 "doc_id long, text string, Token_Ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, model), model).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        assert bytes(r.token_ids) == ids_of(reference, r.text)
        assert bytes(r.decoded) == (r.text or "").encode()


def test_every_token_encodes_as_the_library_does(model, reference):
    coder = byte_bpe.coder(model)
    for token in coder.pieces[::7]:
        text = token.decode(errors="replace")
        assert coder.encode(text) == ids_of(reference, text)


def test_documents(spark, reference):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    want = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = byte_bpe.document_tokens(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        ids = ids_of(reference, want[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(want[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(empty, model).collect() == []
