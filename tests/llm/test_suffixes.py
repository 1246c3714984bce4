"""Repeated byte strings against a brute-force search, and the merge of sorted runs."""

import os
import random
from hashlib import sha256

from quillmark.llm import suffixes


def expected(texts, size=100):
    """Removed positions by key, for texts in order of their keys."""
    seen, out = set(), {}
    for key, text in texts:
        data, until, gone = (text or "").encode(), 0, bytearray()
        for i in range(len(data)):
            if i + size <= len(data):
                piece = data[i:i + size]
                if piece in seen:
                    until = i + size
                seen.add(piece)
            gone.append(i < until)
        spans = bytes(gone).replace(b"\0", b" ").split()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = (len(data), sum(gone), len(spans), sha256(kept).hexdigest())
    return out


def results(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, sha256(bytes(r.kept)).hexdigest()) for r in rows}


def test_merge():
    draw = random.Random(1)
    words = ["".join(draw.choices("ab", k=draw.randrange(9))).encode() for _ in range(500)]
    for count in (1, 2, 3, 7):
        runs = []
        for k in range(count):
            own = sorted(words[k::count])
            runs.append(iter([(w, suffixes.common_prefix(own[i - 1] if i else b"", w), i) for i, w in enumerate(own)]))
        merged = list(suffixes.merge_runs(runs))
        assert [m[0] for m in merged] == sorted(words)
        assert all(b[1] == suffixes.common_prefix(a[0], b[0]) for a, b in zip(merged, merged[1:]))


def test_made_up_texts(spark):
    draw = random.Random(6)
    base = "".join(draw.choices("abcdé ", k=1500))
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 450, "ab" * 300]
    for _ in range(80):
        parts = []
        for _ in range(draw.randrange(1, 4)):
            a = draw.randrange(1400)
            parts += ["".join(draw.choices("xyz", k=draw.randrange(5))), base[a:a + draw.choice([60, 95, 110, 140, 190, 400])]]
        texts.append("".join(parts))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, grp int").repartition(5)
    assert results(suffixes.without_repeats(docs).collect()) == expected(rows)


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = suffixes.document_repeats(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x" * 50 + "y" * 60)] * 2 + [(None, "z" * 10)], "doc_id long, text string")
    assert sorted(r.n_removed for r in suffixes.without_repeats(docs).collect()) == [0, 0, 0]
    assert suffixes.without_repeats(docs.limit(0)).collect() == []
