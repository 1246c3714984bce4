"""Recurring passages against a brute-force search."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

from quillmark.llm import phrases


def expected(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    n = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    rows = []
    for w in split:
        gone = {i + k for i in range(len(w) - size + 1) if n[tuple(w[i:i + size])] > 1 for k in range(size)}
        rows.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return rows


def test_made_up_texts(spark):
    draw = random.Random(4)
    base = [str(draw.randrange(50)) for _ in range(300)]
    texts = [None, "", " ", "a b", "a b", "x " * 40, "é x \x1c " * 30]
    for _ in range(60):
        a, b = sorted(draw.sample(range(300), 2))
        texts.append(draw.choice([" ", "\n", " \t"]).join(["new%d" % draw.randrange(9)] * draw.randrange(4) + base[a:b]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, grp int")
    for size in (5, 35):
        rows = {r.doc_id: tuple(r)[1:] for r in phrases.without_recurring(docs.repartition(4), size).collect()}
        assert [rows[k] for k in range(len(texts))] == expected(texts, size)


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    want = dict(zip([r.doc_id for r in docs], expected([r.text for r in docs], 35), strict=True))
    rows = phrases.document_passages(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {
        k: (n, gone, sha256(kept.encode()).hexdigest()) for k, (n, gone, kept) in want.items()}
    assert sum(r.n_removed for r in rows) > 0


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "w " * 50), (None, "w " * 50)], "doc_id long, text string")
    assert [tuple(r) for r in phrases.without_recurring(docs).collect()] == [(None, 50, 50, "")] * 2
    assert phrases.without_recurring(docs.limit(0)).collect() == []


def test_long_texts_of_one_word(spark):
    docs = spark.createDataFrame([(k, f"new{k} " + "w " * (5000 * k)) for k in range(1, 40)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in phrases.without_recurring(docs).collect()}
    assert rows == {k: (5000 * k + 1, 5000 * k, f"new{k}") for k in range(1, 40)}
