"""Sums over segmentations against listing them all, and accuracy on held-out documents."""

import os
from itertools import combinations

import numpy as np
import pytest

from quillmark.llm import language


@pytest.fixture(scope="module")
def vocabulary_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY), "rb") as file:
        return file.read()


def segmentations(word):
    for k in range(len(word)):
        for cuts in combinations(range(1, len(word)), k):
            edges = [0, *cuts, len(word)]
            yield [word[a:b] for a, b in zip(edges, edges[1:])]


def test_sums_and_expected_counts():
    names = ["a", "b", "ab", "ba", "aba", "bab"]
    number, pieces = dict(zip(names, range(6))), language.Pieces(names)
    p = np.random.default_rng(1).dirichlet(np.ones(7), 2).T
    words = ["a", "abab", "bababa", "axb", "xx"]
    lattice = language.Lattice(words, pieces)
    totals = lattice.totals(lattice.forward(p))
    found = np.zeros(7)
    for k, word in enumerate(words):
        ids = [[number.get(s, 6 if len(s) == 1 else None) for s in cut] for cut in segmentations(word)]
        ids = [i for i in ids if None not in i]
        chances = np.array([np.prod(p[i], axis=0) for i in ids])
        assert np.allclose(chances.sum(axis=0), totals[k])
        for i, chance in zip(ids, chances[:, 0] / chances[:, 0].sum(), strict=True):
            np.add.at(found, i, chance * (k + 1))
    assert np.allclose(lattice.expected(p[:, :1], np.arange(1, 6)), found)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").toPandas()
    assert len(rows) > 200 and (rows.lang == rows.lang_pred).mean() > 0.98
    assert rows.score.between(0, 1).all()


def test_odd_tables(spark, vocabulary_model):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 0), (2, "le chat et le chien", "fr", 0), (3, None, "en", 0), (4, "12 !", None, 0),
         (None, "", None, 0), (5, "x" * 300_000, None, 0), (5, "the dog", None, 0), (5, "the dog", None, 0)],
        "doc_id long, text string, lang string, SCORE int")
    model = language.fit(docs, vocabulary_model)
    rows = language.with_language(docs, model, vocabulary_model).collect()
    assert [r.lang_pred for r in rows][:5] == ["en", "fr", "und", "und", "und"] and len(rows) == 8
    assert rows[6].lang_pred == rows[7].lang_pred == "en"
    none = language.fit(docs.limit(0), vocabulary_model)
    assert {r.lang_pred for r in language.with_language(docs, none, vocabulary_model).collect()} == {"und"}
