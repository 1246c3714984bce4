"""The quality classifier on held-out labels, and its handling of odd tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from quillmark.llm import quality


def test_pairs_recover_the_better_side():
    draw = np.random.default_rng(1)
    good, poor = draw.normal([1, 0], 1, (500, 2)), draw.normal([-1, 0], 1, (500, 2))
    weights = quality.fit_pairs(good, poor, quality.QualitySpec())
    assert weights[0] > 1 and abs(weights[1]) < 0.3


def test_every_labelled_document_counts(spark, monkeypatch):
    # Made-up texts: a third of them is poor.
    texts = [(i, "Some plain words follow here. " * (1 + i % 7) if i % 3 else "$$ ## !! " * (1 + i % 5), int(i % 3 > 0))
             for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    seen = []
    original = quality.fit_groups

    def spy(groups, scale, spec):
        width = len(scale)
        seen.append([(len(r.good) // width, len(r.poor) // width) for r in groups.collect()])
        return original(groups, scale, spec)

    monkeypatch.setattr(quality, "fit_groups", spy)
    model = quality.fit(docs, docs.select("doc_id", "quality"), quality.QualitySpec(group=100, least_partners=10))
    assert len(seen[0]) == 20 and sum(g for g, _ in seen[0]) == 2000 and sum(p for _, p in seen[0]) >= 1000
    assert all(poor for _, poor in seen[0])
    rows = quality.with_quality(docs, model).collect()
    assert all((r.score >= quality.CUT_SCORE) == (r.quality == 1) for r in rows)


def test_texts_are_not_shuffled(spark, monkeypatch):
    # Made-up texts.
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("$ word "), (F.col("id") % 9).cast("int")).alias("text"))
    plans, original = [], quality.materialize

    def spy(session, rows, path):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return original(session, rows, path)

    monkeypatch.setattr(quality, "materialize", spy)
    quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    above_join = plans[0].split("Join Inner")[0]
    assert "regexp_replace" not in above_join and "regexp_replace" in plans[0]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    lost = ((rows.quality == 1) & (rows.predicted == 0)).sum() / (rows.quality == 1).sum()
    kept = ((rows.quality == 0) & (rows.predicted == 1)).sum() / (rows.quality == 0).sum()
    assert lost < 0.01 and kept < 0.05
    assert rows.score.between(0, 1).all()


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(None, None, 1), (1, "", 2), (1, "", 2), (2, "Plain words, in a plain sentence.", 3), (3, "$$$ " * 50000, 4)],
        "doc_id long, text string, Score int")
    labels = spark.createDataFrame([(2, 1), (3, 0), (3, 0), (9, None), (None, 1)], "doc_id long, quality int")
    rows = quality.with_quality(docs, quality.fit(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r.score for r in rows}
    assert by_id[2] > by_id[3]
    one_class = quality.with_quality(docs, quality.fit(docs, labels.filter("quality = 1")))
    assert one_class.filter(F.col("score") >= quality.CUT_SCORE).count() == 5
    assert quality.with_quality(docs.limit(0), quality.fit(docs.limit(0), labels.limit(0))).collect() == []
