"""The corpus pipeline keeps clean documents, once each, and its stages take effect."""

import os

import pytest
from pyspark.sql import functions as F


def test_pipeline(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    from quillmark.llm import jaccard, secrets

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).cache()
    assert out.columns == [*docs.columns, "token_ids"]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {r.quality: r["count"] for r in out.join(labels, "doc_id").groupBy("quality").count().collect()}
    assert kept.get(0, 0) <= 0.05 * kept[1]
    parts = jaccard.with_component(out.select("doc_id", "text"))
    assert parts.filter("component_id != doc_id").count() == 0
    assert out.filter(F.size(secrets.secret_spans(F.col("text"))) > 0).count() == 0
    assert out.filter(F.length("text") != F.col("n_chars")).count() == 0


def test_quality_stage_learns_from_all_open_labels(spark, monkeypatch, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    from quillmark.llm import quality

    # Made-up texts, a third of them poor.
    text = F.when(F.col("doc_id") % 3 == 0, F.lit("$$ ## !!")).otherwise(F.lit("Some plain words follow here."))
    rows = spark.range(15000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    (rows.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
     .write.parquet(f"{tmp_path}/labels.parquet"))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen, original = [], quality.fit_groups

    def spy(groups, scale, spec):
        sizes = groups.select(F.explode(F.array(F.size("good"), F.size("poor"))).alias("n"))
        seen.append(sizes.agg(F.sum("n")).first()[0] // len(scale))
        return original(groups, scale, spec)

    monkeypatch.setattr(quality, "fit_groups", spy)
    corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert seen == [docs.count()]


def test_decontamination_leaves_documents_in_place(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")

    # Made-up documents, one of which repeats a made-up question with another name.
    question = "How many apples does Anna carry home if she buys twelve and eats three?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"Plain text number {i} about nothing in particular.") for i in range(50)] + [(50, question.replace("Anna", "Berta"))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.drop_benchmark(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == list(range(50))
    assert "Exchange hashpartitioning" not in out._jdf.queryExecution().toString()
