"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before kept and returns documents with the
same columns; the last adds their token ids. Stages are written as Parquet in between, so
a stage that is lost or changed can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.llm import byte_bpe, decontaminate, jaccard, quality, secrets
from quillmark.sources.workspace import materialize, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from every labelled document."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    everything = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = quality.with_quality(docs, quality.fit(everything, labels), out="__quality")
    return scored.filter(F.col("__quality") >= quality.CUT_SCORE).drop("__quality")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    keys = materialize(spark, found.select("doc_id").distinct(), f"{run_dir(spark, 'decontamination')}/documents")
    return docs.join(decontaminate.sent_whole(keys), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; n_chars follows the new text."""
    found = secrets.with_secrets(docs, run_dir(spark, "secret_ledger"), out="__secrets")
    text = found.withColumn("text", secrets.redacted(F.col("text"), F.col("__secrets")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        text = text.withColumn("n_chars", F.when(F.size("__secrets") > 0, length).otherwise(F.col("n_chars")))
    return text.select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, the byte-level BPE ids of each text."""
    return byte_bpe.encode(docs, byte_bpe.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("secret scans", redact_secrets),
    ("byte-level BPE encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to shared storage."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
