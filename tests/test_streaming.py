"""Streaming upserts equal the batch jobs, whatever the micro-batch split, and survive restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quillmark.operators import bayes as NB
from quillmark.operators import design, prep
from quillmark.plans import ingest
from quillmark.sources.tables import Tables
from quillmark.streaming import jobs, upsert


@pytest.fixture(autouse=True)
def many_batches(monkeypatch):
    """Every file is a micro-batch of its own, however small the tables are."""
    monkeypatch.setattr(upsert, "BATCH_BYTES", 1)
    monkeypatch.setattr(upsert, "BATCH_SHARE", 0)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_dir() / request.param)


def split_copy(spark, root, table, parts):
    """A folder holding ``table`` as several files, rows shuffled across them."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    (spark.read.parquet(f"{root}/{table}.parquet").repartition(parts)
     .write.mode("overwrite").parquet(f"{out}/{table}.parquet"))
    for other in ("essays", "essay_labels", "essay_vectors"):
        if other != table:
            spark.read.parquet(f"{root}/{other}.parquet").write.mode("overwrite").parquet(f"{out}/{other}.parquet")
    return out


ESSAY_COLS = ["essay_id", "prompt_id", "batch", "text", "written_at", "received_at", "versions"]


def test_essay_stream_equals_batch_ingest(spark, folder):
    src = split_copy(spark, folder, "essays", 4)
    state = tempfile.mkdtemp(prefix="stream-state-")
    got = jobs.stream_ingest_essays(spark, src, state_dir=state)
    want = ingest.ingest_essays(spark, folder)
    assert rows(got, ESSAY_COLS) == rows(want, ESSAY_COLS)
    # a restart from the same state finds nothing new and changes nothing
    again = jobs.stream_ingest_essays(spark, src, state_dir=state)
    assert rows(again, ESSAY_COLS) == rows(want, ESSAY_COLS)


def test_label_stream_equals_batch_labels(spark, folder):
    src = split_copy(spark, folder, "essay_labels", 3)
    got = jobs.stream_label_upserts(spark, src, state_dir=tempfile.mkdtemp(prefix="stream-state-"))
    t = Tables(spark, folder)
    cur = prep.current_labels(t.essay_labels)
    train = t.essays.filter(F.col("batch") == "train").select("essay_id").distinct()
    want = (cur.filter(F.col("label").isin(0, 1)).join(train, "essay_id", "left_semi")
            .select("essay_id", F.col("label").cast("int"), "labeled_at", "n_records"))
    cols = ["essay_id", "label", "labeled_at", "n_records"]
    assert rows(got, cols) == rows(want, cols)


def test_score_stream_equals_batch_scores(spark, folder):
    src = split_copy(spark, folder, "essay_vectors", 3)
    got = jobs.stream_score_essays(spark, src, state_dir=tempfile.mkdtemp(prefix="stream-state-"))
    t = Tables(spark, folder)
    _, sums = NB.class_term_sums(design.training_rows(t))
    deltas = NB.delta_weights(sums[0], [(1.0, False)])
    test = design.supplied_vectors(t).join(prep.test_essays(t.essays), "essay_id", "left_semi")
    want = NB.score_deltas(test, deltas[None], ["essay_id"]).select(
        "essay_id", NB.confidence(F.col("delta")[0]).alias("score"), NB.prediction(F.col("delta")[0]).alias("label"))
    g = {r["essay_id"]: (r["score"], r["label"]) for r in got.collect()}
    w = {r["essay_id"]: (r["score"], r["label"]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][0] == pytest.approx(w[k][0], rel=1e-12) and g[k][1] == w[k][1]


def test_first_batch_is_written_once(spark):
    src = split_copy(spark, str(data_dir() / "sf0.01"), "essays", 1)
    state = tempfile.mkdtemp(prefix="stream-state-")
    assert jobs.stream_ingest_essays(spark, src, state_dir=state).count() > 0
    assert os.listdir(f"{state}/essays") and not os.path.exists(f"{state}/staging")


def test_batches_do_not_grow_in_number_with_the_files(spark, monkeypatch):
    src = split_copy(spark, str(data_dir() / "sf0.01"), "essay_labels", 12)

    def batches():
        state = tempfile.mkdtemp(prefix="stream-state-")
        got = jobs.stream_label_upserts(spark, src, state_dir=state)
        commits = [f for f in os.listdir(f"{state}/checkpoint/commits") if f.isdigit()]
        return len(commits), rows(got, ["essay_id", "label", "labeled_at", "n_records"])

    each_file, want = batches()
    monkeypatch.setattr(upsert, "BATCH_SHARE", 0.5)
    halves, got = batches()
    assert each_file == 12 and halves <= 3 and got == want
