"""What jobs write beside the rows they return: submissions, training sets, the trial log and replaced buckets."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quillmark.plans import scores, trials
from quillmark.sources.tables import Tables
from quillmark.streaming import upsert


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


def written(folder, name):
    """The one table called ``name`` below ``folder``."""
    (found,) = folder.glob(f"*/*/{name}")
    return str(found)


@pytest.mark.parametrize("job, by", [(scores.rate_threshold, ["run_id", "member"]), (scores.ensemble_average, ["run_id"])])
def test_each_run_has_a_submission_with_its_labels(spark, root, tmp_path, job, by):
    returned = job(spark, root, out_dir=str(tmp_path))
    columns = [*by, "essay_id", "label"]
    files = spark.read.option("header", True).csv(written(tmp_path, "submission"))
    rows = sorted(tuple(map(str, r)) for r in files.withColumnRenamed("id", "essay_id").select(columns).collect())
    assert rows and rows == sorted(tuple(map(str, r)) for r in returned.select(columns).collect())


@pytest.mark.parametrize("hi, lo", [(0.92, 0.08), (2.0, -1.0)])
def test_pseudo_labels_are_written_and_counted(spark, root, tmp_path, hi, lo):
    returned = scores.pseudo_label_round(spark, root, hi=hi, lo=lo, out_dir=str(tmp_path)).collect()
    assert sorted(spark.read.parquet(written(tmp_path, "training_set")).collect()) == sorted(returned)
    report = spark.read.parquet(written(tmp_path, "report")).collect()
    assert {r.run_id for r in report} == {r.run_id for r in returned} != set()
    for r in report:
        pseudo = [x.label for x in returned if x.run_id == r.run_id and x.source == "pseudo"]
        assert (r.n_pseudo_positive, r.n_pseudo_negative) == (pseudo.count(1), pseudo.count(0))
        assert bool(pseudo) == (hi < 1)


def test_trials_sent_again_change_nothing(spark, root, tmp_path):
    log = str(tmp_path / "log")
    sent = Tables(spark, root).tuning_trials
    first = sent.filter(F.col("trial_id") % 2 == 0)
    trials.append_trials(spark, log, first)
    trials.append_trials(spark, log, first.drop("alpha"))
    assert trials.append_trials(spark, log, first).count() == first.select("trial_id").distinct().count()
    whole = trials.trial_log_merge(spark, root, log_path=log).collect()
    assert sorted(map(str, whole)) == sorted(map(str, trials.trial_log_merge(spark, root).collect()))


def test_a_stop_while_buckets_are_replaced_loses_no_row(spark, tmp_path):
    def merge(old, new):
        return old.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))

    def send(first, last, table, batch):
        rows = spark.range(first, last).select(F.col("id").cast("string").alias("k"), F.lit(batch).alias("v"))
        upsert.upsert_buckets(rows, str(tmp_path / table), str(tmp_path / f"staged{batch}"), "k", merge, rows.schema, 4)

    send(0, 60, "table", 1)
    send(40, 90, "table", 2)
    whole = spark.read.parquet(str(tmp_path / "table"))
    assert whole.count() == 90
    whole.filter("bucket != 1").write.partitionBy("bucket").parquet(str(tmp_path / "stopped"))
    send(40, 90, "stopped", 2)
    assert sorted(spark.read.parquet(str(tmp_path / "stopped")).collect()) == sorted(whole.collect())
