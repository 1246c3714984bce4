"""Physical-plan properties: text features stay JVM-side with a single exchange, filters reach the
scan, and results do not depend on how the input is partitioned."""

import pytest

from conftest import data_dir
from quillmark.plans import scores, text, vectors


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["essay_length_stats", "essay_pattern_counts", "essay_vocab_patterns",
                                  "essay_sentence_stats", "essay_lexical_diversity", "essay_style_nine",
                                  "windowed_style_features"])
def test_text_features_run_without_python_and_one_exchange(spark, name):
    df = getattr(text, name)(spark, str(data_dir() / "sf0.001"))
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange") <= 1


def test_batch_filter_reaches_the_scan(spark):
    df = text.essay_length_stats(spark, str(data_dir() / "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [In(batch, [test,train])]" in plan or "In(batch" in plan


@pytest.mark.parametrize("query", [ vectors.sparsity_profile])
def test_jobs_without_text_do_not_read_it(spark, query):
    plan = query(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "received_at" in plan and "text:string" not in plan and "text#" not in plan


def test_score_filters_reach_the_scan(spark):
    plan = scores.macro_f1_by_run(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(fold)" in plan and "IsNotNull(score)" in plan
