"""Blends and the released family against pandas over the same tables."""

from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from quillmark.operators.significance import mcnemar_from_counts
from quillmark.plans.blends import FAMILIES, blend_acceptance_job, release_job

LABELS = """
SELECT essay_id, label FROM '{0}/essay_labels.parquet'
QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY labeled_at DESC) = 1"""
PARTS = "SELECT essay_id, any_value(split) AS split FROM '{0}/frozen_splits.parquet' GROUP BY essay_id HAVING count(*) = 1"
MEANS = """
SELECT essay_id, model, avg(score) AS score FROM (SELECT DISTINCT * FROM '{0}/model_scores.parquet')
WHERE score IS NOT NULL AND fold IS {1} NULL GROUP BY ALL"""


def judged(root, families):
    ask = lambda sql, *a: duckdb.sql(sql.format(root, *a)).df()
    wide = ask(MEANS, "NOT").pivot(index="essay_id", columns="model", values="score")[list(families)].dropna()
    labels = ask(LABELS).set_index("essay_id")
    return wide.join(labels[labels.label.isin([0, 1])], how="inner").join(ask(PARTS).set_index("essay_id"), how="inner")


def macro_f1(label, prediction):
    hits = [((label == c) & (prediction == c)).sum() for c in (0, 1)]
    sizes = [(label == c).sum() + (prediction == c).sum() for c in (0, 1)]
    return sum(2 * h / s if s else 0 for h, s in zip(hits, sizes, strict=True)) / 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_blend_is_compared_with_the_best_family(spark, folder):
    root = data_dir() / folder
    rows = judged(root, FAMILIES)
    fit, held = rows[rows.split == "fit"], rows[rows.split == "holdout"]
    baseline = max(sorted(FAMILIES), key=lambda f: macro_f1(fit.label, fit[f] >= 0.5))
    right = (held[baseline] >= 0.5) == held.label
    got = {r.blend: r for r in blend_acceptance_job(spark, str(root)).collect()}
    names = [c for k in (2, 3, 4) for c in combinations(sorted(FAMILIES), k)]
    assert sorted(got) == sorted("+".join(c) for c in names)
    for c in names:
        prediction = held[list(c)].mean(axis=1) >= 0.5
        r, mine = got["+".join(c)], prediction == held.label
        assert (r.baseline, r.n_b, r.n_c) == (baseline, (mine & ~right).sum(), (~mine & right).sum())
        assert r.macro_f1 == pytest.approx(macro_f1(held.label, prediction))
        assert r.lead == pytest.approx(r.macro_f1 - macro_f1(held.label, held[baseline] >= 0.5))
        assert r.accepted == (r.lead > 0 and mcnemar_from_counts(r.n_b, r.n_c)[2] < 0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_cheapest_family_that_is_not_worse_is_released(spark, folder, tmp_path):
    root = data_dir() / folder
    cuts = dict(duckdb.sql(f"SELECT DISTINCT model, if(kind = 'margin', 0, 0.5)::DOUBLE FROM '{root}/model_scores.parquet'").fetchall())
    rows = judged(root, sorted(cuts))
    held = rows[rows.split == "holdout"]
    right = {f: (held[f] >= cut) == held.label for f, cut in cuts.items()}
    best = max(sorted(cuts), key=lambda f: macro_f1(held.label, held[f] >= cuts[f]))
    cost = duckdb.sql(f"SELECT model, median(fit_seconds) AS m FROM (SELECT DISTINCT * FROM '{root}/tuning_trials.parquet') "
                      "WHERE status = 'ok' GROUP BY model").df().set_index("model").m
    p = {f: mcnemar_from_counts(int((right[f] & ~right[best]).sum()), int((~right[f] & right[best]).sum()))[2] for f in cuts}
    chosen = min((f for f in sorted(cuts) if f == best or p[f] >= 0.05), key=lambda f: cost.get(f, np.inf))
    got = release_job(spark, str(root), out_dir=str(tmp_path)).toPandas().set_index("essay_id")
    assert set(got.model) == {chosen}
    scores = duckdb.sql(MEANS.format(root, "")).df().query("model == @chosen").set_index("essay_id").score
    template = pd.read_parquet(root / "submission_template.parquet").essay_id
    assert sorted(got.index) == sorted(template)
    expected = scores.reindex(got.index)
    assert np.allclose(got.score.astype(float), expected, equal_nan=True)
    assert (got.label.dropna() == (expected.dropna() >= cuts[chosen])).all() and (got.label.isna() == expected.isna()).all()
    report = spark.read.parquet(str(next(tmp_path.glob("release_job/*/report")))).toPandas().set_index("model")
    assert report.chosen.idxmax() == chosen and np.allclose(report.p_value, pd.Series(p).reindex(report.index))
