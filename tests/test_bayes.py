"""Complement naive Bayes jobs against a brute-force NumPy version on the same rows."""

import numpy as np
import pytest

from conftest import data_dir
from learner_data import LearnerData, macro_f1
from quillmark.plans import bayes

ALPHAS = [0.01, 0.05, 0.1, 0.5, 1.0, 2.0, 5.0, 8.0, 10.0, 12.0, 15.0, 20.0]


def cnb_scores(x_fit, y_fit, x, alpha, norm):
    w = []
    for c in (0, 1):
        n = x_fit[y_fit != c].sum(axis=0)
        wc = np.log((alpha + n) / (alpha * x_fit.shape[1] + n.sum()))
        if norm:
            wc = wc / np.abs(wc).sum()
        w.append(wc)
    return x @ w[0], x @ w[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_dir() / request.param)


def test_holdout_grid_matches_numpy(spark, folder):
    d = LearnerData(folder)
    fit, xf = d.fit()
    hold, xh = d.holdout()
    got = {(r["alpha"], r["norm"]): r for r in bayes.holdout_grid_search_cnb(spark, folder).collect()}
    assert len(got) == 24
    yf, yh = fit["label"].to_numpy(), hold["label"].to_numpy()
    for alpha in ALPHAS:
        for norm in (True, False):
            s0, s1 = cnb_scores(xf, yf, xh, alpha, norm)
            pred = (s1 < s0).astype(int)
            assert got[(alpha, norm)]["macro_f1"] == pytest.approx(macro_f1(yh, pred), abs=1e-9)
            conf = 1 / (1 + np.exp(s1 - s0))
            best = max((macro_f1(yh, (conf >= i / 100).astype(int)), -i) for i in range(30, 91))
            assert got[(alpha, norm)]["tuned_macro_f1"] == pytest.approx(best[0], abs=1e-9)


def test_cross_val_scores_match_numpy(spark, folder):
    d = LearnerData(folder)
    fit, xf = d.fit()
    test, xt = d.test()
    yf, folds = fit["label"].to_numpy(), fit["fold"].to_numpy()
    got = {(r["essay_id"], r["role"]): r["score"] for r in bayes.cross_val_scores_cnb(spark, folder).collect()}
    assert len(got) == len(fit) + len(test)
    test_conf = np.zeros(len(test))
    present = sorted(set(folds))
    for f in present:
        tr = folds != f
        s0, s1 = cnb_scores(xf[tr], yf[tr], xf, 1.0, False)
        conf = 1 / (1 + np.exp(s1 - s0))
        for i in np.nonzero(folds == f)[0]:
            assert got[(fit["essay_id"][i], "oof")] == pytest.approx(conf[i], rel=1e-9, abs=1e-12)
        t0, t1 = cnb_scores(xf[tr], yf[tr], xt, 1.0, False)
        test_conf += 1 / (1 + np.exp(t1 - t0))
    test_conf /= len(present)
    for i, e in enumerate(test["essay_id"]):
        assert got[(e, "test")] == pytest.approx(test_conf[i], rel=1e-9, abs=1e-12)


def test_submission_labels_every_template_id(spark, folder):
    d = LearnerData(folder)
    fit, xf = d.fit()
    train, xtr = d.training()
    tmpl, xtm = d.template()
    yf, folds = fit["label"].to_numpy(), fit["fold"].to_numpy()
    best, best_key = -1.0, None
    for alpha in ALPHAS:
        for norm in (True, False):
            f1s = []
            for f in sorted(set(folds)):
                tr, va = folds != f, folds == f
                s0, s1 = cnb_scores(xf[tr], yf[tr], xf[va], alpha, norm)
                f1s.append(macro_f1(yf[va], (s1 < s0).astype(int)))
            if np.mean(f1s) > best + 1e-12:
                best, best_key = float(np.mean(f1s)), (alpha, norm)
    s0, s1 = cnb_scores(xtr, train["label"].to_numpy(), xtm, *best_key)
    want = dict(zip(tmpl["essay_id"], (s1 < s0).astype(int)))
    got = {r["essay_id"]: r["label"] for r in bayes.cnb_submission_job(spark, folder).collect()}
    assert got == want
