"""Jobs over persisted model scores: quality, thresholds, priors and ensembles.

Each function takes a SparkSession and the folder holding the input tables and
returns the result as a DataFrame. Scores are deduplicated (one row per run,
member and essay), out-of-fold rows are joined to each essay's current label,
and predictions use the default cut-off of the score kind (0.5 for probabilities,
0 for margins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import default_prediction, macro_f1_from_counts, noise_verdict, safe_ratio
from ..operators import metrics as M
from ..operators import prep
from ..operators import thresholds as TH
from ..operators.ensemble import bootstrap_macro_f1, member_average, simplex_blend
from ..operators.significance import mcnemar_from_counts
from ..sources import workspace
from ..sources.tables import Tables

RUN = ["run_id", "member"]


def _submitted(spark: SparkSession, job: str, labels: DataFrame, by: list[str], out_dir: str | None) -> DataFrame:
    """Save ``labels`` and a headed essay_id,label file folder per value of ``by``; returns a scan of the saved rows."""
    run = workspace.run_dir(spark, job, out_dir)
    saved = workspace.materialize(spark, labels, f"{run}/predictions")
    workspace.write_submission(saved, f"{run}/submission", by)
    return saved


def _oof(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return prep.oof_scores(t.model_scores, t.essay_labels, kind)


def confusion_matrix_by_run(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted label counts per run and member, all four cells."""
    return M.confusion_matrix(_oof(spark, root), RUN)


def binary_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and false-positive rate per run and member."""
    return M.binary_metrics(_oof(spark, root), RUN)


def macro_f1_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold macro-F1 (mean of both classes' F1) per run and member."""
    return M.macro_f1(_oof(spark, root), RUN)


def classification_report_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per run and member."""
    return M.classification_report(_oof(spark, root), RUN)


def log_loss_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Mean clipped cross-entropy per probability-scored run and member."""
    out = M.log_loss(_oof(spark, root, "probability"), RUN)
    return out.select(*RUN, F.col("n_rows").cast("bigint"), "log_loss")


def roc_auc_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC (ties count half) per run and member."""
    return M.roc_auc(_oof(spark, root), RUN)


def bootstrap_macro_f1_by_run(spark: SparkSession, root: str, n_boot: int = 1000,
                              seed: int = 0) -> DataFrame:
    """Bootstrap standard error and 95% interval of macro-F1, with the 1 SE / 2 SE gates."""
    return bootstrap_macro_f1(_oof(spark, root), RUN, n_boot=n_boot, seed=seed)


def _paired(spark: SparkSession, root: str, model_a: str, model_b: str, member: int) -> DataFrame:
    rows = _oof(spark, root).filter(F.col("member") == member)
    right = (F.col("prediction") == F.col("label"))
    a = rows.filter(F.col("model") == model_a).select(
        "essay_id", "fold", "label", F.col("prediction").alias("pred_a"), right.alias("a_right"))
    b = rows.filter(F.col("model") == model_b).select(
        "essay_id", F.col("fold").alias("fold_b"), F.col("prediction").alias("pred_b"),
        right.alias("b_right"))
    return a, b


def mcnemar_models(spark: SparkSession, root: str, model_a: str = "cnb", model_b: str = "svm",
                   member: int = 0) -> DataFrame:
    """Paired McNemar test of two model families on the essays both scored out of fold.

    Only the two discordant counts reach the driver; the p-value is computed from them.
    """
    a, b = _paired(spark, root, model_a, model_b, member)
    # A model family may have several runs; each (essay, run) pair counts as scored.
    pairs = a.join(b, "essay_id")
    c = pairs.agg(F.count(F.lit(1)).alias("n_pairs"),
                  F.sum((F.col("a_right") & ~F.col("b_right")).cast("long")).alias("n_b"),
                  F.sum((~F.col("a_right") & F.col("b_right")).cast("long")).alias("n_c")).first()
    n_pairs, n_b, n_c = int(c["n_pairs"]), int(c["n_b"] or 0), int(c["n_c"] or 0)
    exact, stat, p = mcnemar_from_counts(n_b, n_c)
    schema = T.StructType([
        T.StructField("model_a", T.StringType()), T.StructField("model_b", T.StringType()),
        T.StructField("n_pairs", T.LongType()), T.StructField("n_b", T.LongType()),
        T.StructField("n_c", T.LongType()), T.StructField("exact", T.BooleanType()),
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType())])
    return spark.createDataFrame([(model_a, model_b, n_pairs, n_b, n_c, exact, stat, p)], schema)


def paired_fold_delta(spark: SparkSession, root: str, model_a: str = "gbdt",
                      model_b: str = "logreg", member: int = 0) -> DataFrame:
    """Per-fold macro-F1 difference of two model families with mean, SE and verdict."""
    rows = _oof(spark, root).filter(F.col("member") == member)
    per_fold = M.macro_f1(rows.filter(F.col("model").isin(model_a, model_b)), ["model", "fold"])
    fa = per_fold.filter(F.col("model") == model_a).select("fold", F.col("macro_f1").alias("fa"))
    fb = per_fold.filter(F.col("model") == model_b).select("fold", F.col("macro_f1").alias("fb"))
    d = fa.join(fb, "fold").select((F.col("fa") - F.col("fb")).alias("delta"))
    s = d.agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
              F.avg("delta").alias("mean_delta"),
              F.stddev_samp("delta").alias("sd"))
    se = F.when(F.col("n_folds") >= 2, F.col("sd") / F.sqrt(F.col("n_folds")))
    out = s.select("n_folds", "mean_delta", se.alias("se"))
    ratio = F.when(F.col("se") != 0, F.col("mean_delta") / F.col("se"))
    return out.withColumn("ratio", ratio).withColumn("verdict", noise_verdict(F.col("ratio")))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and shares of the training labels and of each run's test predictions."""
    t = Tables(spark, root)
    lab = prep.labelled_essays(t.essays, t.essay_labels).select(
        F.lit("labels").alias("source"), "label")
    preds = prep.test_scores(t.model_scores).select(
        F.concat_ws("/", "run_id", F.col("member").cast("string")).alias("source"),
        F.col("prediction").alias("label"))
    return M.label_distribution(lab.unionByName(preds), ["source"])


def grid_threshold_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Best out-of-fold macro-F1 cut-off among 0.30, 0.31, ..., 0.90 per run and member."""
    return TH.grid_threshold(_oof(spark, root, "probability"), RUN)


def quantile_threshold_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Best out-of-fold macro-F1 cut-off among 241 score quantiles (0.20 to 0.60)."""
    return TH.quantile_threshold(_oof(spark, root), RUN)


DEFAULT_CUTOFFS = (0.50, 0.55, 0.58, 0.59, 0.60, 0.61, 0.65)


def threshold_sensitivity(spark: SparkSession, root: str,
                          cutoffs: tuple[float, ...] = DEFAULT_CUTOFFS) -> DataFrame:
    """Predicted machine share of test essays at each cut-off, per run and member."""
    rows = prep.test_scores(Tables(spark, root).model_scores, "probability")
    out = TH.sweep(rows, RUN, cutoffs)
    return out.select(*RUN, "cutoff", F.col("n_rows").cast("bigint"), "positive_rate")


def _train_prior(t: Tables) -> DataFrame:
    return prep.labelled_essays(t.essays, t.essay_labels).agg(
        F.avg(F.col("label").cast("double")).alias("train_prior"))


def prior_threshold(spark: SparkSession, root: str, target_prior: float = 0.54) -> DataFrame:
    """Move each run's tuned cut-off to a new class prior; machine share of test essays there."""
    t = Tables(spark, root)
    tuned = TH.grid_threshold(prep.oof_scores(t.model_scores, t.essay_labels, "probability"), RUN)
    moved = (tuned.crossJoin(F.broadcast(_train_prior(t)))
             .withColumn("target_prior", F.lit(float(target_prior)))
             .withColumn("moved_threshold", TH.moved_threshold(
                 F.col("threshold"), F.col("train_prior"), F.col("target_prior"))))
    test = prep.test_scores(t.model_scores, "probability")
    rate = TH.positive_rate_at(test, moved.select(*RUN, "moved_threshold"), RUN, "moved_threshold")
    return (moved.join(rate.select(*RUN, F.col("positive_rate").alias("test_rate")), RUN, "left")
            .select(*RUN, "train_prior", "target_prior", "threshold", "moved_threshold", "test_rate"))


def rate_threshold(spark: SparkSession, root: str, share: float = 0.54, out_dir: str | None = None) -> DataFrame:
    """Cut-off making ``share`` of each run member's test essays positive, with the labels.

    Writes one submission per run and member.
    """
    rows = prep.test_scores(Tables(spark, root).model_scores)
    cut = TH.rate_cutoff(rows, RUN, share)
    labels = (rows.join(F.broadcast(cut), RUN)
              .select(*RUN, "essay_id", "threshold",
                      (F.col("score") >= F.col("threshold")).cast("int").alias("label")))
    return _submitted(spark, "rate_threshold", labels, RUN, out_dir)


def approx_rate_threshold(spark: SparkSession, root: str, share: float = 0.54) -> DataFrame:
    """Rate-matched cut-off from an approximate quantile sketch, with the exact rate it gives."""
    rows = prep.test_scores(Tables(spark, root).model_scores)
    cut = TH.approx_rate_cutoff(rows, RUN, share)
    return TH.positive_rate_at(rows, cut, RUN).select(*RUN, "threshold", "positive_rate")


def em_prior(spark: SparkSession, root: str, max_iter: int = 200, tol: float = 1e-8) -> DataFrame:
    """Machine share of the test essays estimated by EM from each run's test probabilities."""
    from ..operators.shift import em_class_prior
    t = Tables(spark, root)
    rows = prep.test_scores(t.model_scores, "probability")
    pi0 = _train_prior(t).first()["train_prior"]
    return em_class_prior(spark, rows, RUN, pi0, max_iter=max_iter, tol=tol)


def adjusted_count_prior(spark: SparkSession, root: str, target_prior: float = 0.54) -> DataFrame:
    """Predicted test machine share corrected by out-of-fold TPR and FPR."""
    t = Tables(spark, root)
    rates = TH.tpr_fpr(prep.oof_scores(t.model_scores, t.essay_labels), RUN)
    test = (prep.test_scores(t.model_scores).groupBy(*RUN)
            .agg(F.avg(F.col("prediction").cast("double")).alias("rate")))
    out = rates.join(test, RUN)
    tpr, fpr, rate, pi = F.col("tpr"), F.col("fpr"), F.col("rate"), F.lit(float(target_prior))
    return out.select(*RUN, "tpr", "fpr", "rate",
                      F.when(tpr != fpr, (rate - fpr) / (tpr - fpr)).alias("prior"),
                      ((rate - pi * tpr) / (1 - pi)).alias("implied_fpr"))


def ensemble_average(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per run and test essay: member mean, spread, label at 0.5 and agreement with member 0.

    Writes one submission of the averaged labels per run.
    """
    rows = prep.test_scores(Tables(spark, root).model_scores, "probability")
    return _submitted(spark, "ensemble_average", member_average(rows), ["run_id"], out_dir)


def weighted_blend(spark: SparkSession, root: str,
                   models: tuple[str, ...] = ("cnb", "logreg", "forest", "gbdt"),
                   step: float = 0.1) -> DataFrame:
    """Non-negative blend weights over model families, best out-of-fold macro-F1 at 0.5."""
    t = Tables(spark, root)
    rows = (prep.oof_scores(t.model_scores, t.essay_labels, "probability")
            .filter(F.col("model").isin(*models)))
    return simplex_blend(rows, list(models), step)


def slice_metrics_long(spark: SparkSession, root: str, share: float = 0.30) -> DataFrame:
    """Macro-F1 per run and member on all out-of-fold essays and on the longest 30%."""
    from ..functions.text import word_count
    t = Tables(spark, root)
    cur = prep.current_essays(t.essays)
    lab = cur.filter(F.col("batch") == "train").join(prep.valid_labels(t.essay_labels), "essay_id")
    cut = lab.agg(F.percentile(word_count(F.col("text")), 1.0 - share).alias("cut"))
    words = cur.select("essay_id", word_count(F.col("text")).alias("n_words"))
    rows = (prep.oof_scores(t.model_scores, t.essay_labels)
            .join(words, "essay_id").crossJoin(F.broadcast(cut)))
    both = (rows.withColumn("slice", F.lit("all"))
            .unionByName(rows.filter(F.col("n_words") >= F.col("cut")).withColumn("slice", F.lit("long"))))
    out = M.macro_f1(both, RUN + ["slice"])
    return out.select(*RUN, "slice", "n_rows", "macro_f1")


def prompt_slice_metrics(spark: SparkSession, root: str, member: int = 0) -> DataFrame:
    """Macro-F1, label rate and predicted rate per model family and essay prompt."""
    t = Tables(spark, root)
    cur = prep.current_columns(t.essays, "prompt_id")
    rows = (prep.oof_scores(t.model_scores, t.essay_labels)
            .filter(F.col("member") == member).join(cur, "essay_id"))
    by = ["model", "prompt_id"]
    c = M.confusion_counts(rows, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n_rows"))
    titles = t.prompts.select("prompt_id", F.trim(F.col("title")).alias("title"))
    return (c.join(F.broadcast(titles), "prompt_id", "left")
            .select("model", "prompt_id", "title", n.cast("bigint").alias("n_rows"),
                    safe_ratio(tp + fn, n).alias("label_rate"),
                    safe_ratio(tp + fp, n).alias("predicted_rate"),
                    macro_f1_from_counts(tp, fp, fn, tn).alias("macro_f1")))


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each run member's test labels checked against the submission template."""
    t = Tables(spark, root)
    rows = (t.model_scores.filter(F.col("fold").isNull()).dropDuplicates()
            .withColumn("label", default_prediction()))
    template = t.submission_template.select("essay_id").distinct()
    n_template = template.agg(F.count(F.lit(1)).alias("n_template"))
    per_id = rows.groupBy(*RUN, "essay_id").agg(F.count(F.lit(1)).alias("copies"))
    ids = (per_id.join(template.withColumn("in_template", F.lit(True)), "essay_id", "left")
           .groupBy(*RUN).agg(
               F.sum(F.when(F.col("in_template").isNull(), 1).otherwise(0)).alias("n_extra"),
               F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).alias("n_repeated"),
               F.sum(F.when(F.col("in_template"), 1).otherwise(0)).alias("n_covered")))
    lab = rows.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("label").isNull() | ~F.col("label").isin(0, 1), 1).otherwise(0)).alias("n_invalid_label"),
        F.avg(F.when(F.col("label").isin(0, 1), F.col("label").cast("double"))).alias("positive_rate"))
    out = lab.join(ids, RUN).crossJoin(F.broadcast(n_template))
    n_missing = F.col("n_template") - F.col("n_covered")
    out = out.withColumn("n_missing", n_missing)
    ok = ((F.col("n_missing") == 0) & (F.col("n_extra") == 0) & (F.col("n_repeated") == 0)
          & (F.col("n_invalid_label") == 0) & (F.col("n_rows") == F.col("n_template")))
    return out.select(*RUN, *[F.col(c).cast("bigint").alias(c) for c in (
        "n_rows", "n_template", "n_missing", "n_extra", "n_repeated", "n_invalid_label")],
        "positive_rate", ok.alias("ok"))


def model_comparison(spark: SparkSession, root: str, member: int = 0) -> DataFrame:
    """Per model family: out-of-fold macro-F1, cut-off tuned on 'fit' rows, holdout score there."""
    t = Tables(spark, root)
    splits = t.frozen_splits.groupBy("essay_id").agg(
        F.countDistinct("split").alias("n_split"), F.first("split").alias("split"))
    splits = splits.filter(F.col("n_split") == 1).select("essay_id", "split")
    rows = (prep.oof_scores(t.model_scores, t.essay_labels, "probability")
            .filter(F.col("member") == member).join(splits, "essay_id"))
    by = ["model"]
    oof = M.macro_f1(rows, by).select("model", F.col("macro_f1").alias("oof_macro_f1"))
    tuned = TH.grid_threshold(rows.filter(F.col("split") == "fit"), by).select(
        "model", "threshold", F.col("macro_f1").alias("selection_f1"))
    hold = (rows.filter(F.col("split") == "holdout").join(tuned.select("model", "threshold"), "model")
            .withColumn("prediction", (F.col("score") >= F.col("threshold")).cast("int")))
    hold_f1 = M.macro_f1(hold, by).select("model", F.col("macro_f1").alias("holdout_macro_f1"))
    runs = rows.groupBy("model").agg(F.countDistinct("run_id").alias("n_runs"))
    return (runs.join(oof, "model").join(tuned, "model", "left").join(hold_f1, "model", "left")
            .select("model", F.col("n_runs").cast("bigint"), "oof_macro_f1", "threshold",
                    "selection_f1", "holdout_macro_f1"))


def pseudo_label_round(spark: SparkSession, root: str, hi: float = 0.92, lo: float = 0.08,
                       pseudo_weight: float = 0.5, model: str = "gbdt", member: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    """Labelled essays plus confidently scored test essays of each run as half-weight pseudo-labels.

    Writes this training set and a report of the rows added per run; a run none of whose
    essays was scored confidently enough is reported with zero counts.
    """
    from ..operators.ensemble import add_pseudo_labels
    t = Tables(spark, root)
    labelled = prep.labelled_essays(t.essays, t.essay_labels)
    test = (prep.test_scores(t.model_scores)
            .filter((F.col("model") == model) & (F.col("member") == member))
            .select("run_id", "essay_id", "score"))
    run = workspace.run_dir(spark, "pseudo_label_round", out_dir)
    saved = workspace.materialize(
        spark, add_pseudo_labels(labelled, test, hi=hi, lo=lo, weight=pseudo_weight), f"{run}/training_set")
    pseudo = F.col("source") == "pseudo"
    workspace.write_parquet(saved.groupBy("run_id").agg(
        F.count_if(~pseudo).alias("n_labelled"),
        F.count_if(pseudo & (F.col("label") == 1)).alias("n_pseudo_positive"),
        F.count_if(pseudo & (F.col("label") == 0)).alias("n_pseudo_negative")), f"{run}/report")
    return saved
