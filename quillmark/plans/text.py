"""Text feature jobs over the current version of every essay.

Features are projections of the ``text`` column (see ``functions.text``), so the
only shuffle is the one that resolves each essay's current version. The
vocabulary job is a word count with map-side combining and a distributed top-k;
TF-IDF and character n-grams are computed per essay from array expressions, with
the fitted vocabulary (bounded at 5,000 terms) shipped in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as TX
from ..operators import prep
from ..operators.ordered import running_counts
from ..operators.text_features import (
    STRUCTURAL_ORDER,
    char_ngram_counts,
    fit_vocabulary,
    structural_block,
    structural_columns,
    tfidf_rows,
)
from ..operators.trees import releasing
from ..sources import workspace
from ..sources.saved import SavedTable
from ..sources.tables import Tables


def _current(spark: SparkSession, root: str) -> DataFrame:
    return prep.current_essays(Tables(spark, root).essays).select("essay_id", "batch", "text")


def essay_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Character and word length statistics per current essay."""
    return TX.measured(_current(spark, root), ["essay_id"], TX.length_measures(F.col("text")))


def essay_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of ten layout and formatting patterns per current essay."""
    cols = TX.layout_columns(F.col("text"))
    return _current(spark, root).select("essay_id", *[v.alias(k) for k, v in cols.items()])


def essay_vocab_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Stock machine phrases and hedging words per current essay, raw and per 1,000 words."""
    cols = TX.vocab_columns(F.col("text"))
    base = _current(spark, root).select(
        "essay_id", TX.word_count(F.col("text")).alias("n_words"),
        *[cols[c].alias(c) for c in ("llm_vocab", "hedging", "conclusion", "however")])
    return base.select("*", *[TX.per_thousand(F.col(c), F.col("n_words")).alias(f"{c}_per_kw")
                              for c in ("llm_vocab", "hedging", "conclusion", "however")])


def essay_sentence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sentence count and sentence-length statistics per current essay."""
    return TX.measured(_current(spark, root), ["essay_id"], TX.sentence_measures(F.col("text")))


def essay_lexical_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Type-token ratio, hapax share and repeated-bigram rate per current essay."""
    return TX.measured(_current(spark, root), ["essay_id"], TX.lexical_measures(F.col("text")))


def essay_style_nine(spark: SparkSession, root: str) -> DataFrame:
    """Nine stylometric measures per current essay."""
    return TX.measured(_current(spark, root), ["essay_id"], TX.style_measures(F.col("text")))


def windowed_style_features(spark: SparkSession, root: str, n_tokens: int = 180) -> DataFrame:
    """The nine stylometric measures on each essay's first ``n_tokens`` tokens (text kept as is)."""
    window = TX.first_tokens(F.col("text"), n_tokens)
    rows = _current(spark, root).select("essay_id", window.alias("window"))
    return TX.measured(rows, ["essay_id"], TX.once(F.col("window"), TX.style_measures))


def structural_feature_block(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The forty structural text features as one ordered block, saved and joined to the term vectors.

    Output: essay_id, batch, the forty named feature columns, ``structural`` (the
    same forty values as one array in their fixed order), and the essay's valid
    term vector (empty lists when it has none).
    """
    t = Tables(spark, root)
    block = structural_block(_current(spark, root))
    run = workspace.run_dir(spark, "structural_feature_block", out_dir)
    saved = workspace.materialize(spark, block, f"{run}/structural")
    vec = prep.valid_vectors(t.essay_vectors, t.essays)
    empty_i = F.array().cast("array<int>")
    empty_f = F.array().cast("array<float>")
    return (saved.join(vec, "essay_id", "left")
            .withColumn("term_ids", F.coalesce("term_ids", empty_i))
            .withColumn("weights", F.coalesce("weights", empty_f)))


def refresh_text_features(essays: DataFrame, saved_dir: str) -> DataFrame:
    """The forty structural features of every current essay, from the table saved in ``saved_dir``.

    Only essays that are new, or whose text differs from the one seen last time, are
    computed; ``reused`` is false for them. Run it after each delivery.
    """
    saved = SavedTable(essays.sparkSession, saved_dir, "essay_id")
    current = prep.current_essays(essays).select("essay_id", "text")
    return saved.refresh(current, "text", structural_columns).select("essay_id", *STRUCTURAL_ORDER, "reused")


def feature_separation(features: DataFrame, names: list[str]) -> DataFrame:
    """Per feature: auc and medians of machine against human essays, and the distance ks of train and test.

    ``features`` has batch, label (null where unlabelled) and the columns ``names``. All
    measures follow from one table of running counts over the distinct values of each feature.
    """
    groups = {"machine": F.col("label") == 1, "human": F.col("label") == 0,
              "train": F.col("batch") == "train", "test": F.col("batch") == "test"}
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in names])
    long = features.select(*[F.coalesce(g, F.lit(False)).cast("long").alias(k) for k, g in groups.items()], F.inline(values))
    running = running_counts(long, ["feature"], "value", list(groups))
    sizes = running.groupBy("feature").agg(*[F.sum(k).alias(f"n_{k}") for k in groups])

    def median(group: str) -> Column:
        rank = (F.col(f"n_{group}") - 1) / 2
        middle = [F.min(F.when(F.col(f"upto_{group}") > r, F.col("value"))) for r in (F.floor(rank), F.ceil(rank))]
        return (middle[0] + middle[1]) / 2

    below = F.col("upto_human") - F.col("human") / 2
    apart = F.col("upto_train") / F.col("n_train") - F.col("upto_test") / F.col("n_test")
    pairs = F.col("n_machine") * F.col("n_human")
    return (running.join(sizes, "feature").groupBy("feature").agg(
        F.sum(F.when(pairs > 0, F.col("machine") * below / pairs)).alias("auc"),
        median("human").alias("median_human"), median("machine").alias("median_machine"),
        F.max(F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.abs(apart))).alias("ks")))


def text_feature_audit(spark: SparkSession, root: str) -> DataFrame:
    """How well each text feature alone tells machine from human essays, and how far it drifts from train to test."""
    t = Tables(spark, root)
    features = structural_columns(_current(spark, root), ["essay_id", "batch"])
    label = F.when(F.col("batch") == "train", F.col("label")).alias("label")
    rows = (features.join(prep.valid_labels(t.essay_labels), "essay_id", "left")
            .select("batch", label, *STRUCTURAL_ORDER))
    return feature_separation(rows, STRUCTURAL_ORDER)


def _training_texts(t: Tables) -> DataFrame:
    cur = prep.current_essays(t.essays)
    return (cur.filter(F.col("batch") == "train")
            .join(prep.valid_labels(t.essay_labels), "essay_id").select("essay_id", "text"))


def term_vocabulary(spark: SparkSession, root: str, size: int = 5000) -> DataFrame:
    """The ``size`` most frequent tokens of the labelled training essays, with counts and df."""
    return fit_vocabulary(_training_texts(Tables(spark, root)), size)


def tfidf_vectors(spark: SparkSession, root: str, size: int = 5000,
                  out_dir: str | None = None) -> DataFrame:
    """L2-normalised TF-IDF weights of every current essay over the training vocabulary.

    The long-form table (essay_id, term_index, value) is saved for reuse.
    """
    t = Tables(spark, root)
    train = _training_texts(t)
    vocab = fit_vocabulary(train, size).collect()
    n_train = train.count()
    rows = tfidf_rows(_current(spark, root), vocab, n_train)
    run = workspace.run_dir(spark, "tfidf_vectors", out_dir)
    return workspace.materialize(spark, rows, f"{run}/tfidf")


def char_ngram_hash(spark: SparkSession, root: str, n_min: int = 3, n_max: int = 5,
                    buckets: int = 32768) -> DataFrame:
    """Character n-gram counts per current essay, hashed into ``buckets`` buckets.

    One sparse row per essay: ascending ``bucket_ids`` with their ``counts``.
    """
    return char_ngram_counts(_current(spark, root), n_min, n_max, buckets)


@releasing
def char_lm_odds(spark: SparkSession, root: str, order: int = 3, k: int = 5, seed: int = 42) -> DataFrame:
    """Mean and total log-odds of machine against human from per-class character models, per current essay.

    Labelled training essays are scored out of fold (seeded stratified folds);
    every other essay is scored by the model of all labelled essays.
    """
    from ..operators.charlm import log_odds
    from .splits import assign_folds

    t = Tables(spark, root)
    essays = _current(spark, root)
    folds = assign_folds(prep.labelled_essays(t.essays, t.essay_labels), k, seed)
    rows = essays.join(folds, "essay_id", "left").select("essay_id", "text", "label", "fold")
    return log_odds(rows, order, k)
