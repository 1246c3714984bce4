"""Jobs over the supplied term vectors: presence, profiles, sparsity and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import VOCAB_SIZE, vector_problem
from ..operators import prep
from ..operators.shift import ks_distance
from ..operators.vectors import binarize, profile_by_class, term_range, to_long
from ..sources.tables import Tables


def binarize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every valid vector with its positive weights replaced by 1 (presence)."""
    t = Tables(spark, root)
    return binarize(prep.valid_vectors(t.essay_vectors, t.essays))


def class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median of every term weight by class over the labelled essays, zeros included."""
    t = Tables(spark, root)
    rows = prep.valid_vectors(t.essay_vectors).join(
        prep.labelled_essays(t.essays, t.essay_labels), "essay_id")
    return profile_by_class(spark, rows)


def sparsity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, width and density of the feature vectors for training and test essays."""
    t = Tables(spark, root)
    cur = prep.current_columns(t.essays, "batch")
    rows = prep.valid_vectors(t.essay_vectors).join(cur, "essay_id").select(
        "batch", F.size(F.filter("weights", lambda w: w > 0)).alias("nnz"))
    return rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("nnz").alias("mean_nonzero"),
        F.median("nnz").alias("median_nonzero"), F.sum("nnz").alias("total")
    ).select("batch", F.col("n_rows").cast("bigint"), F.lit(VOCAB_SIZE).alias("n_columns"),
             F.col("mean_nonzero").cast("double"), F.col("median_nonzero").cast("double"),
             (F.col("total") / (F.col("n_rows") * VOCAB_SIZE)).alias("density"))


def ks_drift_terms(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov distance between training and test essays for every term weight."""
    t = Tables(spark, root)
    cur = prep.current_columns(t.essays, "batch").select(
        "essay_id", F.when(F.col("batch") == "train", 0).otherwise(1).alias("side"))
    rows = prep.valid_vectors(t.essay_vectors).join(cur, "essay_id")
    sizes = rows.groupBy("side").agg(F.count(F.lit(1)).alias("n"))
    long = (to_long(rows, ["side"]).filter(F.col("value") != 0)
            .select("term_id", "side", F.col("value").cast("double").alias("value")))
    ks = ks_distance(long, sizes, ["term_id"])
    n = {int(r["side"]): int(r["n"]) for r in sizes.collect()}
    return (term_range(spark).join(ks.select("term_id", "ks"), "term_id", "left")
            .select("term_id", F.lit(n.get(0, 0)).cast("bigint").alias("n_train"),
                    F.lit(n.get(1, 0)).cast("bigint").alias("n_test"),
                    F.coalesce("ks", F.lit(0.0)).alias("ks")))


def feature_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks learners rely on, as one row per side (train, test) of the supplied vectors.

    Counts rows, rows without a valid vector, and invalid vectors by reason
    (length mismatch, term out of range, unsorted terms, non-finite or negative
    weights; complement naive Bayes needs non-negative weights), the widest term
    id seen, and for the training side whether both labels are present. ``ok``
    is true when nothing blocks training or scoring.
    """
    t = Tables(spark, root)
    essays = prep.current_columns(t.essays, "batch")
    labels = prep.valid_labels(t.essay_labels)
    vec = prep.distinct_vectors(t.essay_vectors).withColumn("problem", vector_problem())
    rows = (essays.join(vec, "essay_id", "left").join(labels, "essay_id", "left")
            .withColumn("label", F.when(F.col("batch") == "train", F.col("label"))))
    out = rows.groupBy(F.col("batch").alias("side")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("term_ids").isNull()).alias("n_without_vector"),
        F.count_if(F.col("problem") == "length_mismatch").alias("n_length_mismatch"),
        F.count_if(F.col("problem") == "term_out_of_range").alias("n_term_out_of_range"),
        F.count_if(F.col("problem") == "terms_not_ascending").alias("n_terms_not_ascending"),
        F.count_if(F.col("problem") == "weight_not_finite").alias("n_weight_not_finite"),
        F.count_if(F.col("problem") == "weight_negative").alias("n_weight_negative"),
        F.max(F.array_max("term_ids")).alias("max_term_id"),
        F.count_if(F.col("label") == 0).alias("n_label_0"),
        F.count_if(F.col("label") == 1).alias("n_label_1"))
    both = (F.col("side") != "train") | ((F.col("n_label_0") > 0) & (F.col("n_label_1") > 0))
    invalid = sum(F.col(f"n_{problem}") for problem in (
        "length_mismatch", "term_out_of_range", "terms_not_ascending", "weight_not_finite", "weight_negative"))
    return out.select("*", both.alias("both_labels_present"),
                      (both & (F.col("n_rows") > 0) & (invalid == 0)).alias("ok"))
