"""CSV readers and writers for feature tables, essay text and predictions.

Wide feature files (an id column, an optional label, then one column per term)
are read with a schema built from their header, so no inference pass runs and
an id such as '007' stays a string; the term columns are packed straight away
into sparse (term_ids, weights) rows. Text files may hold quoted, multi-line
fields; such files cannot be split, so convert them to Parquet once.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of a headed CSV (read as one small text scan)."""
    first = spark.read.text(path).limit(1).collect()
    return [c.strip() for c in next(csv.reader([first[0][0]]))] if first else []


def read_feature_csv(spark: SparkSession, path: str, id_col: str = "id", label_col: str = "label",
                     terms: dict[str, int] | None = None) -> DataFrame:
    """(essay_id, [label], term_ids, weights) from a wide headed CSV, term ids ascending.

    ``terms`` numbers the columns that are features; others aren't read. Without it, all
    columns but the id and the label are features, numbered 1.. in header order. Zero and
    empty cells are left out of the sparse row. The label is never packed as a feature.
    """
    names = header(spark, path)
    if terms is None:
        terms = {c: k for k, c in enumerate([c for c in names if c not in (id_col, label_col)], 1)}
    features = sorted((terms[c], c) for c in names if c in terms and c not in (id_col, label_col))
    fields = [T.StructField(c, T.StringType() if c == id_col else
                            (T.IntegerType() if c == label_col else T.FloatType())) for c in names]
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("escape", '"')
           .schema(T.StructType(fields)).csv(path))
    keep = [F.col(id_col).alias("essay_id")] + ([F.col(label_col)] if label_col in names else [])
    cells = F.array(*[F.col(f"`{c}`") for _, c in features]).cast("array<float>")
    ids = F.array(*[F.lit(k) for k, _ in features]).cast("array<int>")
    # A null cell is neither equal to zero nor different from it, so it is left out as well.
    kept = F.filter(F.arrays_zip(ids.alias("t"), cells.alias("v")), lambda s: s["v"] != 0)
    rows = raw.select(*keep, kept.alias("cells"))
    return rows.select(*rows.columns[:-1], F.col("cells.t").alias("term_ids"), F.col("cells.v").alias("weights"))


def read_aligned(spark: SparkSession, train_path: str, test_path: str, id_col: str = "id", label_col: str = "label",
                 terms: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Two wide files as one sparse table, their columns matched by name, and the columns that only one has.

    The first table has essay_id, side ('train' or 'test'), label (null for test), term_ids
    and weights; a row without any kept term has empty lists. ``terms`` numbers the
    features; without it, the names that both files have are numbered in alphabetical
    order. The second table has side and name. Column order in the files doesn't matter.
    """
    names = {"train": header(spark, train_path), "test": header(spark, test_path)}
    for side, found in names.items():
        if len(set(found)) < len(found):
            raise ValueError(f"the {side} file repeats a column name")
    features = {side: set(found) - {id_col, label_col} for side, found in names.items()}
    common = sorted(features["train"] & features["test"])
    terms = {c: terms[c] for c in common if c in terms} if terms else {c: k for k, c in enumerate(common, 1)}
    train = read_feature_csv(spark, train_path, id_col, label_col, terms)
    test = read_feature_csv(spark, test_path, id_col, label_col, terms)
    rows = [part.select("essay_id", F.lit(side).alias("side"),
                        (F.col(label_col) if side == "train" and label_col in part.columns else F.lit(None))
                        .cast("int").alias("label"), "term_ids", "weights")
            for side, part in (("train", train), ("test", test))]
    alone = [(side, c) for side in features for c in sorted(features[side] - set(common))]
    return rows[0].unionByName(rows[1]), spark.createDataFrame(alone, "side string, name string")


def write_feature_csv(rows: DataFrame, path: str, terms: dict[int, str], label: bool = True) -> None:
    """Write sparse rows (essay_id, [label], term_ids, weights) as a wide headed CSV.

    ``terms`` gives the names of the term columns in the order in which they are written;
    other terms are left out and absent weights are 0. Every part of the file has the header.
    """
    places = {term: k for k, term in enumerate(terms)}
    head = ["id"] + (["label"] if label else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(cells: list[list]) -> pa.RecordBatch:
            text = io.StringIO()
            csv.writer(text, lineterminator="\n").writerows(cells)
            return pa.RecordBatch.from_arrays([pa.array([text.getvalue()[:-1]])], names=["value"])

        yield lines([head + list(terms.values())])
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(len(head) + 1)]
            values = batch.column(len(head) + 1)
            for start in range(0, batch.num_rows, 256):
                cells = []
                for k in range(start, min(start + 256, batch.num_rows)):
                    wide = ["0"] * len(places)
                    # Weights are written with the fewest digits that give the same 32-bit number back.
                    for term, weight in zip(columns[-1][k], values[k].values.to_numpy(), strict=True):
                        if term in places:
                            wide[places[term]] = str(weight)
                    cells.append([c[k] for c in columns[:-1]] + wide)
                if cells:
                    yield lines(cells)

    (rows.select("essay_id", *head[1:], "term_ids", "weights").mapInArrow(run, "value string")
     .write.text(path))


def read_text_csv(spark: SparkSession, path: str, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(essay_id, text) from a headed CSV with quoted, possibly multi-line text; empty text is ''."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(F.col(id_col).cast("string").alias("essay_id"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write (essay_id, text) as a headed CSV that ``read_text_csv`` reads back unchanged."""
    (df.select(F.col("essay_id").alias("id"), F.col("text")).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_trial_log(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """A trial log written as JSON lines or headed CSV; settings absent from a record read as NULL."""
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
