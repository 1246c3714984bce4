"""CSV round trips keep ids, quotes, newlines and surrounding spaces; wide features pack by header."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from quillmark.sources import csv as C
from quillmark.sources.workspace import write_submission


def test_text_round_trip_keeps_quotes_newlines_and_spaces(spark):
    # made-up essays exercising quoting, line breaks, leading zeros and blanks
    rows = [("007", 'He said "hi",\nthen left.\r\n'), ("a2", "  padded  "), ("a3", ""), ("a4", "x,y;z")]
    df = spark.createDataFrame(rows, "essay_id string, text string")
    out = tempfile.mkdtemp(prefix="csv-") + "/texts"
    C.write_text_csv(df, out)
    back = {r["essay_id"]: r["text"] for r in C.read_text_csv(spark, out).collect()}
    assert back == dict(rows)


def test_wide_features_pack_into_sparse_rows(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/features.csv"
    with open(path, "w") as f:
        f.write("id,label,0001,0002,0003\n007,1,0.5,0,0.25\n008,0,0,0,0\n")
    got = {r["essay_id"]: (r["label"], list(r["term_ids"]), list(r["weights"]))
           for r in C.read_feature_csv(spark, path).collect()}
    assert got == {"007": (1, [1, 3], [0.5, 0.25]), "008": (0, [], [])}


def test_submission_file_is_headed_and_complete(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/sub"
    df = spark.createDataFrame([("007", 1), ("a2", 0)], "essay_id string, label int")
    write_submission(df, out)
    back = spark.read.option("header", True).schema("id string, label int").csv(out)
    assert sorted(map(tuple, back.collect())) == [("007", 1), ("a2", 0)]
    assert [p.read_text().splitlines()[0] for p in Path(out).glob("*.csv")] == ["id,label"]
    assert back.filter(F.col("label").isNull()).count() == 0


def test_wide_files_are_matched_by_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text("id,label,b,a,only_train\n007,1,0.5,0,3\n008,0,0,0,1\n")
    (tmp_path / "test.csv").write_text("only_test,a,id,b\n1,0.25,'1',\n0,1e-3,\"x,y\",2\n")
    rows, alone = C.read_aligned(spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv")
    found = {r.essay_id: (r.side, r.label, r.term_ids, [round(w, 6) for w in r.weights]) for r in rows.collect()}
    assert found == {"007": ("train", 1, [2], [0.5]), "008": ("train", 0, [], []),
                     "'1'": ("test", None, [1], [0.25]), "x,y": ("test", None, [1, 2], [0.001, 2.0])}
    assert {tuple(r) for r in alone.collect()} == {("train", "only_train"), ("test", "only_test")}


def test_wide_file_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([("0,1", 1, [1, 3], [0.1, 1e-7]), ('"q"', 0, [], []), ("2", 1, [2, 9], [3.0, 4.0])],
                                 "essay_id string, label int, term_ids array<int>, weights array<float>")
    C.write_feature_csv(rows, f"{tmp_path}/wide", {3: "three", 1: "one", 2: "two"})
    back = C.read_feature_csv(spark, f"{tmp_path}/wide", terms={"one": 1, "two": 2, "three": 3})
    want = {tuple(map(str, r)) for r in rows.filter("essay_id != '2'").collect()}
    assert {tuple(map(str, r)) for r in back.filter("essay_id != '2'").collect()} == want
    assert [(r.term_ids, r.weights) for r in back.filter("essay_id = '2'").collect()] == [([2], [3.0])]
