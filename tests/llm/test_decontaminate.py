"""Benchmark passages in documents: verbatim, with other values, and texts that only look alike."""

import os

import duckdb

from quillmark.llm import decontaminate as d

ASKED = ("Anna has 12 apples and gives 5 apples to Ben before lunch, so how many apples does Anna still have "
         "when she walks 3 km home with Ben in the evening after work?")


def found(spark, texts, items=(ASKED,)):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    return sorted((r.doc_id, r.item_id) for r in d.contaminated(docs, items).collect())


def test_other_values_are_found_when_they_are_consistent(spark):
    again = (ASKED.replace("Anna", "Clara").replace("Ben", "Dan").replace("12", "31").replace("5", "7")
             .replace("3 km", "9 miles"))
    mixed = again.replace("home with Dan", "home with Erik")
    padding = "The rest of this page is about something else entirely and goes on for a while. "
    texts = [ASKED, padding + ASKED + " " + padding, padding + again, padding + mixed, padding * 20, None, "", "Anna"]
    assert found(spark, texts) == [(0, 0), (1, 0), (2, 0)]


def test_letter_case_does_not_matter(spark):
    padding = "The rest of this page is about something else entirely and goes on for a while. "
    texts = [ASKED.upper(), padding + ASKED.upper(), padding + ASKED.lower(), padding.upper() * 20]
    assert found(spark, texts) == [(0, 0), (1, 0), (2, 0)]
    assert found(spark, [padding + ASKED], [ASKED.upper()]) == [(0, 0)]


def test_lists_of_values_may_change(spark):
    asked = ("Find the mean of 12, 15, 18, 21 and 30 and say which of these numbers lies closest to the mean "
             "that you have found")
    again = asked.replace("12, 15, 18, 21 and 30", "7, 9, 14, 22 and 43")
    texts = ["so " * n + again for n in range(4)] + ["1, 2, 3, 4, 5, 6, 7, 8 and 9 " * 9]
    assert found(spark, texts, [asked, "11, 12, 13, 14, 15, 16, 17, 18 and 19"]) == [(n, 0) for n in range(4)]


def test_short_questions_are_found_at_every_position(spark):
    asked = ["which river runs through the city of ghent", "which river runs through the old city of liege",
             "who wrote this opera", "how many days are in 3 weeks"]
    texts = ["so " * n + question + " and why" for question in asked for n in range(4)]
    texts += ["how many days are in 5 weeks then", "how many days are in this month", "who wrote that opera"]
    assert found(spark, texts, asked) == [(4 * k + n, k) for k in range(4) for n in range(4)] + [(16, 3)]


def test_words_and_templates_align(spark):
    texts = [ASKED, "O'Neil's 3.14 m², 12km #@~ x#1 -- «Über» 5 kg", "", "...", "a\n\nB 7 kg. C", "日本 ３ kg", "in İzmir, İKİ 2 KG"]
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        d.raw_words(F.col("t")).alias("raw"), d.plain_words(F.col("t")).alias("plain"),
        d.template_words(F.col("t")).alias("template")).collect()
    assert all(len(r.raw) == len(r.plain) == len(r.template) for r in rows), rows


def test_short_items_null_keys_and_repeats(spark):
    assert found(spark, ["two words", "two words more", None], ["two words", None, ""]) == [(0, 0), (1, 0)]
    docs = spark.createDataFrame([(None, ASKED), (None, ASKED), (4, "w " * 100000)], "doc_id long, text string")
    items = spark.createDataFrame([(None, ASKED), (None, ASKED)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in d.contaminated(docs, items).collect()] == [(None, None)]
    assert d.contaminated(docs.limit(0), items).collect() == []
    assert d.contaminated(docs, items.limit(0)).collect() == []


def test_shuffled_join_gives_the_same(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = {(r.doc_id, r.item_id) for r in d.contaminated(docs, items).collect()}
    assert rows == {(r.doc_id, r.item_id)
                    for r in d.contaminated(docs, items, d.TemplateSpec(broadcast_rows=0)).collect()}
    verbatim = duckdb.sql(f"""select doc_id, item_id from (select doc_id, lower(text) as text from '{folder}/documents.parquet') d
                              join (select item_id, lower(text) as text from '{folder}/benchmark.parquet') b
                              on contains(d.text, b.text)""").fetchall()
    assert rows == set(verbatim)
