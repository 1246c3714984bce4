"""Text features on small literal essays, checked against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from quillmark.functions import text as TX

SAMPLE = "The cat sat. The cat ran!"


def one_row(spark, text, columns):
    df = spark.createDataFrame([(text,)], "text string").select(F.coalesce("text", F.lit("")).alias("text"))
    return df.select(*[v.alias(k) for k, v in columns(F.col("text")).items()]).first().asDict()


def test_length_stats(spark):
    got = one_row(spark, SAMPLE, TX.length_columns)
    assert got["n_chars"] == 25 and got["n_words"] == 6
    assert got["avg_word_len"] == pytest.approx(3.333333, abs=1e-6)
    assert got["std_word_len"] == pytest.approx(0.471405, abs=1e-6)
    assert got["chars_per_word"] == pytest.approx(4.166667, abs=1e-6)


def test_sentence_stats(spark):
    got = one_row(spark, SAMPLE, TX.sentence_columns)
    assert (got["n_sentences"], got["mean_sent_len"], got["std_sent_len"], got["max_sent_len"]) == (2, 3.0, 0.0, 3)


def test_lexical_diversity(spark):
    got = one_row(spark, SAMPLE, TX.lexical_columns)
    assert got["type_token_ratio"] == pytest.approx(4 / 6)
    assert got["hapax_ratio"] == pytest.approx(2 / 6)
    assert got["repeated_bigram_rate"] == pytest.approx(0.2)


def test_accented_letter_splits_a_token(spark):
    got = one_row(spark, "naïve naïve", TX.lexical_columns)
    # tokens: na, ve, na, ve
    assert got["n_tokens"] == 4
    assert got["type_token_ratio"] == pytest.approx(0.5)
    assert got["hapax_ratio"] == 0.0


def test_layout_patterns(spark):
    text = ("word,\nnext line ( and (two) 12; NASA WORD abc $x+y$ \\alpha\n\nend"
            " it 's done External links URL URLs")
    got = one_row(spark, text, TX.layout_columns)
    assert got["hard_wrap"] == 1
    assert got["ptb_clitic"] == 1
    assert got["wiki"] == 2
    assert got["paren"] == 2
    assert got["digit"] == 2
    assert got["semicolon"] == 1
    assert got["allcaps"] == 2
    assert got["latex"] == 2
    assert got["newline"] == 3
    assert got["para_break"] == 1


def test_vocab_patterns_ignore_case(spark):
    text = "Moreover, it is crucial. However, in Conclusion it is important to note; quite a bit. Bits"
    got = one_row(spark, text, TX.vocab_columns)
    assert got["llm_vocab"] == 2
    assert got["hedging"] == 2
    assert got["conclusion"] == 2
    assert got["however"] == 1


def test_style_nine(spark):
    got = one_row(spark, "I think, my dog runs! My cat sleeps.", TX.style_columns)
    assert got["n_tokens"] == 8
    assert got["liw_pron_1sg"] == pytest.approx(3 / 8)
    assert got["sty_exclam_rate"] == pytest.approx(1 / 8)
    assert got["sty_comma_rate"] == pytest.approx(1 / 8)
    assert got["sty_capitalized_rate"] == pytest.approx(2 / 8)
    # sentences of 5 and 3 tokens
    assert got["cpx_std_sent_len"] == pytest.approx(1.0)
    # lower-cased: my appears twice, the other six once
    assert got["frq_hapax_rate"] == pytest.approx(6 / 8)
    assert got["frq_top10_mass"] == pytest.approx(1.0)


def test_first_tokens_keeps_text_up_to_the_cut(spark):
    df = spark.createDataFrame([("  One, two;  three four",)], "text string")
    assert df.select(TX.first_tokens(F.col("text"), 3)).first()[0] == "  One, two;  three"


def test_measures_split_a_text_once(spark):
    rows = spark.createDataFrame([(1, SAMPLE)], "essay_id int, text string")
    plan = TX.measured(rows, ["essay_id"], TX.style_measures(F.col("text")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") <= 5 and plan.count("array_sort(") + plan.count("sort_array(") == 2
