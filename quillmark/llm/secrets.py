"""Secret scanning with an incremental ledger of file contents.

Each version of a file is addressed by the SHA-256 of its text. The ledger records, for
each (content, rule version) pair, the spans found in it, so a content that was scanned
before, under whatever path, is not scanned again. Findings are joined back to every
path that holds the content. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir
from .columns import without


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern``; those with a short ``group`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
#: Raise this whenever RULES change: contents are then scanned once more.
RULES_VERSION = 1
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches whose spans are gathered together.
RUN = 200
LEDGER = f"content string, rules int, spans {SPAN}"


def rule_spans(text: Column, rank: int, rule: Rule) -> Column:
    """Spans of one rule, in code points with exclusive ends.

    The pieces between matches and the matches themselves add up to the text, so a running
    sum of their lengths gives every position.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), matches.alias("found"))
    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        value = F.regexp_extract(x["found"], rule.pattern, rule.group) if rule.group else x["found"]
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(rule.kind).alias("kind")))
        return after(end, F.when(F.length(value) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]))

    def after(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    # An array that grows by one span is copied each time, so spans gather in short runs first.
    none = F.array().cast(SPAN)
    # The steps are bound to a variable, since an expression within a lambda is worked out at every call.
    runs = F.transform(F.array(steps), lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / RUN).cast("int")), lambda k: F.slice(s, k * RUN + 1, RUN)))[0]
    start = F.struct(F.array().cast(f"array<{SPAN}>").alias("done"), after(F.lit(0), none).alias("last"))
    found = F.aggregate(
        runs, start,
        lambda state, run: F.struct(F.concat(state["done"], F.array(state["last"]["spans"])).alias("done"),
                                    F.aggregate(run, after(state["last"]["at"], none), step).alias("last")),
        lambda state: F.flatten(F.concat(state["done"], F.array(state["last"]["spans"]))))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPAN))


def secret_spans(text: Column) -> Column:
    """All spans of all rules, by start and then in the order of the rules."""
    return F.array_sort(F.concat(*[rule_spans(text, i, r) for i, r in enumerate(RULES)]))


def content_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """Entries of the current rules, one for each content; None where there is no ledger yet."""
    try:
        entries = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return entries.filter(F.col("rules") == RULES_VERSION)


def unseen_contents(files: DataFrame, ledger: DataFrame | None, path: str, text: str) -> DataFrame:
    """content and text of one path for each content that the ledger lacks.

    Only ids are grouped; the chosen rows' texts are dealt out by path, so that a content
    with very many copies does not gather in one task.
    """
    versions = files.select(F.xxhash64(path).alias("path"), content_id(F.col(text)).alias("content"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    chosen = versions.groupBy("content").agg(F.min("path").alias("path"))
    if ledger is not None:
        chosen = chosen.join(ledger.select("content"), "content", "left_anti")
    return versions.join(chosen.hint("shuffle_hash"), ["path", "content"], "left_semi").select("content", "text")


def update_ledger(files: DataFrame, ledger_path: str, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Scan the contents that the ledger at ``ledger_path`` lacks, add them, and return the ledger.

    A job that is stopped half-way may be run again: entries are only ever added, and equal
    entries count once.
    """
    spark = files.sparkSession
    new = unseen_contents(files, read_ledger(spark, ledger_path), path, text)
    (new.select("content", F.lit(RULES_VERSION).alias("rules"), secret_spans(F.col("text")).alias("spans"))
     .write.mode("append").parquet(ledger_path))
    return read_ledger(spark, ledger_path)


def with_secrets(files: DataFrame, ledger_path: str, path: str = "doc_id", text: str = "text",
                 out: str = "secrets") -> DataFrame:
    """``files`` with the spans of secrets in each row's text, scanning only contents new to the ledger.

    Every row is kept, repeated rows too. Null texts count as empty and have no secrets. A
    column already called ``out`` is replaced, other columns stay.
    """
    spark = files.sparkSession
    entries = (update_ledger(files, ledger_path, path, text).filter(F.size("spans") > 0)
               .groupBy(F.col("content").alias("__content")).agg(F.first("spans").alias("__spans")))
    # Written first, so that Spark knows the size: it sends few findings to every task, and
    # joins many by shuffle, where it can split a content that has very many copies.
    entries = materialize(spark, entries, run_dir(spark, "secret_findings"))
    kept = without(files, [out])
    return (kept.withColumn("__key", content_id(F.col(text)))
            .join(entries, F.col("__key") == F.col("__content"), "left")
            .withColumn(out, F.coalesce("__spans", F.array().cast(SPAN)))
            .drop("__key", "__content", "__spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, run_dir(spark, "secret_ledger")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
