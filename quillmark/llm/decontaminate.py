"""Finding benchmark questions in documents, also with other numbers, names or units.

Each word of a text becomes itself in lower case, or a typed placeholder: ``#`` for
numbers, ``@`` for names and ``~`` for units. Windows of consecutive template words, and of
plain words in lower case, are hashed and joined between documents and benchmark items: the
plain ones find copies in another letter case, where capitals do not mark names. Where a matching window has
placeholders, the words behind them must map one to one: a question asked again with
Anna for Ben must say Anna wherever the benchmark says Ben. Everything runs as built-in
SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, run_dir

#: Units of measure and money that a question may swap.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "lb", "lbs", "oz", "ml", "l", "mph", "kmh",
         "metres", "meters", "kilometres", "kilometers", "miles", "feet", "inches", "yards", "grams", "kilograms",
         "pounds", "ounces", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months",
         "years", "dollars", "euros", "cents", "pesos", "francs", "degrees", "percent")
PLACEHOLDERS = "#@~"


@dataclass(frozen=True)
class TemplateSpec:
    """``window``: words in a window. ``share``: the part of an item's windows that a copy must have.

    Every run of ``window`` words that a document shares with an item is found. An item
    with fewer words is one window of its own length.
    """

    window: int = 8
    share: float = 0.4
    #: Benchmark windows and keys of documents up to this many rows (about 60 MB) are sent to every task,
    #: more are joined by shuffle.
    broadcast_rows: int = 2_000_000


def raw_words(text: Column) -> Column:
    """Runs of letters and digits, as written."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+"), "")


def plain_words(text: Column) -> Column:
    """``raw_words`` in lower case."""
    return raw_words(lower(text))


def lower(text: Column) -> Column:
    """Lower case with as many words: the dot of a capital dotted I would become a character that splits them."""
    return F.lower(F.translate(text, "\u0130", "i"))


def template_words(text: Column) -> Column:
    """The template, one element for each of ``raw_words``."""
    plain = F.coalesce(text, F.lit(""))
    numbers = F.regexp_replace(F.regexp_replace(F.translate(plain, PLACEHOLDERS, " " * len(PLACEHOLDERS)),
                                                r"\p{N}+", "#"),
                               rf"(?<=# )(?:{'|'.join(UNITS)})(?![\p{{L}}#])", "~")
    known = F.when(plain.rlike(rf"[\p{{N}}{PLACEHOLDERS}]"), numbers).otherwise(plain)
    # A capital letter inside a sentence starts a name; one that follows a full stop does not.
    names = F.regexp_replace(known, r"\p{Lu}(?<=[\p{L}#,;]\s\p{Lu})\p{L}*", "@")
    return F.array_remove(F.split(lower(names), rf"[^\p{{L}}{PLACEHOLDERS}]+"), "")


def is_slot(word: Column) -> Column:
    return word.rlike(f"[{PLACEHOLDERS}]")


def windows(words: Column, size: Column) -> Column:
    """Hashes of all runs of ``size`` words; null if there are fewer, or none."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when((size > 0) & (F.size(words) >= size), F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))))


def benchmark_windows(benchmark: DataFrame, spec: TemplateSpec, item: str, text: str) -> DataFrame:
    """item, item_at, item_windows, size, slots and hash for each window of each benchmark item.

    A window with placeholders has a second row for its plain words, where ``slots`` is false.
    With plain words for less than half a full window, its template says too little and only
    that row stays.
    """
    texts = benchmark.select(F.col(item).alias("item"), template_words(F.col(text)).alias("words"),
                             plain_words(F.col(text)).alias("plain"))
    size = F.least(F.size("words"), F.lit(spec.window))
    hashed = texts.select("item", "words", size.alias("size"), windows(F.col("words"), size).alias("hashes"),
                          windows(F.col("plain"), size).alias("plain"))
    rows = hashed.select("item", "words", "size", F.size("hashes").alias("item_windows"),
                         F.posexplode(F.arrays_zip("hashes", "plain")).alias("item_at", "both")).select(
        "item", "item_at", "item_windows", "size", "both",
        F.size(F.filter(F.slice("words", F.col("item_at") + 1, spec.window), is_slot)).alias("n_slots"))
    template = F.struct((F.col("n_slots") > 0).alias("slots"), F.col("both.hashes").alias("hash"))
    verbatim = F.struct(F.lit(False).alias("slots"), F.col("both.plain").alias("hash"))
    kinds = (F.when(F.col("n_slots") == 0, F.array(template))
             .when((F.col("size") - F.col("n_slots")) * 2 < spec.window, F.array(verbatim)).otherwise(F.array(template, verbatim)))
    return rows.select("item", "item_at", "item_windows", "size", F.inline(kinds))


def sent_whole(rows: DataFrame, spec: TemplateSpec = TemplateSpec()) -> DataFrame:
    """``rows``, sent to every task if they are few, so that a join with them leaves the documents where they are."""
    return F.broadcast(rows) if rows.count() <= spec.broadcast_rows else rows


def template_matches(docs: DataFrame, benchmark: DataFrame, spec: TemplateSpec, key: str, item: str,
                     text: str) -> DataFrame:
    """doc, at, item, item_at, item_windows, slots for each equal pair of windows."""
    known = benchmark_windows(benchmark, spec, item, text)
    # Documents are looked up at each length that an item's windows have, at most ``window`` of them.
    rows, sizes = known.agg(F.count("*"), F.sort_array(F.collect_set("size"))).first()
    if rows <= spec.broadcast_rows:
        known = F.broadcast(known)
    own = docs.select(F.col(key).alias("doc"), template_words(F.col(text)).alias("words"),
                      plain_words(F.col(text)).alias("plain"))
    hashes = [windows(F.col(c), F.lit(size)) for size in sizes or [spec.window] for c in ("words", "plain")]
    own = own.select("doc", F.explode(F.array(*hashes)).alias("hashes")).select(
        "doc", F.posexplode("hashes").alias("at", "hash"))
    return own.join(known, "hash").select("doc", "at", "item", "item_at", "item_windows", "slots")


def slot_conflicts(matches: DataFrame, docs: DataFrame, benchmark: DataFrame, spec: TemplateSpec, key: str,
                   item: str, text: str) -> DataFrame:
    """doc, item and shift of alignments where one benchmark value stands for two values, or the reverse."""
    places = (matches.filter("slots").groupBy("doc", "item")
              .agg(F.collect_set(F.struct("at", "item_at")).alias("places")))
    questions = benchmark.select(F.col(item).alias("item"), raw_words(F.col(text)).alias("asked"),
                                 template_words(F.col(text)).alias("template"))
    named = sent_whole(places.select(F.col("doc").alias("named")).distinct(), spec)
    texts = (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
             .join(named, F.col("doc").eqNullSafe(F.col("named")), "left_semi"))
    rows = (texts.join(places.withColumnRenamed("doc", "found").hint("shuffle_hash"),
                       F.col("doc").eqNullSafe(F.col("found")))
            .join(questions.withColumnRenamed("item", "question"), F.col("item").eqNullSafe(F.col("question")))
            .select("doc", "item", "places", "asked", "template", raw_words(F.col("text")).alias("said")))

    def values(place: Column) -> Column:
        steps = F.sequence(F.lit(1), F.least(F.lit(spec.window), F.size("template") - place["item_at"]))
        slots = F.filter(steps, lambda k: is_slot(F.element_at("template", place["item_at"] + k)))
        return F.transform(slots, lambda k: F.struct(
            (place["at"] - place["item_at"]).alias("shift"),
            F.lower(F.element_at("asked", place["item_at"] + k)).alias("was"),
            F.lower(F.element_at("said", place["at"] + k)).alias("now")))

    pairs = rows.select("doc", "item", F.explode(F.array_distinct(F.flatten(F.transform("places", values)))).alias("v"))
    counts = pairs.groupBy("doc", "item", "v.shift").agg(
        F.countDistinct("v.was", "v.now").alias("n"), F.countDistinct("v.was").alias("n_was"),
        F.countDistinct("v.now").alias("n_now"))
    return (counts.filter((F.col("n") > F.col("n_was")) | (F.col("n") > F.col("n_now")))
            .select("doc", "item", "shift"))


def contaminated(docs: DataFrame, benchmark: DataFrame, spec: TemplateSpec = TemplateSpec(), key: str = "doc_id",
                 item: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it repeats: the keys, windows found and their share.

    Whole texts are searched. Null and empty texts, on either side, match nothing. Repeated
    rows count once, null keys are a key of their own, and other columns are ignored.
    """
    spark = docs.sparkSession
    matches = materialize(spark, template_matches(docs, benchmark, spec, key, item, text)
                          .withColumn("shift", F.col("at") - F.col("item_at")), f"{run_dir(spark, 'decontamination')}/matches")
    conflicts = slot_conflicts(matches, docs, benchmark, spec, key, item, text)
    conflicts = conflicts.toDF("bad_doc", "bad_item", "bad_shift")
    same = [F.col(c).eqNullSafe(F.col(f"bad_{c}")) for c in ("doc", "item", "shift")]
    good = matches.join(conflicts, same[0] & same[1] & same[2], "left_anti")
    return (good.groupBy(F.col("doc").alias(key), F.col("item").alias(item))
            .agg(F.countDistinct("item_at").alias("n_windows"), F.max("item_windows").alias("item_windows"))
            .withColumn("share", F.col("n_windows") / F.col("item_windows"))
            .filter(F.col("share") >= spec.share).drop("item_windows"))


def documents_with_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the share of it found."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
