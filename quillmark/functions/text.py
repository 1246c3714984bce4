"""Text feature expressions.

Every feature is a built-in Spark expression over the ``text`` column: regex
counts, array transforms and aggregates. No Python runs per row, the work is
linear (or n log n) in the text length, and no feature needs a shuffle.

Character classes follow Python's Unicode semantics: whitespace is the Unicode
White_Space set plus the separators U+001C..U+001F, and word characters are
Unicode letters, decimal digits and the underscore.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() sees it.
WS = r"\s\x{1c}-\x{1f}"
WORD_CHARS = r"\p{L}\p{Nd}_"

WORD_RE = rf"(?U)[^{WS}]+"
SENTENCE_BREAK_RE = rf"(?U)[.!?]+[{WS}]"
NON_WS_RE = rf"(?U)[^{WS}]"
LEX_TOKEN_RE = r"[a-z']+"
STYLE_TOKEN_RE = r"[\p{L}\p{Nd}']+"
VOCAB_TOKEN_RE = r"[\p{L}']+"


def _bounded(words: list[str]) -> str:
    return rf"(?<![{WORD_CHARS}])(?:{'|'.join(words)})(?![{WORD_CHARS}])"


# Stock phrases of machine-written prose, matched as whole words ignoring case.
LLM_VOCAB = ["additionally", "benefits", "challenges", "comprehensive", "crucial", "diverse",
             "ensuring", "furthermore", "implications", "insights", "moreover", "potential",
             "providing", "significant", "significantly", "understanding", "valuable"]
# Informal hedging words, matched as whole words ignoring case.
HEDGING = ["basically", "bit", "couple", "generally", "mostly", "pretty", "probably", "quite",
           "usually"]
# Concluding phrases, matched as substrings ignoring case.
CONCLUSION = ["in conclusion", "in summary", "overall,", "it is important to"]

# The ten layout and formatting patterns, case sensitive, counted without overlap.
LAYOUT_PATTERNS = {
    "hard_wrap": r"[a-z,]\n[a-z]",
    "ptb_clitic": rf"(?U)[{WS}](?:n't|'s|'re|'ve|'ll|'d|'m)(?![{WORD_CHARS}])",
    "wiki": rf"External links|References|(?<![{WORD_CHARS}])URL(?![{WORD_CHARS}])",
    "paren": r"\(",
    "digit": r"\p{Nd}",
    "semicolon": r";",
    "allcaps": rf"(?<![{WORD_CHARS}])[A-Z]{{4,}}(?![{WORD_CHARS}])",
    "latex": r"\$[^$]+\$|\\[A-Za-z]+",
    "newline": r"\n",
    "para_break": r"\n\n",
}

# Vocabulary patterns, case insensitive.
VOCAB_PATTERNS = {
    "llm_vocab": "(?i)" + _bounded(LLM_VOCAB),
    "conclusion": "(?i)" + "|".join(CONCLUSION),
    "hedging": "(?i)" + _bounded(HEDGING),
    "however": "(?i)however,",
}

PATTERN_ORDER = ["hard_wrap", "ptb_clitic", "wiki", "paren", "digit", "semicolon", "allcaps",
                 "latex", "newline", "para_break", "llm_vocab", "conclusion", "hedging", "however"]

#: Fields of the structs of measures.
LENGTHS = ("n_chars", "n_words", "avg_word_len", "std_word_len", "chars_per_word")
SENTENCES = ("n_sentences", "mean_sent_len", "std_sent_len", "max_sent_len")
LEXICAL = ("n_tokens", "type_token_ratio", "hapax_ratio", "repeated_bigram_rate")
STYLE = ("n_tokens", "liw_pron_1sg", "sty_exclam_rate", "sty_comma_rate", "sty_capitalized_rate", "cpx_avg_word_len",
         "cpx_std_sent_len", "frq_hapax_rate", "frq_top10_mass")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def word_count(text: Column) -> Column:
    """Maximal runs of non-whitespace characters."""
    return count_matches(text, WORD_RE)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_RE), 0)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once, however often ``body`` names it.

    Spark works out an array anew each time that array functions name it, also for each column
    of a projection; ``measured`` gives the columns of a struct without that.
    """
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def measured(rows: DataFrame, keep: Sequence[str], *measures: Column) -> DataFrame:
    """The columns ``keep`` and the fields of some structs of measures, each of which is worked out once for a row."""
    names = [f"__measures_{k}" for k in range(len(measures))]
    found = rows.select(*keep, *[m.alias(name) for m, name in zip(measures, names, strict=True)])
    return found.select(*keep, *[f"{name}.*" for name in names])


def _struct(columns: dict[str, Column]) -> Column:
    return F.struct(*[v.alias(k) for k, v in columns.items()])


def _columns(measures: Column, names: Sequence[str]) -> dict[str, Column]:
    return {name: measures[name] for name in names}


def _mean_std(lengths: Column) -> Column:
    """n, mean and population std of an array of numbers; 0, 0, 0 when empty.

    One pass with a (n, sum, sum of squares) accumulator.
    """
    acc0 = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("s"),
                    F.lit(0.0).alias("ss"))
    acc = F.aggregate(lengths, acc0, lambda a, x: F.struct(
        (a["n"] + 1).alias("n"), (a["s"] + x).alias("s"), (a["ss"] + x * x).alias("ss")))

    def figures(a: Column) -> Column:
        n = a["n"]
        mean = F.when(n > 0, a["s"] / n).otherwise(F.lit(0.0))
        var = F.when(n > 0, a["ss"] / n - mean * mean).otherwise(F.lit(0.0))
        return F.struct(n.alias("n"), mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))

    return once(acc, figures)


def length_measures(text: Column) -> Column:
    n_chars = F.length(text).cast("bigint")
    lens = F.transform(words(text), lambda w: F.length(w).cast("double"))
    return once(_mean_std(lens), lambda found: _struct({
        "n_chars": n_chars,
        "n_words": found["n"].cast("bigint"),
        "avg_word_len": found["mean"],
        "std_word_len": found["std"],
        "chars_per_word": n_chars / F.greatest(found["n"], F.lit(1)),
    }))


def length_columns(text: Column) -> dict[str, Column]:
    return _columns(length_measures(text), LENGTHS)


def layout_columns(text: Column) -> dict[str, Column]:
    return {name: count_matches(text, pat) for name, pat in LAYOUT_PATTERNS.items()}


def vocab_columns(text: Column) -> dict[str, Column]:
    counts = {name: count_matches(text, pat) for name, pat in VOCAB_PATTERNS.items()}
    return counts


def per_thousand(count: Column, n_words: Column) -> Column:
    return 1000.0 * count / F.greatest(n_words, F.lit(1))


def sentence_measures(text: Column) -> Column:
    pieces = F.split(text, SENTENCE_BREAK_RE, -1)
    kept = F.filter(pieces, lambda p: p.rlike(NON_WS_RE))
    lens = F.transform(kept, lambda p: F.regexp_count(p, F.lit(WORD_RE)).cast("double"))
    sizes = once(lens, lambda v: F.struct(_mean_std(v).alias("all"), F.array_max(v).alias("most")))
    return once(sizes, lambda found: _struct({
        "n_sentences": found["all"]["n"].cast("bigint"),
        "mean_sent_len": found["all"]["mean"],
        "std_sent_len": found["all"]["std"],
        "max_sent_len": F.coalesce(found["most"], F.lit(0.0)).cast("bigint"),
    }))


def sentence_columns(text: Column) -> dict[str, Column]:
    return _columns(sentence_measures(text), SENTENCES)


def _run_lengths(sorted_arr: Column) -> Column:
    """Lengths of the runs of equal neighbours in a sorted array, in linear time."""
    def lengths(values: Column) -> Column:
        n = F.size(values)
        # The element before each one: a run starts where it differs, and null stands before the first.
        before = F.slice(F.concat(F.array(F.lit(None).cast("string")), values), 1, n)
        firsts = F.zip_with(values, before, lambda a, b: ~a.eqNullSafe(b))
        starts = F.filter(F.transform(firsts, lambda first, i: F.when(first, i)), lambda i: i.isNotNull())
        return once(starts, lambda at: F.zip_with(
            at, F.concat(F.slice(at, 2, F.greatest(F.size(at), F.lit(1))), F.array(n)), lambda a, b: b - a))

    none = F.array().cast("array<int>")
    return once(sorted_arr, lambda values: F.when(F.size(values) > 0, lengths(values)).otherwise(none))


def lexical_measures(text: Column) -> Column:
    def measures(toks: Column) -> Column:
        t = F.size(toks)
        following = F.slice(toks, 2, F.greatest(t - 1, F.lit(1)))
        bigrams = F.zip_with(F.slice(toks, 1, F.greatest(t - 1, F.lit(1))), following,
                             lambda a, b: F.concat(a, F.lit(" "), b))
        rep = F.when(t >= 2, 1.0 - F.size(F.array_distinct(bigrams)) / (t - 1)).otherwise(F.lit(0.0))
        runs = once(_run_lengths(F.sort_array(toks)), lambda r: F.struct(
            F.size(r).alias("distinct"), F.size(F.filter(r, lambda x: x == 1)).alias("hapax")))
        return F.struct(t.alias("n"), runs.alias("runs"), rep.alias("rep"))

    tokens = once(F.regexp_extract_all(F.lower(text), F.lit(LEX_TOKEN_RE), 0), measures)
    return once(tokens, lambda found: _struct({
        "n_tokens": found["n"].cast("bigint"),
        "type_token_ratio": found["runs"]["distinct"] / F.greatest(found["n"], F.lit(1)),
        "hapax_ratio": found["runs"]["hapax"] / F.greatest(found["n"], F.lit(1)),
        "repeated_bigram_rate": found["rep"],
    }))


def lexical_columns(text: Column) -> dict[str, Column]:
    return _columns(lexical_measures(text), LEXICAL)


def style_measures(text: Column) -> Column:
    def frequencies(runs: Column) -> Column:
        top10 = F.aggregate(F.slice(F.sort_array(runs, asc=False), 1, 10), F.lit(0), lambda a, x: a + x)
        return F.struct(F.size(F.filter(runs, lambda r: r == 1)).alias("hapax"), top10.alias("top10"))

    def measures(toks: Column) -> Column:
        low = F.transform(toks, lambda x: F.lower(x))
        pron = F.size(F.filter(low, lambda x: x.isin("i", "me", "my", "mine", "myself")))
        caps = F.size(F.filter(toks, lambda x: F.substring(x, 1, 1).rlike(r"^\p{Lu}$")))
        lens = F.transform(toks, lambda x: F.length(x).cast("double"))
        return F.struct(F.size(toks).alias("n"), pron.alias("pron"), caps.alias("caps"), _mean_std(lens)["mean"].alias("mean_len"),
                        once(_run_lengths(F.sort_array(low)), frequencies).alias("runs"))

    sent_pieces = F.split(text, r"[.!?]+", -1)
    sent_lens = F.filter(F.transform(sent_pieces, lambda p: F.regexp_count(p, F.lit(STYLE_TOKEN_RE)).cast("double")),
                         lambda c: c > 0)

    def final(found: Column) -> Column:
        n = found["n"]

        def rate(x: Column) -> Column:
            return F.when(n > 0, x / n).otherwise(F.lit(0.0))

        return _struct({
            "n_tokens": n.cast("bigint"),
            "liw_pron_1sg": rate(found["pron"]),
            "sty_exclam_rate": rate(F.regexp_count(text, F.lit("!"))),
            "sty_comma_rate": rate(F.regexp_count(text, F.lit(","))),
            "sty_capitalized_rate": rate(found["caps"]),
            "cpx_avg_word_len": F.when(n > 0, found["mean_len"]).otherwise(F.lit(0.0)),
            "cpx_std_sent_len": F.when(n > 0, _mean_std(sent_lens)["std"]).otherwise(F.lit(0.0)),
            "frq_hapax_rate": rate(found["runs"]["hapax"]),
            "frq_top10_mass": rate(found["runs"]["top10"]),
        })

    return once(once(F.regexp_extract_all(text, F.lit(STYLE_TOKEN_RE), 0), measures), final)


def style_columns(text: Column) -> dict[str, Column]:
    return _columns(style_measures(text), STYLE)


def first_tokens(text: Column, n_tokens: int, token_re: str = STYLE_TOKEN_RE) -> Column:
    """The text up to the end of its ``n_tokens``-th token, whitespace and punctuation kept.

    Found with one regex: up to ``n_tokens`` repetitions of (non-token characters,
    token), anchored at the start, so the cut is linear in the text length.
    """
    pat = rf"(?s)^(?:[^\p{{L}}\p{{Nd}}']*+{token_re}+){{0,{n_tokens}}}"
    return F.regexp_extract(text, pat, 0)
