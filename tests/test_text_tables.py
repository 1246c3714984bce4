"""Pattern counts and style measures over whole tables against Python's regex module."""

import duckdb
import pytest
import regex

from conftest import data_dir
from quillmark.plans import text

WS = r"\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WC = r"\p{L}\p{Nd}_"
LAYOUT = {
    "hard_wrap": r"[a-z,]\n[a-z]",
    "ptb_clitic": rf"[{WS}](?:n't|'s|'re|'ve|'ll|'d|'m)(?![{WC}])",
    "wiki": rf"External links|References|(?<![{WC}])URL(?![{WC}])",
    "paren": r"\(",
    "digit": r"\p{Nd}",
    "semicolon": r";",
    "allcaps": rf"(?<![{WC}])[A-Z]{{4,}}(?![{WC}])",
    "latex": r"\$[^$]+\$|\\[A-Za-z]+",
    "newline": r"\n",
    "para_break": r"\n\n",
}


def current_texts(root):
    return duckdb.sql(f"""
        SELECT essay_id, coalesce(text, '') AS text FROM read_parquet('{root}/essays.parquet')
        WHERE batch IN ('train', 'test')
        QUALIFY row_number() OVER (PARTITION BY essay_id ORDER BY received_at DESC) = 1""").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pattern_counts_match_python(spark, folder):
    root = str(data_dir() / folder)
    got = {r["essay_id"]: r for r in text.essay_pattern_counts(spark, root).collect()}
    for essay_id, t in current_texts(root):
        for name, pat in LAYOUT.items():
            assert got[essay_id][name] == len(regex.findall(pat, t)), (essay_id, name)


def first_tokens(t, n=180):
    return regex.match(rf"(?s)(?:[^\p{{L}}\p{{Nd}}']*+[\p{{L}}\p{{Nd}}']++){{0,{n}}}", t).group(0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("windowed", [False, True])
def test_style_nine_matches_python(spark, folder, windowed):
    root = str(data_dir() / folder)
    job = text.windowed_style_features if windowed else text.essay_style_nine
    got = {r["essay_id"]: r for r in job(spark, root).collect()}
    for essay_id, t in current_texts(root):
        if windowed:
            t = first_tokens(t)
        toks = regex.findall(r"[\p{L}\p{Nd}']+", t)
        n = len(toks)
        low = [x.lower() for x in toks]
        counts = {}
        for x in low:
            counts[x] = counts.get(x, 0) + 1
        sents = [len(regex.findall(r"[\p{L}\p{Nd}']+", p)) for p in regex.split(r"[.!?]+", t)]
        sents = [s for s in sents if s > 0]
        mean_s = sum(sents) / len(sents) if sents else 0.0
        std_s = (sum((s - mean_s) ** 2 for s in sents) / len(sents)) ** 0.5 if sents else 0.0
        want = {
            "n_tokens": n,
            "liw_pron_1sg": sum(x in ("i", "me", "my", "mine", "myself") for x in low) / n if n else 0.0,
            "sty_exclam_rate": t.count("!") / n if n else 0.0,
            "sty_comma_rate": t.count(",") / n if n else 0.0,
            "sty_capitalized_rate": sum(bool(regex.match(r"\p{Lu}", x)) for x in toks) / n if n else 0.0,
            "cpx_avg_word_len": sum(map(len, toks)) / n if n else 0.0,
            "cpx_std_sent_len": std_s if n else 0.0,
            "frq_hapax_rate": sum(c == 1 for c in counts.values()) / n if n else 0.0,
            "frq_top10_mass": sum(sorted(counts.values(), reverse=True)[:10]) / n if n else 0.0,
        }
        for k, v in want.items():
            assert got[essay_id][k] == pytest.approx(v, rel=1e-9, abs=1e-9), (essay_id, k)


LLM = ["additionally", "benefits", "challenges", "comprehensive", "crucial", "diverse", "ensuring",
       "furthermore", "implications", "insights", "moreover", "potential", "providing", "significant",
       "significantly", "understanding", "valuable"]
HEDGES = ["basically", "bit", "couple", "generally", "mostly", "pretty", "probably", "quite", "usually"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocab_patterns_match_python(spark, folder):
    root = str(data_dir() / folder)
    got = {r["essay_id"]: r for r in text.essay_vocab_patterns(spark, root).collect()}
    pats = {
        "llm_vocab": rf"(?i)(?<![{WC}])(?:{'|'.join(LLM)})(?![{WC}])",
        "hedging": rf"(?i)(?<![{WC}])(?:{'|'.join(HEDGES)})(?![{WC}])",
        "conclusion": r"(?i)in conclusion|in summary|overall,|it is important to",
        "however": r"(?i)however,",
    }
    for essay_id, t in current_texts(root):
        n_words = len(regex.findall(rf"[^{WS}]+", t))
        assert got[essay_id]["n_words"] == n_words
        for name, pat in pats.items():
            c = len(regex.findall(pat, t))
            assert got[essay_id][name] == c, (essay_id, name)
            assert got[essay_id][f"{name}_per_kw"] == pytest.approx(1000 * c / max(n_words, 1))


def test_char_ngram_buckets_match_python(spark):
    import xxhash

    root = str(data_dir() / "sf0.01")
    got = {r["essay_id"]: dict(zip(r["bucket_ids"], r["counts"]))
           for r in text.char_ngram_hash(spark, root).collect()}
    for essay_id, t in current_texts(root):
        want = {}
        for n in (3, 4, 5):
            for i in range(len(t) - n + 1):
                b = xxhash.xxh64_intdigest(t[i:i + n].encode("utf-8"), seed=42) % 32768
                want[b] = want.get(b, 0) + 1
        assert got[essay_id] == want, essay_id
