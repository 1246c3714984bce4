"""Components of similar texts against a comparison of all pairs."""

import os
import random
import re
from collections import defaultdict

from quillmark.llm.components import connected_components
from quillmark.llm.jaccard import JaccardSpec, one_of_each, with_component


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Smallest key reachable, by comparing every pair that shares a shingle."""
    sets = {k: shingle_set(t) for k, t in texts.items()}
    holders, parent = defaultdict(list), {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    common = defaultdict(int)
    for k in sorted(sets):
        for s in sets[k]:
            for other in holders[s]:
                common[other, k] += 1
            holders[s].append(k)
    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {k: (len(sets[k]), root(k)) for k in texts}


def made_up_texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts, common = [None, "", " \n", "One two", "one  TWO", "one two three", "é É"], [word() for _ in range(60)]
    for size in (8, 40, 150, 400):
        base = [word() for _ in range(size)]
        for copy in range(25):
            edited = list(base)
            for _ in range(draw.choice([0, 1, 2, size // 60, size // 45, size // 30])):
                edited[draw.randrange(size)] = word()
            texts.append(" ".join(edited + (common if copy % 5 == 0 else [])))
    texts += [" ".join(common + [word() for _ in range(10)]) for _ in range(30)]
    return dict(enumerate(texts))


def test_against_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = expected(texts)
    assert len({c for _, c in want.values()}) > 20
    for spec in (JaccardSpec(), JaccardSpec(broadcast_rows=0, comparisons=3)):
        rows = with_component(docs.repartition(5), spec=spec).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want and len(rows) == len(texts)


def test_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = with_component(docs).collect()
    want = expected({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_repeats_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c", 1), (5, "a b c", 1), (None, "a b c", 2), (None, "x", 3), (7, None, 4)],
                                 "doc_id long, text string, size int")
    rows = with_component(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("5", "5"), ("5", "5"), ("7", "7"), ("None", "5"), ("None", "None")]
    assert sorted(str(r.doc_id) for r in one_of_each(docs).collect()) == ["5", "5", "7", "None", "None"]
    assert with_component(docs.limit(0)).collect() == []


def test_components_of_chains(spark):
    draw = random.Random(5)
    names = draw.sample(range(-10**9, 10**9), 300)
    links = list(zip(names[:150], names[1:150])) + [(names[200], n) for n in names[201:]] + [(1, 1)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == (
        dict.fromkeys(names[:150], min(names[:150])) | dict.fromkeys(names[200:], min(names[200:])))
