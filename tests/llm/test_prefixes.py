"""The tree of shared openings against one built from dictionaries. All turns are made up."""

import os
import random
from collections import defaultdict
from hashlib import md5, sha256

import numpy as np
import pytest

from quillmark.llm import prefixes


def brute_force(turns, more=()):
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256 of every node."""
    told = defaultdict(list)
    for r in turns:
        if r.conv_id is not None:
            text = r.text or ""
            told[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", md5(text.encode()).digest(), text))
    paths = {c: tuple((role, text) for *_, role, _, text in sorted(told[c])) for c in {*told, *more}}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   sha256(",".join(str(c) for c in m if paths[c] == n).encode()).hexdigest())
                  for n, m in members.items())


def by_node(rows):
    return sorted(map(tuple, rows))


def test_range_minimum():
    values = np.random.default_rng(1).integers(0, 9, 100)
    table = prefixes.RangeMinimum(values)
    pairs = np.array([(a, b) for a in range(100) for b in range(a + 1, 101)])
    assert (table.of(*pairs.T) == [values[a:b].min() for a, b in pairs]).all()
    for least in range(10):
        forward = table.reach(np.arange(101), np.full(101, least), forward=True)
        back = table.reach(np.arange(101), np.full(101, least), forward=False)
        for k in range(101):
            small = np.flatnonzero(values < least)
            assert forward[k] == (min(small[small >= k], default=100) - k)
            assert back[k] == k - max(small[small < k] + 1, default=0)


@pytest.mark.parametrize("block_rows", [1, 3, 8192])
def test_random_trees(spark, block_rows):
    draw = random.Random(block_rows)
    rows = []
    for conv_id in range(300):
        if conv_id % 3:
            texts = [draw.choice(["a", "é", "bb"]) for _ in range(draw.randrange(9))]
        else:
            texts = ["a", "bb", "a"]
        rows += [(conv_id * 7 % 300, k, "user" if k % 2 else "assistant", t) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.range(300).withColumnRenamed("id", "conv_id")
    nodes, ends = prefixes.prefix_tree(turns, ids, block_rows)
    found = nodes.join(prefixes.member_digests(ends, together=5), "node", "left").fillna(sha256(b"").hexdigest())
    want = brute_force(turns.collect(), range(300))
    assert by_node(found.select("conv_id", "depth", "parent_conv_id", *prefixes.TOTALS, "ends_sha256").collect()) == want


def test_stored_conversations(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet")
        if os.path.exists(path):
            turns = spark.read.parquet(path)
            assert by_node(prefixes.tree_digests(turns).collect()) == brute_force(turns.collect())


def test_odd_tables(spark):
    rows = [(1, k, "user", str(k % 7), 0) for k in range(3000)]
    rows += [(2, None, None, None, 1), (2, None, None, None, 1), (2, 0, "user", "x" * 10**6, 2), (None, 0, "user", "x", 0),
             (3, None, None, "", None), (4, 0, "user", "0", 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    assert by_node(prefixes.tree_digests(turns).collect()) == brute_force(turns.collect())
    assert prefixes.tree_digests(turns.limit(0)).collect() == []
    alone = prefixes.tree_digests(turns.limit(0), turns.select("conv_id")).collect()
    assert by_node(alone) == brute_force([], [1, 2, 3, 4])
