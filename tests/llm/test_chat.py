"""Conversation formats read back exactly; spans, loss mask and rewritten history. All turns are made up."""

import os
from collections import defaultdict
from hashlib import sha256

from quillmark.llm import chat

ODD = ["", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|> <\\\\/s> \\ <", "<|im_end", "é🙂\r\n",
       "[[INST]]<<s>>", "﷐ <|line|>"]


def test_escaping_is_reversible():
    turns = [(r, t) for r in ("user", "", "a\nb", "<|line|>") for t in ODD]
    assert chat.read_turns(chat.marked_turns(turns)) == turns
    assert "</s>" not in chat.escape(ODD[1]) and "[INST]" not in chat.escape(ODD[1])


def test_spans_and_rewritten_history():
    turns = [("user", "a"), ("assistant", "<b>"), ("user", "c")]
    output, rewrites, spans = chat.render(turns, chat.marked_turns)
    assert not rewrites and [output[a:b] for a, b in spans] == ["a", "<b>", "c"]
    only_last = lambda turns: "".join(f"[{t if k == len(turns) - 1 else '...'}]" for k, (_, t) in enumerate(turns))
    assert chat.render(turns, only_last)[1]


def digests(rows):
    """What a conversation's row must say, from its turns in order."""
    said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in rows)
    loss = "".join(t or "" for r, t in rows if r == "assistant")
    return len(rows), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()


def check(spark, turns):
    want = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        want[r.conv_id].append((r.role, r.text))
    rows = chat.conversation_digests(turns).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r)[1:5] == digests(want[r.conv_id])


def test_conversations(spark):
    check(spark, spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet")))


def test_odd_tables(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", ODD[k % len(ODD)], 0) for k in range(100)]
    rows += [(2, 0, None, None, 1), (2, 0, None, None, 1), (None, 3, "assistant", "x" * 10**6, 2)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    check(spark, turns)
    assert chat.conversation_digests(turns.limit(0)).collect() == []


def test_long_conversations_keep_one_header_and_show_rewriting(spark):
    turns = spark.range(100).selectExpr("7L conv_id", "id turn", "if(id % 2 = 1, 'assistant', 'user') role", "concat('t', id) text")
    headed = lambda turns: "HEAD " + "".join(f"[{t}]" for _, t in turns)
    forgets = lambda turns: headed(turns if len(turns) < 50 else turns[10:])
    row, = chat.format_conversations(turns, headed).collect()
    assert row.formatted == headed([("", f"t{k}") for k in range(100)]) and not row.rewrites
    assert [row.formatted[s.start:s.end] for s in row.spans] == [f"t{k}" for k in range(100)]
    assert chat.format_conversations(turns, forgets).first().rewrites
