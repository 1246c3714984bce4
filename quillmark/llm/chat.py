"""Formatting conversations for training, with a loss mask found by rendering prefixes.

A template is any function from turns to a string. Rendering one turn more at a time and
comparing consecutive outputs shows where each turn lies, without knowing the template. If
an output does not begin with the one before, the template rewrites history, and the
conversation is marked so. The text within a turn is found by rendering a probe in its place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that tokenizers or templates take for control tokens, less their first character.
CONTROLS = r"\|im_start\|>|\|im_end\|>|\|line\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>"
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{CONTROLS}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{CONTROLS}))")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Stands for a turn's text when its place is looked for.
PROBE = "﷐"

SCHEMA = ("conv_id long, part long, formatted string, rewrites boolean, "
          "spans array<struct<start: int, end: int, loss: boolean>>")
SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("loss", pa.bool_())]))


def escape(text: str) -> str:
    """Break up control strings by a backslash after their first character."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between marks, its role on the first line."""
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), '<|line|>')}\n{escape(text)}<|im_end|>\n"
                   for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescape(role.replace("<|line|>", "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def render(turns: list[Turn], template: Template) -> tuple[str, bool, list[tuple[int, int]]]:
    """The formatted turns, whether the template rewrites history, and where each turn's text lies."""
    output, rewrites, spans = template([]), False, []
    for k, (role, _) in enumerate(turns):
        before, output = output, template(turns[:k + 1])
        rewrites |= not output.startswith(before)
        probe = template([*turns[:k], (role, PROBE)])
        start = probe.rfind(PROBE)
        spans.append((start, len(output) - (len(probe) - start - 1)))
    return output, rewrites, spans


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn: str = "assistant",
                         together: int | None = None) -> DataFrame:
    """conv_id, part, formatted, rewrites and spans of texts (``loss`` where the role is ``learn``).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by turn, then role and text; repeated rows stay, null roles and texts count as empty, a
    null conv_id is one conversation. Every turn is rendered after all earlier ones, so the cost
    grows with the square of a conversation's length. For a template that merely joins its turns,
    ``together`` keeps it in proportion: at most so many turns are rendered as one, and a longer
    conversation continues in further parts, in order, in the same partition. Positions are in code points.
    """
    names = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*names).repartition("conv_id").sortWithinPartitions(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, waiting = None, 0, []

        def finish() -> tuple:
            output, rewrites, spans = render(waiting, template)
            return conversation, part, output, rewrites, [
                {"start": a, "end": b, "loss": role == learn} for (a, b), (role, _) in zip(spans, waiting, strict=True)]

        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if waiting and (conv_id != conversation or len(waiting) == together):
                    done.append(finish())
                    part, waiting = part + 1 if conv_id == conversation else 0, []
                conversation = conv_id
                waiting.append((role or "", text or ""))
            yield to_batch(done)
        if waiting:
            yield to_batch([finish()])

    return rows.mapInArrow(run, SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), SPAN]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                      names=["conv_id", "part", "formatted", "rewrites", "spans"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its formatted parts.

    n_turns and turns_sha256 cover role and text of each turn, loss_chars and loss_sha256
    the text under the loss mask, and formatted_chars the whole output.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    done += [state] if state else []
                    state = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["spans"]:
                    if span["loss"]:
                        text = unescape(row["formatted"][span["start"]:span["end"]])
                        state[3] += len(text)
                        state[4].update(text.encode())
                state[5] += len(row["formatted"])
            yield digests(done)
        if state:
            yield digests([state])

    def digests(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*[[c.hexdigest() if hasattr(c, "hexdigest") else c for c in r] for r in rows], strict=True)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(columns) or [[]] * 6, kinds, strict=True)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    # The default template joins its turns.
    return format_conversations(turns, together=32).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
