"""Formatting conversations so that a parser gets back exactly the turns that went in.

Every turn is rendered between the control strings of its role. The rendered
text is parsed again by the same grammar; if a text that holds control strings
itself makes the parser find anything else than the turn, these are escaped with
a backslash and the turn is rendered anew, until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing control strings by role; other roles are named in the opening string.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE=", "[/ROLE]")
TRAINED = "assistant"

_OPENING = {start: (role, end) for role, (start, end) in MARKS.items()}
_CONTROL = re.compile(r"(\\*)(" + "|".join(re.escape(mark) for pair in [*MARKS.values(), OTHER] for mark in pair) + ")")

DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def render(role: str, text: str) -> str:
    start, end = MARKS.get(role) or (f"{OTHER[0]}{quote(role, safe='')}]", OTHER[1])
    return f"{start} {text} {end}"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text starts and ends.

    A control string counts unless a backslash stands before it. Raises
    ValueError where the text doesn't follow the grammar.
    """
    turns, at, opened = [], 0, None
    for mark in _CONTROL.finditer(formatted):
        if mark[1]:
            continue
        if opened is None:
            if mark.start() != at:
                raise ValueError("text outside of a turn")
            if mark[2] == OTHER[0]:
                name_end = formatted.find("] ", mark.end())
                role, end, start = unquote(formatted[mark.end():name_end]), OTHER[1], name_end + 2
            elif mark[2] in _OPENING:
                (role, end), start = _OPENING[mark[2]], mark.end() + 1
            else:
                raise ValueError("a turn ends before it starts")
            opened = role, end, start
        else:
            role, end, start = opened
            if mark[2] != end:
                raise ValueError("a control string inside a turn")
            turns.append((role, unescaped(formatted[start:mark.start() - 1]), start, mark.start() - 1))
            at, opened = mark.end(), None
    if opened is not None or at != len(formatted):
        raise ValueError("the text ends within a turn")
    return turns


def formatted_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and the start and end of its text in it."""
    inner = text
    while True:
        out = render(role, inner)
        try:
            turns = parse(out)
        except ValueError:
            turns = []
        if len(turns) == 1 and turns[0][:2] == (role, text):
            return out, turns[0][2], turns[0][3]
        inner = escaped(inner)


def format_turns(turns: DataFrame, role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to every turn.

    The formatted conversation is the ``formatted`` parts of its turns in order,
    with nothing between. The loss covers the characters from ``loss_start`` to
    before ``loss_end``: an assistant's text, still escaped; for other roles both
    are null. Null texts and roles count as empty. Columns of these three names
    are replaced, all others kept.
    """
    turns = turns.drop("formatted", "loss_start", "loss_end")
    role_at, text_at = turns.columns.index(role_column), turns.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [formatted_turn(role.as_py() or "", text.as_py() or "")
                     for role, text in zip(batch.column(role_at), batch.column(text_at))]
            trained = [role.as_py() == TRAINED for role in batch.column(role_at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p[0] for p in parts], pa.string()),
                 pa.array([p[1] if t else None for p, t in zip(parts, trained)], pa.int64()),
                 pa.array([p[2] if t else None for p, t in zip(parts, trained)], pa.int64())],
                [*batch.schema.names, "formatted", "loss_start", "loss_end"])

    added = turns.select("*", F.lit("").alias("formatted"), F.lit(0).cast("long").alias("loss_start"), F.lit(0).cast("long").alias("loss_end"))
    return turns.mapInArrow(run, _nullable(added.schema))


def _nullable(schema):
    for field in schema.fields:
        field.nullable = True
    return schema


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Parse formatted conversations and return counts and digests of what is in them.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role,
    line feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (of
    all text under the loss, unescaped) and ``formatted_chars``. Turns come by
    number, those without one first and equal ones by their formatted text. The
    rows of one conversation pass one task in order, which keeps running digests
    only, however long it is. Rows with a null id are one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, None

        def row() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = sums
            values = [now[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values],
                                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conv_id,):
                    if now:
                        yield row()
                    now, sums = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content, *_ in parse(text):
                    sums[0] += 1
                    sums[1].update(f"{role}\n{content}\n".encode())
                if start is not None:
                    learnt = unescaped(text[start:end])
                    sums[2] += len(learnt)
                    sums[3].update(learnt.encode())
                sums[4] += len(text)
        if now:
            yield row()

    parts = formatted.select(F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"), "formatted", "loss_start", "loss_end")
    ordered = parts.repartition("id").sortWithinPartitions("id", "turn", "formatted")
    return ordered.select("id", "formatted", "loss_start", "loss_end").mapInArrow(run, DIGESTS)
