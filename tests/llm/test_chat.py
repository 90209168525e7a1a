"""Round trips of made-up turns through the chat format."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import chat

# Made up for the test: pieces that look like control strings or escapes.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE=", "[/ROLE]", "\\", " ", "]", "<", "s>", "a", "\n", "é", "😀"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool] x", "<s>"]), TEXTS), max_size=5))
def test_parse_returns_the_turns(turns):
    formatted = "".join(chat.formatted_turn(*turn)[0] for turn in turns)
    assert [(role, text) for role, text, *_ in chat.parse(formatted)] == turns


def test_plain_text_is_not_escaped():
    assert chat.formatted_turn("user", "a \\ b")[0] == "[INST] a \\ b [/INST]"


def test_digests(spark):
    """Made-up conversations: nulls, repeated rows, turns out of order, a very long one."""
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "[INST] ok [/INST]"), (2, 0, None, None), (2, None, "user", "first"),
            (None, 0, "assistant", "x"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    rows += [(4, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(3000)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_turns(frame)
    assert formatted.columns == ["conv_id", "turn", "role", "text", "formatted", "loss_start", "loss_end"]
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert found.keys() == {1, 2, 3, 4, None}
    for conv_id, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        learnt = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        told = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learnt))
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert row.formatted_chars == sum(len(chat.formatted_turn(r[2] or "", r[3] or "")[0]) for r in turns)
    assert chat.conversation_digests(chat.format_turns(frame.filter("false"))).count() == 0
