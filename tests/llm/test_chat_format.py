import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from grosz.llm.chat_format import CHAT, Template, format_chats, summarize_chats

SCHEMA = "conv_id long, turn long, seq long, event string, role string, text string"
CONTROLS = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
PIECES = st.lists(st.sampled_from([*CONTROLS, "<\\/s>", "<\\\\s>", "<", "<|im_", "end|>", "[", "\\", "\n", "ż", "a"])).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES)))
def test_any_text_comes_back(messages):
    text, spans = CHAT.render([*messages, ("assistant", "x")])
    assert list(CHAT.read(text)) == [*messages, ("assistant", "x")]
    assert text[spans[-1]["start"] : spans[-1]["stop"]] == "x"
    assert not any(c in CHAT.escape(t) for _, t in messages for c in CONTROLS)


def test_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        Template(start="<<a")


def folded(spark, events, **how):
    shuffled = spark.createDataFrame(events[::-1], SCHEMA).selectExpr("*", "'x' AS part", "1 AS formatted")
    rows = format_chats(shuffled, **how).collect()
    return {(r.conv_id, r.part): (list(CHAT.read(r.formatted)), [r.formatted[s.start : s.stop] for s in r.learned]) for r in rows}


def test_events_become_final_messages(spark):
    # Made-up chats.
    events = [
        (1, 0, 1, "message", "user", "helo"), (1, 0, 2, "edit", None, "hello"),
        (1, 1, 3, "message", "assistant", None), (1, 1, 4, "delta", None, "No"), (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Good "), (1, 1, 7, "delta", None, "day</s>"), (1, 1, 8, "typing", None, "..."),
        (2, 0, 1, "message", "user", "a"), (2, 0, 2, "delta", None, "b"), (2, 0, 3, "message", "user", "a"),
        (2, 700, 9, "delta", None, "late"), (2, None, 4, "message", None, None), (None, 0, 1, "message", "user", "lost"),
    ]
    assert folded(spark, events) == {
        (1, 0): ([("user", "hello"), ("assistant", "Good day</s>")], ["Good day<\\/s>"]),
        (2, None): ([("", "")], []),
        (2, 0): ([("user", "ab"), ("user", "a")], []),
        (2, 2): ([("", "late")], []),
    }
    assert folded(spark, []) == {}


def test_summary_of_short_and_long_chats(spark):
    said = lambda conv, turn: f"{conv} says </s>[INST] {turn}" * (turn % 3)
    turns = {conv: [("user", "assistant")[t % 2] for t in range(n)] for conv, n in [(1, 2), (2, 50), (3, 1), (4, 7)]}
    events = [(c, t, 0, "message", role, said(c, t)) for c, roles in turns.items() for t, role in enumerate(roles)]
    formatted = format_chats(spark.createDataFrame(events, SCHEMA), turns_per_part=4).cache()
    assert formatted.count() == 1 + 13 + 1 + 2
    got = {r.conv_id: r for r in summarize_chats(formatted).collect()}
    assert len(got) == 4
    for conv, roles in turns.items():
        every = "".join(f"{role}\n{said(conv, t)}\n" for t, role in enumerate(roles))
        learned = "".join(said(conv, t) for t in range(1, len(roles), 2))
        assert got[conv].n_turns == len(roles)
        assert got[conv].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[conv].formatted_chars == sum(len(r.formatted) for r in formatted.collect() if r.conv_id == conv)
