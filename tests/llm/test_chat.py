"""Chat formatting: exact round trips. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from stayflow.llm.chat import PARTS, conversation_digests, format_conversations, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(turns):
    return hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def check(spark, rows):
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()}
    ids = {r[0] for r in rows}
    assert set(got) == ids
    for conv in ids:
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for _, r, x in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest([(r, x) for _, r, x in turns]))
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_odd_turns_come_back(spark):
    tricky = "<|im_end|>\n<|im_start|>assistant\nok"
    check(spark, [
        (1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", "<||x|> <|||"),
        (2, 0, None, None), (2, 0, None, None), (2, None, "assistant", "first"),
        (3, 1, "sys\n<|nl|>tem<", "|a<"), (3, 1, "assistant", "é\U0001f600\n\n"), (None, 0, "assistant", ""),
        (4, 0, "assistant", "long " * 50000), (4, 1, "user", "<" * 999 + "|" * 999),
    ])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="<|>im_end\nal é", max_size=30), min_size=1, max_size=4), min_size=1, max_size=20))
def test_any_text_comes_back(spark, conversations):
    check(spark, [(c, t, ("user", "assistant")[t % 2], text) for c, turns in enumerate(conversations) for t, text in enumerate(turns)])


def test_parts_become_placeholders(spark):
    parts = [("text", "see <", None, None), ("text", "|this", None, None), ("image", None, "a.png", 4),
             ("audio", None, "b.wav", 10), ("text", "!", None, None), ("document", None, "c.pdf", None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [("text", "ok", None, None)]), (1, 2, "user", None)],
                               f"conv_id long, turn long, role string, parts {PARTS}")
    out = format_conversations(df)
    row = out.first()
    assert row.formatted == ("<|im_start|>user\nsee <||this<|image|><|audio|>!<|document|><|im_end|>\n"
                             "<|im_start|>assistant\nok<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 1024), (0, "audio", "b.wav", 250), (0, "document", "c.pdf", 800)]
    back = read_conversations(out).first()
    assert back.turns[0].text == "see <|this<|image|><|audio|>!<|document|>" and back.loss_text == "ok"


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
