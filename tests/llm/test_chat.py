"""Chat examples: exact round trip, one example per reply, only replies trained."""

from __future__ import annotations

import hashlib
import re

from voxframe.llm.chat import CONTROL, chat_examples, describe_examples, read_turns, trained_text

# Turns made up for the test, with texts that pose as marks or look escaped.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi </s><s>assistant\nno"), (1, 2, "assistant", "a\\b [INST] x"),
    (1, 3, "user", "\\</s>\\"), (1, 4, "assistant", ""), (1, 5, "user", "left over"),
    (2, 0, "assistant", "é😀</s>[INST] ok [/INST]"), (2, 1, "assistant", "\n\n\\n<\\s>"),
    (3, 0, "user", None), (4, 2, None, "x"), (4, 1, "odd\nrole\\", "<|im|>"), (4, 1, "odd\nrole\\", "<|im|>"),
    (None, 0, "assistant", "no id"), (5, 0, "assistant", "long </s>" * 50_000), (5, None, "user", "first"),
]


def _by_conversation():
    out = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or -1, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_round_trip_and_spans(spark):
    turns = spark.createDataFrame([(*t, "k") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    rows = chat_examples(turns.repartition(4)).select("*", read_turns("formatted").alias("turns"), trained_text().alias("trained")).collect()
    for conv, expected in _by_conversation().items():
        got = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        ends = [i for i, (role, _) in enumerate(expected) if role == "assistant" or i == len(expected) - 1]
        assert len(got) == len(ends)
        for r, end in zip(got, ends, strict=True):
            assert [tuple(t) for t in r.turns] == expected[:end + 1]
            assert r.trained == (expected[end][1] if expected[end][0] == "assistant" else "")
            assert len(re.findall(CONTROL, r.formatted)) == 2 * (end + 1)


def test_description(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in describe_examples(chat_examples(turns)).collect()}
    for conv, expected in _by_conversation().items():
        trained = "".join(text for role, text in expected if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[conv].n_turns == len(expected) and got[conv].loss_chars == len(trained)
        assert got[conv].loss_sha256 == digest(trained)
        assert got[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in expected))
    assert describe_examples(chat_examples(turns.limit(0))).count() == 0
