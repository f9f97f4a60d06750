"""The prefix trie compared with a plain one, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from voxframe.llm import trie
from voxframe.llm.trie import SpillingQueue, conversation_trie, pass_totals_up

SCHEMA = "conv_id long, turn int, role string, text string"


def _plain(rows, more=()):
    turns = defaultdict(list, {i: [] for i in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, below, paths = defaultdict(list), defaultdict(set), {}
    for conv in turns:
        paths[conv] = tuple(t[2:] for t in sorted(turns[conv]))
        for d in range(len(paths[conv]) + 1):
            members[paths[conv][:d]].append(conv)
            below[paths[conv][:d]].update(paths[conv][:e] for e in range(d, len(paths[conv]) + 1))
    children = {n: sum(m[:-1] == n for m in members if m) for n in members}
    out = set()
    for n, m in members.items():
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below[n] if b)
        ends = ",".join(str(c) for c in sorted(m) if paths[c] == n)
        out.add((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], sum(not children[b] for b in below[n]), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _rows(seed, conversations, longest, words):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "bot"]) if t > 2 else "user", rng.choice(words)) for c in range(conversations)
            for t in range(rng.randrange(longest))]


@pytest.mark.parametrize("least", [1, 1000])
def test_equals_a_plain_trie(spark, monkeypatch, least):
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 3)
    monkeypatch.setattr(trie, "LEAST_SHARD", least)
    rows = _rows(1, 150, 7, ["hi", "hi there", "one two three", "", None]) + [(500, t, "user", "hi") for t in range(60)]
    # Equal turns with nulls, rows without a conversation, and a repeated conversation.
    rows += [(900, None, None, "x y"), (900, 0, "user", None), (None, 1, "user", "lost"), *[(i, 1, "user", "same") for i in range(901, 930)]]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), spark.createDataFrame([(7777,), (None,)], "conv_id long"))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, [7777])


def test_empty_and_repeated_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, 0, "user", "a b"), (1, 0, "user", "a b")]
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == _plain(rows)


def test_queue_spills_in_order():
    rng, queue, plain = random.Random(3), SpillingQueue(held=50), defaultdict(list)
    for _ in range(3000):
        item = (rng.randrange(300), rng.randrange(9))
        queue.push(item)
        plain[item[0]].append(item)
    for key in sorted(plain):
        assert sorted(queue.pop_all((key,))) == sorted(plain[key])
    assert not queue.heap and not queue.runs


def test_totals_of_a_chain():
    rows = pd.DataFrame({"node": ["c", "b", "a"], "parent": ["b", "a", None], "depth": [2, 1, 0], "n_children": 0, "n_leaves": 0, "tokens": [1, 2, 4]})
    got = pd.concat(pass_totals_up(iter([rows[:2], rows[2:]])))
    assert got.to_numpy().tolist() == [["c", 0, 1, 1], ["b", 1, 1, 3], ["a", 1, 1, 7]]
