"""Word times and decoding with a language model against plain versions."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from voxframe.functions.labels import Vocabulary
from voxframe.operators import language_decoding as D
from voxframe.plans import jobs

VOCAB = Vocabulary({"a": 0, "b": 1, "|": 2, "[UNK]": 3, "[PAD]": 4})
PAD = 4


def _plain_alignment(scores, labels):
    """Every way through the labels; the best one, and of equals the one further along at the end."""
    sequence = [PAD] + [x for label in labels for x in (label, PAD)]
    found = []
    for places in itertools.product(range(len(sequence)), repeat=len(scores)):
        steps = [b - a for a, b in zip(places, places[1:])]
        fits = places[0] < 2 and places[-1] >= len(sequence) - 2 and all(
            step in (0, 1) or step == 2 and b % 2 and sequence[b] != sequence[b - 2]
            for step, b in zip(steps, places[1:]))
        if fits:
            found.append((sum(scores[t, sequence[p]] for t, p in enumerate(places)), places[::-1]))
    return list(max(found)[1][::-1]) if found else None


def test_words_of_the_tables_do_not_overlap(spark, sf001):
    rows = sorted(jobs.align_words(spark, sf001).collect())
    texts = {r.utt_id: r.text for r in jobs.decode_labels(spark, sf001).collect()}
    words = defaultdict(list)
    for r in rows:
        assert r.position == len(words[r.utt_id])
        words[r.utt_id].append(r.word)
    assert {k: " ".join(v) for k, v in words.items()} == {k: " ".join(t.split()) for k, t in texts.items() if t.split()}
    for a, b in zip(rows, rows[1:]):
        assert a.start_seconds is None or a.start_seconds < a.end_seconds and a.score <= 0
        assert a.utt_id != b.utt_id or a.end_seconds is None or a.end_seconds <= b.start_seconds


TEXTS = [[0, 1, 0, 1, 2, 0], [0, 1, 1], [], None, [1], [0, 1, 0, 1, 0, 0, 3]]


def _plain_probability(counts, history, c):
    if history and not counts[history]:
        return _plain_probability(counts, history[1:], c)
    shorter = _plain_probability(counts, history[1:], c) if history else 1 / 4
    n, u = sum(counts[history].values()), len(counts[history])
    return (counts[history][c] + u * shorter) / (n + u)


def _plain_language(text):
    counts = defaultdict(Counter)
    for known in filter(None, TEXTS):
        for i, c in enumerate(known):
            for k in range(min(i, D.CONTEXT) + 1):
                counts[tuple(known[i - k:i])][c] += 1
    return sum(math.log(_plain_probability(counts, tuple(text[max(0, i - D.CONTEXT):i]), c)) for i, c in enumerate(text))


@pytest.fixture(scope="module")
def model(spark):
    return D.fit_language_model(spark.createDataFrame([(t,) for t in TEXTS], "labels array<int>"), VOCAB)


def test_language_model_equals_a_plain_one(model):
    for text in itertools.chain(*(itertools.product(range(4), repeat=n) for n in range(5)), [(0, 1, 0, 1, 2, 0, 3, 3)]):
        assert model.log_probability(text) == pytest.approx(_plain_language(text))


def test_no_text_at_all_makes_all_ids_equal(spark):
    empty = D.fit_language_model(spark.createDataFrame([], "labels array<int>"), VOCAB)
    assert empty.log_probability([0, 3]) == pytest.approx(2 * math.log(1 / 4))
