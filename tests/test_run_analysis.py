"""Letter confusions and run comparisons against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from voxframe.operators import alignment
from voxframe.operators.comparison import compare_runs
from voxframe.plans import jobs


def _plain_edits(ref, hyp):
    d = [[i + j if not i * j else 0 for j in range(len(hyp) + 1)] for i in range(len(ref) + 1)]
    for i in range(1, len(ref) + 1):
        for j in range(1, len(hyp) + 1):
            d[i][j] = min(d[i - 1][j - 1] + (ref[i - 1] != hyp[j - 1]), d[i - 1][j] + 1, d[i][j - 1] + 1)
    i, j, out = len(ref), len(hyp), Counter()
    while i or j:
        if i and j and d[i][j] == d[i - 1][j - 1] + (ref[i - 1] != hyp[j - 1]):
            i, j = i - 1, j - 1
            out[ref[i], hyp[j]] += ref[i] != hyp[j]
        elif i and d[i][j] == d[i - 1][j] + 1:
            i -= 1
            out[ref[i], ""] += 1
        else:
            j -= 1
            out["", hyp[j]] += 1
    return +out


@pytest.mark.parametrize("kept_every, cells", [(64, 60_000), (3, 40), (1, 1)])
def test_edits_equal_a_plain_alignment(monkeypatch, kept_every, cells):
    monkeypatch.setattr(alignment, "KEPT_EVERY", kept_every)
    monkeypatch.setattr(alignment, "CELLS", cells)
    rng = random.Random(7)
    texts = [["".join(rng.choices("ab 😀", k=rng.randrange(12))) for _ in range(300)] for _ in range(2)]
    texts[0] += ["x" * 200, ""]
    texts[1] += ["xy" * 90, ""]
    assert alignment.edit_counts(*texts) == sum((_plain_edits(r, h) for r, h in zip(*texts)), Counter())


def test_very_long_texts():
    rng = random.Random(1)
    ref = "".join(rng.choices("abcdefgh ", k=15_000))
    hyp = ref[:5000] + "z" + ref[5001:9000] + ref[9002:]
    assert alignment.edit_counts([ref], [hyp]).total() == 3


def test_confusions_add_up_to_the_character_edits(spark, sf001):
    rows = jobs.letter_confusions(spark, sf001).collect()
    scores = {r.run: r for r in jobs.evaluate_transcripts(spark, sf001).collect()}
    for run, r in scores.items():
        own = [x for x in rows if x.run == run]
        assert sum(x.edits for x in own) == r.char_edits
        assert len({(x.ref_char, x.hyp_char) for x in own}) == len(own) and all(x.ref_char != x.hyp_char for x in own)
        counts = {x.ref_char: x.ref_count for x in own}
        assert counts.get("", None) is None and sum(n or 0 for n in counts.values()) <= r.ref_chars
        assert all(x.rate == (x.edits / x.ref_count if x.ref_char else None) for x in own)


def test_intervals_equal_whole_redraws(spark):
    rng = np.random.default_rng(3)
    words = ["one", "two", "three", "four"]
    rows = []
    for clip in range(150):
        ref = rng.choice(words, rng.integers(1, 12)).tolist()
        for run, errs in (("b", 0.2), ("a", 0.35)):
            rows.append((clip, run, " ".join(ref), " ".join("no" if rng.random() < errs else w for w in ref)))
    rows += [(900, "a", "one", "one"), (901, "b", "two", "no"), (902, "c", "", "no"), (902, "a", "", "")]
    pairs = spark.createDataFrame(rows, "utt_id long, run string, ref string, hyp string")
    got = {(r.run_a, r.run_b): r for r in compare_runs(pairs.repartition(5)).collect()}
    assert got == {(r.run_a, r.run_b): r for r in compare_runs(pairs.coalesce(1)).collect()}
    none, r = got["a", "c"], got["a", "b"]
    assert set(got) == {("a", "b"), ("a", "c")} and tuple(none[2:]) == (1, None, None, None, None, None)
    table = np.array([[sum(x != y for x, y in zip(ref.split(), hyp.split())) for *_, ref, hyp in rows[k:300:2]] for k in (1, 0)]
                     + [[len(ref.split()) for *_, ref, _ in rows[:300:2]]])
    a, b, n = table.sum(axis=1)
    assert r.clips == 150 and np.allclose((r.wer_a, r.wer_b, r.difference), (a / n, b / n, (a - b) / n))
    drawn = table[:, rng.integers(0, 150, (20_000, 150))].sum(axis=2)
    low, high = np.quantile((drawn[0] - drawn[1]) / drawn[2], [0.025, 0.975])
    assert abs(r.low - low) < 0.05 * (high - low) and abs(r.high - high) < 0.05 * (high - low)
