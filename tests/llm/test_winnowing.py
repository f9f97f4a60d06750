"""Winnowing against a plain version, its match guarantee, and odd texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from voxframe.llm.winnowing import PLACES, add_fingerprint, kept_hashes, kept_positions, likeness


def _texts():
    rng = random.Random(4)
    return ["", None, "  \n", "one", "a b c d", "a b c d e", "A b c d e f", "a " * 50, "word " * 30_000,
            *[" ".join(rng.choices("stuvwxyz", k=rng.randint(5, 60))) for _ in range(60)]]


def _hash(run: list[str], k: int = 5) -> int:
    out = 0
    for j, word in enumerate(run):
        h, by = xxhash.xxh64_intdigest(word.encode(), 42), k - 1 - j
        out ^= (h << by | h >> 64 - by) & 2**64 - 1
    return out >> 64 - 35


def _plain(text: str | None, window: int, k: int = 5) -> list[tuple[int, int]]:
    words = (text or "").lower().split()
    hashes = [_hash(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    kept = []
    for at in range(max(1, len(hashes) - window + 1) if hashes else 0):
        run = hashes[at:at + window]
        best = at + max(i for i, h in enumerate(run) if h == min(run))
        if (best, hashes[best]) not in kept[-1:]:
            kept.append((best, hashes[best]))
    return kept


@pytest.mark.parametrize("window", [2, 4, 5, 7])
def test_equals_the_plain_version(spark, window):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(_texts())], "id int, text string, words string")
    got = add_fingerprint(docs, "text", "kept", window=window).select("text", "kept", kept_positions("kept").alias("at"))
    for r in got.collect():
        assert list(zip(r.at, (e >> PLACES for e in r.kept), strict=True)) == _plain(r.text, window)


def test_shared_runs_share_a_hash_and_equal_texts_are_equal(spark):
    rng = random.Random(6)
    rows = []
    for i in range(40):
        run = " ".join(str(rng.randint(0, 9**6)) for _ in range(8))
        a, b = (" ".join(str(rng.randint(0, 9**6)) for _ in range(rng.randint(0, 30))) for _ in range(2))
        rows.append((i, f"{a} {run} {b}", f"{b}\n{run}\t{a}"))
    pairs = spark.createDataFrame(rows, "id int, a string, b string")
    pairs = add_fingerprint(add_fingerprint(pairs, "a", "x"), "b", "y").select(kept_hashes("x").alias("x"), kept_hashes("y").alias("y"))
    assert all(0 < r[0] <= 1 for r in pairs.select(likeness("x", "y")).collect())
    assert {r[0] for r in pairs.select(likeness("x", "x")).collect()} == {1.0}


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a")], "id int, text string")
    plan = add_fingerprint(docs, "text", "kept").select(F.size("kept"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
