"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from voxframe.llm.components import _stars
from voxframe.llm.simhash import keep_one_of_each, link_fingerprints, near_duplicates


def _plain_fingerprint(text: str | None, k: int = 4) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[tuple[int, int]], distance: int) -> dict[int, int]:
    root = {d: d for d, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if (x ^ y).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in root}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["stone", "river", "Cloud", "é", "gate", "moss", "lamp", "fern", "salt", "dune", "reed", "kiln"]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 30, 200]))) for _ in range(40)]
    out = []
    for t in base:
        for _ in range(rng.choice([0, 1, 6])):
            w = t.split()
            w[rng.randrange(len(w))] = rng.choice(words)
            out.append(" ".join(w))
    return base + out + base[:5] + ["", None, " \n ", "one", "ONE", "x " * 70000]


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in near_duplicates(docs.repartition(5)).collect()}
    prints = [(i, _plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {d: r.fp % 2**64 for d, r in got.items()} == dict(prints)
    assert {d: r.component_id for d, r in got.items()} == _groups(prints, 4)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_in_dense_groups(spark, distance):
    rng = np.random.default_rng(distance)
    prints = set()
    for centre in rng.integers(-2**62, 2**62, 12).tolist():
        for _ in range(60):
            p = centre
            for b in rng.choice(12, rng.integers(0, 9), replace=False).tolist():
                p ^= 1 << 5 * b
            prints.add(p)
    rows = sorted(prints)
    df = spark.createDataFrame([(p, 1) for p in rows], "fp long, weight long")
    root = dict(link_fingerprints(df, distance).collect())
    want = _groups([(p, p % 2**64) for p in rows], distance)
    parts = lambda f: sorted(sorted(p for p in rows if f(p) == r) for r in {f(p) for p in rows})
    assert parts(lambda p: root.get(p, p)) == parts(want.get)


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string, component_id int"
    docs = spark.createDataFrame([(None, None, 1), (None, "a b", 2), (3, "", 3), (3, "", 3), (7, "a b", 4)], schema)
    got = near_duplicates(docs)
    assert got.count() == 5 and {r.component_id for r in got.collect()} == {3, 7}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "a b"), (3, ""), (7, "a b")]
    assert near_duplicates(docs.limit(0)).count() == 0 and keep_one_of_each(docs.limit(0)).count() == 0


def test_unrelated_texts_that_share_an_id_stay(spark):
    river, stars, bread = ("the river runs past the old mill and down to the sea", "seven bright stars stand over a quiet northern harbour",
                           "fresh bread needs flour water salt yeast and some patience")
    docs = spark.createDataFrame([(5, river), (5, stars), (5, stars), (2, river), (9, stars), (7, bread), (7, river), (2, bread)],
                                 "doc_id long, text string")
    assert sorted(keep_one_of_each(docs).collect()) == [(2, bread), (2, river), (5, stars)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_groups_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 7} of a few") for i in range(40)], "doc_id long, text string")
    plan = _plan(near_duplicates(docs))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_component_links_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([(i + 1, i) for i in range(40)], "a long, b long").write.parquet(f"{tmp_path}/links")
    stars = _stars(spark.read.parquet(f"{tmp_path}/links"))
    stars.collect()
    plan = _plan(stars)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
