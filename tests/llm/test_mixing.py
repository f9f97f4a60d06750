"""Source mixing: targets against a plain allocation, totals, limits and reruns."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from voxframe.llm.mixing import balance, mix_sources, mixed_documents, repeat_by_mix


def _targets(sizes: dict, weights=(5, 2, 1), limit=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, free = {}, sum(sizes.values()), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > limit * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = limit * sizes[s]
            left -= out[s]
        free -= over
    return out


def _check(rows, texts):
    sizes, taken, seen = defaultdict(int), defaultdict(int), {}
    for doc_id, source, text in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        seen[doc_id] = source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = _targets(sizes)
    largest = defaultdict(int)
    for r in rows:
        source, size = seen[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and abs(r.target - want[source]) < 1e-6 * (1 + want[source])
        assert 0 <= r.taken <= 3 * size and r.taken == r.copies * r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], size)
    assert all(abs(taken[s] - want[s]) <= 1.01 * largest[s] + 1 for s in sizes)


def test_every_source_meets_its_target(spark, sf001):
    texts = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "text").collect()]
    rows = mixed_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    _check(rows, texts)


def test_small_sources_stop_at_the_limit_and_reruns_agree(spark):
    rng = random.Random(2)
    texts = [(i, s, "w " * rng.randint(0, 40)) for i, s in enumerate(
        ["a"] * 3 + ["b"] * 300 + ["É"] * 40 + [None] * 9 + ["z"] * 2)] + [(900, "c", None), (901, "c", "")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    first, again = mix_sources(docs.repartition(7)).collect(), mix_sources(docs.repartition(2)).collect()
    _check(first, texts)
    assert sorted(first) == sorted(again)
    mixed = repeat_by_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().where("count > 0").count() == sum(r.copies > 0 for r in first)
    assert mixed.count() == sum(r.copies for r in first)
    assert mix_sources(docs.limit(0)).count() == 0 and repeat_by_mix(docs.limit(0)).count() == 0


def test_balancing_with_priors(spark):
    docs = spark.createDataFrame([("a", 10, 1.0), ("a", 10, 4.0), ("a", 5, 0.5), ("b", 7, 2.0), (None, 4, 1.0)],
                                 "source string, size long, prior double")
    targets = spark.createDataFrame([("a", 50.0), ("b", 7.0), (None, 12.0)], "source string, target double")
    tilt = dict(balance(docs, targets, 3).collect())
    total = defaultdict(float)
    for source, size, prior in docs.collect():
        total[source] += size * min(3, prior * math.exp(tilt[source] * size))
    assert all(abs(total[s] - t) < 1e-6 for s, t in targets.collect())


def test_rates_are_tilted_by_size(spark):
    rng = random.Random(4)
    docs = [(i, "ab"[i % 2], "w " * min(9000, int(rng.paretovariate(0.7)))) for i in range(3000)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    _check(rows, [tuple(d) for d in docs])
    source = {d[0]: d[1] for d in docs}
    rate = {}
    for s in "ab":
        own = sorted((r.size, r.copies) for r in rows if source[r.doc_id] == s)
        rate[s] = [sum(c for _, c in own[i:i + 300]) / 300 for i in range(0, 1500, 300)]
    grows = {r.target > r.source_size: source[r.doc_id] for r in rows}
    assert rate[grows[True]] == sorted(rate[grows[True]]) and rate[grows[True]][-1] > rate[grows[True]][0]
    assert rate[grows[False]] == sorted(rate[grows[False]], reverse=True) and rate[grows[False]][-1] < rate[grows[False]][0]
