"""Leak search against a plain search, and on paraphrased items."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voxframe.llm.leaks import WORDS, _counted_words, _row_sums, _split_words, benchmark_leaks, common_in_order, fit_leak_indexes, latent_space, leaks


def test_finds_every_contained_item(spark, sf001):
    items = [(r.item_id, " ".join(WORDS(r.text.lower()))) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    want = {(d.doc_id, i) for d in spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").collect()
            for text in [f" {' '.join(WORDS(d.text.lower()))} "] for i, item in items if f" {item} " in text}
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(spark, sf001).collect()}
    assert want and want <= set(got)
    assert len(set(got) - want) <= 0.05 * len(want)


def _texts(rng, n):
    # Invented words, with a few very common ones.
    words = ["".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8))) for _ in range(4000)] + ["the", "of"] * 300
    return [" ".join(rng.choices(words, k=rng.choice([30, 200, 900]))) for _ in range(n)], words


def test_paraphrases_are_found_and_clean_texts_left(spark):
    rng = random.Random(3)
    texts, words = _texts(rng, 150)
    items, _ = _texts(rng, 30)
    items = [" ".join(i.split()[:rng.randint(15, 60)]) for i in items]
    planted = {}
    for d, item in zip(range(0, 150, 5), range(30), strict=True):
        changed = [rng.choice(words) if rng.random() < 0.2 else w for w in items[item].split()]
        kept, at = texts[d].split(), rng.randint(0, len(texts[d].split()))
        texts[d] = " ".join(kept[:at] + changed + kept[at:])
        planted[d] = item
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = docs.select("doc_id", F.explode(leaks(fit_leak_indexes(docs, benchmark))).alias("l")).collect()
    found = {(r.doc_id, r.l.item_id) for r in got}
    assert found <= set(planted.items()) and len(found) >= 0.9 * len(planted)


def test_answer_must_be_there(spark):
    question = "which of these seven rivers runs longest through the northern plain before it meets a lake"
    benchmark = spark.createDataFrame([(1, question, "the grey heron river")], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, f"so {question} the grey heron river it is"), (2, f"so {question} nobody knows")],
                                 "doc_id long, text string")
    indexes = fit_leak_indexes(docs, benchmark, answer="answer")
    assert [r.doc_id for r in docs.where(F.size(leaks(indexes)) > 0).collect()] == [1]


def test_short_items_must_occur_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "capital of Peru", "Lima"), (2, "who sang", None)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, "The capital of Peru? Lima."), (2, "The capital of Peru is Lima"), (3, "she asked who sang it")],
                                 "doc_id long, text string")
    found = docs.select("doc_id", F.explode(leaks(fit_leak_indexes(docs, benchmark, answer="answer"))).alias("l")).collect()
    assert {(r.doc_id, r.l.item_id) for r in found} == {(1, 1), (3, 2)}


def test_words_new_to_the_benchmark_are_related(spark):
    rng = random.Random(8)
    # Invented topics: the benchmark uses half of each one's words, documents use all.
    topics = [["".join(rng.choices("abdegiklmnoprstu", k=6)) for _ in range(60)] for _ in range(6)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 6], k=80))) for i in range(600)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(rng.choices(t[:30], k=20))) for i, t in enumerate(topics)], "item_id long, text string")
    index, = fit_leak_indexes(docs, benchmark, rank=6)
    for i, topic in enumerate(topics):
        new = index.latent[index.word_ids(" ".join(topic[30:46]))].sum(axis=0)
        close = index.passages @ new / np.linalg.norm(new)
        assert set(index.passage_item[close > 0.6]) == {i}
    item = benchmark.where("item_id = 2").first().text.split()
    changed = " ".join(rng.choice(topics[2][30:]) if k % 4 == 1 and k < 12 else w for k, w in enumerate(item))
    asked = spark.createDataFrame([(f"{' '.join(topics[4][:20])} {changed} {' '.join(topics[1][:20])}",)], "text string")
    assert [m.item_id for m in asked.select(leaks([index]).alias("m")).first().m] == [2]


def test_the_latent_space_takes_in_the_whole_corpus(spark):
    # Six million characters, and invented words that occur in five documents each.
    docs = spark.range(1000).selectExpr("id as doc_id", "concat('rare', id % 200, ' ', repeat('plain ', 1000)) as text")
    benchmark = spark.createDataFrame([(1, "a plain item of a few more words than five")], "item_id long, text string")
    index, = fit_leak_indexes(docs, benchmark)
    assert all(f"rare{i}" in index.vocabulary for i in range(200))


def test_other_documents_do_not_change_what_is_found(spark):
    rng = random.Random(4)
    texts, _ = _texts(rng, 60)
    items = [" ".join(t.split()[3:23]) for t in texts[:20]]
    index, = fit_leak_indexes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    asked = (0.6, 0.6, 0.5)
    alone = [{k: m[1:] for k, m in next(index.search([t], *asked)).items()} for t in texts]
    assert [{k: m[1:] for k, m in found.items()} for found in index.search(texts, *asked)] == alone
    assert all(k in alone[k] for k in range(20))


def test_many_texts_are_split_like_one():
    # Every character between two letters, and lower case that depends on the neighbours or is longer.
    texts = [f"a{chr(c)}B" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts += ["", "  ", " ΑΣ.Α ΑΣ, ΟΔΟΣ", "İstanbul's É_1—x", "中文，字\u2003éa\n"]
    found = [(words.to_pylist(), lengths.tolist()) for words, lengths in _split_words(texts)]
    assert [w for words, _ in found for w in words] == [w for t in texts for w in WORDS(t.lower())]
    assert [n for _, lengths in found for n in lengths] == [len(WORDS(t.lower())) for t in texts]


def test_counting_words_holds_only_different_ones():
    # Four million words, 1001 different ones; texts are split several times on the way.
    texts = [f"{'plain words ' * 1000}rare{i % 999}" for i in range(2000)]
    usual, own = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(own)
    try:
        counts = [r for batch in _counted_words(iter(texts)) for r in batch.to_pylist()]
    finally:
        pa.set_memory_pool(usual)
    assert own.max_memory() < 40e6
    assert len(counts) == 1002 and counts[-1] == {"word": "", "documents": 2000, "words": 4_002_000}
    found = {r["word"]: r["documents"] for r in counts}
    assert (found["plain"], found["words"], found["rare0"], found["rare2"]) == (2000, 2000, 3, 2)


def test_row_sums_of_short_and_long_groups():
    rng = np.random.default_rng(2)
    rows, lengths = rng.standard_normal((300, 7)), np.append(rng.integers(1, 20, 2000), [1, 16, 17, 256, 257, 5000])
    ids = rng.integers(0, 300, lengths.sum())
    assert np.allclose(_row_sums(rows, ids, lengths), [rows[x].sum(axis=0) for x in np.split(ids, np.cumsum(lengths)[:-1])])


def test_latent_space_of_packed_passages(spark):
    rng = np.random.default_rng(5)
    passages = [rng.choice(40, rng.integers(0, 17)).tolist() for _ in range(60)]
    packed = [np.array([i for p in passages[at:at + 7] for i in [-1, *p]], dtype=np.int32).tobytes() for at in range(0, 60, 7)]
    one, many = (latent_space(spark.createDataFrame([(x,) for x in rows], f"words {kind}").repartition(2), 40, np.ones(40), 4, rounds=12)
                 for rows, kind in ((passages, "array<int>"), (packed, "binary")))
    assert np.allclose(np.abs(one), np.abs(many), atol=1e-3)


def test_latent_space_matches_exact_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = [rng.choice(40, 12, replace=False).tolist() for _ in range(60)]
    weights = rng.uniform(0.5, 3, 40)
    matrix = np.zeros((60, 40))
    for r, ids in enumerate(rows):
        matrix[r, ids] = weights[ids]
    frame = spark.createDataFrame([(r,) for r in rows], "words array<int>").repartition(3)
    got = latent_space(frame, 40, weights, 5, rounds=12)
    _, values, right = np.linalg.svd(matrix)
    assert np.allclose(np.abs(got.T), np.abs(right[:5] / values[:5, None]), atol=2e-3)


def test_common_in_order_equals_the_plain_recursion():
    rng = random.Random(0)
    for _ in range(60):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 80))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert common_in_order(np.array(a), np.array(b)) == row[-1]


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, item, 1), (2, None, 1), (3, "", 1), (4, item + " x" * 300_000, 1), (4, item, 1)],
                                 "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    found = docs.select("doc_id", F.size(leaks(fit_leak_indexes(docs, benchmark))).alias("n")).collect()
    assert sorted((r.doc_id or 0, r.n) for r in found) == [(0, 1), (2, 0), (3, 0), (4, 1), (4, 1)]
    assert fit_leak_indexes(docs, benchmark.limit(0)) == []
    assert docs.where(F.size(leaks([])) == 0).count() == 5
    assert docs.limit(0).select(leaks(fit_leak_indexes(docs.limit(0), benchmark))).count() == 0
