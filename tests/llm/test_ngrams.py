"""The trigram model against a plain version with the same smoothing."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from voxframe.llm.ngrams import discounts, fit_trigrams, scored


def _plain(texts: list[str]):
    words = lambda t: [*"".join(c.lower() if c.isascii() else c for c in t).split(" "), "</s>"] if t else ["</s>"]
    triples, pairs, count = Counter(), Counter(), Counter()
    for t in texts:
        w = words(t)
        count.update(w)
        triples.update(zip(["<s>", "<s>", *w][:len(w)], ["<s>", *w[:-1]], w, strict=True))
    for (_, b, c), n in triples.items():
        pairs[b, c] += n if b == "<s>" else 1
    before = Counter(b for _, b in pairs)
    least = discounts([sum(c == k for c in before.values()) for k in (1, 2, 3, 4)])
    rest = sum(least[min(c, 3)] for c in before.values()) / len(pairs) / (len(count) + 1)

    def level(grams, lower):
        take = discounts([sum(c == k for c in grams.values()) for k in (1, 2, 3, 4)])
        total, freed = Counter(), Counter()
        for gram, c in grams.items():
            total[gram[:-1]] += c
            freed[gram[:-1]] += take[min(c, 3)]

        def chance(*gram):
            if not total[gram[:-1]]:
                return lower(*gram[1:])
            c = grams[gram]
            return (c - take[min(c, 3)] + freed[gram[:-1]] * lower(*gram[1:])) / total[gram[:-1]]
        return chance

    chance = level(triples, level(pairs, lambda b: (before[b] - least[min(before[b], 3)]) / len(pairs) + rest))
    return words, count, chance


def _texts():
    rng = random.Random(8)
    words = [f"W{int(rng.paretovariate(0.6)) % 900}" for _ in range(4000)]
    return [" ".join(rng.choices(words, k=rng.choice([1, 20, 300]))) for _ in range(200)] + ["", "é É a"]


def test_scores_equal_the_plain_model_and_sum_to_one(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*texts, None])], "doc_id long, text string, s string")
    model = fit_trigrams(docs.repartition(5))
    words, count, chance = _plain([*texts, ""])
    assert model.vocabulary.tokens == sum(count.values()) and model.vocabulary.size == len(count)
    asked = ["W1 W2 W3 unseen W1", "w1", "", "never seen", None, *texts[:20], "W5 " * 400_000]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    for r in scored(frame, model).collect():
        told = words((asked[r.doc_id] or "").strip())
        assert r.s.n_tokens == len(told) and r.s.n_known == sum(count[w] > 0 for w in told)
        want = sum(math.log10(chance(*gram)) for gram in zip(["<s>", "<s>", *told][:len(told)], ["<s>", *told[:-1]], told, strict=True))
        base = sum(math.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for w in told)
        assert np.isclose(r.s.score, want) and np.isclose(r.s.base_score, base)
    for context in (("<s>", "<s>"), ("<s>", "w1"), ("w1", "w2"), ("nowhere", "w1"), ("w1", "nowhere")):
        assert np.isclose(sum(chance(*context, w) for w in [*count, "unseen"]), 1)


def test_the_word_before_the_last_one_matters(spark):
    docs = spark.createDataFrame([("a x b",), ("c x d",)] * 20, "text string")
    asked = spark.createDataFrame([("a x b",), ("a x d",)], "text string")
    right, wrong = (r.s.score for r in scored(asked, fit_trigrams(docs)).collect())
    assert right > wrong + 0.5


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fit_trigrams(docs) is None
    row = scored(spark.createDataFrame([("a b",)], "text string"), None).first()
    assert (row.s.n_tokens, row.s.score) == (3, 0)
