"""Severity on held-out invented texts, the likelihood's slope, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from voxframe.llm.toxicity import fit_severity, loss_and_slopes, severity

# Invented words stand for insults of growing severity; new endings appear in the held-out texts.
STEMS = {1: "grumbo", 2: "skelfit", 3: "vrakzul"}


def _texts(n, seed, endings):
    rng = random.Random(seed)
    plain = ["".join(random.Random(i).choices("abdeiklmnoprst", k=5)) for i in range(300)]
    rows = []
    for i in range(n):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = rng.choices(plain, k=rng.choice([8, 60, 400]))
        if grade:
            words[rng.randrange(len(words))] = STEMS[grade] + rng.choice(endings)
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    schema = "doc_id long, text string, grade int"
    model = fit_severity(spark.createDataFrame(_texts(3000, 1, ["", "s", "ed"]), schema), 4)
    rows = spark.createDataFrame(_texts(600, 2, ["ing", "ly", ""]), schema)
    got = rows.select("grade", severity(model).alias("s")).collect()
    assert np.mean([(r.s.grade > 0) == (r.grade > 0) for r in got]) > 0.97
    assert np.mean([abs(r.s.severity - r.grade) for r in got]) < 0.5
    means = [np.mean([r.s.severity for r in got if r.grade == g]) for g in range(4)]
    assert means == sorted(means) and all(np.diff(model.thresholds) > 0)


def test_slopes_of_the_likelihood():
    rng = np.random.default_rng(0)
    values, grades, thresholds = rng.normal(size=50) * 3, rng.integers(0, 4, 50), np.array([-1.0, 0.5, 2.0])
    plain = [[1 / (1 + np.exp(v - t)) for t in thresholds] for v in values]
    chances = [[*p, 1.0][g] - [0.0, *p][g] for p, g in zip(plain, grades)]
    loss, slopes, moves = loss_and_slopes(values, grades, thresholds)
    assert np.isclose(loss, -np.log(chances).sum())
    for at, slope in ((0, slopes), (2, moves)):
        for i in range(len(slope)):
            up, down = [values, grades, thresholds.copy()], [values, grades, thresholds.copy()]
            for given, by in ((up, 1e-6), (down, -1e-6)):
                given[at] = given[at] + by * (np.arange(len(slope)) == i)
            assert np.isclose((loss_and_slopes(*up)[0] - loss_and_slopes(*down)[0]) / 2e-6, slope[i], atol=1e-4)


def test_copies_of_one_text_do_not_sway_the_model(spark):
    rows = _texts(1500, 3, ["", "s"])
    copied = spark.createDataFrame(rows + [next(r for r in rows if r[2] == 3)] * 3000, "doc_id long, text string, grade int")
    one, other = fit_severity(copied, 4), fit_severity(copied.dropDuplicates(["text"]), 4)
    assert one.weights == other.weights and (one.thresholds == other.thresholds).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), ("", 0), ("bad thing", 1), ("good thing", 0), ("x", None), ("y", 9)] * 2,
                                 "text string, grade int")
    model = fit_severity(docs, 2)
    got = [r.s for r in docs.coalesce(1).select(severity(model).alias("s")).collect()]
    assert tuple(got[0]) == tuple(got[1]) == (0.0, 0) and all(0 <= s.severity <= 1 for s in got)
    assert fit_severity(docs.limit(0), 3) is None
    assert docs.select(severity(None).severity).distinct().collect()[0][0] == 0
