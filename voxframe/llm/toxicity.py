"""Toxic severity by cumulative-link ordinal regression.

One set of weights gives a text a single value; ordered thresholds on that value
separate the grades (McCullagh, JRSS B 1980). The features are the words of a
text and their letter five-grams, which also catch unseen forms of a stem. Only
features that graded texts use clearly more often than clean ones take part, and
no weight is negative: a long harmless text around an insult must not make up
for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.storage import saved

WORDS = re.compile(r"\w+").findall
BUCKETS = 1 << 22
GRAM = 5
#: Words whose value a task remembers, about 50 MB.
REMEMBERED = 400_000
#: A feature takes part when this many texts have it, and when those above grade 0
#: among them exceed their expected number by so many standard deviations.
LEAST_TEXTS, TELLING = 5, 5.0
#: Strength of the penalty on squared weights, and the most descent steps.
RIDGE, STEPS = 0.5, 400
LEAST_GAP = 0.05


def word_features(word: str) -> list[int]:
    """Hash buckets of one lower-case word and of its letter five-grams, ends marked."""
    marked = f"^{word}$".encode()
    return [crc32(marked) % BUCKETS, *[crc32(marked[i:i + GRAM], 1) % BUCKETS for i in range(max(0, len(marked) - GRAM + 1))]]


def text_features(text: str, known: dict[str, list[int]]) -> np.ndarray:
    """The distinct features of one text; ``known`` remembers those of its words."""
    if len(known) > REMEMBERED:
        known.clear()
    words = set(WORDS(text.lower()))
    for w in words:
        if w not in known:
            known[w] = word_features(w)
    return np.unique(np.fromiter((f for w in words for f in known[w]), dtype=np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def loss_and_slopes(values: np.ndarray, grades: np.ndarray, thresholds: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log likelihood of the grades, and its slope in every value and threshold."""
    cuts = np.concatenate(([-np.inf], thresholds, [np.inf]))
    upper, lower = _sigmoid(cuts[grades + 1] - values), _sigmoid(cuts[grades] - values)
    upper[grades == len(thresholds)], lower[grades == 0] = 1.0, 0.0
    chance = np.maximum(upper - lower, 1e-12)
    k = len(cuts)
    moves = (np.bincount(grades, lower * (1 - lower) / chance, k) - np.bincount(grades + 1, upper * (1 - upper) / chance, k))
    return -np.log(chance).sum(), 1 - upper - lower, moves[1:-1]


def fit_weights(rows: np.ndarray, columns: np.ndarray, features: int, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (none negative) and thresholds of least penalised loss. ``rows`` and
    ``columns`` are the places of the ones in the text by feature table. Steps go
    down the slope, scaled by each parameter's count, and shrink when the loss rises."""
    n = len(grades)
    reached = np.array([(np.sum(grades > k) + 0.5) / (n + 1) for k in range(levels - 1)])
    weights, thresholds = np.zeros(features), np.log((1 - reached) / reached)
    thresholds += LEAST_GAP * np.arange(levels - 1)
    per_text = np.bincount(rows, minlength=n).astype(float)
    scale = RIDGE + np.bincount(columns, per_text[rows], features) / 2
    counts = np.bincount(grades, minlength=levels)
    spread = 1.0 + counts[:-1] + counts[1:]

    def at(w, t):
        loss, slopes, moves = loss_and_slopes(np.bincount(rows, w[columns], n), grades, t)
        return loss + RIDGE / 2 * (w @ w), np.bincount(columns, slopes[rows], features) + RIDGE * w, moves

    (loss, down, moves), step = at(weights, thresholds), 1.0
    for _ in range(STEPS):
        w = np.maximum(0.0, weights - step * down / scale)
        t = thresholds - step * moves / spread
        t = np.maximum.accumulate(t - LEAST_GAP * np.arange(levels - 1)) + LEAST_GAP * np.arange(levels - 1)
        found = at(w, t)
        if found[0] > loss:
            step /= 2
            if step < 1e-9:
                break
            continue
        done = loss - found[0] < 1e-7 * (1 + loss)
        weights, thresholds, (loss, down, moves), step = w, t, found, step * 1.5
        if done:
            break
    return weights, thresholds


@dataclass
class SeverityModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def word_value(self, word: str) -> float:
        get = self.weights.get
        return sum(get(f, 0.0) for f in word_features(word))


def fit_severity(graded: DataFrame, grades: int, *, text: str = "text", grade: str = "grade",
                 sample: int = 20_000) -> SeverityModel | None:
    """Fit on about ``sample`` of the rows with a text and a grade, chosen by a hash
    of the text; equal texts count once, with their highest grade. None when there
    are no such rows.

    Spark counts the features and keeps the telling ones. What the sampled texts
    have of these, a few numbers each, is all that the driver fits the weights on.
    """
    rows = graded.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).where(
        f"text is not null and grade between 0 and {grades - 1}")
    n = rows.count()
    share = min(1.0, sample / max(1, n))
    chosen = saved(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
                   .groupBy("text").agg(F.max("grade").alias("grade")), "severity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, known = np.zeros((2, BUCKETS), dtype=np.int32), {}
        for batch in batches:
            for value, target in zip(batch["text"], batch["grade"].tolist(), strict=True):
                seen[int(target > 0), text_features(value, known)] += 1
        used = seen.any(axis=0).nonzero()[0]
        for at in range(0, len(used), 100_000):
            some = used[at:at + 100_000]
            yield pd.DataFrame({"feature": some, "clean": seen[0, some], "bad": seen[1, some]})

    texts, bad = chosen.agg(F.count("*"), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0))).first()
    if not texts:
        return None
    usual = bad / texts
    n = F.col("clean") + F.col("bad")
    telling = (chosen.mapInPandas(count, "feature int, clean long, bad long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
               .where((n >= LEAST_TEXTS) & (F.col("bad") - n * usual > TELLING * F.sqrt(n * usual * (1 - usual))))
               .select("feature").toPandas()["feature"].sort_values().to_numpy())

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {}
        for batch in batches:
            has = [np.intersect1d(telling, text_features(value, known), assume_unique=True) for value in batch["text"]]
            yield pd.DataFrame({"features": has, "grade": batch["grade"]})

    kept = (chosen.mapInPandas(keep, "features array<int>, grade int").groupBy("features", "grade").count()
            .orderBy("features", "grade").toPandas())
    kept = kept.loc[kept.index.repeat(kept["count"])]
    columns = np.searchsorted(telling, np.concatenate([*kept["features"], np.zeros(0, dtype=np.int32)]))
    texts = np.repeat(np.arange(len(kept)), kept["features"].map(len))
    weights, thresholds = fit_weights(texts, columns.astype(np.int64), len(telling), kept["grade"].to_numpy(), grades)
    return SeverityModel({int(f): float(w) for f, w in zip(telling, weights, strict=True) if w > 0}, thresholds)


def severity(model: SeverityModel | None, text: Column | str = "text") -> Column:
    """A struct of ``severity``, the expected grade, and ``grade``, the highest one that is
    at least as likely reached as not. Null and blank texts, and all texts when
    there is no model, have 0 in both."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    if model is None:
        return F.struct(F.lit(0.0).alias("severity"), F.lit(0).alias("grade"))

    @F.arrow_udf("severity double, grade int")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            values, blank = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            for i, value in enumerate(texts):
                words = set(WORDS(value.as_py().lower()))
                if len(known) > REMEMBERED:
                    known.clear()
                for w in words:
                    if w not in known:
                        known[w] = model.word_value(w)
                values[i], blank[i] = sum(map(known.__getitem__, words)), not words
            reached = _sigmoid(values[:, None] - model.thresholds) * ~blank[:, None]
            yield pa.StructArray.from_arrays([pa.array(reached.sum(axis=1)), pa.array((reached >= 0.5).sum(axis=1, dtype=np.int32))],
                                             ["severity", "grade"])

    return rate(column)
