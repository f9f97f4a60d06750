"""Decoding recogniser output with a language model over label ids.

The model is interpolated over contexts of falling length (Witten and Bell, IEEE
Transactions on Information Theory 1991). Spark counts which id follows which context; a
context is a number whose digits are its ids plus one, the latest id last. The search
keeps the best texts after every frame, each with the probability of all its alignments
so far (Hannun et al., arXiv 1408.2873).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions.labels import Vocabulary
from voxframe.operators.ctc import ctc_losses, log_softmax

#: Ids before the next one that the model looks at.
CONTEXT = 4
#: Cells (contexts times ids) that a model may have: every worker holds 8 bytes for each.
MOST_CELLS = 60_000_000
#: Texts kept after every frame, and best ones of the last frame that are scored exactly.
KEPT, SCORED = 100, 8
NOTHING = -np.inf


def context_counts(texts: DataFrame, size: int, context: int = CONTEXT, labels: str = "labels") -> DataFrame:
    """How often each id follows each context of 0 to ``context`` ids: (context, id, n).

    Every place in a text is counted once, with its longest context, before the shorter
    ones are derived: there are at most as many of those sums as the alphabet allows.
    """
    base = size + 1
    if base ** (context + 1) >= 2**63:
        raise ValueError("the contexts of this vocabulary don't fit into 64 bits: choose a shorter context")

    def place(x, i):
        before = [F.when(i >= k, F.get("_ids", i - k) + 1).otherwise(0) * F.lit(base ** (k - 1)).cast("long")
                  for k in range(1, context + 1)]
        return F.struct(sum(before, F.lit(0).cast("long")).alias("longest"), x.alias("id"))

    places = texts.select(F.col(labels).alias("_ids")).select(F.inline(F.transform("_ids", place)))
    longest = places.groupBy("longest", "id").agg(F.count(F.lit(1)).alias("n"))
    shorter = F.array(*[F.when(F.lit(k == 0) | (F.col("longest") >= base ** max(0, k - 1)), F.col("longest") % base**k)
                        for k in range(context + 1)])
    each = longest.select(F.explode(F.array_compact(shorter)).alias("context"), "id", "n")
    return each.groupBy("context", "id").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the next id, one row for each context that was seen."""

    base: int
    context: int
    contexts: np.ndarray
    table: np.ndarray

    def rows(self, contexts: np.ndarray) -> np.ndarray:
        """The row of each context, or of its longest ending that was seen."""
        found = np.zeros(len(contexts), dtype=np.int64)
        for k in range(1, self.context + 1):
            ending = contexts % self.base**k
            at = np.minimum(np.searchsorted(self.contexts, ending), len(self.contexts) - 1)
            found = np.where(self.contexts[at] == ending, at, found)
        return found

    def following(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The contexts after one more id each."""
        return (contexts * self.base + ids + 1) % self.base**self.context

    def log_probability(self, ids) -> float:
        """Of a whole text, each id given those before it."""
        total, context = 0.0, np.zeros(1, dtype=np.int64)
        for i in ids:
            total += self.table[self.rows(context)[0], i]
            context = self.following(context, np.array([i]))
        return float(total)


def fit_language_model(texts: DataFrame, vocab: Vocabulary, context: int = CONTEXT, labels: str = "labels") -> LanguageModel:
    """Learn from an array column of label ids; null texts are left out.

    A context's own counts weigh as much as its occurrences, and the next shorter context
    as much as the number of different ids seen after it. Before any context, all ids but
    the padding are equally probable. The model's size is bounded by the alphabet, not by
    the number of texts, and checked before it is fetched.
    """
    size = max(vocab.token_to_id.values()) + 1
    counts = context_counts(texts, size, context, labels).persist()
    try:
        seen = counts.agg(F.count_distinct("context")).first()[0]
        if seen * size > MOST_CELLS:
            raise ValueError(f"{seen} contexts of {size} ids are too many to hold: choose a shorter context")
        found = counts.toPandas()
    finally:
        counts.unpersist()
    contexts = np.union1d([0], found["context"].to_numpy(dtype=np.int64))
    table = np.zeros((len(contexts), size))
    table[np.searchsorted(contexts, found["context"]), found["id"].to_numpy(dtype=np.int64)] = found["n"]
    total, kinds = table.sum(axis=1), (table > 0).sum(axis=1)
    base = size + 1
    table[0] = (table[0] + kinds[0] / (len(vocab) - 1)) / (total[0] + kinds[0]) if total[0] else 1 / (len(vocab) - 1)
    for k in range(1, context + 1):
        own = np.flatnonzero((contexts >= base ** (k - 1)) & (contexts < base**k))
        # The ending of a context that was seen was seen too.
        shorter = table[np.searchsorted(contexts, contexts[own] % base ** (k - 1))]
        table[own] = (table[own] + kinds[own, None] * shorter) / (total[own] + kinds[own])[:, None]
    return LanguageModel(base, context, contexts, np.log(table))


def likely_texts(logp: np.ndarray, model: LanguageModel, blank: int, weight: float, kept: int = KEPT) -> list[np.ndarray]:
    """The best texts under log-probabilities (frames, ids), best first.

    A text is told from others by a 64-bit hash of its ids, so that the ways to it, by a
    longer alignment or by one more id, come together.
    """
    step = np.uint64(0x9E3779B97F4A7C15)
    ids = np.delete(np.arange(logp.shape[1]), blank)
    key, parent = np.ones(1, dtype=np.uint64), np.zeros(1, dtype=np.uint64)
    last, context, language = np.full(1, -1), np.zeros(1, dtype=np.int64), np.zeros(1)
    on_blank, on_id = np.zeros(1), np.full(1, NOTHING)
    history = []
    for frame in logp:
        both = np.logaddexp(on_blank, on_id)
        # A repeated id starts anew only after a blank.
        longer = np.where(ids == last[:, None], on_blank[:, None], both[:, None]) + frame[ids]
        stays = np.where(last >= 0, on_id + frame[last], NOTHING)
        child, mother = np.nonzero(parent[:, None] == key)
        place = np.searchsorted(ids, last[child])
        stays[child] = np.logaddexp(stays[child], longer[mother, place])
        longer[mother, place] = NOTHING
        on_blank = both + frame[blank]
        spoken = language[:, None] + weight * model.table[model.rows(context)][:, ids]
        value = np.concatenate([np.logaddexp(on_blank, stays) + language, (longer + spoken).ravel()])
        best = np.argpartition(-value, kept)[:kept] if len(value) > kept else np.arange(len(value))
        best = best[value[best] > NOTHING]
        old, new = best[best < len(key)], best[best >= len(key)] - len(key)
        source, added = new // len(ids), ids[new % len(ids)]
        history.append((np.concatenate([old, source]), np.concatenate([np.full(len(old), -1), added])))
        parent = np.concatenate([parent[old], key[source]])
        on_blank = np.concatenate([on_blank[old], np.full(len(new), NOTHING)])
        on_id = np.concatenate([stays[old], longer.ravel()[new]])
        language = np.concatenate([language[old], spoken.ravel()[new]])
        context = np.concatenate([context[old], model.following(context[source], added)])
        last = np.concatenate([last[old], added])
        key = np.concatenate([key[old], key[source] * step + added.astype(np.uint64) + np.uint64(1)])
    texts = []
    for at in np.argsort(-(np.logaddexp(on_blank, on_id) + language), kind="stable")[:SCORED]:
        text = []
        for before, added in reversed(history):
            if added[at] >= 0:
                text.append(added[at])
            at = before[at]
        texts.append(np.array(text[::-1], dtype=np.int64))
    return texts


def greedy_text(logp: np.ndarray, blank: int) -> np.ndarray:
    """The best id of every frame, repeats and blanks left out."""
    ids = logp.argmax(axis=1)
    return ids[np.flatnonzero((ids != blank) & (np.diff(ids, prepend=-1) != 0))]


def decode_with_language_model(predictions: DataFrame, model: LanguageModel, vocab: Vocabulary, weight: float = 0.5,
                               key: str = "utt_id", kept: int = KEPT) -> DataFrame:
    """Per row the ids whose ``acoustic + weight * language`` is highest among the texts
    that the search finds: ``acoustic`` is their log-probability under ``logits``, over all
    alignments, and ``language`` that under the model. The greedy text always competes, so
    no row scores below it. Without frames the text is empty and scores 0."""
    blank = vocab.pad_id
    shared = predictions.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            out = []
            for row, logits in zip(batch[key], batch["logits"]):
                if logits is None or len(logits) == 0:
                    out.append((row, [], 0.0, 0.0, 0.0))
                    continue
                logp = log_softmax(np.stack(logits).astype(np.float64))
                texts = [greedy_text(logp, blank), *likely_texts(logp, known, blank, weight, kept)]
                acoustic = -np.array(ctc_losses([logp] * len(texts), texts, blank))
                language = np.array([known.log_probability(text) for text in texts])
                best = int(np.argmax(acoustic + weight * language))
                out.append((row, texts[best], acoustic[best], language[best], acoustic[best] + weight * language[best]))
            yield pd.DataFrame(out, columns=[key, "ids", "acoustic", "language", "score"])

    kind = predictions.schema[key].dataType.simpleString()
    return predictions.select(key, "logits").mapInPandas(
        decode, f"`{key}` {kind}, ids array<int>, acoustic double, language double, score double")
