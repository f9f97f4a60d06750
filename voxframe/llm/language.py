"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One linear classifier per bit tells, from
hashed letter trigrams, the languages whose bit is 1 from the others. A text gets
the language whose codeword fits the classifiers' margins with the least loss.
Wrong bits are outvoted by the rest, and a close second codeword marks a text as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.session import in_small_batches

#: Hash buckets for the trigrams of UTF-8 bytes.
BUCKETS = 1 << 16
#: Codewords have at most two to this power bits, unless there are more languages.
LONGEST_CODE = 6
#: Margin at which a bit counts as certain, in units of its typical margin.
SHARPNESS = 6.0
#: Bytes looked up at once, which bounds the memory of a very long text.
LOOKED_UP = 1 << 20
UNDETERMINED = "und"

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language: rows of a Hadamard matrix without its constant
    column, so any two differ in half of the bits. Rows with few ones in their number
    come first; they make every column split the languages in another way."""
    size = max(1, min(languages - 1, max(LONGEST_CODE, int(np.ceil(np.log2(languages))))))
    rows = sorted(range(1 << size), key=lambda r: (r.bit_count(), r))[:languages]
    return np.array([[1 - 2 * ((r & column).bit_count() % 2) for column in range(1, 1 << size)] for r in rows], dtype=np.float32)


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of the byte trigrams of one lower-cased text, in runs."""
    letters = np.frombuffer(b" " + text.translate(SPACES, NOT_LETTERS) + b" ", dtype=np.uint8)
    for at in range(0, len(letters) - 2, LOOKED_UP):
        run = letters[at:at + LOOKED_UP + 2].astype(np.uint32)
        yield ((run[:-2] | run[1:-1] << 8 | run[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    #: (BUCKETS, bits): how much a trigram speaks for bit 1.
    weights: np.ndarray
    #: How well each bit separates its languages; it counts accordingly.
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of bit margins: best language index, its probability, and
        the lead over the second-best."""
        fit = margins[:, None, :] * self.codes[None]
        loss = (self.trust * np.logaddexp(0, -SHARPNESS * fit)).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        return chance.argmax(axis=1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if chance.shape[1] > 1 else 0)


def fit_language_model(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                       per_language: int = 5000) -> LanguageModel | None:
    """Fit on rows with a language; None when there are none.

    About ``per_language`` documents of each language are used, chosen by a hash
    of their text, so the counts sent to the driver and the work stay bounded.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("l is not null and t is not null")
    # A few counts go to the driver, so texts are chosen where they are read and none moves.
    shares = {r.l: per_language / r["count"] for r in rows.groupBy("l").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("l"))
    chosen = rows.where(F.pmod(F.xxhash64("t"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch["l"], batch["t"], strict=True):
                into = totals.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                for grams in trigrams(value):
                    into += np.bincount(grams, minlength=BUCKETS)
        for language, into in totals.items():
            used = into.nonzero()[0]
            yield pd.DataFrame({"l": language, "gram": used, "n": into[used]})

    counted = (chosen.select("l", F.lower("t").cast("binary").alias("t"))
               .mapInPandas(count, "l string, gram int, n long")
               .groupBy("l", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return None
    languages = sorted(counted["l"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counted["l"]), counted["gram"]] += counted["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones = (codes > 0).astype(float)
    # Mean trigram frequencies on either side of each bit.
    inside = ones.T @ table / ones.sum(axis=0)[:, None].clip(1)
    outside = (1 - ones).T @ table / (1 - ones).sum(axis=0)[:, None].clip(1) + 1e-12
    weights = np.log(inside + 1e-12) - np.log(outside) if len(languages) > 1 else np.ones_like(inside)
    expected = table @ weights.T
    centre = (np.where(codes > 0, expected, np.inf).min(axis=0) + np.where(codes < 0, expected, -np.inf).max(axis=0)) / 2
    weights = (weights.T - np.where(np.isfinite(centre), centre, 0)).astype(np.float32)
    margin = np.abs(table @ weights)
    weights /= margin.mean(axis=0).clip(1e-9).astype(np.float32)
    trust = (margin.min(axis=0) / margin.mean(axis=0).clip(1e-9)).clip(0.05)
    return LanguageModel(languages, codes, weights, trust / trust.mean())


def predicted_language(model: LanguageModel | None, text: Column | str = "text") -> Column:
    """A struct of ``lang_pred``, ``score`` (probability, 0 to 1) and ``lead`` (over
    the second-best language). Only the text is used. Null texts and texts
    without a letter, and all texts when there is no model, get ``und`` and 0."""
    column = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("lead"))
    if model is None:
        return nothing

    @F.arrow_udf("lang_pred string, score double, lead double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            margins = np.zeros((len(texts), model.codes.shape[1]))
            known = np.zeros(len(texts), dtype=bool)
            for i, value in enumerate(t.as_py() for t in texts):
                if value is None:
                    continue
                known[i], seen = True, 0
                for grams in trigrams(value):
                    margins[i] += model.weights[grams].sum(axis=0, dtype=np.float64)
                    seen += len(grams)
                margins[i] /= max(seen, 1)
            best, score, lead = model.decode(margins)
            names = np.array([*model.languages], dtype=object)[best]
            yield pa.StructArray.from_arrays(
                [pa.array(np.where(known, names, UNDETERMINED), pa.string()), pa.array(np.where(known, score, 0.0)),
                 pa.array(np.where(known, lead, 0.0))], ["lang_pred", "score", "lead"])

    return predict(F.when(column.rlike(r"\p{L}"), F.lower(column).cast("binary")))


def identify_languages(spark, folder: str) -> DataFrame:
    """Predict the language of every document, learning from a fixed three
    quarters of the labelled ones; ``held_out`` marks the other quarter."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score", "p.lead"))
