"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The words of a text are hashed in overlapping runs of ``gram`` words with a
cyclic-polynomial rolling hash. Of every ``window`` neighbouring hashes the
smallest is kept, the rightmost of equal ones, with its position. Any two texts
that share a run of ``gram + window - 1`` words then share a kept hash.

Everything here is a Spark expression, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: A kept entry is one number: 35 bits of hash, then 28 bits that count positions down,
#: so that the smallest number is the smallest hash, furthest right.
PLACES = 28
LAST_PLACE = (1 << PLACES) - 1


def _rotated(x: Column, by: int) -> Column:
    return F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by)) if by else x


def add_fingerprint(df: DataFrame, text: str, out: str, gram: int = 5, window: int = 4) -> DataFrame:
    """Add ``out``, an array of the kept entries of column ``text`` in order of position.

    A text with fewer than ``gram`` words is one run; null and blank texts keep
    nothing. :func:`kept_positions` and :func:`kept_hashes` read the entries.
    """
    if gram < 2 or window < 2:
        raise ValueError("gram and window must be at least 2")
    names = [f"_{out}_{k}" for k in ("words", "grams", "minima")]
    words, grams, minima = names
    df = df.withColumn(words, F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), ""),
                                          lambda w: F.xxhash64(w)))

    def entry(first: Column, i: Column) -> Column:
        rolled = _rotated(first, gram - 1)
        for j in range(1, gram):
            rolled = rolled.bitwiseXOR(_rotated(F.coalesce(F.get(words, i + j), F.lit(0).cast("long")), gram - 1 - j))
        place = F.lit(LAST_PLACE).cast("long") - i
        return F.shiftleft(F.shiftrightunsigned(rolled, 64 - 35), PLACES).bitwiseOR(place)

    runs = F.greatest(F.size(words) - (gram - 1), F.least(F.size(words), F.lit(1)))
    df = df.withColumn(grams, F.transform(F.slice(words, F.lit(1), runs), entry))
    # Minima over 2, 4, ... neighbours, then over the whole window from two overlapping ones.
    width, source = 1, grams
    while width < window:
        step = min(width, window - width)
        df = df.withColumn(minima + str(width), F.transform(source, _smaller(source, step)))
        names.append(minima + str(width))
        source, width = minima + str(width), width + step
    full = F.greatest(F.size(grams) - (window - 1), F.least(F.size(grams), F.lit(1)))
    return df.withColumn(out, F.array_distinct(F.slice(source, F.lit(1), full))).drop(*names)


def _smaller(source: str, step: int):
    return lambda x, i: F.least(x, F.get(source, i + step))


def kept_hashes(entries: Column | str) -> Column:
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, PLACES)))


def kept_positions(entries: Column | str) -> Column:
    """The word at which each kept run begins, from 0."""
    return F.transform(entries, lambda e: F.lit(LAST_PLACE) - e.bitwiseAND(F.lit(LAST_PLACE)))


def likeness(a: str, b: str) -> Column:
    """Share of hashes that two columns of :func:`kept_hashes` have in common, 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, 1.0).otherwise(common / every)
