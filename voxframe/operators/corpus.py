"""Corpus-level operators: repeats, metadata, blank rows, splits and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.config import METADATA_COLUMNS, get_profile
from voxframe.functions.text import has_non_whitespace, normalize_text, preview


def dedupe(df: DataFrame, key: str | list | None = None) -> DataFrame:
    """Drop exact repeated rows.

    When rows equal on ``key`` are known to be copies, deduplicating on the key
    alone hashes one column instead of all; repeats collapse in the map-side
    partial aggregate, so a hot group of copies never reaches one task whole.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def repeat_report(df: DataFrame, key: str | list | None = None) -> DataFrame:
    """One row: stored rows, distinct rows and repeats removed by :func:`dedupe`."""
    keys = df.columns if key is None else ([key] if isinstance(key, str) else list(key))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("removed", F.col("rows") - F.col("distinct_rows"))


def drop_metadata(df: DataFrame, columns=METADATA_COLUMNS) -> DataFrame:
    """Remove speaker and vote columns, ignoring names that are absent."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def drop_blank(df: DataFrame, col: str = "sentence") -> DataFrame:
    """Keep rows whose text has a non-whitespace character; null rows drop out.

    The kept text is not trimmed.
    """
    return df.where(has_non_whitespace(col))


def select_splits(df: DataFrame, splits, locale: str | None = None) -> DataFrame:
    """Rows of the named splits (and one locale, when given); pushed to the scan."""
    cond = F.col("split").isin(list(splits))
    if locale is not None:
        cond = cond & (F.col("locale") == locale)
    return df.where(cond)


def merge_splits(df: DataFrame, members=("train", "validation"), into: str = "train+validation",
                 keep=("test",)) -> DataFrame:
    """Relabel the member splits as one split; keep ``keep`` splits; drop the rest.

    Every row is kept, repeats included.
    """
    members, keep = list(members), list(keep)
    return df.where(F.col("split").isin(members + keep)).withColumn(
        "split", F.when(F.col("split").isin(members), F.lit(into)).otherwise(F.col("split"))
    )


def eval_split(df: DataFrame, preferred: str = "validation", fallback: str = "test") -> DataFrame:
    """Rows of the preferred split when it has any, otherwise of the fallback split.

    The existence test is an uncorrelated subquery, so the choice is made inside
    the same query plan rather than by a separate job on the driver. Give it the
    scanned table, before any shuffle: rows of other splits are then never read.
    """
    has_preferred = df.where(F.col("split") == preferred).exists()
    return df.where(F.col("split").isin(preferred, fallback)).where(
        (F.col("split") == preferred) | ((F.col("split") == fallback) & ~has_preferred)
    )


def split_counts(df: DataFrame, key: str = "utt_id") -> DataFrame:
    """Per split: distinct clips and stored rows (repeats included)."""
    per_clip = df.groupBy("split", key).agg(F.count(F.lit(1)).alias("_n"))
    return per_clip.groupBy("split").agg(
        F.count(F.lit(1)).alias("clips"), F.sum("_n").cast("long").alias("rows")
    )


def cleaning_report(df: DataFrame, profile="basic", col: str = "sentence") -> DataFrame:
    """Per split: rows before and after the blank filter under a profile, in one pass."""
    cleaned = normalize_text(col, get_profile(profile))
    return (
        df.groupBy("split")
        .agg(F.count(F.lit(1)).alias("before"), F.count_if(has_non_whitespace(cleaned)).alias("after"))
        .withColumn("dropped", F.col("before") - F.col("after"))
    )
