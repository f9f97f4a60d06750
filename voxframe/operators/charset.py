"""Character inventories and comparisons of character sets.

Each row contributes its distinct characters (``array_distinct`` before
``explode``), and the global distinct runs as a partial then final aggregate,
so the shuffle carries at most one row per character per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.config import WORD_DELIMITER
from voxframe.functions.text import characters, code_point


def _chars(df: DataFrame, col: str, by=(), delimiter_as_space: bool = False) -> DataFrame:
    text = F.col(col)
    if delimiter_as_space:
        text = F.replace(text, F.lit(WORD_DELIMITER), F.lit(" "))
    return df.select(*by, F.explode(F.array_distinct(characters(text))).alias("ch"))


def char_inventory(df: DataFrame, col: str = "sentence", by=("split",)) -> DataFrame:
    """Distinct code points of a text column, per group; nulls are ignored."""
    by = list(by)
    return _chars(df, col, by).distinct().withColumn("code_point", code_point("ch").cast("int"))


def union_charsets(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                   left_flag: str = "in_left", right_flag: str = "in_right",
                   delimiter_as_space: bool = False) -> DataFrame:
    """Distinct union of two character sets with a membership flag for each side."""
    a = _chars(left, left_col, delimiter_as_space=delimiter_as_space).select(
        "ch", F.lit(True).alias("_a"), F.lit(False).alias("_b"))
    b = _chars(right, right_col, delimiter_as_space=delimiter_as_space).select(
        "ch", F.lit(False).alias("_a"), F.lit(True).alias("_b"))
    return a.unionByName(b).groupBy("ch").agg(
        F.bool_or("_a").alias(left_flag), F.bool_or("_b").alias(right_flag))


def charset_comparison(df: DataFrame, before, after, col: str = "sentence") -> DataFrame:
    """Characters occurring under two normalisations of the same column.

    ``before`` and ``after`` are Column expressions over ``col``; a literal
    delimiter counts as a space, as it does in the vocabulary.
    """
    both = df.select(before.alias("_before"), after.alias("_after"))
    b = _chars(both, "_before", delimiter_as_space=True).select(
        "ch", F.lit(True).alias("_b"), F.lit(False).alias("_a"))
    a = _chars(both, "_after", delimiter_as_space=True).select(
        "ch", F.lit(False).alias("_b"), F.lit(True).alias("_a"))
    return b.unionByName(a).groupBy("ch").agg(
        F.bool_or("_b").alias("in_before"), F.bool_or("_a").alias("in_after"))
