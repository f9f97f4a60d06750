"""Character vocabulary fitting and listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.config import SPECIAL_TOKENS, WORD_DELIMITER
from voxframe.functions.text import characters, code_point


def build_vocab(df: DataFrame, col: str = "sentence", specials=SPECIAL_TOKENS) -> DataFrame:
    """Number the distinct characters of a text column into a model vocabulary.

    A literal delimiter counts as a space and the space is always present. The
    characters are sorted by code point and numbered from 0, the space under the
    delimiter's name at its sorted position; then the special tokens follow.
    Nulls are ignored, and the result depends only on the set of characters.

    The numbering window is global, which is safe because its input is the
    distinct character set: bounded by the script, not by the corpus.
    """
    spark = df.sparkSession
    text = F.replace(F.col(col), F.lit(WORD_DELIMITER), F.lit(" "))
    chars = (
        df.select(F.explode(F.array_distinct(characters(text))).alias("ch"))
        .unionByName(spark.range(1).select(F.lit(" ").alias("ch")))
        .distinct()
        .select("ch", F.lit(0).alias("_group"), code_point("ch").alias("_order"))
    )
    tail = spark.createDataFrame(
        [(tok, 1, k) for k, tok in enumerate(specials)], "ch string, _group int, _order int")
    order = Window.orderBy("_group", "_order")
    return chars.unionByName(tail).select(
        F.when((F.col("_group") == 0) & (F.col("ch") == " "), F.lit(WORD_DELIMITER))
        .otherwise(F.col("ch")).alias("token"),
        (F.row_number().over(order) - 1).cast("int").alias("id"),
    )


def list_vocab(vocab: DataFrame, specials=SPECIAL_TOKENS) -> DataFrame:
    """The vocabulary in id order, flagging special tokens."""
    return vocab.select(
        F.col("id").cast("int").alias("id"), "token",
        F.col("token").isin(list(specials)).alias("is_special"),
    ).orderBy("id")
