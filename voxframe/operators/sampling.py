"""Reproducible sampling and positional access.

All choices come from hashes of the seed and the row key, never from the
physical row order, so results do not depend on partitioning or file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.operators.positions import with_position


def sample_rows(df: DataFrame, n: int, seed: int, key: str = "utt_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniformly at random given the seed.

    Rows are ranked by ``md5(seed:key)`` with the key breaking ties; taking the
    first ``n`` is a top-k that keeps only ``n`` rows per task.
    """
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(rank, F.col(key)).limit(n)


def sample_with_replacement(df: DataFrame, n: int, seed: int, key: str = "utt_id") -> DataFrame:
    """Exactly ``n`` independent uniform draws; a row may be drawn several times.

    Draw ``d`` takes the row at position ``hash(seed, d) mod rows`` in key order.
    Positions come from :func:`with_position`, so no task holds the whole table.
    Columns: draw, then the input columns.
    """
    spark = df.sparkSession
    positioned = with_position(df, key, "_pos")
    total = positioned.agg(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(F.col("id").cast("int").alias("draw")).withColumn(
        "_pos", F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), total))
    return draws.join(positioned, "_pos", "inner").drop("_pos")


def row_at(df: DataFrame, index: int, order: str = "utt_id") -> DataFrame:
    """The one row at 0-based ``index`` in ascending ``order``.

    Only the keys are sorted; the row is then fetched by its key. An index at or
    beyond the row count raises an error.
    """
    keys = with_position(df.select(order), order, "_position")
    found = keys.where(F.col("_position") == index).select(order).take(1)
    if not found:
        raise IndexError(f"row index {index} is out of range for {keys.count()} rows")
    return df.where(F.col(order).eqNullSafe(F.lit(found[0][0]))).limit(1)
