"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Here the
rows are sorted in key ranges, one task each, and saved with their number within the
range. The ranges' row counts then give each range its offset, found by its number, so
a row costs the same with eight ranges as with thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.session import new_work_dir

#: ``monotonically_increasing_id`` counts rows in its lower bits and partitions above them.
ROW_BITS = 33


def with_position(df: DataFrame, order, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ascending ``order`` (nulls first).

    The order must be total (unique keys) for positions to be reproducible. The rows
    are saved on the shared storage, so later steps neither sort nor sample again.
    """
    spark, order = df.sparkSession, [order] if isinstance(order, str) else list(order)
    n, path = partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), new_work_dir(spark, "positions")
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    saved = spark.read.schema(ranged.schema).parquet(path).withColumn("_range", F.shiftright("_id", ROW_BITS))
    offsets, before = [], 0
    for number, rows in sorted(saved.groupBy("_range").count().collect()):
        offsets.append((number, before))
        before += rows
    # One row per range.
    offset = F.broadcast(spark.createDataFrame(offsets, "_range long, _offset long"))
    inside = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return saved.join(offset, "_range").withColumn(out, inside + F.col("_offset")).select(*df.columns, out)
