"""The set of characters seen per split, kept as utterances arrive.

Each row contributes its distinct characters; a streaming deduplication on
(split, character) lets only characters new to a split through, so the sink
grows by one row per newly seen character and the state is bounded by the
alphabet, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voxframe.operators.charset import char_inventory
from voxframe.streaming.sources import UNTIL_CAUGHT_UP

INVENTORY_SCHEMA = "split string, ch string, code_point int"


def new_characters(utterances: DataFrame, col: str = "sentence", by=("split",)) -> DataFrame:
    """(split, ch, code_point) for characters not seen before in their split."""
    return char_inventory(utterances.select(*by, col), col, by)


def start_inventory_append(chars: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append newly seen characters to the inventory table at ``path``."""
    return (chars.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or UNTIL_CAUGHT_UP)).start(path))


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """The characters committed so far."""
    return spark.read.schema(INVENTORY_SCHEMA).parquet(path)
