"""Clean utterances as they arrive and append them to the prepared corpus.

The cleaning is the batch corpus preparation applied to a streaming
DataFrame: the split and language filter, the projection and the text
normalisation are stateless, and keeping each clip once becomes a streaming
deduplication on ``utt_id`` whose state remembers every clip already written,
so a copy arriving much later is still dropped. The parquet sink commits each
micro-batch exactly once through its own log, and the checkpoint records the
input already read, so a restarted query neither loses nor repeats clips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voxframe.plans.prepare import CORPUS_COLUMNS, CORPUS_SCHEMA, prepare_corpus
from voxframe.streaming.sources import UNTIL_CAUGHT_UP


def cleaned_stream(utterances: DataFrame, profile="phonetic", language: str = "hy-AM",
                   splits=None) -> DataFrame:
    """The corpus rows of a stream of utterances under a profile, each clip once."""
    return prepare_corpus(utterances, profile, language, splits)


def start_corpus_append(corpus: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append a cleaned stream to the corpus at ``path``, partitioned by split."""
    return (corpus.writeStream.format("parquet").outputMode("append").partitionBy("split")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or UNTIL_CAUGHT_UP)).start(path))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The corpus as committed by the stream so far (the sink's log decides which files count)."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path).select(*CORPUS_COLUMNS)
