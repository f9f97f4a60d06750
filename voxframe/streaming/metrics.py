"""The evaluation history and each run's best results, kept as records arrive.

Records may arrive late, out of time order and repeated. Each micro-batch is
upserted into the run/step-partitioned history (the latest evaluation of a
step wins, wherever it is), then the best results of the runs it touched are
recomputed from the stored history and added to the best table, where a read takes
each run's newest row. A micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxframe.operators.metrics import best_metrics
from voxframe.sources.metrics_io import HISTORY_COLUMNS, read_metrics, write_metrics
from voxframe.streaming.sources import UNTIL_CAUGHT_UP

BEST_SCHEMA = "best_wer double, wer_step bigint, best_cer double, cer_step bigint, steps bigint, written_at timestamp, run string"
BEST_COLUMNS = ("run", "best_wer", "wer_step", "best_cer", "cer_step", "steps")


def upsert_batch(history_path: str, best_path: str):
    """The foreachBatch function that upserts one micro-batch of records."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select(*HISTORY_COLUMNS)
        write_metrics(records, history_path)
        touched = read_metrics(spark, history_path, runs=records)
        (best_metrics(touched).withColumn("written_at", F.current_timestamp()).repartition("run")
         .write.mode("append").partitionBy("run").parquet(best_path))
    return run


def start_best_metrics(records: DataFrame, history_path: str, best_path: str, checkpoint: str,
                       trigger=None) -> StreamingQuery:
    """Upsert a stream of evaluation records and keep each run's best results current."""
    return (records.writeStream.foreachBatch(upsert_batch(history_path, best_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or UNTIL_CAUGHT_UP)).start())


def read_best(spark: SparkSession, path: str) -> DataFrame:
    """Each run's best WER and CER as last written."""
    stored = spark.read.schema(BEST_SCHEMA).parquet(path)
    newest = stored.groupBy("run").agg(F.max_by(F.struct(*BEST_COLUMNS[1:]), "written_at").alias("_b"))
    return newest.select("run", "_b.*")
