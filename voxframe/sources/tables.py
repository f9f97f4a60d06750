"""Declared schemas of the corpus export tables and a reader for a folder of them.

Reading with a declared schema avoids inference passes over the files and
fails loudly when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "utterances": (
        "utt_id bigint, split string, path string, sentence string, client_id string, "
        "up_votes bigint, down_votes bigint, age string, gender string, accent string, "
        "locale string, segment string"
    ),
    "clips": "path string, content binary",
    "waveforms": "utt_id bigint, audio struct<array: array<float>, sampling_rate: int>",
    "vocab": "token string, id int",
    "predictions": "utt_id bigint, logits array<array<float>>, labels array<int>",
    "transcripts": "utt_id bigint, run string, hyp string",
    "eval_history": "run string, step bigint, wer double, cer double, loss double, evaluated_at timestamp",
    "checkpoints": (
        "tensor_id bigint, checkpoint string, step bigint, module string, weight array<array<float>>, bias array<float>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
