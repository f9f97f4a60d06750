"""Reading stored clip files straight from a folder or bucket.

Spark's ``binaryFile`` source lists the files (recursively, filtered by a name
pattern) and reads each one's bytes only when the ``content`` column is
selected, so listing sizes and names costs no data transfer. The result has
the shape of the clips table: ``path`` and ``content``, plus ``n_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_audio_files(spark: SparkSession, path: str, glob: str = "*.wav", recursive: bool = True) -> DataFrame:
    """Clip files under ``path`` whose name matches ``glob``: path, content, n_bytes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true" if recursive else "false").load(path))
    return files.select("path", "content", F.col("length").alias("n_bytes"))
