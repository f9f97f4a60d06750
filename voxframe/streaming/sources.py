"""Reading stored tables as streams, and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voxframe.session import hadoop_is_dir
from voxframe.sources.tables import SCHEMAS

# Process everything that is there now, in as many micro-batches as the source
# limits ask for, then stop.
UNTIL_CAUGHT_UP = {"availableNow": True}


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema: str | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet`` with its declared schema.

    The table may be a folder of part files (new files are picked up as they
    land) or a single file; a single file is matched by name inside its folder,
    since a file stream always watches a folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if hadoop_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with :data:`UNTIL_CAUGHT_UP` and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
