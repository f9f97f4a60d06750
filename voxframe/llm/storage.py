"""Durable intermediate tables and shared files for the operators."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from voxframe.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back, so
    later steps neither recompute it nor depend on any executor."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder on the shared storage and return its full URI, which
    :func:`open_for_write` and :func:`open_for_read` take inside tasks."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    uri = store.makeQualified(path).toString()
    return "file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri


def open_for_write(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_output_stream(path)


def open_for_read(uri: str):
    """A seekable binary file."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
