"""Reading, writing and reusing prepared corpora as split-partitioned parquet."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.operators.corpus import dedupe, select_splits
from voxframe.session import (
    hadoop_path_exists, list_files, new_version, read_text_file, versions, write_text_file,
)
from voxframe.sources.tables import SCHEMAS

DEFAULT_SPLITS = ("train", "validation", "test")
#: Describes a saved corpus, inside its folder. Spark skips names that begin with "_".
MANIFEST = "_manifest.json"


def read_corpus(spark: SparkSession, path: str, language: str = "hy-AM", splits=DEFAULT_SPLITS,
                fmt: str = "parquet", key: str | None = "utt_id") -> DataFrame:
    """Load the clips of one language and the named splits, each clip once.

    The table is read with a declared schema; the locale and split filters reach
    the scan as pushed filters. ``fmt`` may be ``parquet`` or ``tsv`` (a
    tab-separated export with a header). Rows equal on ``key`` are copies and
    are kept once.
    """
    schema = SCHEMAS["utterances"]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "tsv":
        df = spark.read.schema(schema).option("header", True).option("sep", "\t").csv(path)
    else:
        raise ValueError(f"unsupported corpus format {fmt!r}")
    return dedupe(select_splits(df, splits, language), key)


def write_corpus(df: DataFrame, path: str) -> None:
    """Save a corpus partitioned by split (and by locale first, when the table
    still has that column), so later reads of some splits or languages only list and
    scan their folders.

    ``path`` must be a new folder; :func:`voxframe.session.new_version` names one where
    an older copy is to be replaced. Files appear only after every task has committed.
    """
    keys = [c for c in ("locale", "split") if c in df.columns]
    df.write.partitionBy(*keys).parquet(path)


def read_saved_corpus(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a split-partitioned corpus written by :func:`write_corpus`."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], made_from: list[str],
                  columns=("utt_id", "split", "path", "sentence")) -> DataFrame:
    """Return the newest saved corpus under ``path`` when it is whole and made from the
    same input; otherwise build it, save it as a new version and return the saved copy.

    ``made_from`` describes the input: its files as :func:`voxframe.session.list_files`
    tells them, and any settings. It is saved inside the copy together with the list of
    the copy's own files, after they are all written. A copy with another description,
    or with a missing, changed or damaged file, is not used, nor is one whose write
    was stopped. Older versions stay until you delete them.
    """
    for saved in versions(spark, path)[-1:]:
        manifest = f"{saved}/{MANIFEST}"
        if hadoop_path_exists(spark, manifest):
            known = json.loads(read_text_file(spark, manifest))
            if known == {"made_from": made_from, "files": list_files(spark, saved)}:
                return read_saved_corpus(spark, saved).select(*columns)
    saved = new_version(spark, path)
    write_corpus(build().select(*columns), saved)
    write_text_file(spark, f"{saved}/{MANIFEST}",
                    json.dumps({"made_from": made_from, "files": list_files(spark, saved)}))
    return read_saved_corpus(spark, saved).select(*columns)


def split_summary(df: DataFrame, key: str = "utt_id") -> DataFrame:
    """Per split: rows and the smallest and largest key, to check a written copy."""
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias(f"min_{key}"), F.max(key).alias(f"max_{key}"))
