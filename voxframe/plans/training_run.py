"""The data side of one training run: corpus, vocabulary, examples and rejected clips,
saved together so that a reader sees either all of a run or none of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.functions.labels import vocabulary_from_table
from voxframe.operators.audio import decode_audio, file_name
from voxframe.plans.examples import prepare_examples
from voxframe.plans.prepare import fit_vocab, prepare_and_save
from voxframe.session import hadoop_path_exists, in_small_batches, versions
from voxframe.sources.preprocessor import save_preprocessor

SUMMARY_SCHEMA = "artefact string, split string, rows bigint, frames bigint, labels bigint, location string"


def save_training_run(utterances: DataFrame, clips: DataFrame, path: str, profile="basic", language: str = "hy-AM") -> DataFrame:
    """Save a run in the new folder ``path`` and list it, one row per set and split.

    ``corpus`` holds the cleaned clips and ``vocab`` their characters. ``examples`` has
    features and label ids of the clips whose file decodes, ``rejected`` the others with the
    reason; clips without a file are in neither. ``preprocessor`` encodes more data alike.
    ``summary`` is written last: a folder without it is an unfinished run.
    """
    spark = utterances.sparkSession
    corpus = in_small_batches(prepare_and_save(utterances, f"{path}/corpus", profile, language), 64)
    fit_vocab(corpus).write.parquet(f"{path}/vocab")
    tokens = spark.read.parquet(f"{path}/vocab")
    save_preprocessor(tokens, f"{path}/preprocessor", profile=profile)
    examples = prepare_examples(corpus, clips, vocabulary_from_table(tokens))
    examples.write.partitionBy("split").parquet(f"{path}/examples")
    examples = spark.read.schema(examples.schema).parquet(f"{path}/examples")
    files = clips.select(file_name("path").alias("path"), "content")
    # The few files that gave no example are decoded again, for the reason.
    failed = corpus.join(files.select("path"), "path", "left_semi").join(examples.select("utt_id"), "utt_id", "left_anti")
    rejected = decode_audio(failed.join(files, "path")).select("utt_id", "split", "path", "sentence", "error")
    rejected.write.partitionBy("split").parquet(f"{path}/rejected")

    def listed(name: str, df: DataFrame, split=F.col("split"), frames=F.lit(None), labels=F.lit(None)) -> DataFrame:
        place = F.when(F.col("split") == "", F.lit(f"{path}/{name}")).otherwise(F.concat(F.lit(f"{path}/{name}/split="), "split"))
        return df.groupBy(split.alias("split")).agg(
            F.count("*").alias("rows"), F.sum(frames.cast("long")).alias("frames"), F.sum(labels.cast("long")).alias("labels")).select(
            F.lit(name).alias("artefact"), "split", "rows", "frames", "labels", place.alias("location"))

    parts = [listed("corpus", corpus), listed("vocab", tokens, F.lit("")),
             listed("examples", examples, frames=F.col("input_length"), labels=F.size("labels")),
             listed("rejected", spark.read.schema(rejected.schema).parquet(f"{path}/rejected"))]
    reduce(DataFrame.unionByName, parts).coalesce(1).write.parquet(f"{path}/summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary")


def latest_training_run(spark: SparkSession, output: str) -> DataFrame | None:
    """The listing of the newest finished run under ``output``; None when there is none."""
    for path in reversed(versions(spark, output)):
        if hadoop_path_exists(spark, f"{path}/summary/_SUCCESS"):
            return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary")
    return None
