"""Clean and mix a document table for language-model training, step by step.

Every stage takes the documents that the one before it left and returns those to
go on with; the last one writes the token files and describes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe.llm.language import UNDETERMINED, fit_language_model, predicted_language
from voxframe.llm.leaks import fit_leak_indexes, leaks
from voxframe.llm.mixing import repeat_by_mix
from voxframe.llm.simhash import keep_one_of_each
from voxframe.llm.storage import saved
from voxframe.llm.tokens import encode_documents
from voxframe.session import in_small_batches

#: Lead over the second language under which a text counts as ambiguous.
CLEAR_LEAD = 0.1


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language. When no document
    tells its language there is nothing to compare with, and all with a letter stay."""
    docs = in_small_batches(docs)
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), predicted_language(model).alias("language"))
    clear = (F.col("language.lang_pred") != UNDETERMINED) & (F.col("language.lead") >= CLEAR_LEAD)
    return found.where(clear).select("doc.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark`` table."""
    docs = in_small_batches(docs)
    indexes = fit_leak_indexes(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(F.size(leaks(indexes)) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return repeat_by_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list every document's place in them."""
    return encode_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table, each one's result stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
