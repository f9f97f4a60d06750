"""Training examples and padded batches.

``collate_batches`` moves the heavy feature arrays through exactly one
shuffle: the length bucket is a seeded hash of the clip id, so the features
side and the labels side are each partitioned by bucket where they stand, and
the join, the batching window, the padding windows and the final grouping all
reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions.labels import Vocabulary, encode_labels
from voxframe.operators import batching as B
from voxframe.operators.audio import (
    DEFAULT_FEATURES, FeatureSettings, clip_features_column, features_column, file_name,
)
from voxframe.operators.layout import cores, spread_for_python


def prepare_examples(corpus: DataFrame, clips: DataFrame, vocab: Vocabulary, decoder=None,
                     partitions: int | None = None, settings: FeatureSettings = DEFAULT_FEATURES) -> DataFrame:
    """Cleaned clips with their stored audio to examples: utt_id, split,
    input_features, input_length, labels. Clips whose audio cannot be decoded
    are left out; :func:`voxframe.operators.audio.decode_audio` lists them with the reason.

    The join carries the encoded bytes (smaller than decoded audio or
    features); decoding, resampling and featurising then run after it, in one
    Python pass per batch.
    """
    n = partitions or max(cores(clips), int(clips.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Both sides are hash-partitioned on the file name with an explicit count:
    # the join then needs no other exchange, and the Python pass after it runs
    # in n tasks, which adaptive execution would otherwise coalesce by bytes.
    named = clips.select(file_name("path").alias("_file"), "content").repartition(n, "_file")
    corpus = corpus.repartition(n, "path")
    joined = corpus.join(named, corpus["path"] == named["_file"], "inner")
    feats = joined.select("utt_id", "split", encode_labels("sentence", vocab).alias("labels"),
                          clip_features_column("content", settings, decoder).alias("_f"))
    return feats.where(F.col("_f.error").isNull()).select(
        "utt_id", "split", "_f.input_features", "_f.input_length", "labels")


def collate_batches(waveforms: DataFrame, corpus: DataFrame, vocab: Vocabulary, batch_size: int = 8,
                    seed: int = 42, partitions: int | None = None,
                    settings: FeatureSettings = DEFAULT_FEATURES) -> DataFrame:
    """Length-grouped, padded batches: one row per (split, bucket, batch) with
    the clip ids, padded feature frames, attention masks and padded labels.

    ``waveforms`` holds ``utt_id`` and a decoded ``audio`` struct; ``corpus``
    holds ``utt_id``, ``split`` and the cleaned ``sentence``.
    """
    spark = waveforms.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    labelled = corpus.select("utt_id", "split", encode_labels("sentence", vocab).alias("labels"))
    # Only clips with audio end up in batches, so only they count towards the number of buckets.
    heard = waveforms.where(F.col("audio").isNotNull())
    rows = corpus.join(heard, "utt_id", "left_semi").count()
    buckets = max(1, -(-rows // (B.ROWS_PER_BUCKET_BATCHES * batch_size)))
    feats = spread_for_python(heard, "utt_id").select(
        "utt_id", features_column("audio", settings).alias("_f"))
    feats = feats.select("utt_id", "_f.input_features", "_f.input_length").withColumn(
        "bucket", B.bucket_of("utt_id", seed, buckets)).repartition(n, "bucket")
    labelled = labelled.withColumn("bucket", B.bucket_of("utt_id", seed, buckets)).repartition(n, "bucket")
    joined = feats.join(labelled, ["bucket", "utt_id"], "inner")
    order = Window.partitionBy("split", "bucket").orderBy(F.col("input_length").desc(), F.col("utt_id"))
    batched = joined.withColumn("batch", F.floor((F.row_number().over(order) - 1) / batch_size).cast("int"))
    key = ("split", "bucket", "batch")
    padded = B.pad_labels(B.pad_features(batched, batch=key, features="input_features"), batch=key)
    return B.collate(padded, batch=key, order="input_length",
                     columns=("padded_features", "mask", "labels")).withColumnsRenamed(
        {"padded_features": "input_features", "mask": "attention_mask"})
