"""Length-grouped batching, padding and collation of prepared examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.config import LABEL_IGNORE
from voxframe.operators.positions import with_position

ROWS_PER_BUCKET_BATCHES = 50


def length_batches(df: DataFrame, batch_size: int, seed: int, key: str = "utt_id",
                   length: str = "length", group=(), salt: str | None = None) -> DataFrame:
    """Assign rows to batches of at most ``batch_size`` rows of similar length.

    Rows are hashed with the seed (and ``salt`` column, e.g. an epoch) into
    ``ceil(rows / (50 * batch_size))`` buckets per group. Within a bucket they
    are ranked by descending length, ties by ascending key, and cut every
    ``batch_size`` rows. Buckets hold about 50 batches, so every window is
    bounded no matter how large the table is, and the assignment does not
    depend on partitioning. Adds ``bucket`` and ``batch``.
    """
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("_rows") / float(ROWS_PER_BUCKET_BATCHES * batch_size))))
    if group:
        sized = df.join(sizes.select(*group, "_buckets"), group, "inner")
    else:
        sized = df.withColumn("_buckets", F.lit(sizes.select("_buckets").scalar()))
    bucketed = sized.withColumn("bucket", bucket_of(key, seed, F.col("_buckets"), salt))
    w = Window.partitionBy(*group, "bucket").orderBy(F.col(length).desc(), F.col(key).asc())
    return bucketed.withColumn(
        "batch", F.floor((F.row_number().over(w) - 1) / batch_size).cast("int")).drop("_buckets")


def bucket_of(key: str, seed: int, buckets, salt: str | None = None):
    """The length bucket of a row: a seeded hash of its key (and salt) modulo ``buckets``.

    It depends only on the row's own key, so any table holding the key can
    compute it locally and be partitioned alike without a join.
    """
    hashed = [F.lit(seed)] + ([F.col(salt)] if salt else []) + [F.col(key)]
    n = buckets if not isinstance(buckets, int) else F.lit(buckets)
    return F.pmod(F.xxhash64(*hashed), n).cast("int")


def epoch_batches(df: DataFrame, epochs: int, batch_size: int, seed: int, key: str = "utt_id",
                  length: str = "length") -> DataFrame:
    """A batch plan for every epoch, reshuffled per epoch; each epoch covers each row once."""
    expanded = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    return length_batches(expanded, batch_size, seed, key, length, group=("epoch",), salt="epoch")


def sequential_batches(df: DataFrame, batch_size: int, key: str = "utt_id") -> DataFrame:
    """Batches of consecutive rows in key order: position i goes to batch i // batch_size."""
    return with_position(df, key, "_pos").withColumn(
        "batch", F.floor(F.col("_pos") / batch_size).cast("int")).drop("_pos")


def frame_masks(df: DataFrame, batch=("batch",)) -> DataFrame:
    """From ``frames``, the number of each row's frames: ``padded_frames``, the most in
    its batch, and ``mask`` (1 per real frame, then 0)."""
    out = df.withColumn("padded_frames", F.max("frames").over(Window.partitionBy(*batch)))
    return out.withColumn("mask", F.concat(F.array_repeat(F.lit(1), F.col("frames")),
                                           F.array_repeat(F.lit(0), F.col("padded_frames") - F.col("frames"))))


def pad_features(df: DataFrame, batch=("batch",), features: str = "features", pad_value: float = 0.0,
                 keep_padded: bool = True) -> DataFrame:
    """Right-pad each row's frames to the longest in its batch and add the mask.

    Adds ``frames``, ``padded_frames``, ``mask`` (1 per real frame, then 0) and,
    when ``keep_padded``, ``padded_features`` with frames of ``pad_value``.
    """
    out = frame_masks(df.withColumn("frames", F.size(features)), batch)
    gap = F.col("padded_frames") - F.col("frames")
    if keep_padded:
        width = F.coalesce(F.size(F.get(F.col(features), 0)), F.lit(0))
        pad_frame = F.array_repeat(F.lit(pad_value).cast("float"), width)
        out = out.withColumn("padded_features", F.concat(F.col(features), F.array_repeat(pad_frame, gap)))
    return out


def strip_trailing_ignore(labels) -> "F.Column":
    """Labels without trailing -100 values."""
    c = F.col(labels) if isinstance(labels, str) else labels
    real_from_end = F.array_position(F.reverse(F.transform(c, lambda x: x != LABEL_IGNORE)), True)
    trailing = F.when(real_from_end == 0, F.size(c)).otherwise(real_from_end - 1)
    return F.slice(c, 1, F.size(c) - trailing)


def pad_labels(df: DataFrame, batch=("batch",), labels: str = "labels", out: str = "labels") -> DataFrame:
    """Right-pad each row's labels (trailing -100 stripped first) with -100 to the
    longest in its batch, independently of the features."""
    w = Window.partitionBy(*batch)
    stripped = df.withColumn("_lab", strip_trailing_ignore(labels))
    stripped = stripped.withColumn("_max", F.max(F.size("_lab")).over(w))
    return stripped.withColumn(out, F.concat(
        F.col("_lab"), F.array_repeat(F.lit(LABEL_IGNORE), F.col("_max") - F.size("_lab")))
    ).drop("_lab", "_max")


def collate(df: DataFrame, batch=("batch",), key: str = "utt_id", order: str = "length",
            columns=("padded_features", "mask", "labels")) -> DataFrame:
    """One row per batch with the rows' arrays in a fixed order (longest first,
    then key). Batches are bounded by the batch size, so the gathered lists are too."""
    batch = list(batch)
    entry = F.struct(F.col(order).alias("_len_neg") * -1, F.col(key), *[F.col(c) for c in columns])
    grouped = df.groupBy(*batch).agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    return grouped.select(
        *batch,
        F.transform("_rows", _field(key)).alias(key + "s"),
        *[F.transform("_rows", _field(c)).alias(c) for c in columns],
    )


def _field(name: str):
    return lambda r: r[name]
