"""Running word and character error rates per model run as transcripts arrive.

A transcript key (utt_id, run) counts only while it has exactly one
hypothesis; a second, different hypothesis (null differs from every text)
rejects the key for good, however late it arrives. All of it runs in the JVM:

1. a streaming deduplication on (utt_id, run, digest of hyp) lets each
   *version* of a key through once, stamped with the micro-batch time it first
   arrived;
2. a stream-static join with the cleaned references (dropping keys whose clip
   has none) and edit counts of each version;
3. a streaming aggregate per key: number of versions, first, last and summed
   arrival times, and the counts of the earliest version;
4. after each micro-batch, every key updated in it becomes a change to its
   run's sums: +1 pair and its counts when its first version arrived, the same
   negated when the key had exactly one version before this micro-batch and now
   has more. (All other versions arrived in this batch exactly when the summed
   arrival time equals first + (versions - 1) * last.)

The changes of micro-batch ``b`` are added to partition ``batch=b``. Replaying a
micro-batch after a failure adds the same rows again, and reads count them once; the running scores are the sums of all changes per run, read from the
latest periodic snapshot of those sums plus the changes after it. State holds one
entry per key version and per key; exact repeats of a row never reach the
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxframe.functions.scoring import error_rate, with_edit_counts
from voxframe.session import hadoop_is_dir
from voxframe.streaming.sources import UNTIL_CAUGHT_UP

COUNTS = ("word_edits", "ref_words", "char_edits", "ref_chars")
CHANGES_SCHEMA = ("run string, pairs bigint, word_edits bigint, ref_words bigint, char_edits bigint, "
                  "ref_chars bigint, batch bigint")
# Arrival times are summed exactly: milliseconds as decimals cannot overflow.
_TIME = "decimal(20,0)"


def partitioned_references(references: DataFrame, partitions: int | None = None) -> DataFrame:
    """The static side of the join, hash-partitioned on ``utt_id`` and kept
    (memory, then disk) across micro-batches.

    A stream-static join runs again in every micro-batch; with the references
    already partitioned on the join key, each micro-batch shuffles only its own
    rows and reads the references from the executors' cache instead of
    re-reading and re-shuffling the whole table. Lost cache blocks are rebuilt
    from the saved table. Call ``unpersist()`` when the query is done.
    """
    from pyspark import StorageLevel
    n = partitions or int(references.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return references.repartition(n, "utt_id").persist(StorageLevel.MEMORY_AND_DISK)


def key_versions(transcripts: DataFrame, references: DataFrame, ref_col: str = "sentence") -> DataFrame:
    """Per transcript key with a reference: versions seen, arrival times, and the
    edit counts of the earliest version (a streaming aggregate).

    ``transcripts`` is a stream of (utt_id, run, hyp); ``references`` is a
    static table of (utt_id, ``ref_col``) with one row per clip.
    """
    refs = references.select("utt_id", F.col(ref_col).alias("_ref"))
    # The dedup state is keyed on a 32-byte digest of the text rather than the text itself
    # (null stays null, a value of its own), so state does not grow with hypothesis length.
    versions = (transcripts.select("utt_id", "run", "hyp")
                .withColumn("_arrived", F.unix_millis(F.current_timestamp()).cast(_TIME))
                .withColumn("_digest", F.unhex(F.sha2(F.col("hyp"), 256)))
                .dropDuplicates(["utt_id", "run", "_digest"])
                .drop("_digest"))
    scored = with_edit_counts(versions.join(refs, "utt_id", "inner"), "_ref", "hyp")
    return scored.groupBy("utt_id", "run").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_arrived").alias("first_arrival"),
        F.max("_arrived").alias("last_arrival"),
        F.sum("_arrived").alias("arrival_sum"),
        F.min_by(F.struct(*COUNTS), "_arrived").alias("first_counts"))


def changes(updated: DataFrame) -> DataFrame:
    """Per run, the change to the pair count and edit sums from the keys updated
    in one micro-batch."""
    n, first, last = F.col("versions"), F.col("first_arrival"), F.col("last_arrival")
    counted_before = (n >= 2) & (first < last) & (F.col("arrival_sum") == first + (n - 1) * last)
    sign = F.when(n == 1, F.lit(1)).when(counted_before, F.lit(-1)).otherwise(F.lit(0))
    signed = updated.select("run", sign.alias("_s"), "first_counts").where(F.col("_s") != 0)
    return signed.groupBy("run").agg(
        F.sum("_s").cast("long").alias("pairs"),
        *[F.sum(F.col("_s") * F.col("first_counts." + c)).cast("long").alias(c) for c in COUNTS])


SNAPSHOT_EVERY = 100


def start_running_scores(transcripts: DataFrame, references: DataFrame, path: str, checkpoint: str,
                         ref_col: str = "sentence", trigger=None,
                         snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep the per-run score changes under ``path`` up to date as transcripts arrive.

    Changes go to ``path/changes``; every ``snapshot_every`` micro-batches the
    totals so far are also written to ``path/snapshots``, so reading the
    scores touches one snapshot and the changes after it, however long the
    stream has run.
    """
    def write(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        (changes(updated).withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)
         .write.mode("append").partitionBy("batch").parquet(f"{path}/changes"))
        if batch_id > 0 and batch_id % snapshot_every == 0:
            (_totals(spark, path, batch_id).withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1)
             .write.mode("append").partitionBy("batch").parquet(f"{path}/snapshots"))

    return (key_versions(transcripts, references, ref_col).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or UNTIL_CAUGHT_UP)).start())


def _logged(spark: SparkSession, folder: str) -> DataFrame:
    if not hadoop_is_dir(spark, folder):
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.schema(CHANGES_SCHEMA).parquet(folder).dropDuplicates(["batch", "run"])


def _totals(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    """Per-run sums of all changes up to batch ``up_to`` (all when None): the
    latest snapshot at or before it plus the changes after the snapshot."""
    snapshots = _logged(spark, f"{path}/snapshots")
    if up_to is not None:
        snapshots = snapshots.where(F.col("batch") <= up_to)
    last = snapshots.agg(F.max("batch")).first()[0]
    changed = _logged(spark, f"{path}/changes")
    if up_to is not None:
        changed = changed.where(F.col("batch") <= up_to)
    if last is not None:
        changed = changed.where(F.col("batch") > last).unionByName(snapshots.where(F.col("batch") == last))
    return changed.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("pairs", *COUNTS)])


def with_rates(totals: DataFrame) -> DataFrame:
    """Add WER and CER to per-run sums."""
    return totals.select(
        "run", *[F.col(c).cast("long").alias(c) for c in ("pairs", *COUNTS)],
        error_rate("word_edits", "ref_words").alias("wer"), error_rate("char_edits", "ref_chars").alias("cer"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The running scores: the changes so far summed per run, runs with no
    accepted pair left out."""
    return with_rates(_totals(spark, path).where(F.col("pairs") > 0))
