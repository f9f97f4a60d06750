"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``distance`` bits. The fingerprint is cut into so few segments that one of them
must then differ in at most one bit. Every segment is indexed once per bit with
that bit blanked, so linked fingerprints meet under at least one equal key, and
an equality join followed by a bit count finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.components import connected_components
from voxframe.llm.storage import saved
from voxframe.session import in_small_batches

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
COUNTED = 1 << 16


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number: a bit is set
    when more than half of the word shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    ones, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), COUNTED):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + COUNTED], ends[at:at + COUNTED], strict=True)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """SimHash of a text column over shingles of ``shingle`` words (runs of
    anything but ASCII white space; A-Z count as a-z). Null and blank texts get 0."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def _keyed(prints: DataFrame, distance: int) -> DataFrame:
    """Every row once for each index ``key`` of its ``fp``: each segment with each of
    its bits blanked, tagged with the position of that bit."""
    segments = distance // 2 + 1
    edges = [BITS * s // segments for s in range(segments + 1)]
    masks = [(1 << high) - (1 << low) & ~(1 << p) for low, high in pairwise(edges) for p in range(low, high)]
    # One constant array: code for every single key would take the planner much memory.
    masks = F.array(*(F.lit(m - (m >> BITS - 1 << BITS)).cast("long") for m in masks))
    return (prints.select("*", F.posexplode(masks).alias("bit", "mask"))
            .select(*prints.columns, F.struct("bit", F.col("fp").bitwiseAND(F.col("mask")).alias("rest")).alias("key")))


def _near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _may_hold_links(distance: int) -> Column:
    """Whether a key's members can be near: of two, ``differing`` tells exactly."""
    return (F.col("n") > 2) | ((F.col("n") == 2) & (F.bit_count("differing") <= distance))


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``prints`` has distinct ``fp`` and a ``weight`` each. Returns ``node`` and
    ``root`` for every fingerprint that hangs on a smaller one, directly or
    through others.

    Copies of one page give thousands of fingerprints that are all near each
    other, so their pairs are never listed. Each key's members are first linked
    to its heaviest fingerprint only. What is left are keys that hold several
    groups; there, members outside the largest group are compared with all.
    That still finds every link between two groups, as one end lies outside.

    All joins are merges. Their sides grow with the documents, and broadcast they would
    be held in the driver's memory, several at a time.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _keyed(prints.select("fp", "weight").repartition(tasks, "fp"), distance)
    hubs = (keyed.groupBy("key").agg(F.max(F.struct("weight", "fp")).alias("hub"), F.count("*").alias("n"),
                                     F.bit_or("fp").bitwiseXOR(F.bit_and("fp")).alias("differing"))
            .where(_may_hold_links(distance)).select("key", F.col("hub.fp").alias("hub")))
    near = keyed.join(hubs.hint("merge"), "key").where("fp != hub").where(_near("fp", "hub", distance))
    first = connected_components(near.select(F.col("fp").alias("a"), F.col("hub").alias("b")))

    grouped = saved(prints.join(first.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
                    .select("fp", F.coalesce("root", "fp").alias("part")), "simhash-groups")
    keyed = _keyed(grouped.repartition(tasks, "fp"), distance).repartition("key")
    mixed = (keyed.groupBy("key", "part")
             .agg(F.count("*").alias("size"), F.bit_or("fp").alias("any"), F.bit_and("fp").alias("all"))
             .groupBy("key").agg(F.max_by("part", "size").alias("largest"), F.count("*").alias("parts"),
                                 F.sum("size").alias("n"), F.bit_or("any").bitwiseXOR(F.bit_and("all")).alias("differing"))
             .where("parts > 1").where(_may_hold_links(distance)).select("key", "largest"))
    mixed = keyed.join(mixed.hint("merge"), "key")
    other = mixed.where("part != largest").select("key", F.col("fp").alias("fp2"), F.col("part").alias("part2"))
    across = mixed.join(other.hint("merge"), (mixed.key == other.key) & (F.col("part") != F.col("part2")) & _near("fp", "fp2", distance))
    second = connected_components(across.select(F.col("part").alias("a"), F.col("part2").alias("b")))
    merged = grouped.join(second.withColumnRenamed("node", "part").hint("merge"), "part", "left")
    return merged.select(F.col("fp").alias("node"), F.coalesce("root", "part").alias("root")).where("node != root")


def _members(docs: DataFrame, id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """What :func:`near_duplicates` returns, and ``root``, which tells groups apart even where an id is in several."""
    hashed = saved(in_small_batches(docs).select(F.col(id).alias("doc"), fingerprint(text, shingle).alias("fp")), "simhash")
    prints = saved(hashed.groupBy("fp").agg(F.count("*").alias("weight"), F.min("doc").alias("doc")), "simhash-distinct")
    links = link_fingerprints(prints.select("fp", "weight"), distance)
    rooted = saved(prints.join(links.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
                   .select("fp", "doc", F.coalesce("root", "fp").alias("root")), "simhash-roots")
    least = rooted.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = rooted.join(least.hint("merge"), "root").select("fp", "component_id", "root")
    return hashed.join(named.hint("merge"), "fp").select(F.col("doc").alias(id), "fp", "component_id", "root")


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per input row: the id, ``fp`` (the fingerprint as a long) and
    ``component_id``, the smallest id among all documents that links connect it to.

    Null and blank texts have fingerprint 0 and link like any other. Rows with
    a null id take part; a group of such rows alone has a null ``component_id``.
    Repeated rows come back as often as they were given. Other columns are not read.
    """
    return _members(docs, id, text, shingle, distance).drop("root")


def keep_one_of_each(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group one with the smallest
    id stays, also where unrelated texts share an id. Rows without an id stay.
    Columns are unchanged."""
    shares = saved(_members(docs, id, text, shingle, distance).groupBy(id, "root").agg(
        F.min("component_id").alias("component_id"), F.min("fp").alias("_fp"), F.count("*").alias("n")), "simhash-shares")
    found = saved(shares.groupBy(id).agg(F.min("component_id").alias("component_id"), F.sum("n").alias("n")), "simhash-ids")
    gone = found.where((F.col(id) != F.col("component_id")) | (F.col("n") > 1)).select(id)
    # Saved, so that Spark knows how few repeated ids there are and doesn't move the texts for them.
    again = saved(shares.where(F.col(id) == F.col("component_id")).join(found.where("n > 1").select(id).hint("merge"), id, "left_semi")
                  .select(id, "_fp"), "simhash-repeated")
    repeated = docs.join(again.select(id), id, "left_semi").withColumn("_fp", fingerprint(text, shingle))
    return docs.join(gone, id, "left_anti").select(docs.columns).unionByName(
        repeated.join(again, [id, "_fp"], "left_semi").dropDuplicates([id, "_fp"]).select(docs.columns))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Fingerprint and group of every document in the folder's ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
