"""Prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so the trie tells how much
of a corpus is common context. A node is known by a hash of the turns that lead to it,
summed turn by turn, so texts are read once and only hashes and counts move.

Totals rise from the leaves by time-forward processing (Chiang et al., SODA 1995).
Nodes come sorted deepest level first, and each sends its totals to its parent
through a priority queue that spills to disk. Subtrees below a set weight are shards
that tasks work through side by side. The few nodes above them follow, fed by the
shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids that are joined to one text before they are hashed.
IDS_PER_CHUNK = 10_000
#: Turns of a subtree that are worth a shard of their own.
LEAST_SHARD = 1000


def with_running(df: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add running sums (this row included) within each group. ``df`` has a column
    ``part``, the number of its range of (group, order), so that a large group is
    summed by several tasks and each begins with what the parts before it hold."""
    named = df.select("*", *[value.alias(f"_{name}") for name, value in sums.items()])
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = named.groupBy(*group, "part").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums]).select(
        *group, "part", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}_before") for name in sums])
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.sum(f"_{name}").over(inside) + F.col(f"_{name}_before") for name in sums}
    return named.join(carried, [*group, "part"]).withColumns(totals).select(*df.columns, *sums)


def numbered_turns(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """``turns`` with ``place``, each row's number from 1 within its conversation, in order of
    ``turn`` (null first), then role and text. A conversation may be spread over tasks."""
    order = [turn, "role", "text"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(turns.repartitionByRange(tasks, conversation, turn).withColumn("part", F.spark_partition_id()), "turns")
    return with_running(ranged, [conversation], order, {"place": F.lit(1)}).drop("part")


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``held`` in memory. Others wait
    in sorted runs in the task's temporary folder, which vanish with the queue."""

    def __init__(self, held: int = 500_000):
        self.held, self.heap, self.runs = held, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.held:
            run = tempfile.TemporaryFile()
            self.heap.sort()
            for at in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[at:at + 1000], run)
            run.seek(0)
            items = self._read(run)
            self.heap = []
            heapq.heappush(self.runs, (next(items), len(self.runs), items))

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Take out the least items as long as they begin with ``key``."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == key:
            item, number, items = self.runs[0]
            yield item
            following = next(items, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, items))


TOTALS = "node string, n_children long, n_leaves long, saved_tokens long"


def pass_totals_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of every node's subtree. Rows come deepest first, then by node, each with
    what it has already received from elsewhere. Messages wait until their node's turn."""
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for node, parent, depth, n_children, n_leaves, tokens in zip(
                *(batch[c].tolist() for c in ("node", "parent", "depth", "n_children", "n_leaves", "tokens")), strict=True):
            for _, _, leaves, below in queue.pop_all((-depth, node)):
                n_children, n_leaves, tokens = n_children + 1, n_leaves + leaves, tokens + below
            n_leaves = n_leaves or 1
            out.append((node, n_children, n_leaves, tokens))
            if parent is not None:
                queue.push((1 - depth, parent, n_leaves, tokens))
        yield pd.DataFrame(out, columns=["node", "n_children", "n_leaves", "saved_tokens"])


def _subtree_totals(nodes: DataFrame, paths: DataFrame, weight: int) -> DataFrame:
    """Children, leaves and saved tokens of every node. A node whose members have more than
    ``weight`` turns from there on is high; the top nodes below those root the shards."""
    high = nodes.where(F.col("weight") > weight)
    # A conversation passes the high nodes first, so its next node roots the shard of all that follow.
    low = paths.join(high.select("node"), "node", "left_anti")
    shards = low.groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    order = [F.col("depth").desc(), F.col("node")]
    nothing = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}
    sharded = (nodes.where(F.col("weight") <= weight).join(shards, "conv_id").withColumns(nothing)
               .withColumn("above", F.when(F.col("node") == F.col("shard"), F.col("parent")))
               .withColumn("parent", F.when(F.col("node") != F.col("shard"), F.col("parent"))))
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = saved(sharded.repartition(tasks, "shard").sortWithinPartitions(*order).mapInPandas(pass_totals_up, TOTALS), "trie-shards")
    sent = (within.join(sharded.where("above is not null").select("node", "above"), "node").groupBy("above")
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent")))
    across = (high.join(sent, F.col("node") == F.col("above"), "left")
              .select("node", "parent", "depth", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                      F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), (F.col("tokens") + F.coalesce("sent", F.lit(0))).alias("tokens")))
    return within.unionByName(across.coalesce(1).sortWithinPartitions(*order).mapInPandas(pass_totals_up, TOTALS))


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``, SHA-256 of its ``conv_id`` in ascending order, comma-joined. Tasks join
    ranges of ids to chunks of text, so a node with very many has few rows to hash in turn."""
    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, ids = None, []
        for batch in batches:
            out = []
            for n, i in zip(batch["node"].tolist(), batch["conv_id"].tolist(), strict=True):
                if n != node or len(ids) == IDS_PER_CHUNK:
                    out += [(node, ids[0], ",".join(map(str, ids)))] if ids else []
                    node, ids = n, []
                ids.append(i)
            yield pd.DataFrame(out, columns=["node", "first", "ids"])
        if ids:
            yield pd.DataFrame([(node, ids[0], ",".join(map(str, ids)))], columns=["node", "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, made = None, None
        for batch in batches:
            out = []
            for n, ids in zip(batch["node"], batch["ids"], strict=True):
                if n != node:
                    out += [(node, made.hexdigest())] if made else []
                    node, made = n, hashlib.sha256()
                else:
                    made.update(b",")
                made.update(ids.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if made:
            yield pd.DataFrame([(node, made.hexdigest())], columns=["node", "ends_sha256"])

    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (ends.repartitionByRange(tasks, "node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(join_ids, "node string, first long, ids string"))
    return (chunks.repartition(tasks, "node").sortWithinPartitions("node", "first")
            .mapInPandas(digest, "node string, ends_sha256 string"))


def _node(a: Column | str, b: Column | str, depth: Column | str) -> Column:
    return F.md5(F.concat_ws(",", a, b, depth))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns``: ``conv_id`` (integer), ``turn`` (their order, null
    first; equal ones in an order that their contents fix), ``role`` and ``text``. Null roles and texts count as empty;
    rows without ``conv_id`` belong to no conversation and are left out. ``conversations``
    (a table with ``conv_id``) adds conversations that may have no turn.

    Per node: ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id`` (null at the root); ``n_convs``; ``n_children``; ``n_leaves`` of its
    subtree; ``saved_tokens``, the words that its subtree's members share with others;
    ``ends_sha256`` of the members that end there. Without conversations there is no row.
    """
    spark = turns.sparkSession
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(said).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["turn", "said"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(hashed.repartitionByRange(tasks, "conv_id", *order).withColumn("part", F.spark_partition_id()), "trie-turns")
    placed = saved(with_running(ranged, ["conv_id"], order, {"depth": F.lit(1)}), "trie-places")
    # Two independent hashes of each turn and its depth, added up to the turn: 128 bits tell prefixes apart.
    lanes = {"a": F.xxhash64("said", "depth"), "b": F.xxhash64("depth", F.reverse("said"))}
    summed = with_running(placed, ["conv_id"], ["depth"], {k: v.cast("decimal(38,0)") for k, v in lanes.items()})
    a, b = F.col("a") - lanes["a"], F.col("b") - lanes["b"]
    lengths = summed.groupBy("conv_id").agg(F.max("depth").alias("length"))
    everyone = hashed.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    zero = F.lit(0).cast("decimal(38,0)")
    root = everyone.select("conv_id", F.lit(0).alias("depth"), _node(zero, zero, F.lit(0)).alias("node"),
                           F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("words"))
    paths = summed.select("conv_id", F.col("depth").cast("int").alias("depth"), _node("a", "b", "depth").alias("node"),
                          _node(a, b, F.col("depth") - 1).alias("parent"), "words").unionByName(root)
    paths = saved(paths.join(lengths, "conv_id", "left").withColumn("left", F.coalesce("length", F.lit(0)) - F.col("depth")), "trie-paths")
    nodes = saved(paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        (F.max("words") * (F.count("*") - 1)).alias("tokens"), F.sum(F.col("left") + 1).alias("weight")), "trie-nodes")
    if nodes.isEmpty():
        empty = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
        return spark.createDataFrame([], empty)
    weight = max(LEAST_SHARD, nodes.agg(F.max("weight")).first()[0] // (4 * tasks))
    totals = _subtree_totals(nodes, paths.select("conv_id", "depth", "node"), weight)
    ends = _id_digests(paths.where("left = 0").select("node", "conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(above, "parent", "left").join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
