"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.llm.storage import saved


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: hang every larger neighbour on the smallest one, then
    every smaller neighbour too. Components stay as they are; paths get shorter.

    The joins are merges: broadcasts in every round would pile up in the driver's memory."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    large = (both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
             .where("a > b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    return (large.join(least.hint("merge"), "a")
            .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
            .select("l.*").where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``root`` (the smallest node it is connected to) for every node that is not
    its own root. Null ends and self links are ignored; no links give no rows.

    Every round is written to the shared storage. Rounds grow with the
    logarithm of the longest path, and only links move between them.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark = None
    while True:
        links = saved(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark, links = now, _stars(links)
