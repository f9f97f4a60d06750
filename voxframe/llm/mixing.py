"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Among all
rates that meet each source's word target, entropy balancing (Hainmueller,
Political Analysis 2012) picks those closest to the documents' prior rates. These are
the priors tilted exponentially by the documents' sizes, up to a limit: where a
source is short of words its long documents are repeated first, and where it has too
many they go first. Each source's tilt solves a convex dual problem, here by Newton
steps that each sum over all documents. The rates are then rounded to whole copies so
that every source stays within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Rates are rounded to this fraction, so that their sums are exact in any order.
UNIT = 1_000_000_000


def source_targets(sizes: DataFrame, weights: list[float], limit: float) -> DataFrame:
    """``sizes`` has ``source`` and ``source_size``. Adds ``target``: the sources,
    by code point with null last, weigh ``weights`` in turn and share the total
    size. None gets over ``limit`` times its size; the excess goes to the others
    by weight."""
    order = F.col("source").asc_nulls_last()
    rank = F.row_number().over(Window.orderBy(order)) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       (rank % len(weights) + 1).cast("int")))
    # Sources are filled up in the order in which a rising level reaches their limit.
    full = F.col("source_size") * float(limit)
    rising = Window.orderBy("reached", order)
    levels = (weighted.withColumn("reached", full / F.col("weight"))
              .withColumn("before", F.coalesce(F.sum(full).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("total") - F.col("before")) / F.col("open")))
    level = F.max(F.when(F.col("level") <= F.col("reached"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(full, F.coalesce(level, F.col("reached")) * F.col("weight"))).select(
        "source", "source_size", "target")


def tilted_rate(limit: float) -> Column:
    """A document's rate from its ``prior``, its ``size`` and its source's ``tilt``."""
    most = F.log(F.lit(float(limit)) / F.col("prior"))
    return F.when(F.col("prior") > 0, F.col("prior") * F.exp(F.least(F.col("tilt") * F.col("size"), most))).otherwise(0.0)


def balance(docs: DataFrame, targets: DataFrame, limit: float, tolerance: float = 1e-9) -> DataFrame:
    """The tilt of every source, so that its documents' sizes times their rates,
    ``least(limit, prior * exp(tilt * size))``, add up to its target.

    ``docs`` has ``source``, ``size`` and ``prior``; ``targets`` has ``source`` and
    ``target``. The sum rises with the tilt. Newton steps on its logarithm find the
    target; one that leaves the range still open is replaced by a halving.
    """
    cells = saved(docs.where("size > 0 and prior > 0").groupBy("source", "prior", "size").agg(F.count("*").alias("n")), "mixing-cells")
    scales = cells.groupBy(F.col("source").alias("s")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
    # ``x`` is the tilt for a document of the source's mean size.
    tilts = targets.join(scales, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "target", F.coalesce("scale", F.lit(1.0)).alias("scale"), F.lit(0.0).alias("x"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    taken = F.col("n") * F.col("size") * tilted_rate(limit)
    free = F.col("prior") * F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(50.0))) < limit
    while True:
        sums = (cells.withColumnRenamed("source", "of").join(tilts, F.col("of").eqNullSafe(F.col("source")))
                .withColumn("tilt", F.col("x") / F.col("scale"))
                .groupBy("source", "target", "scale", "x", "low", "high")
                .agg(F.sum(taken).alias("taken"), F.sum(F.when(free, taken * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope")))
        gap = F.col("target") - F.col("taken")
        # Where every document has reached the limit, a higher tilt changes nothing.
        moves = (F.abs(gap) > tolerance * F.col("target")) & ((gap < 0) | (F.col("slope") > 0)) & (F.col("high") - F.col("low") > 1e-14)
        sums = sums.select("*", moves.alias("moved")).withColumns({
            "low": F.when(gap > 0, F.col("x")).otherwise(F.col("low")), "high": F.when(gap > 0, F.col("high")).otherwise(F.col("x"))})
        newton = F.col("x") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.greatest("slope", F.lit(1e-300))
        halved = (F.when(F.col("high") == float("inf"), 2 * F.abs("x") + 1).when(F.col("low") == float("-inf"), -2 * F.abs("x") - 1)
                  .otherwise((F.col("low") + F.col("high")) / 2))
        step = F.when((newton > F.col("low")) & (newton < F.col("high")) & (F.abs(newton - F.col("x")) < 10), newton).otherwise(halved)
        tilts = saved(sums.select("source", "target", "scale", "low", "high", "moved", F.when(F.col("moved"), step).otherwise(F.col("x")).alias("x")),
                      "mixing-tilts")
        if tilts.where("moved").isEmpty():
            # Rounded, as sums over floats differ a little from run to run.
            return targets.select("source").join(tilts.select(F.col("source").alias("s"), (F.round("x", 12) / F.col("scale")).alias("tilt")),
                                                 F.col("source").eqNullSafe(F.col("s")), "left").select("source", F.coalesce("tilt", F.lit(0.0)).alias("tilt"))


def _rounded(rated: DataFrame) -> DataFrame:
    """Whole ``copies`` from ``rate``: along each source's documents by size, an extra
    copy is due whenever the fractions so far pass a half. Neighbours have like
    sizes, so the words taken stay within about one document of the target."""
    spark = rated.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["size", "mixed", "doc"]
    units = F.round(F.col("rate") * UNIT).cast("long")
    # Saved with their partition: the running sums below must all see the same bounds.
    ranged = saved(rated.withColumn("whole", F.floor(units / UNIT)).withColumn("part_units", units % UNIT)
                   .withColumn("mixed", F.xxhash64("doc")).repartitionByRange(tasks, "source", *order)
                   .withColumn("part", F.spark_partition_id()), "mixing-order")
    sums = ranged.groupBy("source", "part").agg(F.sum("part_units").alias("sum"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("part").alias("p"),
                       F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    upto = (F.sum("part_units").over(Window.partitionBy("part", "source").orderBy(*order)
                                     .rowsBetween(Window.unboundedPreceding, 0)) + F.col("offset") + UNIT // 2)
    return (ranged.join(sums, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
            .withColumn("upto", upto)
            .withColumn("copies", (F.col("whole") + F.floor(F.col("upto") / UNIT)
                                   - F.floor((F.col("upto") - F.col("part_units")) / UNIT)).cast("int")))


def mix_sources(docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source",
                prior: Column | None = None, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: the id, ``size`` (words of the text; null has 0),
    ``source_size``, ``target`` (words due from its source), ``copies`` and
    ``taken`` (words taken, repeats counted). No document is taken more than
    ``limit`` times. Documents without words count for nothing but get copies
    like others. Null is a source of its own. Reruns give the same rows.
    """
    sized = saved(docs.select(F.col(id).alias("doc"), F.col(source).cast("string").alias("source"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              (F.lit(1.0) if prior is None else prior.cast("double")).alias("prior")), "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, list(weights), limit), "mixing-targets")
    tilts = balance(sized, targets, limit)
    known = targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("of"), "source_size", "target", "tilt")
    rated = (sized.join(known, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", tilted_rate(limit)))
    return _rounded(rated).select(F.col("doc").alias(id), "size", "source_size", "target", "copies",
                                  (F.col("copies") * F.col("size")).alias("taken"))


def repeat_by_mix(docs: DataFrame, *, id: str = "doc_id", **options) -> DataFrame:
    """The mixed table: every document as often as :func:`mix_sources` takes it, with
    the same columns. Rows that share an id get the same number of copies."""
    copies = (mix_sources(docs, id=id, **options).groupBy(F.col(id).alias("_of"))
              .agg(F.round(F.avg("copies")).cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, F.col(id).eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def mixed_documents(spark, folder: str) -> DataFrame:
    """The mix of the folder's ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
