"""Write and read web archives (WARC) as Spark jobs.

Archives are read in splits, so a task may begin inside a record, and a page may
itself contain text that looks like the start of a record. Every task therefore
only proposes: each place where a record could start, and where its successor
would then be. Starting from the first byte of each file, pointer jumping marks
the places that the chain of records really visits. Everything else belongs to
the payload of the record before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.llm.storage import saved
from voxframe.session import new_work_dir

MAGIC = "WARC/1."
RECORD_END = "\r\n\r\n"
#: Every record but a file's first comes after the end of another. Headers can't contain this.
BETWEEN = RECORD_END + MAGIC
#: Payloads with fewer bytes are stored again instead of referring to an earlier copy.
LEAST_SHARED = 100


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; line ends inside values are percent-encoded, null values leave their line out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A"),
                      F.lit("\r\n")) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def write_archive(pages: DataFrame, *, id: str = "page_id", url: str = "url", html: str = "html",
                  compression: str = "gzip") -> str:
    """Write one record per page to new archive files and return their folder.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest id is stored as a response and the others as revisits that refer to
    it. Null payloads are empty. Repeated rows are repeated records. Pass
    ``compression="none"`` for files that several tasks can read at once.
    """
    body = F.coalesce(html, F.lit(""))
    page = pages.select(F.col(id).cast("string").alias("id"), F.col(id).alias("key"), F.col(url).alias("url"),
                        body.alias("html"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    shared = saved(page.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
                   .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
                   "warc-shared")
    page = page.join(shared, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header(("Content-Length", F.col("bytes"))), F.lit("\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    record = F.concat(F.lit(MAGIC + "1\r\n"), _header(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block))),
        F.lit("\r\n"), block)
    folder = new_work_dir(pages.sparkSession, "warc")
    page.select(record.alias("value")).write.option("compression", compression).option("lineSep", RECORD_END).text(folder)
    return folder


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _pieces(spark: SparkSession, folder: str, with_bytes: bool) -> DataFrame:
    """The archives cut before every magic that follows a blank line: ``file``, ``split``
    (its first byte), ``at`` (the magic's place within what the split reads),
    ``size`` (bytes up to the next one), ``follows`` (where the successor of a record
    that starts here would be) and, if asked for, the bytes after the magic."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, at = None, 0
        for batch in batches:
            rows = []
            for file, split, value in zip(batch["file"], batch["split"], batch["value"], strict=True):
                if (file, split) != now:
                    now, at = (file, split), 0
                    if split == 0:  # the first magic has nothing before it; a file without it has no chain
                        value = value.removeprefix(MAGIC.encode()) if value.startswith(MAGIC.encode()) else b""
                size, head, follows = len(BETWEEN) + len(value), value.find(b"\r\n\r\n"), None
                if head > 0 and (length := _fields(value[:head]).get("content-length", "")).isdecimal():
                    follows = at + len(MAGIC) + head + 4 + int(length) + len(RECORD_END)
                rows.append((file, split, at, size, follows, value if with_bytes else None))
                at += size
            yield pd.DataFrame(rows, columns=["file", "split", "at", "size", "follows", "value"]).astype({"follows": "Int64"})

    lines = spark.read.option("lineSep", BETWEEN).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))
    return lines.mapInPandas(place, "file string, split long, at long, size long, follows long, value binary")


def chain_from_start(links: DataFrame) -> DataFrame:
    """``links`` has ``file``, ``at`` and ``follows``, distinct places and successors.
    Returns the ``file`` and ``at`` that are reached from place 0 of each file.

    In every round each place learns the successor of its successor, and the marked
    ones mark theirs, so a chain of n records takes log2(n) rounds.
    """
    known = links.select("file", "at", F.col("follows").alias("jump"), (F.col("at") == 0).alias("reached"))
    while True:
        known = saved(known, "warc-chain")
        marks = known.where("reached and jump is not null").select("file", F.col("jump").alias("at"), F.lit(True).alias("marked"))
        if marks.isEmpty():
            return known.where("reached").select("file", "at")
        further = known.select("file", F.col("at").alias("jump"), F.col("jump").alias("next"))
        known = (known.join(further, ["file", "jump"], "left").join(marks.distinct(), ["file", "at"], "left")
                 .select("file", "at", F.col("next").alias("jump"), (F.col("reached") | F.coalesce("marked", F.lit(False))).alias("reached")))


def _located(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All pieces without their bytes, with places counted from the start of the
    file, and the number of bytes before each split."""
    pieces = saved(_pieces(spark, folder, False).drop("value"), "warc-pieces")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(pieces.groupBy("file", "split").agg(F.sum("size").alias("read"))
                    .select("file", "split", F.coalesce(F.sum("read").over(before), F.lit(0)).alias("offset")), "warc-splits")
    return pieces.join(offsets, ["file", "split"]).select(
        "file", (F.col("at") + F.col("offset")).alias("at"), "size", (F.col("follows") + F.col("offset")).alias("follows")), offsets


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``file``, ``at`` (its first byte), ``fields`` (header lines by
    lower-case name), and ``payload``, for HTTP messages what follows their header.

    Files may be compressed. A chain that breaks, as in a damaged file, ends there:
    what follows is not returned. An empty folder has no records.
    """
    pieces, offsets = _located(spark, folder)
    reached = chain_from_start(pieces.where("follows is not null").select("file", "at", "follows"))
    starts = saved(pieces.join(reached, ["file", "at"]), "warc-records")
    # Records whose payload contains the magic come in several pieces. Both they and the inner pieces are few.
    torn = starts.where("follows > at + size").select("file", F.col("at").alias("record"), "follows")
    inner = pieces.join(starts, ["file", "at"], "left_anti").select("file", "at")
    inner = inner.join(torn, "file", "left").groupBy("file", "at").agg(
        F.max(F.when((F.col("record") < F.col("at")) & (F.col("at") < F.col("follows")), F.col("record"))).alias("record"))
    special = saved(inner.unionByName(torn.select("file", F.col("record").alias("at"), "record"))
                    .withColumn("special", F.lit(True)), "warc-torn")

    found = (_pieces(spark, folder, True).join(offsets, ["file", "split"])
             .select("file", (F.col("at") + F.col("offset")).alias("at"), "value")
             .join(special, ["file", "at"], "left"))
    whole = found.where("special is null").select("file", "at", "value")
    parts = F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: F.hex(p["value"]))
    joined = (found.where("special and record is not null").groupBy("file", F.col("record").alias("at"))
              .agg(F.unhex(F.array_join(parts, BETWEEN.encode().hex())).alias("value")))
    return _parsed(whole.unionByName(joined))


def _parsed(records: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields, payloads = [], []
            for value in batch["value"]:
                head = value.find(b"\r\n\r\n")
                named = _fields(value[:head])
                block = value[head + 4:head + 4 + int(named.get("content-length", 0))]
                if named.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                fields.append(named)
                payloads.append(block)
            yield pd.DataFrame({"file": batch["file"], "at": batch["at"], "fields": fields, "payload": payloads})

    return records.mapInPandas(parse, "file string, at long, fields map<string,string>, payload binary")


def archive_pages(spark, folder: str) -> DataFrame:
    """Archive the folder's ``pages`` and describe every record as read back. The
    size and digest of a revisit are those of the payload it refers to."""
    records = read_archive(spark, write_archive(spark.read.parquet(f"{folder}/pages.parquet")))
    page = lambda name: F.regexp_extract(F.col("fields")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")
    found = saved(records.select(
        page("warc-record-id").alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"), F.col("fields")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to")), "warc-read")
    again = found.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    first = (found.where("record_type = 'response'").join(again, "page_id", "left_semi")
             .groupBy(F.col("page_id").alias("refers_to")).agg(F.max("bytes").alias("full"), F.max("digest").alias("full_digest")))
    return found.join(first, "refers_to", "left").select(
        "page_id", F.coalesce("full", "bytes").alias("payload_bytes"), F.coalesce("full_digest", "digest").alias("payload_digest"),
        "record_type", "refers_to")
