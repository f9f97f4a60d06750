"""Encode documents with a public tokenizer and store their ids in plane files."""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.llm.planes import PlaneReader, PlaneWriter
from voxframe.llm.storage import open_for_read, open_for_write, saved, shared_folder
from voxframe.session import in_small_batches

#: Pieces whose ids a worker remembers, about 200 MB.
REMEMBERED = 900_000
MARKS = string.punctuation


class WordEncoder:
    """Encodes texts with a tokenizer that ignores white space and case and never
    joins letters with punctuation. A text's ids are then those of its words and of
    the marks after them. Ids of pieces seen before are reused, which is several
    times faster than encoding every text anew."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def encode(self, text: str) -> np.ndarray:
        pieces = text.replace("\n", " ").replace("\t", " ").split(" ")
        known = self.known
        if len(known) > REMEMBERED:  # common words come early
            known = self.known = dict(islice(known.items(), REMEMBERED // 2))
        if new := set(pieces).difference(known):
            split = {p: self._parts(p) for p in new}
            unseen = {part for parts in split.values() for part in parts if part not in known}
            self._learn_words([part for part in unseen if part.isalpha()])
            self._learn([part for part in unseen if part not in known])
            known.update({p: b"".join([known[part] for part in parts]) for p, parts in split.items()})
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Encode words of letters in one go; the tokenizer tells which ids belong to which."""
        for at in range(0, len(words), 10_000):
            some = words[at:at + 10_000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids, of = np.array(found.ids, dtype="<u4"), np.array(found.word_ids, dtype=np.int64)
            edges = [*np.flatnonzero(np.diff(of, prepend=-1)).tolist(), len(ids)]
            if len(edges) == len(some) + 1:  # else it takes some letter for a mark
                data = ids.tobytes()
                self.known.update({w: data[4 * a:4 * b] for w, a, b in zip(some, edges, edges[1:], strict=False)})

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 10_000):
            some = pieces[at:at + 10_000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[piece] = np.array(found.ids, dtype="<u4").tobytes()

    @staticmethod
    def _parts(piece: str) -> tuple[str, ...]:
        word = piece.rstrip(MARKS)
        if not word.isalpha():
            return (piece,)
        plain = word.lower() if word.isascii() else word
        return (plain, piece[len(word):]) if len(word) < len(piece) else (plain,)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker, kept from task to task."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, *, id: str = "doc_id", text: str = "text", end: int = 1,
                      bits: bool = False) -> DataFrame:
    """Encode every text, append the id ``end``, and write plane files in
    ascending id order (null ids first, repeated ids by text; null texts are empty).

    ``tokenizer`` is a file of the tokenizers library of the kind that
    :class:`WordEncoder` takes, looked up in the folder that TOKENIZER_DIR names
    unless it is a full path.
    Returns one row per file: ``part`` (its rank), ``file``, ``documents``,
    ``tokens`` and ``start``, the number of ids in the files before it. A task
    that runs again writes a new file; only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        part, writer, file = TaskContext.get().partitionId(), None, f"{folder}/{uuid.uuid4().hex}.ids"
        last = np.array([end], dtype="<u4")
        for batch in batches:
            writer = writer or PlaneWriter(open_for_write(file), bits)
            for doc_id, unnamed, value in zip(batch["id"].tolist(), batch["unnamed"].tolist(), batch["text"], strict=True):
                writer.add(None if unnamed else int(doc_id), np.concatenate((encoder.encode(value), last)))
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "file": [file], "documents": [len(writer.lengths)],
                                "tokens": [writer.tokens]})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (in_small_batches(docs).select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange(tasks, "id").sortWithinPartitions("id", "text")
               .select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNull().alias("unnamed"), "text"))
    files = saved(ordered.mapInPandas(write, "part int, file string, documents long, tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document from the listed files: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids``, its ids as little-endian 32-bit numbers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"], strict=True):
                with open_for_read(file) as opened:
                    rows, size = [], 0
                    for doc_id, at, ids in PlaneReader(opened).documents():
                        rows.append((doc_id, start + at, ids.tobytes()))
                        size += ids.nbytes
                        if size > 16e6:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
        return out.astype({"doc_id": "Int64"})

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("file", "start").repartition(tasks)
            .mapInPandas(read, "doc_id long, start long, ids binary"))


def encode_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the token files of ``docs`` and describe every document as read back
    from them: where its ids start, how many there are, and their CRC-32."""
    found = read_token_files(write_token_files(docs, tokenizer))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark, folder: str) -> DataFrame:
    """Token files of the folder's ``documents`` table."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
