"""Stages of the corpus pipeline on odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import identify_language
from voxframe.llm.storage import saved


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "մի քանի բառ", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in identify_language(spark, docs, "").orderBy("doc_id").collect()] == [1, 2]


WORDS = ["".join(random.Random(i).choices("abdegiklmnoprstu", k=6)) for i in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _language string, copies int, of string, item_id int"


@pytest.fixture
def folder(spark, tmp_path):
    """Invented documents with odd rows, whose extra columns have names that the stages use."""
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(WORDS, k=n)) + " " + "".join(rng.choices("abcdefgh", k=9))
    item = " ".join(rng.choices(WORDS, k=30))
    rows = [(i, text(60), "en", "ab"[i % 2], "kept") for i in range(60)]
    rows += [(100, rows[3][1], "en", "a", "copy"), (101, f"{text(20)} {item} {text(20)}", "en", "b", "leak"), (102, None, "en", "a", "null"),
             (103, "", None, None, "empty"), (104, "12 !", "en", "a", "letterless"), (5, text(70), "en", None, "kept"), (None, text(50), None, "b", "kept")]
    docs = spark.createDataFrame([(i, t, la, s, 1, kind, 7, "x", 9) for i, t, la, s, kind in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("full", "none"):
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    gone = {"language": {"null", "empty", "letterless"}, "near duplicates": {"copy"}, "benchmark leaks": {"leak"}}
    left = {r._language for r in docs.select("_language").distinct().collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), saved(stage(spark, docs, f"{folder}/full"), "stage")
        left -= gone.get(name, set())
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {r._language for r in docs.select("_language").distinct().collect()} == left, name
        assert name == "source mix" or before - docs.count() == {"language": 3}.get(name, 1)
    assert docs.where("copies = 7 and of = 'x' and item_id = 9").count() == docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, f"{folder}/full")
    assert tokens.count() == docs.count()


def test_an_empty_table_stays_empty(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
