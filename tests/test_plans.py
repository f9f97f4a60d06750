"""Physical plans of whole jobs: text, vocabulary and scoring stay in the JVM,
scans read only the columns and rows a job needs, and text jobs never touch
the audio tables."""

from __future__ import annotations

import re

import pytest

from voxframe.plans import jobs

PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "MapInArrow", "InPandas", "FlatMapGroups")
AUDIO_TABLES = ("clips.parquet", "waveforms.parquet", "predictions.parquet")

NATIVE_JOBS = [
    "strip_chars", "normalize_text", "drop_blank", "cleaning_report", "char_inventory",
    "vocab_reduction", "build_vocab", "encode_labels", "roundtrip_report", "wer_by_run",
    "cer_by_run", "pair_predictions", "best_metrics", "argmax_ids", "ctc_decode",
    "evaluate_predictions", "length_batches", "sample_rows", "row_at",
]
TEXT_JOBS = ["strip_chars", "normalize_text", "drop_blank", "char_inventory", "build_vocab",
             "encode_labels", "wer_by_run", "prepare_corpus_basic"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_native_jobs(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", TEXT_JOBS)
def test_text_jobs_do_not_read_audio(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [t for t in AUDIO_TABLES if t in plan]


def test_text_step_reads_two_columns(spark, sf001):
    plan = _plan(jobs.normalize_text(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<utt_id:bigint,sentence:string>"]


def test_corpus_filters_and_projection_reach_the_scan(spark, sf001):
    from voxframe.plans.prepare import prepare_corpus
    from voxframe.sources.tables import read_table
    plan = _plan(prepare_corpus(read_table(spark, sf001, "utterances"), "phonetic"))
    pushed = re.findall(r"PushedFilters: (.*)", plan)
    assert pushed and "EqualTo(locale,hy-AM)" in pushed[0] and "In(split" in pushed[0]
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)[0]
    assert "sentence" in schema and not any(c in schema for c in ("client_id", "up_votes", "accent"))


def test_scoring_aggregates_partially_before_its_shuffle(spark, sf001):
    plan = _plan(jobs.evaluate_predictions(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
