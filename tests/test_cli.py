"""The command-line runner lists the table-level jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from voxframe.__main__ import job_names, main


def test_runner_lists_jobs_that_need_only_tables():
    names = job_names()
    assert "evaluate_transcripts" in names and "build_vocab" in names
    assert "predict_logits" in names and "evaluate_checkpoints" in names and "read_table" not in names


def test_runner_writes_a_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "vocab")
    assert main(["list_vocab", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 34


def test_runner_explains_a_plan(spark, sf001, capsys):
    assert main(["normalize_text", sf001, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out
