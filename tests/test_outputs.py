"""Saving and streaming jobs run twice with one output folder: streams resume,
histories are upserted, replaced results get a new version, nothing is deleted."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from voxframe.__main__ import main
from voxframe.plans import jobs
from voxframe.session import versions

UTTERANCE = "utt_id long, path string, sentence string, split string, locale string"
RESULT = "run string, step long, wer double, cer double, loss double, evaluated_at timestamp"
NOON = dt.datetime(2025, 1, 1, 12)


def _land(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _clip(i, sentence, split="train"):
    return i, f"{i}.wav", sentence, split, "hy-AM"


def _files(folder):
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.startswith("part-")}


def test_a_replaced_corpus_is_a_new_version(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark.createDataFrame([_clip(1, "Ա։"), _clip(2, "։")], UTTERANCE), tables, "utterances")
    assert [r.sentence for r in jobs.prepare_corpus_basic(spark, tables, output=out).collect()] == ["ա"]
    first = _files(out)
    _land(spark.createDataFrame([_clip(3, "Բ")], UTTERANCE), tables, "utterances")
    again = jobs.prepare_corpus_basic(spark, tables, output=out)
    assert sorted(r.sentence for r in again.collect()) == ["ա", "բ"]
    assert [os.path.basename(v) for v in versions(spark, out)] == ["v000001", "v000002"]
    assert first < _files(out)


def test_a_stopped_stream_goes_on_from_its_output(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark.createDataFrame([_clip(1, "ա"), _clip(1, "ա")], UTTERANCE), tables, "utterances")
    assert jobs.stream_normalize_utterances(spark, tables, output=out).count() == 1
    first = _files(out + "/corpus")
    _land(spark.createDataFrame([_clip(1, "ա"), _clip(2, "բ")], UTTERANCE), tables, "utterances")
    assert sorted(r.utt_id for r in jobs.stream_normalize_utterances(spark, tables, output=out).collect()) == [1, 2]
    assert first < _files(out + "/corpus")


@pytest.mark.parametrize("job", ["write_metrics", "stream_best_metrics"])
def test_a_history_is_upserted(spark, tmp_path, job):
    first, later, out = str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "out")
    run = getattr(jobs, job)
    _land(spark.createDataFrame([("r", 1, 0.5, None, float("nan"), NOON), ("r", 2, 0.4, 0.2, 1.0, NOON)], RESULT),
          first, "eval_history")
    run(spark, first, output=out).collect()
    new = spark.createDataFrame([("r", 2, 0.6, 0.3, 1.0, NOON + dt.timedelta(hours=1)),
                                 ("r", 1, 0.1, 0.1, 1.0, NOON - dt.timedelta(hours=1))], RESULT)
    where = later if job == "write_metrics" else first
    _land(new, where, "eval_history")
    got = [r.asDict() for r in run(spark, where, output=out).collect()]
    if job == "write_metrics":
        assert sorted((r["step"], r["wer"], r["cer"]) for r in got) == [(1, 0.5, None), (2, 0.6, 0.3)]
    else:
        assert [(r["best_wer"], r["wer_step"], r["best_cer"], r["cer_step"]) for r in got] == [(0.5, 1, 0.3, 2)]


def test_the_runner_passes_the_output_on(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark.createDataFrame([("r", 1, 0.5, 0.1, 1.0, NOON)], RESULT), tables, "eval_history")
    assert main(["write_metrics", tables, "--output", out]) == 0
    assert _files(out + "/history")
    with pytest.raises(SystemExit):
        main(["best_metrics", tables, "--output", out])
