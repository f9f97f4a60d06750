"""Saved training runs, encoding with a loaded bundle, and compacted histories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voxframe.operators.audio import FeatureSettings
from voxframe.plans import jobs, training_run
from voxframe.sources.preprocessor import load_preprocessor, save_preprocessor
from voxframe.sources.tables import read_table


def test_a_run_is_replaced_as_a_whole(spark, data_dir, tmp_path, monkeypatch):
    folder, out = f"{data_dir}/sf0.1", str(tmp_path)
    first = [tuple(r) for r in jobs.prepare_training_run(spark, folder, output=out).collect()]
    rows = {r[:2]: r for r in first}
    assert len(rows) == len(first) and {r[0] for r in first} == {"corpus", "vocab", "examples", "rejected"}
    assert all(spark.read.parquet(r[5]).count() == r[2] for r in first)
    corpus = jobs.prepare_corpus_basic(spark, folder)
    assert dict(corpus.groupBy("split").count().collect()) == {r[1]: r[2] for r in first if r[0] == "corpus"}
    assert rows["vocab", ""][2:5] == (jobs.build_vocab(spark, folder).count(), None, None)
    decoded = {r.file_name: r.error for r in jobs.decode_audio(spark, folder).collect()}
    stored = corpus.where(F.col("path").isin([*decoded])).collect()
    for name, failed in (("examples", False), ("rejected", True)):
        assert sum(r[2] for r in first if r[0] == name) == sum((decoded[r.path] is not None) == failed for r in stored)
    assert sum(r[4] for r in first if r[0] == "examples") == sum(len(r.sentence) for r in stored if not decoded[r.path])

    # A second run that stops before its end leaves the first one in place.
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        def stop(*_, **__):
            raise RuntimeError("stopped")
        m.setattr(training_run, "prepare_examples", stop)
        jobs.prepare_training_run(spark, folder, output=out)
    assert [tuple(r) for r in training_run.latest_training_run(spark, out).collect()] == first
    again = {r[:2]: r for r in jobs.prepare_training_run(spark, folder, output=out).collect()}
    assert {k: r[2:5] for k, r in again.items()} == {k: r[2:5] for k, r in rows.items()}
    assert {tuple(r) for r in training_run.latest_training_run(spark, out).collect()} == {tuple(r) for r in again.values()}
    assert training_run.latest_training_run(spark, f"{out}/none") is None


def test_the_loaded_bundle_encodes_like_the_saved_one(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.1"
    got = jobs.encode_with_preprocessor(spark, folder).collect()
    lengths = {r.utt_id: r.input_length for r in jobs.example_lengths(spark, folder).collect()}
    assert got and all(r.input_length == len(r.input_features) == lengths[r.utt_id] for r in got)
    assert {len(f) for r in got for f in r.input_features} == {80}
    saved = save_preprocessor(read_table(spark, folder, "vocab"), str(tmp_path / "bundle"), FeatureSettings(feature_size=40), jobs.PHONETIC_DEVOICED)
    rows = spark.createDataFrame([(None, ([0.1, -0.2] * 500, 16000)), ("", None), ("բդգ ը", ([0.5], 8000))],
                                 "sentence string, audio struct<array: array<float>, sampling_rate: int>")
    one, other = (m.transform(rows).collect() for m in (saved, load_preprocessor(spark, str(tmp_path / "bundle"))))
    assert one == other and [r.labels if not r.labels else len(r.labels) for r in one] == [None, [], 4]
    assert [r.input_length for r in one] == [2, None, 0]
