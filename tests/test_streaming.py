"""Streams end where the batch jobs start from: the same rows after all input,
also when the input arrives in several files, the query stops and restarts in
between, and repeats or conflicting rows arrive late."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voxframe.plans import jobs
from voxframe.streaming import charset as SC, corpus as C, metrics as M, scoring as S
from voxframe.streaming.sources import run_to_end, stream_table


def _folder():
    return tempfile.mkdtemp(prefix="stream-test-")


def _land(df, folder, name):
    """Add one file of rows to the table folder the stream watches."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_table_reads_a_single_stored_file(spark, sf001):
    stream = stream_table(spark, sf001, "utterances")
    assert stream.isStreaming
    out = _folder()
    run_to_end(SC.start_inventory_append(SC.new_characters(stream), out + "/inv", out + "/ck"))
    assert _rows(SC.read_inventory(spark, out + "/inv")) == _rows(jobs.char_inventory(spark, sf001))


def test_corpus_stream_resumes_without_loss_or_repeats(spark, sf001):
    utts = spark.read.parquet(f"{sf001}/utterances.parquet")
    first = utts.where(F.col("utt_id") % 3 == 0)
    second = utts.where(F.col("utt_id") % 3 == 1)
    # Late copies of clips already written in the first run, together with new clips.
    third = utts.where(F.col("utt_id") % 3 != 1)
    src, out = _folder(), _folder()
    _land(first, src, "utterances")
    _land(second, src, "utterances")

    def run():
        stream = stream_table(spark, src, "utterances", max_files_per_trigger=1)
        cleaned = C.cleaned_stream(stream, "phonetic")
        run_to_end(C.start_corpus_append(cleaned, out + "/corpus", out + "/ck"))

    run()
    _land(third, src, "utterances")
    run()
    got = C.read_corpus(spark, out + "/corpus")
    assert got.count() == got.select("utt_id").distinct().count()
    assert _rows(got) == _rows(jobs.prepare_corpus_phonetic(spark, sf001))


def test_running_scores_take_back_late_conflicts(spark):
    refs = spark.createDataFrame([(1, "a b c"), (2, "x y"), (3, "p q")], "utt_id long, sentence string")
    src, out = _folder(), _folder()
    batches = [
        [(1, "r", "a b c"), (2, "r", "x"), (1, "r", "a b c"), (9, "r", "orphan")],
        [(3, "r", None), (2, "s", "x y")],
        # A second, different hypothesis for (2, r) arrives late: the key leaves the score.
        [(2, "r", "x z"), (3, "r", None)],
        # A third version of a rejected key, and a key whose first batch already conflicts.
        [(2, "r", "x w"), (3, "s", "p"), (3, "s", "q")],
        [(3, "s", "p q"), (3, "s", "p")],
    ]
    expected = [
        {"r": (2, 1, 5)},
        {"r": (3, 3, 7), "s": (1, 0, 2)},
        {"r": (2, 2, 5), "s": (1, 0, 2)},
        {"r": (2, 2, 5), "s": (1, 0, 2)},
        {"r": (2, 2, 5), "s": (1, 0, 2)},
    ]
    for rows, want in zip(batches, expected):
        _land(spark.createDataFrame(rows, "utt_id long, run string, hyp string"), src, "transcripts")
        stream = stream_table(spark, src, "transcripts")
        # Snapshots every other micro-batch, so reads combine a snapshot with later changes.
        run_to_end(S.start_running_scores(stream, refs, out + "/scores", out + "/ck", snapshot_every=2))
        got = {r.run: (r.pairs, r.word_edits, r.ref_words) for r in S.read_scores(spark, out + "/scores").collect()}
        assert got == want
    assert sorted(n for n in os.listdir(out + "/scores/snapshots") if n[0] not in "._") == ["batch=2", "batch=4"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_running_scores_equal_batch_scores(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert _rows(jobs.stream_score_transcripts(spark, folder)) == _rows(jobs.evaluate_transcripts(spark, folder))


def test_best_metrics_follow_late_reevaluations(spark):
    src, out = _folder(), _folder()
    t = dt.datetime(2025, 10, 1)
    schema = "run string, step long, wer double, cer double, loss double, evaluated_at timestamp"
    batches = [
        [("a", 300, 0.5, 0.2, 1.0, t), ("a", 600, 0.3, None, 0.8, t + dt.timedelta(hours=1))],
        # Late and out of order: an older evaluation of step 600 changes nothing, a
        # repeat changes nothing, a newer one replaces the best.
        [("a", 600, 0.1, 0.1, 0.5, t), ("a", 300, 0.5, 0.2, 1.0, t),
         ("a", 300, 0.4, 0.15, 0.9, t + dt.timedelta(hours=3))],
        [("a", 600, 0.45, 0.3, float("nan"), t + dt.timedelta(hours=4)), ("b", 300, 0.9, 0.5, 2.0, t)],
    ]
    expected = [
        {"a": (0.3, 600, 0.2, 300, 2)},
        {"a": (0.3, 600, 0.15, 300, 2)},
        {"a": (0.4, 300, 0.15, 300, 2), "b": (0.9, 300, 0.5, 300, 1)},
    ]

    def run():
        stream = stream_table(spark, src, "eval_history")
        run_to_end(M.start_best_metrics(stream, out + "/history", out + "/best", out + "/ck"))

    for rows, want in zip(batches, expected):
        _land(spark.createDataFrame(rows, schema), src, "eval_history")
        run()
        got = {r.run: tuple(r)[1:] for r in M.read_best(spark, out + "/best").collect()}
        assert got == want
    history = M.read_metrics(spark, out + "/history")
    assert history.count() == 3


def test_inventory_stream_resumes_and_adds_only_new_characters(spark, sf001):
    utts = spark.read.parquet(f"{sf001}/utterances.parquet")
    src, out = _folder(), _folder()
    _land(utts.where(F.col("utt_id") % 2 == 0), src, "utterances")

    def run():
        stream = stream_table(spark, src, "utterances")
        run_to_end(SC.start_inventory_append(SC.new_characters(stream), out + "/inv", out + "/ck"))

    run()
    first = SC.read_inventory(spark, out + "/inv").count()
    # Half of the rows again (repeats) together with the other half.
    _land(utts.where(F.col("utt_id") % 3 == 0), src, "utterances")
    _land(utts.where(F.col("utt_id") % 2 == 1), src, "utterances")
    run()
    got = SC.read_inventory(spark, out + "/inv")
    assert got.count() >= first
    assert got.count() == got.select("split", "ch").distinct().count()
    assert _rows(got) == _rows(jobs.char_inventory(spark, sf001))
