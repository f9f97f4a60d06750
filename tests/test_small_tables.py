"""Jobs on a few rows written out by hand, each with the rows it must return. The
sentences and hypotheses are made up for the test."""

from __future__ import annotations

import pytest

from voxframe.plans import jobs
from voxframe.sources.tables import SCHEMAS

RUN = jobs.SCORED_RUN
LONG = "Դ" * 101
UTTERANCES = [  # id, split, sentence, locale; clip 1 is stored twice
    (1, "train", "Աբ։", "hy-AM"), (1, "train", "Աբ։", "hy-AM"), (2, "test", "։", "hy-AM"),
    (3, "test", "Գե", "hy-AM"), (4, "train", None, "hy-AM"), (5, "validation", "x", "ru"), (6, "other", LONG, "hy-AM")]
TABLES = {
    "utterances": [(i, split, f"{i}.wav", text, "speaker", 1, None, None, None, None, locale, None)
                   for i, split, text, locale in UTTERANCES],
    "vocab": [("[PAD]", 3), ("ա", 1), ("|", 0), ("[UNK]", 2)],
    "transcripts": [(2, RUN, "xա"), (2, RUN, "xա"), (3, RUN, "ա"), (3, RUN, None), (9, RUN, "ա"), (2, "older", "x")],
    "clips": [("clips/1.wav", bytearray(b"RIFF\0\0\0\0WAVE")), ("clips/2.wav", None)],
    "waveforms": [(1, ([0.5, -1.0], 2)), (2, ([], 2)), (3, None), (4, ([0.25, 0.25, 0.25], 2))],
}
EXPECTED = {
    "dedupe_report": [(7, 6, 1)],
    "split_counts": [("train", 2, 3), ("test", 2, 2), ("validation", 1, 1), ("other", 1, 1)],
    "cleaning_report": [("train", 2, 1, 1), ("test", 2, 1, 1), ("other", 1, 1, 0)],
    "eval_split": [(2, "test"), (3, "test")],
    "merge_splits": [(1, "train+validation", "Աբ։"), (1, "train+validation", "Աբ։"), (2, "test", "։"),
                     (3, "test", "Գե"), (4, "train+validation", None)],
    "run_summary": [(2, 2, 4, 65536)],
    "preview_sentences": [(1, "Աբ։"), (2, "։"), (3, "Գե"), (4, None), (5, "x"), (6, "Դ" * 100 + "...")],
    "list_vocab": [(0, "|", False), (1, "ա", False), (2, "[UNK]", True), (3, "[PAD]", True)],
    "validate_transcripts": [(3, RUN, "conflict", 2), (9, RUN, "orphan", 1)],
    "pair_predictions": [(2, "։", "xա")],
    "pair_duplicates": [(3, 2)],
    "union_charsets": [(c, True, c == "x") for c in "Աբ։ԳեxԴ"] + [("ա", False, True)],
    "vocab_reduction": [("ա", True, True), ("բ", True, True), ("գ", True, True), ("ե", True, False), ("է", False, True)],
    "read_audio": [("1.wav", 12, True), ("2.wav", 0, False)],
    "attach_audio": [(i, f"{i}.wav", 12 if i == 1 else None) for i in range(1, 7)],
    "audio_profile": [(2, 3, 0, 3, 5, 2.5, 1.0)],
    "filter_duration": [(1, 2, 2, 1.0), (2, 0, 2, 0.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, tables, job):
    got = [tuple(r) for r in getattr(jobs, job)(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[job], key=repr)


def test_whole_clip_rows(spark, tables):
    once = jobs.dedupe_utterances(spark, tables)
    assert sorted(r.utt_id for r in once.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.utt_id for r in jobs.read_corpus(spark, tables).collect()) == [1, 2, 3, 4]
    plain = jobs.drop_metadata(spark, tables)
    assert plain.columns == ["utt_id", "split", "path", "sentence"] and plain.count() == 7


def test_validation_is_preferred_and_only_two_splits_are_read(spark, tmp_path):
    rows = [(1, "validation", "hy-AM"), (1, "validation", "hy-AM"), (2, "test", "hy-AM"), (3, "train", "hy-AM")]
    spark.createDataFrame(rows, "utt_id long, split string, locale string").write.parquet(
        str(tmp_path / "utterances.parquet"))
    chosen = jobs.eval_split(spark, str(tmp_path))
    assert [tuple(r) for r in chosen.collect()] == [(1, "validation")]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "In(split, [test,validation])" in plan.replace("validation,test", "test,validation")
