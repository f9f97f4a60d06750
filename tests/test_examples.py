"""Training examples from clips and padded batches, on hand-built clips whose
frame counts and labels are known."""

from __future__ import annotations

import math

import numpy as np

from tests.test_audio import wav_bytes
from voxframe.functions.labels import Vocabulary
from voxframe.operators import audio as A
from voxframe.plans.examples import collate_batches, prepare_examples

VOCAB = Vocabulary({"|": 0, "a": 1, "b": 2, "c": 3, "[UNK]": 4, "[PAD]": 5})


def tone(seconds, rate, freq=440.0):
    t = np.arange(int(seconds * rate)) / rate
    return (0.3 * np.sin(2 * np.pi * freq * t) * 32767).astype("<i2").tobytes()


def expected_length(n_samples_16k):
    return math.ceil(A.frame_count(n_samples_16k) / 2)


def test_examples_join_decode_and_encode(spark):
    corpus = spark.createDataFrame([
        (1, "train", "hy-AM_1.wav", "ab c"),
        (2, "test", "hy-AM_2.wav", "ca"),
        (3, "train", "hy-AM_3.wav", "abc"),      # its clip is broken
        (4, "train", "hy-AM_4.wav", "a"),        # no clip at all
    ], "utt_id long, split string, path string, sentence string")
    base = "s3a://made-up-bucket/clips/"
    clips = spark.createDataFrame([
        (base + "hy-AM_1.wav", wav_bytes(tone(1.0, 16000), 16000)),
        (base + "hy-AM_2.wav", wav_bytes(tone(0.5, 48000), 48000)),
        # A truncated header, made up for the test.
        (base + "hy-AM_3.wav", b"RIFF\x00\x00"),
        (base + "hy-AM_9.wav", wav_bytes(tone(0.2, 16000), 16000)),
    ], "path string, content binary")
    got = {r.utt_id: r for r in prepare_examples(corpus, clips, VOCAB, partitions=3).collect()}
    assert set(got) == {1, 2}
    assert got[1].labels == [1, 2, 0, 3] and got[2].labels == [3, 1]
    assert got[1].input_length == expected_length(16000) == len(got[1].input_features)
    assert got[2].input_length == expected_length(8000)
    assert all(len(frame) == 160 for frame in got[1].input_features)


def test_collated_batches_are_padded_and_cover_each_clip_once(spark):
    rng = np.random.default_rng(2)
    waves, corpus = [], []
    for k in range(30):
        n = int(rng.integers(300, 9000))
        audio = rng.uniform(-0.5, 0.5, n).astype(np.float32).tolist()
        waves.append((k, (audio, 16000)))
        corpus.append((k, "train" if k % 3 else "test", "abc"[: 1 + k % 3] + " " + "b" * (k % 4)))
    waveforms = spark.createDataFrame(waves, "utt_id long, audio struct<array: array<float>, sampling_rate: int>")
    corpus_df = spark.createDataFrame(corpus, "utt_id long, split string, sentence string")
    rows = collate_batches(waveforms, corpus_df, VOCAB, batch_size=4, partitions=3).collect()
    seen = [u for r in rows for u in r.utt_ids]
    assert sorted(seen) == list(range(30))
    lengths = {k: expected_length(len(a)) for k, (a, _) in waves}
    for r in rows:
        assert len(r.utt_ids) <= 4
        frames = {len(f) for f in r.input_features}
        assert len(frames) == 1 and frames.pop() == max(lengths[u] for u in r.utt_ids)
        assert [sum(m) for m in r.attention_mask] == [lengths[u] for u in r.utt_ids]
        assert [lengths[u] for u in r.utt_ids] == sorted((lengths[u] for u in r.utt_ids), reverse=True)
        widths = {len(lab) for lab in r.labels}
        assert len(widths) == 1
        for u, lab in zip(r.utt_ids, r.labels):
            real = [x for x in lab if x != -100]
            assert len(real) == len(corpus[u][2])


def test_corpus_preparation_resamples_audio_it_carries(spark):
    from voxframe.plans.prepare import prepare_corpus

    rows = [(1, "train", "hy-AM_1.wav", "Ա, բ", "hy-AM", ([0.1] * 800, 8000)),
            (2, "test", "hy-AM_2.wav", "…։", "hy-AM", ([0.2] * 160, 16000)),
            (3, "train", "hy-AM_3.wav", "գ", "ru", ([0.3] * 10, 8000))]
    df = spark.createDataFrame(rows, "utt_id long, split string, path string, sentence string, locale string, "
                                     "audio struct<array: array<float>, sampling_rate: int>")
    got = {r.utt_id: r for r in prepare_corpus(df, "basic").collect()}
    assert set(got) == {1}
    assert got[1].sentence == "ա բ" and got[1].audio.sampling_rate == 16000 and len(got[1].audio.array) == 1600
