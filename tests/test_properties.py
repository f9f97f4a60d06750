"""Properties over generated inputs: label round trips, results that do not
depend on partitioning, WAV decoding, resampled lengths and CTC gradients."""

from __future__ import annotations

import io
import wave

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxframe.functions import labels as L
from voxframe.operators import audio as A
from voxframe.operators import batching as B
from voxframe.operators import sampling as S
from voxframe.operators.positions import with_position
from voxframe.operators.training import ctc_loss_and_grad

VOCAB = L.Vocabulary({"|": 0, "a": 1, "b": 2, "ա": 3, "[UNK]": 4, "[PAD]": 5})
SPARK_SETTINGS = settings(max_examples=8, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

texts = st.lists(st.text(alphabet="ab ա", max_size=12), min_size=1, max_size=20)


@SPARK_SETTINGS
@given(texts)
def test_encode_then_decode_gives_trimmed_text(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "k int, t string")
    got = df.select("k", L.decode_labels(L.encode_labels("t", VOCAB), VOCAB).alias("d")).collect()
    for r in got:
        assert r.d == batch[r.k].strip(" ")


rows = st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 40)), min_size=1, max_size=120,
                unique_by=lambda r: r[0])


@SPARK_SETTINGS
@given(rows, st.integers(1, 9), st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, data, p1, p2):
    df = spark.createDataFrame(data, "utt_id long, length int")
    a, b = df.repartition(p1), df.repartition(p2)

    def same(f):
        assert sorted(map(tuple, f(a).collect())) == sorted(map(tuple, f(b).collect()))

    same(lambda d: B.length_batches(d, 8, 42))
    same(lambda d: S.sample_rows(d, 10, 3))
    same(lambda d: S.sample_with_replacement(d, 15, 3))
    same(lambda d: with_position(d, "utt_id", partitions=p1))
    plan = B.length_batches(a, 8, 42).collect()
    sizes = {}
    for r in plan:
        sizes[(r.bucket, r.batch)] = sizes.get((r.bucket, r.batch), 0) + 1
    assert len(plan) == len(data) and max(sizes.values()) <= 8


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(-32768, 32767), min_size=0, max_size=400), st.integers(1, 2),
       st.sampled_from([8000, 16000, 44100]))
def test_pcm_wav_round_trip(samples, channels, rate):
    samples = samples[: len(samples) // channels * channels]
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.asarray(samples, dtype="<i2").tobytes())
    mono, got_rate, got_channels = A.parse_wav(buf.getvalue())
    want = np.asarray(samples, dtype=np.float64).reshape(-1, channels).mean(axis=1) / 32768.0
    assert got_rate == rate and got_channels == channels
    assert np.allclose(mono, want)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 5000), st.sampled_from([8000, 16000, 22050, 44100, 48000]),
       st.sampled_from([8000, 16000, 22050]))
def test_resampled_length(n, source, target):
    out = A.resample(np.zeros(n), source, target)
    assert len(out) == (n if source == target else -(-n * target // source))


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 12), st.lists(st.integers(0, 3), max_size=5), st.integers(0, 10**6))
def test_ctc_gradient_rows_sum_to_zero(frames, labels, seed):
    z = np.random.default_rng(seed).standard_normal((frames, 5))
    loss, grad = ctc_loss_and_grad(z, np.array(labels), 4)
    if np.isfinite(loss):
        assert loss >= 0 and np.allclose(grad.sum(axis=1), 0.0)
    else:
        assert not grad.any()


def test_no_column_is_lost_by_positions(spark):
    df = spark.range(50).select(F.col("id").alias("utt_id"), (F.col("id") % 7).alias("x"))
    got = with_position(df, "utt_id", partitions=3)
    assert set(got.columns) == {"utt_id", "x", "position"}
