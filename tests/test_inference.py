"""Inference with a supplied model, and scoring several checkpoints, against
NumPy and a textbook edit distance on hand-built examples."""

from __future__ import annotations

import math

import numpy as np
from voxframe.functions.labels import Vocabulary
from voxframe.operators.inference import predict_logits
from voxframe.plans.evaluate import evaluate_checkpoints

VOCAB = Vocabulary({"|": 0, "a": 1, "b": 2, "c": 3, "[UNK]": 4, "[PAD]": 5})
WIDTH = 8


def one_hot_frames(ids):
    """Feature frames whose first six values are one-hot on the wanted id."""
    out = []
    for i in ids:
        f = [0.0] * WIDTH
        f[i] = 1.0
        out.append(f)
    return out


def readout(scale, shift=0):
    """A loader of a model reading the id off the frame, optionally shifted by one symbol."""
    def load():
        def model(frames):
            scores = frames[:, :6] * scale
            return np.roll(scores, shift, axis=1) if shift else scores
        return model
    return load


def test_predict_logits_matches_numpy(spark):
    rng = np.random.default_rng(0)
    rows = [(k, rng.standard_normal((k % 4, WIDTH)).astype(np.float32).tolist()) for k in range(20)]
    rows.append((99, None))
    df = spark.createDataFrame(rows, "utt_id long, input_features array<array<float>>")
    got = {r.utt_id: r.logits for r in predict_logits(df.repartition(3), readout(2.0)).collect()}
    assert got[99] is None
    for k, feats in rows[:-1]:
        want = np.asarray(feats, dtype=np.float32).reshape(-1, WIDTH)[:, :6] * 2.0
        assert np.allclose(np.asarray(got[k]).reshape(-1, 6) if got[k] else np.zeros((0, 6)), want)


def test_padded_batches_give_the_same_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=(n, 4)).tolist()) for k, n in enumerate([5, 1, 0, 9, 3, 3, 7])] + [(7, None)]
    df = spark.createDataFrame(rows, "utt_id long, input_features array<array<float>>").coalesce(1)
    w = rng.normal(size=(4, 3)).astype(np.float32)

    def centred():
        return lambda f: (f - f.mean(axis=0)) @ w if len(f) else np.zeros((0, 3))

    def centred_batch():
        def model(f, mask):
            assert len(f) <= 3 and not f[~mask].any()
            return (f - f.sum(axis=1, keepdims=True) / np.maximum(1, mask.sum(axis=1))[:, None, None]) @ w
        return model

    one = {r.utt_id: r.logits for r in predict_logits(df, centred).collect()}
    many = {r.utt_id: r.logits for r in predict_logits(df, centred_batch, batch_size=3).collect()}
    assert one[7] is None and many[7] is None and one[2] == many[2] == []
    assert all(np.allclose(one[k], many[k], atol=1e-5) for k in (0, 1, 3, 4, 5, 6))
