"""The CTC gradient against finite differences, and data-parallel training of
the output layer on hand-built examples whose right answer is known."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_inference import VOCAB, one_hot_frames
from voxframe.operators.training import ctc_loss_and_grad, train_ctc_head
from voxframe.plans.evaluate import evaluate_checkpoints


def test_infeasible_labels_give_no_gradient():
    loss, grad = ctc_loss_and_grad(np.zeros((2, 6)), np.array([1, 1]), 5)
    assert loss == float("inf") and not grad.any()


def test_training_learns_a_readable_mapping(spark):
    blank = VOCAB.pad_id
    rng = np.random.default_rng(5)
    rows = []
    for k in range(64):
        lab = [int(x) for x in rng.integers(0, 4, size=rng.integers(1, 5))]
        path = [x for i in lab for x in (i, blank)]
        rows.append((k, one_hot_frames(path), lab))
    df = spark.createDataFrame(rows, "utt_id long, input_features array<array<float>>, labels array<int>")
    checkpoints, log = train_ctc_head(df.repartition(4), len(VOCAB), blank, total_steps=60,
                                      steps_per_round=20, eval_every=30, batch_size=8, lr=2.0, width=8)
    assert sorted(checkpoints) == [30, 60]
    assert [s for s, _, _ in log] == [20, 30, 50, 60]
    assert log[-1][1] < log[0][1]
    scores = {r.step: r for r in evaluate_checkpoints(df, checkpoints, VOCAB).collect()}
    assert scores[60].loss < scores[30].loss
    assert scores[60].cer == 0.0



def test_batched_gradient_equals_single_examples():
    from voxframe.operators.training import ctc_batch_loss_and_grad
    rng = np.random.default_rng(11)
    for _ in range(150):
        n = int(rng.integers(1, 6))
        scores = [rng.standard_normal((int(rng.integers(0, 12)), 5)) for _ in range(n)]
        labels = [rng.integers(0, 4, size=int(rng.integers(0, 6))) for _ in range(n)]
        losses, grads = ctc_batch_loss_and_grad(scores, labels, 4)
        for z, lab, loss, grad in zip(scores, labels, losses, grads):
            want_loss, want_grad = ctc_loss_and_grad(z, lab, 4)
            assert (np.isinf(want_loss) and np.isinf(loss)) or abs(loss - want_loss) < 1e-9
            assert grad.shape == want_grad.shape and np.allclose(grad, want_grad, atol=1e-12)


def test_training_repeats_whatever_the_row_order(spark):
    blank = VOCAB.pad_id
    rng = np.random.default_rng(8)
    rows = []
    for k in range(40):
        lab = [int(x) for x in rng.integers(0, 4, size=rng.integers(1, 4))]
        rows.append((k, one_hot_frames([x for i in lab for x in (i, blank)]), lab))
    schema = "utt_id long, input_features array<array<float>>, labels array<int>"
    forward = spark.createDataFrame(rows, schema).repartition(3, "utt_id")
    backward = spark.createDataFrame(rows[::-1], schema).repartition(3, "utt_id")
    runs = [train_ctc_head(df, len(VOCAB), blank, total_steps=20, steps_per_round=10, eval_every=20,
                           batch_size=4, lr=1.0, width=8)[1] for df in (forward, backward)]
    assert runs[0] == runs[1]


def test_every_example_has_one_turn_per_epoch(spark):
    from voxframe.operators.training import epoch_slice
    df = spark.range(50).withColumnRenamed("id", "utt_id")
    cuts = [0.0, 0.3, 0.9, 1.4, 3.0]
    turns = [(r.utt_id, int(t)) for a, b in zip(cuts, cuts[1:]) for r in epoch_slice(df, a, b, 1).collect()
             for t in r.turns]
    assert sorted(turns) == [(i, e) for i in range(50) for e in range(3)]


def test_training_uses_every_example_in_each_epoch(spark, monkeypatch):
    from voxframe.operators import training
    turns = Counter()

    def count_turns(examples, weights, *_):
        turns.update((r.utt_id, int(t)) for r in examples.select("utt_id", "turns").collect() for t in r.turns)
        return weights, 0.0, 0
    monkeypatch.setattr(training, "train_round", count_turns)
    frames, labels = F.array(F.array(F.lit(0.0))), F.array(F.lit(1))
    for rows, epochs in ((5003, 10), (170, 15)):
        df = spark.range(rows).select(F.col("id").alias("utt_id"), frames.alias("input_features"), labels.alias("labels"))
        turns.clear()
        train_ctc_head(df, 2, 0, steps_per_round=2000, eval_every=2000, batch_size=1, width=1, least_steps=600)
        assert turns == Counter((i, e) for i in range(rows) for e in range(epochs))
