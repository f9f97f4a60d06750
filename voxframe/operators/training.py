"""Data-parallel training of a CTC output layer.

The trained model is a linear read-out from feature frames (optionally passed
through a frozen encoder you supply) to vocabulary scores. Training runs in
rounds, each one Spark job: every task takes the current weights, runs
mini-batch SGD over its share of the round's examples as they stream in, and emits
its weights with its example count; the weights are then averaged, weighted by
examples (parameter averaging, Zinkevich et al., NIPS 2010; McMahan et al.,
AISTATS 2017). Each Arrow batch is cut into mini-batches of similar length, so the
CTC recursions of a mini-batch run together with little padding. The driver
receives one model-sized vector per round, whatever the number of tasks. The
turns of the examples follow from their ids, so a rerun with the same seed and
number of cores repeats the same updates.

The CTC gradient follows Graves et al., ICML 2006: forward and backward
variables in log space give each frame's posterior over symbols, and the
gradient of the loss with respect to the unnormalised scores is the softmax
minus that posterior.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.config import LABEL_IGNORE
from voxframe.operators.ctc import ctc_forward, length_grouped_batches, logsumexp3
from voxframe.operators.layout import cores

ROUND_SCHEMA = "weights array<double>, examples long, loss double, infeasible long"


def ctc_batch_loss_and_grad(scores: list, labels: list, blank: int):
    """Losses of a batch and their gradients with respect to the scores.

    The forward part is :func:`voxframe.operators.ctc.ctc_forward`; the backward
    recursion runs over the same padded arrays. Examples no alignment fits have an
    infinite loss and a gradient of zero.
    """
    f = ctc_forward(scores, labels, blank)
    grads = [np.zeros_like(np.asarray(z, dtype=np.float64)) for z in scores]
    if not f.live:
        return f.losses, grads
    m, big_t, big_s = f.alpha.shape
    rows, last = np.arange(m), f.frames - 1
    ninf = np.full((m, 2), -np.inf)
    can_enter = np.concatenate((f.skip[:, 2:], np.zeros((m, 2), dtype=bool)), axis=1)[:, :big_s]
    # beta[j, t, s]: log-probability of the rest of the path after frame t, given state s at t.
    start = np.full((m, big_s), -np.inf)
    start[rows, f.states - 1] = 0.0
    start[rows[f.states > 1], f.states[f.states > 1] - 2] = 0.0
    beta = np.full((m, big_t, big_s), -np.inf)
    beta[:, big_t - 1] = np.where((last == big_t - 1)[:, None], start, -np.inf)
    for t in range(big_t - 2, -1, -1):
        nxt = beta[:, t + 1] + f.emit[:, t + 1]
        one = np.concatenate((nxt[:, 1:], ninf[:, :1]), axis=1)
        two = np.where(can_enter, np.concatenate((nxt[:, 2:], ninf), axis=1)[:, :big_s], -np.inf)
        step = logsumexp3(nxt, one, two)
        beta[:, t] = np.where((t == last)[:, None], start, np.where((t < last)[:, None], step, -np.inf))
    for j, b in enumerate(f.live):
        if not np.isfinite(f.total[j]):
            continue
        fb, sb = f.frames[j], f.states[j]
        occupancy = np.exp(f.alpha[j, :fb, :sb] + beta[j, :fb, :sb] - f.total[j])
        posterior = np.zeros((fb, f.logp.shape[2]))
        np.add.at(posterior.T, f.ext[j, :sb], occupancy.T)
        grads[b] = np.exp(f.logp[j, :fb]) - posterior
    return f.losses, grads


def ctc_loss_and_grad(scores: np.ndarray, labels: np.ndarray, blank: int):
    """:func:`ctc_batch_loss_and_grad` for one example."""
    losses, grads = ctc_batch_loss_and_grad([scores], [labels], blank)
    return losses[0], grads[0]


def _local_sgd(weights: np.ndarray, width: int, symbols: int, batch_size: int, lr: float, blank: int,
               encoder: Callable | None):
    """The pandas function of one training round (see :func:`train_round`)."""
    def run(frames_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder() if encoder is not None else None
        w = weights[: width * symbols].reshape(width, symbols).copy()
        b = weights[width * symbols:].copy()
        loss_sum, infeasible, seen = 0.0, 0, 0
        for pdf in frames_iter:
            xs = [np.asarray(v, dtype=np.float64).reshape(n, -1) for v, n in zip(pdf["values"], pdf["frames"])]
            xs = [encode(x) for x in xs] if encode is not None else xs
            ys = [np.asarray(lab, dtype=np.int64) for lab in pdf["labels"]]
            seen += len(xs)
            for pick in length_grouped_batches([len(x) for x in xs], batch_size):
                gw, gb, frames = np.zeros_like(w), np.zeros_like(b), 0
                losses, grads = ctc_batch_loss_and_grad([xs[i] @ w + b for i in pick], [ys[i] for i in pick], blank)
                for i, loss, g in zip(pick, losses, grads):
                    if not np.isfinite(loss):
                        infeasible += 1
                        continue
                    loss_sum += loss / max(1, int(np.count_nonzero(ys[i] != LABEL_IGNORE)))
                    gw += xs[i].T @ g
                    gb += g.sum(axis=0)
                    frames += len(xs[i])
                if frames:
                    w -= lr * gw / frames
                    b -= lr * gb / frames
        if seen:
            yield pd.DataFrame({"weights": [np.concatenate([w.ravel(), b]).tolist()], "examples": [seen],
                                "loss": [loss_sum / max(1, seen - infeasible)], "infeasible": [infeasible]})
    return run


def epoch_slice(examples: DataFrame, start: float, end: float, seed: int, key: str = "utt_id") -> DataFrame:
    """The examples whose turn comes between two points in time, counted in epochs.

    In every epoch each example has one turn, at a place that its key and the epoch
    decide. So consecutive slices use every example exactly once per epoch, whether
    a slice is a small part of an epoch or several of them. Adds ``turns``, never empty.
    """
    epochs = F.array(*[F.lit(e) for e in range(math.floor(start), math.ceil(end))])
    turns = F.transform(epochs, lambda e: e + F.pmod(F.xxhash64(key, e, F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30))
    turns = F.filter(turns, lambda t: (t >= F.lit(start)) & (t < F.lit(end)))
    return examples.withColumn("turns", turns).where(F.size("turns") > 0)


def train_round(examples: DataFrame, weights: np.ndarray, width: int, symbols: int, batch_size: int,
                lr: float, blank: int, tasks: int, encoder: Callable | None = None):
    """One round: local SGD in every task over its share of a slice, then the average
    weighted by examples. A task holds one Arrow batch of examples at a time.

    Returns (new weights, mean local training loss per label, infeasible examples seen).
    """
    # An example moves once, as one flat array, and is repeated for its turns where it arrives.
    flat = examples.select("utt_id", "turns", F.flatten("input_features").alias("values"),
                           F.size("input_features").alias("frames"), "labels")
    shares = (flat.repartition(tasks, "utt_id").withColumn("turn", F.explode("turns"))
              .sortWithinPartitions("turn", "utt_id"))
    per_task = shares.select("values", "frames", "labels").mapInPandas(
        _local_sgd(weights, width, symbols, batch_size, lr, blank, encoder), ROUND_SCHEMA)
    mean = Summarizer.mean(array_to_vector("weights"), F.col("examples").cast("double"))
    rows = per_task.groupBy(F.lit(1)).agg(
        mean.alias("w"), (F.sum(F.col("loss") * F.col("examples")) / F.sum("examples")).alias("loss"),
        F.sum("infeasible").alias("infeasible")).collect()
    if not rows:
        return weights, float("nan"), 0
    return rows[0].w.toArray(), float(rows[0].loss), int(rows[0].infeasible)


def linear_head(weights: np.ndarray, width: int, symbols: int, encoder: Callable | None = None):
    """A loader of the read-out with the given weights (for inference and scoring)."""
    w = np.asarray(weights[: width * symbols], dtype=np.float32).reshape(width, symbols)
    b = np.asarray(weights[width * symbols:], dtype=np.float32)

    def load():
        encode = encoder() if encoder is not None else None

        def model(frames: np.ndarray) -> np.ndarray:
            if frames.size == 0:
                return np.zeros((0, symbols), dtype=np.float32)
            x = encode(frames) if encode is not None else frames
            return x @ w + b
        return model
    return load


def train_ctc_head(examples: DataFrame, symbols: int, blank: int, total_steps: int | None = None,
                   steps_per_round: int = 100, eval_every: int = 300, batch_size: int = 8,
                   lr: float = 0.5, seed: int = 42, width: int | None = None,
                   encoder: Callable | None = None, epochs: int = 10, least_steps: int = 0):
    """Train the read-out; returns ({step: loader} at every ``eval_every`` steps
    and at the end, [(step, mean training loss per label, infeasible examples)]
    per round).
    A round ends early when it reaches an evaluation step.

    A step is one mini-batch in every task. Each round takes as many examples as its
    steps need, going on where the last one stopped, so every example is used once
    per epoch. Training takes ``epochs`` whole epochs, or as many more as make up
    ``least_steps`` steps; ``total_steps``, when given, sets the number of steps instead.
    Examples without features or labels are left out.

    ``examples`` holds ``utt_id``, ``input_features`` and ``labels`` and should be saved
    (or checkpointed) first, since every round reads it again. ``width`` is the
    width of the encoder's output (default: the feature width, 160).
    """
    width = width or 160
    weights = np.zeros(width * symbols + symbols)
    checkpoints, log = {}, []
    examples = examples.where((F.size("input_features") > 0) & F.col("labels").isNotNull())
    rows, tasks = examples.count(), cores(examples)
    per_step = tasks * batch_size / max(1, rows)
    last = math.inf
    if total_steps is None:
        last = max(epochs, math.ceil(least_steps * per_step))
        total_steps = math.ceil(last / per_step)
    step = 0
    while step < total_steps:
        next_eval = (step // eval_every + 1) * eval_every
        n = min(steps_per_round, total_steps - step, next_eval - step)
        start, end = (min(at * per_step, last) for at in (step, step + n))
        weights, loss, infeasible = train_round(epoch_slice(examples, start, end, seed), weights, width, symbols,
                                                batch_size, lr, blank, tasks, encoder)
        step += n
        log.append((step, loss, infeasible))
        if step % eval_every == 0 or step == total_steps:
            checkpoints[step] = linear_head(weights.copy(), width, symbols, encoder)
    return checkpoints, log
