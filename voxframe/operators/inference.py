"""Batch inference with a user-supplied acoustic model.

The model is loaded once per task (not per row or per batch) by the iterator
form of a pandas function, and applied to Arrow batches of examples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators.ctc import ctc_losses, length_grouped_batches, real_labels

LOGITS_TYPE = "array<array<float>>"


def _as_frames(features) -> np.ndarray:
    if features is None or len(features) == 0:
        return np.zeros((0, 0), dtype=np.float32)
    return np.stack([np.asarray(f, dtype=np.float32) for f in features])


def _batched_scores(model: Callable, frames: list, batch_size: int) -> list:
    """Scores of several examples from padded calls of the model, similar lengths together."""
    out = [None] * len(frames)
    for pick in length_grouped_batches([len(f) for f in frames], batch_size):
        lengths = np.array([len(frames[i]) for i in pick])
        mask = np.arange(lengths.max())[None, :] < lengths[:, None]
        padded = np.zeros((*mask.shape, max(frames[i].shape[1] for i in pick)), dtype=np.float32)
        for row, i in enumerate(pick):
            padded[row, : lengths[row], : frames[i].shape[1]] = frames[i]
        scores = np.asarray(model(padded, mask)) if lengths.max() else padded
        for row, i in enumerate(pick):
            out[i] = scores[row, : lengths[row]]
    return out


def _scores(model: Callable, frames: list, batch_size: int | None) -> list:
    return _batched_scores(model, frames, batch_size) if batch_size else [np.asarray(model(f)) for f in frames]


def frame_ids_column(features: Column | str, load_model: Callable[[], Callable], batch_size: int | None = None) -> Column:
    """Per row, the best id of every frame (the first wins a tie); null features give null.
    Models are as in :func:`logits_column`, but the wide scores never leave the Python worker."""
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for s in batches:
            scores = iter(_scores(model, [_as_frames(f) for f in s if f is not None and len(f)], batch_size))
            yield pd.Series([None if f is None else next(scores).argmax(axis=1).tolist() if len(f) else [] for f in s], dtype=object)

    return run(F.col(features) if isinstance(features, str) else features)


def logits_column(features: Column | str, load_model: Callable[[], Callable],
                  batch_size: int | None = None) -> Column:
    """Per row, the model's frame scores for its feature frames; null features give null.

    ``load_model()`` returns a function from a (frames, width) array to a
    (frames', vocabulary) array of scores. With ``batch_size``, it returns a function of
    up to that many examples at once: from a zero-padded (examples, frames, width) array
    and its (examples, frames) mask, true at real frames, to one score row per frame.
    """
    @F.pandas_udf(LOGITS_TYPE)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for s in batches:
            frames = [_as_frames(f) for f in s if f is not None]
            scores = iter(_scores(model, frames, batch_size))
            yield pd.Series([None if f is None else list(next(scores).astype(np.float32)) for f in s], dtype=object)

    return run(F.col(features) if isinstance(features, str) else features)


def predict_logits(df: DataFrame, load_model: Callable[[], Callable], features: str = "input_features",
                   out: str = "logits", drop_features: bool = True, batch_size: int | None = None) -> DataFrame:
    """Add the model's per-frame scores for each example (see :func:`logits_column`)."""
    res = df.withColumn(out, logits_column(features, load_model, batch_size))
    return res.drop(features) if drop_features else res


CHECKPOINT_OUTPUTS = "array<struct<step: bigint, ids: array<int>, loss: double, label_count: int>>"


def checkpoint_outputs_column(features: Column | str, labels: Column | str, checkpoints: dict,
                              blank: int, batch_size: int | None = None) -> Column:
    """Every checkpoint's verdict on each example, from one pass over the features.

    ``checkpoints`` maps a training step to a model loader as in
    :func:`logits_column`. Per example and step, the result holds the best id
    of each frame (the first wins a tie) and the CTC loss of the example's
    labels (-100 ignored) with the number of real labels. The frame scores are
    reduced where they are computed, so only ids and numbers leave the Python
    worker; the models are loaded once per task.
    """
    steps = sorted(checkpoints)

    @F.pandas_udf(CHECKPOINT_OUTPUTS)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        models = [(s, checkpoints[s]()) for s in steps]
        for feats, labs in batches:
            kept = [i for i, f in enumerate(feats) if f is not None]
            frames, real = [_as_frames(feats[i]) for i in kept], [real_labels(labs[i]) for i in kept]
            out = [None if f is None else [] for f in feats]
            for step, model in models:
                scores = iter(_scores(model, [f for f in frames if len(f)], batch_size))
                scores = [next(scores).astype(np.float64) if len(f) else np.zeros((0, 1)) for f in frames]
                for i, z, lab, loss in zip(kept, scores, real, ctc_losses(scores, real, blank)):
                    out[i].append({"step": int(step), "ids": z.argmax(axis=1).astype(np.int32).tolist(),
                                   "loss": loss, "label_count": len(lab)})
            yield pd.Series(out)

    col = (lambda c: F.col(c) if isinstance(c, str) else c)
    return run(col(features), col(labels))


def onnx_model(spark, path: str, input_name: str | None = None):
    """A loader (for :func:`logits_column` and checkpoint scoring) of an ONNX
    model that maps a (frames, width) float32 array to (frames, vocabulary) scores.

    The file is shipped to every executor once with ``SparkContext.addFile``,
    and each task opens it with ONNX Runtime from its local copy. Needs the
    ``onnxruntime`` package on the executors.
    """
    import os

    from pyspark import SparkFiles

    spark.sparkContext.addFile(path)
    name = os.path.basename(path.rstrip("/"))

    def load():
        try:
            import onnxruntime as ort
        except ImportError as e:
            raise ImportError("onnx_model needs the onnxruntime package on the executors") from e
        session = ort.InferenceSession(SparkFiles.get(name), providers=["CPUExecutionProvider"])
        feed = input_name or session.get_inputs()[0].name

        def model(frames: np.ndarray) -> np.ndarray:
            return session.run(None, {feed: np.ascontiguousarray(frames, dtype=np.float32)})[0]
        return model
    return load
