"""The acoustic model of saved checkpoints: an attention encoder with a CTC output layer.

A checkpoint is a handful of linear modules, one table row each. Padded batches of clips
go through together; attention covers a clip's own frames only, so its scores depend
neither on the other clips nor on the padding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attention weights held at once; longer clips are worked through in runs of frames.
ATTENTION_CELLS = 8_000_000


@dataclass(frozen=True)
class AcousticModel:
    """``modules`` maps a name to its (outputs, inputs) weight and its bias."""

    modules: dict[str, tuple[np.ndarray, np.ndarray]]

    def apply(self, module: str, x: np.ndarray) -> np.ndarray:
        weight, bias = self.modules[module]
        return x @ weight.T + bias

    def _attend(self, block: str, h: np.ndarray, mask: np.ndarray) -> np.ndarray:
        q, k, v = (self.apply(f"{block}.linear_{part}", h) for part in "qkv")
        keys, out = k.transpose(0, 2, 1) / np.sqrt(k.shape[2]), np.empty_like(v)
        run = max(1, ATTENTION_CELLS // max(1, mask.size))
        for at in range(0, h.shape[1], run):
            weights = np.where(mask[:, None, :], q[:, at:at + run] @ keys, -1e30)
            weights = np.exp(weights - weights.max(axis=2, keepdims=True))
            out[:, at:at + run] = (weights @ v) / weights.sum(axis=2, keepdims=True)
        return self.apply(f"{block}.linear_out", out)

    def encode(self, frames: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Encoder output of one clip's (frames, width) array, or of a zero-padded
        (clips, frames, width) batch with its mask of real frames."""
        if frames.ndim == 2:
            return self.encode(frames[None], np.ones((1, len(frames)), dtype=bool))[0]
        h = self.apply("feature_projection", frames.astype(np.float64))
        if h.size:
            for block in sorted({m.rsplit(".", 1)[0] for m in self.modules if m.startswith("encoder.")}, key=lambda b: int(b.split(".")[1])):
                h = h + self._attend(block, h, mask)
                h = h + self.apply(f"{block}.output_dense", np.maximum(0, self.apply(f"{block}.intermediate_dense", h)))
        return h

    def __call__(self, frames: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
        """Vocabulary scores of every frame; inputs as in :meth:`encode`."""
        return self.apply("lm_head", self.encode(frames, mask))


def load_models(checkpoints: DataFrame, names: list[str] | None = None) -> dict[str, tuple[int, AcousticModel]]:
    """Step and model of every saved checkpoint, or of those named. The weights come to
    the driver: a model has to fit into every task's memory anyway."""
    rows = checkpoints if names is None else checkpoints.where(F.col("checkpoint").isin(names))
    found: dict[str, tuple[int, AcousticModel]] = {}
    for r in rows.select("checkpoint", "step", "module", "weight", "bias").toLocalIterator():
        model = found.setdefault(r.checkpoint, (r.step, AcousticModel({})))[1]
        model.modules[r.module] = np.array(r.weight, dtype=np.float64), np.array(r.bias, dtype=np.float64)
    if missing := set(names or ()) - set(found):
        raise KeyError(f"no checkpoint named {', '.join(sorted(missing))}")
    return found


def loader(function: Callable) -> Callable[[], Callable]:
    """What the inference operators take: a function that gives the model in a task."""
    return lambda: function
