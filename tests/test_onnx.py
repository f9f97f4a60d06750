"""Models shipped as ONNX files run inside the inference pass."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from voxframe.operators.inference import onnx_model, predict_logits

ort = pytest.importorskip("onnxruntime")


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(number: int, value) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _value_info(name: str, dims) -> bytes:
    shape = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims)
    tensor_type = _field(1, 1) + _field(2, shape)
    return _field(1, name) + _field(2, _field(1, tensor_type))


def matmul_model(weights: np.ndarray) -> bytes:
    """ONNX bytes of y = x @ weights, written field by field for the test."""
    rows, cols = weights.shape
    init = (_field(1, rows) + _field(1, cols) + _field(2, 1) + _field(8, "w")
            + _field(9, weights.astype("<f4").tobytes()))
    node = _field(1, "x") + _field(1, "w") + _field(2, "y") + _field(4, "MatMul")
    graph = (_field(1, node) + _field(2, "readout") + _field(5, init)
             + _field(11, _value_info("x", ["frames", rows])) + _field(12, _value_info("y", ["frames", cols])))
    opset = _field(2, 13)
    return _field(1, 7) + _field(8, opset) + _field(7, graph)


def test_onnx_model_runs_in_every_task(spark):
    w = np.random.default_rng(4).standard_normal((8, 6)).astype(np.float32)
    path = os.path.join(tempfile.mkdtemp(prefix="onnx-test-"), "readout.onnx")
    with open(path, "wb") as f:
        f.write(matmul_model(w))
    rng = np.random.default_rng(5)
    rows = [(k, rng.standard_normal((1 + k % 5, 8)).astype(np.float32).tolist()) for k in range(12)]
    df = spark.createDataFrame(rows, "utt_id long, input_features array<array<float>>").repartition(3)
    got = {r.utt_id: r.logits for r in predict_logits(df, onnx_model(spark, path)).collect()}
    for k, feats in rows:
        assert np.allclose(np.asarray(got[k]), np.asarray(feats, dtype=np.float32) @ w, atol=1e-5)
