"""The saved acoustic models against a plain version, and the jobs that run them."""

from __future__ import annotations

import numpy as np
import pytest

from voxframe.operators.acoustic import load_models
from voxframe.operators.audio import log_mel_features, parse_wav, resample
from voxframe.plans import jobs
from voxframe.sources.tables import read_table


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return load_models(read_table(spark, f"{data_dir}/sf0.01", "checkpoints"))


def _plain_scores(modules, x):
    m = {k: (np.asarray(w), np.asarray(b)) for k, (w, b) in modules.items()}
    on = lambda name, v: m[name][0] @ v + m[name][1]
    h = [on("feature_projection", f) for f in x]
    for block in ("encoder.0.", "encoder.1."):
        q, k, v = ([on(f"{block}linear_{p}", f) for f in h] for p in "qkv")
        for i in range(len(h)):
            weight = np.exp([q[i] @ k[j] / np.sqrt(128) for j in range(len(h))])
            h[i] = h[i] + on(f"{block}linear_out", sum(w * u for w, u in zip(weight, v)) / weight.sum())
        h = [f + on(f"{block}output_dense", np.maximum(0, on(f"{block}intermediate_dense", f))) for f in h]
    return np.array([on("lm_head", f) for f in h])


def test_scores_equal_a_plain_version(models, monkeypatch):
    model, rng = models["ft-s1800"][1], np.random.default_rng(1)
    clips = [rng.normal(size=(n, 160)) for n in (7, 12, 1)]
    batch, mask = np.zeros((3, 12, 160)), np.zeros((3, 12), dtype=bool)
    for i, c in enumerate(clips):
        batch[i, :len(c)], mask[i, :len(c)] = c, True
    monkeypatch.setattr("voxframe.operators.acoustic.ATTENTION_CELLS", 100)
    together = model(batch, mask)
    for i, c in enumerate(clips):
        assert np.allclose(_plain_scores(model.modules, c), model(c)) and np.allclose(model(c), together[i, :len(c)])


def test_transcripts_do_not_depend_on_the_batches(spark, data_dir, models):
    folder = f"{data_dir}/sf0.1"
    vocab = {r.id: " " if r.token == "|" else r.token for r in read_table(spark, folder, "vocab").collect()}
    one, many = ({r.file_name: r for r in jobs.transcribe_clips(spark, folder, batch_size=n).collect()} for n in (1, 16))
    files = read_table(spark, folder, "clips").collect()
    assert one == many and len(one) == len(files) and any(r.error for r in one.values())
    for f in files:
        r = one[f.path.rsplit("/", 1)[1]]
        if r.error:
            assert r.text is None and r.input_length is None
            continue
        x, rate, _ = parse_wav(bytes(f.content))
        frames = log_mel_features(resample(x, rate, 16000))
        ids = models["ft-s1800"][1](frames).argmax(axis=1) if len(frames) else []
        kept = [i for n, i in enumerate(ids) if (n == 0 or i != ids[n - 1]) and i != 33]
        assert r.input_length == len(frames) and r.text == "".join(vocab[i] for i in kept).strip()


def test_every_saved_checkpoint_is_scored(spark, data_dir):
    rows = jobs.evaluate_checkpoints(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(r.step for r in rows) == [600, 1200, 1800] and all(r.rows > 0 and r.loss is not None for r in rows)


def test_unknown_checkpoints_are_an_error(spark, data_dir):
    with pytest.raises(KeyError):
        load_models(read_table(spark, f"{data_dir}/sf0.01", "checkpoints"), ["none"])
