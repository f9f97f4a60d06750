"""A saved corpus is reused only while it is whole and its input unchanged."""

from __future__ import annotations

import glob

from voxframe.sources.corpus_io import load_or_build


def test_reuse_and_rebuild(spark, tmp_path):
    built = []

    def build(n):
        def made():
            built.append(n)
            return spark.createDataFrame([(i, "train", f"{i}.wav", f"s{n}") for i in range(5)],
                                         "utt_id long, split string, path string, sentence string")
        return made

    path = str(tmp_path / "corpus")
    ask = lambda n, state: {r.sentence for r in load_or_build(spark, path, build(n), [state]).collect()}
    assert ask(1, "a") == ask(2, "a") == {"s1"} and built == [1]
    assert ask(3, "b") == {"s3"}  # the input changed
    part = sorted(glob.glob(path + "/v*/split=train/part-*"))[-1]
    data = open(part, "rb").read()
    open(part, "wb").write(data[:len(data) // 2])
    assert ask(4, "b") == {"s4"}  # a damaged part
    (tmp_path / "corpus/v000003/_manifest.json").unlink()
    assert ask(5, "b") == {"s5"} and built == [1, 3, 4, 5]  # a write that was stopped
