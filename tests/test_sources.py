"""Saved vocabularies are reused when present and never silently replaced."""

from __future__ import annotations

import os
import tempfile

import pytest

from voxframe.sources import vocab_io


def test_vocabulary_is_fitted_once_then_reused(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vocab-test-"), "vocab.json")
    fits = []

    def fit():
        fits.append(1)
        return spark.createDataFrame([("|", 0), ("a", 1), ("[UNK]", 2), ("[PAD]", 3)], "token string, id int")

    first = vocab_io.load_or_fit_vocab(spark, path, fit)
    second = vocab_io.load_or_fit_vocab(spark, path, fit)
    assert fits == [1] and first == second and first.pad_id == 3


def test_unreadable_saved_vocabulary_is_an_error(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="vocab-test-"), "vocab.json")
    # A deliberately truncated vocabulary file, made up for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"|": 0, "a"')
    with pytest.raises(ValueError):
        vocab_io.load_or_fit_vocab(spark, path, lambda: None)


def test_corpus_with_locale_is_partitioned_by_locale_then_split(spark):
    from pyspark.sql import functions as F

    from voxframe.sources.corpus_io import read_saved_corpus, write_corpus

    path = os.path.join(tempfile.mkdtemp(prefix="corpus-test-"), "corpus")
    df = spark.createDataFrame([(1, "train", "hy-AM", "a"), (2, "test", "hy-AM", "b"), (3, "train", "ru", "c")],
                               "utt_id long, split string, locale string, sentence string")
    write_corpus(df, path)
    assert sorted(os.listdir(os.path.join(path, "locale=hy-AM"))) == ["split=test", "split=train"]
    back = read_saved_corpus(spark, path).where(F.col("locale") == "hy-AM")
    assert sorted(r.utt_id for r in back.collect()) == [1, 2]
