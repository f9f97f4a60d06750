"""A reusable preprocessor bundle: vocabulary, special tokens and feature settings.

The bundle is a fitted :class:`~voxframe.operators.encoder.CharacterEncoderModel`
saved with Spark ML persistence (a folder any cluster can load), plus the
model's plain ``vocab.json`` file beside it, so other data can be encoded and
featurised exactly alike by Spark jobs and by other tools.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from voxframe.config import PAD_TOKEN, UNK_TOKEN, WORD_DELIMITER, Profile
from voxframe.operators.audio import DEFAULT_FEATURES, FeatureSettings
from voxframe.operators.encoder import CharacterEncoderModel
from voxframe.session import write_text_file
from voxframe.sources.vocab_io import vocab_to_json


def save_preprocessor(vocab_df: DataFrame, path: str, features: FeatureSettings = DEFAULT_FEATURES,
                      profile: str | Profile = "phonetic") -> CharacterEncoderModel:
    """Save a bundle from a (token, id) table in a new folder; returns the saved model."""
    model = CharacterEncoderModel.from_table(vocab_df, profile=profile, features=features)
    base = path.rstrip("/")
    model.write().save(f"{base}/encoder")
    write_text_file(vocab_df.sparkSession, f"{base}/vocab.json", vocab_to_json(model.getVocabulary()))
    return model


def load_preprocessor(spark: SparkSession, path: str) -> CharacterEncoderModel:
    """Load a saved bundle; the vocabulary and its special tokens are validated."""
    model = CharacterEncoderModel.load(f"{path.rstrip('/')}/encoder")
    model.getFeatureSettings()
    model.getVocabulary()
    return model


def describe(spark: SparkSession, model: CharacterEncoderModel) -> DataFrame:
    """The bundle as (name, value) rows."""
    vocab = model.getVocabulary()
    rows = [("word_delimiter_token", WORD_DELIMITER), ("unk_token", UNK_TOKEN), ("pad_token", PAD_TOKEN),
            ("profile", model.getOrDefault(model.profile)), ("vocab_size", str(len(vocab))), ("vocab", vocab_to_json(vocab))]
    rows += [(f"features.{k}", json.dumps(v)) for k, v in asdict(model.getFeatureSettings()).items()]
    return spark.createDataFrame(rows, "name string, value string")
