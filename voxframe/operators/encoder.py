"""Encoding of text and audio as a Spark ML estimator and model.

``CharacterEncoder`` fits the character vocabulary of a text column under a
normalisation profile; the fitted ``CharacterEncoderModel`` turns text into
label ids with native expressions. The model carries its vocabulary, profile
and feature-extractor settings as parameters, so ``model.write().save(path)``
and ``CharacterEncoderModel.load(path)`` move one reusable bundle between jobs
and clusters, and both stages fit into a ``pyspark.ml.Pipeline``.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.config import Profile, get_profile
from voxframe.functions.labels import Vocabulary, encode_labels, vocabulary_from_table
from voxframe.functions.text import normalize_text
from voxframe.operators.audio import DEFAULT_FEATURES, FeatureSettings, extract_features
from voxframe.operators.vocab import build_vocab
from voxframe.sources.vocab_io import parse_vocab_json, vocab_to_json


def _profile_text(profile: str | Profile) -> str:
    """A preset's name, or all settings of a profile of your own, as a parameter keeps them."""
    return profile if isinstance(profile, str) else json.dumps(asdict(profile), ensure_ascii=False)


def _as_tuples(value):
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


class _EncoderParams(HasInputCol, HasOutputCol):
    profile = Param(Params._dummy(), "profile", "text normalisation before encoding: a preset's name, or a profile as JSON",
                    typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="sentence", outputCol="labels", profile="phonetic")

    def getProfile(self) -> Profile:
        text = self.getOrDefault(self.profile)
        if not text.startswith("{"):
            return get_profile(text)
        return Profile(**{k: _as_tuples(v) for k, v in json.loads(text).items()})


class CharacterEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the vocabulary of the normalised text (all rows, nulls ignored)."""

    def __init__(self, inputCol: str = "sentence", outputCol: str = "labels",
                 profile: str | Profile = "phonetic"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, profile=_profile_text(profile))

    def _fit(self, dataset: DataFrame) -> CharacterEncoderModel:
        text = normalize_text(self.getInputCol(), self.getProfile())
        cleaned = dataset.select(text.alias("_text")).where(F.col("_text").isNotNull())
        vocab = vocabulary_from_table(build_vocab(cleaned, "_text"))
        return CharacterEncoderModel.of(vocab, self.getInputCol(), self.getOutputCol(), self.getProfile())


class CharacterEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes normalised text with a fixed vocabulary and, where the table has a column
    ``audioCol`` of decoded audio, its features under the model's settings."""

    audioCol = Param(Params._dummy(), "audioCol", "column of decoded audio that becomes input_features and input_length",
                     typeConverter=TypeConverters.toString)

    vocabulary = Param(Params._dummy(), "vocabulary", "token to id, as a JSON object",
                       typeConverter=TypeConverters.toString)
    featureSettings = Param(Params._dummy(), "featureSettings",
                            "settings of the feature extractor used with this vocabulary, as JSON",
                            typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featureSettings="{}", audioCol="audio")

    @classmethod
    def of(cls, vocab: Vocabulary, inputCol: str = "sentence", outputCol: str = "labels",
           profile: str | Profile = "phonetic", features: FeatureSettings = DEFAULT_FEATURES) -> CharacterEncoderModel:
        model = cls()
        model._set(inputCol=inputCol, outputCol=outputCol, profile=_profile_text(profile),
                   vocabulary=vocab_to_json(vocab), featureSettings=json.dumps(asdict(features), sort_keys=True))
        return model

    @classmethod
    def from_table(cls, vocab_df: DataFrame, **kwargs) -> CharacterEncoderModel:
        """A model from a saved (token, id) vocabulary table."""
        return cls.of(vocabulary_from_table(vocab_df), **kwargs)

    def getVocabulary(self) -> Vocabulary:
        return parse_vocab_json(self.getOrDefault(self.vocabulary))

    def getFeatureSettings(self) -> FeatureSettings:
        return FeatureSettings(**json.loads(self.getOrDefault(self.featureSettings)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = normalize_text(self.getInputCol(), self.getProfile())
        encoded = dataset.withColumn(self.getOutputCol(), encode_labels(text, self.getVocabulary()))
        audio = self.getOrDefault(self.audioCol)
        return extract_features(encoded, audio, self.getFeatureSettings(), drop_audio=False) if audio in dataset.columns else encoded
