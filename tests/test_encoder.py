"""The character encoder as a Spark ML estimator: fitting the vocabulary,
encoding, use in a pipeline, and saving and loading the bundle."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import Pipeline, PipelineModel

from voxframe.config import Profile
from voxframe.operators.audio import FeatureSettings, extract_features
from voxframe.operators.encoder import CharacterEncoder, CharacterEncoderModel
from voxframe.sources import preprocessor
from voxframe.sources.tables import read_table


def _corpus(spark):
    return spark.createDataFrame([(1, "ab c"), (2, "ca"), (3, None), (4, "ax")], "utt_id long, sentence string")


def test_fit_numbers_characters_and_transform_encodes(spark):
    df = _corpus(spark).where("utt_id < 4")
    model = CharacterEncoder(profile="basic").fit(df)
    vocab = model.getVocabulary().token_to_id
    assert sorted(vocab, key=vocab.get) == ["|", "a", "b", "c", "[UNK]", "[PAD]"]
    got = {r.utt_id: r.labels for r in model.transform(_corpus(spark)).collect()}
    assert got == {1: [1, 2, 0, 3], 2: [3, 1], 3: None, 4: [1, 4]}


def test_pipeline_and_persistence_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="encoder-test-")
    pipeline = Pipeline(stages=[CharacterEncoder(outputCol="ids", profile="phonetic")])
    fitted = pipeline.fit(_corpus(spark))
    fitted.write().overwrite().save(os.path.join(folder, "pipeline"))
    loaded = PipelineModel.load(os.path.join(folder, "pipeline"))
    want = [tuple(r) for r in fitted.transform(_corpus(spark)).orderBy("utt_id").collect()]
    assert [tuple(r) for r in loaded.transform(_corpus(spark)).orderBy("utt_id").collect()] == want
    model = loaded.stages[0]
    assert isinstance(model, CharacterEncoderModel) and model.getOutputCol() == "ids"


def test_preprocessor_bundle_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="bundle-test-")
    saved = preprocessor.save_preprocessor(read_table(spark, sf001, "vocab"), folder)
    loaded = preprocessor.load_preprocessor(spark, folder)
    assert loaded.getVocabulary() == saved.getVocabulary() and len(saved.getVocabulary()) == 34
    assert loaded.getFeatureSettings().sampling_rate == 16000
    rows = dict(preprocessor.describe(spark, loaded).collect())
    assert rows["vocab_size"] == "34" and rows["pad_token"] == "[PAD]"
    assert os.path.exists(os.path.join(folder, "vocab.json"))


def test_bundle_settings_and_own_profile_take_effect_after_loading(spark):
    vocab = spark.createDataFrame([("|", 0), ("a", 1), ("b", 2), ("[UNK]", 3), ("[PAD]", 4)], "token string, id int")
    folder = tempfile.mkdtemp(prefix="bundle-test-")
    own = Profile("own", strip_chars="!", sequences=(("x", "ab"),), word_final=(("b", "a"),))
    preprocessor.save_preprocessor(vocab, folder, FeatureSettings(feature_size=40), own)
    loaded = preprocessor.load_preprocessor(spark, folder)
    assert loaded.getProfile() == own
    texts = spark.createDataFrame([(1, "X! A")], "utt_id long, sentence string")
    assert loaded.transform(texts).first().labels == [1, 1, 0, 1]
    tone = [0.1 * (-1) ** (i // 9) for i in range(4000)]
    clip = spark.createDataFrame([(1, (tone, 8000))], "utt_id long, audio struct<array: array<float>, sampling_rate: int>")
    row = extract_features(clip, settings=loaded.getFeatureSettings()).first()
    assert row.input_length == 24 and {len(f) for f in row.input_features} == {80}
