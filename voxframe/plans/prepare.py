"""Corpus preparation: load, project, clean, filter and save under a profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.config import get_profile
from voxframe.functions.text import normalize_text
from voxframe.operators.corpus import cleaning_report, dedupe, drop_blank, merge_splits, select_splits
from voxframe.operators.vocab import build_vocab
from voxframe.sources.corpus_io import read_saved_corpus, write_corpus

CORPUS_COLUMNS = ("utt_id", "split", "path", "sentence")
CORPUS_SCHEMA = "utt_id bigint, path string, sentence string, split string"


def prepare_corpus(utterances: DataFrame, profile="basic", language: str = "hy-AM",
                   splits=None) -> DataFrame:
    """Clean a clip table under a profile.

    Steps: keep one language and the profile's splits (pushed to the scan), keep
    only the corpus columns (metadata never leaves the scan), keep each clip
    once, normalise the sentence, drop blank results when the profile says so,
    and merge train and validation when the profile says so. A decoded
    ``audio`` column, when present, is kept and resampled to 16 kHz.
    """
    p = get_profile(profile)
    audio = ["audio"] if "audio" in utterances.columns else []
    df = select_splits(utterances, splits or p.splits, language).select(*CORPUS_COLUMNS, *audio)
    df = dedupe(df, "utt_id").withColumn("sentence", normalize_text("sentence", p))
    if p.drop_blank:
        df = drop_blank(df)
    if p.merge_train_validation:
        df = merge_splits(df)
    if audio:
        # Decoded audio, when the table carries it, is brought to the model's rate
        # after the filters, so only kept clips reach the Python pass.
        from voxframe.operators.audio import resample_audio
        df = resample_audio(df)
    return df


def prepare_and_save(utterances: DataFrame, path: str, profile="basic", language: str = "hy-AM",
                     splits=None, report_path: str | None = None) -> DataFrame:
    """Prepare a corpus, save it partitioned by split and return the saved copy.

    When ``report_path`` is given, the per-split counts before and after the
    blank filter are saved there too.
    """
    p = get_profile(profile)
    corpus = prepare_corpus(utterances, p, language, splits)
    write_corpus(corpus, path)
    if report_path is not None:
        src = dedupe(select_splits(utterances, splits or p.splits, language)
                     .select("utt_id", "split", "sentence"), "utt_id")
        cleaning_report(src, p).write.parquet(report_path)
    return read_saved_corpus(utterances.sparkSession, path, CORPUS_SCHEMA).select(*CORPUS_COLUMNS)


def fit_vocab(corpus: DataFrame, col: str = "sentence") -> DataFrame:
    """Vocabulary of a prepared corpus over all of its rows; nulls are ignored."""
    return build_vocab(corpus.where(F.col(col).isNotNull()), col)
