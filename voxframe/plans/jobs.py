"""Table-level jobs: each takes a SparkSession and a folder of parquet tables
(``utterances``, ``clips``, ``waveforms``, ``vocab``, ``predictions``,
``transcripts``, ``eval_history``, ``checkpoints``) and returns a DataFrame.

These are the entry points a scheduler runs. Jobs that save data take ``output``,
a folder of yours on storage that all executors share, and return what reading the
saved copy back gives. Runs that replace a result (a corpus, a vocabulary, a
quarantine table) each write a new numbered version there (``v000001``, ...). Jobs
that go on from their last run (streams, evaluation histories, reused copies) keep
their state there. Without ``output`` a run saves under the session's shared work
folder (see :mod:`voxframe.session`). No run deletes anything in your folder.
"""

from __future__ import annotations

import dataclasses
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxframe import config
from voxframe.functions import text as T
from voxframe.operators import charset, corpus, metrics, vocab as vocab_ops
from voxframe.plans import prepare
from voxframe.session import in_small_batches, list_files, new_version, new_work_dir, work_root
from voxframe.sources import corpus_io, vocab_io
from voxframe.sources.tables import read_table

LANGUAGE = "hy-AM"
SCORED_RUN = "ctc-ft-s6000"


def _utterances(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "utterances")


def _run_folder(spark: SparkSession, job: str, output: str | None) -> str:
    """Where one run saves its results: a new version under the caller's folder."""
    return new_version(spark, output) if output else new_work_dir(spark, job)


def _kept_folder(spark: SparkSession, job: str, output: str | None) -> str:
    """Where a job keeps what its next run goes on from: the caller's folder."""
    return output.rstrip("/") if output else new_work_dir(spark, job)


def _clips_once(spark: SparkSession, folder: str, *columns) -> DataFrame:
    """Utterances with exact repeats kept once (rows equal in utt_id are copies)."""
    df = _utterances(spark, folder)
    if columns:
        df = df.select(*columns)
    return corpus.dedupe(df, "utt_id")


def _text_job(spark, folder, expr_of) -> DataFrame:
    df = _clips_once(spark, folder, "utt_id", "sentence")
    return df.select("utt_id", expr_of(F.col("sentence")).alias("text"))


# ---------------------------------------------------------------- text steps

def strip_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences with the 20 basic punctuation characters deleted."""
    return _text_job(spark, folder, lambda c: T.strip_chars(c, config.STRIP_SET_BASIC))


def strip_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences with every match of the wide punctuation pattern deleted."""
    pattern = T.char_class(config.STRIP_SET_WIDE)
    return _text_job(spark, folder, lambda c: T.strip_pattern(c, pattern))


def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences with basic punctuation deleted, then lowercased."""
    return _text_job(spark, folder, lambda c: T.lowercase(T.strip_chars(c, config.STRIP_SET_BASIC)))


def trim_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences without leading and trailing Unicode whitespace."""
    return _text_job(spark, folder, T.trim_whitespace)


def replace_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercased sentences with the ligature and digraph rewrites applied in order."""
    return _text_job(spark, folder, lambda c: T.replace_sequences(T.lowercase(c), config.SEQUENCE_RULES))


def fold_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences as stored with similar-sounding letters merged and the schwa deleted."""
    return _text_job(spark, folder, lambda c: T.fold_letters(
        c, config.FOLD_FROM, config.FOLD_TO, config.FOLD_DELETE))


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences with each whitespace run turned into one space."""
    return _text_job(spark, folder, T.collapse_whitespace)


def replace_word_final(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercased sentences with word-final devoicing."""
    return _text_job(spark, folder, lambda c: T.replace_word_final(T.lowercase(c), config.WORD_FINAL_RULES))


PHONETIC_DEVOICED = dataclasses.replace(config.PHONETIC, name="phonetic-devoiced",
                                        word_final=config.WORD_FINAL_RULES)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences under a user-defined profile: phonetic cleaning with devoicing on."""
    return _text_job(spark, folder, lambda c: T.normalize_text(c, PHONETIC_DEVOICED))


def preview_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences shortened to 100 code points for display, marked with '...'."""
    df = _clips_once(spark, folder, "utt_id", "sentence")
    return df.select("utt_id", T.preview("sentence", 100).alias("preview"))


# ------------------------------------------------------------- corpus steps

def dedupe_utterances(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The utterance export with exact repeated clip rows removed.

    The counts (stored rows, distinct clips, removed repeats) are saved beside
    the run as ``report``; :func:`dedupe_report` returns them directly.
    """
    out = _run_folder(spark, "dedupe_utterances", output)
    dedupe_report(spark, folder).write.parquet(f"{out}/report")
    return corpus.dedupe(_utterances(spark, folder), "utt_id")


def dedupe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows, distinct clips and removed repeats of the utterance export."""
    return corpus.repeat_report(_utterances(spark, folder).select("utt_id"), "utt_id")


def drop_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every utterance row without the eight speaker and vote columns."""
    return corpus.drop_metadata(_utterances(spark, folder))


def drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Clips whose basic-cleaned sentence still has a non-whitespace character."""
    df = _clips_once(spark, folder, "utt_id", "sentence")
    cleaned = df.select("utt_id", T.normalize_text("sentence", config.BASIC).alias("sentence"))
    return corpus.drop_blank(cleaned)


def eval_split(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation clips: validation when present, else test."""
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "split")
    return corpus.dedupe(corpus.eval_split(df), "utt_id")


def merge_splits(spark: SparkSession, folder: str) -> DataFrame:
    """hy-AM rows with train and validation relabelled as one split, repeats kept."""
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "split", "sentence")
    return corpus.merge_splits(df)


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clips and stored rows per split."""
    return corpus.split_counts(_utterances(spark, folder).select("split", "utt_id"))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: hy-AM clips before and after basic cleaning and the blank filter."""
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "split", "sentence")
    return corpus.cleaning_report(corpus.dedupe(df, "utt_id"), config.BASIC)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """hy-AM clips of train, validation and test, each once, all columns."""
    return corpus_io.read_corpus(spark, f"{folder.rstrip('/')}/utterances.parquet", LANGUAGE)


def _input_key(folder: str) -> str:
    """A stable name for the tables folder, for results reused across runs."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _corpus_state(spark: SparkSession, folder: str, profile) -> list[str]:
    """What a corpus cleaned from this folder depends on: the input files and the rules."""
    return [repr(profile), LANGUAGE, *list_files(spark, f"{folder.rstrip('/')}/utterances.parquet")]


def _prepare_job(spark, folder, profile, name, output, with_vocab=False,
                 reuse_vocab=False) -> DataFrame:
    out = _run_folder(spark, name, output)
    saved = prepare.prepare_and_save(_utterances(spark, folder), f"{out}/corpus", profile, LANGUAGE,
                                     report_path=f"{out}/cleaning_report")
    if reuse_vocab:
        # The vocabulary of these tables is kept across runs and only fitted when missing.
        state = _input_key("\n".join(_corpus_state(spark, folder, profile)))
        path = f"{output.rstrip('/') if output else work_root(spark) + '/' + name}/{state}/vocab.json"
        vocab_io.load_or_fit_vocab(spark, path, lambda: prepare.fit_vocab(saved))
    elif with_vocab:
        vocab_io.write_vocab(prepare.fit_vocab(saved), f"{out}/vocab.json")
    return saved


def prepare_corpus_basic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and save the basic-profile corpus (blank rows dropped)."""
    return _prepare_job(spark, folder, config.BASIC, "prepare_corpus_basic", output)


def prepare_corpus_trimmed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and save the trimmed-profile corpus (two splits); fit its vocabulary
    unless one saved for these tables exists."""
    return _prepare_job(spark, folder, config.TRIMMED, "prepare_corpus_trimmed", output, reuse_vocab=True)


def prepare_corpus_digraph(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and save the digraph-profile corpus (two splits)."""
    return _prepare_job(spark, folder, config.DIGRAPH, "prepare_corpus_digraph", output)


def prepare_corpus_phonetic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and save the phonetic-profile corpus (two splits) with its vocabulary."""
    return _prepare_job(spark, folder, config.PHONETIC, "prepare_corpus_phonetic", output, with_vocab=True)


def write_corpus(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save the basic corpus partitioned by split and summarise the saved copy."""
    path = _run_folder(spark, "write_corpus", output) + "/corpus"
    corpus_io.write_corpus(prepare.prepare_corpus(_utterances(spark, folder), config.BASIC, LANGUAGE), path)
    saved = corpus_io.read_saved_corpus(spark, path, prepare.CORPUS_SCHEMA)
    return corpus_io.split_summary(saved)


def load_or_build_corpus(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The basic corpus, reused from its saved copy when whole and up to date, else rebuilt."""
    path = output or f"{work_root(spark)}/load_or_build_corpus/{_input_key(folder)}"
    return corpus_io.load_or_build(
        spark, path, lambda: prepare.prepare_corpus(_utterances(spark, folder), config.BASIC, LANGUAGE),
        _corpus_state(spark, folder, config.BASIC))


# --------------------------------------------------------- characters, vocab

def char_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct code points of the raw sentences of each split."""
    return charset.char_inventory(_utterances(spark, folder).select("split", "sentence"))


def union_charsets(spark: SparkSession, folder: str) -> DataFrame:
    """Characters of reference sentences and of hypotheses, flagged by side."""
    return charset.union_charsets(
        _utterances(spark, folder).select("sentence"), read_table(spark, folder, "transcripts").select("hyp"),
        "sentence", "hyp", "in_sentences", "in_hypotheses")


def _corpus_sentences(spark, folder) -> DataFrame:
    df = _utterances(spark, folder)
    return corpus.select_splits(df, ("train", "validation", "test"), LANGUAGE).select("sentence")


def vocab_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Characters after digraph and after phonetic cleaning, flagged by side."""
    return charset.charset_comparison(
        _corpus_sentences(spark, folder),
        T.normalize_text("sentence", config.DIGRAPH), T.normalize_text("sentence", config.PHONETIC))


def build_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of the basic-cleaned hy-AM corpus."""
    basic = prepare.prepare_corpus(_utterances(spark, folder), config.BASIC, LANGUAGE)
    return vocab_ops.build_vocab(basic)


def fit_vocab_phonetic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Vocabulary of the phonetic corpus over all three splits, saved as JSON."""
    phonetic = prepare.prepare_corpus(_utterances(spark, folder), config.PHONETIC, LANGUAGE)
    fitted = prepare.fit_vocab(phonetic)
    path = _run_folder(spark, "fit_vocab_phonetic", output) + "/vocab.json"
    vocab_io.write_vocab(fitted, path)
    return vocab_io.read_vocab(spark, path)


def list_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """The saved vocabulary in id order with special tokens flagged."""
    return vocab_ops.list_vocab(read_table(spark, folder, "vocab"))


def vocab_json_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The saved vocabulary written as the model's JSON file and read back."""
    path = _run_folder(spark, "vocab_json_roundtrip", output) + "/vocab.json"
    vocab_io.write_vocab(read_table(spark, folder, "vocab"), path)
    return vocab_io.read_vocab(spark, path)


# ------------------------------------------------------------------- scoring

def _verdicts(spark, folder, references):
    return metrics.validate_transcripts(read_table(spark, folder, "transcripts"), references)


def validate_transcripts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected transcript keys ('conflict' or 'orphan'), saved as a quarantine table."""
    refs = _utterances(spark, folder).select("utt_id")
    rejected = metrics.quarantine(_verdicts(spark, folder, refs))
    path = _run_folder(spark, "validate_transcripts", output) + "/quarantine"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def _score_runs(spark, folder, references, columns) -> DataFrame:
    pairs = metrics.accepted_pairs(read_table(spark, folder, "transcripts"), references)
    return metrics.score_pairs(pairs, by=("run",)).select("run", *columns)


def wer_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Word error rate per run against raw sentences (scoring normalisation only)."""
    refs = _clips_once(spark, folder, "utt_id", "sentence")
    return _score_runs(spark, folder, refs, ["pairs", "word_edits", "ref_words", "wer"])


def cer_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Character error rate per run against raw sentences (scoring normalisation only)."""
    refs = _clips_once(spark, folder, "utt_id", "sentence")
    return _score_runs(spark, folder, refs, ["pairs", "char_edits", "ref_chars", "cer"])


def evaluate_transcripts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """WER and CER per run against phonetic-cleaned hy-AM sentences.

    Keys with conflicting hypotheses and hypotheses without a reference are
    written to a quarantine table beside the saved per-key verdicts; only
    accepted keys are scored.
    """
    out = _run_folder(spark, "evaluate_transcripts", output)
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "sentence")
    refs = corpus.dedupe(df, "utt_id").withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))
    # One verdict per key, saved once and read by both the quarantine and the scoring.
    _verdicts(spark, folder, refs.select("utt_id")).write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    metrics.quarantine(verdicts).write.parquet(f"{out}/quarantine")
    scores = metrics.score_pairs(metrics.pairs_from_verdicts(verdicts, refs), by=("run",))
    return scores.select("run", "pairs", "word_edits", "ref_words", "char_edits", "ref_chars", "wer", "cer")


def _phonetic_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs that :func:`evaluate_transcripts` scores."""
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "sentence")
    refs = corpus.dedupe(df, "utt_id").withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))
    return metrics.accepted_pairs(read_table(spark, folder, "transcripts"), refs)


def letter_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, which letters it confuses, drops or adds, and how often."""
    from voxframe.operators.alignment import letter_confusions as confusions
    return confusions(in_small_batches(_phonetic_pairs(spark, folder)))


def compare_runs(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """For every two runs, the difference of their word error rates on common clips and
    its 95 % interval."""
    from voxframe.operators.comparison import compare_runs as compare
    return compare(_phonetic_pairs(spark, folder), seed)


def pair_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test-split references paired with one run's hypotheses ('' when missing)."""
    df = _utterances(spark, folder)
    refs = corpus.dedupe(
        df.where((F.col("split") == "test") & (F.col("locale") == LANGUAGE)).select("utt_id", "sentence"),
        "utt_id")
    hyps = read_table(spark, folder, "transcripts").where(F.col("run") == SCORED_RUN).select("utt_id", "hyp")
    pairs, duplicates = metrics.pair_predictions(refs, hyps)
    # The clips left out for duplicated hypotheses are reported beside the run.
    out = _run_folder(spark, "pair_predictions", output)
    duplicates.join(refs.select("utt_id"), "utt_id", "left_semi").write.parquet(f"{out}/duplicates")
    return pairs


def pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Test clips left out of :func:`pair_predictions` for duplicated hypotheses."""
    df = _utterances(spark, folder)
    refs = corpus.dedupe(
        df.where((F.col("split") == "test") & (F.col("locale") == LANGUAGE)).select("utt_id", "sentence"),
        "utt_id")
    hyps = read_table(spark, folder, "transcripts").where(F.col("run") == SCORED_RUN).select("utt_id", "hyp")
    return metrics.pair_predictions(refs, hyps)[1].join(refs.select("utt_id"), "utt_id", "left_semi")


def best_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per training run, the best WER and CER with their steps."""
    return metrics.best_metrics(read_table(spark, folder, "eval_history"))


def run_summary(spark: SparkSession, folder: str, batch_size: int = 64, accumulation: int = 1024) -> DataFrame:
    """Split sizes, vocabulary size and effective batch size of a training run."""
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "split")
    clips = corpus.dedupe(df, "utt_id").agg(
        F.count_if(F.col("split").isin("train", "validation")).alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    vocab_size = read_table(spark, folder, "vocab").select("token").agg(F.count(F.lit(1)).alias("vocab_size"))
    return clips.withColumn("vocab_size", F.lit(vocab_size.scalar())).withColumn(
        "effective_batch", F.lit(batch_size * accumulation).cast("long"))


# -------------------------------------------------------- labels and logits

def _vocabulary(spark, folder):
    from voxframe.functions.labels import vocabulary_from_table
    return vocabulary_from_table(read_table(spark, folder, "vocab"))


def _phonetic_corpus(spark, folder) -> DataFrame:
    """hy-AM clips of train, validation and test, each once, phonetic-cleaned, splits kept."""
    df = corpus.select_splits(_utterances(spark, folder), ("train", "validation", "test"), LANGUAGE)
    df = corpus.dedupe(df.select("utt_id", "split", "sentence"), "utt_id")
    return df.withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label ids of each phonetic-cleaned hy-AM transcript."""
    from voxframe.functions.labels import encode_labels as encode
    vocab = _vocabulary(spark, folder)
    return _phonetic_corpus(spark, folder).select("utt_id", encode("sentence", vocab).alias("labels"))


def roundtrip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: encode-decode mismatches and unknown characters of the phonetic corpus."""
    from voxframe.plans.evaluate import roundtrip_report as report
    return report(_phonetic_corpus(spark, folder), _vocabulary(spark, folder))


def _predictions(spark, folder) -> DataFrame:
    return read_table(spark, folder, "predictions")


def argmax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Best vocabulary id of every frame of the recogniser output."""
    from voxframe.functions.labels import argmax_ids as argmax
    return _predictions(spark, folder).select("utt_id", argmax("logits").alias("ids"))


def unmask_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Reference labels with -100 replaced by the padding id."""
    from voxframe.plans.evaluate import unmasked_labels
    return unmasked_labels(_predictions(spark, folder), _vocabulary(spark, folder))


def ctc_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy CTC decoding of the recogniser output."""
    from voxframe.plans.evaluate import decode_predictions
    return decode_predictions(_predictions(spark, folder), _vocabulary(spark, folder)).select(
        "utt_id", F.col("hyp").alias("text"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Reference label ids decoded to text, repeats kept."""
    from voxframe.plans.evaluate import decode_predictions
    return decode_predictions(_predictions(spark, folder), _vocabulary(spark, folder)).select(
        "utt_id", F.col("ref").alias("text"))


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus WER and CER of the greedy-decoded predictions."""
    from voxframe.plans.evaluate import evaluate_predictions as evaluate
    return evaluate(_predictions(spark, folder), _vocabulary(spark, folder)).select(
        "rows", "word_edits", "ref_words", "char_edits", "ref_chars", "wer", "cer")


def ctc_loss(spark: SparkSession, folder: str) -> DataFrame:
    """CTC loss of each prediction row's labels."""
    from voxframe.operators.ctc import ctc_loss as loss
    return loss(_spread(_predictions(spark, folder)), _vocabulary(spark, folder).pad_id)


def mean_ctc_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation loss over all predictions, with the count of infeasible rows."""
    from voxframe.operators.ctc import mean_ctc_loss as mean_loss
    return mean_loss(ctc_loss(spark, folder))


def align_words(spark: SparkSession, folder: str) -> DataFrame:
    """When each word of the reference labels is spoken and how well it fits the audio."""
    from voxframe.operators.word_times import align_words as align
    return align(_spread(_predictions(spark, folder)), _vocabulary(spark, folder))


def decode_with_language_model(spark: SparkSession, folder: str, weight: float = 0.5) -> DataFrame:
    """Recogniser output decoded with a language model of the training sentences."""
    from voxframe.functions.labels import decode_labels as decode, encode_labels as encode
    from voxframe.operators import language_decoding
    vocab = _vocabulary(spark, folder)
    sentences = _phonetic_corpus(spark, folder).where(F.col("split") == "train")
    model = language_decoding.fit_language_model(sentences.select(encode("sentence", vocab).alias("labels")), vocab)
    found = language_decoding.decode_with_language_model(_spread(_predictions(spark, folder)), model, vocab, weight)
    return found.select("utt_id", "ids", decode("ids", vocab).alias("text"), "acoustic", "language", "score")


# ----------------------------------------------------------------- batching

def _prediction_lengths(spark, folder) -> DataFrame:
    return _predictions(spark, folder).select("utt_id", F.size("logits").cast("int").alias("length"))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split predictions in length-grouped batches of at most eight rows."""
    from voxframe.operators.batching import length_batches as batches
    return batches(_prediction_lengths(spark, folder), 8, 42).select("utt_id", "bucket", "batch", "length")


def epoch_batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Length-grouped batch plans for ten epochs, reshuffled per epoch."""
    from voxframe.operators.batching import epoch_batches
    plan = epoch_batches(_prediction_lengths(spark, folder), 10, 8, 42)
    return plan.select(F.col("epoch").cast("int").alias("epoch"), "utt_id", "bucket", "batch", "length")


def pad_features(spark: SparkSession, folder: str) -> DataFrame:
    """Frame counts, batch maxima and attention masks of predictions batched by id."""
    from voxframe.operators.batching import frame_masks as mask, sequential_batches
    batched = sequential_batches(_predictions(spark, folder).select("utt_id", F.size("logits").alias("frames")), 8)
    return mask(batched).select(
        "utt_id", "batch", F.col("frames").cast("int").alias("frames"),
        F.col("padded_frames").cast("int").alias("padded_frames"), "mask")


def pad_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of predictions batched by id, right-padded with -100 per batch."""
    from voxframe.operators.batching import pad_labels as pad, sequential_batches
    batched = sequential_batches(_predictions(spark, folder).select("utt_id", "labels"), 8)
    return pad(batched).select("utt_id", "batch", "labels")


# ----------------------------------------------------------------- sampling

def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample of 100 distinct clips (seed 42)."""
    from voxframe.operators.sampling import sample_rows as sample
    return sample(_clips_once(spark, folder, "utt_id", "split", "sentence"), 100, 42)


def sample_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """500 reproducible draws of clips with replacement (seed 7)."""
    from voxframe.operators.sampling import sample_with_replacement as sample
    return sample(_clips_once(spark, folder, "utt_id"), 500, 7).select("draw", "utt_id")


def row_at(spark: SparkSession, folder: str) -> DataFrame:
    """The clip at position 10 of the corpus ordered by id."""
    from voxframe.operators.sampling import row_at as at
    return at(_clips_once(spark, folder, "utt_id", "split", "path", "sentence"), 10)


# -------------------------------------------------------------------- audio

def _large_rows(df: DataFrame) -> DataFrame:
    """Hand Python few rows at a time: one can hold seconds of audio."""
    return in_small_batches(df, 64)


def _spread(df: DataFrame, key: str = "utt_id") -> DataFrame:
    """Spread a scanned table of large rows over the cores before Python work on it."""
    from voxframe.operators.layout import spread_for_python
    return spread_for_python(_large_rows(df), key)


def read_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Stored audio files: file name, byte length and whether they look like WAV."""
    from voxframe.operators.audio import file_name, is_riff_wave
    clips = read_table(spark, folder, "clips")
    return clips.select(file_name("path").alias("file_name"),
                        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes"),
                        is_riff_wave("content").alias("is_riff"))


def attach_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Each clip with the byte length of its stored file (null when none matches)."""
    from voxframe.operators.audio import attach_audio as attach
    clips = read_table(spark, folder, "clips").select(
        "path", F.octet_length("content").cast("long").alias("n_bytes"))
    utts = _clips_once(spark, folder, "utt_id", "path")
    return attach(utts, clips).select("utt_id", "path", "n_bytes")


def decode_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clips decoded to mono samples: rate, channels, sample count, sum,
    peak, or the reason decoding failed."""
    from voxframe.operators.audio import decode_audio as decode, file_name
    clips = read_table(spark, folder, "clips").select(file_name("path").alias("file_name"), "content")
    out = decode(_spread(clips, "file_name"))
    return out.select("file_name", F.col("audio.sampling_rate").alias("sampling_rate"), "channels",
                      "n_samples", "sample_sum", "peak", "error")


def _waveforms(spark, folder) -> DataFrame:
    return read_table(spark, folder, "waveforms")


def audio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded audio summarised per sampling rate."""
    from voxframe.operators.audio import audio_profile as profile
    return profile(_waveforms(spark, folder))


def filter_duration(spark: SparkSession, folder: str, max_seconds: float = 1.0) -> DataFrame:
    """Decoded clips lasting at most one second."""
    from voxframe.operators.audio import filter_duration as keep_short
    return keep_short(_waveforms(spark, folder), max_seconds).select(
        "utt_id", F.col("n_samples").cast("int").alias("n_samples"), "sampling_rate", "seconds")


def example_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Frame counts each decoded clip will have after resampling to 16 kHz."""
    from voxframe.operators.audio import frames_of, samples_at_rate
    w = _waveforms(spark, folder).where(F.col("audio").isNotNull())
    n = F.coalesce(F.size("audio.array"), F.lit(0))
    out = w.select("utt_id", samples_at_rate(n, F.col("audio.sampling_rate")).alias("samples_16k"))
    out = out.withColumn("frames", frames_of(F.col("samples_16k")))
    return out.withColumn("input_length", F.floor((F.col("frames") + 1) / 2).cast("int"))


def resample_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded clips converted to 16 kHz: sample count, rate and RMS."""
    from voxframe.operators.audio import resample_audio as convert
    w = convert(_spread(_waveforms(spark, folder).where(F.col("audio").isNotNull())))
    arr = F.col("audio.array")
    n = F.size(arr)
    sq = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v)
    return w.select("utt_id", n.cast("long").alias("n_samples"), F.col("audio.sampling_rate").alias("sampling_rate"),
                    F.when(n > 0, F.sqrt(sq / n)).otherwise(F.lit(0.0)).alias("rms"))


def extract_features(spark: SparkSession, folder: str, preprocessor: str | None = None) -> DataFrame:
    """Normalised, pair-stacked log-mel frames of every decoded clip at 16 kHz, or
    under the feature settings of a saved ``preprocessor`` bundle."""
    from voxframe.operators.audio import DEFAULT_FEATURES, extract_features as featurise
    from voxframe.sources.preprocessor import load_preprocessor
    settings = load_preprocessor(spark, preprocessor).getFeatureSettings() if preprocessor else DEFAULT_FEATURES
    w = _spread(_waveforms(spark, folder).where(F.col("audio").isNotNull()))
    return featurise(w, settings=settings).select("utt_id", "input_features", "input_length")


# ------------------------------------------------- examples, batches, bundles

def prepare_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples of the phonetic corpus: features, frame count and labels."""
    from voxframe.plans.examples import prepare_examples as examples
    corpus_df = corpus.select_splits(_utterances(spark, folder), ("train", "validation", "test"), LANGUAGE)
    corpus_df = corpus.dedupe(corpus_df.select("utt_id", "split", "path", "sentence"), "utt_id")
    corpus_df = corpus_df.withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))
    return examples(_large_rows(corpus_df), read_table(spark, folder, "clips"), _vocabulary(spark, folder))


def collate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length-grouped padded batches of the decoded clips, one row per batch."""
    from voxframe.plans.examples import collate_batches as collate
    return collate(_large_rows(_waveforms(spark, folder)), _phonetic_corpus(spark, folder), _vocabulary(spark, folder))


def save_preprocessor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save the vocabulary and feature settings as one bundle, load it back and list it."""
    from voxframe.sources import preprocessor
    path = _run_folder(spark, "save_preprocessor", output)
    preprocessor.save_preprocessor(read_table(spark, folder, "vocab"), path)
    return preprocessor.describe(spark, preprocessor.load_preprocessor(spark, path))


def write_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upsert the evaluation log into a run/step-partitioned history and read it back."""
    from voxframe.sources import metrics_io
    path = _kept_folder(spark, "write_metrics", output) + "/history"
    metrics_io.write_metrics(read_table(spark, folder, "eval_history"), path)
    return metrics_io.read_metrics(spark, path)


def encode_with_preprocessor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decoded clips and their sentences, encoded by a saved bundle alone: the vocabulary,
    a profile with word-final devoicing, and features of 40 mel filters."""
    from voxframe.operators.audio import FeatureSettings
    from voxframe.sources import preprocessor
    path = _run_folder(spark, "encode_with_preprocessor", output)
    preprocessor.save_preprocessor(read_table(spark, folder, "vocab"), path, FeatureSettings(feature_size=40), PHONETIC_DEVOICED)
    heard = _spread(_waveforms(spark, folder).where(F.col("audio").isNotNull()))
    clips = heard.join(_clips_once(spark, folder, "utt_id", "sentence"), "utt_id")
    return preprocessor.load_preprocessor(spark, path).transform(clips).select("utt_id", "input_features", "input_length", "labels")


def prepare_training_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save everything a training run reads (corpus, vocabulary, preprocessor, examples and
    rejected clips) as one new version, and list it."""
    from voxframe.plans.training_run import save_training_run
    out = _run_folder(spark, "prepare_training_run", output)
    return save_training_run(_utterances(spark, folder), read_table(spark, folder, "clips"), out, config.BASIC, LANGUAGE)


def compact_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The evaluation history merged into few files: rows, runs and files before and after."""
    from voxframe.sources import metrics_io
    path = _kept_folder(spark, "compact_metrics", output) + "/history"
    metrics_io.write_metrics(read_table(spark, folder, "eval_history"), path)
    places = {"before": path, "after": metrics_io.compact_metrics(spark, path)}
    rows = []
    for version, place in places.items():
        stored = spark.read.schema(metrics_io.HISTORY_SCHEMA).parquet(place)
        counts = metrics.latest_per_step(stored).agg(F.count("*"), F.countDistinct("run")).first()
        rows.append((version, *counts, len(stored.inputFiles()), place))
    return spark.createDataFrame(rows, "version string, rows long, runs long, files long, location string")


# ---------------------------------------------------------------- streaming
#
# Each job reads its input table as a stream, runs until it has caught up with
# everything stored, and returns the job's output table as committed by the
# stream. The same functions in :mod:`voxframe.streaming` run continuously with
# any other trigger.

def stream_normalize_utterances(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Phonetic-cleaned hy-AM clips appended to the corpus as utterances arrive."""
    from voxframe.streaming import corpus as C
    from voxframe.streaming.sources import run_to_end, stream_table
    out = _kept_folder(spark, "stream_normalize_utterances", output)
    cleaned = C.cleaned_stream(stream_table(spark, folder, "utterances"), config.PHONETIC, LANGUAGE)
    run_to_end(C.start_corpus_append(cleaned, f"{out}/corpus", f"{out}/checkpoint"))
    return C.read_corpus(spark, f"{out}/corpus")


def stream_char_inventory(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Characters seen per split in the raw sentences, kept as utterances arrive."""
    from voxframe.streaming import charset as C
    from voxframe.streaming.sources import run_to_end, stream_table
    out = _kept_folder(spark, "stream_char_inventory", output)
    chars = C.new_characters(stream_table(spark, folder, "utterances"))
    run_to_end(C.start_inventory_append(chars, f"{out}/inventory", f"{out}/checkpoint"))
    return C.read_inventory(spark, f"{out}/inventory")


def stream_score_transcripts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running WER and CER per run as transcripts arrive, against phonetic-cleaned
    hy-AM sentences; keys with conflicting hypotheses are taken back out."""
    from voxframe.streaming import scoring as S
    from voxframe.streaming.sources import run_to_end, stream_table
    out = _kept_folder(spark, "stream_score_transcripts", output)
    df = _utterances(spark, folder).where(F.col("locale") == LANGUAGE).select("utt_id", "sentence")
    refs = corpus.dedupe(df, "utt_id").withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))
    # The static side is joined with every micro-batch: clean it once, then keep
    # it partitioned on the join key.
    cleaned = new_work_dir(spark, "stream_score_references")
    refs.write.parquet(cleaned)
    refs = S.partitioned_references(spark.read.parquet(cleaned))
    try:
        query = S.start_running_scores(stream_table(spark, folder, "transcripts"), refs,
                                       f"{out}/scores", f"{out}/checkpoint")
        run_to_end(query)
    finally:
        refs.unpersist()
    return S.read_scores(spark, f"{out}/scores")


def stream_best_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each run's best WER and CER, kept as evaluation records arrive late and repeated."""
    from voxframe.streaming import metrics as M
    from voxframe.streaming.sources import run_to_end, stream_table
    out = _kept_folder(spark, "stream_best_metrics", output)
    query = M.start_best_metrics(stream_table(spark, folder, "eval_history"),
                                 f"{out}/history", f"{out}/best", f"{out}/checkpoint")
    run_to_end(query)
    return M.read_best(spark, f"{out}/best")


# ------------------------------------------------------------ acoustic models
#
# These jobs run the models saved in the ``checkpoints`` table. Yours go in as an
# argument: a loader returning a function from a (frames, 160) feature array to
# (frames', vocabulary) scores, or, for several checkpoints of one training run, a dict
# from the training step to such a loader.

MODEL_BATCH = 16


def _saved_models(spark: SparkSession, folder: str, names: list[str] | None = None):
    from voxframe.operators.acoustic import load_models
    return load_models(read_table(spark, folder, "checkpoints"), names)


def transcribe_clips(spark: SparkSession, folder: str, checkpoint: str = "ft-s1800", batch_size: int = MODEL_BATCH) -> DataFrame:
    """Every stored audio file transcribed by a saved acoustic model, in padded batches;
    files that don't decode are kept with the reason."""
    from voxframe.functions.labels import ctc_decode as decode
    from voxframe.operators.acoustic import loader
    from voxframe.operators.audio import clip_features_column, file_name
    from voxframe.operators.inference import frame_ids_column
    model = loader(_saved_models(spark, folder, [checkpoint])[checkpoint][1])
    clips = _spread(read_table(spark, folder, "clips").select(file_name("path").alias("file_name"), "content"), "file_name")
    heard = clips.select("file_name", clip_features_column("content").alias("f")).select("file_name", "f.*")
    ids = heard.select("file_name", "input_length", frame_ids_column("input_features", model, batch_size).alias("ids"), "error")
    return ids.select("file_name", "input_length", decode("ids", _vocabulary(spark, folder)).alias("text"), "error")


def predict_logits(spark: SparkSession, folder: str, load_model=None, batch_size: int | None = None) -> DataFrame:
    """The frame scores for every decoded clip, featurised at 16 kHz, of the newest saved
    model or of yours; with ``batch_size`` that gets padded batches and their mask."""
    from voxframe.operators.acoustic import loader
    from voxframe.operators.audio import extract_features as featurise
    from voxframe.operators.inference import predict_logits as predict
    if load_model is None:
        load_model = loader(max(_saved_models(spark, folder).values(), key=lambda m: m[0])[1])
        batch_size = batch_size or MODEL_BATCH
    w = _spread(_waveforms(spark, folder).where(F.col("audio").isNotNull()))
    examples = featurise(w).select("utt_id", "input_features", "input_length")
    return predict(examples, load_model, batch_size=batch_size).select("utt_id", "input_length", "logits")


def evaluate_checkpoints(spark: SparkSession, folder: str, checkpoints: dict | None = None, run: str = "saved-checkpoints",
                         output: str | None = None, batch_size: int | None = None) -> DataFrame:
    """Score each checkpoint of a run on the evaluation split and log the results: by
    default the saved models with an output layer.

    The evaluation split (validation when present, else test) of the phonetic
    hy-AM corpus is turned into examples from the stored clips; every
    checkpoint is scored in one pass. Per step: rows, edit sums, WER, CER,
    loss and infeasible rows. The results are also upserted into an
    evaluation history (run, step, wer, cer, loss, evaluated_at).
    """
    from voxframe.operators.acoustic import loader
    from voxframe.plans.evaluate import evaluate_checkpoints as evaluate
    from voxframe.plans.examples import prepare_examples as examples
    from voxframe.sources import metrics_io
    out = _run_folder(spark, "evaluate_checkpoints", output)
    rows = _utterances(spark, folder).where(F.col("locale") == LANGUAGE)
    rows = corpus.eval_split(rows.select("utt_id", "split", "path", "sentence"))
    rows = corpus.dedupe(rows, "utt_id").withColumn("sentence", T.normalize_text("sentence", config.PHONETIC))
    vocab = _vocabulary(spark, folder)
    if checkpoints is None:
        checkpoints = {step: loader(m) for step, m in _saved_models(spark, folder).values() if "lm_head" in m.modules}
        batch_size = batch_size or MODEL_BATCH
    scores = evaluate(examples(_large_rows(rows), read_table(spark, folder, "clips"), vocab), checkpoints, vocab,
                      batch_size=batch_size)
    scores.write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    metrics_io.write_metrics(metrics_io.metrics_from_scores(scores, run), f"{output or out}/history")
    return scores.select(F.lit(run).alias("run"), "step", "rows", "word_edits", "ref_words", "char_edits",
                         "ref_chars", "wer", "cer", "loss", "infinite_rows")


# ------------------------------------------------------------------ training

def fine_tune_ctc(spark: SparkSession, folder: str, total_steps: int | None = None, steps_per_round: int = 100,
                  eval_every: int = 300, batch_size: int = 8, lr: float = 0.5, seed: int = 42,
                  encoder=None, width: int | None = None, output: str | None = None,
                  epochs: int = 10, least_steps: int = 600) -> DataFrame:
    """Train a CTC output layer on the phonetic corpus's training split and
    evaluate it on the test split every ``eval_every`` steps.

    Examples (log-mel features of the stored clips and label ids) are built
    once and saved; each training round is one Spark job of local SGD in every
    task followed by parameter averaging (see
    :mod:`voxframe.operators.training`). Training takes ``epochs`` whole
    epochs, or with few examples as many as make up ``least_steps`` steps, unless
    ``total_steps`` sets its length. The layer reads the frozen pretrained
    encoder among the saved models, or yours: ``encoder`` is a loader of one whose
    outputs have ``width`` values per frame.
    The evaluation results are upserted into an evaluation history. Columns:
    run, step, train_loss, infeasible (training draws no alignment fits),
    eval_rows, wer, cer, loss (infinite when some test row cannot be aligned, as
    in :func:`voxframe.operators.ctc.mean_ctc_loss`), eval_infeasible.
    """
    from voxframe.operators.acoustic import loader
    from voxframe.operators.inference import logits_column
    from voxframe.operators.training import train_ctc_head
    from voxframe.plans.evaluate import evaluate_checkpoints as evaluate
    from voxframe.plans.examples import prepare_examples as examples_of
    from voxframe.sources import metrics_io
    encoder_batch = None
    if encoder is None:
        pretrained = _saved_models(spark, folder, ["pretrained"])["pretrained"][1]
        encoder, width = loader(pretrained.encode), len(pretrained.modules["feature_projection"][1])
        encoder_batch = MODEL_BATCH
    out = _run_folder(spark, "fine_tune_ctc", output)
    run = f"ctc-head-seed{seed}"
    vocab = _vocabulary(spark, folder)
    symbols = max(vocab.token_to_id.values()) + 1
    rows = prepare.prepare_corpus(_utterances(spark, folder), config.PHONETIC, LANGUAGE)
    # The encoder stays as it is, so its outputs are saved once instead of computed in every epoch.
    encoded = logits_column("input_features", encoder, batch_size=encoder_batch)
    (examples_of(_large_rows(rows), read_table(spark, folder, "clips"), vocab).withColumn("input_features", encoded)
     .write.parquet(f"{out}/examples"))
    examples = _large_rows(spark.read.parquet(f"{out}/examples"))
    checkpoints, log = train_ctc_head(
        examples.where(F.col("split") != "test"), symbols, vocab.pad_id, total_steps, steps_per_round,
        eval_every, batch_size, lr, seed, width, epochs=epochs, least_steps=least_steps)
    scores = evaluate(examples.where(F.col("split") == "test"), checkpoints, vocab)
    scores.write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    metrics_io.write_metrics(metrics_io.metrics_from_scores(scores, run), f"{output or out}/history")
    trained = spark.createDataFrame(log, "step long, train_loss double, infeasible long")
    return trained.join(scores, "step", "left").select(
        F.lit(run).alias("run"), "step", "train_loss", "infeasible", F.col("rows").alias("eval_rows"),
        "wer", "cer", "loss", F.col("infinite_rows").alias("eval_infeasible")).orderBy("step")
