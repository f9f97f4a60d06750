"""Evaluation jobs: recogniser logits to error rates, and label round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions import labels as L
from voxframe.functions.text import trim_whitespace
from voxframe.functions.scoring import error_rate, with_edit_counts
from voxframe.operators.metrics import score_pairs


def decode_predictions(predictions: DataFrame, vocab: L.Vocabulary, key: str = "utt_id",
                       logits: str = "logits", labels: str = "labels") -> DataFrame:
    """Per row: greedy CTC hypothesis and the reference decoded from label ids.

    The frame ids are projected on their own before the collapse step reads
    neighbours, so the argmax is computed once per frame.
    """
    ids = predictions.select(key, L.argmax_ids(logits).alias("_ids"), labels)
    return ids.select(key, L.ctc_decode("_ids", vocab).alias("hyp"),
                      L.decode_labels(labels, vocab).alias("ref"))


def evaluate_predictions(predictions: DataFrame, vocab: L.Vocabulary, by=()) -> DataFrame:
    """Corpus WER and CER of greedy-decoded logits against reference label ids."""
    pairs = decode_predictions(predictions, vocab)
    scored = score_pairs(pairs, by=by)
    return scored.withColumnRenamed("pairs", "rows")


def roundtrip_report(corpus: DataFrame, vocab: L.Vocabulary, by=("split",), col: str = "sentence") -> DataFrame:
    """Encode each text with the vocabulary, decode it again, and count per group
    the rows, mismatches against the trimmed text, rows with an unknown id and
    unknown ids in total."""
    text = F.coalesce(F.col(col), F.lit(""))
    enc = corpus.select(*by, text.alias("_text"), L.encode_labels(text, vocab).alias("_ids"))
    unk = vocab.unk_id
    checked = enc.select(
        *by,
        (trim_whitespace(L.decode_ids("_ids", vocab)) != trim_whitespace("_text")).alias("_mismatch"),
        F.size(F.filter("_ids", lambda x: x == unk)).alias("_unknown"),
    )
    return checked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_mismatch").alias("mismatches"),
        F.count_if(F.col("_unknown") > 0).alias("rows_with_unknown"),
        F.coalesce(F.sum("_unknown"), F.lit(0)).cast("long").alias("unknown_chars"),
    )


def unmasked_labels(predictions: DataFrame, vocab: L.Vocabulary, key: str = "utt_id") -> DataFrame:
    """Labels with -100 replaced by the padding id."""
    return predictions.select(key, L.unmask_labels("labels", vocab.pad_id).alias("labels"))


def evaluate_checkpoints(examples: DataFrame, checkpoints: dict, vocab: L.Vocabulary,
                         features: str = "input_features", labels: str = "labels",
                         batch_size: int | None = None) -> DataFrame:
    """Score several checkpoints of one model on the same examples.

    ``checkpoints`` maps a training step to a loader of the model saved at that
    step (see :func:`voxframe.operators.inference.logits_column`). All
    checkpoints run in one pass over the features. Per step: rows, WER and CER
    of greedy CTC decoding against the reference labels (sums kept), the
    evaluation loss (mean CTC loss per label) and the count of rows no
    alignment can explain. With ``batch_size`` the models take padded batches. Everything is aggregated in one grouping by step.
    """
    from voxframe.operators.inference import checkpoint_outputs_column

    outputs = examples.select(labels, checkpoint_outputs_column(features, labels, checkpoints,
                                                                vocab.pad_id, batch_size).alias("_o"))
    per_step = outputs.select(labels, F.explode("_o").alias("_c")).select(
        F.col("_c.step").alias("step"), L.ctc_decode("_c.ids", vocab).alias("hyp"),
        L.decode_labels(labels, vocab).alias("ref"), "_c.loss", "_c.label_count")
    scored = with_edit_counts(per_step, "ref", "hyp")
    per_label = F.col("loss") / F.greatest(F.col("label_count"), F.lit(1)).cast("double")
    agg = scored.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("word_edits", "ref_words", "char_edits", "ref_chars")],
        F.avg(per_label).alias("loss"),
        F.count_if(F.col("loss") == float("inf")).alias("infinite_rows"))
    return agg.withColumns({"wer": error_rate("word_edits", "ref_words"),
                            "cer": error_rate("char_edits", "ref_chars")})
