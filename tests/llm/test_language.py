"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxframe.llm.language import codewords, fit_language_model, identify_languages, predicted_language


def test_held_out_accuracy(spark, sf001):
    truth = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in identify_languages(spark, sf001).collect() if r.held_out and truth[r.doc_id]]
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 9, 40])
def test_codewords_are_far_apart(languages):
    code = codewords(languages)
    distance = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(languages)
    assert distance.min() >= (1 if languages == 2 else 2)
    assert (languages < 3) or languages > 6 or distance.min() == 2 ** (languages - 2)


def test_odd_rows(spark):
    # Invented texts in two invented languages.
    rows = [("aba bab abba", "x")] * 9 + [("zozo ozz zoo", "y")] * 9 + [(None, "x"), ("", "y"), ("aba", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(docs)
    asked = spark.createDataFrame([("ABBA, aba!",), ("zoo" * 500_000,), (None,), ("",), ("12 - 3",), ("аб",)], "text string")
    got = [r.p for r in asked.coalesce(1).select(predicted_language(model).alias("p")).collect()]
    assert [p.lang_pred for p in got[:5]] == ["x", "y", "und", "und", "und"] and got[5].lang_pred in "xy"
    assert got[2].score == 0
    assert fit_language_model(docs.limit(0)) is None
    assert asked.select(predicted_language(None).lang_pred).distinct().collect()[0][0] == "und"
    one = fit_language_model(docs.where(F.col("lang") == "x"))
    assert asked.limit(1).select(predicted_language(one).lang_pred).first()[0] == "x"
