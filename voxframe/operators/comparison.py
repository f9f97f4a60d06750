"""Paired comparison of model runs, with bootstrap intervals from mergeable sums.

Clips with the same edits and length are interchangeable, so they are counted first.
How often such a group of ``n`` clips turns up in a redraw of all clips is a Poisson
number with mean ``n``: no clip is copied, groups are drawn independently on any task,
and their sums add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions.scoring import error_rate, with_edit_counts

#: Redraws of the clips: quantiles at 2.5 % then err by about 1 % of the interval.
DRAWS = 4000
SUMS_SCHEMA = "run_a string, run_b string, draw int, a bigint, b bigint, words bigint"


def compare_runs(pairs: DataFrame, seed: int = 42, draws: int = DRAWS) -> DataFrame:
    """Every two runs over the clips scored for both. ``pairs`` has one row per ``utt_id``
    and ``run`` with ``ref`` and ``hyp``. Columns: ``run_a`` and ``run_b`` in code-point
    order; ``clips``; both word error rates; their ``difference``; ``low`` and ``high``,
    its 95 % interval when the clips are redrawn, the same for both runs. Rates without
    reference words are null. The same seed and rows give the same result."""
    scored = with_edit_counts(pairs, "ref", "hyp").select("utt_id", "run", "word_edits", "ref_words")
    other = scored.select("utt_id", F.col("run").alias("run_b"), F.col("word_edits").alias("b"))
    both = scored.join(other, "utt_id").where("run < run_b").select(
        F.col("run").alias("run_a"), "run_b", F.col("word_edits").alias("a"), "b", F.col("ref_words").alias("words"))
    alike = both.groupBy("run_a", "run_b", "a", "b", "words").agg(F.count("*").alias("n"))

    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for run_a, run_b, a, b, words, n in batch.itertuples(index=False):
                times = np.random.default_rng([seed, a, b, words]).poisson(n, draws)
                sums.setdefault((run_a, run_b), np.zeros((3, draws), dtype=np.int64))
                sums[run_a, run_b] += np.array([[a], [b], [words]]) * times
        for (run_a, run_b), (a, b, words) in sums.items():
            yield pd.DataFrame({"run_a": run_a, "run_b": run_b, "draw": np.arange(draws), "a": a, "b": b, "words": words})

    drawn = (alike.mapInPandas(redraw, SUMS_SCHEMA).groupBy("run_a", "run_b", "draw")
             .agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("words").alias("words")))
    spread = F.percentile(error_rate(F.col("a") - F.col("b"), "words"), F.array(F.lit(0.025), F.lit(0.975)))
    intervals = drawn.groupBy("run_a", "run_b").agg(spread.alias("spread"))
    totals = alike.groupBy("run_a", "run_b").agg(
        F.sum("n").alias("clips"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("a", "b", "words")])
    return totals.join(intervals, ["run_a", "run_b"]).select(
        "run_a", "run_b", "clips", error_rate("a", "words").alias("wer_a"), error_rate("b", "words").alias("wer_b"),
        error_rate(F.col("a") - F.col("b"), "words").alias("difference"),
        F.get("spread", F.lit(0)).alias("low"), F.get("spread", F.lit(1)).alias("high"))
