"""Character edits between references and hypotheses: which letters are confused.

Edit distances alone need one row of the edit table at a time; telling the edits
apart needs a way back through all of it. Texts can be thousands of letters long, so
only some rows of the table are kept, and those between are worked out again on the
way back. Pairs of similar length share the work in batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions.scoring import error_rate
from voxframe.functions.text import scoring_text

#: Rows of the edit table between two that are kept, and cells per row in one batch.
KEPT_EVERY, CELLS = 64, 60_000
EDITS_SCHEMA = "run string, ref_char string, hyp_char string, edits bigint"


def _codes(texts: list[str], filler: int) -> np.ndarray:
    out = np.full((len(texts), max(1, *map(len, texts))), filler, dtype=np.int32)
    for row, text in zip(out, texts):
        row[:len(text)] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<i4")
    return out


def _batch_edits(refs: list[str], hyps: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of a batch as reference codes and hypothesis codes plus one, 0 where a side has none."""
    a, b = _codes(refs, -1), _codes(hyps, -2)
    across = np.arange(b.shape[1] + 1, dtype=np.int32)

    def following(row: np.ndarray, i: int) -> np.ndarray:
        best = np.concatenate([np.full((len(a), 1), i, dtype=np.int32),
                               np.minimum(row[:, :-1] + (b != a[:, i - 1:i]), row[:, 1:] + 1)], axis=1)
        # An insertion costs one more than its left neighbour.
        return np.minimum.accumulate(best - across, axis=1) + across

    row = np.tile(across, (len(a), 1))
    kept = [row]
    for i in range(1, a.shape[1] + 1):
        row = following(row, i)
        if i % KEPT_EVERY == 0:
            kept.append(row)
    i, j = np.array([len(r) for r in refs]), np.array([len(h) for h in hyps])
    for number in reversed(range(len(kept))):
        first = number * KEPT_EVERY
        table = [kept.pop()]
        for k in range(first + 1, min(first + KEPT_EVERY, a.shape[1]) + 1):
            table.append(following(table[-1], k))
        table = np.stack(table)
        while len(at := np.flatnonzero((i > first) | ((first == 0) & (j > 0)))):
            r, c = i[at], j[at]
            here, x, y = table[r - first, at, c], a[at, r - 1], b[at, c - 1]
            above = np.maximum(r - 1 - first, 0)
            pair = (r > 0) & (c > 0) & (here == table[above, at, np.maximum(c - 1, 0)] + (x != y))
            dropped = ~pair & (r > 0) & (here == table[above, at, c] + 1)
            edit = ~pair | (x != y)
            yield np.where(pair | dropped, x + 1, 0)[edit], np.where(dropped, 0, y + 1)[edit]
            i[at] -= pair | dropped
            j[at] -= ~dropped


def edit_counts(refs: list[str], hyps: list[str]) -> Counter:
    """How often each (reference letter, hypothesis letter) differs over all pairs; '' stands
    for a missing one. Every pair is aligned with the fewest edits. Among equal ways, going
    from the end to the start, a match or substitution comes before a deletion and that
    before an insertion."""
    counts: Counter = Counter()
    order = sorted((k for k in range(len(refs)) if refs[k] != hyps[k]), key=lambda k: (len(hyps[k]), len(refs[k])))
    while order:
        n = max(1, CELLS // (len(hyps[order[-1]]) + 1))
        batch, order = order[-n:], order[:-n]
        for x, y in _batch_edits([refs[k] for k in batch], [hyps[k] for k in batch]):
            counts.update(zip(x.tolist(), y.tolist()))
    return Counter({(chr(x - 1) if x else "", chr(y - 1) if y else ""): n for (x, y), n in counts.items()})


def letter_confusions(pairs: DataFrame, by: str = "run") -> DataFrame:
    """Per group: every reference letter and differing hypothesis letter, how often they
    meet, how often the reference letter occurs and their ratio. ``pairs`` has ``ref`` and
    ``hyp``, which are normalised as for scoring. An insertion has '' as reference letter
    and null counts; a deletion has '' as hypothesis letter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for run, own in batch.groupby("run"):
                refs = own["ref"].tolist()
                out += [(run, *edit, n) for edit, n in edit_counts(refs, own["hyp"].tolist()).items()]
                # A null on the hypothesis side marks how often a letter occurs.
                out += [(run, letter, None, n) for letter, n in Counter("".join(refs)).items()]
            yield pd.DataFrame(out, columns=["run", "ref_char", "hyp_char", "edits"])

    texts = pairs.select(F.col(by).alias("run"), scoring_text("ref").alias("ref"), scoring_text("hyp").alias("hyp"))
    sums = texts.mapInPandas(count, EDITS_SCHEMA).groupBy("run", "ref_char", "hyp_char").agg(F.sum("edits").alias("edits"))
    met = sums.where("hyp_char is null").select("run", "ref_char", F.col("edits").alias("ref_count"))
    found = sums.where("hyp_char is not null").join(met, ["run", "ref_char"], "left")
    return found.select(F.col("run").alias(by), "ref_char", "hyp_char", "edits", "ref_count", error_rate("edits", "ref_count").alias("rate"))
