"""Edit-distance scoring expressions for word and character error rates.

Word distance needs no UDF: the words of both sides are numbered within their
union and each number becomes one supplementary-plane code point, so Spark's
code-point ``levenshtein`` over the coded strings is the word-level distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.functions.text import scoring_text, words

# Word numbers start at U+10000 so that no code is a surrogate or a control character.
_WORD_CODE_BASE = 65536


def _word_code(u: Column, w: Column) -> Column:
    cp = F.array_position(u, w) + _WORD_CODE_BASE
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def with_edit_counts(df: DataFrame, ref: str, hyp: str, prefix: str = "") -> DataFrame:
    """Add word and character edit counts and reference lengths of two text columns.

    Both texts are first normalised for scoring (null as '', whitespace runs to
    one space, ends trimmed). Adds ``word_edits``, ``ref_words``, ``char_edits``
    and ``ref_chars`` (with an optional prefix). Each intermediate array is its
    own projection so lambdas read a column, not a re-evaluated expression.
    """
    cols = df.columns
    out = df.withColumns({"_sr": scoring_text(ref), "_sh": scoring_text(hyp)})
    out = out.withColumns({"_rw": words("_sr"), "_hw": words("_sh")})
    out = out.withColumn("_u", F.array_union("_rw", "_hw"))
    u = F.col("_u")
    out = out.withColumns({
        "_rc": F.array_join(F.transform("_rw", lambda w: _word_code(u, w)), ""),
        "_hc": F.array_join(F.transform("_hw", lambda w: _word_code(u, w)), ""),
    })
    return out.select(
        *cols,
        F.levenshtein("_rc", "_hc").cast("long").alias(prefix + "word_edits"),
        F.size("_rw").cast("long").alias(prefix + "ref_words"),
        F.levenshtein("_sr", "_sh").cast("long").alias(prefix + "char_edits"),
        F.length("_sr").cast("long").alias(prefix + "ref_chars"),
    )


def error_rate(edits: Column | str, total: Column | str) -> Column:
    """edits / total as a double; null when total is 0 (rates may exceed 1)."""
    e = F.col(edits) if isinstance(edits, str) else edits
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(e.cast("double"), F.when(t != 0, t.cast("double")))
