"""Text normalisation as native Spark Column expressions.

Each step propagates null. A profile composes the steps into one nested
expression that Catalyst evaluates in a single projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.config import NON_WS_CLASS, WS_CLASS, Profile, get_profile


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(col: Column | str, chars: str) -> Column:
    """Delete every occurrence of each listed character (``a-b`` becomes ``ab``)."""
    return F.translate(_col(col), chars, "")


def char_class(chars: str) -> str:
    """A regex character class matching exactly the listed characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def strip_pattern(col: Column | str, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_col(col), pattern, "")


def lowercase(col: Column | str) -> Column:
    """Unicode lowercasing, each code point by itself: a capital sigma becomes the same
    letter at a word's end as elsewhere, and a dotted capital I a plain i."""
    return F.lower(F.translate(_col(col), "Σİ", "σi"))


def trim_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of the 29-character Unicode set.

    Spark's ``trim`` only removes U+0020, so the class is spelled out.
    """
    return F.regexp_replace(_col(col), f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


def replace_sequences(col: Column | str, rules) -> Column:
    """Apply literal replacements in order, each left to right without overlap."""
    out = _col(col)
    for src, dst in rules:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def fold_letters(col: Column | str, sources: str, targets: str, delete: str = "") -> Column:
    """Simultaneous letter substitution ``sources[i] -> targets[i]`` plus deletions.

    One ``translate`` call, so rules never cascade; use :func:`replace_sequences`
    when they must.
    """
    if len(sources) != len(targets):
        raise ValueError("sources and targets must have the same length")
    return F.translate(_col(col), sources + delete, targets)


def replace_word_final(col: Column | str, rules) -> Column:
    """Rewrite letters at the end of a word.

    A letter is word-final when the next character is not a Unicode letter,
    number or underscore, or the text ends.
    """
    out = _col(col)
    for src, dst in rules:
        out = F.regexp_replace(out, re.escape(src) + r"(?![\p{L}\p{N}_])", dst.replace("$", r"\$"))
    return out


def collapse_whitespace(col: Column | str) -> Column:
    """Turn each maximal whitespace run into one space, without trimming."""
    return F.regexp_replace(_col(col), WS_CLASS + "+", " ")


def has_non_whitespace(col: Column | str) -> Column:
    """True when the text has a character outside the whitespace set; null for null."""
    return _col(col).rlike(NON_WS_CLASS)


def preview(col: Column | str, width: int = 100) -> Column:
    """Cut text longer than ``width`` code points and append ``...``."""
    c = _col(col)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def normalize_text(col: Column | str, profile: str | Profile = "basic") -> Column:
    """Compose the cleaning steps of a profile into one expression.

    Order: strip characters (or a pattern), lowercase, sequence rewrites,
    letter folds, word-final rules, whitespace collapsing, trimming.
    """
    p = get_profile(profile)
    out = _col(col)
    if p.strip_chars:
        out = strip_chars(out, p.strip_chars)
    if p.strip_regex:
        out = strip_pattern(out, p.strip_regex)
    if p.lowercase:
        out = lowercase(out)
    if p.sequences:
        out = replace_sequences(out, p.sequences)
    if p.fold_from or p.fold_delete:
        out = fold_letters(out, p.fold_from, p.fold_to, p.fold_delete)
    if p.word_final:
        out = replace_word_final(out, p.word_final)
    if p.collapse_whitespace:
        out = collapse_whitespace(out)
    if p.trim:
        out = trim_whitespace(out)
    return out


def characters(col: Column | str) -> Column:
    """The text as an array of one-code-point strings (``[]`` for ``''``).

    ``split(s, '')`` alone returns ``['']`` for the empty string, hence the guard.
    """
    c = _col(col)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ""))


def code_point(ch: Column | str) -> Column:
    """The code point of a one-character string."""
    return F.ascii(_col(ch))


def words(col: Column | str) -> Column:
    """Space-separated words of already collapsed and trimmed text; ``[]`` for ``''``."""
    c = _col(col)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def scoring_text(col: Column | str) -> Column:
    """Scoring normalisation: null as '', whitespace runs to one space, ends trimmed."""
    return trim_whitespace(collapse_whitespace(F.coalesce(_col(col), F.lit(""))))
