"""Personal data in texts, also in disguise, with its place in the text as written.

Emails, IP addresses, card and phone numbers are found by fixed patterns. People
hide them from such patterns: with letters of other alphabets that look alike,
spelled digits, ``(at)`` and ``dot``. So each text also goes through a row of
transducers that write these in plain characters and remember what stood there.
What the patterns find in the rewritten text is traced back through them to
places in the source, so it can be cut out or masked there.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.session import in_small_batches

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never begins inside a run of digits, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters, and below each the Latin letter that it looks like.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсхуһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν",
                      "ABESIJKMHOPCTXYaesijopcxyhdqwABEZHIKMNOPTYXopv", strict=True))
#: Soft hyphen, zero-width characters and the byte order mark.
INVISIBLE = "­​‌‍⁠﻿"
#: The digits 0 to 9 in English, German, French and Spanish.
DIGITS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())}

_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_DOT = "(?:dot|punkt|point|punto)"
_AT = "(?:at|ät|arobase|arroba)"
_NAME = "[A-Za-z0-9-]+"
SPELLED = re.compile(rf"(?:\bplus\s+)?\b{_DIGIT}(?:[\s,-]{{1,3}}(?:{_DIGIT}\b|[0-9])){{2,}}", re.I)
SPOKEN_DOT = re.compile(rf"\s*[\[({{<]\s*(?:{_DOT}|\.)\s*[\])}}>]\s*|(?<=[0-9])\s+{_DOT}\s+(?=[0-9])", re.I)
SPOKEN_AT = re.compile(rf"\s*[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*", re.I)
#: A bare "at" or "dot" is an ordinary word: only both together disguise an address.
SPOKEN_ADDRESS = re.compile(rf"(?:(?<=[A-Za-z0-9])\s+{_AT}\s+|@){_NAME}(?:\s+{_DOT}\s+{_NAME})+", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(d // 5 + 2 * d % 10 for d in back[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Each ``@`` is tried with all of the name before it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, (last := domain.end())
        at = text.find("@", max(at + 1, last))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find in a text as it stands. Kinds may overlap."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


class Rewriting:
    """One transducer: a text with all matches of a pattern written anew, and the
    way back from places in the result to places in the source."""

    def __init__(self, source: str, pattern: re.Pattern, write: Callable[[re.Match], str]):
        pieces, length, last = [], 0, 0
        self.starts, self.ends, self.origins = [], [], []
        for m in pattern.finditer(source):
            new = write(m)
            length += m.start() - last
            pieces += source[last:m.start()], new
            self.starts.append(length)
            self.ends.append(length := length + len(new))
            self.origins.append(m.span())
            last = m.end()
        self.text = "".join([*pieces, source[last:]]) if pieces else source

    def _origin(self, place: int) -> tuple[int, int]:
        """Where the character at ``place`` comes from."""
        i = bisect_right(self.starts, place) - 1
        if i < 0:
            return place, place + 1
        if place < self.ends[i]:
            return self.origins[i]
        moved = place + self.origins[i][1] - self.ends[i]
        return moved, moved + 1

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


_plain_forms: dict[str, str] = {}


def plain_form(char: str) -> str:
    """The ASCII character that one of another script or width stands for; others stay."""
    if char not in _plain_forms:
        like = LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
        like = like if len(like) == 1 else char
        digit = unicodedata.decimal(like, None)
        _plain_forms[char] = "" if char in INVISIBLE else like if like < "\x80" else char if digit is None else str(digit)
    return _plain_forms[char]


def _spelled_digits(m: re.Match) -> str:
    found = re.findall(r"[^\W\d_]+|\d", m[0].lower())
    return "".join("+" if word == "plus" else DIGITS.get(word, word) for word in found)


def _spoken_address(m: re.Match) -> str:
    words = [w for w in re.split(r"[\s@]+", m[0]) if w]
    return "@" + ".".join(words[len(words) + 1 & 1::2])


def undisguised(text: str) -> list[Rewriting]:
    """The transducers that change the text, in order; none for most texts."""
    steps = []

    def step(pattern: re.Pattern, write: Callable[[re.Match], str]) -> None:
        made = Rewriting(steps[-1].text if steps else text, pattern, write)
        if made.starts:
            steps.append(made)

    if odd := [c for c in set(text) if c > "\x7f" and plain_form(c) != c]:
        step(re.compile("[" + re.escape("".join(odd)) + "]"), lambda m: plain_form(m[0]))
    step(SPELLED, _spelled_digits)
    step(SPOKEN_DOT, lambda m: ".")
    step(SPOKEN_AT, lambda m: "@")
    step(SPOKEN_ADDRESS, _spoken_address)
    return steps


def find_personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end (exclusive) and whether it is written plainly, in order of
    start and kind. A disguised find counts unless a plain one of its kind covers it."""
    plain = list(identifiers(text))
    found = [(*span, True) for span in plain]
    if steps := undisguised(text):
        for kind, start, end in identifiers(steps[-1].text):
            for made in reversed(steps):
                start, end = made.origin(start, end)
            if not any(k == kind and s <= start and end <= e for k, s, e in plain):
                found.append((kind, start, end, False))
    return sorted(set(found), key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def personal_data(text: Column | str = "text") -> Column:
    """An array of the text's identifiers: ``kind``, ``start`` and ``end`` (code
    points, end exclusive) and ``plain``, false for disguised ones. Null and empty
    texts have none."""

    @F.arrow_udf(SPANS_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "plain"), f, strict=True)) for f in find_personal_data(t.as_py() or "")]
                            for t in texts], kind)

    return find(F.col(text) if isinstance(text, str) else text)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data of every document: how many plain identifiers of each kind, a
    digest of their places, the number of disguised ones, and the places of all."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    found = docs.select("doc_id", personal_data().alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    return found.select(
        "doc_id", *[F.size(_of_kind(plain, k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(plain)).cast("long").alias("n_disguised"))
