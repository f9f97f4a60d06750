"""Personal data, compared with plain patterns and with disguises made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from voxframe.llm.pii import document_personal_data, find_personal_data, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _fits(kind, found):
    digits = [int(d) for d in re.findall("[0-9]", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _by_patterns(text):
    return {(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if _fits(kind, m[0])}


def test_plain_finds_equal_the_patterns():
    rng = random.Random(5)
    pieces = ["a.b@c-d.e", "@", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-4477",
              "+", " ", ".", "-", "é", "0", "12", "007.1.1.001", "a", "\n", "99999999999999999999", "@@", "b@c.d.e@f.g"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert {f[:3] for f in find_personal_data(text) if f[3]} == _by_patterns(text), text


# Invented identifiers in disguise; each stands between other words.
@pytest.mark.parametrize("kind, hidden", [
    ("email", "jane (at) example (dot) com"), ("email", "jane at mail dot example dot org"), ("email", "jаne.doe@exаmple.com"),
    ("email", "jane@example[.]com"), ("email", "ja​ne@exam­ple.com"), ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("phone", "plus one five five five zero one zero four four seven seven"), ("phone", "+1 555 ٠١٠ ٤٤٧٧"),
    ("card", "four one one one one one one one one one one one one one one one"), ("ip", "10 dot 20 dot 30 dot 40"),
    ("ip", "10[.]20[.]30[.]40"),
])
def test_disguised_finds_have_their_place_in_the_source(kind, hidden):
    for before, after in (("", ""), ("écrivez: ", " bitte"), ("a@b.cd​ и ", ", sí")):
        spans = [f for f in find_personal_data(before + hidden + after) if f[0] == kind and not f[3]]
        assert [(before + hidden + after)[s:e] for _, s, e, _ in spans] == [hidden]


def test_ordinary_texts_have_none():
    for text in ("We met at noon, dot the i.", "Look at example.com", "one two three go", "Смотри на сайт", "un deux trois", "3.14 15"):
        assert find_personal_data(text) == []


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "1" * 300_000), (4, "a" * 300_000 + "@"), (5, "+1" + "(" * 100_000), (6, "a@b.c"), (6, "a@b.c")]
    docs = spark.createDataFrame(rows, "kind int, text string")
    got = [(r.kind, len(r.found)) for r in docs.select("kind", personal_data().alias("found")).collect()]
    assert sorted(got) == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1), (6, 1)]
    assert docs.where(F.lit(False)).select(personal_data()).count() == 0


def test_documents_of_a_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 9
    for r in rows:
        plain = sorted(_by_patterns(texts[r.doc_id] or ""), key=lambda f: (f[1], [*PLAIN].index(f[0])))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(f[0] == k for f in plain) for k in PLAIN]
        listed = ",".join("%s:%d:%d" % f for f in plain)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and (r.n_disguised or r.spans == listed)
