"""Archives: exact round trip, revisits, magic inside payloads, split and damaged files."""

from __future__ import annotations

import hashlib

import pytest

from voxframe.llm.warc import archive_pages, read_archive, write_archive

#: A page made up for the test that contains what looks like a record, with a plausible length.
POSING = "x" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n\r\nWARC/1."
PAGES = [(5, "u5", "same" * 40), (2, "u2", "same" * 40), (9, None, "same" * 40), (3, "a\r\nb", "short"), (4, "u", "short"),
         (6, "u", None), (7, "u", ""), (8, "u", POSING), (10, "u", POSING), (11, "u", "é😀\r\n\r\n" * 9), (12, "u", "long " * 300_000),
         (13, "WARC/1.0\r\n", "end"), *[(i, f"u{i}", f"page {i} " * (i % 90)) for i in range(100, 400)]]


@pytest.mark.parametrize(("compression", "split"), [("gzip", "128m"), ("none", "20k")])
def test_round_trip(spark, compression, split):
    pages = spark.createDataFrame([(*p, "k") for p in PAGES], "page_id long, url string, html string, digest string")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        folder = write_archive(pages.repartition(3), compression=compression)
        got = {int(r.fields["warc-record-id"][10:-1]): r for r in read_archive(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(got) == len(PAGES)
    for page_id, url, html in PAGES:
        fields, payload = got[page_id].fields, (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "") == (html or ""))
        again = len(payload) >= 100 and first != page_id
        assert fields["warc-type"] == ("revisit" if again else "response")
        assert fields.get("warc-refers-to") == (f"<urn:page:{first}>" if again else None)
        assert bytes(got[page_id].payload) == (b"" if again else payload)
        assert fields["warc-payload-digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()


def test_pages_are_described_from_the_archive(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = archive_pages(spark, sf001).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    assert all((r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), hashlib.sha256(pages[r.page_id]).hexdigest())
               for r in rows)


def test_damaged_and_empty_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 4\r\n\r\ndata\r\n\r\n"
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "cut.warc").write_bytes(record * 3 + b"junk" + record)
    (tmp_path / "a" / "whole.warc").write_bytes(record * 2)
    got = read_archive(spark, str(tmp_path / "a")).collect()
    assert sorted((r.file[-8:], r.at) for r in got) == [("cut.warc", i * len(record)) for i in range(3)] + [
        ("ole.warc", i * len(record)) for i in range(2)]
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(spark, write_archive(pages)).count() == 0
