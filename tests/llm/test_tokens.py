"""Token files: ids equal the tokenizer's, and files read back exactly."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voxframe.llm import planes
from voxframe.llm.tokens import encode_documents, read_token_files, write_token_files

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def plain():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


class Kept(io.BytesIO):
    def close(self):
        self.data = self.getvalue()


@settings(deadline=None, max_examples=40)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=60), max_size=12), st.booleans(), st.integers(1, 50))
def test_planes_round_trip(documents, bits, block):
    whole, planes.BLOCK = planes.BLOCK, block
    try:
        out = Kept()
        writer = planes.PlaneWriter(out, bits)
        for i, ids in enumerate(documents):
            writer.add(i or None, np.array(ids, dtype="<u4"))
        writer.close()
        reader = planes.PlaneReader(io.BytesIO(out.data))
        flat = [t for d in documents for t in d]
        assert [(i or 0, d.tolist()) for i, _, d in reader.documents()] == list(enumerate(documents))
        for a, b in ((0, len(flat)), (3, 40), (len(flat) - 1, len(flat) + 5)):
            assert reader.read(a, b).tolist() == flat[max(a, 0):b]
    finally:
        planes.BLOCK = whole


def test_a_cut_file_is_refused():
    out = Kept()
    writer = planes.PlaneWriter(out)
    writer.add(1, np.arange(9, dtype="<u4"))
    writer.close()
    with pytest.raises(ValueError, match="end is missing"):
        planes.PlaneReader(io.BytesIO(out.data[:-3]))


def test_documents_equal_the_tokenizer(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got, start = {r.doc_id: r for r in encode_documents(docs).collect()}, 0
    for doc_id, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids, row = plain(text), got.pop(doc_id)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert not got


def test_odd_texts(spark, plain):
    texts = [None, "", " \n\t ", "it's Æ ﬁ é  x\x1cy", "a<|endoftext|>b <|startoftext|>", "don 't 're", "ΑΣ ΟΔΟΣ.",
             "long " * 50_000, "x" * 3000]
    docs = spark.createDataFrame([(9 - i, t, "k") for i, t in enumerate(texts)] + [(None, "n", "k"), (4, "twice", "k")],
                                 "doc_id long, text string, start string")
    files = write_token_files(docs, TOKENIZER, bits=True)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id or 0, r.text or ""))
    assert [(r.doc_id, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in rows] == [(d.doc_id, plain(d.text)) for d in want]
    assert encode_documents(docs.limit(0)).count() == 0
