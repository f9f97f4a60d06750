"""A file format for token ids: fixed-size blocks, transposed and compressed.

Ids of a block are split into planes, which hold the same byte (or the same bit)
of every id. High planes are almost constant, so zstandard shrinks them to
nearly nothing. An index at the end gives every plane's place and every
document's length, so a reader can fetch any range of ids without the rest.

Layout: ``MAGIC``, the planes of block 0, 1, ..., the index (a numpy archive),
its length in 8 bytes, ``MAGIC``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"IDPLANES"
BLOCK = 1 << 16


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 4 byte planes, or 32 bit planes, of unsigned 32-bit ids; all-zero planes are empty."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(c).tobytes() if c.any() else b"" for c in np.ascontiguousarray(rows.T)]
    return [c.tobytes() if c.any() else b"" for c in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    bits = len(planes) == 32
    rows = np.zeros((len(planes), n), dtype=np.uint8)
    for row, plane in zip(rows, planes, strict=True):
        if plane:
            data = np.frombuffer(plane, dtype=np.uint8)
            row[:] = np.unpackbits(data, count=n) if bits else data
    flat = np.ascontiguousarray(rows.T)
    return (np.packbits(flat, axis=1, bitorder="little") if bits else flat).reshape(-1).view("<u4")


class PlaneWriter:
    def __init__(self, out: BinaryIO, bits: bool = False):
        self.out, self.bits, self.at = out, bits, out.write(MAGIC)
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.waiting: list[np.ndarray] = []
        self.held = self.tokens = 0
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.places: list[list[int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                self._block(ids[at:at + BLOCK])
            self.waiting, self.held = [ids[whole:].copy()], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        sizes = []
        for plane in to_planes(ids, self.bits):
            data = self.pack(plane) if plane else b""
            self.out.write(data)
            sizes.append(len(data))
        self.places.append([self.at, *sizes])
        self.at += sum(sizes)
        self.tokens += len(ids)

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        index = io.BytesIO()
        np.savez_compressed(index, places=np.array(self.places, dtype=np.int64),
                            lengths=np.array(self.lengths, dtype=np.int64),
                            ids=np.array([d or 0 for d in self.doc_ids], dtype=np.int64),
                            unnamed=np.array([d is None for d in self.doc_ids], dtype=bool))
        self.out.write(index.getvalue())
        self.out.write(len(index.getvalue()).to_bytes(8, "little") + MAGIC)
        self.out.close()


class PlaneReader:
    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(0, 2)
        end = file.tell()
        file.seek(end - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token-plane file, or its end is missing")
        size = int.from_bytes(tail[:8], "little")
        file.seek(end - 16 - size)
        with np.load(io.BytesIO(file.read(size))) as index:
            self.places, self.lengths = index["places"], index["lengths"]
            self.doc_ids, self.unnamed = index["ids"], index["unnamed"]
        self.tokens = int(self.lengths.sum())
        self.unpack = zstandard.ZstdDecompressor().decompress

    def block(self, k: int) -> np.ndarray:
        at, *sizes = self.places[k].tolist()
        self.file.seek(at)
        data, planes, start = self.file.read(sum(sizes)), [], 0
        for size in sizes:
            planes.append(self.unpack(data[start:start + size]) if size else b"")
            start += size
        return from_planes(planes, min(BLOCK, self.tokens - k * BLOCK))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only their blocks are read."""
        start, stop = max(0, start), min(stop, self.tokens)
        if start >= stop:
            return np.zeros(0, dtype="<u4")
        first = start // BLOCK
        ids = np.concatenate([self.block(k) for k in range(first, (stop - 1) // BLOCK + 1)])
        return ids[start - first * BLOCK:stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, place of the first token in the file, and tokens of each document."""
        at, kept, ready, block = 0, np.zeros(0, dtype="<u4"), 0, 0
        for doc_id, unnamed, n in zip(self.doc_ids.tolist(), self.unnamed.tolist(), self.lengths.tolist(), strict=True):
            parts = [kept[ready:ready + n]]
            have, ready = len(parts[0]), ready + n
            while have < n:
                kept, block = self.block(block), block + 1
                parts.append(kept[:n - have])
                ready = len(parts[-1])
                have += ready
            yield None if unnamed else doc_id, at, parts[0] if len(parts) == 1 else np.concatenate(parts)
            at += n
