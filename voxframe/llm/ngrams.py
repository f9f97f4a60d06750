"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen
and Goodman, Computer Speech and Language 1999), counted in Spark.

The model is a set of files on the shared storage. The vocabulary is an array of
word hashes in ascending order, and a word's place in it is its number. Bigrams
are ascending arrays of ``first * places + second``, and trigrams of
``bigram * places + third`` with the bigram's place in its file. Workers memory-map
the files and find counts by binary search, so a model may be larger than their memory.

As usual with this smoothing, trigrams count by their occurrences and bigrams by
the different words before them. Nothing comes before a text, so bigrams at its
beginning count by their occurrences too.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.llm.storage import open_for_read, open_for_write, saved, shared_folder
from voxframe.session import in_small_batches

#: The vocabulary is cut into this many files by the first bits of the hash.
PART_BITS = 4
#: Followers of one word are spread over this many bigram files, as a common word has very many.
SPREAD = 16
#: Words handled at once, tokens counted before a task hands them on, and words that a task remembers.
CHUNK, COUNTED, REMEMBERED = 200_000, 4_000_000, 300_000
#: White space can't be in a word, so this stands for the end of a text.
END = b"\n"
WORD = np.dtype([("hash", "<u8"), ("count", "<i8")])
#: Of a word as the first of a bigram: the sum of those bigrams' counts, and followers with count 1, 2 and more.
#: ``before`` counts the different words seen before it.
USE = np.dtype([("total", "<i8"), ("once", "<i4"), ("twice", "<i4"), ("often", "<i4"), ("before", "<i4")])
#: Of a bigram: its count, tokens after it, and the share of their probability left to shorter contexts.
PAIR = np.dtype([("count", "<u4"), ("total", "<u4"), ("back", "<f4")])


def words_of(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z as a-z, then the end."""
    return [*text.lower().split(), END]


def _pack(numbers: np.ndarray) -> bytes:
    """Compress ascending or small numbers: differences, byte by byte."""
    steps = np.diff(numbers.astype("<u8"), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").reshape(-1), dtype=np.uint64)


def _write(folder: str, rows: np.ndarray) -> str:
    file = f"{folder}/{uuid.uuid4().hex}"
    with open_for_write(file) as out:
        out.write(rows.tobytes())
    return file


@lru_cache(maxsize=16384)
def mapped(file: str, kind: np.dtype) -> np.ndarray:
    """An array file, memory-mapped; from a store that can't be mapped it is copied to this worker first."""
    if file.startswith("file://"):
        path = file.removeprefix("file://")
    else:
        with open_for_read(file) as source, tempfile.NamedTemporaryFile(delete=False) as copy:
            path = copy.name
            while block := source.read(1 << 24):
                copy.write(block)
    return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, dtype=kind)


def _write_numbers(folder: str, numbers: np.ndarray) -> list[str]:
    """Store distinct ascending numbers as their lower halves and where those of each upper half begin."""
    upper = numbers >> 32
    edges = np.searchsorted(upper, np.arange(upper[-1] + 2 if len(upper) else 1))
    return [_write(folder, (numbers & 0xFFFFFFFF).astype("<u4")), _write(folder, edges.astype("<i8"))]


def _find(files: list[str], numbers: np.ndarray) -> np.ndarray:
    """Places of numbers among stored ones, -1 for those not there."""
    lower, edges = mapped(files[0], np.dtype("<u4")), mapped(files[1], np.dtype("<i8"))
    if not len(lower):
        return np.full(len(numbers), -1)
    upper, sought = numbers >> 32, (numbers & 0xFFFFFFFF).astype("<u4")
    inside = upper < len(edges) - 1
    upper = np.where(inside, upper, 0)
    low, end = edges[upper], edges[upper + 1]
    high = end
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        less = (lower.take(middle, mode="clip") < sought) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return np.where(inside & (low < end) & (lower.take(low, mode="clip") == sought), low, -1)


def _groups(shard: np.ndarray) -> list[np.ndarray]:
    """Places of equal values, by ascending value."""
    order = np.argsort(shard.astype(np.min_scalar_type(int(shard.max(initial=0)))), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []


@dataclass
class Vocabulary:
    """The words of the training texts, numbered by the order of their hashes."""

    files: list[str]
    starts: np.ndarray
    tokens: int

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of words; -1 and 0 for unknown ones."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        place, count = np.full(len(words), -1, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        part = (hashes >> np.uint64(64 - PART_BITS)).astype(np.int64)
        for p in np.unique(part).tolist():
            rows, at = mapped(self.files[p], WORD), np.flatnonzero(part == p)
            if len(rows):
                found = np.searchsorted(rows["hash"], hashes[at]).clip(max=len(rows) - 1)
                same = rows["hash"][found] == hashes[at]
                place[at[same]], count[at[same]] = self.starts[p] + found[same], rows["count"][found[same]]
        return place, count


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Texts in groups of about ``CHUNK`` words: index of the first, all words, and each text's number of words."""
    words: list[bytes] = []
    sizes: list[int] = []
    for i, text in enumerate(texts):
        found = words_of(text)
        words += found
        sizes.append(len(found))
        if len(words) >= CHUNK or i == len(texts) - 1:
            yield i + 1 - len(sizes), words, np.array(sizes)
            words, sizes = [], []


def count_words(texts: DataFrame) -> Vocabulary:
    """``texts`` has one binary column, ``text``."""
    folder = shared_folder(texts.sparkSession, "ngram-words")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words_of(text))
                if len(total) > REMEMBERED:
                    yield table(total)
                    total.clear()
        yield table(total)

    def table(total: Counter[bytes]) -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, total), dtype=np.uint64, count=len(total))
        return pd.DataFrame({"word": hashes.view(np.int64), "n": np.fromiter(total.values(), dtype=np.int64, count=len(total))})

    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = np.empty(len(rows), dtype=WORD)
        out["hash"], out["count"] = rows["word"].to_numpy().view(np.uint64), rows["n"]
        out.sort(order="hash")
        return pd.DataFrame({"part": [key[0]], "file": [_write(folder, out)], "words": [len(out)], "tokens": [int(out["count"].sum())]})

    counted = texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    parts = saved(counted.groupBy(F.shiftrightunsigned("word", 64 - PART_BITS).cast("int").alias("part"))
                  .applyInPandas(write, "part int, file string, words long, tokens long"), "ngram-word-files").collect()
    by_part = {p.part: p for p in parts}
    files = [by_part[p].file if p in by_part else "" for p in range(1 << PART_BITS)]
    if len(by_part) < len(files):
        empty = _write(folder, np.zeros(0, dtype=WORD))
        files = [f or empty for f in files]
    sizes = [by_part[p].words if p in by_part else 0 for p in range(len(files))]
    return Vocabulary(files, np.cumsum([0, *sizes]), sum(p.tokens for p in parts))


def _shard(first: np.ndarray, second: np.ndarray, places: int, shards: int) -> np.ndarray:
    return (first * shards // places + second % SPREAD * (shards // SPREAD + 1)) % shards


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, given how
    many have the counts 1 to 4. Too few data for an estimate give plain fixed ones."""
    n = np.asarray(n, dtype=float)
    if n.min() <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *np.clip([k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, (0.95, 1.95, 2.95))])


@dataclass
class TrigramModel:
    vocabulary: Vocabulary
    #: By part of the vocabulary.
    use_files: list[str]
    #: By shard: the bigrams' numbers and ``PAIR`` rows, the trigrams' numbers and counts, and the type of those counts.
    pair_files: dict[int, list[str]]
    triple_files: dict[int, list[str]]
    shards: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Different bigrams, and the share of the unigram level that goes to all words alike.
    pairs: int
    rest: float
    known: dict[bytes, int] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._forget()

    def _forget(self) -> None:
        """Slot 0 stands for the beginning of a text."""
        self.known, self.slots = {b"": 0}, 1
        self.place, self.count, self.total = (np.zeros(REMEMBERED + CHUNK + 1, dtype=np.int64) for _ in range(3))
        self.back, self.chance = (np.zeros(REMEMBERED + CHUNK + 1) for _ in range(2))
        self.place[0] = self.vocabulary.size
        self._fill(0, 1)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k in self.__dataclass_fields__ and k != "known"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.known = {}

    def _fill(self, low: int, high: int) -> None:
        """Look up how the words in these slots are used."""
        place, starts = self.place[low:high], self.vocabulary.starts
        use = np.zeros(high - low, dtype=USE)
        part = np.searchsorted(starts[1:-1], place, "right")
        for p in np.unique(part[place >= 0]).tolist():
            at = np.flatnonzero((part == p) & (place >= 0))
            use[at] = mapped(self.use_files[p], USE)[place[at] - starts[p]]
        take, least = self.pair_discounts, self.word_discounts
        freed = take[1] * use["once"] + take[2] * use["twice"] + take[3] * use["often"]
        self.total[low:high] = use["total"]
        self.back[low:high] = np.where(use["total"] > 0, freed / use["total"].clip(1), 1.0)
        before = use["before"]
        self.chance[low:high] = ((before - least[before.clip(max=3)]) / max(self.pairs, 1)
                                 + self.rest / (self.vocabulary.size + 1))

    def _slots_of(self, words: list[bytes]) -> np.ndarray:
        if not self.known or self.slots > REMEMBERED:
            self._forget()
        new = list({w for w in words if w not in self.known})
        if new:
            low, self.slots = self.slots, self.slots + len(new)
            if self.slots > len(self.place):  # one very long text
                grow = self.slots - len(self.place)
                for name in ("place", "count", "total", "back", "chance"):
                    old = getattr(self, name)
                    setattr(self, name, np.concatenate((old, np.zeros(grow, dtype=old.dtype))))
            self.place[low:self.slots], self.count[low:self.slots] = self.vocabulary.find(new)
            self.known.update(zip(new, range(low, self.slots), strict=True))
            self._fill(low, self.slots)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of bigrams of word numbers: shard, place in it (-1: never seen) and ``PAIR`` row."""
        places = self.vocabulary.size + 1
        keys, back = np.unique(np.where((first >= 0) & (second >= 0), first * places + second, -1), return_inverse=True)
        shard = _shard(keys.clip(0) // places, keys.clip(0) % places, places, self.shards)
        place, rows = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=PAIR)
        for at in _groups(shard):
            if files := self.pair_files.get(int(shard[at[0]])):
                found = np.where(keys[at] >= 0, _find(files[:2], keys[at].clip(0)), -1)
                at, found = at[found >= 0], found[found >= 0]
                place[at], rows[at] = found, mapped(files[2], PAIR)[found]
        return shard[back], place[back], rows[back]

    def _triple_counts(self, shard: np.ndarray, pair: np.ndarray, third: np.ndarray) -> np.ndarray:
        """How often each word came after a bigram, given by its shard and place."""
        counts = np.zeros(len(pair), dtype=np.int64)
        known = np.flatnonzero((pair >= 0) & (third >= 0))
        keys = pair[known] * (self.vocabulary.size + 1) + third[known]
        for at in _groups(shard[known]):
            *files, stored, kind = self.triple_files[int(shard[known[at[0]]])]
            found = _find(files, keys[at])
            at, found = at[found >= 0], found[found >= 0]
            counts[known[at]] = mapped(stored, np.dtype(kind))[found]
        return counts

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """For each text: tokens, known ones, and the log10 probabilities under a plain
        add-one unigram model and under this one."""
        out = []
        size, tokens = self.vocabulary.size, self.vocabulary.tokens
        for _, words, sizes in _chunks(texts):
            second, starts = self._slots_of(words), np.cumsum(sizes) - sizes
            first = np.concatenate(([0], second[:-1]))
            first[starts] = 0
            # The last bigram is the beginning twice, the context of each text's first word.
            shard, pair, rows = self._pairs(self.place[np.append(first, 0)], self.place[np.append(second, 0)])
            seen, total = rows["count"][:-1].astype(np.int64), self.total[first]
            kept = np.where(total > 0, (seen - self.pair_discounts[seen.clip(max=3)]) / total.clip(1), 0)
            chance = kept + self.back[first] * self.chance[second]
            context = np.arange(-1, len(words) - 1)
            context[starts] = len(words)
            seen = self._triple_counts(shard[context], pair[context], self.place[second])
            total = rows["total"][context].astype(np.int64)
            kept = np.where(total > 0, (seen - self.triple_discounts[seen.clip(max=3)]) / total.clip(1), 0)
            chance = np.log10(kept + np.where(total > 0, rows["back"][context], 1) * chance)
            count = self.count[second]
            base = np.log10((count + 1) / (tokens + size + 1))
            out.append(pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                                     "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(chance, starts)}))
        return pd.concat(out, ignore_index=True)


def _add_up(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending values of the first column with the sums of the others."""
    order = np.argsort(rows[0], kind="stable")
    first = np.flatnonzero(np.diff(rows[0][order], prepend=-1))
    return rows[0][order][first], np.array([np.add.reduceat(rows[k][order], first) for k in range(1, width)])


def _table(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    """Rows that each have some of the columns; the others are null."""
    numbers = {c: "Int64" for c in ("shard", "pairs", "part") if c in columns}
    return pd.DataFrame(rows, columns=columns).astype(numbers).astype(object).where(lambda x: x.notna(), None)


def fit_trigrams(docs: DataFrame, text: str = "text") -> TrigramModel | None:
    """Count all texts of ``docs`` (null: empty). None when there are none."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    vocabulary = count_words(texts)
    if not vocabulary.tokens:
        return None
    folder, places, outside = shared_folder(spark, "ngram-counts"), vocabulary.size + 1, vocabulary.size
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        waiting, held = [], 0
        for batch in batches:
            for _, words, sizes in _chunks(batch["text"]):
                if len(known) > REMEMBERED:
                    known.clear()
                new = list({w for w in words if w not in known})
                known.update(zip(new, vocabulary.find(new)[0].tolist(), strict=True))
                third = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
                ends = np.cumsum(sizes) - 1
                second = np.concatenate(([0], third[:-1]))
                second[ends + 1 - sizes] = outside
                first = np.concatenate(([0], second[:-1]))
                first[ends + 1 - sizes] = outside
                # A text's last bigram has nothing after it, but it is listed with the others.
                waiting.append((np.concatenate((first * places + second, second[ends] * places + third[ends])),
                                np.concatenate((third, np.full(len(ends), outside)))))
                held += len(words)
                if held >= COUNTED:
                    yield sent(waiting)
                    waiting, held = [], 0
        if waiting:
            yield sent(waiting)

    def sent(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        pairs, at = np.unique(np.concatenate([w[0] for w in waiting]), return_inverse=True)
        keys, n = np.unique(at * places + np.concatenate([w[1] for w in waiting]), return_counts=True)
        at, third = np.divmod(keys, places)
        shard = _shard(pairs // places, pairs % places, places, shards)[at]
        groups = _groups(shard)
        return pd.DataFrame({"shard": [int(shard[g[0]]) for g in groups], "pairs": [_pack(pairs[at[g]]) for g in groups],
                             "thirds": [_pack(np.cumsum(third[g])) for g in groups],
                             "counts": [_pack(np.cumsum(n[g])) for g in groups]})

    def merge_triples(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, at = np.unique(np.concatenate([_unpack(p) for p in rows["pairs"]]).view(np.int64), return_inverse=True)
        third, n = (np.concatenate([np.diff(_unpack(c), prepend=np.uint64(0)) for c in rows[name]]).view(np.int64)
                    for name in ("thirds", "counts"))
        keys, (n,) = _add_up(np.array([at * places + third, n]), 2)
        inside = keys % places != outside
        keys, n = keys[inside], n[inside]
        at, third = np.divmod(keys, places)
        after = [np.bincount(at, how, len(pairs)).astype(np.int64) for how in (n, n == 1, n == 2, n > 2)]
        kind = np.min_scalar_type(int(n.max(initial=0))).str
        out = [{"shard": key[0], "pair_files": _write_numbers(folder, pairs), "having": [int((n == k).sum()) for k in (1, 2, 3, 4)],
                "triple_files": [*_write_numbers(folder, keys), _write(folder, n.astype(kind)), kind],
                "after": [_pack(np.cumsum(a)) for a in after]}]
        second = pairs[at] % places
        keys, (n,) = _add_up(np.array([second * places + third, np.where(second == outside, n, 1)]), 2)
        shard = _shard(keys // places, keys % places, places, shards)
        out += [{"shard": int(shard[g[0]]), "keys": _pack(keys[g]), "counts": _pack(np.cumsum(n[g]))} for g in _groups(shard)]
        return _table(out, ["shard", "pair_files", "having", "triple_files", "after", "keys", "counts"])

    def merge_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows["pair_files"].notna()
        (own,), rows = rows[listed].to_dict("records"), rows[~listed]
        keys = np.concatenate([np.zeros(0, np.uint64), *map(_unpack, rows["keys"])]).view(np.int64)
        n = np.concatenate([np.zeros(0, np.uint64), *(np.diff(_unpack(c), prepend=np.uint64(0)) for c in rows["counts"])]).view(np.int64)
        keys, (n,) = _add_up(np.array([keys, n]), 2)
        total, *followers = (np.diff(_unpack(a), prepend=np.uint64(0)).view(np.int64) for a in own["after"])
        pairs = np.zeros(len(total), dtype=PAIR)
        pairs["count"][_find(own["pair_files"], keys)] = n
        pairs["total"], pairs["back"] = total, triple_discounts[1:] @ np.array(followers) / total.clip(1)
        first, second = np.divmod(keys, places)
        one, two = n == 1, n == 2
        after = _add_up(np.array([first, n, one, two, ~(one | two)]), 5)
        before = _add_up(np.array([second, np.ones_like(second)]), 2)
        out = [{"shard": key[0], "files": [*own["pair_files"], _write(folder, pairs)],
                "having": [int((n == k).sum()) for k in (1, 2, 3, 4)], "pairs": len(n)}]
        for kind, (places_used, sums) in (("after", after), ("before", before)):
            part = np.searchsorted(vocabulary.starts[1:-1], places_used, "right")
            for p in np.unique(part).tolist():
                at = part == p
                out.append({"part": p, "kind": kind, "places": _pack(places_used[at]),
                            "sums": [_pack(np.cumsum(s[at])) for s in sums]})
        return _table(out, ["shard", "files", "having", "pairs", "part", "kind", "places", "sums"])

    def describe(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        p = key[0]
        use = np.zeros(vocabulary.starts[p + 1] - vocabulary.starts[p] + (p == len(vocabulary.files) - 1), dtype=USE)
        names = {"after": ("total", "once", "twice", "often"), "before": ("before",)}
        for kind, used, sums in zip(rows["kind"], rows["places"], rows["sums"], strict=True):
            at = _unpack(used).view(np.int64) - vocabulary.starts[p]
            for name, packed in zip(names[kind], sums, strict=True):
                use[name][at] += np.diff(_unpack(packed), prepend=np.uint64(0)).astype(use[name].dtype)
        before = use["before"]
        return pd.DataFrame({"part": [p], "file": [_write(folder, use)], "often": [int((before > 2).sum())],
                             "having": [[int((before == k).sum()) for k in (1, 2, 3, 4)]]})

    triples = saved(texts.mapInPandas(count, "shard int, pairs binary, thirds binary, counts binary").groupBy("shard").applyInPandas(
        merge_triples, "shard int, pair_files array<string>, having array<long>, triple_files array<string>,"
                       "after array<binary>, keys binary, counts binary"), "ngram-triples")
    triple_files = triples.where("triple_files is not null").select("shard", "triple_files", "having").collect()
    triple_discounts = discounts(np.sum([f.having for f in triple_files], axis=0))
    merged = saved(triples.select("shard", "pair_files", "after", "keys", "counts").groupBy("shard").applyInPandas(
        merge_pairs, "shard int, files array<string>, having array<long>, pairs long, part int, kind string,"
                     "places binary, sums array<binary>"), "ngram-merged")
    files = merged.where("shard is not null").select("shard", "files", "having", "pairs").collect()
    parts = saved(merged.where("part is not null").select("part", "kind", "places", "sums").groupBy("part")
                  .applyInPandas(describe, "part int, file string, often long, having array<long>"), "ngram-use-files").collect()
    pairs, having = sum(f.pairs for f in files), np.sum([p.having for p in parts], axis=0)
    word_discounts = discounts(having)
    rest = float(word_discounts[1:] @ [having[0], having[1], sum(p.often for p in parts)]) / pairs
    use_files = {p.part: p.file for p in parts}
    return TrigramModel(vocabulary, [use_files.get(p, "") for p in range(len(vocabulary.files))],
                        {f.shard: f.files for f in files}, {f.shard: f.triple_files for f in triple_files}, shards,
                        triple_discounts, discounts(np.sum([f.having for f in files], axis=0)), word_discounts, pairs, rest)


def scored(docs: DataFrame, model: TrigramModel | None, text: str = "text") -> DataFrame:
    """Add ``s``, a struct of ``n_tokens`` (words and one end), ``n_known``, ``base_score``
    and ``score``, log10 probabilities of each whole text. Perplexity is
    ``10 ** (-score / n_tokens)``. Without a model every text has probability 1."""
    kind = "n_tokens long, n_known long, base_score double, score double"

    @F.pandas_udf(kind)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if model is None:
                sizes = [len(words_of(t)) for t in texts]
                yield pd.DataFrame({"n_tokens": sizes, "n_known": 0, "base_score": 0.0, "score": 0.0})
            else:
                yield model.score(texts)

    return docs.withColumn("s", score(F.coalesce(text, F.lit("")).cast("binary")))


def score_documents(spark, folder: str) -> DataFrame:
    """Score every document with a model of a fixed six sevenths of them; ``held_out`` marks the others."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    model = fit_trigrams(docs.where("not held_out"))
    tokens = F.lit(model.vocabulary.tokens if model else 0).cast("long")
    return scored(docs, model).select("doc_id", "held_out", "s.n_tokens", "s.n_known", tokens.alias("train_tokens"),
                                      "s.base_score", "s.score")
