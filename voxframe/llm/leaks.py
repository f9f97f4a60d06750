"""Find benchmark items inside training documents, also paraphrased ones.

All passages of the corpus and of the benchmark become TF-IDF vectors, with document
frequencies counted over the whole corpus. A randomised singular value decomposition
(Halko, Martinsson and Tropp, SIAM Review 2011) gives a small latent space, in which
words that a paraphrase brings in lie close to those they stand for. Every document
is cut into short overlapping passages, and those close to a benchmark passage there
are candidates. A candidate counts when enough of the item's words occur around it in
the same order, those of its answer included. Items of a few words are looked up as
they are, followed by their answer.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.storage import saved
from voxframe.session import in_small_batches

WORDS = re.compile(r"\w+").findall
#: What is no part of a word; and for every byte of ASCII its small letter, or a space for such a character.
OTHERS = re.compile(r"\W").findall
ASCII = bytes(range(128))
PLAIN = bytes(32 if OTHERS(c) else ord(c.lower()) for c in map(chr, ASCII)) + bytes(range(128, 256))
#: Characters that are split at once.
SPLIT = 1 << 21
#: Words per passage, and the steps between passages of documents (which must divide it) and of items.
PASSAGE, DOC_STEP, ITEM_STEP = 16, 8, 4
#: Items with fewer words have no passage to compare and must occur word for word.
SHORTEST = 5
#: The latent space takes in corpus words that occur in so many documents, and at least in one for
#: every so many words of the corpus. So there are never more of them than that, however large it is.
KNOWN_FROM, RAREST = 3, 220_000
#: Words that a task counts before it passes them on.
COUNTED = 1 << 22
#: Rows of the latent space that are added up together.
SLICE = 1024
#: Words that stand for the answer when the benchmark has no answer column.
ANSWER_WORDS = 8
#: Items searched at once. All blocks share one latent space.
ITEMS = 1000
#: Words of several documents that are searched together, with a gap between them.
TOGETHER = 60_000
GAP = np.full(PASSAGE + DOC_STEP, -1, dtype=np.int32)
#: Passages compared at once in a task: their similarities should fit into a core's cache.
PROJECTED = 128
#: Rows that are added up at once, for the same reason; and passages of a product.
ADDED, MULTIPLIED = 1024, 1 << 15
#: The largest word weight, in the units in which sums over a passage fit into a byte.
HEAVIEST = 255 // PASSAGE
MATCH = "array<struct<item_id: long, cosine: double, in_order: double, answer: double, word: long>>"
MATCH_FIELDS = {"item_id": pa.int64(), "cosine": pa.float64(), "in_order": pa.float64(), "answer": pa.float64(), "word": pa.int64()}


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word lists (bit-parallel)."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for w in text.tolist():
        if m := masks.get(w, 0):
            hit = row & m
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _split_words(texts: Iterable[str]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``WORDS(text.lower())`` of many texts at a time: all their words, and how many each text has."""

    def split() -> tuple[pa.Array, np.ndarray]:
        array = pa.array(waiting, pa.large_string())
        _, offsets, data = array.buffers()
        plain = pa.py_buffer(bytes(data or b"").translate(PLAIN))
        found = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(array), offsets, plain))
        # Spaces at either end of a text leave empty words.
        words = found.flatten()
        full = pc.not_equal(pc.binary_length(words), 0)
        ends = np.cumsum(np.append(0, full.to_numpy(zero_copy_only=False)))[found.offsets.to_numpy() - found.offsets[0].as_py()]
        return words.filter(full), np.diff(ends)

    waiting, size = [], 0
    for text in texts:
        if not text.isascii():
            rest = text.encode().translate(None, ASCII).decode()
            if rest != (small := rest.lower()):
                text, rest = text.lower(), small
            for other in {*OTHERS(rest)}:
                text = text.replace(other, " ")
        waiting.append(text)
        size += len(text)
        if size >= SPLIT:
            yield split()
            waiting, size = [], 0
    if waiting:
        yield split()


def _give_back_memory() -> None:
    """Return to the system what Arrow has freed but kept. Tasks end with this, as Python
    workers live on and would otherwise hold that memory through all later work."""
    pa.default_memory_pool().release_unused()


def _numbered(words: pa.Array, vocabulary: dict[str, int]) -> np.ndarray:
    """Ids of words, which are their places in the vocabulary; others have -1."""
    return pc.fill_null(pc.index_in(words, value_set=pa.array([*vocabulary], pa.large_string())), -1).to_numpy()


def _passage_starts(words: int, step: int) -> range:
    return range(0, max(words - PASSAGE, 0) + step, step)


@dataclass
class LeakIndex:
    """A block of benchmark items in latent space."""

    vocabulary: dict[str, int]
    item_ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    #: Inverse document frequency of the benchmark's words (others have 0) and latent vector of
    #: every word; the last, for unknown words, are zero.
    weights: np.ndarray
    latent: np.ndarray
    #: Unit vectors of the items' passages, the passages' summed weights (ascending), and their items.
    passages: np.ndarray
    passage_weight: np.ndarray
    passage_item: np.ndarray
    #: Weight of each of the block's words for the items that have it, rounded up to whole units, and
    #: every word's row there; 0 is for all others. And the units that a passage must share with an item.
    shares: np.ndarray
    row: np.ndarray
    least: np.ndarray
    #: Word lists that must occur as they are, by their first word, with their items.
    phrases: dict[int, list[tuple[np.ndarray, int]]]

    def word_ids(self, text: str) -> np.ndarray:
        return np.concatenate([_numbered(words, self.vocabulary) for words, _ in _split_words([text])])

    def candidates(self, words: np.ndarray, cosine: float) -> Iterator[tuple[int, int, float]]:
        """Start, item and similarity of passages close to an item's passage.

        A leak keeps most of a passage's telling words, so passages are compared
        only with those of at most twice their own summed word weights."""
        starts = np.arange(0, max(len(words) - PASSAGE + DOC_STEP, 1), DOC_STEP)
        padded = np.concatenate((words, np.full(PASSAGE + DOC_STEP, -1, dtype=np.int32)))
        steps = padded[:len(padded) // DOC_STEP * DOC_STEP].reshape(-1, DOC_STEP)
        of, heavy = starts // DOC_STEP, self.weights[steps].sum(axis=1)
        comparable = np.searchsorted(self.passage_weight, 2 * sum(heavy[of + k] for k in range(PASSAGE // DOC_STEP)), "right")
        # Few passages share enough with any item; only those are looked at in latent space.
        shared = np.zeros((len(steps), len(self.items)), dtype=np.uint8)
        for at in range(0, len(steps), ADDED):
            for word in self.row[steps[at:at + ADDED]].T:
                shared[at:at + ADDED] += np.take(self.shares, word, axis=0)
        likely = (sum(shared[of + k] for k in range(PASSAGE // DOC_STEP)) >= self.least).any(axis=1)
        order = np.flatnonzero(likely & (comparable > 0))
        order = order[np.argsort(comparable[order], kind="stable")]
        needed = np.unique([of[order] + k for k in range(PASSAGE // DOC_STEP)])
        steps, of = steps[needed], np.searchsorted(needed, of[order])
        starts, comparable = starts[order], comparable[order]
        # Passages overlap, so every step's words are added up once. With all words, for new ones in a
        # paraphrase; and without those that no item has, for an item amid other text.
        sums = np.zeros((2, len(steps), self.latent.shape[1]), dtype=np.float32)
        common = np.zeros((len(steps), len(self.items)), dtype=np.float32)
        for word in steps.T:
            vectors, weight = self.latent[word], self.weights[word].astype(np.float32)
            sums[0] += vectors
            own = np.flatnonzero(weight)
            sums[1, own] += vectors[own]
            common[own] += weight[own, None] * (self.shares[self.row[word[own]]] > 0)
        near = sum(sums[:, of + k] for k in range(PASSAGE // DOC_STEP))
        near /= np.sqrt(np.einsum("vpr,vpr->vp", near, near))[:, :, None].clip(1e-9)
        for at in range(0, len(order), PROJECTED):
            some = slice(at, at + PROJECTED)
            passages = self.passages[:comparable[some][-1]].T
            close = np.maximum(near[0, some] @ passages, near[1, some] @ passages)
            p, q = np.divmod(np.flatnonzero(close >= cosine), close.shape[1])
            fits = q < comparable[some][p]
            p, q = p[fits], q[fits]
            k = self.passage_item[q]
            telling = 2 * sum(common[of[some][p] + j, k] for j in range(PASSAGE // DOC_STEP)) >= self.passage_weight[q]
            p, q = p[telling], q[telling]
            yield from zip(starts[some][p].tolist(), self.passage_item[q].tolist(), close[p, q].tolist(), strict=True)

    def search(self, texts: Iterable[str], cosine: float, in_order: float, answer: float) -> Iterator[dict[int, tuple]]:
        """For each text, by item found in it: cosine, shares of the item's and of
        its answer's words found in order, and the word where it begins to match."""
        waiting, size = [], 0
        for words, lengths in _split_words(texts):
            for text in np.split(_numbered(words, self.vocabulary), np.cumsum(lengths)[:-1]):
                waiting.append(text)
                size += len(text)
                if size >= TOGETHER:
                    yield from self._search_words(waiting, cosine, in_order, answer)
                    waiting, size = [], 0
        if waiting:
            yield from self._search_words(waiting, cosine, in_order, answer)

    def _search_words(self, texts: list[np.ndarray], cosine: float, in_order: float, answer: float) -> list[dict]:
        # Every text begins at a step, so that its passages don't depend on the texts before it.
        gaps = [GAP[:PASSAGE + -len(w) % DOC_STEP] for w in texts]
        firsts = np.cumsum([0, *(len(w) + len(gap) for w, gap in zip(texts, gaps))]).tolist()
        found: list[dict[int, tuple]] = [{} for _ in texts]
        tried: set[tuple[int, int, int]] = set()
        together = np.concatenate([x for pair in zip(texts, gaps) for x in pair])
        for start in np.flatnonzero(np.isin(together, [*self.phrases])).tolist() if self.phrases else ():
            d = bisect_right(firsts, start) - 1
            for phrase, k in self.phrases[together[start]]:
                if np.array_equal(together[start:start + len(phrase)], phrase):
                    found[d].setdefault(k, (1.0, 1.0, 1.0, start - firsts[d]))
        for start, k, close in sorted(self.candidates(together, cosine)) if len(self.passages) else ():
            d = min(bisect_right(firsts, start + PASSAGE - 1), len(texts)) - 1
            item, start = self.items[k], max(0, start - firsts[d])
            reach = max(PASSAGE, len(item))
            if (d, k, start // reach) in tried:  # neighbouring passages see the same surroundings
                continue
            tried.add((d, k, start // reach))
            around = texts[d][max(0, start - reach):start + 2 * reach + len(item)]
            share = common_in_order(item, around) / len(item)
            if share >= in_order and share > found[d].get(k, (0, 0))[1]:
                told = common_in_order(self.answers[k], around) / max(1, len(self.answers[k]))
                if told >= answer:
                    found[d][k] = close, share, told, start
        return found


def _counted_words(texts: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Partial counts for :func:`_word_counts`. Of the texts read so far only the different
    words are held, once for each time that texts were split."""

    def counted() -> pa.RecordBatch:
        found = pa.concat_arrays([pa.array([], pa.large_string()), *held]).dictionary_encode()
        documents = np.zeros(len(found.dictionary), dtype=np.int64)
        np.add.at(documents, found.indices.to_numpy(), np.concatenate([np.zeros(0, dtype=np.int64), *having]))
        return pa.RecordBatch.from_arrays([pa.concat_arrays([found.dictionary.cast(pa.string()), pa.array([""])]),
                                           pa.array(np.append(documents, read)),
                                           pa.array(np.append(np.zeros_like(documents), size))], ["word", "documents", "words"])

    held, having, read, size = [], [], 0, 0
    for words, lengths in _split_words(texts):
        found = words.dictionary_encode()
        documents = np.zeros(len(found.dictionary), dtype=np.int64)
        for ids in np.split(found.indices.to_numpy(), np.cumsum(lengths)[:-1]):
            documents[ids] += 1  # once, however often the document has the word
        held.append(found.dictionary)
        having.append(documents)
        read += len(lengths)
        size += len(words)
        if size >= COUNTED:
            yield counted()
            held, having, read, size = [], [], 0, 0
    yield counted()


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """In how many ``documents`` each ``word`` occurs. The empty word stands for all
    documents, and only there ``words`` tells how many words they have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted_words(value.as_py() for batch in batches for value in batch.column("t"))
        _give_back_memory()

    return (docs.select(F.coalesce(F.col(text), F.lit("")).alias("t")).mapInArrow(count, "word string, documents long, words long")
            .repartition("word").groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")))


def _row_sums(rows: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``rows[ids]`` over groups of ``lengths`` ids, one after the other and none empty.
    ``np.add.reduceat`` takes several times as long with rows this short."""
    pieces = -(-lengths // PASSAGE)
    if len(lengths) and pieces.max() > 1:
        cut = np.full(pieces.sum(), PASSAGE)
        cut[np.cumsum(pieces) - 1] = lengths - (pieces - 1) * PASSAGE
        return _row_sums(_row_sums(rows, ids, cut), np.arange(len(cut)), pieces)
    firsts, order = np.cumsum(lengths) - lengths, np.argsort((PASSAGE - lengths).astype(np.uint8), kind="stable")
    sums = np.empty((len(lengths), rows.shape[1]), dtype=rows.dtype)
    for at in range(0, len(order), ADDED):
        some = order[at:at + ADDED]  # the longest first
        total = np.take(rows, ids[firsts[some]], axis=0)
        for k in range(1, lengths[some[0]]):
            more = some[:np.count_nonzero(lengths[some] > k)]
            total[:len(more)] += np.take(rows, ids[firsts[more] + k], axis=0)
        sums[some] = total
    return sums


def latent_space(passages: DataFrame, words: int, weights: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors, (words, rank), of the TF-IDF matrix whose
    rows are the ``words`` id arrays of ``passages``, each divided by its singular
    value so that the common words of the first ones don't hide the others. Each
    round multiplies a random sketch by the matrix and its transpose, in one pass.

    ``words`` can also be the bytes of 32-bit ids, with -1 before each of any number
    of passages. Spark stores and reads those several times as fast as arrays."""
    rank = min(rank, words)
    sketch = np.random.default_rng(0).standard_normal((words, min(words, rank + 10))).astype(np.float32)

    def times(block: np.ndarray, *, and_block: bool = False) -> np.ndarray:
        """The matrix's transpose times the matrix times ``block``; and the block's transpose times that."""
        weighted = (block * weights[:, None]).astype(np.float32)
        size = block.shape[1] if and_block else words

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((size, block.shape[1]), dtype=np.float32)
            for batch in batches:
                column = batch.column("words")
                if pa.types.is_list(column.type):
                    every, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy(zero_copy_only=False)
                else:
                    every = np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32)
                    lengths = np.diff(np.flatnonzero(np.append(every, -1) < 0)) - 1
                    every = every[every >= 0]
                lengths = lengths[lengths > 0]
                ends = np.append(0, np.cumsum(lengths))
                for at in range(0, len(lengths), MULTIPLIED):
                    some = lengths[at:at + MULTIPLIED]
                    ids = every[ends[at]:ends[at + len(some)]]
                    sums = _row_sums(weighted, ids, some)  # one row per passage
                    if and_block:
                        out += sums.T @ sums
                        continue
                    # Back to every word that the passages have.
                    order = np.argsort(ids.astype(np.min_scalar_type(words)), kind="stable")
                    counts = np.bincount(ids)
                    used = np.flatnonzero(counts)
                    out[used] += _row_sums(sums, np.repeat(np.arange(len(some)), some)[order], counts[used])
            for at in range(0, size, SLICE):
                if out[at:at + SLICE].any():
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([out[at:at + SLICE].tobytes()])], ["at", "rows"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for at, rows in zip(batch.column("at").to_pylist(), batch.column("rows"), strict=True):
                    sums[at] = sums.get(at, 0) + np.frombuffer(rows.as_py(), dtype=np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["at", "rows"])

        total, form = np.zeros((size, block.shape[1])), "at int, rows binary"
        for r in passages.mapInArrow(multiply, form).repartition("at").mapInArrow(add, form).collect():
            total[r.at:r.at + SLICE] = np.frombuffer(r.rows).reshape(-1, block.shape[1])
        return total if and_block else total * weights[:, None]

    for _ in range(rounds):
        sketch = np.linalg.qr(times(sketch))[0]
    small = times(sketch, and_block=True)
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    best = [k for k in np.argsort(-values)[:rank] if values[k] > 1e-6 * values.max()]
    return (sketch @ vectors[:, best] / np.sqrt(values[best])).astype(np.float32)


def _corpus_passages(docs: DataFrame, text: str, vocabulary: dict[str, int]) -> DataFrame:
    """``words`` of every document as bytes of ids, with -1 before each of its passages, and their
    number ``n``. Words that are not in the vocabulary are left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lengths in _split_words(value.as_py() for batch in batches for value in batch.column("t")):
            ids, ends = _numbered(words, vocabulary), np.append(0, np.cumsum(lengths))
            first = (np.arange(len(ids)) - np.repeat(ends[:-1], lengths)) % PASSAGE == 0
            kept = np.stack((first, ids >= 0), axis=1)
            marked = np.split(np.stack((np.full_like(ids, -1), ids), axis=1)[kept], np.append(0, np.cumsum(kept.sum(axis=1)))[ends[1:-1]])
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in marked], pa.binary()), pa.array(-(-lengths // PASSAGE))], ["words", "n"])
        _give_back_memory()

    return docs.select(F.col(text).alias("t")).where("t is not null").mapInArrow(cut, "words binary, n long")


def fit_leak_indexes(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                     item: str = "text", answer: str | None = None, rank: int = 48) -> list[LeakIndex]:
    """One index per block of benchmark items, all in one latent space. That is fitted on
    all passages of the benchmark and of the corpus.

    Null items and those without a word are left out. Without an ``answer`` column the last
    words of an item stand for its answer. Items under ``SHORTEST`` words must occur word for
    word, with their answer behind them if there is an ``answer`` column.
    """
    rows = (benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item).alias("item"),
                             (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
            .where("item is not null").distinct().orderBy("id", "item", "answer").collect())
    every = [(r.id, w, WORDS((r.answer or "").lower())) for r in rows if (w := WORDS(r.item.lower()))]
    if not every:
        return []
    own = sorted({w for _, words, told in every for w in words + told})
    counts = saved(_word_counts(docs, text), "leak-words")
    documents, size = counts.where("word = ''").select("documents", "words").first() or (0, 0)
    wanted = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"word": own})))
    known = {r.word: r.documents for part in (counts.join(wanted, "word", "left_semi"),
                                              counts.where((F.col("word") != "") & (F.col("documents") >= max(KNOWN_FROM, size / RAREST))))
             for r in part.collect()}
    vocabulary = {w: i for i, w in enumerate(own + sorted({*known} - {*own}))}
    frequency = np.array([known.get(w, 0) for w in vocabulary])
    weights = np.log((documents + 1) / (frequency + 1)) + 0.01
    ids = lambda words: np.array([vocabulary[w] for w in words], dtype=np.int32)
    cut = [np.append(-1, words[s:s + PASSAGE]).astype(np.int32).tobytes() for words in (ids(w) for _, w, _ in every) for s in _passage_starts(len(words), ITEM_STEP)]
    asked = docs.sparkSession.createDataFrame(pa.table({"words": cut, "n": [1] * len(cut)})).repartition(4)
    passages = saved(_corpus_passages(docs, text, vocabulary).unionByName(asked), "leak-passages")
    # With a direction for every few passages, near copies of one would be set apart.
    rank = min(rank, max(1, passages.agg(F.sum("n")).first()[0] // 8))
    latent = latent_space(passages, len(vocabulary), weights, rank)
    # A word adds its weight in its own direction: some common words have vectors that would outdo all others.
    length = np.linalg.norm(latent, axis=1, keepdims=True)
    latent *= weights[:, None] / length.clip(max(1e-9, 1e-6 * length.max()))
    latent = np.vstack((latent, np.zeros(latent.shape[1]))).astype(np.float32)
    weights = np.append(np.where(np.arange(len(vocabulary)) < len(own), weights, 0), 0)
    return [_index(every[at:at + ITEMS], vocabulary, ids, weights, latent) for at in range(0, len(every), ITEMS)]


def _index(block: list[tuple], vocabulary: dict[str, int], ids: Callable, weights: np.ndarray, latent: np.ndarray) -> LeakIndex:
    items = [ids(words) for _, words, _ in block]
    phrases: dict[int, list[tuple[np.ndarray, int]]] = {}
    for k, (_, words, told) in enumerate(block):
        if len(words) < SHORTEST:
            phrases.setdefault(vocabulary[words[0]], []).append((ids(words + told), k))
    cut = [(k, words[s:s + PASSAGE]) for k, words in enumerate(items) if len(words) >= SHORTEST
           for s in _passage_starts(len(words), ITEM_STEP) if s == 0 or len(words) - s >= PASSAGE // 2]
    vectors = np.array([latent[w].sum(axis=0) for _, w in cut]).reshape(-1, latent.shape[1])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    heavy = np.array([weights[w].sum() for _, w in cut])
    order = np.argsort(heavy, kind="stable")
    used = np.unique(np.concatenate(items))
    row = np.zeros(len(weights), dtype=np.int32)
    row[used] = np.arange(1, len(used) + 1)
    unit = weights[used].max() / HEAVIEST
    shares = np.zeros((len(used) + 1, len(items)), dtype=np.uint8)
    for k, words in enumerate(items):
        shares[row[words], k] = np.ceil(weights[words] / unit).clip(1, HEAVIEST)
    # Half of its lightest passage; items without one are never looked for there.
    least = np.full(len(items), 255, dtype=np.uint8)
    np.minimum.at(least, [k for k, _ in cut], (heavy / 2 / unit).astype(np.uint8))
    return LeakIndex(vocabulary, [i for i, _, _ in block], items, [ids(told or words[-ANSWER_WORDS:]) for _, words, told in block], weights,
                     latent, vectors[order], heavy[order], np.array([k for k, _ in cut], dtype=np.int64)[order], shares, row, least, phrases)


def leaks(indexes: list[LeakIndex], text: Column | str = "text", *, cosine: float = 0.6, in_order: float = 0.6,
          answer: float = 0.5) -> Column:
    """The benchmark items found in a whole text: an array of item id, cosine of
    the best passage, shares of the item's and of its answer's words found in
    order, and the word where it was found. Null texts have none."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def found_in(index: LeakIndex) -> Column:
        @F.arrow_udf(MATCH)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = index.search((t.as_py() for t in texts), cosine, in_order, answer)
                yield pa.array([[dict(zip(MATCH_FIELDS, (index.item_ids[k], *match), strict=True))
                                 for k, match in sorted(matches.items())] for matches in found],
                               pa.list_(pa.struct(MATCH_FIELDS.items())))
            _give_back_memory()

        return search(column)

    return F.concat(*map(found_in, indexes)) if indexes else F.array().cast(MATCH)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = in_small_batches(spark.read.parquet(f"{folder}/documents.parquet"))
    indexes = fit_leak_indexes(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(leaks(indexes)).alias("leak")).select("doc_id", "leak.*")
