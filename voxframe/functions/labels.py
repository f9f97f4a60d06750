"""Label-id expressions: encoding text to vocabulary ids and decoding ids back.

The vocabulary is small (one entry per character of an alphabet), so it is
inlined as a literal map or array after a check that its tokens are characters; lookups then stay inside
the generated code of the projection, with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.config import LABEL_IGNORE, PAD_TOKEN, UNK_TOKEN, WORD_DELIMITER
from voxframe.functions.text import characters


@dataclass(frozen=True)
class Vocabulary:
    """An in-memory vocabulary: token to id, dense and unique ids."""

    token_to_id: dict

    def __post_init__(self):
        if not self.token_to_id:
            raise ValueError("empty vocabulary")
        ids = list(self.token_to_id.values())
        if len(set(ids)) != len(ids):
            raise ValueError("vocabulary ids are not unique")
        if any(i is None or i < 0 for i in ids):
            raise ValueError("vocabulary ids must be non-negative")
        for name in (WORD_DELIMITER, UNK_TOKEN, PAD_TOKEN):
            if name not in self.token_to_id:
                raise ValueError(f"vocabulary lacks {name!r}")

    @property
    def delimiter_id(self) -> int:
        return self.token_to_id[WORD_DELIMITER]

    @property
    def unk_id(self) -> int:
        return self.token_to_id[UNK_TOKEN]

    @property
    def pad_id(self) -> int:
        return self.token_to_id[PAD_TOKEN]

    def __len__(self) -> int:
        return len(self.token_to_id)

    def id_to_text(self) -> list:
        """Printable text of each id position; gaps are None (printed as unknown)."""
        out = [None] * (max(self.token_to_id.values()) + 1)
        for tok, i in self.token_to_id.items():
            out[i] = " " if tok == WORD_DELIMITER else tok
        return out


def vocabulary_from_table(vocab_df, token_col: str = "token", id_col: str = "id") -> Vocabulary:
    """Collect a (token, id) table into a checked :class:`Vocabulary`.

    Every token must be one character or a special token in brackets,
    which is checked in Spark, so what is fetched is bounded by the alphabet.
    """
    other = vocab_df.where((F.char_length(token_col) != 1) & ~F.col(token_col).rlike(r"^(\[\w+\]|</?\w+>)$")).first()
    if other is not None:
        raise ValueError(f"vocabulary token {other[token_col]!r} is neither a character nor a special token")
    rows = vocab_df.select(token_col, id_col).collect()
    mapping = {}
    for tok, i in rows:
        if tok is None or i is None:
            raise ValueError("vocabulary has a null token or id")
        if tok in mapping:
            raise ValueError(f"vocabulary repeats token {tok!r}")
        mapping[tok] = int(i)
    return Vocabulary(mapping)


def _token_map(vocab: Vocabulary) -> Column:
    args = []
    for tok, i in sorted(vocab.token_to_id.items(), key=lambda kv: kv[1]):
        args += [F.lit(tok), F.lit(i)]
    return F.create_map(*args)


def encode_labels(text: Column | str, vocab: Vocabulary) -> Column:
    """One id per code point; space and a literal delimiter map to the delimiter id,
    unseen characters to the unknown id. ``[]`` for ``''``, null for null."""
    c = F.col(text) if isinstance(text, str) else text
    m = _token_map(vocab)
    unk = F.lit(vocab.unk_id)
    return F.transform(
        characters(c),
        lambda ch: F.coalesce(
            F.try_element_at(m, F.when(ch == " ", F.lit(WORD_DELIMITER)).otherwise(ch)), unk
        ),
    )


def unmask_labels(labels: Column | str, pad_id: int) -> Column:
    """Replace the ignore value -100 by the padding id."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.transform(c, lambda x: F.when(x == LABEL_IGNORE, F.lit(pad_id)).otherwise(x))


def argmax_ids(logits: Column | str) -> Column:
    """Best id per frame, the first position on ties."""
    c = F.col(logits) if isinstance(logits, str) else logits
    return F.transform(c, lambda f: (F.array_position(f, F.array_max(f)) - 1).cast("int"))


def collapse_repeats(ids: str) -> Column:
    """Keep the first of each run of equal consecutive ids.

    ``ids`` must name a column (not an expression), because the lambda reads
    the previous element and an inlined expression would be re-evaluated per element.
    """
    c = F.col(ids)
    return F.filter(c, lambda x, i: (i == 0) | (x != F.get(c, i - 1)))


def decode_ids(ids: Column | str, vocab: Vocabulary, drop=()) -> Column:
    """Ids to text: drop the listed ids, print the delimiter as a space and unknown
    or out-of-range ids as ``[UNK]``, join, and trim spaces at both ends."""
    c = F.col(ids) if isinstance(ids, str) else ids
    if drop:
        c = F.filter(c, lambda x: ~x.isin(list(drop)))
    table = F.array(*[F.lit(t).cast("string") for t in vocab.id_to_text()])
    pieces = F.transform(c, lambda x: F.coalesce(F.get(table, x), F.lit(UNK_TOKEN)))
    return F.trim(F.array_join(pieces, ""))


def ctc_decode(ids: str, vocab: Vocabulary) -> Column:
    """Greedy CTC decoding of a column of frame ids: collapse repeats, then drop blanks."""
    return decode_ids(collapse_repeats(ids), vocab, drop=(vocab.pad_id,))


def decode_labels(labels: Column | str, vocab: Vocabulary) -> Column:
    """Reference ids to text, keeping repeats and dropping -100 and padding."""
    return decode_ids(labels, vocab, drop=(LABEL_IGNORE, vocab.pad_id))
