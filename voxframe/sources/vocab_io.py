"""The model's vocabulary file: one UTF-8 JSON object mapping token to id.

A vocabulary is bounded by its alphabet, so it is gathered once (after a size
check) and written as a single small file through the cluster file system.
"""

from __future__ import annotations

import json

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voxframe.functions.labels import Vocabulary, vocabulary_from_table
from voxframe.session import hadoop_path_exists, read_text_file, write_text_file


def vocab_to_json(vocab: Vocabulary) -> str:
    """The JSON text of a vocabulary, keys in id order, non-ASCII unescaped."""
    items = sorted(vocab.token_to_id.items(), key=lambda kv: kv[1])
    return json.dumps(dict(items), ensure_ascii=False)


def write_vocab(vocab_df: DataFrame, path: str) -> Vocabulary:
    """Write a (token, id) table as one JSON object file; an empty table is an error."""
    vocab = vocabulary_from_table(vocab_df)
    write_text_file(vocab_df.sparkSession, path, vocab_to_json(vocab))
    return vocab


def _pairs_no_repeats(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise ValueError(f"vocabulary file repeats token {k!r}")
        seen[k] = v
    return seen


def parse_vocab_json(text: str) -> Vocabulary:
    """Parse and validate vocabulary JSON: an object of unique tokens to unique
    integer ids. Raises instead of returning an empty vocabulary."""
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_no_repeats)
    except json.JSONDecodeError as e:
        raise ValueError(f"unreadable vocabulary file: {e}") from e
    if not isinstance(obj, dict) or not obj:
        raise ValueError("vocabulary file holds no token")
    for k, v in obj.items():
        if not isinstance(v, int) or isinstance(v, bool):
            raise ValueError(f"vocabulary id of {k!r} is not an integer")
    return Vocabulary(obj)


def read_vocab(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved vocabulary file as a (token, id) table."""
    vocab = parse_vocab_json(read_text_file(spark, path))
    rows = sorted(vocab.token_to_id.items(), key=lambda kv: kv[1])
    return spark.createDataFrame(rows, "token string, id int")


def load_or_fit_vocab(spark: SparkSession, path: str, fit: Callable[[], DataFrame]) -> Vocabulary:
    """The saved vocabulary at ``path`` when one exists (an unreadable file is an
    error, never silently replaced); otherwise fit one with ``fit()`` and save it."""
    if hadoop_path_exists(spark, path):
        return parse_vocab_json(read_text_file(spark, path))
    return write_vocab(fit(), path)
