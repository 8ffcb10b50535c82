"""Exact word counts for a corpus, materialized as a table that grows with the corpus.

Words are keyed by a 64-bit hash, so rows have a fixed size regardless of word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letmill.llm.documents import limit_arrow_batch_size, whole_text
from letmill.llm.spelling import Spellings
from letmill.llm.window_network import EMBEDDING_ROWS
from letmill.llm.words import Words, byte_class, distinct, hash_strings, mix
from letmill.workspace import materialize_as_parquet

SHAPE_BUCKETS = 256
SUFFIX_BUCKETS = 4096
SUFFIX_BYTES = 3

_IS_PUNCTUATION = np.frombuffer(byte_class(rb"[^0-9A-Za-z\x80-\xFF]"), np.uint8)
_DIGITS = byte_class(rb"[0-9]")
_PADDING_ROW = SHAPE_BUCKETS + SUFFIX_BUCKETS


def _hash_words(vocabulary: pa.Array, spellings: Spellings) -> np.ndarray:
    """Hash each word. Length, prefix and suffix fully identify words of up to 16 bytes, so those need no Python object."""
    hashes = mix(
        mix(mix(spellings.lengths) ^ spellings.prefixes(8)) ^ spellings.suffixes(8)
    )
    long_word_ids = np.flatnonzero(spellings.lengths > 16)
    hashes[long_word_ids] = hash_strings(vocabulary.take(long_word_ids))
    return hashes.view(np.int64)


def _compute_word_forms(vocabulary: pa.Array, spellings: Spellings) -> np.ndarray:
    """Encode each word's suffix and shape: whether it has capitals or digits, and its leading and trailing punctuation."""
    leading_punct, trailing_punct = (
        byte * _IS_PUNCTUATION[byte]
        for byte in (spellings.prefixes(1), spellings.suffixes(1))
    )
    has_capitals = pc.not_equal(pc.utf8_lower(vocabulary), vocabulary).to_numpy(
        zero_copy_only=False
    )
    shapes = mix((leading_punct << 8 | trailing_punct) << 1 | has_capitals) + (
        spellings.counts(_DIGITS) > 0
    )
    return (
        mix(spellings.suffixes(SUFFIX_BYTES)) % SUFFIX_BUCKETS * SHAPE_BUCKETS
        + shapes % SHAPE_BUCKETS
    ).astype(np.int32)


def embedding_rows(hashes: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Return four embedding row indices per word (shape, suffix and two whole-word hashes), plus a final padding entry."""
    hash_rows = (
        _PADDING_ROW
        + 1
        + np.stack([hashes, hashes >> 32]) % (EMBEDDING_ROWS - _PADDING_ROW - 1)
    )
    rows = np.stack(
        [forms % SHAPE_BUCKETS, SHAPE_BUCKETS + forms // SHAPE_BUCKETS, *hash_rows],
        axis=1,
    )
    return np.pad(rows, [(0, 1), (0, 0)], constant_values=_PADDING_ROW).astype(
        np.uint16
    )


class HashedWords(NamedTuple):
    """A dictionary-encoded batch of texts: its vocabulary's `hashes` and `forms`, and each word's index into them."""

    hashes: np.ndarray
    forms: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Split texts on ASCII whitespace and hash the words without normalizing them."""
        words = Words.of(texts)
        vocabulary, word_ids = distinct(words.strings())
        spellings = Spellings(vocabulary)
        return cls(
            _hash_words(vocabulary, spellings),
            _compute_word_forms(vocabulary, spellings),
            word_ids,
            words.bounds(),
        )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = HashedWords.of(batch["text"])
        yield pa.record_batch(
            {"word": words.hashes, "form": words.forms, "n": np.bincount(words.places)}
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` with its `form` and count `n`. Each batch is pre-aggregated to one row per word."""
    limit_arrow_batch_size(docs.sparkSession)
    counts = docs.select(whole_text().alias("text")).mapInArrow(
        _count_batches, "word bigint, form int, n bigint"
    )
    return materialize_as_parquet(
        counts.groupBy("word", "form").agg(F.sum("n").alias("n"))
    )


def split_most_frequent(counts: DataFrame, limit: int) -> tuple[pd.Series, DataFrame]:
    """Split `counts` into a hash-indexed Series of up to `limit` most frequent words and a DataFrame of the rest.

    The count threshold is the lowest power of two that satisfies `limit`, so the size is known before collecting.
    """
    bit_length = F.length(F.bin("n"))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff_bits = next(
        (
            length
            for (length, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    most_frequent = counts.where(bit_length > cutoff_bits).select("word", "n").toArrow()
    return pd.Series(
        most_frequent["n"].to_numpy(), most_frequent["word"].to_numpy()
    ), counts.where(bit_length <= cutoff_bits)
