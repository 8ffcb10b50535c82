"""Detect and collapse periodic runs (tandem repeats) of words, such as those in generated spam.

A substring that occurs again `q` words later and overlaps itself has period `q`. If neither
occurrence can be extended, together they form a maximal run. The runs are therefore exactly the maximal
pairs whose distance is small enough for their length, so no candidate has to be extended word by word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from letmill.llm.documents import add_batched_columns
from letmill.llm.maximal_pairs import find_close_maximal_pairs
from letmill.llm.words import (
    Words,
    bounds_from_counts,
    distinct,
    build_struct_lists,
    group_ids_from_bounds,
    strings_from_utf8,
)

MIN_WORDS = 6
MIN_REPEATS = 4

_OUTPUT_SCHEMA = "runs array<struct<start: int, length: int, period: int>>, n_collapsed bigint, text string"


def _find_runs(words: Words, min_words: int, min_repeats: int) -> np.ndarray:
    """Return (start, length, period) rows sorted by start, then period. Starts are word offsets into the whole batch."""
    bounds = words.bounds()
    # Make word ids unique to each text and end each text with its own sentinel, so no pair crosses a text boundary.
    word_ids = group_ids_from_bounds(bounds) << 32 | distinct(words.strings())[1]
    sequence = np.insert(word_ids, bounds[1:], -np.arange(1, len(bounds)))

    periods: dict[tuple[int, int], int] = {}
    for start, distance, match_length in find_close_maximal_pairs(
        sequence, min_words - min_words // min_repeats, min_repeats - 1
    ):
        # Multiples of a period produce pairs with the same span, so keep the smallest.
        if (length := distance + match_length) >= min_words:
            periods[start, length] = min(
                distance, periods.get((start, length), distance)
            )

    runs = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    runs[:, 0] -= np.searchsorted(np.flatnonzero(sequence < 0), runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _remove_words(words: Words, drop_indices: np.ndarray) -> pa.Array:
    """Return the texts with the words at `drop_indices` and their preceding whitespace removed."""
    drop_ranges = np.stack(
        [words.ends[drop_indices - 1], words.ends[drop_indices]], axis=1
    )
    lengths = np.diff(drop_ranges.ravel(), prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_bytes = bounds_from_counts(lengths[1::2])[
        np.searchsorted(drop_indices, words.bounds())
    ]
    return strings_from_utf8(
        words.data[keep_mask], words.text_bounds - removed_bytes
    ).cast(pa.string())


def _collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> list:
    words = Words.of(texts.fill_null(""))
    bounds, (start, length, period) = (
        words.bounds(),
        _find_runs(words, min_words, min_repeats).T,
    )
    text_ids = np.searchsorted(bounds, start, "right") - 1
    start_counts, end_counts = (
        np.bincount(start + offset, minlength=len(words) + 1)
        for offset in (period, length)
    )
    drop_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    return [
        build_struct_lists(
            text_ids,
            len(texts),
            start=start - bounds[text_ids],
            length=length,
            period=period,
        ),
        np.diff(np.searchsorted(drop_indices, bounds)),
        pc.if_else(texts.is_valid(), _remove_words(words, drop_indices), None),
    ]


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run in `text` to its first period, and add `runs` and `n_collapsed` (the number of words removed).

    Words are split on ASCII whitespace and compared without normalization. Each run has its minimal `period`,
    a `length` of at least `min_words` words and `min_repeats` periods, and a zero-based `start`, all measured
    in words. Runs are maximal (no adjacent word extends them) and sorted by start, then period. They may
    overlap or nest; a word and its preceding whitespace are removed if it lies in any run beyond that run's
    first period. A null text stays null and has no runs. No shuffle is required. See the package docs for
    how edge-case rows are handled.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("A run has at least two words and two repeats.")
    collapse = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    return add_batched_columns(
        docs, make_valid_utf8(col("text").cast("string")), collapse, _OUTPUT_SCHEMA
    )
