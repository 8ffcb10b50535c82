"""Detect benchmark contamination in documents with a single scan of an Aho-Corasick automaton.

Documents and benchmark text are normalised the same way: A to Z are lower-cased, and non-alphanumeric
ASCII characters are treated as word separators. The automaton indexes every word n-gram (window) of
every benchmark item, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    octet_length,
    regexp_count,
    size,
)

from letmill.llm.automaton import UNKNOWN_WORD_ID, Automaton, bytes_per_word
from letmill.llm.documents import add_batched_columns, whole_text
from letmill.llm.words import Words, byte_class, distinct, build_struct_lists
from letmill.workspace import materialize_as_parquet

WINDOW_WORDS = 10

# Memory budget for the benchmark index in each Python worker. Enough for about five million words.
MEMORY_BYTES = 512 << 20

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTES = byte_class(_WORD_CHARACTER.encode())
_HITS_SCHEMA = (
    "hits array<struct<start: int, end: int, first_word: int, last_word: int>>"
)


class _BenchmarkIndex(NamedTuple):
    """The automaton, its vocabulary indexed by word ID, and the benchmark item ID of each indexed text."""

    automaton: Automaton
    vocabulary: pa.Array
    item_ids: pa.Array


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


def _compile_benchmark(
    benchmark: DataFrame, fields: Sequence[str], window: int, memory_bytes: int
) -> _BenchmarkIndex:
    """Index the deduplicated benchmark texts, checking the estimated size before collecting them to the driver."""
    text = explode(array(*map(whole_text, fields))).alias("text")
    items_df = materialize_as_parquet(
        benchmark.select(col("item_id").cast("string"), text).distinct()
    )
    num_positions = (
        regexp_count(lower("text"), lit(f"{_WORD_CHARACTER}+")).cast("bigint") + 1
    )
    size_bytes = num_positions * (bytes_per_word(window) + 8) + octet_length(
        concat_ws("", "item_id", "text")
    )
    if (
        required_bytes := items_df.agg(F.sum(size_bytes)).first()[0] or 0
    ) > memory_bytes:
        raise ValueError(
            f"The benchmark needs {required_bytes} bytes in each worker, but memory_bytes is {memory_bytes}."
        )
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    words = _words(texts)
    vocabulary, word_ids = distinct(words.strings())
    return _BenchmarkIndex(
        Automaton.of_windows(word_ids, words.bounds(), window), vocabulary, item_ids
    )


def _merge_overlapping_hits(
    text_ids: np.ndarray, count: int, **hits: np.ndarray
) -> pa.Array:
    """Return each text's hits sorted by position, merging hits that share a word."""
    first, last = (
        (text_ids << 32) + hits[name] for name in ("first_word", "last_word")
    )
    order = np.argsort(first)
    running_max_end = np.maximum.accumulate(np.append(-1, last[order]))
    group_starts = np.flatnonzero(first[order] > running_max_end[:-1])
    reducers = {
        "start": np.minimum,
        "end": np.maximum,
        "first_word": np.minimum,
        "last_word": np.maximum,
    }
    fields = {
        name: reducer.reduceat(hits[name][order], group_starts)
        for name, reducer in reducers.items()
    }
    return build_struct_lists(text_ids[order][group_starts], count, **fields)


def _scan_batch(texts: pa.Array, benchmark: _BenchmarkIndex) -> list:
    words = _words(texts)
    automaton = benchmark.automaton
    bounds = words.bounds()
    word_ids = pc.index_in(words.strings(), benchmark.vocabulary).fill_null(
        UNKNOWN_WORD_ID
    )
    last, states = automaton.matches(word_ids.to_numpy(), bounds)
    first = last + 1 - automaton.depths(states)
    text_ids, start, end = words.character_spans(first, last)

    item_ids = [[] for _ in range(len(texts))]
    order = np.argsort(text_ids)
    for hit_idx in filter(
        len, np.split(order, np.flatnonzero(np.diff(text_ids[order])) + 1)
    ):
        matched_ids = benchmark.item_ids.take(automaton.texts_with(states[hit_idx]))
        item_ids[text_ids[hit_idx[0]]] = sorted(
            matched_ids.drop_null().unique().to_pylist()
        )
    word_offsets = {
        "first_word": first - bounds[text_ids],
        "last_word": last - bounds[text_ids],
    }
    return [
        np.diff(bounds),
        item_ids,
        _merge_overlapping_hits(
            text_ids, len(texts), start=start, end=end, **word_offsets
        ),
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Add `n_words`, `hits`, `n_hit` (matched word count), the sorted matching `item_ids`, and `contaminated`.

    `benchmark` must have `item_id` and the text columns in `fields`, such as a question and an answer. A field
    shorter than `window` words forms one window; a null field or one without words is ignored. Items with a
    null ID produce hits but are omitted from `item_ids`, and duplicate items count once. Each hit has `start`
    and `end` (end-exclusive code point offsets in the original text) and zero-based `first_word` and `last_word`.

    The automaton is broadcast once to each worker, and documents are not shuffled. If the benchmark needs more
    than `memory_bytes` per worker, a ValueError is raised; it is never truncated. See the package docs for how
    edge-case rows are handled.
    """
    automaton, *lookups = _compile_benchmark(benchmark, fields, window, memory_bytes)
    # Broadcast plain tuples so that workers can deserialise them without this package.
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (tuple(automaton), *lookups)
    )

    def scan(texts: pa.Array) -> list:
        return _scan_batch(
            texts,
            _BenchmarkIndex(
                Automaton(*broadcast_index.value[0]), *broadcast_index.value[1:]
            ),
        )

    scanned_df = add_batched_columns(
        docs,
        whole_text(),
        scan,
        f"n_words bigint, item_ids array<string>, {_HITS_SCHEMA}",
    )

    def add_hit_length(acc: Column, hit: Column) -> Column:
        return acc + hit["last_word"] - hit["first_word"] + 1

    n_hit = aggregate("hits", lit(0).cast("bigint"), add_hit_length)
    return scanned_df.withColumns({"n_hit": n_hit, "contaminated": size("hits") > 0})
