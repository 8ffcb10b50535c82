"""Remove passages that duplicate an earlier document, detected through shared recompression symbols.

1. The initial rounds run during the scan (see `recompression`) and give identical windows the same anchor.
   Consecutive windows with the same anchor form a stretch, which is unique if no other document has that anchor.
2. Further rounds in Spark compress the runs and pairs of the remaining stretches (see `symbol_rounds`).
   A repeat is verified when an earlier document has the same sequence of high-level symbols.
3. Near the boundaries of a repeat, symbols depend on the surrounding context. Those windows are compared
   individually, using the symbols they contain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lead,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from letmill.llm.documents import (
    add_batched_columns,
    join_document_results,
    between,
    bind,
    document_key,
    extract_at_positions,
    whole_text,
)
from letmill.llm.recompression import compute_anchors_and_symbols, compute_window_hashes
from letmill.llm.symbol_rounds import recompress, shared, find_verified_repeats
from letmill.llm.words import (
    Words,
    bounds_from_counts,
    build_struct_lists,
    group_ids_from_bounds,
)
from letmill.operators.rows import union_all
from letmill.workspace import setting, materialize_as_parquet

WINDOW_WORDS = 50
SPARK_ROUNDS = 2

# Periodic text keeps the same anchor indefinitely, so cap each stretch at this many windows.
STRETCH_WINDOWS = 256

# A stretch contains the windows that start at word offsets [`first`, `after`).
# Its symbols are contiguous, starting at word offset `opening`.
_SYMBOL_FIELDS = "opening: int, names: array<bigint>, ends: array<int>"
_STRETCHES_SCHEMA = (
    f"stretches array<struct<anchor: bigint, first: int, after: int, {_SYMBOL_FIELDS}>>"
)
_WINDOWS_SCHEMA = (
    "stretches array<struct<anchor: bigint, first: int, names: array<bigint>>>"
)


def _extract_stretches(texts: pa.Array, window: int) -> list[pa.Array]:
    """Return each text's stretches and the symbols that start in them. Trailing symbols go to the last stretch."""
    words = Words.of(texts)
    bounds = words.bounds()
    (anchor, symbols), text_ids = compute_anchors_and_symbols(
        words.hashes(), bounds, window
    ), group_ids_from_bounds(bounds)
    is_full_window = np.arange(len(words)) + window <= bounds[text_ids + 1]
    is_continuation = np.zeros(len(words) + 1, bool)
    is_continuation[1:-1] = (
        is_full_window[1:]
        & (anchor[1:] == anchor[:-1])
        & (text_ids[1:] == text_ids[:-1])
    )
    positions = np.arange(len(is_continuation))
    is_continuation &= (
        positions - np.maximum.accumulate(positions * ~is_continuation)
    ) % STRETCH_WINDOWS > 0
    stretch_start = np.flatnonzero(is_full_window & ~is_continuation[:-1])
    stretch_end = np.flatnonzero(is_full_window & ~is_continuation[1:]) + 1

    hashes, start, end = (
        column[is_full_window[bounds[text_ids[symbols.start]]]]
        for column in symbols[:3]
    )
    text_offsets = bounds[text_ids[stretch_start]]
    symbol_bounds = np.append(np.searchsorted(start, stretch_start), len(start))
    fields = {
        "anchor": anchor[stretch_start].view(np.int64),
        "first": stretch_start - text_offsets,
        "after": stretch_end - text_offsets,
        "opening": np.append(start, 0)[symbol_bounds[:-1]] - text_offsets,
        "names": pa.ListArray.from_arrays(symbol_bounds, hashes.view(np.int64)),
        "ends": pa.ListArray.from_arrays(symbol_bounds, end - bounds[text_ids[start]]),
    }
    return [build_struct_lists(text_ids[stretch_start], len(texts), **fields)]


def _explode_symbols(stretches: DataFrame) -> DataFrame:
    symbols = stretches.select(
        "key", "opening", "ends", posexplode("names").alias("place", "name")
    )
    return symbols.selectExpr(
        "key",
        "name",
        "nvl(get(ends, place - 1), opening) AS start",
        "ends[place] AS end",
    )


def _subtract_verified_ranges(
    stretches: DataFrame, verified: DataFrame, window: int
) -> DataFrame:
    """Return the parts of `stretches` whose windows no `verified` range contains, using a sweep line per text."""
    endpoints = verified.selectExpr(
        "key", f"stack(2, start, 1, end - {window - 1}, -1) AS (first, change)"
    )
    events = union_all(
        [
            endpoints,
            stretches.selectExpr(
                "key", "first", "0 AS change", "struct(anchor, after) AS stretch"
            ),
        ]
    )
    window_spec = Window.partitionBy("key").orderBy("first")
    stretch = F.last("stretch", ignorenulls=True).over(window_spec)
    segment_end = when(
        F.sum("change").over(window_spec) == 0,
        least(stretch["after"], lead("first").over(window_spec)),
    )
    segments = events.select(
        "key", stretch["anchor"].alias("anchor"), "first", segment_end.alias("after")
    )
    return segments.filter("first < after AND anchor IS NOT NULL")


def _hash_windows(wanted: pa.Array, window: int) -> list[pa.Array]:
    """Hash the windows in each text's `stretches`, recompressing only the words they cover."""
    words = Words.of(wanted.field("text"))
    stretches = wanted.field("stretches")
    text_ids = group_ids_from_bounds(
        bounds_from_counts(stretches.value_lengths().to_numpy())
    )
    anchor, stretch_start, stretch_end = (
        column.to_numpy() for column in stretches.flatten().flatten()
    )
    text_offsets = words.bounds()[text_ids]
    bounds = bounds_from_counts(stretch_end - stretch_start)
    start_counts, end_counts = (
        np.bincount(text_offsets + pos, minlength=len(words) + 1)
        for pos in (stretch_start, stretch_end + window - 1)
    )
    covered = np.flatnonzero(np.cumsum(start_counts - end_counts))
    window_starts = (
        np.arange(bounds[-1])
        + (np.searchsorted(covered, text_offsets + stretch_start) - bounds[:-1])[
            group_ids_from_bounds(bounds)
        ]
    )
    hashes = compute_window_hashes(words.only(covered).hashes(), window)[
        window_starts
    ].view(np.int64)
    return [
        build_struct_lists(
            text_ids,
            len(wanted),
            anchor=anchor,
            first=stretch_start,
            names=pa.ListArray.from_arrays(bounds, hashes),
        )
    ]


def _repeated_windows(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """Return the windows in `stretches` that also occur in a stretch of an earlier document."""
    doc_stretches = stretches.groupBy("key").agg(
        collect_list(struct("anchor", "first", "after")).alias("stretches")
    )
    texts = extract_at_positions(
        docs,
        doc_stretches,
        lambda result, text: array(result.withField("text", whole_text(text))),
    ).dropna()
    hashed = add_batched_columns(
        texts,
        struct("text", "stretches"),
        partial(_hash_windows, window=window),
        _WINDOWS_SCHEMA,
    )
    # Wrapping the row in an array blocks column pruning, so both sides of the comparison reuse one shuffle.
    hashed = (
        hashed.select(array(struct("key", "stretches")).alias("rows"))
        .hint("rebalance")
        .select(inline("rows"))
    )
    windows = hashed.select("key", inline("stretches")).select(
        "*", posexplode("names").alias("place", "name")
    )
    windows = shared(
        windows.selectExpr("key", "anchor", "name", "first + place AS start"),
        ["anchor", "name"],
    )
    return windows.filter("key.doc_id > earliest").selectExpr(
        "key", "start", f"start + {window} AS end"
    )


def _find_repeated_ranges(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """Return non-nested word ranges (`key`, `start`, `end`) in which every window occurs in an earlier document."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    stretches = add_batched_columns(
        texts,
        whole_text(),
        partial(_extract_stretches, window=window),
        _STRETCHES_SCHEMA,
    )
    # Each step is materialized, so its shuffle files can be cleaned up immediately.
    with setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        stretches = materialize_as_parquet(stretches.select("key", inline("stretches")))
        stretches = materialize_as_parquet(
            shared(stretches, ["anchor"]).drop("earliest").distinct()
        )
        verified = materialize_as_parquet(
            find_verified_repeats(
                recompress(_explode_symbols(stretches), rounds), window
            )
        )
        unverified = materialize_as_parquet(
            shared(
                materialize_as_parquet(
                    _subtract_verified_ranges(stretches, verified, window)
                ),
                ["anchor"],
            )
        )
    return verified.union(_repeated_windows(docs, unverified, window))


def _merged(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in non-decreasing order."""
    first_spans = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i - 1)["end"] < span["start"], lit(True)),
    )
    last_spans = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in `spans` from `text`, along with their trailing whitespace."""

    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(starts, ends, lambda start, end: between(words, start, end))
        )

    return array_join(
        bind(
            regexp_extract_all(text, lit(r"(?:\A\s++)?\S++\s*+"), 0),
            get_remaining_words,
        ),
        "",
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, rounds: int = SPARK_ROUNDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a lower id.

    Adds `removed_spans` (zero-based, end-exclusive word ranges) and `n_removed`. Words are split on
    ASCII whitespace and compared without normalization; the initial rounds identify them by 64-bit hashes.
    The number of additional `rounds` affects performance but not the result. Repeats within a document,
    or between rows with the same id, are kept. Rows with a null id are left unchanged and never matched
    against. Null text stays null. See the package docstring for edge-case rows.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    ranges = sort_array(collect_set(struct("start", "end")))
    spans = (
        _find_repeated_ranges(docs, window, rounds)
        .groupBy("key")
        .agg(bind(ranges, _merged).alias("spans"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array())
        return {
            "removed_spans": removed,
            "n_removed": aggregate(
                removed,
                lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_spans(col("text"), result["spans"])
            ),
        }

    return join_document_results(docs, spans, build_output_columns)
