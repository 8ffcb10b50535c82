"""The later rounds of recompression, as Spark transformations on a table with one row per symbol.

A symbol has a document `key`, an id (`name`), and a word span from `start` to `end`. Each round compresses
runs and then pairs, and assigns ids from a corpus-wide dictionary, so two symbols in a round share an id
if and only if they have the same constituents. The dictionary also identifies symbols that occur in only
one document. These cannot be part of a repeat and are filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet

_SYMBOL_KEY_COLUMNS = ["left", "left_words", "right", "words"]


def shared(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Keep rows whose `keys` occur in multiple documents, adding the `earliest` document id and any `aggregates`."""
    doc_id_bounds = F.min("key.doc_id").alias("earliest"), F.max("key.doc_id").alias(
        "latest"
    )
    dictionary = (
        df.groupBy(*keys)
        .agg(*doc_id_bounds, *aggregates)
        .filter("earliest < latest")
        .drop("latest")
    )
    # Dictionary keys are unique, so they partition evenly, and a shuffle hash join avoids sorting the large side.
    return skew_join(df, dictionary.hint("shuffle_hash"), keys)


def _document_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("start")


def _lag_adjacent(value: Column | str) -> Column:
    """Return `value` for the symbol that ends where this one starts, or null if it has been filtered out."""
    return when(
        lag("end").over(_document_window()) == col("start"),
        lag(value).over(_document_window()),
    )


def _lead_adjacent(value: Column | str) -> Column:
    return when(
        lead("start").over(_document_window()) == col("end"),
        lead(value).over(_document_window()),
    )


def _compress_runs(symbols: DataFrame) -> DataFrame:
    """Collapse each run of one or more identical symbols into a row, identified by its `name` and length."""
    name = col("name")
    boundaries = symbols.withColumns(
        {
            "opens": ~name.eqNullSafe(_lag_adjacent(name)),
            "closes": ~name.eqNullSafe(_lead_adjacent(name)),
        }
    )
    end = when(col("closes"), col("end")).otherwise(
        lead("end").over(_document_window())
    )
    return (
        boundaries.filter("opens OR closes")
        .withColumn("end", end)
        .filter("opens")
        .select("key", "name", "start", "end")
    )


def _compress_pairs(runs: DataFrame, round_no: int) -> DataFrame:
    """Label each run left or right by hash, and merge each left run with a right run that directly follows it."""
    word_count = col("end") - col("start")
    runs = runs.withColumn("is_left", xxhash64("name", word_count, lit(round_no)) < 0)
    is_left = col("is_left")
    starts_pair = is_left & ~_lead_adjacent(is_left)
    ends_pair = ~is_left & _lag_adjacent(is_left)
    key_exprs = (
        "name",
        word_count,
        when(starts_pair, _lead_adjacent("name")),
        when(starts_pair, _lead_adjacent("end") - col("start")).otherwise(word_count),
    )
    pairs = runs.select("key", "start", *key_exprs, ends_pair).toDF(
        "key", "start", *_SYMBOL_KEY_COLUMNS, "is_joined"
    )
    return pairs.filter("is_joined IS NOT TRUE").drop("is_joined")


def recompress(symbols: DataFrame, rounds: int) -> DataFrame:
    """Return the shared symbols after `rounds` more rounds. Each `name` is the lowest row id with the same constituents."""
    for round_no in range(rounds):
        pairs = materialize_as_parquet(
            _compress_pairs(_compress_runs(symbols), round_no).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        shared_pairs = shared(pairs, _SYMBOL_KEY_COLUMNS, F.min("row").alias("name"))
        symbols = shared_pairs.selectExpr(
            "key", "name", "start", "start + words AS end"
        )
    return symbols


def find_verified_repeats(symbols: DataFrame, window: int) -> DataFrame:
    """Return spans (`key`, `start`, `end`) of at least `window` words whose symbol sequence occurs in an earlier document.

    Each symbol is extended with enough following symbols to cover every window that starts within it.
    """
    lookahead = _document_window().rangeBetween(0, max(window - 2, 0))
    end = F.max("end").over(lookahead)
    is_contiguous = F.sum(col("end") - col("start")).over(lookahead) == end - col(
        "start"
    )
    names = when(
        is_contiguous,
        array_prepend(collect_list("name").over(lookahead), _lag_adjacent("name")),
    )
    sequences = symbols.select("key", names, _lag_adjacent("start"), end).toDF(
        "key", "names", "start", "end"
    )
    sequences = materialize_as_parquet(
        sequences.filter(f"names IS NOT NULL AND end - start >= {window}")
    )
    return (
        shared(sequences, ["names"])
        .filter("key.doc_id > earliest")
        .select("key", "start", "end")
    )
