"""Skew-tolerant helpers for deduplicating, joining, numbering and generating rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from letmill.workspace import get_shuffle_partitions

PAGES_PER_BLOCK = 256
NUMBERS_PER_BLOCK = 10_000

# The largest top-N limit that Spark, by default, applies in each task before the shuffle.
MAX_TOP_ROWS = 1000


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = agg_func(expr(f"struct({value_cols_sql})"), struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("picked")).select(*keys, "picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. With partial aggregation, each task shuffles one row per key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. With partial aggregation, each task shuffles one row per key."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join that tolerates skewed keys in `left`.

    Adaptive query execution (AQE) splits a hot key across tasks, unless an aggregation before or after
    the join shares its partitioning. Packing the join keys into one struct prevents that sharing.
    Spark still broadcasts `right` whenever its measured size is small enough.
    """
    packed_key = struct(*join_keys).alias("packed_key")
    return (
        left.select("*", packed_key)
        .join(right.select("*", packed_key).drop(*join_keys), "packed_key", how)
        .drop("packed_key")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered as `place`. Skew-tolerant for limits up to `MAX_TOP_ROWS`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1 by `order_by`, whose first column must be a page number.

    Rows are sorted only within blocks of pages, and each block is offset by the row count of the
    preceding blocks, so a very large crawl is never sorted in a single task.
    """
    block_keys = [*keys, "block"]
    bucketed = df.withColumn("block", floor(col(order_by[0]) / PAGES_PER_BLOCK))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = (
        bucketed.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumulative_count - col("count")).alias("before"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order_by)
    )
    return (
        bucketed.join(offsets, block_keys)
        .withColumn(output_col, row_number)
        .drop("block", "before")
    )


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 to `end`, in blocks spread across partitions. Drop rows with `end` below 1."""
    end = end.cast("bigint")
    block_start = explode(sequence(lit(1), end, lit(NUMBERS_PER_BLOCK)))
    numbers = sequence(
        "block_start", least(col("block_start") + (NUMBERS_PER_BLOCK - 1), end)
    )
    blocks = (
        df.filter(end >= 1)
        .withColumn("block_start", block_start)
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    return blocks.withColumn(output_col, explode(numbers.cast("array<int>"))).drop(
        "block_start"
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column. Unlike with plain `withColumn`, Spark cannot inline it into downstream filters."""
    return df.withColumn(output_col, explode(array(value)))


def switch(
    column: str, cases: Mapping[str, Column], default: Column | None = None
) -> Column:
    """Build a CASE expression that looks up the value of `column` in `cases`, falling back to `default` or null."""
    key, case_expr = col(column), None
    for name, value in cases.items():
        case_expr = (F if case_expr is None else case_expr).when(key == name, value)
    default = lit(None) if default is None else default
    return default if case_expr is None else case_expr.otherwise(default)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true for a row, in alphabetical order."""
    names = array(*(when(conditions[name], name) for name in sorted(conditions)))
    return array_except(
        names.cast("array<string>"), expr("array(cast(null AS string))")
    )


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns in order, filling missing ones with nulls of the given SQL type."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_cols
                else f"cast(null AS {sql_type}) AS `{name}`"
            )
            for name, sql_type in column_types.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
