"""Distributed running totals that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from letmill.workspace import materialize_as_parquet


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows with the same `keys`, sorted by `order_by`.

    An amount of 1 gives zero-based row numbers. Rows are range-partitioned into roughly equal parts, each offset
    by the total of the preceding partitions. Spark samples the range boundaries, so the partitions are
    materialized before use. Null is treated as a regular key. Tied rows share a partition and have no defined
    order, so end `order_by` with a tiebreaker column if many rows compare equal.
    """
    partition_col, offset_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("part", "start")
    )
    partition_key = struct(
        struct(lit(0), *keys).alias("key"), spark_partition_id().alias("range")
    )
    partitioned = materialize_as_parquet(
        df.repartitionByRange(*keys, *order_by).withColumn(partition_col, partition_key)
    )

    partition_totals = partitioned.groupBy(partition_col).agg(
        F.sum(amount).alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy(f"{partition_col}.key").orderBy(f"{partition_col}.range")
    )
    offsets = partition_totals.select(
        partition_col, (cumulative_total - col("total")).alias(offset_col)
    )

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exclusive_total = col(offset_col) + F.sum(amount).over(running_window) - amount
    return (
        partitioned.join(offsets, partition_col)
        .withColumn(output_col, exclusive_total)
        .drop(partition_col, offset_col)
    )
