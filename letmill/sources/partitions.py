"""Idempotent table updates that overwrite whole partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from letmill.workspace import exists, setting


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if `path` does not exist yet."""
    reader = spark.read.schema(schema).format(fmt)
    return reader.load(path if exists(spark, path) else [])


def overwrite_present(
    rows: DataFrame, path: str, column: str, fmt: str = "parquet", **options
) -> None:
    """Write `rows` using dynamic partition overwrite, without repartitioning."""
    writer = rows.write.partitionBy(column).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.mode("overwrite").format(fmt).save(path)


def _truncate_partitions(partitions: DataFrame, path: str, column: str) -> None:
    """Overwrite each of the given partitions with a zero-byte file, which readers of any format skip."""
    # Spark only overwrites partitions it writes to, and a CSV record with a single null produces no bytes.
    placeholders = (
        partitions.select(column)
        .distinct()
        .withColumn("nothing", lit(None).cast("string"))
    )
    # Repartition explicitly, or Spark would coalesce by size and write all these files in one task.
    placeholders = placeholders.repartition(
        partitions.sparkSession.sparkContext.defaultParallelism
    )
    overwrite_present(placeholders, path, column, "csv")


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    covering: DataFrame | None = None,
    fmt: str = "parquet",
    **options,
) -> None:
    """Overwrite the partitions present in `rows`, leaving the others unchanged.

    Partitions listed in `covering` that have no rows are truncated. A partition that is too
    large for one task is split across several.
    """
    should_truncate = covering is not None and exists(rows.sparkSession, path)
    # File creation dominates the write cost, so spread even a small result across all cores.
    with setting(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1k",
    ):
        overwrite_present(rows.hint("rebalance", column), path, column, fmt, **options)
    if should_truncate:
        _truncate_partitions(
            covering.select(column).subtract(rows.select(column).distinct()),
            path,
            column,
        )
