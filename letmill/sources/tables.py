"""Readers for the input tables: Parquet files or directories named `<table>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letmill.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_responses_and_sources(
    spark: SparkSession, data_dir: str, source: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the `responses` and `sources` tables, optionally filtered to one `source`, which must exist."""
    responses, sources = (
        read_table(spark, data_dir, name) for name in ("responses", "sources")
    )
    if source is None:
        return responses, sources
    responses, sources = (
        table.filter(table["source"] == source) for table in (responses, sources)
    )
    if sources.isEmpty():
        raise ValueError(f"Unknown source: {source!r}")
    return responses, sources


def read_table_stream(
    spark: SparkSession,
    arrivals_dir: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in `<arrivals_dir>/<name>` as a stream with that table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{arrivals_dir}/{name}")
