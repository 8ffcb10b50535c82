"""Derive each crawl's next step from the decisions for its individual index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letmill.operators.crawl_steps import (
    CRAWL_EXPIRY_HOURS,
    compute_next_steps,
    with_expiry,
)
from letmill.sources.tables import read_table
from letmill.workspace import materialize_as_parquet


def crawl_next_steps(
    spark: SparkSession, data_dir: str, expiry_hours: int = CRAWL_EXPIRY_HOURS
) -> DataFrame:
    """Determine whether each logged crawl should stop, fetch its next index page, or fetch missing details first.

    A crawl that has not stopped within `expiry_hours` of its first row is flagged `is_expired`: it ended early
    without a stop decision and may have missed homes. See `compute_next_steps` for the other columns.
    """
    cards, raw_listings = (
        read_table(spark, data_dir, name) for name in ("cards", "raw_listings")
    )
    return with_expiry(
        materialize_as_parquet(compute_next_steps(cards, raw_listings)), expiry_hours
    )
