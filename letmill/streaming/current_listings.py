"""Streaming job that maintains a table of the latest listing for each home."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letmill.operators.archive import get_latest_rows
from letmill.schemas import HOME_KEY
from letmill.sources.home_table import HomeTable
from letmill.sources.tables import read_table_stream
from letmill.streaming.runs import run_available_now

_VALUE_COLUMN_TYPES = {
    "crawl_id": "bigint",
    "status": "string",
    "price": "int",
    "url": "string",
}
CURRENT_LISTING_SCHEMA = {
    "source": "string",
    "id": "string",
    "row_id": "bigint",
    **_VALUE_COLUMN_TYPES,
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
}


def _aggregate_latest_listings(rows: DataFrame) -> DataFrame:
    """Return the latest listing per home. Uses only min/max aggregates, so row order and duplicates have no effect."""
    latest = get_latest_rows(
        rows.withColumnRenamed("last_seen", "scraped_at"),
        *_VALUE_COLUMN_TYPES,
        seen="first_seen",
    )
    return latest.withColumnRenamed("scraped_at", "last_seen")


def update_current_listings(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming listings into `homes`. Late rows are always accepted but never overwrite newer ones."""
    table = HomeTable(
        spark, f"{out_dir}/homes", CURRENT_LISTING_SCHEMA, _aggregate_latest_listings
    )
    listings = read_table_stream(
        spark, arrivals_dir, "listing_archive", files_per_batch
    )
    listings = listings.selectExpr(
        *HOME_KEY,
        "row_id",
        *_VALUE_COLUMN_TYPES,
        "scraped_at AS first_seen",
        "scraped_at AS last_seen",
    )
    run_available_now(
        listings,
        lambda rows, _: table.upsert(_aggregate_latest_listings(rows)),
        out_dir,
    )
    return table.read()
