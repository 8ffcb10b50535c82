"""Deduplicated views of the listing archive: the latest row per home and crawl, and the latest row per home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from letmill.functions.addresses import normalize_place_name
from letmill.functions.status import AVAILABLE
from letmill.operators.rows import last_per_key
from letmill.schemas import HOME_KEY

ARRIVAL_ORDER = ["scraped_at", "row_id"]

# Monthly rents outside these bounds are sale prices or placeholders.
MIN_RENT, MAX_RENT = 100, 20_000


def sightings(archive_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest row per home and crawl, selecting the keys, the ordering columns and `columns`."""
    keys = [*HOME_KEY, "crawl_id"]
    return last_per_key(
        archive_df.select(*keys, *ARRIVAL_ORDER, *columns), keys, ARRIVAL_ORDER
    )


def get_latest_rows(
    archive_df: DataFrame, *columns: str | Column, seen: str = "scraped_at"
) -> DataFrame:
    """Return `columns` from each home's latest row across all crawls, with the minimum `seen` as `first_seen`."""
    latest = max_by(struct(*ARRIVAL_ORDER, *columns), struct(*ARRIVAL_ORDER))
    homes_df = archive_df.groupBy(*HOME_KEY).agg(
        latest.alias("latest"), F.min(seen).alias("first_seen")
    )
    return homes_df.select(*HOME_KEY, "latest.*", "first_seen")


def town() -> Column:
    """Return `city` normalized for comparison across sources, aliased as `town`."""
    return normalize_place_name("city").alias("town")


def is_available() -> Column:
    """Return whether a typed listing's status is available."""
    return col("status") == AVAILABLE


def has_plausible_rent() -> Column:
    """Return whether the price is within the plausible range for a monthly rent."""
    return col("price").between(MIN_RENT, MAX_RENT)
