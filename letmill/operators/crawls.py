"""Filter and order the crawls of each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number

from letmill.operators.rows import last_per_key
from letmill.schemas import CRAWL_KEY

CRAWL_ORDER = ["started_at", "crawl_id"]


def get_finished_crawls(crawls: DataFrame, output_kind: str | None = None) -> DataFrame:
    """Return finished crawls, optionally only those whose `kept` column equals `output_kind`."""
    finished = crawls.filter("finished_at IS NOT NULL")
    return (
        finished.filter(col("kept") == output_kind) if output_kind else finished
    ).select(*CRAWL_KEY, "started_at")


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the latest crawl for each source."""
    return last_per_key(crawls, ["source"], CRAWL_ORDER)


def get_current_crawls(crawls: DataFrame) -> DataFrame:
    """Return each source's latest finished crawl that stored its pages."""
    return get_latest_crawls(get_finished_crawls(crawls, "pages"))


def get_archive_crawls(crawls: DataFrame) -> DataFrame:
    """Return finished crawls that wrote to the listing archive, including those with no listings."""
    return get_finished_crawls(crawls, "listings")


def with_crawl_sequence(crawls: DataFrame) -> DataFrame:
    """Add `crawl_no`, the previous and next crawl IDs, and the next start time within each source.

    Each window partition has one row per crawl, so its size is bounded by the schedule, not data volume.
    """
    source_window = Window.partitionBy("source").orderBy(*CRAWL_ORDER)
    return crawls.withColumns(
        {
            "crawl_no": row_number().over(source_window),
            "previous_crawl_id": lag("crawl_id").over(source_window),
            "next_crawl_id": lead("crawl_id").over(source_window),
            "next_started_at": lead("started_at").over(source_window),
        }
    )
