"""Card log transformations: find each crawl's early stop point and join cards to detail pages.

A log row with a null `detail_url` represents an empty page, not a card. Stop points are computed by
aggregation and joined back, so no task has to hold or sort a whole crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from letmill.functions.status import RENTED_MARKER, is_let_marker, means_rented
from letmill.operators.rows import first_per_key, skew_join
from letmill.schemas import CRAWL_KEY

INDEX_PAGE_KEY = [*CRAWL_KEY, "page_no"]
CARD_KEY = [*INDEX_PAGE_KEY, "pos"]
DETAIL_KEY = [*CRAWL_KEY, "detail_url"]
DETAIL_ORDER = ["scraped_at", "record_id"]


def deduplicate_cards(log_df: DataFrame) -> DataFrame:
    """Select the card columns from the log and drop duplicate rows."""
    return log_df.select(*CARD_KEY, "detail_url", "status_raw").distinct()


def is_card() -> Column:
    """Return whether a log row is a card rather than an empty-page marker."""
    return col("detail_url").isNotNull()


def card_position() -> Column:
    """Return a card's position within its crawl as a sortable struct."""
    return struct("page_no", "pos")


def count_statuses(cards_df: DataFrame) -> DataFrame:
    """Count total and rented cards per index page, matching by interpreted status and by the exact let marker."""
    return (
        cards_df.groupBy(*INDEX_PAGE_KEY)
        .agg(
            count("detail_url").alias("card_count"),
            count_if(is_card() & means_rented("status_raw")).alias("rented"),
            count_if(is_card() & is_let_marker("status_raw")).alias("rented_exact"),
        )
        .selectExpr(
            "*",
            "rented = card_count AS exhausted",
            "rented_exact = card_count AS exhausted_exact",
        )
    )


def find_first_exhausted_pages(page_counts_df: DataFrame) -> DataFrame:
    """Return the first empty or fully rented page as `stop_page`, for each crawl that has one."""
    return (
        page_counts_df.filter("exhausted")
        .groupBy(*CRAWL_KEY)
        .agg(F.min("page_no").alias("stop_page"))
    )


def find_first_let_cards(cards_df: DataFrame) -> DataFrame:
    """Return the position (`stop_place`) of each crawl's first card whose status contains the let marker, if any."""
    rented_df = cards_df.filter(is_card() & col("status_raw").contains(RENTED_MARKER))
    return rented_df.groupBy(*CRAWL_KEY).agg(F.min(card_position()).alias("stop_place"))


def filter_before_exhausted_page(cards_df: DataFrame) -> DataFrame:
    """Keep the cards that precede each crawl's first exhausted page."""
    joined_df = skew_join(
        cards_df.filter(is_card()),
        find_first_exhausted_pages(count_statuses(cards_df)),
        CRAWL_KEY,
        "left",
    )
    return joined_df.filter("stop_page IS NULL OR page_no < stop_page").drop(
        "stop_page"
    )


def filter_before_first_let(cards_df: DataFrame) -> DataFrame:
    """Keep the cards that precede each crawl's first card with the let marker, across pages."""
    joined_df = skew_join(
        cards_df.filter(is_card()), find_first_let_cards(cards_df), CRAWL_KEY, "left"
    )
    return joined_df.filter(
        isnull("stop_place") | (card_position() < col("stop_place"))
    ).drop("stop_place")


def get_earliest_details(
    raw_listings_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the earliest record per crawl and `detail_url`, selecting the keys, the ordering columns and `columns`."""
    details_df = raw_listings_df.filter("url IS NOT NULL").withColumnRenamed(
        "url", "detail_url"
    )
    return first_per_key(
        details_df.select(*DETAIL_KEY, *DETAIL_ORDER, *columns),
        DETAIL_KEY,
        DETAIL_ORDER,
    )


def compute_page_completion(
    cards_df: DataFrame, raw_listings_df: DataFrame
) -> DataFrame:
    """Count expected, processed and rented detail pages per index page, and derive the pagination `decision`."""
    details_df = get_earliest_details(
        raw_listings_df, means_rented("status").alias("is_rented")
    )
    decision = (
        when(col("processed") < col("expected"), "incomplete")
        .when(col("rented") == col("expected"), "stop")
        .otherwise("continue")
    )
    return (
        skew_join(cards_df, details_df, DETAIL_KEY, "left")
        .groupBy(*INDEX_PAGE_KEY)
        .agg(
            count("detail_url").alias("expected"),
            count("record_id").alias("processed"),
            count_if("is_rented").alias("rented"),
        )
        .withColumn("decision", decision)
    )
