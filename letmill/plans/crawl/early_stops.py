"""Jobs that apply and audit early-stop rules. Sites list rented homes last, so a crawl can stop early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from letmill.functions.numbers import parse_amount
from letmill.functions.status import means_available, normalize_status
from letmill.functions.text import clean_text
from letmill.operators import cards
from letmill.operators.rows import number_rows, skew_join, union_all
from letmill.schemas import CRAWL_KEY
from letmill.sources.tables import read_table


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.deduplicate_cards(read_table(spark, data_dir, "cards"))


def page_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rented cards per index page, and flag pages with no available homes."""
    return cards.count_statuses(_read_cards(spark, data_dir))


def page_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the crawl should continue after each index page, once all its detail pages are read."""
    return cards.compute_page_completion(
        _read_cards(spark, data_dir), read_table(spark, data_dir, "raw_listings")
    )


def cut_at_exhausted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's cards before its first empty or fully rented index page."""
    return cards.filter_before_exhausted_page(_read_cards(spark, data_dir))


def cut_at_first_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's cards before the first one marked as let, numbered across pages."""
    retained_cards = cards.filter_before_first_let(_read_cards(spark, data_dir))
    return number_rows(
        retained_cards, CRAWL_KEY, ["page_no", "pos"], "card_no"
    ).withColumn("card_no", col("card_no").cast("int"))


def follow_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each available card to its detail page. A rented `detail_status` indicates a stale card."""
    details = cards.get_earliest_details(
        read_table(spark, data_dir, "raw_listings"),
        clean_text("title").alias("title"),
        parse_amount("price").alias("price"),
        normalize_status("status").alias("detail_status"),
    )
    cards_with_details = skew_join(
        _read_cards(spark, data_dir).filter(means_available("status_raw")),
        details,
        cards.DETAIL_KEY,
    )
    return cards_with_details.select(
        *cards.CARD_KEY, "detail_url", "record_id", "title", "price", "detail_status"
    )


def early_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per crawl, the pages saved by stopping early and the available homes missed by each stop rule."""
    card_log = read_table(spark, data_dir, "cards")
    pages = cards.count_statuses(card_log)
    available_cards = card_log.filter(cards.is_card() & means_available("status_raw"))
    homes = available_cards.groupBy(*cards.DETAIL_KEY).agg(
        F.min(cards.card_position()).alias("first_place")
    )
    stop_positions = cards.find_first_exhausted_pages(pages).join(
        cards.find_first_let_cards(card_log), CRAWL_KEY, "full"
    )
    pages_and_homes = union_all(
        [pages.select(*cards.INDEX_PAGE_KEY), homes.select(*CRAWL_KEY, "first_place")]
    )
    return (
        skew_join(pages_and_homes, stop_positions, CRAWL_KEY, "left")
        .groupBy(*CRAWL_KEY)
        .agg(
            count("page_no").alias("page_count"),
            count("first_place").alias("available_homes"),
            F.min("stop_page").alias("stop_page"),
            count_if(col("page_no") > col("stop_page")).alias("pages_saved"),
            count_if(col("first_place.page_no") >= col("stop_page")).alias(
                "missed_by_page"
            ),
            count_if(col("first_place") >= col("stop_place")).alias("missed_by_card"),
        )
    )
