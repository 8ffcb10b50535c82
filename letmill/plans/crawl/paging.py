"""Pagination jobs that determine which index and feed pages belong to a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    isnull,
    size,
    try_parse_json,
    when,
)

from letmill.functions.json import (
    allow_repeated_keys,
    extract_json_integer,
    parse_document,
)
from letmill.functions.urls import page_number, with_page_number
from letmill.operators.chains import follow_next_links
from letmill.operators.feeds import FEED_PAGE_PARAMETER
from letmill.operators.index_pages import (
    PAGE_PARAMETER,
    build_page_url,
    parse_index_pages,
    total_pages,
)
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY, get_earliest_pages
from letmill.operators.rows import explode_range
from letmill.plans.inputs import read_accepted, read_next_links
from letmill.schemas import CRAWL_KEY
from letmill.sources.rules import read_rules
from letmill.workspace import materialize

FEED_PAGE_SIZE = 100


def _with_stored_flag(expected_pages: DataFrame, accepted: DataFrame) -> DataFrame:
    stored_pages = accepted.selectExpr(*PAGE_KEY, "true AS is_stored").distinct()
    return expected_pages.join(stored_pages, PAGE_KEY, "left").fillna(
        {"is_stored": False}
    )


def walk_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the index pages that each crawl reaches by following next links.

    On the last page of a chain, `ending` holds the termination reason: `end`, `cycle` or `missing`.
    """
    pages = read_next_links(spark, data_dir)
    pages = materialize(
        pages.selectExpr(
            *PAGE_KEY, "response_id", "next_url", "url = start_url AS is_start"
        )
    )
    reachable_pages = follow_next_links(pages)
    link_targets = reachable_pages.selectExpr(
        *CRAWL_KEY, "url AS next_url", "page_no AS next_no"
    )
    end_reason = (
        when(isnull("next_url"), "end")
        .when(isnull("next_no"), "missing")
        .when(col("next_no") <= col("page_no"), "cycle")
    )
    linked_pages = reachable_pages.join(link_targets, [*CRAWL_KEY, "next_url"], "left")
    return linked_pages.select(
        *CRAWL_KEY,
        "page_no",
        "url",
        "response_id",
        "next_url",
        end_reason.alias("ending"),
    )


def expand_page_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate index page URLs from the page count in each start page's script, and flag those already stored."""
    allow_repeated_keys(spark)
    accepted = read_accepted(spark, data_dir, "index", ["script_pager"])
    start_pages = (
        accepted.filter("url = start_url")
        .withColumn("total_pages", total_pages("body"))
        .drop("body")
    )
    pages = explode_range(
        get_earliest_pages(start_pages), col("total_pages"), "page_no"
    )
    pages = _with_stored_flag(
        pages.withColumn("url", build_page_url(col("page_no"))), accepted
    )
    return pages.select(*CRAWL_KEY, "page_no", "total_pages", "url", "is_stored")


def next_page_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each numbered index page as `empty`, `rented` (has a let home) or `next` (with the next page's URL)."""
    accepted = read_accepted(spark, data_dir, "index", ["script_pager"])
    card_rules = [rule for rule in read_rules(spark, data_dir) if rule.field == "card"]
    is_empty = size("cards") == 0
    has_rented_card = array_contains("cards.marked", True)
    decision = when(is_empty, "empty").when(has_rented_card, "rented").otherwise("next")
    page_no = page_number("final_url", PAGE_PARAMETER)
    next_url = when(
        col("decision") == "next",
        with_page_number("final_url", PAGE_PARAMETER, page_no + 1),
    )
    return (
        parse_index_pages(accepted, card_rules, ["script_pager"])
        .withColumns({"page_no": page_no.try_cast("int"), "decision": decision})
        .filter("page_no IS NOT NULL")
        .select(
            "response_id", *CRAWL_KEY, "page_no", "decision", next_url.alias("next_url")
        )
    )


def next_feed_pages(
    spark: SparkSession, data_dir: str, page_size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Generate a paginated feed's remaining pages from its total record count, and flag those already stored."""
    allow_repeated_keys(spark)
    accepted = read_accepted(spark, data_dir, "feed", ["nested_feed"])
    total_items = when(
        parse_document("body").isNotNull(),
        extract_json_integer(try_parse_json("body"), "page.totalItems"),
    )
    start_pages = get_earliest_pages(
        accepted.filter("url = start_url").select(
            *PAGE_KEY, *FETCH_ORDER, total_items.alias("total_items")
        )
    )
    pages = explode_range(
        start_pages, ceil(col("total_items") / page_size) - 1, "page_number"
    )
    pages = pages.withColumn(
        "url", with_page_number("url", FEED_PAGE_PARAMETER, col("page_number"))
    )
    return _with_stored_flag(pages, accepted).select(
        *CRAWL_KEY, "page_number", "total_items", "url", "is_stored"
    )
