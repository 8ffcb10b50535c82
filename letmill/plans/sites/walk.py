"""Find the index pages each crawl reaches and the card links it follows.

All pagination strategies and stop conditions are first normalised to a next link per page, so a
single traversal handles every layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, inline, isnull, lit, when

from letmill.functions.json import allow_repeated_keys
from letmill.functions.status import RENTED
from letmill.functions.urls import is_allowed_domain
from letmill.operators.chains import follow_next_links
from letmill.operators.index_pages import (
    build_page_url,
    parse_page_number,
    parse_index_pages,
    total_pages,
)
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY
from letmill.operators.rows import first_per_key, skew_join, switch
from letmill.plans.sites.layouts import PageLayout, Paging, has_layout, names
from letmill.schemas import CRAWL_KEY
from letmill.sources.rules import Rule
from letmill.workspace import materialize


def _apply_badge_stop_rule(
    pages: DataFrame, layouts: Sequence[PageLayout]
) -> DataFrame:
    """Set `stops` on pages that are empty or have only rented badges, unless they are flagged `unequal`."""
    stop_conditions = {
        layout.name: ~col("unequal") & forall("cards.badge", layout.stops_if_all)
        for layout in layouts
        if layout.stops_if_all
    }
    return pages.withColumn("stops", switch("layout", stop_conditions, lit(False)))


def _apply_detail_stop_rule(
    pages: DataFrame, layouts: Sequence[PageLayout], details: DataFrame
) -> DataFrame:
    """Drop cards with off-site links, and set `stops` on pages with no potentially available cards left."""
    matches_layout = has_layout(layouts)
    allowed_cards = F.filter(
        "cards", lambda card: is_allowed_domain(card["link"], "allowed_domain")
    )
    pages = pages.withColumn(
        "cards", when(matches_layout, allowed_cards).otherwise(col("cards"))
    )

    join_keys = [*CRAWL_KEY, "page_url"]
    statuses = details.filter(matches_layout).select(*join_keys, *FETCH_ORDER, "status")
    rented = first_per_key(statuses, join_keys, FETCH_ORDER).filter(
        col("status") == RENTED
    )
    links = pages.filter(matches_layout).select(
        *PAGE_KEY, explode("cards.link").alias("page_url")
    )
    pages_with_candidates = (
        skew_join(links, rented, join_keys, "left_anti")
        .selectExpr(*PAGE_KEY, "true AS hopeful")
        .distinct()
    )
    return pages.join(pages_with_candidates, PAGE_KEY, "left").withColumn(
        "stops", col("stops") | (matches_layout & isnull("hopeful"))
    )


def _link_numbered_pages(pages: DataFrame, layouts: Sequence[PageLayout]) -> DataFrame:
    """Set `next_url` to chain the start page, which only provides the page count, to pages 1, 2 and so on."""
    matches_layout = has_layout(layouts)
    is_numbered_start = matches_layout & col("is_start")
    next_page_number = parse_page_number() + 1
    next_url = when(next_page_number <= col("total"), build_page_url(next_page_number))
    page_counts = pages.filter(is_numbered_start).selectExpr(
        *CRAWL_KEY, "announced AS total"
    )
    return skew_join(pages, page_counts, CRAWL_KEY, "left").withColumns(
        {
            "next_url": when(matches_layout, next_url).otherwise(col("next_url")),
            "cards": when(~is_numbered_start, col("cards")),
            "stops": col("stops") & ~is_numbered_start,
        }
    )


def build_index_pages(
    accepted: DataFrame, rules: list[Rule], layouts: Sequence[PageLayout]
) -> DataFrame:
    """Parse each index page of the given layouts into its cards, next link and badge-based stop flag."""
    numbered_layouts = [
        layout for layout in layouts if layout.paging is Paging.NUMBERED
    ]
    responses = accepted.filter((col("kind") == "index") & has_layout(layouts))
    responses = responses.withColumn("is_start", col("url") == col("start_url")).drop(
        "kind", "host"
    )
    if numbered_layouts:
        allow_repeated_keys(accepted.sparkSession)
        page_count = when(
            has_layout(numbered_layouts) & col("is_start"), total_pages("body")
        )
        responses = responses.withColumn("announced", page_count)
    return _apply_badge_stop_rule(
        parse_index_pages(responses, rules, names(layouts)), layouts
    ).drop("final_url")


def find_reached_pages(
    pages: DataFrame, layouts: Sequence[PageLayout], details: DataFrame | None
) -> DataFrame:
    """Filter the materialized output of `build_index_pages` to the pages each crawl reaches.

    Pages that meet a stop condition have null `cards` and `next_url`. `details` holds the typed detail
    responses, and is only required for layouts with `stops_on_details`.
    """
    numbered_layouts = [
        layout for layout in layouts if layout.paging is Paging.NUMBERED
    ]
    single_page_layouts = [
        layout for layout in layouts if layout.paging is Paging.SINGLE_PAGE
    ]
    detail_stop_layouts = [layout for layout in layouts if layout.stops_on_details]
    if numbered_layouts or detail_stop_layouts:
        pages = (
            _link_numbered_pages(pages, numbered_layouts) if numbered_layouts else pages
        )
        pages = materialize(
            _apply_detail_stop_rule(pages, detail_stop_layouts, details)
            if detail_stop_layouts
            else pages
        )

    should_continue = ~col("stops")
    pages = pages.withColumns(
        {
            "cards": when(should_continue, col("cards")),
            "next_url": when(
                should_continue & ~has_layout(single_page_layouts), col("next_url")
            ),
        }
    )
    return (
        pages.filter("is_start")
        if len(single_page_layouts) == len(layouts)
        else follow_next_links(pages)
    )


def get_followed_links(reached: DataFrame, layouts: Sequence[PageLayout]) -> DataFrame:
    """Return the distinct detail page URLs that each crawl follows."""
    follow_conditions = {
        layout.name: layout.follows(col("badge"))
        for layout in layouts
        if layout.follows
    }
    cards = reached.select(*CRAWL_KEY, "layout", inline("cards")).filter(
        switch("layout", follow_conditions, lit(True))
    )
    return cards.selectExpr(*CRAWL_KEY, "link AS url").distinct()
