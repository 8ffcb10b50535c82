"""Extract listing cards, next-page links and embedded page counts from index pages."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    ifnull,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from letmill.functions.json import extract_json_integer, extract_script_json
from letmill.functions.status import RENTED_MARKER
from letmill.functions.text import clean_text
from letmill.functions.urls import absolute_url
from letmill.operators.fields import rules_by_column, apply_first_matching_rule
from letmill.operators.html import extract_card_items
from letmill.operators.responses import get_earliest_pages
from letmill.operators.rows import with_column_evaluated_once
from letmill.sources.rules import Rule, group_rules_by_layout
from letmill.workspace import ensure_min_parallelism

# For sites with numbered index pages: the page query parameter and the location of the page count in the script.
PAGE_PARAMETER = "_paged"
PAGER_VARIABLE = "window.FWP_JSON"
PAGER_TOTAL_PATH = "preload_data.settings.pager.total_pages"

_INDEX_FIELDS = {"link": "string", "badge": "string", "next": "string"}


def total_pages(body: Column | str) -> Column:
    """Return the index page count from a start page's script, or null."""
    return extract_json_integer(
        extract_script_json(body, PAGER_VARIABLE), PAGER_TOTAL_PATH
    )


def build_page_url(page_no: Column) -> Column:
    """Build the URL of index page `page_no` from the row's `start_url`."""
    return concat("start_url", lit(f"?{PAGE_PARAMETER}="), page_no.cast("string"))


def parse_page_number() -> Column:
    """Parse the page number at the end of the row's `url`, returning 0 for the page at `start_url`."""
    page_no = (
        regexp_extract("url", rf"{PAGE_PARAMETER}=([0-9]+)\z", 1)
        .try_cast("int")
        .cast("bigint")
    )
    return when(col("url") == col("start_url"), 0).otherwise(page_no)


def _extract_field_texts(field: str, items: Column) -> Column:
    matched_texts = apply_first_matching_rule(
        col("options")[field], items, lambda _, texts: texts
    )
    return transform(matched_texts, lambda text: clean_text(text))


@cache
def _extract_raw_lists() -> Column:
    """Extract the page's trimmed links, badges and next links, plus the first link and badge of each card."""

    def parse_card(card: Column) -> Column:
        link, badge = (
            get(_extract_field_texts(field, card["items"]), 0).alias(field)
            for field in ("link", "badge")
        )
        return struct(link, badge, card["marked"].alias("marked"))

    page_fields = (
        _extract_field_texts(field, col("items")).alias(field)
        for field in _INDEX_FIELDS
    )
    return struct(*page_fields, transform("cards", parse_card).alias("cards"))


@cache
def _build_index_columns() -> dict[str, Column]:
    links = col("raw.link")
    badges = col("raw.badge")
    matched_cards = col("raw.cards")
    has_count_mismatch = matched_cards.isNull() & ifnull(
        array_size(links) != array_size(badges), lit(False)
    )

    def pair_with_badge(link: Column, index: Column) -> Column:
        return struct(
            link.alias("link"),
            get(badges, index).alias("badge"),
            lit(False).alias("marked"),
        )

    cards = coalesce(
        matched_cards,
        when(~has_count_mismatch, transform(links, pair_with_badge)),
        array(),
    )
    return {
        "cards": transform(
            cards,
            lambda card: card.withField(
                "link", absolute_url(card["link"], "final_url")
            ),
        ),
        "unequal": has_count_mismatch,
        "next_url": absolute_url(get("raw.next", 0), "final_url"),
    }


def parse_index_pages(
    responses: DataFrame, rules: Iterable[Rule], layouts: Collection[str] | None = None
) -> DataFrame:
    """Parse accepted index responses into one row per page, replacing `body` with three columns.

    `cards` lists the `link`, `badge` and rented flag (`marked`) of each card in document order, and
    `next_url` is the first next-page link. If a layout has no card rule, links and badges are paired
    by position; if their counts differ, the page is flagged as `unequal` and has no cards.
    """
    field_rules = group_rules_by_layout(rules, "index", _INDEX_FIELDS, layouts)
    card_rules = group_rules_by_layout(rules, "index", ["card"], layouts)
    extracted = extract_card_items(
        ensure_min_parallelism(responses), field_rules, card_rules, RENTED_MARKER
    )
    extracted = with_column_evaluated_once(
        extracted.withColumn("options", rules_by_column(field_rules, _INDEX_FIELDS)),
        "raw",
        _extract_raw_lists(),
    )
    return get_earliest_pages(
        extracted.withColumns(_build_index_columns()).drop("items", "options", "raw")
    )
