"""Pagination strategies and availability filters for each site layout.

Field extraction rules are configured in the `site_rules` table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from letmill.functions.status import (
    AVAILABLE,
    is_let_marker,
    means_available,
    means_rented,
)
from letmill.functions.text import has_token
from letmill.operators.rows import switch


class Paging(Enum):
    """Pagination strategy for index pages."""

    SINGLE_PAGE = "single page"
    NEXT_LINKS = "next links"
    NUMBERED = "numbered"


@dataclass(frozen=True)
class PageLayout:
    """A site with index pages whose cards link to detail pages.

    follows: predicate on a card's badge that decides whether to follow its detail link.
    stops_if_all: predicate on a card's badge; the crawl stops at a page where every card matches.
    stops_on_details: whether to stop at a page whose allowed cards all link to rented homes.
    keeps: predicate that selects which typed detail pages are listings.
    """

    name: str
    paging: Paging = Paging.NEXT_LINKS
    follows: Callable[[Column], Column] | None = None
    stops_if_all: Callable[[Column], Column] | None = None
    stops_on_details: bool = False
    keeps: Callable[[], Column] | None = None


@dataclass(frozen=True)
class FeedLayout:
    """A site that lists its homes in a JSON feed.

    keeps: predicate that selects which typed records are listings.
    filter_set: name of a stored filter set that records must also pass.
    builds_url: builds the listing URL for feeds that do not provide one.
    has_details: whether records must be enriched from the detail page at their URL.
    posts_form: whether the feed is requested by POSTing a form to the start URL.
    """

    name: str
    keeps: Callable[[], Column]
    filter_set: str | None = None
    builds_url: Callable[[], Column] | None = None
    has_details: bool = False
    posts_form: bool = False


Layout = PageLayout | FeedLayout


def _status_is_available() -> Column:
    return col("status") == AVAILABLE


def _make_offer_filter(badge: str, offer: str) -> Callable[[], Column]:
    return lambda: (col("badge") == badge) & (col("offer") == offer)


LAYOUTS: dict[str, Layout] = {
    layout.name: layout
    for layout in (
        PageLayout("banner_list", Paging.SINGLE_PAGE, follows=means_available),
        PageLayout("card_grid", follows=means_available, stops_if_all=means_rented),
        PageLayout("house_slider", stops_on_details=True, keeps=_status_is_available),
        PageLayout("span_list", keeps=_status_is_available),
        PageLayout(
            "feature_table", follows=lambda classes: has_token(classes, "AVAILABLE")
        ),
        PageLayout("badge_list", follows=means_available),
        PageLayout(
            "price_cell", keeps=lambda: ~col("badge").eqNullSafe("- verhuurd -")
        ),
        PageLayout(
            "script_pager",
            Paging.NUMBERED,
            stops_if_all=is_let_marker,
            keeps=_status_is_available,
        ),
        FeedLayout(
            "rich_feed",
            keeps=_make_offer_filter("Beschikbaar", "huur"),
            has_details=True,
        ),
        FeedLayout(
            "thin_feed",
            keeps=_make_offer_filter("beschikbaar", "per maand"),
            has_details=True,
        ),
        FeedLayout(
            "nested_feed",
            keeps=lambda: means_available("badge"),
            filter_set="standard",
            builds_url=lambda: expr("concat('https://', host, '/woning/', slug)"),
        ),
        FeedLayout(
            "flat_feed",
            keeps=lambda: col("badge") == "Beschikbaar",
            builds_url=lambda: expr(
                "concat('https://', host, '/woning?', city, '/', replace(street, ' ', '-'), '/', id)"
            ),
            posts_form=True,
        ),
    )
}


def names(layouts: Iterable[Layout]) -> list[str]:
    """Return the layout names."""
    return [layout.name for layout in layouts]


def has_layout(layouts: Iterable[Layout]) -> Column:
    """Return whether the row's `layout` is one of `layouts`."""
    return col("layout").isin(names(layouts))


def start_kind() -> Column:
    """Return the start page kind (`feed` or `index`) for the row's `layout`."""
    feed_layouts = [
        layout for layout in LAYOUTS.values() if isinstance(layout, FeedLayout)
    ]
    return when(has_layout(feed_layouts), "feed").otherwise("index")


def passes_layout_filter(layouts: Iterable[Layout]) -> Column:
    """Return whether a typed detail page or feed record passes its layout's listing filter."""
    return switch(
        "layout",
        {layout.name: layout.keeps() for layout in layouts if layout.keeps},
        lit(True),
    )
