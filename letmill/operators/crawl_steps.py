"""Compute the next step for crawls that fetch an index page's details before the next index page.

A crawl advances from page 1 while the decision is `continue`; its current page is the first where it is
not. One missing detail page blocks it indefinitely, so a crawl that waits too long expires.
The current page is found by aggregation, so no task has to hold or sort a whole crawl.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_add

from letmill.operators.cards import (
    CARD_KEY,
    DETAIL_KEY,
    INDEX_PAGE_KEY,
    compute_page_completion,
    is_card,
)
from letmill.operators.rows import first_per_key, skew_join, switch, union_all
from letmill.schemas import CRAWL_KEY
from letmill.workspace import materialize

# A crawl may take three days, and its rows may arrive three days late.
CRAWL_EXPIRY_HOURS = 6 * 24

STEP = (
    "source string, crawl_id bigint, page_no int, step string, detail_url string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def _find_current_pages(pages: DataFrame) -> DataFrame:
    """Return each crawl's first page, from 1, whose `decision` is not `continue`. It is null for unlogged pages."""
    null_decision = lit(None).cast("string").alias("decision")
    placeholders = (
        struct(page_no.alias("page_no"), null_decision)
        for page_no in (lit(1), try_add("page_no", lit(1)))
    )
    pages = pages.select(
        *CRAWL_KEY, inline(array(struct("page_no", "decision"), *placeholders))
    ).filter("page_no > 0")
    pages = pages.groupBy(*INDEX_PAGE_KEY).agg(F.max("decision").alias("decision"))
    return first_per_key(
        pages.filter("NOT decision <=> 'continue'"), CRAWL_KEY, ["page_no"]
    )


def _find_pending_details(cards: DataFrame, raw_listings: DataFrame) -> DataFrame:
    fetched_details = raw_listings.selectExpr(
        *CRAWL_KEY, "url AS detail_url"
    ).distinct()
    return (
        skew_join(cards.filter(is_card()), fetched_details, DETAIL_KEY, "left_anti")
        .select(*INDEX_PAGE_KEY, "detail_url")
        .distinct()
    )


def compute_next_steps(cards: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Return the current `page_no` and next `step` for every crawl in either log.

    The step is `stop` if the page is empty or all rented, and `fetch_page` if it is not logged. Each missing
    `detail_url` produces one `fetch_detail` row. Later pages do not affect the step, but all of a crawl's
    rows contribute to `first_seen` and `last_seen`. Duplicate rows are counted once.
    """
    event_times = cards.selectExpr(*CRAWL_KEY, "seen_at AS time").union(
        raw_listings.select(*CRAWL_KEY, "scraped_at")
    )
    crawls = event_times.groupBy(*CRAWL_KEY).agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )
    cards = cards.select(*CARD_KEY, "detail_url").distinct()

    step = switch(
        "decision",
        {"stop": lit("stop"), "incomplete": lit("fetch_detail")},
        lit("fetch_page"),
    )
    current_pages = crawls.join(
        _find_current_pages(compute_page_completion(cards, raw_listings)),
        CRAWL_KEY,
        "left",
    )
    current_pages = materialize(
        current_pages.fillna({"page_no": 1}).withColumn("step", step)
    )
    pending_details = skew_join(
        _find_pending_details(cards, raw_listings), current_pages, INDEX_PAGE_KEY
    )
    steps = union_all([current_pages.filter("step <> 'fetch_detail'"), pending_details])
    return steps.select(
        *INDEX_PAGE_KEY, "step", "detail_url", "first_seen", "last_seen"
    )


def with_expiry(steps: DataFrame, expiry_hours: int = CRAWL_EXPIRY_HOURS) -> DataFrame:
    """Add `is_expired`, true for crawls that have not stopped and were first seen over `expiry_hours` ago.

    Age is measured against the latest event time across all crawls, so replays are deterministic.
    """
    deadline = col("first_seen") + lit(timedelta(hours=expiry_hours))
    max_event_time = steps.select(F.max("last_seen")).scalar()
    return steps.withColumn(
        "is_expired", (col("step") != "stop") & (deadline < max_event_time)
    )
