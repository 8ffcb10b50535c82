"""Tests for determining the current page and next steps of synthetic crawls."""

import pytest

from letmill.plans.crawl.steering import crawl_next_steps
from tests.support import make_timestamp, rows_of, collect_sorted_tuples, write_tables

# Detail URLs by crawl and index page. Listings `a` and `b` are available, `r` is rented, and the rest are not scraped.
CRAWLS = {
    1: {1: "ar", 2: "rr", 3: "x"},
    2: {1: "a", 2: "b", 4: "r"},
    3: {1: "a", 2: "xrxy", 3: "z"},
    4: {1: "a", 2: ""},
    5: {-3: "r", 0: "x", 2: "r", 2**31 - 1: "a"},
    6: {},
}


def test_next_step_targets_first_incomplete_or_terminal_page(spark, tmp_path):
    cards = [
        {
            "source": "s",
            "crawl_id": crawl_id,
            "page_no": page_no,
            "pos": pos,
            "detail_url": url,
            "seen_at": make_timestamp(days=6),
        }
        for crawl_id, pages in CRAWLS.items()
        for page_no, urls in pages.items()
        for pos, url in enumerate(urls or [None])
    ]
    # Crawls 1 and 2 start just over six days before the cards; the session time zone skips an hour for DST in between.
    details = [
        {
            "source": "s",
            "crawl_id": crawl_id,
            "record_id": 10 * crawl_id + n,
            "url": url,
            "status": status,
        }
        | {"scraped_at": make_timestamp(microseconds=crawl_id - 3)}
        for crawl_id in CRAWLS
        for n, (url, status) in enumerate(
            [("a", None), ("b", ""), ("r", "Verhuurd"), ("r", None), (None, None)]
        )
    ]
    steps_df = crawl_next_steps(
        spark, write_tables(tmp_path, cards=cards * 2, raw_listings=details * 2)
    )
    assert collect_sorted_tuples(
        steps_df, "crawl_id", "page_no", "step", "detail_url", "is_expired"
    ) == [
        (1, 2, "stop", None, False),
        (2, 3, "fetch_page", None, True),
        (3, 2, "fetch_detail", "x", False),
        (3, 2, "fetch_detail", "y", False),
        (4, 2, "stop", None, False),
        (5, 1, "fetch_page", None, False),
        (6, 1, "fetch_page", None, False),
    ]


def test_empty_logs_produce_no_steps(spark, tmp_path):
    assert not rows_of(
        crawl_next_steps(spark, write_tables(tmp_path, cards=[], raw_listings=[]))
    )
