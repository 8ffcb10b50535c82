"""Follow pagination chains of any length from each crawl's start page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from letmill.operators.responses import PAGE_KEY
from letmill.operators.rows import with_column_evaluated_once, skew_join
from letmill.schemas import CRAWL_KEY
from letmill.workspace import materialize_as_parquet

# Crawls with at most this many index pages are aggregated into a single row for traversal.
SHORT_CRAWL_PAGES = 512


def _traverse_in_row(links: DataFrame) -> DataFrame:
    crawls = links.groupBy(*CRAWL_KEY).agg(
        collect_list(struct("url", "next_url")).alias("links"),
        collect_list(when(col("is_start"), col("url")))
        .cast("array<string>")
        .alias("start"),
    )
    crawls = with_column_evaluated_once(crawls, "next_of", map_from_entries("links"))
    # One step per page covers the whole chain; duplicates and missing pages are removed afterwards.
    visited_urls = aggregate(
        "links",
        col("start"),
        lambda path, _: array_append(
            path, try_element_at("next_of", try_element_at(path, lit(-1)))
        ),
    )
    reachable = posexplode(array_intersect(visited_urls, map_keys("next_of"))).alias(
        "place", "url"
    )
    return crawls.select(*CRAWL_KEY, reachable).selectExpr(
        *PAGE_KEY, "place + 1 AS page_no"
    )


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    reachable = links.filter("is_start").selectExpr(*PAGE_KEY, "1 AS page_no")
    pointers = links.filter("next_url IS NOT NULL").select(*PAGE_KEY, "next_url")
    stride = 1
    while True:
        successors = reachable.join(pointers, PAGE_KEY).selectExpr(
            *CRAWL_KEY, "next_url AS url", f"page_no + {stride} AS page_no"
        )
        reachable = materialize_as_parquet(
            reachable.union(successors)
            .groupBy(*PAGE_KEY)
            .agg(F.min("page_no").alias("page_no"))
        )
        stride *= 2
        if reachable.filter(col("page_no") == stride).isEmpty():
            return reachable
        next_hops = pointers.selectExpr(
            *CRAWL_KEY, "url AS next_url", "next_url AS target"
        )
        pointers = materialize_as_parquet(
            pointers.join(next_hops, [*CRAWL_KEY, "next_url"]).selectExpr(
                *PAGE_KEY, "target AS next_url"
            )
        )


def follow_next_links(
    pages: DataFrame, short_crawl_pages: int = SHORT_CRAWL_PAGES
) -> DataFrame:
    """Return the pages reachable from each crawl's start page, with a 1-based `page_no`.

    `pages` has one row per crawl and `url`, with `next_url` and `is_start`, and is scanned several
    times. A chain ends at a missing link, a missing page or a cycle. Long crawls are traversed
    with pointer-doubling joins, so a million pages take twenty iterations and no task holds a
    whole crawl.
    """
    links = pages.select(*PAGE_KEY, "next_url", "is_start")
    long_crawls = (
        links.groupBy(*CRAWL_KEY).count().filter(col("count") > short_crawl_pages)
    )
    if long_crawls.isEmpty():
        reachable = _traverse_in_row(links)
    else:
        reachable = _traverse_in_row(
            skew_join(links, long_crawls, CRAWL_KEY, "left_anti")
        )
        reachable = reachable.union(
            _traverse_by_pointer_doubling(
                materialize_as_parquet(
                    skew_join(links, long_crawls, CRAWL_KEY, "left_semi")
                )
            )
        )
    return pages.join(reachable, PAGE_KEY)
