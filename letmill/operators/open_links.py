"""Find missing pages and report progress for link-following crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, ifnull, lit

from letmill.functions.urls import is_allowed_domain, is_fetchable
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY
from letmill.operators.rows import first_per_key, skew_join, union_all
from letmill.schemas import CRAWL_KEY

PROGRESS_SCHEMA = (
    "source string, crawl_id bigint, pages bigint, failed bigint, items bigint, depth int, "
    "pending bigint, given_up bigint, is_finished boolean"
)


def may_follow(url: Column) -> Column:
    """Check whether the URL is a fetchable HTTP URL on the row's `allowed_domain`."""
    return is_fetchable(url) & is_allowed_domain(url, "allowed_domain")


def find_missing_pages(
    start_urls: DataFrame, reached_pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each discovered URL that has no page yet, with its `depth`, `referrer` and failed `attempts`.

    URLs come from `url` in `start_urls` and `links` in `reached_pages`. The referrer is the shallowest linking
    page, with ties broken by fetch order. URLs linked from every page are partially aggregated before the shuffle.
    """
    linked_urls = reached_pages.selectExpr(
        *CRAWL_KEY,
        *FETCH_ORDER,
        "url AS referrer",
        "depth + 1 AS depth",
        "explode(links) AS url",
    )
    discovered_urls = first_per_key(
        union_all([start_urls.withColumn("depth", lit(0)), linked_urls]),
        PAGE_KEY,
        ["depth", *FETCH_ORDER],
    )
    attempt_counts = responses.groupBy(*PAGE_KEY).agg(
        count_distinct("response_id").alias("attempts")
    )
    missing_pages = discovered_urls.join(reached_pages, PAGE_KEY, "left_anti").join(
        attempt_counts, PAGE_KEY, "left"
    )
    return missing_pages.selectExpr(
        *PAGE_KEY, "depth", "referrer", "nvl(attempts, 0) AS attempts"
    )


def summarise_crawl_progress(
    reached_pages: DataFrame, missing_pages: DataFrame
) -> DataFrame:
    """Return one progress row per crawl. `missing_pages` must have an `is_due` flag.

    Counts the `pages` reached, those that `failed`, their `items`, and the URLs that are `pending` or
    `given_up`. `depth` is the maximum page depth, or null. A crawl `is_finished` once nothing is pending.
    """
    page_stats = reached_pages.selectExpr(
        *CRAWL_KEY, "depth", "size(rows) AS items", "error IS NOT NULL AS has_failed"
    )
    progress = (
        union_all([page_stats, missing_pages.select(*CRAWL_KEY, "is_due")])
        .groupBy(*CRAWL_KEY)
        .agg(
            count("depth").alias("pages"),
            count_if("has_failed").alias("failed"),
            ifnull(F.sum("items"), lit(0)).alias("items"),
            F.max("depth").alias("depth"),
            count_if("is_due").alias("pending"),
            count_if(~col("is_due")).alias("given_up"),
        )
    )
    return progress.withColumn("is_finished", col("pending") == 0)
