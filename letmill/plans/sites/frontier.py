"""Pending requests for an external fetcher: pages missing from crawls, and start URLs for the next crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, when

from letmill.functions.urls import url_host
from letmill.operators.responses import PAGE_KEY, count_fetch_attempts
from letmill.operators.rows import first_per_key, skew_join, union_all
from letmill.plans.crawl.paging import next_feed_pages
from letmill.plans.sites.harvest import Harvest
from letmill.plans.sites.layouts import LAYOUTS, FeedLayout, has_layout, start_kind
from letmill.schemas import CRAWL_KEY
from letmill.sources.tables import read_table
from letmill.workspace import materialize, resolve_output_folder, prepare_output_path

FEED_FORM_BODY = "action=list&offsetRow=0&numberRows=100"

_REQUEST_KEY = [*PAGE_KEY, "kind"]


def _find_missing_pages(harvest: Harvest, attempts: DataFrame) -> DataFrame:
    missing_pages = harvest.wanted_pages.join(attempts, _REQUEST_KEY, "left").filter(
        "response_id IS NULL"
    )
    return missing_pages.select(*_REQUEST_KEY, "attempts")


def crawl_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the missing pages that a site job requires, and write them to `frontier`.

    `attempts` counts the failed fetches so far, and `stopped` flags crawls that never finished.
    """
    harvest = Harvest.of_tables(spark, data_dir)
    crawls = read_table(spark, data_dir, "crawls").selectExpr(
        *CRAWL_KEY, "finished_at IS NULL AS stopped"
    )
    missing_pages = _find_missing_pages(
        harvest, count_fetch_attempts(harvest.responses, harvest.sources)
    )
    frontier = materialize(
        skew_join(missing_pages, crawls, CRAWL_KEY, "left").fillna(
            {"attempts": 0, "stopped": False}
        )
    )
    frontier.write.json(
        prepare_output_path(
            spark, f"{resolve_output_folder(spark, out_dir, 'crawl_frontier')}/frontier"
        )
    )
    return frontier


def complete_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_form: str = FEED_FORM_BODY,
) -> DataFrame:
    """Build ready-to-send requests to complete stored crawls and start the next ones, and write them to `requests`.

    `reason` is the first that applies: a crawl's `frontier`, an additional `feed_page`, the start URL
    of an `unstarted` crawl, or the start URL of the source's `next_crawl`, which has no id yet. Feeds that
    require POST use `feed_form` as the request body.
    """
    harvest = Harvest.of_tables(spark, data_dir)
    attempts = count_fetch_attempts(harvest.responses, harvest.sources)
    start_urls = harvest.sources.select(
        "source", col("start_url").alias("url"), start_kind().alias("kind")
    )
    planned_crawls = (
        read_table(spark, data_dir, "crawls")
        .filter("kept = 'pages'")
        .select(*CRAWL_KEY)
    )
    requests_by_reason = {
        "frontier": _find_missing_pages(harvest, attempts),
        "feed_page": next_feed_pages(spark, data_dir)
        .filter("NOT is_stored")
        .withColumn("kind", lit("feed")),
        "unstarted": planned_crawls.subtract(
            harvest.responses.select(*CRAWL_KEY).distinct()
        ).join(start_urls, "source"),
        "next_crawl": start_urls.withColumn("crawl_id", lit(None).cast("bigint")),
    }
    pending = union_all(
        df.selectExpr(
            *_REQUEST_KEY, f"'{reason}' AS reason", f"{precedence} AS precedence"
        )
        for precedence, (reason, df) in enumerate(requests_by_reason.items())
    )
    pending = first_per_key(pending, _REQUEST_KEY, ["precedence"]).join(
        attempts, _REQUEST_KEY, "left"
    )

    post_layouts = [
        layout
        for layout in LAYOUTS.values()
        if isinstance(layout, FeedLayout) and layout.posts_form
    ]
    is_post_request = has_layout(post_layouts) & (col("url") == col("start_url"))
    requests = skew_join(
        pending, harvest.sources.select("source", "layout", "start_url"), ["source"]
    ).select(
        *_REQUEST_KEY,
        when(is_post_request, "POST").otherwise("GET").alias("method"),
        when(is_post_request, feed_form).alias("request_body"),
        url_host("url").alias("host"),
        "reason",
        ifnull("attempts", lit(0)).alias("attempts"),
    )
    requests = materialize(requests)
    path = f"{resolve_output_folder(spark, out_dir, 'complete_fetch_list')}/requests"
    requests.write.json(prepare_output_path(spark, path), ignoreNullFields=False)
    return requests
