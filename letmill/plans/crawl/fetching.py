"""Jobs that route, filter and deduplicate crawl requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from letmill.functions.urls import url_host
from letmill.operators.requests import (
    filter_allowed_requests,
    deduplicate_requests,
    find_unanswered_requests,
)
from letmill.operators.responses import count_fetch_attempts, route_by_host
from letmill.schemas import CRAWL_KEY
from letmill.sources.tables import read_table


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each response's source and layout from its URL, and flag whether the recorded source matches."""
    responses = (
        read_table(spark, data_dir, "responses")
        .select("response_id", "source", "url")
        .distinct()
    )
    routed = route_by_host(responses, read_table(spark, data_dir, "sources"))
    return routed.selectExpr(
        "response_id",
        "host",
        "routed_source",
        "layout",
        "routed_source <=> source AS agrees",
    )


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL in a crawl with its accepted response, or null if no attempt was usable."""
    return count_fetch_attempts(
        read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "sources")
    )


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that target their source's allowed domain or its subdomains."""
    allowed_requests = filter_allowed_requests(
        read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "sources")
    )
    return (
        allowed_requests.select("request_id", *CRAWL_KEY, "url")
        .distinct()
        .withColumn("host", url_host("url"))
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests by method, canonical URL and body within each crawl."""
    return deduplicate_requests(read_table(spark, data_dir, "requests"))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested URLs that have no stored response from the same source in any crawl."""
    join_keys = ["source", "url"]
    requests, responses = (
        read_table(spark, data_dir, name) for name in ("requests", "responses")
    )
    pending = find_unanswered_requests(requests, responses, join_keys)
    return pending.groupBy(*join_keys).agg(
        count_distinct("request_id").alias("request_count"),
        count_distinct("crawl_id").alias("crawl_count"),
        F.min("requested_at").alias("first_requested_at"),
    )
