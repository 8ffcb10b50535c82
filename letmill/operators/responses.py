"""Filter and deduplicate fetched responses to one usable page per URL."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    expr,
    ifnull,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from letmill.functions.urls import url_host
from letmill.operators.rows import first_per_key, skew_join
from letmill.schemas import CRAWL_KEY
from letmill.workspace import fits_broadcast, get_shuffle_partitions

PAGE_KEY = [*CRAWL_KEY, "url"]
FETCH_ORDER = ["fetched_at", "response_id"]


def is_success() -> Column:
    """Check whether a response has a 2xx status. False for a timeout."""
    return ifnull(col("http_status").between(200, 299), lit(False))


def is_accepted() -> Column:
    """Check whether a response, joined to its source, has a body and a status that the source accepts."""
    has_accepted_status = is_success() | array_contains(
        "extra_statuses", col("http_status")
    )
    return (
        col("layout").isNotNull()
        & col("body").isNotNull()
        & ifnull(has_accepted_status, lit(False))
    )


def is_redirected() -> Column:
    """Check whether a response's final URL differs from the requested URL."""
    return ifnull(col("final_url") != col("url"), lit(False))


def _join_sources(responses: DataFrame, sources: DataFrame) -> DataFrame:
    join_keys = [key for key in CRAWL_KEY if key in sources.columns]
    if not responses.isStreaming:
        return skew_join(responses, sources, join_keys)
    if fits_broadcast(sources):
        return responses.join(broadcast(sources), join_keys)
    # Streaming runs without AQE. Salting spreads a key with a third of the rows over a third of the tasks.
    num_salts = math.ceil(get_shuffle_partitions(responses.sparkSession) / 3)
    salted_responses = responses.withColumn(
        "salt", expr(f"pmod(hash(response_id), {num_salts})")
    )
    replicated_sources = sources.withColumn(
        "salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted_responses.join(replicated_sources, [*join_keys, "salt"]).drop("salt")


def summarise_bodies(responses: DataFrame, summary: Column) -> DataFrame:
    """Replace each non-null body with a small `summary` at scan time, so that joins do not shuffle full bodies."""
    return responses.withColumn("body", when(isnotnull("body"), summary))


def filter_accepted_responses(
    responses: DataFrame, sources: DataFrame, kind: str | None = None
) -> DataFrame:
    """Return accepted responses, batch or streaming, with their source's columns and `final_url` defaulting to `url`.

    If `sources` has a `crawl_id` column, the join also restricts the result to those crawls.
    """
    if kind:
        responses = responses.filter(col("kind") == kind)
    accepted_responses = _join_sources(responses, sources).filter(is_accepted())
    return accepted_responses.withColumn("final_url", ifnull("final_url", "url")).drop(
        "extra_statuses", "http_status"
    )


def get_earliest_pages(accepted_responses: DataFrame) -> DataFrame:
    """Return the earliest row per crawl and URL, given accepted responses of one kind.

    Apply this after extraction where possible: few URLs are fetched twice, so parsing the
    duplicates is cheaper than shuffling every body.
    """
    return first_per_key(accepted_responses, PAGE_KEY, FETCH_ORDER)


def get_earliest_records(records: DataFrame, url_col: str = "url") -> DataFrame:
    """Return the deduplicated records of the earliest accepted feed response per crawl and `url_col`.

    `records` must have a row with `pos` 0 or 1 for every accepted response, so that no body has to be reread.
    """
    responses = records.filter("pos <= 1").select(
        *CRAWL_KEY, col(url_col).alias("url"), *FETCH_ORDER
    )
    earliest_records = records.join(
        get_earliest_pages(responses).select("response_id"), "response_id"
    )
    return first_per_key(earliest_records, ["response_id", "pos"], ["pos"])


def count_fetch_attempts(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Count total and accepted fetches per crawl, URL and kind, and report the earliest accepted response."""
    attempts = skew_join(
        summarise_bodies(responses, lit(True)), sources, ["source"], "left"
    ).select(
        *PAGE_KEY,
        "kind",
        *FETCH_ORDER,
        "http_status",
        is_redirected().alias("redirected"),
        is_accepted().alias("usable"),
    )
    earliest_accepted = F.min(
        when(col("usable"), struct(*FETCH_ORDER, "http_status", "redirected"))
    )
    return (
        attempts.distinct()
        .groupBy(*PAGE_KEY, "kind")
        .agg(
            count("*").alias("attempts"),
            count_if("usable").alias("accepted"),
            earliest_accepted.alias("page"),
        )
        .select(
            *PAGE_KEY,
            "kind",
            "attempts",
            "accepted",
            "page.response_id",
            "page.http_status",
            "page.redirected",
        )
    )


def route_by_host(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the `host` of each row's URL, and the `routed_source` and `layout` configured for that host.

    If several sources share a host, the one whose name sorts first is used.
    """
    hosts = sources.select(
        lower("host").alias("host"), col("source").alias("routed_source"), "layout"
    )
    routes = first_per_key(hosts, ["host"], ["routed_source"])
    return skew_join(df.withColumn("host", url_host("url")), routes, ["host"], "left")
