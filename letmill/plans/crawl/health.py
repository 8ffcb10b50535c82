"""Crawl health metrics: fetch outcomes, page change rates and distinct URL counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    sha2,
    struct,
    try_divide,
    when,
    xxhash64,
)

from letmill.functions.urls import without_fragment
from letmill.operators.requests import find_unanswered_requests
from letmill.operators.responses import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_accepted_responses,
    is_redirected,
    is_success,
    summarise_bodies,
)
from letmill.operators.rows import first_per_key, union_all
from letmill.schemas import CRAWL_KEY
from letmill.sources.partitions import read_or_empty, replace_partitions
from letmill.sources.tables import read_table
from letmill.workspace import resolve_output_folder

# 2^14 registers per sketch give a standard error of 0.8% and use at most 16 kB.
SKETCH_BITS = 14


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, responses, failures and redirects for each crawl that stored its pages."""
    requests, responses = (
        read_table(spark, data_dir, name) for name in ("requests", "responses")
    )
    request_counts = requests.groupBy(*CRAWL_KEY).agg(
        count_distinct("request_id").alias("request_count")
    )
    unanswered_urls = find_unanswered_requests(
        requests.select(*PAGE_KEY).distinct(), responses, PAGE_KEY
    )
    unanswered_counts = unanswered_urls.groupBy(*CRAWL_KEY).agg(
        count("*").alias("unanswered")
    )
    redirected = is_redirected().alias("moved")
    body_size = octet_length("body").alias("size")
    response_stats = (
        responses.select(*CRAWL_KEY, *FETCH_ORDER, "http_status", redirected, body_size)
        .distinct()
        .groupBy(*CRAWL_KEY)
        .agg(
            count("*").alias("response_count"),
            count_if(is_success()).alias("ok"),
            count_if(isnull("http_status")).alias("timeouts"),
            count_if(isnotnull("http_status") & ~is_success()).alias("failed"),
            count_if("moved").alias("redirected"),
            F.sum("size").alias("body_bytes"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    metric_cols = [
        "request_count",
        "response_count",
        "unanswered",
        "ok",
        "timeouts",
        "failed",
        "redirected",
        "body_bytes",
    ]
    return (
        read_table(spark, data_dir, "crawls")
        .filter("kept = 'pages'")
        .join(request_counts, CRAWL_KEY, "left")
        .join(unanswered_counts, CRAWL_KEY, "left")
        .join(response_stats, CRAWL_KEY, "left")
        .selectExpr(
            "crawl_id",
            "source",
            "finished_at IS NOT NULL AS finished",
            *metric_cols,
            "last_fetched_at",
        )
        .fillna(0, metric_cols)
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change rate of refetched pages and the bytes a cache would save, per source and page kind.

    Bodies are compared by SHA-256 and never shuffled. Each URL's window partition has one row per crawl.
    """
    body_summary = struct(
        sha2("body", 256).alias("digest"), octet_length("body").alias("size")
    )
    responses, sources = (
        read_table(spark, data_dir, name) for name in ("responses", "sources")
    )
    digests = filter_accepted_responses(
        summarise_bodies(responses, body_summary), sources
    ).select(*PAGE_KEY, "kind", *FETCH_ORDER, "body.*")
    url_window = Window.partitionBy("source", "kind", "url").orderBy(*FETCH_ORDER)
    return (
        first_per_key(digests, [*PAGE_KEY, "kind"], FETCH_ORDER)
        .withColumn("same", col("digest") == lag("digest").over(url_window))
        .groupBy("source", "kind")
        .agg(
            count("*").alias("page_count"),
            count("same").alias("refetches"),
            count_if("same").alias("unchanged"),
            F.sum(when(col("same"), col("size")).otherwise(0)).alias("unchanged_bytes"),
        )
        .withColumn(
            "change_rate", try_divide(col("refetches") - col("unchanged"), "refetches")
        )
    )


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct URLs requested per source and day, per source and overall.

    One HyperLogLog sketch per source and day is stored in `url_sketches`. The rollups merge these sketches.
    """
    path = (
        f"{resolve_output_folder(spark, out_dir, 'approx_distinct_urls')}/url_sketches"
    )
    sketches = (
        read_table(spark, data_dir, "requests")
        .groupBy("source", col("requested_at").cast("date").alias("request_day"))
        .agg(
            hll_sketch_agg(xxhash64(without_fragment("url")), SKETCH_BITS).alias(
                "sketch"
            )
        )
    )
    replace_partitions(sketches, path, "request_day")

    stored = read_or_empty(spark, path, sketches.schema)
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    sketches_by_grain = {
        "day": stored,
        "source": stored.groupBy("source").agg(merged_sketch),
        "all": stored.agg(merged_sketch),
    }
    all_sketches = union_all(
        df.withColumn("grain", lit(grain)) for grain, df in sketches_by_grain.items()
    )
    return all_sketches.select(
        "grain", "source", "request_day", hll_sketch_estimate("sketch").alias("urls")
    )
