"""Streaming jobs for request deduplication and fetch health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from letmill.functions.dates import from_instant
from letmill.operators.requests import FINGERPRINT_KEY, with_fingerprint
from letmill.operators.responses import is_success
from letmill.sources.tables import read_table_stream
from letmill.streaming.runs import (
    append_batch,
    append_stream,
    deduplicate_stream,
    read_latest_revisions,
    run_available_now,
)

# Too Many Requests and Service Unavailable.
THROTTLING_STATUSES = (429, 503)


def update_distinct_requests(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate requests by fingerprint within each crawl, appending the first occurrence to `requests`."""
    requests = with_fingerprint(
        read_table_stream(spark, arrivals_dir, "requests", files_per_batch)
    )
    distinct_requests = deduplicate_stream(
        requests.drop("url"), FINGERPRINT_KEY, "requested_at"
    )
    return append_stream(
        distinct_requests.select(*FINGERPRINT_KEY, "request_id"), out_dir, "requests"
    )


def update_fetch_health(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly response, failure and throttling counts per source. Late rows update their window."""
    responses = read_table_stream(
        spark, arrivals_dir, "responses", files_per_batch
    ).selectExpr(
        "response_id",
        "source",
        "fetched_at",
        "http_status",
        "ifnull(octet_length(body), 0) AS size",
    )
    hourly_metrics = (
        deduplicate_stream(responses, ["response_id"], "fetched_at")
        .groupBy("source", window("event_time", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("response_count"),
            count_if(~is_success()).alias("failed"),
            count_if(col("http_status").isin(*THROTTLING_STATUSES)).alias("throttled"),
            F.sum("size").alias("body_bytes"),
        )
        .withColumn("hour_start", from_instant("hour_start.start"))
    )
    path = f"{out_dir}/hours"
    run_available_now(
        hourly_metrics,
        lambda batch, batch_id: append_batch(batch, batch_id, path),
        out_dir,
        "update",
    )
    return read_latest_revisions(
        spark, path, hourly_metrics.schema.toDDL(), ["source", "hour_start"]
    )
