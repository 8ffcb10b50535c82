"""Filter crawl requests by domain, deduplicate them, and find those without a response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from letmill.functions.urls import canonical_url, is_allowed_domain
from letmill.operators.rows import skew_join
from letmill.schemas import CRAWL_KEY

FINGERPRINT_KEY = [*CRAWL_KEY, "method", "canonical_url", "request_body"]


def with_fingerprint(requests: DataFrame) -> DataFrame:
    """Add or fill the columns that identify duplicate requests within a crawl. Supports batch and streaming."""
    return requests.withColumn("canonical_url", canonical_url("url")).fillna(
        {"request_body": ""}
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest request per fingerprint, with the number of distinct matching requests as `copies`."""
    earliest = F.min(struct("requested_at", "request_id", "url"))
    return (
        with_fingerprint(requests)
        .select(*FINGERPRINT_KEY, "requested_at", "request_id", "url")
        .distinct()
        .groupBy(*FINGERPRINT_KEY)
        .agg(earliest.alias("earliest"), count("*").alias("copies"))
        .select(
            *FINGERPRINT_KEY,
            "earliest.request_id",
            "earliest.url",
            "earliest.requested_at",
            "copies",
        )
    )


def filter_allowed_requests(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep requests from known sources whose URL is on the source's allowed domain."""
    joined = skew_join(requests, sources.select("source", "allowed_domain"), ["source"])
    return joined.filter(is_allowed_domain("url", "allowed_domain")).drop(
        "allowed_domain"
    )


def find_unanswered_requests(
    requests: DataFrame, responses: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the requests with no matching response on `join_keys`."""
    return skew_join(
        requests, responses.select(*join_keys).distinct(), join_keys, "left_anti"
    )
