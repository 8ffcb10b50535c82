"""Streaming jobs that extract listings from detail and feed pages, using the same rules as the batch jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from letmill.operators.responses import PAGE_KEY, filter_accepted_responses
from letmill.plans.sites import candidates
from letmill.plans.sites.layouts import LAYOUTS, FeedLayout
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS, to_ddl
from letmill.sources.partitions import read_or_empty
from letmill.sources.rules import read_filter_sets, read_rules
from letmill.sources.tables import read_table_stream, read_table
from letmill.streaming.runs import (
    append_batch,
    append_stream,
    deduplicate_stream,
    run_available_now,
)
from letmill.workspace import get_shuffle_partitions

# Page and feed layouts provide a complete listing in one response; enriched layouts need two.
PAGE_LAYOUTS = [LAYOUTS["span_list"]]
FEED_LAYOUTS = [
    layout
    for layout in LAYOUTS.values()
    if isinstance(layout, FeedLayout) and not layout.has_details
]
ENRICHED_LAYOUTS = [
    layout
    for layout in LAYOUTS.values()
    if isinstance(layout, FeedLayout) and layout.has_details
]

STREAMED_LISTING_SCHEMA = {
    "response_id": "bigint",
    "pos": "int",
    "fetched_at": "timestamp_ntz",
    **LISTING_COLUMNS,
}
ENRICHED_FIELDS = {
    name: LISTING_COLUMNS[name]
    for name in ("title", "price", "city", "livingsurface", "description")
}
MAX_DETAIL_DELAY = timedelta(minutes=60)


def _accepted(
    spark: SparkSession, data_dir: str, arrivals_dir: str, files_per_batch: int | None
) -> DataFrame:
    responses = read_table_stream(spark, arrivals_dir, "responses", files_per_batch)
    return filter_accepted_responses(responses, read_table(spark, data_dir, "sources"))


def update_listings(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process each response independently, appending valid listings to `listings` and rejects to `quarantine`.

    Sources, rules and filters are read from `data_dir`. Refetched pages and duplicate listing IDs are retained.
    """
    rules = read_rules(spark, data_dir)
    responses = _accepted(spark, data_dir, arrivals_dir, files_per_batch)
    page_candidates = candidates.build_page_candidates(
        candidates.extract_typed_details(responses, rules, PAGE_LAYOUTS), PAGE_LAYOUTS
    )
    records = candidates.wanted_records(
        responses, rules, FEED_LAYOUTS, read_filter_sets(spark, data_dir)
    )
    # Page parsing and deduplication each use a Python worker. In separate stages, a core needs only one at a time.
    all_candidates = page_candidates.unionByName(
        candidates.build_record_candidates(records)
    ).repartition(get_shuffle_partitions(spark))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        listings, rejects = candidates.split_rejects(batch.persist())
        try:
            append_batch(listings, batch_id, f"{out_dir}/listings")
            append_batch(rejects, batch_id, f"{out_dir}/quarantine")
        finally:
            batch.unpersist()

    run_available_now(
        deduplicate_stream(all_candidates, ["response_id", "pos"], "fetched_at"),
        write_batch,
        out_dir,
    )
    return read_or_empty(
        spark, f"{out_dir}/listings", to_ddl(STREAMED_LISTING_SCHEMA)
    ).drop("batch_id")


def update_enriched_records(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each rental feed record to its detail pages fetched within the next hour, and append to `listings`.

    Either side may arrive first. Rows are evicted from the join state once the watermark rules out further matches.
    """
    rules = read_rules(spark, data_dir)
    responses = _accepted(spark, data_dir, arrivals_dir, files_per_batch)
    columns = ENRICHED_FIELDS | candidates.RECORD_HELPER_COLUMNS
    records = candidates.wanted_records(responses, rules, ENRICHED_LAYOUTS, {}, columns)
    records = deduplicate_stream(
        records, ["response_id", "pos"], "fetched_at", "feed_time"
    )

    details = candidates.to_detail_struct(
        candidates.extract_typed_details(
            responses, rules, ENRICHED_LAYOUTS, ENRICHED_FIELDS
        )
    )
    details = details.withColumnsRenamed({key: f"detail_{key}" for key in PAGE_KEY})
    details = details.withColumn("detail_response_id", col("detail.response_id"))
    details = deduplicate_stream(
        details, ["detail_response_id"], "detail.fetched_at", "detail_time"
    )

    in_time_range = col("detail_time").between(
        col("feed_time"), col("feed_time") + MAX_DETAIL_DELAY
    )
    joined = records.join(
        details,
        [in_time_range, *(col(key) == col(f"detail_{key}") for key in PAGE_KEY)],
    )
    listings = candidates.fill_from_detail(joined).selectExpr(
        "response_id AS feed_response_id",
        "pos",
        "detail_response_id",
        *CRAWL_KEY,
        "id",
        "url",
        *ENRICHED_FIELDS,
    )
    return append_stream(listings, out_dir, "listings")
