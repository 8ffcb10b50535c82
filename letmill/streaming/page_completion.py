"""Decide whether a crawl should continue as index page cards and their detail pages arrive.

Cards join to details on URL, but decisions are per page, and Spark does not support chained
aggregations in update mode. The required columns are therefore logged by crawl. Each micro-batch
reads its crawls' history in one scan, recomputes decisions for the affected pages with the
batch logic, and writes only the decisions that changed.

Pages that can no longer change expire: the watermark drops their late rows and evicts their
keys from the state store, and their day partitions in the log are never read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from letmill.operators.cards import (
    CARD_KEY,
    DETAIL_KEY,
    INDEX_PAGE_KEY,
    compute_page_completion,
)
from letmill.operators.crawl_steps import (
    CRAWL_EXPIRY_HOURS,
    STEP,
    compute_next_steps,
    with_expiry,
)
from letmill.operators.rows import skew_join, union_all
from letmill.schemas import CRAWL_KEY
from letmill.sources.partitions import read_or_empty
from letmill.sources.tables import read_table_stream
from letmill.streaming import runs
from letmill.streaming.crawl_log import log_batch_and_read_history
from letmill.workspace import materialize, setting

DECISION_SCHEMA = "source string, crawl_id long, page_no int, expected long, processed long, rented long, decision string"


def _get_affected_page_rows(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the logged cards and details for index pages that have a card or a card's detail in `batch`."""
    cards = log.filter("seen_at IS NOT NULL")
    details = log.filter("url IS NOT NULL")
    batch_detail_keys = (
        batch.filter("url IS NOT NULL")
        .selectExpr(*CRAWL_KEY, "url AS detail_url")
        .distinct()
    )
    affected_cards = union_all(
        [
            batch.filter("seen_at IS NOT NULL"),
            skew_join(cards, batch_detail_keys, DETAIL_KEY, "left_semi"),
        ]
    )
    cards = cards.join(
        affected_cards.select(*INDEX_PAGE_KEY).distinct(), INDEX_PAGE_KEY, "left_semi"
    )
    detail_urls = cards.selectExpr(*CRAWL_KEY, "detail_url AS url").distinct()
    return cards.unionByName(
        skew_join(details, detail_urls, [*CRAWL_KEY, "url"], "left_semi")
    )


def _compute_page_decisions(page_rows: DataFrame) -> DataFrame:
    cards = (
        page_rows.filter("seen_at IS NOT NULL")
        .select(*CARD_KEY, "detail_url")
        .distinct()
    )
    return compute_page_completion(cards, page_rows.drop("detail_url"))


def _log_and_materialize_history(
    batch: DataFrame, batch_id: int, out_dir: str
) -> DataFrame:
    return materialize(
        log_batch_and_read_history(
            batch, batch_id, coalesce("seen_at", "scraped_at"), f"{out_dir}/log"
        )
    )


def _write_page_decisions(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    history = _log_and_materialize_history(batch, batch_id, out_dir)
    page_rows = materialize(
        _get_affected_page_rows(
            union_all([history.withColumn("is_earlier", lit(True)), batch]), batch
        )
    )
    outcome = when(col("processed") == col("expected"), struct("expected", "rented"))
    previous_outcomes = _compute_page_decisions(page_rows.filter("is_earlier")).select(
        *INDEX_PAGE_KEY, outcome.alias("before")
    )
    changed = (
        _compute_page_decisions(page_rows)
        .join(previous_outcomes, INDEX_PAGE_KEY, "left")
        .filter(~outcome.eqNullSafe(col("before")))
    )
    runs.append_batch(changed.drop("before"), batch_id, f"{out_dir}/decisions")


def _write_crawl_steps(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    crawl_rows = union_all(
        [_log_and_materialize_history(batch, batch_id, out_dir), batch]
    )
    steps = compute_next_steps(
        crawl_rows.filter("seen_at IS NOT NULL"),
        crawl_rows.filter("scraped_at IS NOT NULL").drop("detail_url"),
    )
    runs.append_batch(steps, batch_id, f"{out_dir}/steps")


def _run_page_stream(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None,
    batch_handler: Callable,
) -> None:
    """Materialize each micro-batch of new cards and details, and pass it to `batch_handler` with its ID and `out_dir`."""
    cards, details = (
        read_table_stream(spark, arrivals_dir, name, files_per_batch)
        for name in ("cards", "raw_listings")
    )
    cards = runs.deduplicate_stream(
        cards.select(*CARD_KEY, "detail_url", "seen_at"), CARD_KEY, "seen_at"
    )
    details = details.select(*CRAWL_KEY, "url", "record_id", "scraped_at", "status")
    details = runs.deduplicate_stream(details, ["record_id"], "scraped_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams; a materialized batch is no longer stateful.
        materialized_batch = materialize(batch)
        with setting(
            materialized_batch.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            batch_handler(materialized_batch, batch_id, out_dir)

    runs.run_available_now(
        union_all([cards, details]).drop("event_time"), write_batch, out_dir
    )


def update_page_decisions(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append page decision changes to `decisions` and return the latest decision for each complete page."""
    _run_page_stream(
        spark, arrivals_dir, out_dir, files_per_batch, _write_page_decisions
    )
    decisions = runs.read_latest_revisions(
        spark, f"{out_dir}/decisions", DECISION_SCHEMA, INDEX_PAGE_KEY
    )
    return decisions.filter("processed = expected").drop("processed")


def update_crawl_steps(
    spark: SparkSession,
    arrivals_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    patience_hours: int = CRAWL_EXPIRY_HOURS,
) -> DataFrame:
    """Return the fetcher's next steps for each crawl: fetch missing details, fetch the next index page, or stop.

    Each micro-batch appends the `compute_next_steps` output for its crawls to `steps`, and the latest steps per
    crawl are returned. A late row can therefore move a crawl back to an earlier page. A crawl that has not stopped
    within `patience_hours` of its first row is flagged `is_expired`, even if only other crawls advanced event time.
    """
    _run_page_stream(spark, arrivals_dir, out_dir, files_per_batch, _write_crawl_steps)
    steps = read_or_empty(spark, f"{out_dir}/steps", f"{STEP}, batch_id bigint")
    latest_batches = steps.groupBy(*CRAWL_KEY).agg(F.max("batch_id").alias("batch_id"))
    latest_steps = skew_join(
        steps, latest_batches, [*CRAWL_KEY, "batch_id"], "left_semi"
    )
    return with_expiry(latest_steps.drop("batch_id"), patience_hours)
