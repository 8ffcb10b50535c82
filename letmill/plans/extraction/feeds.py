"""Unfiltered views of the stored JSON feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, ifnull, lit

from letmill.functions.json import extract_json_value
from letmill.functions.text import clean_text
from letmill.functions.urls import page_number
from letmill.operators.feeds import (
    FEED_PAGE_PARAMETER,
    flatten_records,
    passes,
    get_record_paths,
    explode_records,
)
from letmill.operators.responses import FETCH_ORDER, get_earliest_records
from letmill.operators.rows import MAX_TOP_ROWS, names_where, number_rows, top_per_key
from letmill.plans.inputs import read_accepted
from letmill.schemas import CRAWL_KEY
from letmill.sources.rules import read_filter_sets, read_rules, group_rules_by_layout
from letmill.workspace import (
    materialize,
    resolve_output_folder,
    ensure_min_parallelism,
    prepare_output_path,
)

COMMON_COLUMNS = {
    **dict.fromkeys(["id", "badge", "offer", "title", "city"], "string"),
    "price": "int",
    "rooms": "int",
    "lat": "double",
    "lon": "double",
}
NESTED_RECORD_PATHS = {"nested_feed": ["values[*].data"]}
PAGED_LAYOUTS = ["nested_feed", "flat_feed"]


def _explode_feeds(
    feeds: DataFrame, record_paths: Mapping[str, list[str]]
) -> DataFrame:
    return explode_records(
        ensure_min_parallelism(
            feeds.select(*FETCH_ORDER, *CRAWL_KEY, "layout", "url", "final_url", "body")
        ),
        record_paths,
    )


def _read_typed_records(
    spark: SparkSession,
    data_dir: str,
    column_types: Mapping[str, str],
    layouts: list[str] | None = None,
) -> DataFrame:
    rules = read_rules(spark, data_dir)
    feeds = read_accepted(spark, data_dir, "feed", layouts)
    records = _explode_feeds(
        feeds,
        get_record_paths(group_rules_by_layout(rules, "feed", ["record"], layouts)),
    )
    typed_records = flatten_records(
        records,
        group_rules_by_layout(rules, "feed", column_types, layouts),
        column_types,
    )
    return get_earliest_records(materialize(typed_records))


def scan_feed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all feed records in a common schema. Responses with invalid JSON are listed in `quarantine`."""
    records = _read_typed_records(
        spark, data_dir, {**COMMON_COLUMNS, "photos": "array<string>"}
    )
    records = materialize(
        records.withColumn("photo_count", array_size("photos")).drop(
            "photos", "final_url"
        )
    )
    malformed = records.filter("NOT is_json").select("response_id", *CRAWL_KEY, "url")
    malformed.write.json(
        prepare_output_path(
            spark,
            f"{resolve_output_folder(spark, out_dir, 'scan_feed_records')}/quarantine",
        )
    )
    return records.filter("pos > 0").select(
        "response_id", "pos", *CRAWL_KEY, "layout", *COMMON_COLUMNS, "photo_count"
    )


def filter_feed_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested feed records that match each stored filter set, in a single pass over the feeds."""
    record = col("record")
    matched_filter_sets = names_where(
        {
            name: passes(record, filters)
            for name, filters in read_filter_sets(spark, data_dir).items()
        }
    )
    feeds = read_accepted(spark, data_dir, "feed", list(NESTED_RECORD_PATHS))
    records = _explode_feeds(feeds, NESTED_RECORD_PATHS)
    evaluated = records.withColumns(
        {
            "id": clean_text(extract_json_value(record, "id")),
            "passed": matched_filter_sets,
        }
    ).drop("record")
    evaluated = get_earliest_records(materialize(evaluated)).filter("pos > 0")
    return evaluated.select(
        explode("passed").alias("filter_set"), "response_id", "pos", *CRAWL_KEY, "id"
    )


def slice_feed(
    spark: SparkSession, data_dir: str, offset: int = 0, size: int = 100
) -> DataFrame:
    """Return up to `size` records after `offset` from each crawl's feed, in feed order, like a paginated request."""
    records = _read_typed_records(
        spark, data_dir, {"id": "string"}, PAGED_LAYOUTS
    ).filter("pos > 0")
    page_no = ifnull(page_number("url", FEED_PAGE_PARAMETER), lit(0)).alias("page")
    records = records.select(*CRAWL_KEY, page_no, "response_id", "pos", "id")
    order_by = ["page", "response_id", "pos"]
    if offset + size <= MAX_TOP_ROWS:
        numbered = top_per_key(records, CRAWL_KEY, order_by, offset + size)
    else:
        numbered = number_rows(materialize(records), CRAWL_KEY, order_by, "place")
    sliced = numbered.filter(col("place").between(offset + 1, offset + size))
    return sliced.select(
        *CRAWL_KEY,
        col("place").cast("int").alias("record_no"),
        "response_id",
        "pos",
        "id",
    )
