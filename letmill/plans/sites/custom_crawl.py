"""End-to-end jobs for sites without rules: a user-supplied function parses each page and yields links to follow.

A page function yields rows matching its schema, as tuples or dicts, and links as strings. Links are
trimmed, resolved to absolute URLs and matched to pages of any kind in the same crawl. Every job writes JSON
Lines partitioned by source, and records reached pages on which the function failed in `quarantine`. A rerun
overwrites the partitions of the sources it processed. User columns whose names collide with the job's
columns are prefixed with `own_`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, inline, transform
from pyspark.sql.types import StructType

from letmill.functions.text import WHITE_SPACE
from letmill.functions.urls import without_fragment
from letmill.markup.skim import extract_first_heading, extract_hrefs
from letmill.operators.carried_fields import BLOCK_BYTES, PageCallback, walk_with_fields
from letmill.operators.open_links import (
    PROGRESS_SCHEMA,
    summarise_crawl_progress,
    may_follow,
    find_missing_pages,
)
from letmill.operators.page_functions import (
    Link,
    StoredPage,
    as_schema,
    own_names,
    reached_pages,
    read_every_page,
)
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY, filter_accepted_responses
from letmill.operators.rows import skew_join
from letmill.schemas import CRAWL_KEY
from letmill.sources.exports import write_json
from letmill.sources.ledger import (
    compute_input_fingerprints,
    filter_by_sources,
    outdated_sources,
)
from letmill.sources.partitions import read_or_empty
from letmill.sources.tables import read_responses_and_sources, read_table
from letmill.workspace import resolve_output_folder, materialize_as_parquet

TITLED_HOME_SCHEMA = "id string, url string, title string"
TRACED_HOME_SCHEMA = (
    "url string, id string, title string, found_on string, place bigint, heading string"
)
MAX_ATTEMPTS = 3

_LINEAGE_COLUMNS = ["response_id", *CRAWL_KEY]


def _extract_heading(body: str) -> str | None:
    return extract_first_heading(body, ("h1", "h2")) or None


def titled_homes(stored: StoredPage) -> Iterator[str | dict[str, str]]:
    """Example page function: follow every link on index pages and extract the heading from detail pages."""
    if stored.kind == "index":
        yield from extract_hrefs(stored.body)
    elif stored.kind == "detail":
        if not (title := _extract_heading(stored.body)):
            raise ValueError("The page has no heading.")
        yield {"id": stored.final_url, "url": stored.url, "title": title}


def _first_text(record: Any, *keys: str) -> str | None:
    """Return the first non-blank scalar under `keys` in a feed record, as its original text, trimmed."""
    values = map(record.get, keys) if isinstance(record, dict) else ()
    texts = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return next(
        filter(
            None, (text.strip(WHITE_SPACE) for text in texts if isinstance(text, str))
        ),
        None,
    )


def _extract_feed_links(body: str) -> Iterator[tuple[str, dict[str, str | None]]]:
    # `int` raises on NaN and Infinity, which Python would otherwise accept as valid JSON.
    feed = json.loads(body, parse_int=str, parse_float=str, parse_constant=int)
    records = feed.get("objects") if isinstance(feed, dict) else None
    for record in records if isinstance(records, list) else ():
        if url := _first_text(record, "url"):
            title = _first_text(record, "title", "short_title")
            yield url, {"id": _first_text(record, "id", "object_code"), "title": title}


def traced_homes(
    stored: StoredPage, fields: dict[str, Any]
) -> Iterator[Link | dict[str, Any]]:
    """Example page function: combine a home's fields from two pages and record its lineage.

    A feed passes each record's `id` and `title` to its detail page, which adds the `heading`. Each link
    also carries its referring page, and adds its position on that page to the running total in `place`.
    """
    if stored.kind == "detail":
        yield fields | {"url": stored.url, "heading": _extract_heading(stored.body)}
    elif stored.kind in ("feed", "index"):
        links = (
            _extract_feed_links(stored.body)
            if stored.kind == "feed"
            else ((url, {}) for url in extract_hrefs(stored.body))
        )
        for position, (url, link_fields) in enumerate(
            links, fields.get("place", 0) + 1
        ):
            yield Link(url, **link_fields, found_on=stored.url, place=position)


def _select_accepted_pages(
    responses: DataFrame, sources: DataFrame, *extra_columns: str
) -> DataFrame:
    is_start = (col("url") == col("start_url")).alias("is_start")
    return filter_accepted_responses(responses, sources).select(
        *CRAWL_KEY, *FETCH_ORDER, *StoredPage._fields, is_start, *extra_columns
    )


def _get_start_urls(
    responses: DataFrame, sources: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return the start `url` of each crawl that has responses or is marked as retaining pages."""
    crawl_keys = (
        responses.select(*CRAWL_KEY)
        .union(crawls.filter("kept = 'pages'").select(*CRAWL_KEY))
        .distinct()
    )
    return skew_join(
        crawl_keys, sources.selectExpr("source", "start_url AS url"), ["source"]
    )


def _rows(
    reached: DataFrame, schema: StructType | str, *extra_columns: str
) -> DataFrame:
    user_columns = own_names(
        as_schema(schema).names, [*_LINEAGE_COLUMNS, *extra_columns]
    )
    return reached.select(*_LINEAGE_COLUMNS, inline("rows"), *extra_columns).toDF(
        *_LINEAGE_COLUMNS, *user_columns, *extra_columns
    )


def _publish(
    result: DataFrame,
    dataset_name: str,
    reached: DataFrame,
    sources: DataFrame,
    folder: str,
) -> DataFrame:
    failed_pages = reached.filter("error IS NOT NULL").select(
        "response_id", *PAGE_KEY, "kind", "error"
    )
    write_json(failed_pages, f"{folder}/quarantine", sources)
    write_json(result, f"{folder}/{dataset_name}", sources)
    return result


def custom_site_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    function: Callable[[StoredPage], Iterable[Any]] = titled_homes,
    schema: StructType | str = TITLED_HOME_SCHEMA,
) -> DataFrame:
    """Return the rows `function` yields for pages reachable from each crawl's start URL, with their `depth`.

    The function runs once per stored page, so the traversal needs no response bodies. The result is written to `rows`.
    """
    responses, sources = read_responses_and_sources(spark, data_dir, source)
    reached = reached_pages(
        materialize_as_parquet(
            read_every_page(
                _select_accepted_pages(responses, sources), function, schema
            )
        )
    )
    folder = resolve_output_folder(spark, out_dir, "custom_site_crawl")
    return _publish(_rows(reached, schema, "depth"), "rows", reached, sources, folder)


def custom_crawl_carried_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    function: PageCallback = traced_homes,
    schema: StructType | str = TRACED_HOME_SCHEMA,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Extract items that span multiple pages by propagating each link's fields to its target page.

    `function` yields `Link(url, **fields)` and receives each page with the fields of its first inbound link;
    see `walk_with_fields`. The result is written to `rows`.
    """
    responses, sources = read_responses_and_sources(spark, data_dir, source)
    reached = walk_with_fields(
        _select_accepted_pages(responses, sources), function, schema, block_bytes
    )
    folder = resolve_output_folder(spark, out_dir, "custom_crawl_carried_fields")
    return _publish(_rows(reached, schema), "rows", reached, sources, folder)


def custom_crawl_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    function: Callable[[StoredPage], Iterable[Any]] = titled_homes,
) -> DataFrame:
    """Return the URLs `function` yields that are missing from each crawl, and write them to `requests` for a fetcher.

    Fetch them, store the responses and rerun until only URLs with too many failed `attempts` remain.
    A crawl that is marked as retaining pages but has no responses yet requests its start URL. Fragments are
    stripped, and only HTTP links on the source's allowed domain are followed. `depth` is the minimum number of
    links from the start URL, and `referrer` is the earliest of the shallowest pages that link to the URL.
    """

    def extract_links(stored: StoredPage) -> Iterator[str]:
        return (item for item in function(stored) or () if isinstance(item, str))

    responses, sources = read_responses_and_sources(spark, data_dir, source)
    pages = read_every_page(
        _select_accepted_pages(responses, sources, "allowed_domain"),
        extract_links,
        "unused int",
    )
    links = F.filter(array_distinct(transform("links", without_fragment)), may_follow)
    reached = reached_pages(
        materialize_as_parquet(
            pages.withColumn("links", links).drop("rows", "allowed_domain")
        )
    )
    missing_pages = find_missing_pages(
        _get_start_urls(responses, sources, read_table(spark, data_dir, "crawls")),
        reached,
        responses,
    )
    folder = resolve_output_folder(spark, out_dir, "custom_crawl_fetch_list")
    return _publish(
        materialize_as_parquet(missing_pages), "requests", reached, sources, folder
    )


def _advance(
    responses: DataFrame,
    sources: DataFrame,
    crawls: DataFrame,
    traverse: Callable,
    max_attempts: int,
    folder: str,
) -> None:
    allowed_pages = _select_accepted_pages(responses, sources, "allowed_domain").filter(
        col("is_start") | may_follow(col("url"))
    )
    reached = traverse(allowed_pages.drop("allowed_domain"))

    referring_pages = skew_join(
        reached, sources.select("source", "allowed_domain"), ["source"]
    )
    referring_pages = referring_pages.withColumn("links", F.filter("links", may_follow))
    missing_pages = find_missing_pages(
        _get_start_urls(responses, sources, crawls), referring_pages, responses
    )
    missing_pages = materialize_as_parquet(
        missing_pages.withColumn("is_due", col("attempts") < max_attempts)
    )

    _publish(
        _rows(reached, reached.schema["rows"].dataType.elementType),
        "rows",
        reached,
        sources,
        folder,
    )
    for dataset_name, condition in (("given_up", "NOT is_due"), ("requests", "is_due")):
        write_json(
            missing_pages.filter(condition).drop("is_due"),
            f"{folder}/{dataset_name}",
            sources,
        )
    write_json(
        materialize_as_parquet(summarise_crawl_progress(reached, missing_pages)),
        f"{folder}/progress",
        sources,
    )


def advance_custom_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    function: PageCallback = traced_homes,
    schema: StructType | str = TRACED_HOME_SCHEMA,
    max_attempts: int = MAX_ATTEMPTS,
    block_bytes: int = BLOCK_BYTES,
    version: str | None = None,
) -> DataFrame:
    """Run one crawl iteration: export the items so far, list requests for an external fetcher, and report progress.

    Links carry fields as in `custom_crawl_carried_fields`, and are followed as in `custom_crawl_fetch_list`.
    A single traversal produces both `rows` and `requests`, so a page is processed via the same link that requested
    it, even if that link depends on the fields. After `max_attempts` failed responses, a URL moves to `given_up`.
    Fetch, store and rerun until every crawl `is_finished`; see `summarise_crawl_progress` for the result.

    Set `version` to your function's version to run incrementally: sources whose responses, crawls and settings
    are unchanged since their last completed iteration are skipped, and keep their output and `progress`.
    Without a version, all sources are reprocessed.
    """
    if max_attempts < 1:
        raise ValueError("A URL needs at least one attempt.")
    responses, sources = read_responses_and_sources(spark, data_dir, source)
    crawls = read_table(spark, data_dir, "crawls")
    folder = resolve_output_folder(spark, out_dir, "advance_custom_crawl")
    traverse = partial(
        walk_with_fields,
        function=function,
        schema=schema,
        block_bytes=block_bytes,
        keep_fragments=False,
    )

    settings = (
        None
        if version is None
        else json.dumps([version, as_schema(schema).json(), max_attempts])
    )
    fingerprints = compute_input_fingerprints(
        sources,
        [responses.select(_LINEAGE_COLUMNS), crawls.select(*CRAWL_KEY, "kept")],
        settings,
    )
    with outdated_sources(fingerprints, f"{folder}/ledger") as outdated:
        if not outdated.isEmpty():
            _advance(
                *filter_by_sources(outdated, responses, sources),
                crawls,
                traverse,
                max_attempts,
                folder,
            )

    progress = read_or_empty(
        spark, f"{folder}/progress", PROGRESS_SCHEMA, "json"
    ).fillna({"source": ""})
    return materialize_as_parquet(
        skew_join(
            progress.select(as_schema(PROGRESS_SCHEMA).names),
            sources,
            ["source"],
            "left_semi",
        )
    )
