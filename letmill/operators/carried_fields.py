"""Traverse stored crawls with a page callback whose links propagate fields to their target pages.

A page can be parsed only after the page that first links to it, and its outbound links may depend on
the fields it inherits. Consecutive pages must therefore be colocated in one task. A crawl that fits in
one block is traversed in a single pass, which shuffles its bodies once and parses each reachable page once.

A larger crawl is first parsed without fields to predict its links. Its non-leaf pages are packed into
blocks by predicted depth; all others are parsed individually, in parallel. Each iteration parses the
targets of known links and speculatively continues within their blocks. Speculative results are discarded
when a lower-ranked link is found. The prediction thus affects only the iteration count, never the result.
"""

from __future__ import annotations

import heapq
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    desc,
    expr,
    inline,
    octet_length,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from letmill.functions.text import WHITE_SPACE
from letmill.functions.urls import resolve_link, without_fragment
from letmill.operators.blocks import map_blocks
from letmill.operators.link_depths import compute_link_depths
from letmill.operators.ordering import with_exclusive_running_total
from letmill.operators.page_functions import (
    StoredPage,
    as_schema,
    links_between,
    outcome,
    read_every_page,
)
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY
from letmill.operators.rows import first_per_key, skew_join, union_all
from letmill.schemas import CRAWL_KEY
from letmill.workspace import materialize_as_parquet

BLOCK_BYTES = 32 << 20

# Estimated task memory per page, excluding its body.
PAGE_OVERHEAD_BYTES = 1024

PageCallback = Callable[[StoredPage, dict[str, Any]], Iterable[Any]]

# Sort key for links. A page inherits the fields of its lowest-ranked inbound link.
_RANK_TYPE = (
    "struct<depth: int, fetched_at: timestamp_ntz, response_id: bigint, position: int>"
)
_METADATA_COLUMNS = [*PAGE_KEY, "kind", *FETCH_ORDER]
_BLOCK_KEY = [*CRAWL_KEY, "block"]


def _seed_inbound_link() -> Column:
    return expr(
        f"struct(cast(struct(0, null, null, 0) AS {_RANK_TYPE}) AS rank, cast(null AS binary) AS fields)"
    )


def _estimate_page_bytes() -> Column:
    return octet_length("body").cast("bigint") + PAGE_OVERHEAD_BYTES


def _serialize_link(
    link: str, base: str, keep_fragments: bool
) -> tuple[str, bytes | None]:
    """Return a link's resolved URL and a pickled snapshot of its fields, which the callback may later mutate."""
    url = resolve_link(link.strip(WHITE_SPACE), base)
    fields = getattr(link, "fields", None)
    return url if keep_fragments else url.partition("#")[0], (
        cloudpickle.dumps(fields) if fields else None
    )


def _traverse_block(
    block: Iterator[dict[str, Any]],
    function: PageCallback,
    rows_type: pa.DataType,
    keep_fragments: bool,
) -> Iterator[tuple]:
    """Parse pages with an inbound link (`offer`) and all pages reachable from them in the block, in rank order."""
    unvisited, frontier = defaultdict(dict), []
    for page in sorted(block, key=itemgetter(*FETCH_ORDER)):
        unvisited[page["url"]].setdefault(page["kind"], page)
        if inbound_link := page["offer"]:
            heapq.heappush(
                frontier,
                (
                    tuple(inbound_link["rank"].values()),
                    page["url"],
                    inbound_link["fields"],
                ),
            )
    while frontier:
        rank, url, fields = heapq.heappop(frontier)
        for page in unvisited.pop(url, {}).values():
            stored_page = StoredPage(*map(page.get, StoredPage._fields))
            callback = partial(
                function, stored_page, pickle.loads(fields) if fields else {}
            )
            serialize_link = partial(
                _serialize_link,
                base=stored_page.final_url,
                keep_fragments=keep_fragments,
            )
            rows, links, error = outcome(callback, rows_type, serialize_link)
            yield *map(page.get, _METADATA_COLUMNS), rank, links, error, rows
            for position, link in enumerate(links):
                if link[0] in unvisited:
                    heapq.heappush(
                        frontier,
                        ((rank[0] + 1, *map(page.get, FETCH_ORDER), position), *link),
                    )


def _predict_links(
    pages: DataFrame, function: PageCallback, schema: StructType, keep_fragments: bool
) -> DataFrame:
    """Return each page's `size` and the `links` it yields when parsed without inherited fields."""
    parsed = read_every_page(
        pages.withColumn("size", _estimate_page_bytes()),
        lambda page: function(page, {}),
        schema,
    )
    if not keep_fragments:
        parsed = parsed.withColumn(
            "links", array_distinct(transform("links", without_fragment))
        )
    return materialize_as_parquet(parsed.drop("rows", "error", "final_url"))


def _assign_predicted_blocks(parsed: DataFrame, block_bytes: int) -> DataFrame:
    """Assign a `block` to each likely non-leaf page. Pages without a predicted depth are ordered by fetch time."""
    links = materialize_as_parquet(links_between(parsed))
    depths = materialize_as_parquet(
        compute_link_depths(parsed.where("is_start"), links)
    )

    links = skew_join(links, depths.toDF("target", "target_depth"), ["target"], "left")
    links = skew_join(links, depths, ["response_id"], "left").where(
        "target_depth IS NULL OR target_depth > depth"
    )
    non_leaf = (
        links.select("response_id")
        .union(parsed.where("kind <> 'detail'").select("response_id"))
        .distinct()
    )
    non_leaf = materialize_as_parquet(
        parsed.join(non_leaf, "response_id")
        .join(depths, "response_id", "left")
        .drop("links")
    )
    order_by = [asc_nulls_last("depth"), desc("kind"), *FETCH_ORDER]
    page_offsets = with_exclusive_running_total(
        non_leaf, CRAWL_KEY, order_by, col("size"), "before"
    )
    return page_offsets.selectExpr("response_id", f"before div {block_bytes} AS block")


def _due_pages(places: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return pages not yet parsed with their lowest-ranked known inbound link, with that link as `offer`."""
    links = parsed.select(
        *CRAWL_KEY, *FETCH_ORDER, "rank", posexplode("links").alias("position", "link")
    )
    rank = (
        struct(col("rank.depth") + 1, *FETCH_ORDER, "position")
        .cast(_RANK_TYPE)
        .alias("rank")
    )
    inbound_links = links.select(*CRAWL_KEY, "link.url", rank, "link.fields")
    inbound_links = inbound_links.union(
        places.where("is_start").select(*PAGE_KEY, inline(array(_seed_inbound_link())))
    )
    inbound_links = first_per_key(inbound_links, PAGE_KEY, ["rank"]).select(
        *PAGE_KEY, struct("rank", "fields").alias("offer")
    )
    visited = parsed.selectExpr("response_id", "rank", "size(links) > 0 AS has_links")
    candidates = places.join(inbound_links, PAGE_KEY).join(
        visited, "response_id", "left"
    )
    return candidates.where("NOT rank <=> offer.rank").select(
        *CRAWL_KEY, "response_id", "block", "offer", "has_links"
    )


def _drop_superseded_pages(parsed: DataFrame, superseded: DataFrame) -> DataFrame:
    """Drop pages that now have a lower-ranked link, and all pages deep enough to have inherited from them."""
    depth_cutoffs = (
        superseded.where("has_links")
        .groupBy(*CRAWL_KEY)
        .agg(F.min("offer.rank.depth").alias("cut"))
    )
    remaining = skew_join(
        parsed.join(superseded, "response_id", "left_anti"),
        depth_cutoffs,
        CRAWL_KEY,
        "left",
    )
    return remaining.where("cut IS NULL OR rank.depth <= cut").drop("cut")


def _traverse_until_converged(
    pages: DataFrame,
    blocks: DataFrame,
    traverse: Callable[..., DataFrame],
    parsed: DataFrame,
) -> DataFrame:
    """Iterate until every reachable page is parsed with its lowest-ranked link, skipping converged crawls."""
    page_blocks = materialize_as_parquet(
        pages.select(*PAGE_KEY, "response_id", "is_start").join(
            blocks, "response_id", "left"
        )
    )
    active_page_blocks, converged = page_blocks, []
    while not (
        pending := materialize_as_parquet(_due_pages(active_page_blocks, parsed))
    ).isEmpty():
        active_crawls = pending.select(*CRAWL_KEY).distinct()
        converged.append(skew_join(parsed, active_crawls, CRAWL_KEY, "left_anti"))
        parsed, active_page_blocks = (
            skew_join(df, active_crawls, CRAWL_KEY, "left_semi")
            for df in (parsed, page_blocks)
        )
        if not (superseded := pending.where("has_links IS NOT NULL")).isEmpty():
            parsed = materialize_as_parquet(_drop_superseded_pages(parsed, superseded))
            continue
        speculative = page_blocks.join(
            pending.select(_BLOCK_KEY).distinct(), _BLOCK_KEY
        ).join(parsed, "response_id", "left_anti")
        scheduled = pending.select("response_id", "offer").join(
            speculative.select("response_id", "block"), "response_id", "full"
        )
        batch = pages.join(materialize_as_parquet(scheduled), "response_id").selectExpr(
            "*", "nvl2(block, 0, response_id) AS single"
        )
        parsed = materialize_as_parquet(
            parsed.unionByName(traverse(batch, [*_BLOCK_KEY, "single"]))
        )
    return union_all([parsed, *converged])


def walk_with_fields(
    accepted: DataFrame,
    function: PageCallback,
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
    keep_fragments: bool = True,
) -> DataFrame:
    """Return the `rows`, absolute `links`, `error` and `depth` of every page reachable from an `is_start` response.

    `function` receives a page and the fields of its first inbound link, ordered by depth, then by the
    linking page's fetch order, then by position on that page. Start pages receive no fields. Fields can
    be any picklable values. The function must be deterministic, since it may be called more than once.
    No task holds more than `block_bytes` of pages plus one page; this limit affects only performance.
    If `keep_fragments` is false, links are truncated before the first `#`, as a fetcher would do.
    """
    schema = as_schema(schema)
    output_schema = StructType.fromDDL(
        f"rank {_RANK_TYPE}, links array<struct<url: string, fields: binary>>, error string"
    )
    output_schema = StructType(
        [*accepted.select(_METADATA_COLUMNS).schema, *output_schema]
    ).add("rows", ArrayType(schema))
    rows_type = to_arrow_type(ArrayType(schema))
    process_block = partial(
        _traverse_block,
        function=function,
        rows_type=rows_type,
        keep_fragments=keep_fragments,
    )
    traverse = partial(map_blocks, work=process_block, schema=output_schema)

    large_crawls = materialize_as_parquet(
        accepted.groupBy(*CRAWL_KEY)
        .agg(F.sum(_estimate_page_bytes()).alias("size"))
        .where(f"size > {block_bytes}")
    )
    small_crawl_pages = skew_join(accepted, large_crawls, CRAWL_KEY, "left_anti")
    parsed = traverse(
        small_crawl_pages.withColumn(
            "offer", when(col("is_start"), _seed_inbound_link())
        ),
        CRAWL_KEY,
    )
    if not large_crawls.isEmpty():
        pages = materialize_as_parquet(
            first_per_key(
                skew_join(accepted, large_crawls, CRAWL_KEY, "left_semi"),
                [*PAGE_KEY, "kind"],
                FETCH_ORDER,
            )
        )
        blocks = _assign_predicted_blocks(
            _predict_links(pages, function, schema, keep_fragments), block_bytes
        )
        parsed = parsed.unionByName(
            _traverse_until_converged(pages, blocks, traverse, parsed.limit(0))
        )
    return materialize_as_parquet(
        parsed.select(
            *_METADATA_COLUMNS,
            "rank.depth",
            "rows",
            array_distinct("links.url").alias("links"),
            "error",
        )
    )
