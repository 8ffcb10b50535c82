"""Compute the shortest link depth from a start page to every reachable page using graph contraction.

A breadth-first search with one join per hop would need as many iterations as the longest path has pages.
Instead, links are grouped into blocks, and each iteration merges blocks that share a page. Pages internal to
a block are replaced by shortcut edges between its boundary pages. A chain of pages, with or without back,
cross or home page links, thus loses about a third of its links per iteration, regardless of fetch order.

A densely linked site contracts poorly, but it is shallow, and each iteration also finalizes the depths of the
pages nearest to the start. A crawl stops iterating once its remaining links fit in one task, which is true of
most crawls from the outset. Depths are then propagated from boundary pages to contracted pages in reverse order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from letmill.operators.blocks import map_blocks
from letmill.operators.rows import skew_join, union_all
from letmill.schemas import CRAWL_KEY
from letmill.workspace import materialize_as_parquet

LINKS_PER_TASK = 200_000

# Skip contracting a block if its distances would need more than this many rows per link.
MAX_DISTANCES_PER_LINK = 16

# A null tail denotes a virtual source node, so the link's length is a depth at which its head is reachable.
_SHORTCUT_SCHEMA = (
    "crawl bigint, block bigint, tail bigint, head bigint, length int, is_inner boolean"
)

_AdjacencyList = Mapping[int | None, list[tuple[int, int]]]


def _compute_distances(
    origin: int | None,
    adjacency: _AdjacencyList,
    boundary_pages: Collection[int | None],
) -> dict[int, int]:
    """Return shortest distances from `origin` using Dijkstra's algorithm, without expanding past boundary pages."""
    distances, heap = {}, sorted(adjacency[origin])
    while heap:
        distance, page = heapq.heappop(heap)
        if page not in distances and page != origin:
            distances[page] = distance
            for length, head in (
                () if page in boundary_pages else adjacency.get(page, ())
            ):
                heapq.heappush(heap, (distance + length, head))
    return distances


def _contract_block(links: Iterator[dict[str, Any]]) -> list[tuple]:
    """Return distances from a block's boundary pages to each other and to inner pages, or its links if too costly."""
    adjacency = defaultdict(list)
    boundary_pages = {None}
    for link in links:
        adjacency[link["tail"]].append((link["length"], link["head"]))
        boundary_pages.update(
            link[endpoint]
            for endpoint in ("tail", "head")
            if link.get(f"{endpoint}_is_border")
        )
    block_key = (link["crawl"], link["block"])
    link_count = sum(map(len, adjacency.values()))

    rows, shortcut_count = [], 0
    for origin in boundary_pages & adjacency.keys():
        distances = _compute_distances(origin, adjacency, boundary_pages)
        rows += [
            (*block_key, origin, page, distance, page not in boundary_pages)
            for page, distance in distances.items()
        ]
        shortcut_count += sum(page in boundary_pages for page in distances)
        if (
            shortcut_count > link_count
            or len(rows) > MAX_DISTANCES_PER_LINK * link_count
        ):
            return [
                (*block_key, tail, head, length, False)
                for tail, out_links in adjacency.items()
                for length, head in out_links
            ]
    return rows


def _contract_blocks(links: DataFrame, block_col: str) -> DataFrame:
    return map_blocks(
        links, [block_col], _contract_block, StructType.fromDDL(_SHORTCUT_SCHEMA)
    )


def _advance_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Remove the `frontier` pages from the graph and reattach their outgoing links to the virtual source."""
    links = skew_join(links, frontier.select("head"), ["head"], "left_anti")
    links = skew_join(
        links, frontier.selectExpr("head AS tail", "length AS depth"), ["tail"], "left"
    )
    links = links.withColumns(
        {
            "tail": expr("nvl2(depth, null, tail)"),
            "length": expr("length + nvl(depth, 0)"),
        }
    )
    return links.groupBy("crawl", "tail", "head").agg(
        F.min("block").alias("block"), F.min("length").alias("length")
    )


def _explode_endpoints(links: DataFrame) -> DataFrame:
    return links.select("block", explode(array("tail", "head")).alias("page")).dropna()


def _merged(links: DataFrame, task_links: int, iteration: int) -> DataFrame:
    """Select one shared page per block and merge the blocks that select the same page.

    Pages shared by few blocks are preferred, so that a home page does not merge distant blocks.
    Pages whose blocks have more than `task_links` links in total are excluded.
    """
    block_pages = (
        _explode_endpoints(links)
        .distinct()
        .join(links.groupBy("block").count(), "block")
    )
    candidates = block_pages.groupBy("page").agg(
        count("*").alias("blocks"), F.sum("count").alias("links")
    )
    candidates = candidates.filter(f"blocks > 1 AND links <= {task_links}")
    candidates = candidates.selectExpr(
        "page", "length(bin(blocks)) AS crowd", f"xxhash64(page, {iteration}) AS draw"
    )
    merge_targets = (
        skew_join(block_pages, candidates, ["page"])
        .groupBy("block")
        .agg(F.min(struct("crowd", "draw")).alias("pick"))
    )
    return (
        links.join(merge_targets, "block", "left")
        .withColumn("block", coalesce("pick.draw", "block"))
        .drop("pick")
    )


def _with_boundary_flags(links: DataFrame) -> DataFrame:
    boundary_pages = (
        _explode_endpoints(links)
        .groupBy("page")
        .agg(expr("min(block) < max(block) AS is_border"))
        .filter("is_border")
    )
    for endpoint in ("tail", "head"):
        links = skew_join(
            links,
            boundary_pages.toDF(endpoint, f"{endpoint}_is_border"),
            [endpoint],
            "left",
        )
    return links


def compute_link_depths(
    starts: DataFrame, links: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the `depth` of each reachable `response_id`. Pages in `starts` have depth 0.

    Both inputs contain a page's crawl key and `response_id`; `links` also has `target`, the linked response id.
    `task_links` caps the number of links a task searches at once. It affects performance, but not the result.
    """
    crawl_expr = f"xxhash64({', '.join(CRAWL_KEY)}) AS crawl"
    links = links.selectExpr(
        crawl_expr, "response_id AS tail", "target AS head", "1 AS length"
    ).filter("tail <> head")
    links = materialize_as_parquet(
        union_all(
            [links, starts.selectExpr(crawl_expr, "response_id AS head", "0 AS length")]
        )
    )
    links = links.withColumn("block", xxhash64("tail", "head"))
    iterations = []
    while True:
        frontier_depth = F.min(when(isnull("tail"), col("length"))).alias("nearest")
        crawl_stats = links.groupBy("crawl").agg(
            count("*").alias("links"), frontier_depth
        )
        large_crawls = materialize_as_parquet(
            crawl_stats.filter(f"links > {task_links}")
        )
        depths = _contract_blocks(
            skew_join(links, large_crawls, ["crawl"], "left_anti"), "crawl"
        ).select("head", "length")
        if large_crawls.dropna().isEmpty():
            break
        links = skew_join(links, large_crawls.dropna(), ["crawl"])
        frontier = (
            links.filter("tail IS NULL AND length = nearest")
            .select("head", "length")
            .distinct()
        )
        links = materialize_as_parquet(
            _merged(
                materialize_as_parquet(_advance_frontier(links, frontier)),
                task_links,
                len(iterations),
            )
        )
        links = materialize_as_parquet(
            _contract_blocks(_with_boundary_flags(links), "block")
        )
        iterations.append((depths.union(frontier), links.filter("is_inner")))
        links = links.filter("NOT is_inner").drop("is_inner")

    for resolved_depths, inner_links in reversed(iterations):
        reachable_links = skew_join(
            inner_links, depths.toDF("tail", "depth"), ["tail"], "left"
        ).filter("tail IS NULL OR depth >= 0")
        inner_depths = reachable_links.groupBy("head").agg(
            expr("min(length + nvl(depth, 0)) AS length")
        )
        depths = materialize_as_parquet(
            union_all([depths, inner_depths, resolved_depths])
        )
    return depths.toDF("response_id", "depth")
