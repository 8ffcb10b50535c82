"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The edge count never grows, the iteration count is roughly logarithmic in the longest path,
and a node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("edges")
    )
    return nodes.filter("points AND edges > 1").isEmpty()


def connected_components(links: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Label each linked `node` with the minimum node of its `component`. The minimum node itself has no row."""
    edges = links.select(
        greatest(left_col, right_col).alias("high"),
        least(left_col, right_col).alias("low"),
    )
    edges = materialize_as_parquet(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
