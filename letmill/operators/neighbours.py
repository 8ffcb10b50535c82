"""Exact nearest-neighbour search for homes of similar size, avoiding all-pairs comparison in dense areas.

Homes are assigned to the cells of a 3D grid, which needs no special handling at the poles or the date line.
A home whose surrounding cells are sparse is resolved with a single join.

Around dense cells, homes are indexed in a hierarchy of bounding boxes, each covering a cell and a size bucket.
A box stores only its first few homes by source and id; the rest overflow into smaller child boxes. Distances
are whole metres and ties are broken by source and id, so a box's extent and its last stored home give a lower
bound for its overflow. The search expands only boxes whose bound could still improve the current result.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    posexplode,
    radians,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from letmill.operators.rows import (
    with_column_evaluated_once,
    skew_join,
    top_per_key,
    union_all,
)
from letmill.schemas import HOME_KEY
from letmill.workspace import (
    materialize,
    ensure_min_parallelism,
    materialize_as_parquet,
)

EARTH_RADIUS_M = 6_371_000
MAX_HOMES_PER_BOX = 32

# A cell is dense if it has more homes than this many boxes can store.
BOXES_PER_CELL = 8

# Each level divides the longest side of a box by `CELL_STEP` and halves the width of its size bucket.
CELL_STEP = 4
BANDS_PER_LOG_UNIT = 5

# Tolerance in metres, larger than the floating-point error of a position.
_EPSILON = 1e-7
_POINT_KEY = ["lat", "lon", "livingsurface"]
_AXES = ("x", "y", "z")
_NEAREST_TYPE = "array<struct<distance_m: int, source: string, id: string, price: int>>"
_OUTPUT_COLUMNS = [
    *HOME_KEY,
    "place",
    "other_source",
    "other_id",
    "distance_m",
    "price",
    "other_price",
]


def distance_m(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance between two points given in degrees, rounded to whole metres."""
    sin_half_dlat = sin(radians(other_lat - lat) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon * sin_half_dlon
    )
    return floor(
        2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0)))) + 0.5
    ).cast("int")


def _to_cartesian(homes: DataFrame) -> DataFrame:
    return homes.selectExpr(
        *HOME_KEY,
        "price",
        *_POINT_KEY,
        f"{EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_M} * sin(radians(lat)) AS z",
    )


def _cell_sql(width: int | str, offsets: tuple[float, ...]) -> str:
    indices_sql = ", ".join(
        f"floor({axis} / {width} + {offset}D)" for axis, offset in zip(_AXES, offsets)
    )
    return f"xxhash64({indices_sql})"


def _cell_id(width: int | str) -> Column:
    return expr(_cell_sql(width, (0, 0, 0)))


def _max_cell_width(max_distance_m: int) -> int:
    """Return the top-level cell width: twice the search radius, so a search spans two cells along each axis."""
    return 2 * (max_distance_m + 1)


def _search_cell_ids(max_distance_m: int) -> Column:
    corners = itertools.product((-0.5, 0.5), repeat=3)
    return expr(
        f"array({', '.join(_cell_sql(_max_cell_width(max_distance_m), offsets) for offsets in corners)})"
    )


def _build_bounding_boxes(homes: DataFrame, box_capacity: int) -> DataFrame:
    """Return one row per `box` with its `parent`, extent, first `homes` and, on overflow, the `last` stored key."""
    extent_aggs = [
        expr(f"{agg}({name}) AS {agg}_{name}")
        for name in (*_AXES, "livingsurface")
        for agg in ("min", "max")
    ]
    box_stats = homes.groupBy("parent", "box").agg(
        count("*").alias("total"), *extent_aggs
    )
    box_homes = top_per_key(homes, ["parent", "box"], HOME_KEY, box_capacity).groupBy(
        "parent", "box"
    )
    sorted_homes = sort_array(collect_list(struct(*HOME_KEY, "price", *_POINT_KEY)))
    box_homes = box_homes.agg(
        sorted_homes.alias("homes"), F.max(struct(*HOME_KEY)).alias("last")
    )
    return box_homes.join(box_stats, ["parent", "box"]).withColumn(
        "last", when(col("total") > box_capacity, col("last"))
    )


def _search_boxes(
    query_points: DataFrame,
    boxes: DataFrame,
    k: int,
    max_distance_m: int,
    size_tolerance_pct: int,
) -> DataFrame:
    """Return each query point's `nearest` homes so far and the `open` boxes that may contain closer ones."""
    size = col("livingsurface").cast("bigint")

    def overlaps_size_range(min_size: Column, max_size: Column) -> Column:
        return (
            greatest(min_size - size, size - max_size) * 100
            <= size * size_tolerance_pct
        )

    def to_candidate(home: Column) -> Column:
        distance = distance_m(col("lat"), col("lon"), home["lat"], home["lon"]).alias(
            "distance_m"
        )
        return struct(
            distance, *(home[name].alias(name) for name in (*HOME_KEY, "price"))
        )

    def take_top_k(homes: Column) -> Column:
        return F.slice(sort_array(homes), 1, k)

    def build_sort_key(distance: Column, home: Column) -> Column:
        return struct(
            distance.alias("distance_m"), *(home[name].alias(name) for name in HOME_KEY)
        )

    out_of_range_key = expr(
        f"struct({max_distance_m + 1} AS distance_m, '' AS source, '' AS id)"
    )
    cutoff_key = coalesce(get("nearest", k - 1).dropFields("price"), out_of_range_key)
    axis_gaps = (
        expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
        for axis in _AXES
    )
    min_distance = floor(
        sqrt(sum(gap * gap for gap in axis_gaps)) + (0.5 - _EPSILON)
    ).cast("int")

    probes = ensure_min_parallelism(
        query_points.select(
            *_POINT_KEY,
            *_AXES,
            cutoff_key.alias("to_beat"),
            explode("open").alias("parent"),
        )
    )
    box_matches = skew_join(probes, boxes, ["parent"]).filter(
        build_sort_key(min_distance, col("homes")[0]) < col("to_beat")
    )
    box_matches = box_matches.filter(
        overlaps_size_range(col("min_livingsurface"), col("max_livingsurface"))
    )
    similar_homes = F.filter(
        "homes",
        lambda home: overlaps_size_range(home["livingsurface"], home["livingsurface"]),
    )
    candidates = F.filter(
        transform(similar_homes, to_candidate),
        lambda home: home.dropFields("price") < col("to_beat"),
    )
    overflow = when(
        isnotnull("last"),
        struct(build_sort_key(min_distance, col("last")).alias("bound"), "box"),
    )
    box_matches = box_matches.select(
        *_POINT_KEY,
        *_AXES,
        take_top_k(candidates).alias("nearest"),
        overflow.alias("overflow"),
    )

    points = union_all(
        [box_matches, query_points.select(*_POINT_KEY, *_AXES, "nearest")]
    ).groupBy(*_POINT_KEY, *_AXES)
    points = points.agg(
        collect_list("nearest").alias("found"),
        collect_list("overflow").alias("overflowing"),
    )
    points = with_column_evaluated_once(points, "nearest", take_top_k(flatten("found")))
    open_boxes = F.filter("overflowing", lambda box: box["bound"] < cutoff_key)
    return points.select(
        *_POINT_KEY, *_AXES, "nearest", open_boxes["box"].alias("open")
    )


def _find_nearest_per_point(
    homes: DataFrame,
    k: int,
    max_distance_m: int,
    size_tolerance_pct: int,
    box_capacity: int,
) -> DataFrame:
    """Find the `nearest` homes per point (position and size), including its own. Only a point's first `k` can qualify."""
    remaining_homes = top_per_key(homes, _POINT_KEY, HOME_KEY, k)
    width = _max_cell_width(max_distance_m)
    resolved_dfs = []
    initial_state = {
        "nearest": array().cast(_NEAREST_TYPE),
        "open": _search_cell_ids(max_distance_m),
    }
    query_points = remaining_homes.filter("place = 1 AND seeking").withColumns(
        initial_state
    )
    remaining_homes = remaining_homes.drop("place").withColumns(
        {"parent": _cell_id(width), "width": lit(width)}
    )
    longest_side = greatest(
        *(expr(f"max_{axis} - min_{axis}") for axis in _AXES), lit(_EPSILON)
    )
    for level in itertools.count():
        size_bucket = floor(ln("livingsurface") * BANDS_PER_LOG_UNIT * 2.0**level)
        remaining_homes = remaining_homes.withColumn(
            "box", xxhash64("parent", _cell_id("width"), size_bucket)
        )
        boxes = materialize_as_parquet(
            _build_bounding_boxes(remaining_homes, box_capacity)
        )
        search_state = materialize_as_parquet(
            _search_boxes(query_points, boxes, k, max_distance_m, size_tolerance_pct)
        )
        resolved_dfs.append(
            search_state.filter("size(open) = 0").select(*_POINT_KEY, "nearest")
        )
        query_points = search_state.filter("size(open) > 0")
        if query_points.isEmpty():
            return union_all(resolved_dfs)
        open_boxes = boxes.join(
            query_points.select(explode("open").alias("box")).distinct(), "box"
        )
        open_boxes = open_boxes.select(
            "box", "last", (longest_side / CELL_STEP).alias("width")
        )
        overflow_homes = skew_join(
            remaining_homes.drop("width"), open_boxes, ["box"]
        ).filter(struct(*HOME_KEY) > col("last"))
        remaining_homes = materialize_as_parquet(
            overflow_homes.drop("parent", "last").withColumnRenamed("box", "parent")
        )


def _find_neighbours_by_boxes(
    homes: DataFrame,
    k: int,
    max_distance_m: int,
    size_tolerance_pct: int,
    box_capacity: int,
) -> DataFrame:
    """Find neighbours for the homes flagged as `seeking`, using a box search that scales to dense cells."""
    nearest = _find_nearest_per_point(
        homes, k + 1, max_distance_m, size_tolerance_pct, box_capacity
    )
    other_homes = F.filter(
        "nearest",
        lambda other: (other["source"] != col("source")) | (other["id"] != col("id")),
    )
    neighbour = posexplode(F.slice(other_homes, 1, k)).alias("before", "other")
    pairs = skew_join(homes, nearest, _POINT_KEY).select(*HOME_KEY, "price", neighbour)
    return pairs.selectExpr(
        *HOME_KEY,
        "before + 1",
        "other.source",
        "other.id",
        "other.distance_m",
        "price",
        "other.price",
    )


def _find_neighbours_by_join(
    query_homes: DataFrame,
    homes: DataFrame,
    k: int,
    max_distance_m: int,
    size_tolerance_pct: int,
) -> DataFrame:
    """Find neighbours for `query_homes` by joining on cell. None of their search cells may be dense."""
    probes = query_homes.select(
        *HOME_KEY,
        "price",
        *_POINT_KEY,
        explode(_search_cell_ids(max_distance_m)).alias("cell"),
    )
    candidates = homes.selectExpr(
        "cell",
        *(f"{name} AS other_{name}" for name in (*HOME_KEY, "price", *_POINT_KEY)),
    )
    pairs = probes.join(candidates, "cell").filter(
        f"abs(other_livingsurface - livingsurface) * 100L <= livingsurface * {size_tolerance_pct}L"
        " AND (id <> other_id OR source <> other_source)"
    )
    pairs = pairs.withColumn(
        "distance_m", distance_m(*map(col, ("lat", "lon", "other_lat", "other_lon")))
    )
    pairs_in_range = pairs.filter(col("distance_m") <= max_distance_m)
    return top_per_key(
        pairs_in_range, HOME_KEY, ["distance_m", "other_source", "other_id"], k
    ).select(_OUTPUT_COLUMNS)


def find_nearest_similar_homes(
    homes: DataFrame,
    k: int,
    max_distance_m: int,
    size_tolerance_pct: int,
    box_capacity: int = MAX_HOMES_PER_BOX,
) -> DataFrame:
    """Find each home's `k` nearest neighbours whose size is within `size_tolerance_pct` percent of its own.

    `homes` must have `source`, `id`, `price`, `lat`, `lon` and a positive `livingsurface`. Distance ties
    are broken by source and id. `box_capacity`, the homes stored per box, affects performance, but not the result.
    """
    search_params = k, max_distance_m, size_tolerance_pct
    homes = materialize(
        _to_cartesian(homes).withColumn(
            "cell", _cell_id(_max_cell_width(max_distance_m))
        )
    )
    dense_cells = (
        homes.groupBy("cell")
        .count()
        .filter(col("count") > BOXES_PER_CELL * box_capacity)
        .select("cell")
    )
    if dense_cells.isEmpty():
        return _find_neighbours_by_join(homes, homes, *search_params)

    probes = homes.select(
        *HOME_KEY, explode(_search_cell_ids(max_distance_m)).alias("cell")
    )
    box_search_flags = (
        skew_join(probes, dense_cells, ["cell"], "left_semi")
        .select(*HOME_KEY, lit(True).alias("seeking"))
        .distinct()
    )
    homes = materialize_as_parquet(homes.join(box_search_flags, HOME_KEY, "left"))
    search_cells = (
        homes.filter("seeking")
        .select(explode(_search_cell_ids(max_distance_m)).alias("cell"))
        .distinct()
    )
    dense_neighbours = _find_neighbours_by_boxes(
        materialize_as_parquet(skew_join(homes, search_cells, ["cell"], "left_semi")),
        *search_params,
        box_capacity,
    )
    sparse_homes = skew_join(homes, dense_cells, ["cell"], "left_anti")
    return _find_neighbours_by_join(
        homes.filter("seeking IS NULL"), sparse_homes, *search_params
    ).union(dense_neighbours)
