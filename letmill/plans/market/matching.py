"""Entity resolution for homes listed by multiple agencies. These jobs avoid all-pairs comparisons within a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from letmill.functions.addresses import normalize_address_part, normalize_place_name
from letmill.functions.text import has_text, null_if_empty
from letmill.operators.archive import get_latest_rows, town
from letmill.operators.components import connected_components
from letmill.operators.rows import skew_join, top_per_key
from letmill.schemas import HOME_KEY
from letmill.sources.tables import read_table
from letmill.workspace import materialize

ADDRESS_KEY = ["zipcode", "streetnr"]

# A photo shared by more homes than this is treated as a placeholder image.
MAX_HOMES_PER_PHOTO = 20
MAX_RENT_DIFFERENCE = 100

_BLOCKING_KEY = ["town", "street", "livingsurface", "known_part"]


def _address_keys() -> list[Column]:
    return [
        null_if_empty(normalize_address_part(part)).alias(part) for part in ADDRESS_KEY
    ]


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses listed by multiple agencies, with their minimum and maximum rent."""
    homes = get_latest_rows(
        read_table(spark, data_dir, "listing_archive"), *_address_keys(), "price"
    )
    return (
        homes.dropna(subset=ADDRESS_KEY)
        .groupBy(*ADDRESS_KEY, "source")
        .agg(
            count("*").alias("homes"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .groupBy(*ADDRESS_KEY)
        .agg(
            F.sum("homes").alias("homes"),
            count("*").alias("source_count"),
            array_join(sort_array(collect_list("source")), ";").alias("source_list"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
        )
        .filter("source_count > 1")
    )


def _partial_address_key(part: str) -> Column:
    return when(has_text(part), concat(lit(f"{part}="), normalize_address_part(part)))


def _join_on_price_band(
    homes: DataFrame, candidates: DataFrame, join_keys: list[str], tolerance: int
) -> DataFrame:
    """Join on `join_keys` and price band. Each home's tolerance range spans at most two bands."""
    band_width = 2 * tolerance + 1
    bands = sequence(
        floor((col("price") - tolerance) / band_width),
        floor((col("price") + tolerance) / band_width),
    )
    candidates = candidates.withColumn("band", floor(col("offer_price") / band_width))
    pairs = skew_join(
        homes.withColumn("band", explode(bands)), candidates, [*join_keys, "band"]
    )
    price_diff = F.abs(col("price") - col("offer_price"))
    return pairs.filter(price_diff <= tolerance).withColumn("difference", price_diff)


def complete_addresses(
    homes: DataFrame, tolerance: int = MAX_RENT_DIFFERENCE
) -> DataFrame:
    """Match each home missing a postcode or house number to the closest-priced candidate from another source.

    Candidates are homes with a complete address. They are first aggregated to one row per blocking key
    and price, holding their count and the best candidates from two different sources. Each incomplete
    home therefore matches at most one row per euro in its tolerance range, regardless of candidate count.
    """
    is_complete = has_text("zipcode") & has_text("streetnr")
    partial_keys = [*map(_partial_address_key, ADDRESS_KEY), lit("none")]
    incomplete_homes = (
        homes.filter(~is_complete)
        .withColumn("known_part", coalesce(*partial_keys))
        .select(*HOME_KEY, *_BLOCKING_KEY, "price")
    )

    price_key = [*_BLOCKING_KEY, "offer_price"]
    candidates_by_source = (
        homes.filter(is_complete)
        .withColumn("known_part", explode(array(*partial_keys)))
        .groupBy(*_BLOCKING_KEY, col("price").alias("offer_price"), "source")
        .agg(
            count("*").alias("homes"),
            F.min(struct(*HOME_KEY, *ADDRESS_KEY)).alias("best"),
        )
    )
    candidate_counts = candidates_by_source.groupBy(*price_key).agg(
        F.sum("homes").alias("homes")
    )
    top_sources = top_per_key(candidates_by_source, price_key, ["source"], 2).groupBy(
        *price_key
    )
    candidates = top_sources.agg(
        F.min("best").alias("first"), F.max("best").alias("second")
    ).join(candidate_counts, price_key)

    other_source_candidate = expr(
        "CASE WHEN first.source <> source THEN first WHEN second.source <> source THEN second END"
    )
    sort_key = when(isnotnull("home"), struct("difference", "home"))
    best_matches = (
        _join_on_price_band(incomplete_homes, candidates, _BLOCKING_KEY, tolerance)
        .withColumn("home", other_source_candidate)
        .groupBy(*HOME_KEY)
        .agg(F.sum("homes").alias("lookalikes"), F.min(sort_key)["home"].alias("match"))
    )
    same_source_pairs = _join_on_price_band(
        incomplete_homes, candidates_by_source, [*_BLOCKING_KEY, "source"], tolerance
    )
    return (
        best_matches.filter("match IS NOT NULL")
        .join(
            same_source_pairs.groupBy(*HOME_KEY).agg(F.sum("homes").alias("own")),
            HOME_KEY,
            "left",
        )
        .selectExpr(
            *HOME_KEY,
            "match.source AS match_source",
            "match.id AS match_id",
            "match.zipcode",
            "match.streetnr",
            "lookalikes - ifnull(own, 0) AS candidates",
        )
    )


def match_incomplete_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in incomplete addresses from a home with the same town, street and size and a similar rent."""
    homes = get_latest_rows(
        read_table(spark, data_dir, "listing_archive"),
        town(),
        normalize_place_name("street").alias("street"),
        "livingsurface",
        col("price").cast("bigint").alias("price"),
        *ADDRESS_KEY,
    )
    return complete_addresses(
        materialize(
            homes.filter("livingsurface > 0").dropna(subset=["town", "street", "price"])
        )
    )


def assign_clusters(archive: DataFrame) -> DataFrame:
    """Cluster homes linked by shared addresses or photos.

    The `cluster_id` is the minimum `row_id` among the latest rows of the homes in the cluster.
    """
    homes = get_latest_rows(archive, *_address_keys(), "photos")
    # Homes at the same address start as a single node, identified by their minimum row_id.
    addresses = (
        homes.dropna(subset=ADDRESS_KEY)
        .groupBy(*ADDRESS_KEY)
        .agg(F.min("row_id").alias("lowest"))
    )
    nodes = skew_join(homes, addresses, ADDRESS_KEY, "left")
    nodes = materialize(
        nodes.selectExpr(*HOME_KEY, "photos", "ifnull(lowest, row_id) AS node")
    )

    node_photos = nodes.select(
        "node", explode(array_distinct("photos")).alias("photo")
    ).filter(has_text("photo"))
    shared_photos = (
        node_photos.groupBy("photo")
        .agg(
            count("*").alias("homes"),
            F.min("node").alias("lowest"),
            F.max("node").alias("highest"),
        )
        .filter(
            (col("homes") <= MAX_HOMES_PER_PHOTO) & (col("lowest") < col("highest"))
        )
    )
    components = connected_components(
        skew_join(node_photos, shared_photos, ["photo"]), "node", "lowest"
    )
    return skew_join(nodes, components, ["node"], "left").selectExpr(
        *HOME_KEY, "ifnull(component, node) AS cluster_id"
    )


def home_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into physical homes by transitively matching shared addresses and photos."""
    members = assign_clusters(read_table(spark, data_dir, "listing_archive"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("source").alias("source_count")
    )
    return skew_join(members, cluster_sizes, ["cluster_id"])
