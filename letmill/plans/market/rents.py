"""Asking rents by town and by neighbourhood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    median,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from letmill.operators.archive import (
    has_plausible_rent,
    is_available,
    get_latest_rows,
    sightings,
    town,
)
from letmill.operators.neighbours import find_nearest_similar_homes
from letmill.operators.rows import top_per_key
from letmill.schemas import HOME_KEY
from letmill.sources.tables import read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _read_current_offers(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    homes = get_latest_rows(
        read_table(spark, data_dir, "listing_archive"),
        "status",
        "price",
        "livingsurface",
        *columns,
    )
    return homes.filter(is_available() & has_plausible_rent())


def city_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current rents by town and bedroom count, rolled up to town and overall totals.

    The median is exact. Spark keeps a count per distinct price, and plausible prices have low
    cardinality, so the aggregation buffer stays small even for the overall group.
    """
    total_rent, total_area = (
        F.sum(when(col("livingsurface") > 0, col(name)))
        for name in ("price", "livingsurface")
    )
    return (
        _read_current_offers(spark, data_dir, town(), "bedrooms")
        .filter("town IS NOT NULL")
        .rollup("town", "bedrooms")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'bedrooms' WHEN 1 THEN 'town' ELSE 'all' END"
            ).alias("grain"),
            count("*").alias("homes"),
            F.min("price").alias("min_rent"),
            F.max("price").alias("max_rent"),
            avg("price").alias("mean_rent"),
            median("price").alias("median_rent"),
            (total_rent / total_area).alias("rent_per_m2"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def cheapest_homes_per_city(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` homes with the lowest rent per square metre in each town."""
    offers = _read_current_offers(spark, data_dir, town()).filter(
        "town IS NOT NULL AND livingsurface > 0"
    )
    offers = offers.withColumn("rent_per_m2", try_divide("price", "livingsurface"))
    cheapest = top_per_key(offers, ["town"], ["rent_per_m2", *HOME_KEY], top_n)
    return cheapest.select(
        "town", "place", *HOME_KEY, "price", "livingsurface", "rent_per_m2"
    )


def comparable_homes(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    max_distance_m: int = 500,
    size_tolerance_pct: int = 20,
) -> DataFrame:
    """Find the nearest similarly sized homes for each available home with coordinates, and return both rents."""
    geocoded_offers = _read_current_offers(spark, data_dir, "lat", "lon").filter(
        "livingsurface > 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"
    )
    homes = geocoded_offers.select(*HOME_KEY, "price", "livingsurface", "lat", "lon")
    return find_nearest_similar_homes(homes, top_n, max_distance_m, size_tolerance_pct)


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of observed rents per town and month."""
    offers = sightings(
        read_table(spark, data_dir, "listing_archive"), "status", "price", town()
    )
    quantiles = percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        offers.filter(is_available() & has_plausible_rent() & isnotnull("town"))
        .groupBy(
            "town", trunc(col("scraped_at").cast("date"), "month").alias("month_start")
        )
        .agg(count("*").alias("sightings"), quantiles.alias("rents"))
        .selectExpr(
            "town",
            "month_start",
            "sightings",
            "rents[0] AS p10",
            "rents[1] AS p50",
            "rents[2] AS p90",
        )
    )
