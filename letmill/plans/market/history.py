"""Jobs that track new listings, rent changes and delistings over time.

Windows are partitioned by home. Sightings are first deduplicated to one per home and crawl, so the
partition size is bounded by the number of times a source is crawled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    trunc,
)

from letmill.operators.archive import ARRIVAL_ORDER, is_available, sightings, town
from letmill.operators.crawls import get_archive_crawls, with_crawl_sequence
from letmill.operators.rows import skew_join
from letmill.schemas import CRAWL_KEY, HOME_KEY
from letmill.sources.tables import read_table


def _read_offers_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the available listings of finished crawls, with each crawl's sequence number within its source."""
    offers = sightings(
        read_table(spark, data_dir, "listing_archive"), "status", "price"
    ).filter(is_available())
    return skew_join(
        offers,
        with_crawl_sequence(get_archive_crawls(read_table(spark, data_dir, "crawls"))),
        CRAWL_KEY,
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the homes that are `new`, `gone` or `repriced` in each crawl, relative to the source's previous crawl."""
    # Each offer is compared twice: as the new side of its own crawl and as the old side of the next.
    comparison_sides = """stack(2, crawl_id, previous_crawl_id, true, next_crawl_id, crawl_id, false)
        AS (crawl_id, previous_crawl_id, is_new_side)"""
    change_type = """CASE WHEN bool_and(is_new_side) THEN 'new' WHEN NOT bool_or(is_new_side) THEN 'gone'
        WHEN min(price) < max(price) THEN 'repriced' END"""
    return (
        _read_offers_by_crawl(spark, data_dir)
        .selectExpr(*HOME_KEY, "price", comparison_sides)
        .dropna(subset=["crawl_id", "previous_crawl_id"])
        .groupBy(*CRAWL_KEY, "id", "previous_crawl_id")
        .agg(
            expr(change_type).alias("change"),
            expr("max(price) FILTER (WHERE NOT is_new_side)").alias("old_price"),
            expr("max(price) FILTER (WHERE is_new_side)").alias("new_price"),
        )
        .filter("change IS NOT NULL")
    )


def rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each home's asking rent history as versioned validity periods (SCD Type 2)."""
    home_window = Window.partitionBy(*HOME_KEY).orderBy(*ARRIVAL_ORDER)
    valid_to = lead("valid_from").over(Window.partitionBy(*HOME_KEY).orderBy("version"))
    return (
        sightings(read_table(spark, data_dir, "listing_archive"), "price")
        .filter("price IS NOT NULL")
        .withColumn("changed", ~col("price").eqNullSafe(lag("price").over(home_window)))
        .withColumn("version", count_if("changed").over(home_window).cast("int"))
        .groupBy(*HOME_KEY, "version", "price")
        .agg(F.min("scraped_at").alias("valid_from"), count("*").alias("sightings"))
        .select(
            *HOME_KEY,
            "version",
            "price",
            "valid_from",
            valid_to.alias("valid_to"),
            "sightings",
        )
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period (spell) in which a home was available, with its duration in days."""
    # Gaps and islands: crawl number minus row number is constant within a spell, so it identifies the spell.
    missed_crawls = col("crawl_no") - row_number().over(
        Window.partitionBy(*HOME_KEY).orderBy("crawl_no")
    )
    spell_no = row_number().over(Window.partitionBy(*HOME_KEY).orderBy("missed_crawls"))
    days_listed = datediff(col("ended_at").cast("date"), col("listed_at").cast("date"))
    return (
        _read_offers_by_crawl(spark, data_dir)
        .withColumn("missed_crawls", missed_crawls)
        .groupBy(*HOME_KEY, "missed_crawls")
        .agg(
            F.min("started_at").alias("listed_at"),
            max_by("next_started_at", "crawl_no").alias("ended_at"),
            count("*").alias("crawl_count"),
        )
        .select(
            *HOME_KEY,
            spell_no.alias("spell_no"),
            "listed_at",
            "ended_at",
            "crawl_count",
            days_listed.alias("days_listed"),
        )
    )


def weekly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available homes, first-time listings and distinct sources per town and week."""
    offers = sightings(
        read_table(spark, data_dir, "listing_archive"), "status", town()
    ).filter(is_available())
    return (
        offers.withColumn(
            "is_first",
            row_number().over(Window.partitionBy(*HOME_KEY).orderBy(*ARRIVAL_ORDER))
            == 1,
        )
        .groupBy(
            *HOME_KEY,
            "town",
            trunc(col("scraped_at").cast("date"), "week").alias("week_start"),
        )
        .agg(bool_or("is_first").alias("is_new"))
        .groupBy("town", "week_start")
        .agg(
            count("*").alias("homes"),
            count_if("is_new").alias("new_homes"),
            count_distinct("source").alias("source_count"),
        )
    )
