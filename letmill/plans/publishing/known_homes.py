"""Maintain the table of all known homes by upserting each source's current crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from letmill.functions.dates import parse_numeric_date
from letmill.functions.urls import serialize_photos
from letmill.operators.archive import get_latest_rows
from letmill.operators.crawls import get_current_crawls
from letmill.operators.rows import conform_to_schema, skew_join
from letmill.plans.sites.harvest import Harvest
from letmill.schemas import ARCHIVED_FIELDS, HOME_KEY, LISTING_COLUMNS
from letmill.sources.home_table import HomeTable
from letmill.sources.tables import read_table
from letmill.workspace import resolve_output_folder

# `action` and `old_price` record how the home changed when crawl `merged_crawl_id` was merged.
KNOWN_HOME_COLUMNS = {
    **LISTING_COLUMNS,
    "action": "string",
    "old_price": "int",
    "merged_crawl_id": "bigint",
}


def build_initial_homes(archive: DataFrame) -> DataFrame:
    """Build the initial table from each home's latest archived row, with `action` set to untouched."""
    homes = get_latest_rows(
        archive, "crawl_id", *(name for name in ARCHIVED_FIELDS if name != "id")
    ).withColumns(
        {
            "photos": serialize_photos("photos"),
            "available_date": parse_numeric_date("availablefromdate"),
            "action": lit("untouched"),
            "old_price": col("price"),
        }
    )
    return conform_to_schema(homes, KNOWN_HOME_COLUMNS)


def compute_home_upserts(
    existing_homes: DataFrame, listings: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Compute upserts for the `listings` of one crawl per source, marking homes missing from `crawls` as withdrawn.

    Skips homes that were already merged with the same crawl and homes from sources outside `crawls`.
    """
    crawl_ids = crawls.selectExpr("source", "crawl_id AS merged_crawl_id")
    target = existing_homes.join(crawl_ids, "source", "left_semi").selectExpr(
        *HOME_KEY, "struct(*) AS old"
    )
    joined = skew_join(
        target.join(
            listings.selectExpr(*HOME_KEY, "struct(*) AS new"), HOME_KEY, "full"
        ),
        crawl_ids,
        ["source"],
    )
    action_sql = """CASE WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'withdrawn'
        WHEN new.price <=> old.price AND new.status <=> old.status THEN 'unchanged'
        ELSE 'updated' END"""
    return joined.filter("NOT merged_crawl_id <=> old.merged_crawl_id").selectExpr(
        *(
            f"if(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in LISTING_COLUMNS
        ),
        f"{action_sql} AS action",
        "old.price AS old_price",
        "merged_crawl_id",
    )


def merge_new_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each source's current crawl into the `homes` table, seeding it from the archive if it is empty.

    Returns the stored table's `action` per home: inserted, updated, unchanged, withdrawn or untouched.
    """
    table = HomeTable(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'merge_new_listings')}/homes",
        KNOWN_HOME_COLUMNS,
    )
    if not table.parts():
        table.upsert(
            build_initial_homes(read_table(spark, data_dir, "listing_archive"))
        )

    crawls = get_current_crawls(read_table(spark, data_dir, "crawls"))
    table.upsert(
        compute_home_upserts(
            table.read(),
            Harvest.of_tables(spark, data_dir, crawls=crawls).listings,
            crawls,
        )
    )
    return table.read().select(
        *HOME_KEY, "action", "crawl_id", "status", "price", "old_price"
    )
