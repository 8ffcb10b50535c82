"""Site jobs that extract listings from stored responses and export them.

Each job writes `listings` and `quarantine` under its output folder, both as JSON Lines partitioned
by source. A rerun overwrites the partitions of the sources it processed, even if the result is empty.

User-defined `stages` run between extraction and export. They receive the full listing, plus its source's
row as the `site` struct. Listings they drop are written to `dropped`, with the stage's priority.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from letmill.functions.text import has_text
from letmill.operators.archive import is_available
from letmill.operators.crawls import get_current_crawls
from letmill.operators.rows import conform_to_schema, skew_join, union_all
from letmill.operators.stages import Stage, trace_stages
from letmill.plans.cleaning.records import forget_implausible_rent
from letmill.plans.sites.harvest import Harvest
from letmill.plans.sites.layouts import LAYOUTS
from letmill.schemas import CRAWL_KEY, HOME_KEY, LISTING_COLUMNS
from letmill.sources.exports import write_json
from letmill.sources.tables import read_table
from letmill.workspace import exists, resolve_output_folder

Stages = Sequence[Stage]


def _publish(
    harvest: Harvest, listings: DataFrame, folder: str, stages: Stages
) -> tuple[DataFrame, DataFrame]:
    """Export the listings that pass the stages, and return the exported and dropped listings."""
    write_json(harvest.rejects, f"{folder}/quarantine", harvest.sources)
    dropped = listings.limit(0)
    if stages:
        sites = harvest.sources.selectExpr("source", "struct(*) AS site")
        stage_results = trace_stages(
            skew_join(listings, sites, ["source"]), stages, [*CRAWL_KEY, "id"]
        )
        listings, dropped = (df.drop("site") for df in stage_results)
    if stages or exists(listings.sparkSession, f"{folder}/dropped"):
        write_json(dropped, f"{folder}/dropped", harvest.sources)
    write_json(listings, f"{folder}/listings", harvest.sources)
    return listings, dropped


def _publish_current(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    source: str | None,
    stages: Stages,
) -> tuple[DataFrame, DataFrame]:
    crawls = get_current_crawls(read_table(spark, data_dir, "crawls"))
    harvest = Harvest.of_tables(spark, data_dir, crawls=crawls, source=source)
    return _publish(
        harvest,
        harvest.listings.filter(is_available()),
        resolve_output_folder(spark, out_dir, "homes"),
        stages,
    )


def available_homes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    stages: Stages = (),
) -> DataFrame:
    """Export the homes currently for rent, using a common schema across sites.

    Reads the latest finished crawl of every source, or only of `source`. Never falls back to earlier crawls.
    """
    return _publish_current(spark, data_dir, out_dir, source, stages)[0]


def add_layout_and_rent_per_m2(listings: DataFrame) -> DataFrame:
    """Example stage: add the layout from `site` and the listing's rent per square metre."""
    rent_per_m2 = when(col("livingsurface") > 0, col("price") / col("livingsurface"))
    return listings.withColumns(
        {"layout": col("site.layout"), "rent_per_m2": rent_per_m2}
    )


COMPARABLE_RENT_STAGES = (
    Stage(300, add_layout_and_rent_per_m2),
    Stage(100, forget_implausible_rent),
    Stage(250, lambda listings: listings.filter(has_text("city"))),
    Stage(200, lambda listings: listings.filter("price IS NOT NULL")),
)
STAGE_REPORT_COLUMNS = {
    **{
        name: LISTING_COLUMNS[name]
        for name in (*HOME_KEY, "crawl_id", "url", "city", "price", "livingsurface")
    },
    "layout": "string",
    "rent_per_m2": "double",
    "dropped_by": "int",
}


def publish_staged_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    stages: Stages = COMPARABLE_RENT_STAGES,
) -> DataFrame:
    """Publish the available homes that pass `stages`, and report which stage, if any, dropped each home.

    The default stages keep homes with a plausible rent and a city, and add the rent per square metre.
    """
    return union_all(
        conform_to_schema(df, STAGE_REPORT_COLUMNS)
        for df in _publish_current(spark, data_dir, out_dir, source, stages)
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listings of all stored crawls and layouts, without deduplicating across sources."""
    return Harvest.of_tables(spark, data_dir).listings


def listing_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the pages and records that site jobs reject, with the reason, and write them to `quarantine`."""
    harvest = Harvest.of_tables(spark, data_dir)
    write_json(
        harvest.rejects,
        f"{resolve_output_folder(spark, out_dir, 'listing_rejects')}/quarantine",
        harvest.sources,
    )
    return harvest.rejects


def layout_listings(
    spark: SparkSession,
    data_dir: str,
    layout: str,
    out_dir: str | None = None,
    stages: Stages = (),
) -> DataFrame:
    """Export listings from all stored crawls of sources with the given layout."""
    harvest = Harvest.of_tables(spark, data_dir, [LAYOUTS[layout]])
    return _publish(
        harvest,
        harvest.listings,
        resolve_output_folder(spark, out_dir, f"listings_{layout}"),
        stages,
    )[0]


def listings_banner_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export homes whose status banner marks them as available, from sites with a single index page."""
    return layout_listings(spark, data_dir, "banner_list", out_dir, stages)


def listings_card_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export available homes from paginated card grids, stopping at the first empty or all-rented page."""
    return layout_listings(spark, data_dir, "card_grid", out_dir, stages)


def listings_house_slider(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export available homes from sites that show status only on detail pages, stopping at an all-rented page."""
    return layout_listings(spark, data_dir, "house_slider", out_dir, stages)


def listings_span_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export linked homes marked available on their detail page, from paginated sites with class-keyed features."""
    return layout_listings(spark, data_dir, "span_list", out_dir, stages)


def listings_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export homes whose card has the CSS class `AVAILABLE`, from sites with feature tables."""
    return layout_listings(spark, data_dir, "feature_table", out_dir, stages)


def listings_badge_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export homes without a rented badge from sites with optional badges, using the detail page's status."""
    return layout_listings(spark, data_dir, "badge_list", out_dir, stages)


def listings_price_cell(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export linked homes not marked as rented in their price cell, from sites with the city in the title."""
    return layout_listings(spark, data_dir, "price_cell", out_dir, stages)


def listings_script_pager(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export available homes from sites that embed their page count in a script, stopping at an all-rented page."""
    return layout_listings(spark, data_dir, "script_pager", out_dir, stages)


def listings_rich_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export rental offers from feeds that provide most fields, enriched with the detail page's description."""
    return layout_listings(spark, data_dir, "rich_feed", out_dir, stages)


def listings_thin_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export monthly rentals from feeds with few fields, enriched from their detail pages."""
    return layout_listings(spark, data_dir, "thin_feed", out_dir, stages)


def listings_nested_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export available records that pass the standard filter set, from paginated, nested feeds."""
    return layout_listings(spark, data_dir, "nested_feed", out_dir, stages)


def listings_flat_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stages: Stages = ()
) -> DataFrame:
    """Export available records from flat JSON arrays, building each URL from city, street and id."""
    return layout_listings(spark, data_dir, "flat_feed", out_dir, stages)
