"""Data quality metrics: listing field coverage per source and extraction drift between crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    size,
    struct,
)

from letmill.functions.text import has_text
from letmill.operators.archive import sightings
from letmill.operators.crawls import CRAWL_ORDER, get_archive_crawls
from letmill.schemas import ARCHIVED_FIELDS, CRAWL_KEY
from letmill.sources.tables import read_table

# A field has drifted when its fill rate drops from at least HEALTHY_RATE to at most BROKEN_RATE.
HEALTHY_RATE, BROKEN_RATE = 0.8, 0.2


def _is_populated(field: str) -> Column:
    sql_type = ARCHIVED_FIELDS[field]
    if sql_type == "string":
        return has_text(field)
    return size(field) > 0 if sql_type.startswith("array") else isnotnull(field)


def count_populated_fields(archive: DataFrame, keys: list[str]) -> DataFrame:
    """Return the number of `sightings` per key and a `counts` map of populated values per field."""
    flags = sightings(
        archive, array(*map(_is_populated, ARCHIVED_FIELDS)).alias("flags")
    )
    counts_sql = ", ".join(
        f"'{field}', count_if(flags[{index}])"
        for index, field in enumerate(ARCHIVED_FIELDS)
    )
    return flags.groupBy(*keys).agg(
        count("*").alias("sightings"), expr(f"map({counts_sql})").alias("counts")
    )


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each listing field per source."""
    counts = count_populated_fields(
        read_table(spark, data_dir, "listing_archive"), ["source"]
    )
    field_counts = counts.select(
        "source", "sightings", explode("counts").alias("field", "filled")
    )
    return field_counts.selectExpr(
        "source", "field", "sightings", "filled", "filled / sightings AS fill_rate"
    )


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields whose fill rate dropped sharply since the source's previous crawl, e.g. after a site redesign."""
    crawls = get_archive_crawls(read_table(spark, data_dir, "crawls"))
    counts = count_populated_fields(
        read_table(spark, data_dir, "listing_archive"), CRAWL_KEY
    ).join(crawls, CRAWL_KEY)
    crawl_window = Window.partitionBy("source").orderBy(*CRAWL_ORDER)
    return (
        counts.withColumn(
            "previous",
            lag(struct("crawl_id", "sightings", "counts")).over(crawl_window),
        )
        .select(
            *CRAWL_KEY,
            "sightings",
            "previous",
            explode("counts").alias("field", "filled"),
        )
        .selectExpr(
            *CRAWL_KEY,
            "field",
            "previous.crawl_id AS previous_crawl_id",
            "previous.counts[field] / previous.sightings AS previous_rate",
            "filled / sightings AS fill_rate",
        )
        .filter(
            (col("previous_rate") >= HEALTHY_RATE) & (col("fill_rate") <= BROKEN_RATE)
        )
    )
