"""Cleaning jobs for `raw_listings`, one per group of related fields. Each returns one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, ifnull, size, when

from letmill.functions import addresses, dates, numbers, status, text, urls
from letmill.operators.rows import skew_join
from letmill.sources.tables import read_table


def _read_distinct_records(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read distinct records with the given columns. Selecting first keeps other columns out of the shuffle."""
    return (
        read_table(spark, data_dir, "raw_listings")
        .select("record_id", *columns)
        .distinct()
    )


def _flatten_parts(records: DataFrame, parts: Column) -> DataFrame:
    return records.select("record_id", parts.alias("parts")).select(
        "record_id", "parts.*"
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each site's availability text to available or rented, keeping the raw value."""
    records = _read_distinct_records(spark, data_dir, col("status").alias("status_raw"))
    return records.withColumn("status", status.normalize_status("status_raw"))


def split_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into street and house number, including any suffix."""
    return _flatten_parts(
        _read_distinct_records(spark, data_dir, "title"),
        addresses.split_street("title"),
    )


def split_postcode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each address line into a compact postcode and the full city name."""
    return _flatten_parts(
        _read_distinct_records(spark, data_dir, "address"),
        addresses.split_postcode_city("address"),
    )


def split_title_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract street, house number and city for the `price_cell` layout, whose titles end in a hyphen and the city."""
    sources = read_table(spark, data_dir, "sources").filter("layout = 'price_cell'")
    records = skew_join(
        _read_distinct_records(spark, data_dir, "source", "title"),
        sources,
        ["source"],
        "left_semi",
    )
    return _flatten_parts(records, addresses.split_title_city("title"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rent, deposit, service costs, area and volume as integers."""
    area = text.first_non_blank("livingsurface", "other_surface").alias("livingsurface")
    records = _read_distinct_records(
        spark, data_dir, "price", "deposit", "servicecosts", area, "totalvolume"
    )
    return records.withColumns(
        {name: numbers.parse_amount(name) for name in records.columns[1:]}
    )


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse room, bedroom, bathroom and storey counts and construction year. Bedrooms fall back to the `rooms` text."""
    explicit_bedrooms = numbers.parse_count("bedrooms")
    bedrooms_from_rooms = numbers.parse_bedrooms("rooms")
    return _read_distinct_records(
        spark,
        data_dir,
        "rooms",
        "bedrooms",
        "bathrooms",
        "totalfloors",
        "construction_year",
    ).withColumns(
        {
            **{
                name: numbers.parse_count(name)
                for name in ("rooms", "bathrooms", "totalfloors")
            },
            "bedrooms": when(text.has_text("bedrooms"), explicit_bedrooms).otherwise(
                bedrooms_from_rooms
            ),
            "construction_year": numbers.parse_build_year("construction_year"),
        }
    )


def parse_available_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the boilerplate prefix from the move-in text and parse it as a date where possible."""
    return _flatten_parts(
        _read_distinct_records(spark, data_dir, "availablefromdate"),
        dates.parse_available_from("availablefromdate"),
    )


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the parking flag and the furnished state."""
    parking = status.parking_flag("parking").alias("parking")
    return _read_distinct_records(
        spark,
        data_dir,
        parking,
        status.furnished_state("description").alias("furnishedstate"),
    )


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate headings and any appended translation from each description."""
    return _flatten_parts(
        _read_distinct_records(spark, data_dir, "description"),
        text.clean_description("description"),
    )


def resolve_photo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's photo links to absolute URLs and concatenate them in page order."""
    photo_urls = ifnull(
        urls.absolute_urls("photos", "url", keep_absolute=True), array()
    )
    records = _read_distinct_records(spark, data_dir, "url", "photos").select(
        "record_id", photo_urls.alias("photos")
    )
    return records.withColumns(
        {"photos": urls.serialize_photos("photos"), "photo_count": size("photos")}
    )
