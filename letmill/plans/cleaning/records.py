"""Parse raw text into typed, validated listings and apply user-defined stages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, isnotnull, lit, when

from letmill.functions.addresses import split_postcode_city, split_street
from letmill.functions.dates import parse_available_from
from letmill.functions.numbers import (
    extract_amount_digits,
    cast_digits,
    extract_count_digits,
    extract_number_digits,
    extract_year_digits,
)
from letmill.functions.status import (
    RENTED,
    furnished_state,
    normalize_status,
    parking_flag,
)
from letmill.functions.text import (
    clean_description,
    clean_text,
    first_non_blank,
    has_text,
)
from letmill.functions.urls import absolute_urls, serialize_photos
from letmill.operators.archive import has_plausible_rent, is_available
from letmill.operators.rows import conform_to_schema, names_where
from letmill.operators.stages import Stage, apply_stages
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS, NETHERLANDS
from letmill.sources.tables import read_table
from letmill.workspace import materialize, resolve_output_folder, prepare_output_path

NUMERIC_FIELDS = (
    "price",
    "deposit",
    "servicecosts",
    "livingsurface",
    "totalvolume",
    "rooms",
    "bedrooms",
    "bathrooms",
    "totalfloors",
    "construction_year",
    "lat",
    "lon",
)


def _extract_digits() -> dict[str, Column]:
    return {
        **{
            name: extract_amount_digits(name)
            for name in ("price", "deposit", "servicecosts", "totalvolume")
        },
        "livingsurface": extract_amount_digits(
            first_non_blank("livingsurface", "other_surface")
        ),
        **{
            name: extract_count_digits(name)
            for name in ("rooms", "bedrooms", "bathrooms", "totalfloors")
        },
        "construction_year": extract_year_digits("construction_year"),
        **{name: extract_number_digits(name) for name in ("lat", "lon")},
    }


def parse_raw_listings(raw_listings: DataFrame) -> DataFrame:
    """Parse the raw records into typed columns and add `errors` and `outcome`.

    The `rented` outcome takes precedence. Other records are `rejected` if the title or URL is missing
    or a numeric field other than price cannot be parsed, and `kept` otherwise.
    """
    numeric_cols = {
        name: cast_digits(col(name), LISTING_COLUMNS[name]) for name in NUMERIC_FIELDS
    }
    error_flags = {
        name: isnotnull(name) & parsed.isNull()
        for name, parsed in numeric_cols.items()
        if name != "price"
    }
    error_flags |= {name: ~has_text(name) for name in ("title", "url")}
    street = split_street("title")
    address = split_postcode_city("address")
    available_from = parse_available_from("availablefromdate")
    typed_listings = raw_listings.withColumns(_extract_digits()).withColumns(
        {
            **numeric_cols,
            **{
                name: clean_text(name)
                for name in ("title", "propertytype", "energylabel")
            },
            **{name: street[name] for name in ("street", "streetnr")},
            **{name: address[name] for name in ("zipcode", "city")},
            **{
                name: available_from[name]
                for name in ("availablefromdate", "available_date")
            },
            "id": col("url"),
            "status": normalize_status("status"),
            "description": clean_description("description")["description"],
            "photos": serialize_photos(
                absolute_urls("photos", "url", keep_absolute=True)
            ),
            "parking": parking_flag("parking"),
            "furnishedstate": furnished_state("description"),
            "countryid": lit(NETHERLANDS),
            "errors": array_join(names_where(error_flags), ","),
        }
    )
    outcome = (
        when(col("status") == RENTED, RENTED)
        .when(col("errors") != "", "rejected")
        .otherwise("kept")
    )
    return typed_listings.withColumn("outcome", outcome).drop(
        "address", "other_surface"
    )


def clean_raw_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate raw records, writing kept records to `listings` and rejected ones to `quarantine`."""
    output_folder = resolve_output_folder(spark, out_dir, "clean_raw_listings")
    records = materialize(
        parse_raw_listings(read_table(spark, data_dir, "raw_listings").distinct())
    )
    conform_to_schema(
        records.filter("outcome = 'kept'"), LISTING_COLUMNS
    ).write.parquet(prepare_output_path(spark, f"{output_folder}/listings"))
    records.filter("outcome = 'rejected'").write.parquet(
        prepare_output_path(spark, f"{output_folder}/quarantine")
    )
    return records.select(
        "record_id",
        *CRAWL_KEY,
        "outcome",
        "errors",
        "status",
        "title",
        "street",
        "streetnr",
        "zipcode",
        "city",
        *NUMERIC_FIELDS,
    )


def add_monthly_total(listings: DataFrame) -> DataFrame:
    """Add `monthly_total`, the sum of rent and service costs."""
    return listings.withColumn(
        "monthly_total", expr("cast(price + ifnull(servicecosts, 0) AS decimal(12,2))")
    )


def forget_implausible_rent(listings: DataFrame) -> DataFrame:
    """Replace implausible rents, such as sale prices and placeholders, with null."""
    return listings.withColumn("price", when(has_plausible_rent(), col("price")))


def keep_priced_offers(listings: DataFrame) -> DataFrame:
    """Filter to available listings with a non-null price."""
    return listings.filter(is_available() & isnotnull("price"))


MONTHLY_COST_STAGES = (
    Stage(300, add_monthly_total),
    Stage(100, forget_implausible_rent),
    Stage(200, keep_priced_offers),
    Stage(
        400,
        lambda listings: listings.select(
            "row_id", "source", "id", "price", "monthly_total"
        ),
    ),
)


def apply_item_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[Stage] = MONTHLY_COST_STAGES
) -> DataFrame:
    """Apply user-defined stages to the archived listings. The default stages compute the monthly cost."""
    return apply_stages(
        read_table(spark, data_dir, "listing_archive").dropDuplicates(["row_id"]),
        stages,
    )
