"""Jobs that parse and aggregate exported property sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_size,
    count,
    count_distinct,
    explode,
    ifnull,
    lit,
    lower,
    split,
    split_part,
    when,
)

from letmill.functions.dates import (
    MOVE_IN_PREFIX,
    parse_numeric_date,
    parse_written_date,
)
from letmill.functions.numbers import parse_amount, parse_bedrooms, parse_count
from letmill.functions.text import compact, trimmed
from letmill.operators.rows import last_per_key
from letmill.schemas import SHEET_FIELDS
from letmill.sources.sheets import MISSING_VALUE, parse_sheet_records
from letmill.sources.tables import read_table
from letmill.workspace import materialize, resolve_output_folder, prepare_output_path

AMENITY_FIELDS = [
    "bathroom_amenities",
    "garden",
    "insulation",
    "location",
    "specifically",
]


def _nullify_missing(field: str) -> Column:
    value = trimmed(field)
    return when(~value.isin("", MISSING_VALUE), value)


def _split_comma_list(comma_list: Column) -> Column:
    return array_remove(split(trimmed(comma_list), r"(?U)\s*,\s*"), "")


def load_details_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sheet records and parse their prices, sizes, counts and dates.

    Records with the wrong number of fields are written to `quarantine`.
    """
    files = read_table(spark, data_dir, "sheet_files").select(
        "file_id", "source", "csv_text"
    )
    records = materialize(parse_sheet_records(files.distinct()))
    malformed = records.filter("NOT is_complete").select(
        "file_id", "record_no", "source", "field_count", "record"
    )
    malformed.write.json(
        prepare_output_path(
            spark,
            f"{resolve_output_folder(spark, out_dir, 'load_details_csv')}/quarantine",
        )
    )

    available_from = trimmed(split_part("acceptance", lit(MOVE_IN_PREFIX), lit(2)))
    return records.filter("is_complete").select(
        "file_id",
        "record_no",
        "source",
        *(_nullify_missing(name).alias(name) for name in ("street", "house_number")),
        compact(_nullify_missing("zipcode")).alias("zipcode"),
        *(
            _nullify_missing(name).alias(name)
            for name in ("place", "status", "energy_label")
        ),
        *(
            parse_amount(name).alias(name)
            for name in ("price", "living_area", "contents", "backyard_area")
        ),
        parse_count("number_of_rooms").alias("rooms"),
        parse_bedrooms("number_of_rooms").alias("bedrooms"),
        parse_count("number_of_bathrooms").alias("bathrooms"),
        parse_count("number_of_floors").alias("floors"),
        parse_written_date(trimmed("offered_since")).alias("offered_since"),
        parse_numeric_date(available_from).alias("available_date"),
        ifnull(array_size(_split_comma_list(_nullify_missing("images"))), lit(0)).alias(
            "image_count"
        ),
    )


def details_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes and sources per amenity, using the comma-separated lists in each source's latest sheet."""
    files = read_table(spark, data_dir, "sheet_files").filter("csv_text IS NOT NULL")
    latest_files = last_per_key(files, ["source"], ["exported_at", "file_id"])
    homes = (
        parse_sheet_records(latest_files)
        .filter("is_complete")
        .select("source", *SHEET_FIELDS)
        .distinct()
    )
    amenities = array_except(
        _split_comma_list(lower("list")), array(lit(MISSING_VALUE.lower()))
    )
    return (
        homes.unpivot("source", AMENITY_FIELDS, "field", "list")
        .select("source", "field", explode(amenities).alias("amenity"))
        .groupBy("field", "amenity")
        .agg(count("*").alias("homes"), count_distinct("source").alias("source_count"))
    )
