"""Parse property sheets: CSV files with 29 string columns, stored as one table row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from letmill.operators.rows import with_column_evaluated_once
from letmill.schemas import SHEET_FIELDS

MISSING_VALUE = "N/A"

# RFC 4180: a quoted field may contain commas, line breaks and doubled quotes.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def parse_sheet_records(files: DataFrame) -> DataFrame:
    """Explode each file's `csv_text` into one row per record, and drop that column.

    Adds `record_no` (1-based, excluding the header), the raw `record`, its `field_count`, and the
    sheet columns, which are valid only when `is_complete` is true. Empty lines are skipped.
    """
    text = regexp_replace("csv_text", r"\A\x{FEFF}", "")
    exploded_records = posexplode(
        regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    records = (
        files.select("*", exploded_records).drop("csv_text").filter("record_no > 0")
    )

    raw_fields = regexp_extract_all(
        concat(lit(","), "record"), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    unquoted_fields = transform(
        raw_fields,
        lambda field: when(
            field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
        ).otherwise(field),
    )
    return with_column_evaluated_once(records, "fields", unquoted_fields).selectExpr(
        "* EXCEPT (fields)",
        "size(fields) AS field_count",
        f"size(fields) = {len(SHEET_FIELDS)} AS is_complete",
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(SHEET_FIELDS)),
    )
