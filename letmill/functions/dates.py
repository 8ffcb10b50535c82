"""Parse Dutch dates and convert UTC log timestamps to and from instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from letmill.functions.text import clean_text, null_if_empty, trimmed

# Move-in date prefix and Dutch month names.
MOVE_IN_PREFIX = "Beschikbaar per "
MONTHS = "januari februari maart april mei juni juli augustus september oktober november december".split()

_YEAR = r"((?!0000)[0-9]{4})"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_numeric_date(text: Column | str) -> Column:
    """Parse a day-first date such as `1-5-2024`; null for other formats and invalid dates."""
    pattern = rf"\A([0-9]{{1,2}})-([0-9]{{1,2}})-{_YEAR}\z"
    return regexp_replace(
        null_if_empty(regexp_extract(text, pattern, 0)), pattern, "$3-$2-$1"
    ).try_cast("date")


def parse_written_date(text: Column | str) -> Column:
    """Parse a date such as `3 mei 2024`, ignoring case; null for other formats and invalid dates."""
    pattern = rf"(?U)\A([0-9]{{1,2}})\s+([a-z]+)\s+{_YEAR}\z"
    day, month, year = (
        regexp_extract(lower(text), pattern, group) for group in (1, 2, 3)
    )
    month_number = find_in_set(month, lit(",".join(MONTHS)))
    return concat_ws("-", year, month_number.cast("string"), day).try_cast("date")


def parse_available_from(text: Column | str) -> Column:
    """Return a struct of the move-in text (`availablefromdate`) and its parsed `available_date`, if any."""
    date_text = clean_text(regexp_replace(trimmed(text), rf"\A{MOVE_IN_PREFIX}", ""))
    return struct(
        date_text.alias("availablefromdate"),
        parse_numeric_date(date_text).alias("available_date"),
    )


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP that watermarks require, regardless of session time zone."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ, truncated to the second."""
    return expr(_EPOCH) + unix_seconds(instant) * expr("INTERVAL '1' SECOND")
