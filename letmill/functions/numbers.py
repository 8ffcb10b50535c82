"""Parse the number formats used by Dutch sites and feeds.

Each `extract_*_digits` function returns the number as a string: null for blank input, and an empty string
if nothing matches. This lets callers distinguish missing values from unparseable ones when casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, translate, when

from letmill.functions.text import clean_text

# A number at the start of a word; a dot or comma before three digits is a thousands separator.
AMOUNT = r"(?<![A-Za-z0-9_])([0-9]{1,3}(?:[.,][0-9]{3})++|[0-9]+)"


def extract_amount_digits(text: Column | str) -> Column:
    """Extract the integer part of an amount: `1250` from `€ 1.250,50`, or `85` from `ca. 85,5 m2`."""
    return translate(regexp_extract(clean_text(text), AMOUNT, 1), ".,", "")


def extract_count_digits(text: Column | str) -> Column:
    """Extract the leading digits: `2` from `2 badkamers`."""
    return regexp_extract(clean_text(text), r"\A[0-9]+", 0)


def extract_year_digits(text: Column | str) -> Column:
    """Extract a year, or the end of a year range: `1930` from `1906-1930`."""
    return regexp_extract(clean_text(text), r"(?U)(?:\A|-)\s*+([0-9]++)\z", 1)


def extract_number_digits(text: Column | str, whole: bool = False) -> Column:
    """Extract a machine-formatted number (dot as decimal separator). With `whole`, keep only the integer part."""
    return regexp_extract(
        clean_text(text), r"\A(-?[0-9]+)(?:\.[0-9]+)?\z", 1 if whole else 0
    )


def cast_digits(digits: Column, sql_type: str) -> Column:
    """Cast a numeric string to `sql_type`; null if it is missing, invalid or overflows."""
    number = digits.try_cast(sql_type)
    return (
        when(F.abs(number) < float("inf"), number) if sql_type == "double" else number
    )


def parse_amount(text: Column | str, sql_type: str = "int") -> Column:
    """Parse a rent, deposit, area or volume, truncating decimals."""
    return cast_digits(extract_amount_digits(text), sql_type)


def parse_count(text: Column | str) -> Column:
    """Parse the integer at the start of the text."""
    return cast_digits(extract_count_digits(text), "int")


def parse_build_year(text: Column | str) -> Column:
    """Parse the construction year, using the end year of a range."""
    return cast_digits(extract_year_digits(text), "int")


def parse_number(text: Column | str, sql_type: str = "double") -> Column:
    """Parse a numeric feed value such as a coordinate, cost or count."""
    return cast_digits(extract_number_digits(text, whole=sql_type == "int"), sql_type)


def parse_bedrooms(text: Column | str) -> Column:
    """The 5 in `6 kamers (5 slaapkamers)`; the singular counts too."""
    return cast_digits(
        regexp_extract(text, r"(?U)(?<![0-9])([0-9]++)\s*+slaapkamer", 1), "int"
    )
