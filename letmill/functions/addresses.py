"""Parse and normalise Dutch streets, house numbers, postcodes and cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    ifnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    try_element_at,
    upper,
)

from letmill.functions.text import clean_text, compact, null_if_empty, trimmed

# Address patterns: range (`12a tm 18b`), floor in Roman numerals, house number (`12 A`, `12A-3`), postcode (`1234 AB`).
NUMBER_RANGE = r"(?<![0-9])([0-9]++[A-Za-z]*+) tm [0-9]+[A-Za-z]*"
FLOOR_SUFFIX = r" (?:I|II|III|IV|V)\z"
HOUSE_NUMBER = r"(?:\A| )([0-9]++(?: [A-Za-z]|[A-Za-z-][^ ]*)?)\z"
POSTCODE = r"(?U)[0-9]{4}\s*[A-Za-z]{2}(?!\w)"


def split_street(title: Column | str) -> Column:
    """Return a struct of `street` and `streetnr`, using the first number of a range and dropping any floor suffix."""
    normalized = regexp_replace(trimmed(title), r"(?U)\s+", " ")
    normalized = regexp_replace(
        regexp_replace(normalized, NUMBER_RANGE, "$1"), FLOOR_SUFFIX, ""
    )
    return struct(
        null_if_empty(regexp_replace(normalized, HOUSE_NUMBER, "")).alias("street"),
        null_if_empty(regexp_extract(normalized, HOUSE_NUMBER, 1)).alias("streetnr"),
    )


def split_postcode_city(address: Column | str) -> Column:
    """Return a struct of `zipcode` and the `city` that follows it. Without a postcode, the city is the last word."""
    after_postcode = get(split(address, POSTCODE + ",?", 2), 1)
    last_word = try_element_at(split(trimmed(address), r"(?U)\s+"), lit(-1))
    return struct(
        compact(regexp_extract(address, POSTCODE, 0)).alias("zipcode"),
        clean_text(ifnull(after_postcode, last_word)).alias("city"),
    )


def split_title_city(title: Column | str) -> Column:
    """Struct of `street`, `streetnr` and `city` from a title such as `Laan 12-3 - Oud-Velhove`.

    The title is cut at its last hyphen between spaces or, failing that, at its last hyphen.
    """
    pattern = r"(?s)\A(.*(?= - )|.*(?=-)|.*)(?: - |-)?(.*)"
    title = trimmed(title)
    address = split_street(regexp_extract(title, pattern, 1))
    city = clean_text(replace(regexp_extract(title, pattern, 2), lit("St.")))
    return struct(
        address["street"].alias("street"),
        address["streetnr"].alias("streetnr"),
        city.alias("city"),
    )


def normalize_address_part(part: Column | str) -> Column:
    """Normalise a postcode or house number for matching across sources: `12-a` becomes `12A`."""
    return upper(regexp_replace(part, r"(?U)[\s-]+", ""))


def normalize_place_name(name: Column | str) -> Column:
    """Trim and lowercase a city or street name for matching across sources; null if blank."""
    return lower(clean_text(name))
