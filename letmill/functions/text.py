"""Whitespace handling, fallback values and description cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    btrim,
    coalesce,
    get,
    ifnull,
    length,
    lit,
    regexp_replace,
    rlike,
    split,
    split_part,
    struct,
    substr,
    when,
)

# The Unicode White_Space characters; by default, Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Boilerplate headings above a description, and the markers that start its translation.
DESCRIPTION_HEADING = (
    r"\AOmschrijving(?:\r?\n|\z)(?:English translation below(?:\r?\n|\z))?"
)
TRANSLATION_MARKER = r"\*English\*|(?<![^\n])--"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null. Avoids `nullif`, which evaluates its input twice inside a conditional."""
    return get(array_remove(array(text), ""), 0)


def clean_text(text: Column | str, default: str | None = None) -> Column:
    """Return the trimmed text, or `default` if it is null or blank."""
    cleaned = null_if_empty(trimmed(text))
    return cleaned if default is None else ifnull(cleaned, lit(default))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return ifnull(rlike(text, lit(r"(?U)\S")), lit(False))


def compact(text: Column | str) -> Column:
    """Remove all whitespace; null if the result is empty."""
    return null_if_empty(regexp_replace(text, r"(?U)\s+", ""))


def first_non_blank(*texts: Column | str) -> Column:
    """Return the first non-blank value, trimmed."""
    return coalesce(*map(clean_text, texts))


def has_token(text: Column | str, token: str) -> Column:
    """Check whether a whitespace-separated list, such as a class attribute, contains an exact match for `token`."""
    return array_contains(split(text, r"(?U)\s+"), token)


def cut_text(text: Column, prefix: Column, delimiter: Column) -> Column:
    """Strip `prefix`, truncate at the first `delimiter` and trim. A null prefix or delimiter is ignored."""
    text = trimmed(text)
    prefix_length = when(text.startswith(prefix), length(prefix)).otherwise(0)
    remainder = substr(text, prefix_length + 1)
    return clean_text(split_part(remainder, ifnull(delimiter, lit("")), lit(1)))


def clean_description(text: Column | str) -> Column:
    """Strip headings and any translation. Return a struct of `description` and `was_cut` (translation removed)."""
    parts = split(
        regexp_replace(trimmed(text), DESCRIPTION_HEADING, ""), TRANSLATION_MARKER, 2
    )
    return struct(
        clean_text(get(parts, 0)).alias("description"),
        get(parts, 1).isNotNull().alias("was_cut"),
    )
