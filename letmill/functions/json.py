"""Parse and query loosely typed JSON using native Spark variants."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    flatten,
    get,
    ifnull,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRING_OR_NUMBER = (
    r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)'
)
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>(.*?)(?:</script|\z)"
_PATH_STEP = re.compile(r"(\[\d+\])|([^.\[]+)")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON, keeping the last value. Spark only sets this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(body: Column | str) -> Column:
    """Parse the body as a variant; null unless the entire body is valid JSON.

    Numbers are preserved verbatim as strings, since feeds mix both types in the same field. Spark stops
    parsing after the first value, so a sentinel is appended to detect trailing content.
    """
    quoted_json = regexp_replace(body, _STRING_OR_NUMBER, '"$1$2"')
    parsed = try_parse_json(concat(lit("["), quoted_json, lit(",0]"))).try_cast(
        "array<variant>"
    )

    def is_fully_parsed(values: Column) -> Column:
        return (size(values) == 2) & (schema_of_variant(get(values, 1)) == "BIGINT")

    return get(get(F.filter(array(parsed), is_fully_parsed), 0), 0)


def _key_path(key: str) -> str:
    return f"['{key}']" if '"' in key else f'["{key}"]'


def _variant_path(path: str) -> str:
    return "$" + "".join(
        index or _key_path(key) for index, key in _PATH_STEP.findall(path)
    )


def extract_json_nodes(node: Column, path: str) -> Column:
    """Return the variants at a path such as `values[*].data` or `type[0]`; a missing path yields no non-null values."""
    prefix, wildcard, suffix = path.partition("[*]")
    if not wildcard:
        return array_repeat(try_variant_get(node, _variant_path(prefix), "variant"), 1)
    elements = try_variant_get(node, _variant_path(prefix), "array<variant>")
    if not suffix:
        return elements
    matches = F.filter(
        transform(elements, lambda element: extract_json_nodes(element, suffix)),
        isnotnull,
    )
    return F.filter(flatten(matches), isnotnull)


def scalar_text(node: Column) -> Column:
    """Cast a scalar from a parsed document to a string; null for objects, arrays and JSON null."""
    return when(
        schema_of_variant(node).isin("STRING", "BOOLEAN"), node.try_cast("string")
    )


def extract_json_value(record: Column, key: str) -> Column:
    """Return the record's scalar value for `key` as an untrimmed string."""
    return scalar_text(try_variant_get(record, "$" + _key_path(key), "variant"))


def json_items(nodes: Column) -> Column:
    """Return the scalars in `nodes` as strings, flattening array nodes by one level."""
    arrays = transform(
        nodes, lambda node: ifnull(node.try_cast("array<variant>"), array(node))
    )
    return F.filter(transform(flatten(arrays), scalar_text), isnotnull)


def extract_json_integer(document: Column, path: str) -> Column:
    """Return the value at `path` if it is a JSON integer, else null."""
    json_text = to_json(try_variant_get(document, _variant_path(path), "variant"))
    return json_text.try_cast("int")


def extract_script_json(html: Column | str, variable: str) -> Column:
    """Parse the first value assigned to `variable` in the page's scripts as a variant; null for malformed JSON."""
    assignment_pattern = rf"(?s)(?<![\w.$])\Q{variable}\E\s*=(?!=)(.*)"
    scripts = regexp_extract_all(html, lit(_COMMENT_OR_SCRIPT), 1)
    first_match = get(
        F.filter(scripts, lambda script: script.rlike(assignment_pattern)), 0
    )
    return try_parse_json(regexp_extract(first_match, assignment_pattern, 1))
