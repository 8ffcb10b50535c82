"""Explode JSON feeds into records, filter them and flatten them into typed columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    ifnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from letmill.functions.json import (
    allow_repeated_keys,
    json_items,
    extract_json_nodes,
    extract_json_value,
    parse_document,
)
from letmill.functions.numbers import parse_number
from letmill.operators.fields import parse_items
from letmill.operators.rows import with_column_evaluated_once, switch
from letmill.sources.rules import FeedFilter, LayoutRules

# Query parameter holding the 0-based page number of a paginated feed.
FEED_PAGE_PARAMETER = "pageNumber"


def get_record_paths(record_rules: LayoutRules) -> dict[str, list[str]]:
    """Return the JSON paths of each layout's record rules, in priority order."""
    return {
        layout: [rule.locator for rule in rules]
        for layout, rules in record_rules.items()
    }


def _first_nonempty_records(document: Column, paths: list[str]) -> Column:
    *preferred, fallback = (extract_json_nodes(document, path) for path in paths)
    return coalesce(
        *(when(size(records) > 0, records) for records in preferred), fallback
    )


def explode_records(feeds: DataFrame, paths: Mapping[str, list[str]]) -> DataFrame:
    """Explode `body` into one row per variant `record`, with its 1-based position as `pos`.

    A body without records yields one row with `pos` 0; `is_json` distinguishes empty feeds from invalid JSON.
    """
    allow_repeated_keys(feeds.sparkSession)
    document = col("document")
    records_by_layout = {
        layout: _first_nonempty_records(document, layout_paths)
        for layout, layout_paths in paths.items()
    }
    records = switch("layout", records_by_layout, lit(None).cast("array<variant>"))
    return (
        with_column_evaluated_once(feeds, "document", parse_document("body"))
        .withColumn("is_json", document.isNotNull())
        .select("*", posexplode_outer(records).alias("place", "record"))
        .selectExpr("* EXCEPT (body, document, place)", "ifnull(place + 1, 0) AS pos")
    )


def flatten_records(
    records: DataFrame, rules: LayoutRules, columns: Mapping[str, str]
) -> DataFrame:
    """Replace `record` with the typed `columns` extracted by the rules for the row's `layout`."""
    record = col("record")
    nodes_by_layout = {
        layout: array(
            *(extract_json_nodes(record, rule.locator) for rule in layout_rules)
        )
        for layout, layout_rules in rules.items()
    }
    nodes = switch("layout", nodes_by_layout, array().cast("array<array<variant>>"))
    return parse_items(
        with_column_evaluated_once(records, "items", transform(nodes, json_items)).drop(
            "record"
        ),
        rules,
        columns,
    )


def _matches_condition(record: Column, condition: FeedFilter) -> Column:
    value = extract_json_value(record, condition.field)
    operands = condition.operands
    op = condition.op.upper()
    if op == "GTE" and operands:
        return ifnull(parse_number(value) >= parse_number(lit(operands[0])), lit(False))
    in_operands = ifnull(value.isin(list(operands)), lit(False))
    return {"EQ": in_operands, "NE": ~in_operands, "NIN": ~in_operands}.get(
        op, lit(False)
    )


def passes(record: Column, filters: Iterable[FeedFilter]) -> Column:
    """Return whether a record matches all filters.

    `EQ` compares untrimmed text, `NE` and `NIN` also match missing values, and `GTE` requires a
    number. Unknown operators never match.
    """
    return reduce(
        and_,
        (_matches_condition(record, condition) for condition in filters),
        lit(True),
    )
