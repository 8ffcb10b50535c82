"""Parse raw items from both pages and feeds into typed columns using native Spark expressions.

The rules are embedded in the query plan as one literal and evaluated by one shared expression, so
the plan does not grow with the number of layouts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    exists,
    expr,
    from_json,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from letmill.functions import numbers
from letmill.functions.addresses import (
    split_postcode_city,
    split_street,
    split_title_city,
)
from letmill.functions.status import furnished_state, normalize_status
from letmill.functions.text import (
    clean_text,
    compact,
    cut_text,
    has_text,
    null_if_empty,
)
from letmill.functions.urls import absolute_url, absolute_urls, style_url
from letmill.operators.html import extract_items, render_html_items
from letmill.operators.rows import with_column_evaluated_once, names_where
from letmill.sources.rules import LayoutRules
from letmill.workspace import ensure_min_parallelism

# Rule schema used by the parsers: `slot` is the rule's index into `items`, and `whole` marks integer columns.
RULE_TYPE = """struct<slot: int, whole: boolean,
    field: string, parser: string, drop_prefix: string, cut_at: string, keyword: string>"""
_LIST_TYPE = "array<string>"


def typed_literal(value: object, sql_type: str) -> Column:
    """Convert Python lists and dicts to a single literal of the nested `sql_type`."""
    return from_json(lit(json.dumps(value)), sql_type)


def layout_literal(values: Mapping[str, object], sql_type: str) -> Column:
    """Look up the literal for the row's `layout`, returning null if there is none."""
    return try_element_at(
        typed_literal(values, f"map<string, {sql_type}>"), col("layout")
    )


def _group_rules_by_column(
    rules: LayoutRules, columns: Mapping[str, str]
) -> dict[str, dict[str, list[dict]]]:
    grouped_rules = defaultdict(lambda: defaultdict(list))
    for layout, layout_rules in rules.items():
        for slot, rule in reversed(list(enumerate(layout_rules))):
            if rule.field in columns:
                rule_spec = rule._asdict() | {
                    "slot": slot,
                    "whole": columns[rule.field] == "int",
                }
                grouped_rules[layout][rule.field].append(rule_spec)
    return grouped_rules


def rules_by_column(rules: LayoutRules, columns: Mapping[str, str]) -> Column:
    """Map each of `columns` to its rules for the row's `layout`, lowest priority first."""
    return layout_literal(
        _group_rules_by_column(rules, columns), f"map<string, array<{RULE_TYPE}>>"
    )


def _rules_in_column_order(rules: LayoutRules, columns: Mapping[str, str]) -> Column:
    """Like `rules_by_column`, but return an array in `columns` order to avoid Spark's linear map lookups."""
    ordered_rules = {
        layout: [column_rules.get(name) for name in columns]
        for layout, column_rules in _group_rules_by_column(rules, columns).items()
    }
    return layout_literal(ordered_rules, f"array<array<{RULE_TYPE}>>")


def apply_first_matching_rule(
    rules: Column, items: Column, parse: Callable[[Column, Column], Column]
) -> Column:
    """Call `parse` with the highest-priority rule that matched text and its items, or no items if none matched."""

    def update_match(acc: Column, rule: Column) -> Column:
        rule_items = get(items, rule["slot"])
        return when(
            exists(rule_items, has_text),
            struct(rule.alias("rule"), rule_items.alias("items")),
        ).otherwise(acc)

    empty_match = struct(
        get(rules, 0).alias("rule"), array().cast(_LIST_TYPE).alias("items")
    )
    return aggregate(
        rules,
        empty_match,
        update_match,
        lambda match: parse(match["rule"], match["items"]),
    )


def parse_value(rule: Column, items: Column) -> Column:
    """Apply a rule's parser to its items, returning a string. For numbers, an empty string means unparseable."""
    field = rule["field"]
    parser = rule["parser"]
    keyword = rule["keyword"]
    item = get(items, 0)
    lines = array_join(items, "\n")
    number = when(
        rule["whole"], numbers.extract_number_digits(item, whole=True)
    ).otherwise(numbers.extract_number_digits(item))

    def get_address_field(
        address: Column, default_field: str, *other_fields: str
    ) -> Column:
        value = address[default_field]
        for name in other_fields:
            value = when(field == name, address[name]).otherwise(value)
        return value

    text = when(parser == "lines", lines).otherwise(item)
    prefix = rule["drop_prefix"]
    cut_at = rule["cut_at"]
    text = when(prefix.isNull() & cut_at.isNull(), clean_text(text)).otherwise(
        cut_text(text, prefix, cut_at)
    )
    flag = (
        when(parser == "present", size(items) > 0)
        .when(parser == "equals", exists(items, lambda x: clean_text(x) == keyword))
        .otherwise(exists(items, lambda x: x.contains(keyword)))
    )
    return (
        when(parser.isin("text", "lines", "html"), text)
        .when(parser == "amount", numbers.extract_amount_digits(item))
        .when(parser == "count", numbers.extract_count_digits(item))
        .when(parser == "number", number)
        .when(parser == "nonzero", when(~number.rlike(r"\A-?[0.]+\z"), number))
        .when(parser == "year", numbers.extract_year_digits(item))
        .when(parser == "bedrooms", numbers.parse_bedrooms(item).cast("string"))
        .when(parser == "compact", compact(item))
        .when(parser == "status", normalize_status(item))
        .when(
            parser == "street",
            get_address_field(split_street(item), "street", "streetnr"),
        )
        .when(
            parser == "address",
            get_address_field(split_postcode_city(item), "city", "zipcode"),
        )
        .when(
            parser == "title_city",
            get_address_field(split_title_city(item), "city", "street", "streetnr"),
        )
        .when(parser == "url", absolute_url(clean_text(item), "final_url"))
        .when(parser == "furnished", furnished_state(lines))
        .when(
            parser.isin("present", "equals", "contains"), when(flag, "1").otherwise("0")
        )
    )


def parse_links(rule: Column, items: Column) -> Column:
    """Extract links from a rule's items and resolve them against the row's `final_url`."""
    links = when(rule["parser"] == "style_urls", transform(items, style_url)).otherwise(
        items
    )
    return absolute_urls(links, "final_url")


@cache
def _build_parse_expression() -> Column:
    """Build the expression that parses every column. It is cached because it is large and the same for all rules."""

    def parse_columns(
        rules_col: str, parse: Callable[[Column, Column], Column]
    ) -> Column:
        return transform(
            rules_col,
            lambda rules: apply_first_matching_rule(rules, col("items"), parse),
        )

    values = parse_columns("single_rules", parse_value)
    lists = parse_columns("list_rules", parse_links)
    return struct(values.alias("values"), lists.alias("lists"))


@cache
def _cast_parsed_value(place: int, sql_type: str) -> Column:
    if sql_type == _LIST_TYPE:
        return expr(f"get(parsed.lists, {place})")
    value = expr(f"nullif(get(parsed.values, {place}), '')")
    return value if sql_type == "string" else numbers.cast_digits(value, sql_type)


@cache
def _unparseable_columns(*singles: tuple[str, str]) -> Column:
    return names_where(
        {
            name: expr(f"get(parsed.values, {index}) IS NOT NULL")
            & isnull(_cast_parsed_value(index, sql_type))
            for index, (name, sql_type) in enumerate(singles)
            if sql_type != "string"
        }
    )


def parse_items(
    df: DataFrame, rules: LayoutRules, columns: Mapping[str, str]
) -> DataFrame:
    """Replace `items` with the typed `columns`, which are null where the row's `layout` has no rule.

    `unreadable` lists the numeric columns that are null because their text could not be parsed.
    Links are resolved against `final_url`.
    """
    list_columns = {
        name: sql_type for name, sql_type in columns.items() if sql_type == _LIST_TYPE
    }
    scalar_columns = {
        name: sql_type for name, sql_type in columns.items() if name not in list_columns
    }
    df = render_html_items(df, rules).withColumns(
        {
            "single_rules": _rules_in_column_order(rules, scalar_columns),
            "list_rules": _rules_in_column_order(rules, list_columns),
        }
    )
    column_indices = {
        name: index
        for group in (scalar_columns, list_columns)
        for index, name in enumerate(group)
    }
    typed_columns = {
        name: _cast_parsed_value(column_indices[name], sql_type)
        for name, sql_type in columns.items()
    }
    typed_columns["unreadable"] = _unparseable_columns(*scalar_columns.items())
    # A projection inlines the rule literals, whereas a generator would copy them into every row.
    df = df.withColumn("parsed", _build_parse_expression()).drop(
        "items", "single_rules", "list_rules"
    )
    df = with_column_evaluated_once(df, "parsed", col("parsed"))
    return df.withColumns(typed_columns).drop("parsed")


def extract_fields(
    responses: DataFrame, rules: LayoutRules, columns: Mapping[str, str]
) -> DataFrame:
    """Replace the HTML `body` with the typed `columns` extracted by the rules for the row's `layout`."""
    return parse_items(
        extract_items(ensure_min_parallelism(responses), rules), rules, columns
    )
