"""Site rules and feed filters: the manually maintained configuration for field extraction."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Row, SparkSession

from letmill.sources.tables import read_table

# Configuration is embedded in the query plan. Larger tables are rejected rather than truncated.
MAX_CONFIGURATION_ROWS = 20_000

EXTRACTION_MODES = set("text deep visible sibling parent json node".split())
PARSERS = set(
    "text lines html compact status amount count year number nonzero bedrooms street address title_city "
    "url urls style_urls present equals contains furnished none".split()
)


class Rule(NamedTuple):
    """A rule for locating and parsing one field, for a given layout and page kind."""

    rule_id: int
    layout: str
    kind: str
    field: str
    priority: int
    locator: str
    label_is: str | None = None
    label_has: str | None = None
    nth: int | None = None
    take: str = "text"
    parser: str = "text"
    drop_prefix: str | None = None
    cut_at: str | None = None
    keyword: str | None = None


class FeedFilter(NamedTuple):
    """A predicate on one field of a feed record."""

    field: str
    op: str
    operands: tuple[str | None, ...]


# Extraction rules for a page, keyed by its source's layout.
LayoutRules = dict[str, list[Rule]]


def group_rules_by_layout(
    rules: Iterable[Rule],
    kind: str,
    fields: Collection[str] | None = None,
    layouts: Collection[str] | None = None,
) -> LayoutRules:
    """Group the rules for one page kind by layout, in priority order, optionally filtering by field and layout."""
    rules_by_layout = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (rule.priority, rule.rule_id)):
        matches_filters = (fields is None or rule.field in fields) and (
            layouts is None or rule.layout in layouts
        )
        if matches_filters and rule.kind == kind:
            rules_by_layout[rule.layout].append(rule)
    return dict(rules_by_layout)


def _read_config_rows(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    rows = read_table(spark, data_dir, name).take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(f"{name} has more than {MAX_CONFIGURATION_ROWS} rows")
    return rows


def validate_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules as a list, raising on an unknown `take` or `parser`, which would only produce nulls."""
    rules = list(rules)
    for rule in rules:
        if rule.parser not in PARSERS or not (
            rule.take in EXTRACTION_MODES or rule.take.startswith("@")
        ):
            raise ValueError(
                f"Rule {rule.rule_id} has an unknown take or parser: {rule.take!r}, {rule.parser!r}"
            )
    return rules


def read_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Read and validate all rules in the `site_rules` table."""
    return validate_rules(
        Rule(**row.asDict()) for row in _read_config_rows(spark, data_dir, "site_rules")
    )


def read_filter_sets(spark: SparkSession, data_dir: str) -> dict[str, list[FeedFilter]]:
    """Read the `feed_filters` table and return the distinct filters, keyed by filter set name."""
    filter_sets = defaultdict(list)
    for row in _read_config_rows(spark, data_dir, "feed_filters"):
        filter_sets[row.filter_set].append(
            FeedFilter(row.field, row.op.upper(), tuple(row.operands))
        )
    return {name: list(dict.fromkeys(filters)) for name, filters in filter_sets.items()}
