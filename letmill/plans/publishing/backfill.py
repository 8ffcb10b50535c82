"""Backfill the listings affected by an extraction rule change by reprocessing stored pages.

Rules are defined per layout, so the `listings` and `quarantine` tables are partitioned by layout,
and a backfill reprocesses and overwrites only the partitions whose rules changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, isnull, when

from letmill.operators.rows import names_where, skew_join
from letmill.plans.sites.harvest import Harvest
from letmill.plans.sites.layouts import LAYOUTS, Layout, has_layout
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS, to_ddl
from letmill.sources.partitions import read_or_empty, replace_partitions
from letmill.sources.rules import Rule, validate_rules, read_rules
from letmill.workspace import exists, resolve_output_folder, materialize_as_parquet

_LISTING_KEY = [*CRAWL_KEY, "id"]
_COMPARED_FIELDS = [name for name in LISTING_COLUMNS if name not in _LISTING_KEY]


def write_harvest(
    harvest: Harvest, out_dir: str, excluded_layouts: Iterable[Layout] = ()
) -> None:
    """Overwrite the `listings` and `quarantine` partitions for the harvest's layouts, except `excluded_layouts`."""
    layouts = harvest.sources.filter(~has_layout(excluded_layouts)).select(
        "source", "layout"
    )
    for table_name, df in (
        ("quarantine", harvest.rejects),
        ("listings", harvest.listings),
    ):
        replace_partitions(
            skew_join(df, layouts, ["source"]),
            f"{out_dir}/{table_name}",
            "layout",
            covering=layouts,
        )


def _diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.selectExpr(*_LISTING_KEY, "struct(*) AS old").join(
        new.selectExpr(*_LISTING_KEY, "struct(*) AS new"), _LISTING_KEY, "full"
    )
    changed_fields = array_join(
        names_where(
            {name: expr(f"NOT old.{name} <=> new.{name}") for name in _COMPARED_FIELDS}
        ),
        ",",
    )
    joined = joined.withColumn(
        "changed_fields",
        when(isnull("old") | isnull("new"), "").otherwise(changed_fields),
    )
    change = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        WHEN changed_fields = '' THEN 'same' ELSE 'changed' END"""
    return joined.selectExpr(
        *_LISTING_KEY, f"{change} AS change", "changed_fields", "new"
    )


def _find_affected_layouts(old: list[Rule], new: list[Rule]) -> list[Layout]:
    layout_names = {rule.layout for rule in set(old) ^ set(new)}
    return [layout for name, layout in LAYOUTS.items() if name in layout_names]


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    old: list[Rule],
    new: list[Rule],
    before: DataFrame | None = None,
) -> DataFrame:
    """Reprocess the listings in `out_dir` that are affected by the change from the `old` rules to the `new` ones.

    Returns every listing in either version with its new fields, its `change` (added, removed, changed
    or same) and its `changed_fields`. The diff baseline is `before` if given, otherwise the stored table.
    """
    layouts = _find_affected_layouts(old, new)
    existing = read_or_empty(
        spark, f"{out_dir}/listings", to_ddl({**LISTING_COLUMNS, "layout": "string"})
    )
    no_change_exprs = ["'same' AS change", "'' AS changed_fields"]
    unaffected = existing.filter(~has_layout(layouts)).selectExpr(
        *_LISTING_KEY, *no_change_exprs, *_COMPARED_FIELDS
    )
    if not layouts:
        return unaffected
    harvest = Harvest.of_tables(spark, data_dir, layouts, rules=new)
    if before is None:
        before = existing.filter(has_layout(layouts))
    else:
        before = skew_join(
            before, harvest.sources.select("source"), ["source"], "left_semi"
        )
    report = materialize_as_parquet(_diff_listings(before, harvest.listings))
    write_harvest(harvest, out_dir)
    new_fields = (f"new.{name}" for name in _COMPARED_FIELDS)
    return unaffected.unionByName(
        report.select(*_LISTING_KEY, "change", "changed_fields", *new_fields)
    )


def read_deposits_and_years(rules: list[Rule]) -> list[Rule]:
    """Apply an example change: drop one layout's area fallback and add deposit and construction year rules."""
    fallback_key = ("price_cell", "livingsurface", 2)
    max_id = max((rule.rule_id for rule in rules), default=0)
    make_label_rule = partial(Rule, kind="detail", priority=1, take="sibling")
    return [
        *(
            rule
            for rule in rules
            if (rule.layout, rule.field, rule.priority) != fallback_key
        ),
        make_label_rule(
            max_id + 1,
            "price_cell",
            field="deposit",
            locator="td",
            label_is="Borg:",
            parser="amount",
        ),
        make_label_rule(
            max_id + 2,
            "house_slider",
            field="construction_year",
            locator="strong",
            label_is="Bouwjaar:",
            parser="year",
        ),
    ]


def backfill_rule_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    change: Callable[[list[Rule]], Iterable[Rule]] = read_deposits_and_years,
    shown: Iterable[str] = ("deposit", "construction_year", "livingsurface"),
) -> DataFrame:
    """Write the listings of all crawls, `backfill` them with the rules returned by `change`, and report the diff.

    A rerun returns the same report. It applies the old rules to the affected layouts only for comparison,
    so an interruption never leaves a published listing reverted.
    """
    output_dir = resolve_output_folder(spark, out_dir, "backfill_rule_changes")
    old = read_rules(spark, data_dir)
    new = validate_rules(change(list(old)))
    harvest = Harvest.of_tables(spark, data_dir, rules=old)
    affected_layouts = _find_affected_layouts(old, new)
    write_harvest(
        harvest,
        output_dir,
        affected_layouts if exists(spark, f"{output_dir}/listings") else (),
    )
    report = backfill(
        spark,
        data_dir,
        output_dir,
        old,
        new,
        before=harvest.listings_of(affected_layouts),
    )
    return report.select(*_LISTING_KEY, "change", "changed_fields", *shown)
