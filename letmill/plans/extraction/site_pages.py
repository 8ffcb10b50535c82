"""Jobs that apply site rules to index and detail pages and report rule coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    ifnull,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
)

from letmill.functions.text import clean_text, has_text, null_if_empty, trimmed
from letmill.functions.urls import serialize_photos
from letmill.operators.fields import layout_literal
from letmill.operators.html import extract_features, extract_items
from letmill.operators.index_pages import parse_index_pages
from letmill.operators.responses import FETCH_ORDER, PAGE_KEY, get_earliest_pages
from letmill.plans.inputs import read_accepted, read_next_links
from letmill.plans.sites.candidates import DETAIL_COLUMNS, extract_typed_details
from letmill.plans.sites.layouts import LAYOUTS
from letmill.schemas import CRAWL_KEY
from letmill.sources.rules import LayoutRules, read_rules, group_rules_by_layout
from letmill.workspace import ensure_min_parallelism


def _read_detail_responses(
    spark: SparkSession, data_dir: str, rules: LayoutRules
) -> DataFrame:
    return ensure_min_parallelism(
        read_accepted(spark, data_dir, "detail", list(rules)).select(
            *PAGE_KEY, *FETCH_ORDER, "layout", "body"
        )
    )


def _rules_for_layout(rules: LayoutRules, fields_ddl: str) -> Column:
    """Return the rules for the row's layout as an ordered array of structs with the given fields."""
    rule_dicts = {
        layout: [rule._asdict() for rule in layout_rules]
        for layout, layout_rules in rules.items()
    }
    return layout_literal(rule_dicts, f"array<struct<{fields_ddl}>>")


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each index page's cards in page order. A page without cards yields one row with `pos` 0."""
    pages = parse_index_pages(
        read_accepted(spark, data_dir, "index"), read_rules(spark, data_dir)
    )
    cards = pages.select("*", posexplode_outer("cards").alias("place", "card"))
    card_exprs = ["card.link AS detail_url", "card.badge AS status_raw"]
    return cards.selectExpr(
        "response_id", "ifnull(place + 1, 0) AS pos", *PAGE_KEY, *card_exprs, "unequal"
    )


def extract_next_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first next link as an absolute URL from each index page that has one."""
    return (
        read_next_links(spark, data_dir)
        .filter("next_url IS NOT NULL")
        .select("response_id", *PAGE_KEY, "next_url")
    )


def _evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detail page and layout rule, with the trimmed, non-blank matches in `texts`."""
    rules = group_rules_by_layout(read_rules(spark, data_dir), "detail")
    responses = _read_detail_responses(spark, data_dir, rules)
    texts = transform(
        "items", lambda items: array_remove(transform(items, trimmed), "")
    )
    pages = get_earliest_pages(
        extract_items(responses, rules).withColumn("items", texts)
    )
    rule_matches = inline(
        arrays_zip(_rules_for_layout(rules, "rule_id: bigint, field: string"), "items")
    )
    return pages.select(
        "response_id", *CRAWL_KEY, "layout", rule_matches.alias("rule", "texts")
    )


def extract_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text each rule matches on each detail page, before priorities and parsers are applied."""
    return _evaluate_rules(spark, data_dir).select(
        "response_id",
        "rule.rule_id",
        *CRAWL_KEY,
        "rule.field",
        size("texts").alias("item_count"),
        null_if_empty(array_join("texts", "\n")).alias("raw_value"),
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from every detail page, including rented and unlinked ones.

    `unreadable` lists the numeric fields that could not be parsed.
    """
    details = extract_typed_details(
        read_accepted(spark, data_dir),
        read_rules(spark, data_dir),
        list(LAYOUTS.values()),
    )
    pages = get_earliest_pages(details.withColumnRenamed("page_url", "url"))
    serialized_cols = {
        "photos": serialize_photos("photos"),
        "unreadable": array_join("unreadable", ","),
    }
    return pages.withColumns(serialized_cols).select(
        "response_id", *PAGE_KEY, "layout", *DETAIL_COLUMNS, "unreadable"
    )


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pages with matching text per source and detail rule, to find rules broken by a redesign."""
    return (
        _evaluate_rules(spark, data_dir)
        .select(
            "source",
            "rule.rule_id",
            "layout",
            "rule.field",
            (size("texts") > 0).alias("hit"),
        )
        .groupBy("source", "rule_id", "layout", "field")
        .agg(count("*").alias("page_count"), count_if("hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("page_count"))
    )


def extract_labeled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract label-value pairs from detail page feature lists, and flag those mapped by a rule."""
    label_rules = [
        rule
        for rule in read_rules(spark, data_dir)
        if (rule.label_is, rule.label_has) != (None, None)
    ]
    rules = group_rules_by_layout(label_rules, "detail")
    pages = get_earliest_pages(
        extract_features(_read_detail_responses(spark, data_dir, rules), rules)
    )
    features = F.filter(
        "features",
        lambda feature: has_text(feature["label"]) & exists(feature["items"], has_text),
    )
    label = col("feature.label")
    is_mapped = exists(
        _rules_for_layout(rules, "label_is: string, label_has: string"),
        lambda rule: ifnull(
            (label == rule["label_is"]) | label.contains(rule["label_has"]), lit(False)
        ),
    )
    return pages.select(
        "response_id",
        *CRAWL_KEY,
        "layout",
        posexplode(features).alias("place", "feature"),
    ).select(
        "response_id",
        (col("place") + 1).alias("pos"),
        *CRAWL_KEY,
        "layout",
        trimmed(label).alias("label"),
        clean_text(get(F.filter("feature.items", has_text), 0)).alias("value"),
        is_mapped.alias("is_mapped"),
    )


def unmapped_feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and sources for each feature label that is not yet mapped by a rule."""
    unmapped = extract_labeled_values(spark, data_dir).filter("NOT is_mapped")
    return (
        unmapped.groupBy("layout", "label", "source")
        .agg(count_distinct("response_id").alias("pages"))
        .groupBy("layout", "label")
        .agg(F.sum("pages").alias("page_count"), count("*").alias("source_count"))
    )
