"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from letmill.operators.index_pages import parse_index_pages
from letmill.operators.responses import filter_accepted_responses
from letmill.sources.rules import read_rules
from letmill.sources.tables import read_table


def read_accepted(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    layouts: list[str] | None = None,
) -> DataFrame:
    """Read accepted responses with their source's columns, optionally filtered by `kind` and `layouts`."""
    sources = read_table(spark, data_dir, "sources")
    if layouts is not None:
        sources = sources.filter(col("layout").isin(layouts))
    return filter_accepted_responses(
        read_table(spark, data_dir, "responses"), sources, kind
    )


def read_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index pages of layouts that have a next-link rule, each with a nullable `next_url`."""
    rules = [
        rule
        for rule in read_rules(spark, data_dir)
        if (rule.kind, rule.field) == ("index", "next")
    ]
    return parse_index_pages(
        read_accepted(spark, data_dir, "index", [rule.layout for rule in rules]), rules
    )
