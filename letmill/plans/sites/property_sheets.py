"""Extract property sheets (29 untyped fields per home) from sites with numbered index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    explode,
    lit,
    size,
    when,
)

from letmill.functions.urls import is_allowed_domain
from letmill.operators.chains import follow_next_links
from letmill.operators.fields import extract_fields
from letmill.operators.index_pages import (
    build_page_url,
    parse_page_number,
    parse_index_pages,
)
from letmill.operators.responses import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_accepted_responses,
    get_earliest_pages,
)
from letmill.schemas import CRAWL_KEY, SHEET_FIELDS
from letmill.sources.exports import write_csv_by_source
from letmill.sources.rules import Rule, read_rules, group_rules_by_layout
from letmill.sources.sheets import MISSING_VALUE
from letmill.sources.tables import read_table
from letmill.workspace import materialize, resolve_output_folder

SITE_LAYOUT = "script_pager"
SHEET_LAYOUT = "property_sheet"
SHEET_COLUMNS = {**dict.fromkeys(SHEET_FIELDS, "string"), "images": "array<string>"}
NO_DEFAULT_FIELDS = ("street", "house_number", "zipcode", "place", "images")


def _links_before_first_let(index_responses: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the detail links before the first card marked as rented, since these sites list rented homes last."""
    first_rented_pos = array_position("cards.marked", True)
    pages = parse_index_pages(index_responses, rules, [SITE_LAYOUT]).select(
        *PAGE_KEY,
        "allowed_domain",
        (col("url") == build_page_url(lit(1))).alias("is_start"),
        when(
            (size("cards") > 0) & (first_rented_pos == 0),
            build_page_url(parse_page_number() + 1),
        ).alias("next_url"),
        when(first_rented_pos > 0, F.slice("cards.link", 1, first_rented_pos - 1))
        .otherwise(col("cards.link"))
        .alias("links"),
    )
    links = follow_next_links(materialize(pages)).select(
        *CRAWL_KEY, "allowed_domain", explode("links").alias("url")
    )
    return (
        links.filter(is_allowed_domain("url", "allowed_domain"))
        .select(*PAGE_KEY)
        .distinct()
    )


def property_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw details of each crawl's homes before the first rented one, and write them to `sheets` as CSV."""
    rules = read_rules(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    sources = read_table(spark, data_dir, "sources").filter(
        col("layout") == SITE_LAYOUT
    )

    links = _links_before_first_let(
        filter_accepted_responses(responses, sources, "index"), rules
    )
    sheet_rules = {
        SITE_LAYOUT: group_rules_by_layout(rules, "detail").get(SHEET_LAYOUT, [])
    }
    details = filter_accepted_responses(responses, sources, "detail").select(
        *PAGE_KEY, *FETCH_ORDER, "layout", "final_url", "body"
    )
    sheets = materialize(
        get_earliest_pages(extract_fields(details, sheet_rules, SHEET_COLUMNS))
        .join(links, PAGE_KEY, "left_semi")
        .fillna(
            MISSING_VALUE,
            [name for name in SHEET_FIELDS if name not in NO_DEFAULT_FIELDS],
        )
        .select(*PAGE_KEY, *SHEET_FIELDS)
    )

    export_df = sheets.drop("crawl_id", "url").withColumn(
        "images", concat_ws(",", "images")
    )
    write_csv_by_source(
        export_df,
        f"{resolve_output_folder(spark, out_dir, 'property_details')}/sheets",
        sources,
    )
    return sheets
