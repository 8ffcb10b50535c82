"""Process individual responses: extract typed fields, apply layout filters and collect validation errors.

Each response is processed independently, so batch and streaming jobs share this module. A candidate is a
potential listing with its lineage (`response_id`, `page_url`, `pos`) and validation errors (`faults`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    col,
    concat,
    expr,
    ifnull,
    isnull,
    lit,
    when,
)

from letmill.functions.dates import parse_numeric_date
from letmill.functions.status import AVAILABLE
from letmill.functions.urls import serialize_photos
from letmill.operators.feeds import (
    flatten_records,
    passes,
    get_record_paths,
    explode_records,
)
from letmill.operators.fields import extract_fields
from letmill.operators.responses import FETCH_ORDER
from letmill.operators.rows import with_column_evaluated_once, names_where, switch
from letmill.plans.sites.layouts import (
    FeedLayout,
    Layout,
    PageLayout,
    has_layout,
    passes_layout_filter,
    names,
)
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS, LISTING_FIELDS, NETHERLANDS
from letmill.sources.rules import FeedFilter, Rule, group_rules_by_layout

NOT_JSON = "not_json"
UNEQUAL_LISTS = "unequal_lists"

LINEAGE_COLUMNS = [*CRAWL_KEY, *FETCH_ORDER, "page_url"]

# Columns that rules can populate: listing fields, plus helper columns used only for filters and URLs.
HOME_COLUMNS = {
    name: sql_type
    for name, sql_type in LISTING_FIELDS.items()
    if name not in ("id", "url", "status", "available_date", "countryid")
}
DETAIL_COLUMNS = {**HOME_COLUMNS, **dict.fromkeys(["status", "badge"], "string")}
RECORD_HELPER_COLUMNS = dict.fromkeys(["id", "url", "badge", "offer", "slug"], "string")
RECORD_COLUMNS = {**HOME_COLUMNS, **RECORD_HELPER_COLUMNS}


def _select_bodies(
    responses: DataFrame, kind: str, layouts: Sequence[Layout], *extra_columns: str
) -> DataFrame:
    filtered = responses.filter(
        (col("kind") == kind) & has_layout(layouts)
    ).withColumnRenamed("url", "page_url")
    return filtered.select(
        *LINEAGE_COLUMNS, "layout", "final_url", "body", *extra_columns
    )


def extract_typed_details(
    accepted_responses: DataFrame,
    rules: list[Rule],
    layouts: Sequence[Layout],
    columns: Mapping[str, str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Extract one row of typed `columns` per accepted detail response for the given layouts."""
    detail_rules = group_rules_by_layout(rules, "detail", columns, names(layouts))
    return extract_fields(
        _select_bodies(accepted_responses, "detail", layouts), detail_rules, columns
    )


def wanted_records(
    accepted_responses: DataFrame,
    rules: list[Rule],
    layouts: Sequence[FeedLayout],
    filter_sets: Mapping[str, list[FeedFilter]],
    columns: Mapping[str, str] = RECORD_COLUMNS,
    every_body: bool = False,
) -> DataFrame:
    """Return the typed feed records that pass their layout's filters, plus one row per invalid JSON body.

    With `every_body`, the first row of each body is always retained, and `is_wanted` is false for
    rows that would otherwise be filtered out.
    """
    paths = get_record_paths(
        group_rules_by_layout(rules, "feed", ["record"], names(layouts))
    )
    records = explode_records(
        _select_bodies(accepted_responses, "feed", layouts, "host"), paths
    )
    is_malformed = ~col("is_json")
    should_keep = col("is_wanted") | (lit(every_body) & (col("pos") <= 1))

    filter_by_layout = {
        layout.name: passes(col("record"), filter_sets.get(layout.filter_set, []))
        for layout in layouts
        if layout.filter_set
    }
    is_wanted = is_malformed | (
        (col("pos") > 0) & switch("layout", filter_by_layout, lit(True))
    )
    records = with_column_evaluated_once(records, "is_wanted", is_wanted).filter(
        should_keep
    )
    records = flatten_records(
        records, group_rules_by_layout(rules, "feed", columns, names(layouts)), columns
    )

    url_by_layout = {
        layout.name: layout.builds_url() for layout in layouts if layout.builds_url
    }
    records = records.withColumn(
        "is_wanted", col("is_wanted") & (is_malformed | passes_layout_filter(layouts))
    ).filter(should_keep)
    records = records.withColumn("url", switch("layout", url_by_layout, col("url")))
    return records.drop(
        "host",
        "final_url",
        "badge",
        "offer",
        "slug",
        *([] if every_body else ["is_wanted"]),
    )


def to_detail_struct(details: DataFrame) -> DataFrame:
    """Pack each typed detail page into a `detail` struct, keyed by crawl and request `url`."""
    return details.selectExpr(
        *CRAWL_KEY,
        "page_url AS url",
        "struct(* EXCEPT (source, crawl_id, page_url)) AS detail",
    )


def fill_from_detail(records: DataFrame) -> DataFrame:
    """Fill each record's null fields from its `detail` struct and merge their numeric parse errors (`unreadable`)."""
    shared_columns = [
        name for name in records.schema["detail"].dataType.names if name in HOME_COLUMNS
    ]
    merged_columns = {
        name: expr(f"coalesce(`{name}`, detail.`{name}`)") for name in shared_columns
    }
    merged_columns["unreadable"] = array_union(
        "unreadable", ifnull("detail.unreadable", array())
    )
    return records.withColumns(merged_columns)


def _validation_errors(*required_fields: str) -> Column:
    """List missing required fields and unparseable numeric fields. Price is exempt, as rent on request is common."""
    missing_fields = names_where({name: isnull(name) for name in required_fields})
    return concat(missing_fields, array_remove("unreadable", "price"))


def _conform_candidates(df: DataFrame, **columns: Column) -> DataFrame:
    derived_columns = {
        "photos": serialize_photos("photos"),
        "available_date": parse_numeric_date("availablefromdate"),
        "countryid": lit(NETHERLANDS),
    }
    return df.withColumns(derived_columns | columns).selectExpr(
        *LINEAGE_COLUMNS, "pos", *LISTING_FIELDS, "faults"
    )


def build_page_candidates(
    details: DataFrame, layouts: Sequence[PageLayout]
) -> DataFrame:
    """Build candidates from the typed detail pages that pass their layout's filter, keyed by URL after redirects."""
    filtered = details.fillna({"status": AVAILABLE}).filter(
        passes_layout_filter(layouts)
    )
    url = col("final_url")
    return _conform_candidates(
        filtered, id=url, url=url, pos=lit(0), faults=_validation_errors("title")
    )


def build_record_candidates(records: DataFrame) -> DataFrame:
    """Build candidates from filtered feed records."""
    errors = when(col("is_json"), _validation_errors("id", "url")).otherwise(
        array(lit(NOT_JSON))
    )
    return _conform_candidates(records, status=lit(AVAILABLE), faults=errors)


def build_unequal_list_candidates(index_pages: DataFrame) -> DataFrame:
    """Build candidates without listing fields for index pages whose links and badges cannot be paired."""
    mismatched_pages = index_pages.filter("unequal").withColumnRenamed(
        "url", "page_url"
    )
    return mismatched_pages.selectExpr(
        *LINEAGE_COLUMNS, "0 AS pos", f"array('{UNEQUAL_LISTS}') AS faults"
    )


def split_rejects(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into valid rows and rejects, with one reject row per validation error."""
    rejects = candidates.selectExpr(
        "response_id", "pos", "explode(faults) AS reason", *CRAWL_KEY, "page_url AS url"
    )
    return (
        candidates.filter("size(faults) = 0").selectExpr(
            *FETCH_ORDER, "pos", *LISTING_COLUMNS
        ),
        rejects,
    )
