"""Infer a site's extraction rules from the pages of homes with known field values.

Every selector on a page is evaluated with every candidate parser for a field. The selector and parser
that extract the known value on the most pages of a source become its suggested rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lower,
    posexplode,
    regexp_replace,
    substring_index,
    transform,
    translate,
    when,
)

from letmill.functions.numbers import parse_number
from letmill.functions.text import WHITE_SPACE, compact, null_if_empty
from letmill.functions.urls import serialize_photos
from letmill.operators.archive import ARRIVAL_ORDER
from letmill.operators.fields import RULE_TYPE, typed_literal, parse_links, parse_value
from letmill.operators.html import extract_places
from letmill.operators.responses import FETCH_ORDER, filter_accepted_responses
from letmill.operators.rows import (
    with_column_evaluated_once,
    first_per_key,
    last_per_key,
    skew_join,
)
from letmill.sources.tables import read_table
from letmill.workspace import materialize, ensure_min_parallelism

MIN_ACCURACY = 0.6

# Candidate parsers for each field, simplest first.
CANDIDATE_PARSERS = {
    **dict.fromkeys(
        ["title", "propertytype", "construction_type", "energylabel"], ["text"]
    ),
    **dict.fromkeys(["furnishedstate", "availablefromdate"], ["text"]),
    "description": ["lines"],
    "photos": ["urls", "style_urls"],
    **dict.fromkeys(["street", "streetnr"], ["text", "street", "title_city"]),
    "zipcode": ["compact", "address"],
    "city": ["text", "address", "title_city"],
    **dict.fromkeys(
        ["price", "deposit", "servicecosts", "livingsurface", "totalvolume"], ["amount"]
    ),
    **dict.fromkeys(["rooms", "bathrooms", "totalfloors"], ["count"]),
    "bedrooms": ["count", "bedrooms"],
    "construction_year": ["year"],
    **dict.fromkeys(["lat", "lon"], ["number"]),
}
_HOME_URL_KEY = ["source", "final_url"]
_SELECTOR_COLUMNS = ["locator", "label_is", "take"]


def _normalize_for_matching(text: Column | str) -> Column:
    return lower(translate(text, WHITE_SPACE + ".,", ""))


def _to_search_substring(value: Column) -> Column:
    """Normalize a value for substring search, dropping all-zero decimals and all but the last URL segment."""
    return null_if_empty(
        _normalize_for_matching(
            regexp_replace(substring_index(value, "/", -1), r"\.0+\z", "")
        )
    )


def _get_known_values(archive: DataFrame) -> DataFrame:
    """Return an array of `known` fields and their latest values per source and URL."""
    homes = last_per_key(
        archive.selectExpr(
            "source", "url AS final_url", *ARRIVAL_ORDER, *CANDIDATE_PARSERS
        ),
        _HOME_URL_KEY,
        ARRIVAL_ORDER,
    )
    structs_sql = ", ".join(
        f"struct('{field}' AS field, cast({field} AS string) AS value)"
        for field in CANDIDATE_PARSERS
    )
    known_values = transform(
        expr(f"array({structs_sql})"),
        lambda entry: entry.withField("trace", _to_search_substring(entry["value"])),
    )
    known_values = F.filter(known_values, lambda entry: entry["trace"].isNotNull())
    return homes.withColumn("photos", serialize_photos("photos")).select(
        *_HOME_URL_KEY, known_values.alias("known")
    )


def _find_correct_extractions(pages: DataFrame) -> DataFrame:
    """Return one row per page, selector and parser that extracts a known value.

    Only text that contains the value's search substring (`trace`) is parsed.
    """
    selections = pages.select("response_id", *_HOME_URL_KEY, "known", inline("places"))
    selections = with_column_evaluated_once(
        selections, "text", _normalize_for_matching(array_join("items", ""))
    )
    matched_values = F.filter(
        "known", lambda entry: col("text").contains(entry["trace"])
    )
    rules = {
        field: [{"field": field, "parser": parser} for parser in parsers]
        for field, parsers in CANDIDATE_PARSERS.items()
    }
    extractions = selections.select(
        "response_id",
        *_HOME_URL_KEY,
        *_SELECTOR_COLUMNS,
        "items",
        inline(matched_values),
    ).select(
        "*",
        posexplode(
            typed_literal(rules, f"map<string, array<{RULE_TYPE}>>")[col("field")]
        ).alias("effort", "rule"),
    )

    rule, items = col("rule"), col("items")
    links = when(col("field") == "photos", serialize_photos(parse_links(rule, items)))
    extractions = with_column_evaluated_once(
        extractions, "read", links.otherwise(parse_value(rule, items))
    )
    is_text_match = lower(compact("read")) == lower(compact("value"))
    return extractions.filter(
        is_text_match | (parse_number("read") == parse_number("value"))
    ).select("*", "rule.parser")


def suggest_rules(
    responses: DataFrame,
    sources: DataFrame,
    archive: DataFrame,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Select the best rule per source and field, using the latest detail page of each archived listing.

    A rule must reach `min_accuracy` on the homes with a known value and match at least two
    distinct values, which excludes static text such as a town name in the footer.
    """
    latest_responses = last_per_key(
        filter_accepted_responses(responses, sources, "detail").select(
            *_HOME_URL_KEY, *FETCH_ORDER
        ),
        _HOME_URL_KEY,
        FETCH_ORDER,
    )
    ground_truth = materialize(
        latest_responses.join(_get_known_values(archive), _HOME_URL_KEY).select(
            "response_id", *_HOME_URL_KEY, "known"
        )
    )
    bodies = responses.filter("kind = 'detail'").select("response_id", "body")
    pages = extract_places(
        ensure_min_parallelism(bodies).join(ground_truth, "response_id")
    )

    home_counts = (
        ground_truth.select("source", inline("known"))
        .groupBy("source", "field")
        .agg(count("*").alias("homes"))
    )
    has_multiple_values = expr("min(xxhash64(trace)) < max(xxhash64(trace))")
    hit_counts = (
        _find_correct_extractions(pages)
        .groupBy("source", "field", *_SELECTOR_COLUMNS, "parser", "effort")
        .agg(
            count_distinct("response_id").alias("hits"),
            has_multiple_values.alias("varies"),
        )
    )
    rules = (
        skew_join(hit_counts, home_counts, ["source", "field"])
        .selectExpr(
            "*",
            "hits / homes AS accuracy",
            "homes - hits AS misses",
            "label_is IS NULL AS by_position",
        )
        .filter(col("varies") & (col("accuracy") >= min_accuracy))
    )
    best_rules = first_per_key(
        rules,
        ["source", "field"],
        ["misses", "effort", "by_position", *_SELECTOR_COLUMNS],
    )
    return best_rules.select(
        "source", "field", *_SELECTOR_COLUMNS, "parser", "homes", "hits", "accuracy"
    )


def suggest_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a detail rule per source and field in the `site_rules` format, without reading that table."""
    return suggest_rules(
        *(
            read_table(spark, data_dir, name)
            for name in ("responses", "sources", "listing_archive")
        )
    )
