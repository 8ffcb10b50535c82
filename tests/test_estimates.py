"""Tests that sketches stay within their error bounds and models beat a naive baseline on held-out listings."""

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

from pyspark.sql.functions import col, crc32

from letmill.operators.fields import extract_fields
from letmill.plans.crawl.health import approx_distinct_urls
from letmill.plans.inputs import read_accepted
from letmill.plans.market.rents import approx_rent_quantiles
from letmill.plans.models.estimates import property_type_fill, rent_estimate
from letmill.plans.models.rule_suggestions import CANDIDATE_PARSERS, suggest_rules
from letmill.schemas import LISTING_FIELDS
from letmill.sources.rules import Rule, group_rules_by_layout
from letmill.sources.tables import read_table
from tests.plain.values import clean
from tests.support import rows_of, read_table_rows, collect_sorted_tuples, write_tables

CUT_OFF = datetime(2024, 2, 5)


def read_sorted_archive(data_dir):
    return sorted(
        read_table_rows(data_dir, "listing_archive"),
        key=lambda row: (row["scraped_at"], row["row_id"]),
    )


def read_archived_homes(data_dir):
    homes = {}
    for row in read_sorted_archive(data_dir):
        key = row["source"], row["id"]
        property_type = clean((row["propertytype"] or "").split(",")[0].lower())
        homes[key] = row | {
            "kind": property_type,
            "earlier": (
                homes[key]["earlier"] if key in homes else row["scraped_at"] < CUT_OFF
            ),
        }
    return homes


def plausible(row):
    return 100 <= (row["price"] or 0) <= 20_000


def test_distinct_url_estimates(spark, data_dir):
    exact = defaultdict(set)
    for row in read_table_rows(data_dir, "requests"):
        for key in (
            ("day", row["source"], row["requested_at"].date()),
            ("source", row["source"], None),
            ("all", None, None),
        ):
            exact[key].add(row["url"].partition("#")[0])
    estimates = {
        tuple(key): count
        for *key, count in collect_sorted_tuples(
            approx_distinct_urls(spark, data_dir), "*"
        )
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - len(urls)) <= max(2, 0.05 * len(urls))
        for key, urls in exact.items()
    )


def test_rent_quantile_estimates(spark, data_dir):
    prices = defaultdict(list)
    for row in {
        (row["source"], row["crawl_id"], row["id"]): row
        for row in read_sorted_archive(data_dir)
    }.values():
        if row["status"] == "available" and plausible(row) and clean(row["city"]):
            prices[
                clean(row["city"]).lower(), row["scraped_at"].date().replace(day=1)
            ].append(row["price"])
    estimates = rows_of(approx_rent_quantiles(spark, data_dir))
    assert len(estimates) == len(prices)
    for row in estimates:
        group = sorted(prices[row["town"], row["month_start"]])
        assert row["sightings"] == len(group)
        for quantile, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = range(
                bisect_left(group, row[name]) + 1, bisect_right(group, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(group)) <= 0.01 * len(group) + 1
                for rank in ranks
            )


def test_rent_model_beats_median_baseline(spark, data_dir, record_property):
    homes = read_archived_homes(data_dir)
    estimates = rows_of(rent_estimate(spark, data_dir))
    held_out = [
        (*key, home["price"]) for key, home in homes.items() if not home["earlier"]
    ]
    assert Counter(
        (row["source"], row["id"], row["price"]) for row in estimates
    ) == Counter(held_out)
    assert all(100 <= row["estimated_rent"] <= 20_000 for row in estimates)

    baseline = median(
        home["price"] for home in homes.values() if home["earlier"] and plausible(home)
    )
    labeled = list(filter(plausible, estimates))
    mae = mean(abs(row["price"] - row["estimated_rent"]) for row in labeled)
    error_ratio = mae / mean(abs(row["price"] - baseline) for row in labeled)
    record_property("share_of_naive_error", error_ratio)
    assert error_ratio <= 0.6


def test_property_type_model_beats_majority_class_baseline(
    spark, data_dir, record_property
):
    homes = read_archived_homes(data_dir)
    predictions = rows_of(property_type_fill(spark, data_dir))
    train_label_counts = Counter(
        home["kind"] for home in homes.values() if home["earlier"] and home["kind"]
    )
    inference_rows = [
        (*key, home["kind"])
        for key, home in homes.items()
        if not (home["earlier"] and home["kind"])
    ]
    assert Counter(
        (row["source"], row["id"], row["known_type"]) for row in predictions
    ) == Counter(inference_rows)
    assert {row["predicted_type"] for row in predictions} <= set(train_label_counts)

    labeled = [row for row in predictions if row["known_type"]]
    majority_class = train_label_counts.most_common(1)[0][0]
    error_count = sum(row["known_type"] != row["predicted_type"] for row in labeled)
    error_ratio = error_count / sum(
        row["known_type"] != majority_class for row in labeled
    )
    record_property("share_of_naive_error", error_ratio)
    assert error_ratio <= 0.5


def test_property_type_model_handles_high_cardinality_labels(spark, tmp_path):
    labels = [
        f"soort{first}{second}"
        for first in "abcdefghij"
        for second in "abcdefghijklmno"
    ]
    archive = [
        {
            "row_id": n,
            "source": "a",
            "id": str(n),
            "propertytype": label,
            "description": f"Mooie {label} te huur",
        }
        | {
            "scraped_at": CUT_OFF if n >= 300 else datetime(2024, 1, 1),
            "livingsurface": 40 + n % 70,
        }
        for n, label in enumerate(labels * 4)
    ]
    predictions = rows_of(
        property_type_fill(spark, write_tables(tmp_path, listing_archive=archive))
    )
    assert [row["predicted_type"] == row["known_type"] for row in predictions] == [
        True
    ] * 300


def test_held_out_labels_do_not_leak_into_models(spark, small_dir, tmp_path):
    homes = read_archived_homes(small_dir)
    for job, prediction_col, overrides in (
        (rent_estimate, "estimated_rent", {"price": 19_999, "deposit": 1}),
        (property_type_fill, "predicted_type", {"propertytype": "Kasteel"}),
    ):
        rows = read_table_rows(small_dir, "listing_archive")
        altered = [
            row if homes[row["source"], row["id"]]["earlier"] else row | overrides
            for row in rows
        ]
        altered_dir = write_tables(tmp_path / prediction_col, listing_archive=altered)
        assert collect_sorted_tuples(
            job(spark, altered_dir), "id", prediction_col
        ) == collect_sorted_tuples(job(spark, small_dir), "id", prediction_col)


def test_models_handle_empty_or_minimal_training_data(spark, tmp_path):
    base_row = {"source": "a", "crawl_id": 1, "scraped_at": datetime(2024, 1, 1)}
    held_out_row = base_row | {
        "row_id": 9,
        "id": "later",
        "scraped_at": CUT_OFF,
        "livingsurface": 2**31 - 1,
        "rooms": -1,
    }
    for train_size, allowed_labels in enumerate(
        [{None}, {"studio"}, {"studio", "villa"}]
    ):
        train_rows = [
            base_row
            | {
                "row_id": n,
                "id": str(n),
                "price": 900 + n,
                "propertytype": ["Studio", "Villa"][n],
            }
            for n in range(train_size)
        ]
        data_dir = write_tables(
            tmp_path / str(train_size), listing_archive=[*train_rows, held_out_row]
        )
        ((rent,),) = collect_sorted_tuples(
            rent_estimate(spark, data_dir), "estimated_rent"
        )
        ((label,),) = collect_sorted_tuples(
            property_type_fill(spark, data_dir), "predicted_type"
        )
        assert (
            math.isclose(rent, 900, abs_tol=1) if train_size else 100 <= rent <= 20_000
        ) and label in allowed_labels


def test_suggested_rules_generalize_to_held_out_pages(spark, data_dir, record_property):
    details_df = read_accepted(spark, data_dir, "detail")
    archive_df = read_table(spark, data_dir, "listing_archive")
    responses_df, sources_df = (
        read_table(spark, data_dir, name) for name in ("responses", "sources")
    )
    suggestions = rows_of(
        suggest_rules(responses_df, sources_df, archive_df.filter(crc32("url") % 4 > 0))
    )
    rules = [
        Rule(
            n,
            row["source"],
            "detail",
            row["field"],
            1,
            row["locator"],
            row["label_is"],
            take=row["take"],
            parser=row["parser"],
        )
        for n, row in enumerate(suggestions)
    ]
    fields = {rule.field for rule in rules}
    assert fields >= {
        "title",
        "street",
        "city",
        "zipcode",
        "price",
        "livingsurface",
        "rooms",
        "description",
        "photos",
    }

    rules_by_source = group_rules_by_layout(rules, "detail")
    extracted_df = extract_fields(
        details_df.withColumn("layout", col("source")),
        rules_by_source,
        {name: LISTING_FIELDS[name] for name in CANDIDATE_PARSERS},
    )
    held_out = {
        (row["source"], row["url"]): row
        for row in read_sorted_archive(data_dir)
        if zlib.crc32(row["url"].encode()) % 4 == 0
    }
    matches = [
        "".join(str(page[rule.field]).lower().split())
        == "".join(str(expected[rule.field]).lower().split())
        for page in rows_of(extracted_df)
        if (expected := held_out.get((page["source"], page["final_url"])))
        for rule in rules_by_source.get(page["source"], [])
        if expected[rule.field] is not None
    ]
    record_property("held_out_accuracy", mean(matches))
    assert len(matches) > 200 and mean(matches) >= 0.9
