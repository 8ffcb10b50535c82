"""Tests for pagination, rejected records and reruns, using small synthetic sites that include malformed data."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from letmill.operators.stages import Stage
from letmill.plans.publishing import backfill
from letmill.plans.publishing.daily_load import DailyLoad, read_loaded_listings
from letmill.plans.publishing.known_homes import merge_new_listings
from letmill.plans.sites.custom_crawl import custom_site_crawl
from letmill.plans.sites.harvest import Harvest
from letmill.plans.sites.listings import (
    available_homes,
    listings_card_grid,
    listings_flat_feed,
)
from letmill.plans.sites.property_sheets import property_details
from letmill.schemas import SHEET_FIELDS
from tests.sites import (
    card,
    make_detail_page,
    make_finished_crawl,
    flat_feed,
    flat_record,
    make_paginated_site,
    make_response,
    write_site_tables,
    source,
)
from tests.support import make_timestamp, rows_of, collect_sorted_tuples

# Site name -> (layout, pages, reported page count, expected listing slugs).
PAGINATION_CASES = {
    "all-rented": ("card_grid", ["AR", "RO", "A"], None, ["1-1"]),
    "empty": ("card_grid", ["A", "", "A"], None, ["1-1"]),
    "unequal": ("card_grid", ["A", "R?", "A"], None, ["1-1", "3-1"]),
    "lost-page": ("card_grid", ["A", None, "A"], None, ["1-1"]),
    "by-details": ("house_slider", ["RA", "RO", "A"], None, ["1-2"]),
    "exact-marker": ("script_pager", ["A", "RO", "A", "RR", "A"], 5, ["1-1", "3-1"]),
    "short-count": ("script_pager", ["AO", "ARA", "A"], 2, ["1-1", "2-1", "2-3"]),
    "no-count": ("script_pager", ["A"], 0, []),
    "unknown": ("unheard_of", ["A"], None, []),
}


def lines(directory):
    return [
        line
        for file in sorted(Path(directory).rglob("part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


def files(directory):
    return sorted(Path(directory).rglob("part-*"))


@pytest.fixture(scope="module")
def sites_dir(spark, small_dir, tmp_path_factory):
    sources = [source(name, layout) for name, (layout, *_) in PAGINATION_CASES.items()]
    responses = [
        row
        for name, (_, pages, page_count, _) in PAGINATION_CASES.items()
        for row in make_paginated_site(name, pages, page_count)
    ]

    sources.append(source("lost-detail", "house_slider"))
    responses += [
        row
        for row in make_paginated_site("lost-detail", ["RR", "A"])
        if not row["url"].endswith("1-2")
    ]

    sources.append(source("faults", "card_grid", extra_statuses=[404]))
    links = ["bad", "retry", "twin", "on-request", "untitled"]
    responses += [
        make_response(
            "faults",
            "index",
            "",
            "".join(card(link, "Nieuw") for link in links),
            http_status=404,
        ),
        make_response(
            "faults",
            "detail",
            "bad",
            make_detail_page(rooms="veel"),
            final_url="https://faults.example/twin",
        ),
        make_response("faults", "detail", "twin", make_detail_page("Twin 2")),
        make_response(
            "faults", "detail", "retry", make_detail_page("Error 1"), http_status=500
        ),
        make_response("faults", "detail", "retry", make_detail_page("First 2")),
        make_response("faults", "detail", "retry", make_detail_page("Second 3")),
        make_response(
            "faults",
            "detail",
            "on-request",
            make_detail_page("Request 4", price="Op aanvraag"),
        ),
        make_response(
            "faults", "detail", "untitled", make_detail_page(" ", rooms="9" * 12)
        ),
        make_response("faults", "detail", "unlinked", make_detail_page(" ")),
    ]

    sources.append(source("feed", "thin_feed"))
    base_record = {
        "availability_status": "beschikbaar",
        "rent_condition": "per maand",
        "lat": "noord",
    }
    records = [
        base_record | {"object_code": "no-page", "url": "https://feed.example/gone"},
        base_record | {"object_code": None, "url": None},
        base_record
        | {"object_code": "bad-page", "url": "https://feed.example/bad", "lat": 52},
        base_record | {"object_code": "for-sale", "rent_condition": None},
    ]
    responses += [
        make_response("feed", "feed", "", json.dumps({"objects": records})),
        make_response("feed", "feed", "?2", '{"objects": []} and more'),
        make_response("feed", "detail", "bad", "<span>Bouwjaar</span><span>oud</span>"),
    ]
    return write_site_tables(
        tmp_path_factory.mktemp("sites"),
        small_dir,
        sources=sources,
        responses=responses * 2,
    )


@pytest.fixture(scope="module")
def harvest(spark, sites_dir):
    return Harvest.of_tables(spark, sites_dir)


def collect_listing_slugs(df, source_name):
    return sorted(
        row["url"].rsplit("/", 1)[1]
        for row in rows_of(df)
        if row["source"] == source_name
    )


@pytest.mark.parametrize("name", PAGINATION_CASES)
def test_pagination_stop_conditions(harvest, name):
    assert collect_listing_slugs(harvest.listings, name) == PAGINATION_CASES[name][-1]


def test_missing_detail_page_is_not_treated_as_rented(harvest):
    assert collect_listing_slugs(harvest.listings, "lost-detail") == ["2-1"]


def test_keeps_earliest_valid_page_and_allows_unparseable_rent(harvest):
    listings_df = harvest.listings.filter("source = 'faults'")
    assert collect_sorted_tuples(listings_df, "title", "price") == [
        ("First 2", 1250),
        ("Request 4", None),
        ("Twin 2", 1250),
    ]


def test_emits_one_reject_per_error(harvest):
    assert collect_sorted_tuples(harvest.rejects, "url", "pos", "reason") == [
        ("https://faults.example/bad", 0, "rooms"),
        ("https://faults.example/untitled", 0, "rooms"),
        ("https://faults.example/untitled", 0, "title"),
        ("https://feed.example/", 2, "id"),
        ("https://feed.example/", 2, "lat"),
        ("https://feed.example/", 2, "url"),
        ("https://feed.example/", 3, "construction_year"),
        ("https://feed.example/?2", 0, "not_json"),
        ("https://unequal.example/?_paged=2", 0, "unequal_lists"),
    ]


def test_property_sheets_stop_at_first_rented_card(spark, sites_dir, tmp_path):
    sheets_df = property_details(spark, sites_dir, str(tmp_path))
    assert collect_listing_slugs(sheets_df, "short-count") == ["1-1", "1-2", "2-1"]
    header, *records = csv.reader(lines(tmp_path / "sheets" / "source=short-count"))
    assert header == sorted(SHEET_FIELDS)
    assert sorted(record[header.index("status")] for record in records) == [
        "Beschikbaar",
        "Beschikbaar",
        "Onder optie",
    ]
    assert {
        (record[header.index("garden")], record[header.index("street")])
        for record in records
    } == {("N/A", "")}


def test_rerun_overwrites_only_processed_source_partitions(spark, small_dir, tmp_path):
    sources = [source("a", "flat_feed"), source("b", "flat_feed")]
    out_dir = tmp_path / "out"
    responses = [
        flat_feed("a", flat_record(1), flat_record(None)),
        flat_feed("b", flat_record(2, city="Zoë"), crawl_id=2),
    ]
    listings_flat_feed(
        spark,
        write_site_tables(
            tmp_path / "first", small_dir, sources=sources, responses=responses
        ),
        str(out_dir),
    )
    (line,) = lines(out_dir / "listings" / "source=b")
    assert (
        '"url":"https://b.example/woning?Zoë/Lange-Laan/2"' in line
        and '"title":null' in line
    )
    assert sorted(
        json.loads(line)["reason"]
        for line in lines(out_dir / "quarantine" / "source=a")
    ) == ["id", "url"]
    original_files = files(out_dir / "listings" / "source=b")

    crawls = [
        make_finished_crawl("a", 1),
        make_finished_crawl("b", 2),
        make_finished_crawl("a", 3, days=1),
    ]
    responses.append(flat_feed("a", crawl_id=3))
    data_dir = write_site_tables(
        tmp_path / "second",
        small_dir,
        sources=sources,
        responses=responses,
        crawls=crawls,
    )
    assert available_homes(spark, data_dir, str(out_dir), source="a").isEmpty()
    assert (
        lines(out_dir / "listings" / "source=a") == lines(out_dir / "quarantine") == []
    )
    assert files(out_dir / "listings" / "source=b") == original_files
    with pytest.raises(ValueError, match="Unknown source"):
        available_homes(spark, data_dir, str(out_dir), source="c")


def test_daily_load_overwrites_partial_day_and_skips_completed_days(
    spark, small_dir, tmp_path
):
    responses = [
        flat_feed("a", *map(flat_record, range(day)), crawl_id=day) for day in range(4)
    ]
    crawls = [make_finished_crawl("a", day, days=day) for day in range(3)]
    tables = {"sources": [source("a", "flat_feed")], "responses": responses}
    out_dir = str(tmp_path / "out")
    data_dir = write_site_tables(tmp_path / "first", small_dir, crawls=crawls, **tables)

    DailyLoad(spark, data_dir, out_dir).run_first_day()
    assert collect_sorted_tuples(
        read_loaded_listings(spark, out_dir), "crawl_id", "id"
    ) == [(1, "0")]
    completed_day_files = files(f"{out_dir}/listings")

    partial_df = spark.sql("SELECT 2L AS crawl_id, 'left by a stop' AS id")
    partial_df.write.parquet(
        f"{out_dir}/listings/crawl_day={make_timestamp(days=2).date()}"
    )
    DailyLoad(spark, data_dir, out_dir).run()
    assert collect_sorted_tuples(
        read_loaded_listings(spark, out_dir), "crawl_id", "id"
    ) == [(1, "0"), (2, "0"), (2, "1")]
    assert set(completed_day_files) < set(files(out_dir))
    assert DailyLoad(spark, data_dir, out_dir).pending_days() == []

    assert len(files(f"{out_dir}/loaded_days")) == 3
    duplicate_data_dir = write_site_tables(
        tmp_path / "repeated",
        small_dir,
        crawls=crawls,
        **tables | {"responses": responses * 2},
    )
    assert DailyLoad(spark, duplicate_data_dir, out_dir).pending_days() == []

    late_data_dir = write_site_tables(
        tmp_path / "second",
        small_dir,
        crawls=[*crawls, make_finished_crawl("a", 3, days=1)],
        **tables,
    )
    assert DailyLoad(spark, late_data_dir, out_dir).pending_days() == [
        make_timestamp(days=1).date()
    ]


def test_merge_new_listings_is_idempotent(spark, small_dir, tmp_path):
    existing_homes = [
        ("a", "same", 900),
        ("a", "dearer", None),
        ("a", "gone", 700),
        ("b", "quiet", 600),
    ]
    archive = [
        {
            "row_id": row_id,
            "source": source_name,
            "id": home_id,
            "price": price,
            "crawl_id": 0,
            "scraped_at": make_timestamp(),
            "status": "available",
        }
        for row_id, (source_name, home_id, price) in enumerate(existing_homes)
    ]
    records = [
        flat_record("same", price=900),
        flat_record("dearer", price=850),
        flat_record("new", price=500),
    ]
    tables = {
        "sources": [source("a", "flat_feed")],
        "responses": [flat_feed("a", *records)],
        "crawls": [make_finished_crawl("a", 1)],
    }
    data_dir = write_site_tables(
        tmp_path / "tables", small_dir, listing_archive=archive, **tables
    )
    for _ in range(2):
        merged_df = merge_new_listings(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_tuples(
            merged_df, "id", "action", "crawl_id", "price", "old_price"
        ) == [
            ("dearer", "updated", 1, 850, None),
            ("gone", "withdrawn", 0, 700, 700),
            ("new", "inserted", 1, 500, None),
            ("quiet", "untouched", 0, 600, 600),
            ("same", "unchanged", 1, 900, 900),
        ]
        assert len(list((tmp_path / "out" / "homes" / "markers").glob("[0-9]*"))) == 2


def test_duplicate_json_keys_are_accepted_with_default_session_config(
    spark, small_dir, tmp_path
):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    body = json.dumps([flat_record(1, price=800)]).replace("{", '{"price": 1, ')
    tables = {
        "sources": [source("a", "flat_feed")],
        "responses": [make_response("a", "feed", "", body)],
    }
    assert collect_sorted_tuples(
        listings_flat_feed(
            default_session, write_site_tables(tmp_path, small_dir, **tables)
        ),
        "price",
    ) == [(800,)]


def test_follows_long_pagination_chain(spark, small_dir, tmp_path):
    responses = make_paginated_site("a", ["A"] * 600 + ["R", "A"])
    data_dir = write_site_tables(
        tmp_path, small_dir, sources=[source("a", "card_grid")], responses=responses
    )
    assert collect_listing_slugs(listings_card_grid(spark, data_dir), "a") == sorted(
        f"{page}-1" for page in range(1, 601)
    )
    assert sorted(
        row["depth"] for row in rows_of(custom_site_crawl(spark, data_dir))
    ) == list(range(1, 603))


def test_stages_can_change_ids_and_rerun_clears_dropped_output(
    spark, small_dir, tmp_path
):
    tables = {
        "sources": [source("a", "flat_feed")],
        "responses": [flat_feed("a", *map(flat_record, range(3)))],
    }
    data_dir = write_site_tables(tmp_path, small_dir, **tables)
    out_dir = tmp_path / "out"
    stages = [
        Stage(3, lambda df: df.select("source", "crawl_id", "id").filter("false")),
        Stage(2, lambda df: df.filter("id <> 'a.example/1'")),
        Stage(1, lambda df: df.withColumn("id", expr("concat(site.host, '/', id)"))),
    ]
    assert (
        listings_flat_feed(spark, data_dir, str(out_dir), stages[1:]).count()
        == len(lines(out_dir / "listings"))
        == 2
    )
    assert listings_flat_feed(
        spark, data_dir, str(out_dir), stages
    ).isEmpty() and not lines(out_dir / "listings")
    dropped = sorted(
        (row["id"], row["dropped_by"])
        for row in map(json.loads, lines(out_dir / "dropped"))
    )
    assert dropped == [("a.example/0", 3), ("a.example/1", 2), ("a.example/2", 3)]
    assert listings_flat_feed(spark, data_dir, str(out_dir)).count() == 3 and not lines(
        out_dir / "dropped"
    )


def test_custom_crawl_quarantines_only_reachable_failed_pages(
    spark, sites_dir, tmp_path
):
    for _ in range(2):
        result_df = custom_site_crawl(spark, sites_dir, str(tmp_path), source="faults")
    assert collect_sorted_tuples(result_df, "title") == [
        ("First 2",),
        ("Laan 1",),
        ("Request 4",),
        ("Twin 2",),
    ]
    assert len(lines(tmp_path / "rows")) == 4
    assert [json.loads(line)["url"] for line in lines(tmp_path / "quarantine")] == [
        "https://faults.example/untitled"
    ]


def test_interrupted_backfill_rerun_preserves_previous_results(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = {
        "sources": [source("a", "flat_feed")],
        "responses": [flat_feed("a", flat_record(1, price=800))],
    }
    data_dir = write_site_tables(tmp_path, small_dir, **tables)
    out_dir = str(tmp_path / "out")

    def run_backfill():
        def drop_price_rules(rules):
            return [
                rule
                for rule in rules
                if (rule.layout, rule.field) != ("flat_feed", "price")
            ]

        return backfill.backfill_rule_changes(
            spark, data_dir, out_dir, drop_price_rules
        )

    assert collect_sorted_tuples(run_backfill(), "change", "changed_fields") == [
        ("changed", "price")
    ]
    monkeypatch.setattr(backfill, "backfill", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        run_backfill()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/listings"), "id", "price"
    ) == [("1", None)]


def test_backfill_compares_existing_listings_only_for_changed_layouts(
    spark, small_dir, tmp_path, monkeypatch
):
    sources = [source("a", "flat_feed"), source("b", "house_slider")]
    responses = [flat_feed("a", flat_record(1)), *make_paginated_site("b", ["A"])]
    data_dir = write_site_tables(
        tmp_path, small_dir, sources=sources, responses=responses
    )
    monkeypatch.setattr(backfill, "backfill", Mock(wraps=backfill.backfill))
    report_df = backfill.backfill_rule_changes(spark, data_dir)
    assert collect_sorted_tuples(report_df, "source", "change") == [
        ("a", "same"),
        ("b", "same"),
    ]
    assert collect_sorted_tuples(
        backfill.backfill.call_args.kwargs["before"], "source"
    ) == [("b",)]
