"""Streaming job tests. Each harness call restarts the job from the previous run's checkpoint."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from letmill import streaming
from letmill.operators.requests import FINGERPRINT_KEY
from letmill.plans.crawl.early_stops import page_completion
from letmill.plans.crawl.fetching import dedupe_requests
from letmill.sources.tables import read_table_stream
from letmill.streaming import crawl_log
from letmill.streaming.runs import run_available_now
from letmill.workspace import setting
from tests.sites import (
    make_detail_page,
    flat_feed,
    flat_record,
    make_response,
    write_site_tables,
    source,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    write_arrival_files,
    read_table_rows,
    collect_sorted_tuples,
)

CRAWL = {"source": "a", "crawl_id": 1}


class StreamHarness:
    def __init__(self, spark, folder, job, **options):
        self.spark = spark
        self.job = job
        self.options = options
        self.arrivals = str(folder / "arrivals")
        self.out = str(folder / "out")

    def __call__(self, **tables):
        write_arrival_files(self.arrivals, **tables)
        return self.job(self.spark, self.arrivals, self.out, **self.options)

    def replay_last_batch(self):
        """Rerun the job, simulating a crash between writing the last batch and committing it."""
        commits_dir = Path(self.out, "checkpoint", "commits")
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        return self()

    def state(self, operator_id):
        return (
            self.spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{self.out}/checkpoint")
        )


def test_deduplicates_requests_and_evicts_expired_state(spark, tmp_path, caplog):
    harness = StreamHarness(spark, tmp_path, streaming.update_distinct_requests)

    def request(request_id, url, days, **extra):
        return (
            CRAWL
            | {
                "request_id": request_id,
                "method": "GET",
                "url": url,
                "requested_at": make_timestamp(days=days),
            }
            | extra
        )

    harness(requests=[request(1, "/a?x&y", 0), request(2, "/b", 6, crawl_id=2)])
    harness(requests=[request(3, "/a?x&y", 6, crawl_id=2)])
    harness(
        requests=[
            request(4, "/a?y&x#z", 3, request_body=""),
            request(5, "/late", 3),
            request(6, "/c", 30, crawl_id=3),
        ]
    )
    assert collect_sorted_tuples(harness.replay_last_batch(), "request_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    assert "late" not in caplog.text
    harness(requests=[request(7, "/c", 30, crawl_id=3), request(8, "/too-late", 0)])
    assert harness.state(0).count() == 1
    assert "lacks 1 rows that arrived more than 3 days" in caplog.text


def test_late_responses_update_hourly_aggregates(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, streaming.update_fetch_health, files_per_batch=1
    )
    first_response = make_response(
        "a", "index", "", "é", fetched_at=make_timestamp(minutes=45)
    )
    write_arrival_files(harness.arrivals, responses=[first_response])
    harness(
        responses=[
            make_response(
                "a",
                "index",
                "",
                None,
                fetched_at=make_timestamp(days=3),
                http_status=None,
            )
        ]
    )
    hourly_df = harness(
        responses=[
            first_response,
            make_response(
                "a",
                "index",
                "",
                "",
                fetched_at=make_timestamp(minutes=89),
                http_status=429,
            ),
        ]
    )
    assert collect_sorted_tuples(hourly_df, "*") == [
        ("a", make_timestamp(minutes=30), 2, 1, 1, 2),
        ("a", make_timestamp(days=3, minutes=-30), 1, 1, 0, 0),
    ]


def test_an_older_row_never_replaces_a_newer_one(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.update_current_listings)

    def listing(row_id, source_name, days, price):
        return CRAWL | {
            "source": source_name,
            "row_id": row_id,
            "id": "x",
            "scraped_at": make_timestamp(days=days),
            "price": price,
        }

    harness(listing_archive=[listing(1, "a", 50, 900), listing(2, "b", 50, 700)])
    harness(listing_archive=[listing(3, "a", 50, None), listing(4, "a", 0, 800)])
    assert collect_sorted_tuples(
        harness.replay_last_batch(), "row_id", "price", "first_seen", "last_seen"
    ) == [
        (2, 700, make_timestamp(days=50), make_timestamp(days=50)),
        (3, None, make_timestamp(days=0), make_timestamp(days=50)),
    ]


def test_listings_and_quarantined_rows_are_appended_exactly_once(
    spark, small_dir, tmp_path
):
    data_dir = write_site_tables(
        tmp_path,
        small_dir,
        sources=[source("a", "span_list"), source("b", "flat_feed")],
    )
    harness = StreamHarness(
        spark, tmp_path, streaming.update_listings, data_dir=data_dir
    )
    page = make_response("a", "detail", "1", make_detail_page())
    harness(
        responses=[
            page,
            make_response("a", "detail", "2", make_detail_page(status="Verhuurd")),
            make_response("b", "feed", "", "<p>"),
        ]
    )
    harness(
        responses=[
            page,
            make_response("a", "detail", "1", make_detail_page(" ")),
            flat_feed("b", flat_record(7), flat_record(7)),
        ]
    )
    assert collect_sorted_tuples(harness.replay_last_batch(), "id", "pos") == [
        ("7", 1),
        ("7", 2),
        ("https://a.example/1", 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{harness.out}/quarantine"), "reason"
    ) == [("not_json",), ("title",)]


def test_joins_feed_records_to_detail_pages_in_any_arrival_order(
    spark, small_dir, tmp_path
):
    data_dir = write_site_tables(
        tmp_path, small_dir, sources=[source("a", "rich_feed")]
    )
    harness = StreamHarness(
        spark, tmp_path, streaming.update_enriched_records, data_dir=data_dir
    )

    def page(listing_id, text, **offset):
        return make_response(
            "a",
            "detail",
            listing_id,
            f"<div class=read-more--container><p>{text}",
            fetched_at=make_timestamp(**offset),
        )

    base_record = {
        "status": "Beschikbaar",
        "filters": {"type": ["huur"]},
        "oppervlakte": "ruim",
    }
    records = [
        base_record | {"id": listing_id, "url": f"https://a.example/{listing_id}"}
        for listing_id in "xyz"
    ]
    feed_response = make_response(
        "a", "feed", "", json.dumps({"objects": records}), fetched_at=make_timestamp()
    )
    harness(
        responses=[
            page("x", "too early", microseconds=-1),
            page("x", "first", minutes=0),
            page("other", "", days=3),
        ]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        harness(responses=[feed_response, feed_response])
    enriched_df = harness(
        responses=[
            feed_response,
            page("y", "last", minutes=60),
            page("y", "too late", minutes=60, microseconds=1),
        ]
    )
    assert collect_sorted_tuples(enriched_df, "id", "description", "livingsurface") == [
        ("x", "first", None),
        ("y", "last", None),
    ]


def test_updates_page_decisions_until_state_is_evicted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.update_page_decisions)

    def card(page_no, pos, url, days=0):
        return CRAWL | {
            "page_no": page_no,
            "pos": pos,
            "detail_url": url,
            "seen_at": make_timestamp(days=days),
        }

    def detail(id_offset, url, status, days):
        return CRAWL | {
            "record_id": 2**62 + id_offset,
            "url": url,
            "status": status,
            "scraped_at": make_timestamp(days=days),
        }

    def run_and_collect(**tables):
        return collect_sorted_tuples(
            harness(**tables), "page_no", "expected", "rented", "decision"
        )

    cards = [card(1, 1, "/a"), card(2, 1, "/b"), card(3, 0, None), card(4, 1, "/never")]
    details = [
        detail(2, "/a", "Verhuurd", 3),
        detail(3, "/b", "Verhuurd", 0),
        detail(4, "/c", None, 0),
    ]
    assert run_and_collect(cards=cards, raw_listings=details) == [
        (1, 1, 1, "stop"),
        (2, 1, 1, "stop"),
        (3, 0, 0, "stop"),
    ]

    updated_decisions = [
        (1, 1, 0, "continue"),
        (3, 0, 0, "stop"),
        (5, 2, 0, "continue"),
    ]
    late_cards = [
        *cards,
        card(2, 2, "/never"),
        card(5, 1, "/c", 3),
        card(5, 2, "/c", 3),
    ]
    assert (
        run_and_collect(
            cards=late_cards, raw_listings=[*details, detail(1, "/a", "Beschikbaar", 3)]
        )
        == updated_decisions
    )

    for days in (30, 31):
        other_crawl = {"crawl_id": 2}
        assert (
            run_and_collect(
                cards=[card(1, 1, "/x", days) | other_crawl],
                raw_listings=[detail(days, "/y", None, days) | other_crawl],
            )
            == updated_decisions
        )
    assert sorted(harness.state(operator_id).count() for operator_id in (0, 1)) == [
        1,
        2,
    ]
    assert (
        collect_sorted_tuples(
            harness.replay_last_batch(), "page_no", "expected", "rented", "decision"
        )
        == updated_decisions
    )
    assert (
        run_and_collect(cards=[card(1, 2, "/too-late")], raw_listings=[])
        == updated_decisions
    )


def test_late_detail_writes_only_the_changed_decision(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, streaming.update_page_decisions)
    cards = [
        CRAWL
        | {"page_no": n, "pos": 1, "detail_url": f"/{n}", "seen_at": make_timestamp()}
        for n in range(20)
    ]
    details = [
        CRAWL | {"record_id": n, "url": f"/{n % 20}", "scraped_at": make_timestamp()}
        for n in range(21)
    ]
    harness(cards=cards, raw_listings=details[:19])
    assert harness(raw_listings=details[19:]).count() == 20
    assert collect_sorted_tuples(
        spark.read.parquet(f"{harness.out}/decisions").filter("batch_id > 0"), "page_no"
    ) == [(19,)]


def test_crawl_steps_update_per_page_and_expire_when_other_crawls_advance_event_time(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, streaming.update_crawl_steps)

    def card(page_no, pos, url):
        return CRAWL | {
            "page_no": page_no,
            "pos": pos,
            "detail_url": url,
            "seen_at": make_timestamp(),
        }

    def collect_steps(df):
        return collect_sorted_tuples(
            df, "crawl_id", "page_no", "step", "detail_url", "is_expired"
        )

    details = [CRAWL | {"record_id": 1, "url": "/a", "scraped_at": make_timestamp()}]
    assert collect_steps(harness(cards=[card(1, 1, "/a")], raw_listings=details)) == [
        (1, 2, "fetch_page", None, False)
    ]

    detail_steps = [(1, 1, "fetch_detail", url) for url in ("/b", "/c")]
    late_cards = [card(2, 0, None), card(1, 2, "/b"), card(1, 3, "/c")]
    assert collect_steps(harness(cards=late_cards)) == [
        (*step, False) for step in detail_steps
    ]

    harness(
        cards=[card(1, 0, None) | {"crawl_id": 2, "seen_at": make_timestamp(days=7)}]
    )
    assert collect_steps(harness.replay_last_batch()) == [
        *((*step, True) for step in detail_steps),
        (2, 1, "stop", None, False),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{harness.out}/steps").filter("batch_id = 2"), "crawl_id"
    ) == [(2,)]


def count_scanned_rows(node):
    """Return the total number of rows output by the Parquet scans in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_scanned_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_scanned_rows(node.plan())
    if node.nodeName().startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_history_read_scans_only_matching_crawls_for_late_and_on_time_rows(
    spark, tmp_path, monkeypatch
):
    def log_and_read_history(batch_id, crawl_ids_df, days):
        batch_df = crawl_ids_df.selectExpr(
            "'a' AS source", "id AS crawl_id", f"{days} AS days"
        )
        event_time = expr("timestamp_ntz '2024-03-01' + make_dt_interval(days)")
        return crawl_log.log_batch_and_read_history(
            batch_df, batch_id, event_time, str(tmp_path)
        )

    boundary_ids_df = spark.range(0, 640, 639)
    log_and_read_history(0, boundary_ids_df, -30)
    log_and_read_history(
        1, spark.range(640 * 500).selectExpr("id % 640 AS id"), "int(id div 200)"
    )
    history_df = log_and_read_history(2, boundary_ids_df, "if(id = 0, 0, 3)")
    assert (
        sorted(row.crawl_id for row in history_df.collect()) == [0] * 500 + [639] * 500
    )
    assert (
        count_scanned_rows(history_df._jdf.queryExecution().executedPlan()) == 1000
        and len(history_df.inputFiles()) == 2
    )

    monkeypatch.setattr(crawl_log, "NAMED_CRAWLS", 1)
    assert log_and_read_history(2, boundary_ids_df, "if(id = 0, 0, 3)").count() == 1000


def test_late_rows_are_counted_over_all_batches(spark, tmp_path, caplog):
    harness = StreamHarness(
        spark, tmp_path, streaming.update_distinct_requests, files_per_batch=1
    )
    requests = [
        CRAWL
        | {
            "request_id": n,
            "url": f"/{n}",
            "requested_at": make_timestamp(days=30 * (n < 2)),
        }
        for n in range(5)
    ]
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"):
        for chunk in (requests[:2], requests[2:]):
            for request in chunk:
                write_arrival_files(harness.arrivals, requests=[request])
            harness()
    assert "lacks 3 rows" in caplog.text


@pytest.fixture
def ordered_dir(tables_root):
    """Sample dataset with logs stored in arrival order, so no rows fall behind the watermark."""
    return str(tables_root / "sf0.01")


def write_arrivals_in_stored_order(arrivals_dir, data_dir, table, num_files):
    rows = read_table_rows(data_dir, table)
    for i in range(num_files):
        write_arrival_files(
            arrivals_dir,
            **{
                table: rows[
                    len(rows) * i // num_files : len(rows) * (i + 1) // num_files
                ]
            },
        )


def test_page_decisions_match_batch_job_when_logs_are_split_unevenly(
    spark, ordered_dir, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, streaming.update_page_decisions, files_per_batch=1
    )
    write_arrivals_in_stored_order(harness.arrivals, ordered_dir, "cards", 3)
    write_arrivals_in_stored_order(harness.arrivals, ordered_dir, "raw_listings", 7)
    assert_same_rows(
        harness(),
        page_completion(spark, ordered_dir)
        .filter("decision <> 'incomplete'")
        .drop("processed"),
    )


def test_distinct_requests_match_batch_job_across_micro_batches(
    spark, ordered_dir, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, streaming.update_distinct_requests, files_per_batch=1
    )
    write_arrivals_in_stored_order(harness.arrivals, ordered_dir, "requests", 10)
    assert_same_rows(
        harness().select(FINGERPRINT_KEY),
        dedupe_requests(spark, ordered_dir).select(FINGERPRINT_KEY),
    )


def test_arrow_batch_size_is_bounded_for_large_inputs(spark, tmp_path):
    write_arrival_files(
        tmp_path,
        responses=[
            make_response("a", "detail", str(n), "x" * 20_000) for n in range(500)
        ],
    )

    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    sizes_df = read_table_stream(spark, str(tmp_path), "responses").mapInArrow(
        measure_batch_sizes, "rows long, bytes long"
    )
    batch_sizes = []
    run_available_now(
        sizes_df,
        lambda batch_df, _: batch_sizes.extend(batch_df.collect()),
        str(tmp_path / "out"),
    )
    assert (
        sum(size.rows for size in batch_sizes) == 500
        and max(size.bytes for size in batch_sizes) < 2_000_000
    )
