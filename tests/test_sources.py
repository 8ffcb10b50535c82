"""Tests that exports round-trip unchanged and corrupt files are quarantined."""

import csv
import json

import pytest
from letmill.sources import home_table, rules
from letmill.sources.exports import read_json, write_json
from letmill.sources.home_table import HomeTable
from letmill.sources.response_files import read_response_files
from tests.support import (
    make_timestamp,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)

# Synthetic strings that each exercise an edge case in one of the export formats.
EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    " a ",
    "a\r\nb\r",
    "\n",
    '"a", "" \\"',
    "\\",
    "<b>&amp;]]>",
    "€ é 🏡",
    "null",
    "#x",
    "a\x00\x0bb",
]


def build_expected_export_rows(rows, file_format):
    for row in {row["row_id"]: row for row in rows}.values():
        row = row | {
            "photos": ";".join(
                photo for photo in row["photos"] or [] if photo is not None
            )
        }
        string_fields = {
            name: value for name, value in row.items() if isinstance(value, str)
        }
        if file_format == "xml":
            string_fields = {
                name: "".join(c for c in value if c >= " " or c in "\t\n\r")
                for name, value in string_fields.items()
            }
        yield row | (
            string_fields
            if file_format == "json"
            else {name: value or None for name, value in string_fields.items()}
        )


def test_read_response_files_loads_bodies_and_quarantines_corrupt_entries(
    spark, tmp_path
):
    # Synthetic log with two invalid body files (missing and wrong size) and two malformed lines.
    body = "\N{BYTE ORDER MARK}é\r\n".encode()
    entries = [
        {"body": "inline"},
        {},
        {"body_file": "a b.json", "body_bytes": len(body)},
        {"body_file": "empty", "body_bytes": 0},
        {"body_file": "missing", "body_bytes": 5},
        {"body_file": "a b.json", "body_bytes": 99},
    ]
    base_entry = {
        "source": "a",
        "crawl_id": 1,
        "url": "/",
        "kind": "feed",
        "fetched_at": "2024-03-10T02:30:00.000001",
    }
    log_lines = [
        json.dumps(base_entry | entry | {"response_id": n})
        for n, entry in enumerate(entries)
    ] + ["{}", "not JSON"]
    (tmp_path / "log.jsonl").write_text("\n".join(log_lines))
    (tmp_path / "bodies").mkdir()
    (tmp_path / "bodies" / "a b.json").write_bytes(body)
    (tmp_path / "bodies" / "empty").touch()

    paths = [str(tmp_path / name) for name in ("log.jsonl", "bodies", "quarantine")]
    _, responses_df = (read_response_files(spark, *paths) for _ in range(2))
    assert collect_sorted_tuples(responses_df, "response_id", "body") == [
        (0, "inline"),
        (1, None),
        (2, body.decode()),
        (3, ""),
    ]
    assert set(collect_sorted_tuples(responses_df, "fetched_at")) == {
        (make_timestamp(hours=1, microseconds=1),)
    }
    reasons = collect_sorted_tuples(
        spark.read.json(str(tmp_path / "quarantine")), "reason"
    )
    assert reasons == [("damaged_body_file",)] * 2 + [("unreadable_line",)] * 2


def test_read_rules_rejects_oversized_configuration(spark, small_dir, monkeypatch):
    monkeypatch.setattr(rules, "MAX_CONFIGURATION_ROWS", 10)
    with pytest.raises(ValueError, match="more than 10 rows"):
        rules.read_rules(spark, small_dir)


def test_read_rules_rejects_unknown_parser(spark, small_dir, tmp_path):
    rule = read_table_rows(small_dir, "site_rules")[0] | {"parser": "amuont"}
    with pytest.raises(ValueError, match="amuont"):
        rules.read_rules(spark, write_tables(tmp_path, site_rules=[rule]))


def make_priced_listings(spark, num_rows, price):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "string(id) AS source", "'x' AS id", f"{price} AS price"
    )


def test_upsert_preserves_existing_files_and_compacts_only_small_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(home_table, "MAX_PARTS", 3)
    table = HomeTable(
        spark, str(tmp_path), {"source": "string", "id": "string", "price": "int"}
    )
    table.upsert(make_priced_listings(spark, 20_000, 0))
    first_part = table.parts()[0]
    file_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("part-*")}
    for price in range(1, 6):
        table.upsert(make_priced_listings(spark, 6 - price, price))
    assert collect_sorted_tuples(table.read().groupBy("price").count(), "*") == [
        (0, 19_995),
        *((n, 1) for n in range(1, 6)),
    ]
    assert (
        table.parts()[0] == first_part
        and len(table.parts()) <= 3
        and table.superseded()
    )
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in file_mtimes.items())


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = HomeTable(
        spark, str(tmp_path), {"source": "string", "id": "string", "price": "int"}
    )
    table.upsert(make_priced_listings(spark, 2, 700))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(home_table, "create_marker", lambda *_: 1 / 0)
        table.upsert(make_priced_listings(spark, 3, 800))
    table.upsert(make_priced_listings(spark, 1, 900))
    assert collect_sorted_tuples(table.read(), "source", "price") == [
        ("0", 900),
        ("1", 700),
    ]


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    sample_df = spark.sql("SELECT 1 AS id, 'a' AS source")
    num_partitions = 40 + sc.defaultParallelism
    for index in range(num_partitions):
        (tmp_path / f"source=s{index}").mkdir()
        (tmp_path / f"source=s{index}" / "part-0.json").write_text('{"id": 1}')
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    loaded_df = read_json(spark, str(tmp_path), sample_df.schema)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert loaded_df.count() == num_partitions
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= sc.defaultParallelism
    )


def test_write_json_creates_one_file_per_small_source(spark, tmp_path):
    for run_id in (0, 1):
        df = spark.range(run_id, 3).selectExpr(
            f"{run_id} AS run", "concat('s', id) AS source"
        )
        write_json(df, str(tmp_path))
    assert [
        len(list(partition_dir.iterdir()))
        for partition_dir in tmp_path.glob("source=*")
    ] == [1, 1, 1]
    assert collect_sorted_tuples(
        read_json(spark, str(tmp_path), df.schema), "source", "run"
    ) == [("s0", 0), ("s1", 1), ("s2", 1)]
