"""Tests for the CLI, the shared checkpoint directory and the query plan properties that scaling depends on."""

import re
from types import SimpleNamespace

import pytest

from letmill import workspace
from letmill.__main__ import build_parser, main
from letmill.catalog import batch_jobs
from letmill.operators.fields import extract_fields
from letmill.operators.stages import Stage, trace_stages
from letmill.plans.sites.candidates import DETAIL_COLUMNS
from letmill.plans.sites.harvest import Harvest
from letmill.sources.rules import Rule
from letmill.sources.tables import read_table
from tests.support import collect_sorted_tuples


def test_cli_runs_job_with_options(spark, small_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("letmill.__main__.build_session", lambda: spark)
    main(
        [
            "cheapest_homes_per_city",
            "--data-dir",
            small_dir,
            "--count",
            "2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert "rent_per_m2" in capsys.readouterr().out
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1, 2}


def test_jobs_that_write_output_require_out_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["available_homes", "--data-dir", "data"])
    assert "--out-dir" in capsys.readouterr().err


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    assert workspace.get_shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", {}))
    with pytest.warns(UserWarning, match="every machine"):
        workspace.get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "file:/scratch"})
        )


def capture_job_plan(spark, data_dir, job, capsys):
    batch_jobs()[job](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        "extract_cards",
        "extract_raw_fields",
        "accepted_pages",
        "page_change_rates",
        "crawl_health",
    ],
)
def test_bodies_are_not_shuffled_for_large_input(spark, small_dir, capsys, job):
    with workspace.setting(spark, "spark.sql.files.openCostInBytes", "1"):
        plan = capture_job_plan(spark, small_dir, job, capsys)
    assert "Exchange" in plan and not count_nodes_with_raw_body(plan, "Exchange")
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) <= 1


@pytest.fixture
def executed_plans(spark, small_dir, monkeypatch):
    """Return a job runner that captures checkpoint and result plans, simulating a large input without broadcasts."""
    plans, dataframe_cls = [], type(spark.range(0))

    def record_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return df

    def run_job(job):
        with (
            workspace.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            workspace.setting(spark, "spark.sql.files.openCostInBytes", "1"),
        ):
            record_plan(batch_jobs()[job](spark, small_dir))
        return plans

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, checkpoint=dataframe_cls.checkpoint: checkpoint(record_plan(df)),
    )
    return run_job


def count_nodes_with_raw_body(plan, node_type):
    """Count the plan nodes of the given type whose input includes the raw body column from a Parquet scan."""
    body_columns = re.findall(r"\) Scan parquet \nOutput .*?(body#\d+)\b", plan)
    node_inputs = re.findall(rf"\(\d+\) \w*{node_type}\nInput \[\d+\]: \[(.*)\]", plan)
    return sum(
        bool(set(body_columns) & set(columns.split(", "))) for columns in node_inputs
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        ("available_homes", 3),
        ("scan_feed_records", 1),
        ("slice_feed", 1),
        ("suggest_site_rules", 1),
        ("accepted_pages", 0),
        ("page_change_rates", 0),
    ],
)
def test_bodies_are_shuffled_at_most_once_without_broadcast(
    executed_plans, job, passes
):
    plans = executed_plans(job)
    assert [
        shuffles
        for plan in plans
        if (shuffles := count_nodes_with_raw_body(plan, "Exchange"))
    ] == [1] * passes
    assert not any(count_nodes_with_raw_body(plan, "Aggregate") for plan in plans)
    assert job != "available_homes" or "".join(plans).count("EqualTo(kind,detail)") == 1
    assert "".join(plans).count("EqualTo(kind,feed)") <= 1


WRITING_JOBS = """load_details_csv clean_raw_listings scan_feed_records crawl_frontier export_listings_csv
    export_listings_xml custom_page_parser complete_fetch_list home_catalogue""".split()


def test_field_parsers_use_native_expressions_and_prune_columns(
    spark, small_dir, capsys
):
    plan = capture_job_plan(spark, small_dir, "split_street", capsys)
    assert (
        "ReadSchema: struct<record_id:bigint,title:string>" in plan
        and not re.search("Python|Arrow", plan)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        capture_job_plan(spark, small_dir, "cheapest_homes_per_city", capsys),
    )


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the query plan of every checkpointed DataFrame without changing the session config."""
    plans, dataframe_cls = [], type(spark.range(0))

    def record_and_checkpoint(df, checkpoint=dataframe_cls.checkpoint):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return plans


def test_selecting_all_crawls_does_not_shuffle_bodies(spark, small_dir, stored_plans):
    with (
        workspace.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"),
        workspace.setting(spark, "spark.sql.files.openCostInBytes", "1"),
    ):
        harvest = Harvest.of_tables(
            spark, small_dir, crawls=read_table(spark, small_dir, "crawls")
        )
        assert not harvest.listings.isEmpty()
    assert any("body#" in plan for plan in stored_plans)
    assert not any(count_nodes_with_raw_body(plan, "Exchange") for plan in stored_plans)


def test_rules_are_not_copied_into_every_row(spark):
    pages_df = spark.range(2).selectExpr(
        "concat('<b>', id + 2, ' kamers') AS body", "'a' AS layout", "'' AS final_url"
    )
    parsed_df = extract_fields(
        pages_df,
        {"a": [Rule(1, "a", "detail", "rooms", 1, "b", parser="count")]},
        DETAIL_COLUMNS,
    )
    assert collect_sorted_tuples(parsed_df, "rooms", "title", "unreadable") == [
        (2, None, []),
        (3, None, []),
    ]
    plan = spark._jvm.PythonSQLUtils.explainString(
        parsed_df._jdf.queryExecution(), "formatted"
    )
    assert not re.search("single_rules#|transform_values", plan)


def test_trace_stages_shuffles_only_keys_to_find_dropped_rows(spark):
    input_df = spark.range(20_000).selectExpr(
        "id", "repeat(string(id), 20) AS description"
    )
    with workspace.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"):
        _, dropped_df = trace_stages(
            input_df, [Stage(1, lambda df: df.filter("id <> 7"))], ["id"]
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            dropped_df._jdf.queryExecution(), "formatted"
        )
        assert collect_sorted_tuples(dropped_df, "id", "description", "dropped_by") == [
            (7, "7" * 20, 1)
        ]
    assert not re.search(r"Exchange\nInput .*description#", plan)
