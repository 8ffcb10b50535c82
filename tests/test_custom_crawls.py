"""Tests for crawls with a user-defined page function on synthetic sites, compared with a sequential traversal."""

import json
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, left, lit, replace

from letmill.functions.urls import absolute_url, resolve_link
from letmill.operators import carried_fields, link_depths
from letmill.operators.stages import flat_map_pages
from letmill.plans.sites.custom_crawl import (
    advance_custom_crawl,
    custom_crawl_carried_fields,
    custom_crawl_fetch_list,
    custom_site_crawl,
)
from tests.sites import make_finished_crawl, make_response, source
from tests.support import make_timestamp, rows_of, collect_sorted_tuples, write_tables
from tests.test_site_jobs import lines


def spy_on_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(1) or original(*args))
    return calls


def assert_depths(spark, graphs, task_links):
    """Check link depths against BFS. Each graph is an edge list rooted at page 0, and pages get random IDs."""
    ids = defaultdict(iter(random.Random(0).sample(range(10**9), 50_000)).__next__)
    links = [
        ("a", crawl, ids[crawl, src], ids[crawl, dst])
        for crawl, edges in enumerate(graphs)
        for src, dst in edges
    ]
    start_pages = [("a", crawl, ids[crawl, 0]) for crawl in range(len(graphs))]

    adjacency = defaultdict(list)
    expected = {page: 0 for *_, page in start_pages}
    for *_, page, target in links:
        adjacency[page].append(target)
    for page in (queue := list(expected)):
        queue += (unvisited := set(adjacency[page]) - expected.keys())
        expected |= dict.fromkeys(unvisited, expected[page] + 1)

    columns = ["source", "crawl_id", "response_id", "target"]
    input_dfs = (
        spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))
        for rows in (start_pages, links)
    )
    assert sorted(
        collect_sorted_tuples(
            link_depths.compute_link_depths(*input_dfs, task_links), "*"
        )
    ) == sorted(expected.items())


def test_depths_of_long_shuffled_paths_converge_in_few_iterations(spark, monkeypatch):
    rng = random.Random(1)
    chain = [(page, page + 1) for page in range(10_000)]
    pagination = [
        (page, dst)
        for page in range(700)
        for dst in (0, page + 1000, *range(max(page - 2, 0), min(page + 3, 700)))
    ]
    random_graph = [(rng.randrange(300), rng.randrange(400)) for _ in range(1200)] + [
        (0, 1),
        (0, 2),
    ]
    chain_with_sitemap = chain[:600] + [(600, page) for page in range(700)]
    disconnected = [(0, 0), *chain[1:900], (900, 1)]
    iterations = spy_on_calls(monkeypatch, link_depths, "_merged")
    assert_depths(
        spark,
        [
            chain,
            pagination,
            random_graph,
            chain_with_sitemap,
            disconnected,
            chain[:5],
            [],
        ],
        task_links=500,
    )
    assert 5 < len(iterations) <= 12


def test_python_and_spark_url_resolution_match(spark):
    rng, fragments = random.Random(2), [
        *"//..?#:&= \né",
        "..",
        "g",
        "http:",
        "//h.example",
    ]
    base_urls = [
        "http://a/b/c/d;p?q#f",
        "https://a",
        "https://a?x=/y",
        "http://a/./b/../",
        "no/scheme",
        "",
    ]
    pairs = [
        ("".join(rng.choices(fragments, k=rng.randrange(7))), rng.choice(base_urls))
        for _ in range(20_000)
    ]
    df = spark.createDataFrame(pa.table(dict(zip(["link", "base"], zip(*pairs)))))
    for row in rows_of(df.withColumn("url", absolute_url(col("link"), "base"))):
        assert resolve_link(row["link"], row["base"]) == row["url"]


def write_shuffled_site(data_dir, pages, **tables):
    """Write source `a` from (kind, path, body) tuples, using random fetch timestamps that can tie."""
    rng = random.Random(3)
    responses = [
        make_response(
            "a", *page, fetched_at=make_timestamp(seconds=rng.randrange(len(pages)))
        )
        for page in pages
    ]
    return responses, write_tables(
        data_dir,
        sources=[source("a", "none")],
        responses=responses + responses[:5],
        **tables,
    )


def test_fields_propagate_along_long_chain_in_one_iteration_per_block(
    spark, tmp_path, monkeypatch
):
    index_pages = [
        (
            "index",
            n or "",
            f"<a href='/home-{n}'></a><a href='/{n + 1}'></a><a href='/'>",
        )
        for n in range(3000)
    ]
    _, data_dir = write_shuffled_site(
        tmp_path,
        index_pages + [("detail", f"home-{n}", f"<h2>{n}") for n in range(3000)],
    )
    iterations = spy_on_calls(monkeypatch, carried_fields, "_due_pages")
    result_df = custom_crawl_carried_fields(spark, data_dir, block_bytes=1_200_000)
    assert (
        dict(collect_sorted_tuples(result_df, "heading", "place"))
        == {str(n): 2 * n + 1 for n in range(3000)}
        and len(iterations) <= 5
    )


def test_feed_records_are_enriched_and_rerun_is_idempotent(spark, tmp_path):
    records = [
        {"url": " "},
        None,
        {"url": "/x", "id": " ", "object_code": 7.50, "short_title": " É "},
        {"url": "x"},
    ]
    pages = [
        ("feed", "", json.dumps({"objects": records + [{"url": "bad"}]})),
        ("detail", "x", ""),
    ]
    _, data_dir = write_shuffled_site(
        tmp_path, pages + [("feed", "bad", "<"), ("feed", "unlinked", "<")]
    )
    for _ in range(2):
        result_df = custom_crawl_carried_fields(
            spark, data_dir, str(tmp_path), source="a"
        )
    assert collect_sorted_tuples(result_df, *result_df.columns[-5:]) == [
        ("7.5", "É", "https://a.example/", 1, None)
    ]
    assert [json.loads(line)["url"] for line in lines(tmp_path / "quarantine")] == [
        "https://a.example/bad"
    ]
    assert len(lines(tmp_path / "rows")) == 1


def test_successive_fetch_lists_cover_site(spark, tmp_path):
    def extract_links(page):
        yield from (link.encode("ascii").decode() for link in page.body.split())
        yield {"a row": object()}

    site = {
        "": "b#top b c mailto:x@a.example //a.example.org/ ftp://a.example/ HTTP://www.A.example:80/gone",
        "b": "/ d broken",
        "c": "d",
        "d": "gone",
        "broken": "never é",
    }
    tables = {
        "sources": [source("a", "none"), source("z", "none")],
        "crawls": [make_finished_crawl(name, 1) for name in "az?"],
    }
    responses, fetch_lists = [], []
    for source_filter in (None, "a", "a", "a"):
        data_dir = write_tables(
            tmp_path / str(len(fetch_lists)), responses=responses * 2, **tables
        )
        pending_df = custom_crawl_fetch_list(
            spark, data_dir, str(tmp_path), source_filter, extract_links
        ).filter("source = 'a'")
        paths = (
            replace(name, lit("https://a.example/")) for name in ("url", "referrer")
        )
        fetch_lists.append(
            collect_sorted_tuples(pending_df, *paths, "depth", "attempts")
        )
        for (url,) in collect_sorted_tuples(pending_df, "url"):
            responses.append(
                make_response(
                    "a",
                    "index",
                    "",
                    site.get(url.removeprefix("https://a.example/")),
                    url=url,
                )
            )

    dead_link = "HTTP://www.A.example:80/gone", "", 1
    assert fetch_lists == [
        [("", None, 0, 0)],
        [(*dead_link, 0), ("b", "", 1, 0), ("c", "", 1, 0)],
        [(*dead_link, 1), ("broken", "b", 2, 0), ("d", "b", 2, 0)],
        [(*dead_link, 2), ("gone", "d", 3, 0)],
    ]
    expected_counts = {"requests/source=a": 2, "requests/source=z": 1, "quarantine": 1}
    assert {
        name: len(lines(tmp_path / name)) for name in expected_counts
    } == expected_counts


PRICED_SITE = {
    "": "x#top x y gone //b.example/ mailto:x@a.example",
    "x": "",
    "y": "",
    "plan-100": "4",
    "plan-300": "?",
}


def test_versioned_step_reprocesses_only_sources_with_new_pages(spark, tmp_path):
    responses = [make_response(name, "index", "", "x") for name in "ab"]
    tables = {"sources": [source(name, "none") for name in "ab"], "crawls": []}

    def run_step(step_no):
        def parse_page(page, fields):
            yield from [{"step": step_no}, *page.body.split()]

        data_dir = write_tables(tmp_path / str(step_no), responses=responses, **tables)
        progress_df = advance_custom_crawl(
            spark, data_dir, str(tmp_path), None, parse_page, "step int", version="1"
        )
        row_steps = [
            json.loads(line)["step"]
            for name in "ab"
            for line in lines(tmp_path / f"rows/source={name}")
        ]
        return (
            collect_sorted_tuples(progress_df, "source", "pages", "pending"),
            row_steps,
        )

    assert run_step(0) == ([("a", 1, 1), ("b", 1, 1)], [0, 0])
    responses += [responses[0], make_response("b", "detail", "x", "")]
    assert run_step(1) == run_step(2) == ([("a", 1, 1), ("b", 2, 0)], [0, 1, 1])
    assert [json.loads(line)["url"] for line in lines(tmp_path / "requests")] == [
        "https://a.example/x"
    ]


COLUMN_NAMES = [
    "source",
    "Crawl_Id",
    "response_id",
    "depth",
    "pos",
    "page_id",
    "own_source",
    "rows",
    "error",
    "a.b",
]
SCHEMA = ", ".join(f"`{name}` string" for name in COLUMN_NAMES)


@pytest.mark.parametrize(
    "job, renamed",
    [
        (
            custom_site_crawl,
            ["source", "Crawl_Id", "response_id", "depth", "own_source"],
        ),
        (
            custom_crawl_carried_fields,
            ["source", "Crawl_Id", "response_id", "own_source"],
        ),
    ],
)
def test_conflicting_user_columns_are_prefixed(spark, tmp_path, job, renamed):
    _, data_dir = write_shuffled_site(tmp_path, [("index", "", "")])
    write_tables(tmp_path, pages=[{"page_id": 1, "html": ""}])
    values = tuple(COLUMN_NAMES)
    result_df = job(spark, data_dir, function=lambda *_: [values], schema=SCHEMA)
    result_df.write.parquet(str(tmp_path / "result"))
    (row,) = rows_of(result_df)
    assert [
        row[f"own_{name}" if name in renamed else name] for name in COLUMN_NAMES
    ] == COLUMN_NAMES
    assert row["source"] == "a" or (row["page_id"], row["pos"]) == (1, 1)


def test_flat_map_pages_preserves_arbitrarily_named_columns(spark):
    pages_df = spark.createDataFrame(
        [("<b>", *COLUMN_NAMES), ("", *COLUMN_NAMES)], f"html string, {SCHEMA}"
    )
    result_df, failures_df = flat_map_pages(
        pages_df, lambda page: [page.by_tag["b"][0].tag], "rows string"
    )
    assert collect_sorted_tuples(
        result_df, "pos", "own_pos", "rows", "own_rows", "`a.b`"
    ) == [(1, "pos", "rows", "b", "a.b")]
    assert collect_sorted_tuples(failures_df, left("error", lit(10)), "own_error") == [
        ("IndexError", "error")
    ]
