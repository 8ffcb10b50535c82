"""Tests for operators whose scaling strategies need to be verified against brute-force results."""

import math
import random
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
    to_json,
)

from letmill.markup import select
from letmill.operators.chains import follow_next_links
from letmill.operators.components import connected_components
from letmill.operators.feeds import flatten_records, passes, explode_records
from letmill.operators.fields import extract_fields
from letmill.operators.link_depths import compute_link_depths
from letmill.operators.neighbours import find_nearest_similar_homes
from letmill.operators.ordering import with_exclusive_running_total
from letmill.operators.rows import explode_range, number_rows, skew_join
from letmill.operators.stages import Stage, apply_stages, flat_map_pages
from letmill.sources.rules import FeedFilter, Rule, group_rules_by_layout
from letmill.workspace import setting
from tests.support import rows_of, collect_sorted_tuples


@pytest.mark.parametrize("short_crawl_pages", [4, 512])
def test_follow_next_links_handles_cycles_gaps_and_unreachable_pages(
    spark, short_crawl_pages
):
    rng = random.Random(1)
    crawls = [
        {page: page + 1 for page in range(70)},
        {0: 1, 1: 2, 2: 0, 3: 0},
        {1: 2, 2: 1},
        {0: 0},
    ]
    crawls += [
        {page: rng.choice([None, *range(size + 1)]) for page in range(size)}
        for size in range(1, 30)
    ]
    crawls.append({page: (page + 1) % 16 for page in range(16)})
    rows, expected = [], []
    for crawl_id, links in enumerate(crawls):
        rows += [
            (
                "s",
                crawl_id,
                f"/{page}",
                None if target is None else f"/{target}",
                page == 0,
            )
            for page, target in links.items()
        ]
        page, visited = 0, []
        while page in links and page not in visited:
            visited.append(page)
            expected.append((crawl_id, f"/{page}", len(visited)))
            page = links[page]
    pages_df = spark.createDataFrame(
        rows,
        "source string, crawl_id long, url string, next_url string, is_start boolean",
    )
    reachable_df = follow_next_links(pages_df, short_crawl_pages)
    assert collect_sorted_tuples(reachable_df, "crawl_id", "url", "page_no") == sorted(
        expected, key=repr
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    tree = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [
        (node, rng.choice(tree[:index])) for index, node in enumerate(tree) if index
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, tree)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(components_df, "node", "component") == sorted(
        expected, key=repr
    )


def test_connected_components_converges_on_very_long_chain(spark):
    edges_df = spark.range(40_000).selectExpr("id AS a", "id + 1 AS b")
    assert (
        connected_components(edges_df, "a", "b").where("component = 0").count()
        == 40_000
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, capsys):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS value"
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("highest"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for name, value in skew_conf.items():
            stack.enter_context(setting(spark, name, value))
        counts_df = (
            skew_join(df, max_df, ["key"])
            .groupBy("key")
            .agg(count_if(expr("value <= highest")))
        )
        assert sum(count for _, count in counts_df.collect()) == 90_000
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


def great_circle_distance_metres(origin, destination):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2
        * 6_371_000
        * math.asin(
            math.dist(to_unit_vector(*origin), to_unit_vector(*destination)) / 2
        )
    )


@pytest.mark.parametrize("listed", [8, 1000])
def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, listed
):
    rng = random.Random(3)
    points = [(52.0, 4.0)] * 80
    for spread in (0.000004, 0.0002, 0.008):
        points += [
            (52 + rng.uniform(-spread, spread), 4 + rng.uniform(-spread, spread))
            for _ in range(90)
        ]
    points += [(90 - rng.uniform(0, 0.004), rng.uniform(-180, 180)) for _ in range(20)]
    points += [
        (rng.uniform(-0.002, 0.002), rng.choice([-1, 1]) * rng.uniform(179.997, 180))
        for _ in range(20)
    ]
    homes = [
        (f"s{n % 3}", str(n), n, rng.choice([40, 80, 96, 100, 120, 121]), *point)
        for n, point in enumerate(points)
    ]

    expected = []
    for home in homes:
        similar = [
            other
            for other in homes
            if other is not home and 4 * home[3] <= 5 * other[3] <= 6 * home[3]
        ]
        nearest = sorted(
            (great_circle_distance_metres(home[4:], other[4:]), *other[:2])
            for other in similar
        )[:5]
        expected += [
            (home[1], rank, distance, other_id)
            for rank, (distance, _, other_id) in enumerate(nearest, 1)
            if distance <= 500
        ]

    homes_df = spark.createDataFrame(
        homes,
        "source string, id string, price int, livingsurface int, lat double, lon double",
    )
    neighbours_df = find_nearest_similar_homes(homes_df, 5, 500, 20, listed)
    assert collect_sorted_tuples(
        neighbours_df, "id", "place", "distance_m", "other_id"
    ) == sorted(expected, key=repr)


def test_nearest_neighbours_scales_to_many_near_identical_coordinates(spark):
    homes_df = spark.range(50_000, numPartitions=8).selectExpr(
        "'a' AS source",
        "lpad(id, 5, '0') AS id",
        "900 AS price",
        "int(if(id % 2 = 0, 40 + id % 90, id)) AS livingsurface",
        "52 + 1e-6 * rand(1) AS lat",
        "4 + 1e-6 * rand(2) AS lon",
    )
    neighbours_pdf = (
        find_nearest_similar_homes(homes_df, 5, 500, 20)
        .toPandas()
        .sort_values(["id", "place"])
    )
    areas = homes_df.toPandas()["livingsurface"].to_numpy()
    assert len(neighbours_pdf) > 249_900 and set(neighbours_pdf["distance_m"]) == {0}
    for home_id in range(0, len(areas), 1111):
        similar_ids = np.flatnonzero(5 * abs(areas - areas[home_id]) <= areas[home_id])
        nearest_ids = neighbours_pdf["other_id"][
            neighbours_pdf["id"] == f"{home_id:05}"
        ].astype(int)
        assert nearest_ids.tolist() == similar_ids[similar_ids != home_id][:5].tolist()


@pytest.mark.parametrize("task_links", [40, 2048])
def test_link_depths_with_chains_cycles_and_shortcuts(spark, task_links):
    rng = random.Random(5)
    links = [(0, page, page + 1) for page in range(100)] + [
        (0, 100, 0),
        (0, 3, 90),
        (0, 90, 30),
        (0, 500, 1),
    ]
    links += [
        (1, 1000 + rng.randrange(80), 1000 + rng.randrange(100)) for _ in range(200)
    ]
    expected = dict.fromkeys([0, 1000, 1001, 2000], 0)
    seeds_df = spark.createDataFrame(
        [(page // 1000, page) for page in expected], "crawl_id long, response_id long"
    )
    for depth in range(100):
        expected |= {
            target: depth + 1
            for _, page, target in links
            if expected.get(page) == depth and target not in expected
        }
    links_df = spark.createDataFrame(
        links, "crawl_id long, response_id long, target long"
    )
    seeds_df, links_df = (
        df.withColumn("source", lit("a")) for df in (seeds_df, links_df)
    )
    assert (
        dict(compute_link_depths(seeds_df, links_df, task_links).collect()) == expected
    )


def test_running_total_spans_range_partitions_and_splits_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3 = 0, true) AS key", "id", "id AS total"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals_df = with_exclusive_running_total(
            df, ["key"], [desc("id")], col("total"), "before"
        )
        rows = rows_of(totals_df.withColumn("task", spark_partition_id()))
    for row in rows[::50]:
        assert row["before"] == sum(
            n
            for n in range(row["id"] + 1, 3000)
            if (n % 3 == 0) == (row["key"] is None)
        )
    assert (
        len(rows) == 3000
        and len({row["task"] for row in rows if row["key"] is False}) > 1
    )


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = explode_range(spark.range(1, numPartitions=1), lit(10_000_000), "n")
    assert (
        max(
            row["count"]
            for row in exploded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2_000_000
    )


def test_row_numbers_are_consecutive_across_page_blocks(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS crawl", "(id div 6) * 7 - 300 AS page", "id AS pos"
    )
    assert (
        number_rows(df, ["crawl"], ["page", "pos"], "n")
        .where("n = pos div 2 + 1")
        .count()
        == 3000
    )


def test_explode_range_spans_multiple_blocks(spark):
    totals_df = spark.createDataFrame(
        [(None,), (-1,), (0,), (1,), (20_001,)], "total int"
    )
    sums_df = (
        explode_range(totals_df, col("total"), "n")
        .groupBy("total")
        .agg(F.sum("n").alias("sum"))
    )
    assert collect_sorted_tuples(sums_df, "total", "sum") == [
        (1, 1),
        (20_001, sum(range(20_002))),
    ]


def test_stages_run_in_priority_order_and_skip_dropped_rows(spark):
    stages = [
        Stage(30, lambda df: df.withColumn("share", 12 / col("id"))),
        Stage(10, lambda df: df.withColumn("id", col("id") - 1)),
        Stage(20, lambda df: df.where("id <> 0")),
    ]
    assert collect_sorted_tuples(
        apply_stages(spark.range(3), stages), "id", "share"
    ) == [(-1, -12.0), (1, 12.0)]


def test_flat_map_pages_returns_failed_pages_separately(spark):
    def extract_rents(page):
        for cell in select(page, "td"):
            text = cell.visible_text()
            yield {"rent": text if text == "wrong type" else int(text)}

    bodies = ["<td>900<td>950", "<td>800<td>n.o.t.k.", None, "<td>wrong type"]
    rents_df, failures_df = flat_map_pages(
        spark.createDataFrame(enumerate(bodies), "page int, html string"),
        extract_rents,
        "rent int",
    )
    assert collect_sorted_tuples(rents_df, "page", "pos", "rent") == [
        (0, 1, 900),
        (0, 2, 950),
    ]
    assert [
        page for page, _ in collect_sorted_tuples(failures_df, "page", "error")
    ] == [1, 3]
    assert "n.o.t.k." in collect_sorted_tuples(failures_df, "page", "error")[0][1]


def test_fallback_rule_uses_its_own_parser(spark):
    rules = [
        Rule(1, "site", "detail", "bedrooms", 2, "i", parser="bedrooms"),
        Rule(2, "site", "detail", "bedrooms", 1, "b", parser="count"),
        Rule(3, "site", "detail", "plan", 1, "a", take="@href", parser="url"),
    ]
    bodies = [
        "<b>1</b><i>2 slaapkamers",
        "<b> </b><i>3 (2 slaapkamers)</i><a href=../p>",
        "<b>veel",
        "<b> </b><b>4",
        "",
    ]
    pages_df = spark.createDataFrame(enumerate(bodies), "n int, body string")
    pages_df = pages_df.selectExpr(
        "*", "'site' AS layout", "'https://a.example/x/y' AS final_url"
    )
    parsed_df = extract_fields(
        pages_df,
        group_rules_by_layout(rules, "detail"),
        {"bedrooms": "int", "plan": "string"},
    )
    assert collect_sorted_tuples(parsed_df, "n", "bedrooms", "plan", "unreadable") == [
        (0, 1, None, []),
        (1, 2, "https://a.example/p", []),
        (2, None, None, ["bedrooms"]),
        (3, None, None, []),
        (4, None, None, []),
    ]


def feed(spark, body):
    feeds_df = spark.createDataFrame(
        [(body, "site", "https://a.example/feed")],
        "body string, layout string, final_url string",
    )
    return explode_records(feeds_df, {"site": ["homes[*].data", "[*]"]})


def test_explode_records_skips_elements_without_record_path(spark):
    records_df = feed(
        spark, '{"homes": [{"data": {"n": 1}}, {}, 7, {"data": {"n": 2}}]}'
    )
    assert collect_sorted_tuples(records_df, "pos", to_json("record")) == [
        (1, '{"n":"1"}'),
        (2, '{"n":"2"}'),
    ]


def test_flatten_records_parses_json_numbers_and_numeric_strings(spark):
    records_df = feed(
        spark,
        '[{"n": 0}, {"n": "0.5"}, {"n": 12.90}, {"n": "1e3"}, {"n": 3000000000}, null, {"n": " "}]',
    )
    rules = {
        "site": [
            Rule(1, "site", "feed", "rooms", 1, "n", take="json", parser="nonzero")
        ]
    }
    parsed_rows = rows_of(
        flatten_records(records_df, rules, {"rooms": "int"}).orderBy("pos")
    )
    assert [row["rooms"] for row in parsed_rows] == [
        None,
        None,
        12,
        None,
        None,
        None,
        None,
    ]
    assert [row["pos"] for row in parsed_rows if row["unreadable"]] == [4, 5]


@pytest.mark.parametrize(
    ("op", "operands", "expected"),
    [
        ("eq", ("1",), [1, 2]),
        ("NE", ("*",), [1, 2, 3, 5, 6, 7]),
        ("NIN", ("1", "*", None), [3, 5, 6, 7]),
        ("GTE", ("1",), [1, 2, 3]),
        ("GTE", (), []),
        ("LIKE", ("1",), []),
    ],
)
def test_feed_filters(spark, op, operands, expected):
    records_df = feed(
        spark,
        '[{"a.b": 1}, {"a.b": "1"}, {"a.b": " 1"}, {"a.b": "*"}, {"a.b": null}, {}, {"a.b": 0.5}]',
    )
    filtered_df = records_df.where(
        passes(col("record"), [FeedFilter("a.b", op, operands)])
    )
    assert [pos for (pos,) in collect_sorted_tuples(filtered_df, "pos")] == expected
