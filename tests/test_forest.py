"""Tests that batched HTML extraction matches per-page extraction. The malformed markup is synthetic."""

import random

import pyarrow as pa
import pytest

from letmill.markup import Element, Page, select
from letmill.markup.forest import MAX_CACHED_DEPTH, Forest
from letmill.markup.locate import ExtractionTarget, narrow_matches, take
from letmill.operators import html
from letmill.sources.rules import Rule

TAGS = "html head body p P div li ul td tr table a A b i h1 h2 h3 br img meta title script textarea span abbr".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        "x",
        "x",
        "x",
        " ",
        "a  b\xa0c",
        "\r\n",
        "\x1c",
        "🏡",
        "\N{BYTE ORDER MARK}",
        "&amp;",
        "&copy",
        "&#1;",
    ),
    *(
        "<",
        ">",
        '"',
        "=",
        "<!--",
        "-->",
        "<!x",
        "</ ",
        "<b ",
        "</b x",
        "<a href=",
        "<script=",
        "<title/",
    ),
    *(
        "<a href='u&copy=1'>",
        '<a href="a>b<i>">',
        "<body class=k>",
        "<html href=x>",
        "<p class='k j'>",
    ),
    "<i id=&#120;>",
]
LOCATORS = [
    "html",
    "head",
    "p",
    "a",
    ".k",
    "#x",
    "div a",
    "div > p",
    ":last-of-type",
    "body > :nth-of-type(2)",
]
PLACES = [
    *(
        ExtractionTarget(locator, mode)
        for locator in LOCATORS
        for mode in "text deep visible sibling parent @href node".split()
    ),
    ExtractionTarget("p", label_is="x"),
    ExtractionTarget(":last-of-type", "parent", label_has="x", nth=2),
    ExtractionTarget("p", nth=0),
]


def make_tag_soup(num_pages):
    rng = random.Random(1)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(num_pages)
    ]


def test_forest_matches_per_page_extraction():
    bodies = [
        "",
        *make_tag_soup(400),
        *("<div><b>x" * MAX_CACHED_DEPTH + body for body in make_tag_soup(3)),
    ]
    forest = Forest(pa.array(bodies))
    pages = list(map(Page, bodies))
    cards = [(page, card) for page in pages for card in select(page, ":nth-of-type(2)")]
    scopes, _ = forest.find(ExtractionTarget(":nth-of-type(2)"), forest.roots)

    def extract_from_page(page, target, card=None):
        return take(
            page,
            narrow_matches(select(page, target.locator), target, card),
            target.take,
        )

    for target in PLACES:
        assert forest.items(target, forest.roots).to_pylist() == [
            extract_from_page(page, target) for page in pages
        ]
        assert forest.items(target, scopes).to_pylist() == [
            extract_from_page(page, target, card) for page, card in cards
        ]
    assert list(forest.markup_contains(scopes, "x")) == [
        page.markup_contains(card, "x") for page, card in cards
    ]


@pytest.fixture
def python_pass(spark, monkeypatch):
    """Provide an in-process `mapInArrow` runner that returns an operator's `items` and `Element` allocation count."""
    init_calls, original_init = [], Element.__init__
    monkeypatch.setattr(
        Element, "__init__", lambda *args: init_calls.append(1) or original_init(*args)
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "mapInArrow",
        lambda df, func, _: func(df.toArrow().to_batches()),
    )

    def run_operator(operator, df, rules):
        return [
            items
            for batch in operator(df, rules)
            for items in batch["items"].to_pylist()
        ], len(init_calls)

    return run_operator


def test_rule_extraction_avoids_per_element_allocation(spark, python_pass, monkeypatch):
    monkeypatch.setattr(html, "BYTES_PER_FOREST", 10_000)
    pages_df = spark.range(0, 3000, 1, 1).selectExpr(
        "concat('<b>', id, '<i>-') AS body", "string(id % 3) AS layout"
    )
    rules = {
        layout: [Rule(1, layout, "detail", "title", 1, tag)]
        for layout, tag in (("0", "b"), ("1", "i"))
    }
    items, element_count = python_pass(html.extract_items, pages_df, rules)
    assert (
        items == [([[str(n)]], [["-"]], [])[n % 3] for n in range(3000)]
        and element_count < 300
    )


def test_feed_html_rendering_avoids_per_element_allocation(spark, python_pass):
    columns = (
        "array(array('<b>'), array(concat('a &amp; b<p>', id), '')) AS items",
        "string(id % 2) AS layout",
    )
    rules = {
        "0": [
            Rule(n, "0", "feed", "title", n, "title", parser=name)
            for n, name in enumerate(["text", "html"])
        ]
    }
    items, element_count = python_pass(
        html.render_html_items, spark.range(0, 2000, 1, 1).selectExpr(*columns), rules
    )
    assert items == [
        [["<b>"], [f"a &amp; b<p>{n}" if n % 2 else f"a & b\n{n}", ""]]
        for n in range(2000)
    ]
    assert element_count < 200
