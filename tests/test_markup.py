"""Tests for parsing and querying a single HTML page. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from letmill.markup import Page, select
from letmill.markup.locate import ExtractionTarget, parse_locator, narrow_matches, take
from letmill.markup.places import find_candidate_targets


def items(html, locator, what="text", **options):
    page = Page(html)
    return take(
        page,
        narrow_matches(
            select(page, locator), ExtractionTarget(locator, what, **options)
        ),
        what,
    )


@pytest.mark.parametrize(
    ("html", "locator", "what", "expected"),
    [
        ("<div><p>a<p>b<div>c</div></div>", "div > p", "deep", ["a", "b"]),
        ("<p><b>a<br><p>b", "body > p", "visible", ["a", "b"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul>",
            "body > ul > li",
            "text",
            ["a", "d"],
        ),
        (
            "<table><tr><td>a<td><table><tr><td>b</table>c<tr><td>d</table>",
            "td",
            "text",
            ["a", "c", "b", "d"],
        ),
        ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "dt", "sibling", ["b", "d"]),
        ("<UL CLASS=menu><LI><A HREF=/x/>a</A></UL>", "ul.menu a", "@href", ["/x/"]),
        (
            "<p>a &amp; b < c<!-- x -->d<i>e</i></u>f",
            "p",
            "text",
            ["a & b < c", "d", "f"],
        ),
        (
            '<!-- <p>a</p> --><script>"<p>b</p>"</script><title><p>c</title><p>d',
            "p",
            "text",
            ["d"],
        ),
        (
            '<a href="?a=1&param=2&copy=3&amp;b=&#233;" href=x title="a>b">',
            "a",
            "@href",
            ["?a=1&param=2&copy=3&b=é"],
        ),
        (
            "<p>a\r\nb&#" + "9" * 5000 + ";",
            "p",
            "text",
            ["a\nb\N{REPLACEMENT CHARACTER}"],
        ),
        ("<a href>a</a><a>b</a>", "a", "@href", [""]),
        ('<p>a<a href="cut > off', "p", "deep", ["a"]),
        ("<p>a<![odd]>b<!-- open <p>c", "p", "text", ["a", "b"]),
        ('<i type="">a</i><i>b</i><i type="x">c</i>', 'i[type=""]', "text", ["a"]),
        ('<i class="ab c">a</i><i class="b">b</i>', ".b", "text", ["b"]),
        ('<i class="ab c">a</i><i id=x>b</i>', '[class*="b c"]', "text", ["a"]),
        (
            "<p><i>a</i><b>b</b><i>c</i><i>d</i><b>e</b>",
            "i:nth-of-type(2)",
            "text",
            ["c"],
        ),
        (
            "<p><i>a</i><b>b</b><i>c</i><b>d</b>",
            "p > :last-of-type",
            "text",
            ["c", "d"],
        ),
        ("<div id=x><div><div><b>a</b></div></div></div>", "#x > div b", "text", ["a"]),
        ("<li><span>Bouwjaar</span>1930", "li > span", "parent", ["1930"]),
        ("<p><b>a</b></p><p>b</p>", "b", "sibling", []),
        ("<span><p>one</span> two</p>", "body", "visible", ["one two"]),
        (
            "<article><b><p>one</b> two</p><p>three</article>",
            "article p",
            "visible",
            ["one two", "three"],
        ),
        (
            "<article><b><p>one</b> two</p><p>three</article>",
            "article > p:last-of-type",
            "text",
            ["three"],
        ),
        (
            "<table><tr><td>a</table><table><td>b</table>",
            "table > tbody > tr > td",
            "text",
            ["a", "b"],
        ),
        ("<table><thead><th>a<tbody><td>b</table>", "thead > tr > th", "text", ["a"]),
        ("<h1>T</h2>after", "h1", "deep", ["T"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_values_by_locator(html, locator, what, expected):
    assert items(html, locator, what) == expected


def test_labels_are_untrimmed_and_case_sensitive():
    table = (
        "<table><tr><td>Slaapkamers<td>2<tr><td>Kamers <td>3<tr><td>Kamers<td>4</table>"
    )
    assert items(table, "td", "sibling", label_has="Kamers") == ["3", "4"]
    assert items(table, "td", "sibling", label_has="Kamers", nth=2) == ["4"]
    assert items(table, "td", "sibling", label_is="Kamers ") == ["3"]


def test_visible_text():
    html = "<title>T</title><style>p{}</style> a\n<b>b</b>&nbsp; c<br>d<img alt=x>e<script>f</script></p>g<div> </div>"
    assert Page(html).root.visible_text() == "a b c\nde\ng"


def test_element_markup_includes_attributes_and_comments():
    page = Page('<p><img alt="Verhuurd"><p><!-- Verhuurder --><p>verhuurd</p>Verhuurd')
    assert [page.markup_contains(card, "Verhuurd") for card in select(page, "p")] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "locator", ["", "a + b", "a, b", "a:hover", "a[href^='x']", "a >"]
)
def test_rejects_unsupported_locators(locator):
    with pytest.raises(ValueError, match="Unsupported locator"):
        parse_locator(locator)


def test_deep_nesting_preserves_text():
    page = Page("<span>x" * 20_000)
    assert page.root.visible_text() == "x" * 20_000
    assert len(select(page, "span span")) == 19_999


def test_long_paragraphs_extend_to_next_paragraph():
    page = Page(
        "<article><p>one<div>two</div>three<p>four</article>five", long_paragraphs=True
    )
    assert [element.visible_text() for element in select(page, "p")] == [
        "one\ntwo\nthree",
        "four",
    ]


@pytest.mark.parametrize(
    "piece", ["<div>", "<div></span>", "<b><div></b>", "<ul></td>"]
)
def test_deep_nesting_parses_in_linear_time(piece):
    start_time = time.process_time()
    Page("<span><p><button>" + piece * (200_000 // len(piece)))
    assert time.process_time() - start_time < 1


def test_candidate_targets_match_their_locators_and_scale_linearly():
    def make_features_page(count):
        return Page(
            "".join(
                map(
                    "<div class=f{0}><b>L{0}</b>{0}<i>x</i><p>y<img src={0}></div>".format,
                    range(count),
                )
            )
        )

    page = make_features_page(5)
    assert all(
        matches == narrow_matches(select(page, target.locator), target)
        for target, matches in find_candidate_targets(page).items()
    )
    start_time = time.process_time()
    assert (
        len(find_candidate_targets(make_features_page(3000))) > 3000
        and time.process_time() - start_time < 2
    )


TAGS = [
    "b",
    "h1",
    "span",
    "html",
    "head",
    "body",
    "p",
    "li",
    "td",
    "tr",
    "table",
    "script",
    "title",
    "a",
    "br",
]
HTML_FRAGMENTS = [
    *"<>/!-=\"' &;#x\n",
    "<!--",
    "-->",
    "&#99999999999;",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@settings(max_examples=500, database=None, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS + TAGS), max_size=25).map("".join))
def test_arbitrary_markup_produces_consistent_tree(html):
    page = Page(html)
    assert [child.tag for child in page.root.children] == ["head", "body"]
    for element in page.elements[1:]:
        assert element.parent.start < element.start < element.end <= element.parent.end
