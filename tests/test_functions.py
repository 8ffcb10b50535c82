"""Example-based tests for column transforms, and property-based comparisons with a plain Python reference."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from letmill.functions import addresses, dates, json, numbers, status, text, urls
from tests.plain import values

BASE_URL = "http://a/b/c/d;p?q"


def evaluate(spark, function, inputs):
    df = spark.createDataFrame(list(enumerate(inputs)), "n int, text string").coalesce(
        1
    )
    results = dict(df.select("n", function(col("text"))).collect())
    return [
        tuple(results[n]) if isinstance(results[n], tuple) else results[n]
        for n in range(len(inputs))
    ]


def make_json_extractor(path):
    return lambda body: json.json_items(
        json.extract_json_nodes(json.parse_document(body), path)
    )


# All inputs are synthetic, including the URL credentials and the malformed JSON.
EXAMPLES = {
    "status": (
        status.normalize_status,
        {
            " Onder Optie\n": "rented",
            "VERHUURD\xa0": "rented",
            "Verhuurd onder voorbehoud": "rented",
            "onder  optie": "available",
            "Verkocht": "available",
            "rented": "available",
            None: "available",
        },
    ),
    "street": (
        addresses.split_street,
        {
            "Lange  Lindelaan 12": ("Lange Lindelaan", "12"),
            "Lindelaan 12A-3": ("Lindelaan", "12A-3"),
            "Lindelaan 12 A II": ("Lindelaan", "12 A"),
            "Lindelaan 12 I": ("Lindelaan", "12"),
            "Lindelaan 12a tm 12d": ("Lindelaan", "12a"),
            "Lindelaan 12 t/m 18": ("Lindelaan 12 t/m", "18"),
            "Lindelaan 12 hs": ("Lindelaan 12 hs", None),
            "2e Laan\xa012-3\n": ("2e Laan", "12-3"),
            "12": (None, "12"),
            "": (None, None),
            None: (None, None),
        },
    ),
    "address": (
        addresses.split_postcode_city,
        {
            "1234 AB, Den Velhove": ("1234AB", "Den Velhove"),
            "1234ab\xa0Velhove ": ("1234ab", "Velhove"),
            "1234 AB": ("1234AB", None),
            "1234 Zoëlhof": (None, "Zoëlhof"),
            " Den Velhove\n": (None, "Velhove"),
            " ": (None, None),
        },
    ),
    "title with town": (
        addresses.split_title_city,
        {
            "Laan 12-3 - Oud-Velhove": ("Laan", "12-3", "Oud-Velhove"),
            "Laan 12-St. Velhove": ("Laan", "12", "Velhove"),
            "Laan 12": ("Laan", "12", None),
            "- Velhove": (None, None, "Velhove"),
            "Laan 1 -": ("Laan", "1", None),
        },
    ),
    "amount": (
        numbers.parse_amount,
        {
            "€ 1.250,- per maand": 1250,
            "€1,250": 1250,
            "€ 1.250,50": 1250,
            "ca. 85,5 m2": 85,
            "1.050 m³": 1050,
            "2.147.483.647": 2147483647,
            "2147483648": None,
            "Prijs op aanvraag": None,
            "m2": None,
        },
    ),
    "count": (
        numbers.parse_count,
        {" 2 badkamers": 2, "0": 0, "twee": None, "ca. 2": None, "9" * 30: None},
    ),
    "bedrooms": (
        numbers.parse_bedrooms,
        {"6 kamers (5 slaapkamers)": 5, "2 (1slaapkamer)": 1, "3 kamers": None},
    ),
    "year": (
        numbers.parse_build_year,
        {"1906-1930": 1930, "1906 - 1930 ": 1930, "1906-": None, "ca. 1900": None},
    ),
    "whole number": (
        lambda value: numbers.parse_number(value, "int"),
        {"1250.99": 1250, "-3": -3, "1e3": None, "1,5": None, "12.": None},
    ),
    "money": (
        lambda value: numbers.parse_number(value, "decimal(10,2)"),
        {"149.95": Decimal("149.95"), "100000000": None},
    ),
    "coordinate": (
        numbers.parse_number,
        {"52.01": 52.01, "NaN": None, "9" * 400: None},
    ),
    "move-in": (
        dates.parse_available_from,
        {
            "Beschikbaar per 1-05-2024 ": ("1-05-2024", date(2024, 5, 1)),
            "Beschikbaar per 31-02-2024": ("31-02-2024", None),
            "1-1-0000": ("1-1-0000", None),
            "2024-05-01": ("2024-05-01", None),
            "Per direct beschikbaar": ("Per direct beschikbaar", None),
            None: (None, None),
        },
    ),
    "written date": (
        dates.parse_written_date,
        {
            "3 MEI 2024": date(2024, 5, 3),
            "30 februari 2024": None,
            "3 may 2024": None,
            "2024": None,
            None: None,
        },
    ),
    "furnished": (
        status.furnished_state,
        {
            "Gemeubileerde woning": "furnished",
            "ongemeubileerd": None,
            "ongemeubileerd/gemeubileerd": "furnished",
        },
    ),
    "parking": (status.parking_flag, {"Openbaar parkeren": 1, "\xa0": 0, None: 0}),
    "description": (
        text.clean_description,
        {
            "Mooi huis.\n*English*\nNice house.": ("Mooi huis.", True),
            "Omschrijving\nEnglish translation below\nMooi -- huis\n-- Nice": (
                "Mooi -- huis",
                True,
            ),
            "Omschrijving\n--": (None, True),
            "Omschrijving\r\nEnglish translation below\r\nMooi\r\nhuis\r\n--": (
                "Mooi\r\nhuis",
                True,
            ),
            "Omschrijving van het huis": ("Omschrijving van het huis", False),
            None: (None, False),
        },
    ),
    "host": (
        urls.url_host,
        {
            "https://me:pw@WWW.A.example:8443/a b?x=@#y": "www.a.example",
            "http://[::1]:80/": "[::1]",
            "mailto:me@a.example": None,
            "file:///a": None,
        },
    ),
    "allowed": (
        lambda url: urls.is_allowed_domain(url, lit("A.example")),
        {
            "https://a.example": True,
            "https://w.a.example/": True,
            "https://nota.example/": False,
            None: False,
        },
    ),
    "canonical": (
        urls.canonical_url,
        {"/a?b=1&&a=2#c?d": "/a?a=2&b=1", "/a?&": "/a", "/a?b?c&B": "/a?B&b?c"},
    ),
    "links of RFC 3986": (
        lambda link: urls.absolute_url(link, lit(BASE_URL)),
        {
            "g:h": "g:h",
            "https://g/x/./../y?/../": "https://g/y?/../",
            "g": "http://a/b/c/g",
            "./g": "http://a/b/c/g",
            "/g": "http://a/g",
            "//g": "http://g",
            "?y": "http://a/b/c/d;p?y",
            "#s": "http://a/b/c/d;p?q#s",
            "": BASE_URL,
            ".": "http://a/b/c/",
            "..": "http://a/b/",
            "../..": "http://a/",
            "../../../g": "http://a/g",
            "/./g": "http://a/g",
            "..g": "http://a/b/c/..g",
            "./g/.": "http://a/b/c/g/",
            "g//../h": "http://a/b/c/g/h",
            "g?y/../x": "http://a/b/c/g?y/../x",
            "é f#s/../x": "http://a/b/c/é f#s/../x",
            None: None,
        },
    ),
    "kept links": (
        lambda link: urls.absolute_url(link, lit(BASE_URL), keep_absolute=True),
        {"https://g/x/../y": "https://g/x/../y", "/x/../y": "http://a/y"},
    ),
    "bases": (
        lambda base: urls.absolute_url(lit("g"), base),
        {
            "http://a": "http://a/g",
            "http://a?x=/y": "http://a/g",
            "http://a/b/#c/d": "http://a/b/g",
            None: None,
        },
    ),
    "style": (
        urls.style_url,
        {
            "a:url(/1.jpg),url(/2.jpg)": "/1.jpg",
            "url( '/(1).jpg' )": "/(1).jpg",
            "a:b": "",
        },
    ),
    "page number": (
        lambda url: urls.with_page_number(
            url, "_paged", urls.page_number(url, "_paged") + 1
        ),
        {"/9/?_paged=9&x=9&_paged=9": "/9/?_paged=10&x=9&_paged=9", "/?_paged=x": None},
    ),
    "whole JSON": (
        lambda body: json.parse_document(body).isNotNull(),
        {
            ' {"a": "\\"1"} ': True,
            "null": True,
            '{"a": 1} x': False,
            '{"a": 1},2': False,
            '{"a": 1}]': False,
            '{"a": 01}': False,
            "{1: 2}": False,
            '[{"a": 1}': False,
            "": False,
        },
    ),
    "scalars": (
        make_json_extractor("a.b"),
        {
            '{"a": {"b": 1250.00}}': ["1250.00"],
            '{"a": {"b": ["x", 1e3, null, true, {"c": 1}, [2]]}}': ["x", "1e3", "true"],
            '{"a": {"b": "[1]"}}': ["[1]"],
            '{"a": {"b": {"c": 1}}}': [],
            '{"a": null}': [],
        },
    ),
    "every element": (
        make_json_extractor("a[*].b[0]"),
        {'{"a": [{"b": [1, 2]}, null, {"b": []}, {"b": [3]}]}': ["1", "3"]},
    ),
    "script JSON": (
        lambda html: json.extract_json_integer(
            json.extract_script_json(html, "window.DATA"), "total"
        ),
        {
            '<script>window.DATA2 = {"total": 9}; window.DATA={"a": "};", "total": 5}; go()</script>': 5,
            '<!-- <script>window.DATA = {"total": 9}</script> --><SCRIPT>window.DATA = {"total": 2}': 2,
            '<p>window.DATA = {"total": 9}</p>': None,
            '<script>window.DATA = {"total": 2.5}</script>': None,
            '<script>window.DATA = {"total": 5</script>': None,
        },
    ),
    "instant": (
        lambda timestamp: dates.from_instant(
            dates.to_instant(timestamp.cast("timestamp_ntz"))
        ),
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_transform_returns_expected_values(spark, name):
    function, cases = EXAMPLES[name]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


TEXT_FRAGMENTS = [
    *"0129.,- \n\xa0aAIV€é",
    "12",
    "250",
    "1234",
    " - ",
    " tm ",
    "St.",
    "AB",
    "II",
    "slaapkamer",
    "99999999999",
]
PHRASES = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=9).map("".join)


def every_parser(value):
    parsers = (
        numbers.parse_amount,
        numbers.parse_count,
        numbers.parse_build_year,
        numbers.parse_number,
    )
    splitters = (
        numbers.parse_bedrooms,
        addresses.split_street,
        addresses.split_postcode_city,
        addresses.split_title_city,
    )
    return struct(
        *(parse(value).alias(parse.__name__) for parse in parsers + splitters)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(PHRASES, min_size=150, max_size=150))
def test_parsers_match_python_reference(spark, phrases):
    for phrase, (*parsed, street, address, title) in zip(
        phrases, evaluate(spark, every_parser, phrases)
    ):
        expected_ints = [
            values.none_if_unparseable(values.number(parser, phrase, "rooms"))
            for parser in ("amount", "count", "year")
        ]
        assert parsed == [
            *expected_ints,
            values.none_if_unparseable(values.number("number", phrase, "lat")),
            values.bedrooms(phrase),
        ], phrase
        assert street.asDict() == values.street(phrase), phrase
        assert address.asDict() == values.address(phrase), phrase
        assert title.asDict() == values.title_city(phrase), phrase


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=12) | st.none(), min_size=100, max_size=100))
def test_transforms_do_not_raise_on_arbitrary_text(spark, texts):
    def apply_transforms(value):
        return struct(
            *(
                function(value).alias(name)
                for name, (function, _) in EXAMPLES.items()
                if name != "instant"
            )
        )

    long_strings = [
        fragment * 20_000
        for fragment in (" ", "1", "1.000", '"', "\\", "../", " - ", "[")
    ]
    assert len(evaluate(spark, apply_transforms, texts + long_strings)) == len(
        texts
    ) + len(long_strings)
