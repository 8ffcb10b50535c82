"""Generate tables with many ties, nulls and duplicates, and test batch jobs on empty tables."""

import random
from datetime import datetime, timedelta

import pytest

from letmill.catalog import batch_jobs
from letmill.schemas import TABLE_SCHEMAS
from tests.support import read_table_rows, write_tables

BADGES = [
    None,
    "",
    "Beschikbaar",
    "Nieuw",
    " Verhuurd\xa0",
    "verhuurd",
    "Verhuurd onder voorbehoud",
    "Verhuurder",
]


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    choice = random.Random(4).choice

    def random_timestamp():
        return datetime(2024, 2, 10) + timedelta(
            days=choice(range(0, 40, 3)), microseconds=choice([0, 7])
        )

    def random_crawl_key():
        crawl_id = choice(range(24))
        return {"source": "aaabbc"[crawl_id % 6], "crawl_id": crawl_id}

    def random_url():
        return choice(
            [
                "https://a.example/",
                "https://A.example:1/",
                "https://x.b.example/",
                "mailto:",
            ]
        ) + choice(["1", "2", "3?b&a", "3?a&b#c"])

    def make_listing(row_id):
        return random_crawl_key() | {
            "row_id": row_id,
            "scraped_at": random_timestamp(),
            "id": str(choice(range(60))),
            "url": random_url(),
            "countryid": 1,
            "status": choice(["available"] * 4 + ["rented"]),
            "title": choice([None, "", " a\r\n", '"b", \\']),
            "price": choice(
                [
                    None,
                    -(2**31),
                    99,
                    100,
                    900,
                    1000,
                    1000,
                    1001,
                    1100,
                    20_000,
                    2**31 - 1,
                ]
            ),
            "city": choice(
                [None, " ", "Velhove", " velhove\xa0", "VELHOVE", "Oud-Velhove"]
            ),
            "street": choice([None, "Laan", " laan", "LAAN"]),
            "zipcode": choice(
                [None, " ", "1234 AB", "1234ab", "5678CD", f"{row_id}XY"]
            ),
            "streetnr": choice([None, "", "-", "12 a", "12-A", "7"]),
            "livingsurface": choice([None, 0, 50, 50, 50, 60]),
            "bedrooms": choice([None, 1, 2]),
            "lat": choice([None, 0.0, 0.001, 0.003, 91.0]),
            "lon": choice([0.0, 0.002, -0.002]),
            "photos": choice(
                [
                    None,
                    [],
                    [" ", None],
                    ["none.jpg"] * 2,
                    [f"{choice(range(40))}.jpg", f"{choice(range(40))}.jpg"],
                ]
            ),
        }

    def make_response(response_id):
        choices = {
            "kind": ["index", "detail"],
            "http_status": [None, 200, 299, 404, 500],
            "body": [None, "", "é", "b"],
        }
        fields = {name: choice(options) for name, options in choices.items()}
        return (
            random_crawl_key()
            | fields
            | {
                "response_id": response_id,
                "url": random_url(),
                "final_url": choice([None, random_url()]),
                "fetched_at": random_timestamp(),
            }
        )

    def make_request(request_id):
        fields = {
            "method": choice(["GET", "POST"]),
            "request_body": choice([None, "", "x"]),
        }
        return (
            random_crawl_key()
            | fields
            | {
                "request_id": request_id,
                "url": random_url(),
                "requested_at": random_timestamp(),
            }
        )

    cards = {}
    for _ in range(260):
        card_key = random_crawl_key() | {
            "page_no": choice([1, 2, 4, 300, 900]),
            "pos": choice([1, 2, 3, 5]),
        }
        detail_url = choice([random_url()] * 9 + [None])
        cards[tuple(card_key.values())] = card_key | {
            "detail_url": detail_url,
            "status_raw": choice(BADGES),
            "seen_at": random_timestamp(),
        }
    logs = {
        "cards": list(cards.values()),
        "listing_archive": [make_listing(n) for n in range(1500)],
        "responses": [make_response(n) for n in range(900)],
        "requests": [make_request(n) for n in range(900)],
        "raw_listings": [
            random_crawl_key()
            | {
                "record_id": n,
                "url": choice([random_url()] * 9 + [None]),
                "status": choice(BADGES),
                "scraped_at": random_timestamp(),
            }
            for n in range(700)
        ],
    }
    crawls = [
        {
            "source": "aaabbc"[n % 6],
            "crawl_id": n,
            "started_at": random_timestamp(),
            "finished_at": choice([random_timestamp()] * 6 + [None]),
        }
        | {"kept": choice(["listings"] * 4 + ["pages"])}
        for n in range(2, 30)
    ]
    sources = [
        {
            "source": "a",
            "layout": "price_cell",
            "host": "A.example",
            "start_url": "/",
            "extra_statuses": [404, None],
        },
        {
            "source": "b",
            "layout": "unheard_of",
            "host": "a.example",
            "start_url": "/",
            "allowed_domain": "B.example",
        },
    ]
    logs_with_duplicates = {name: rows + rows[::5] for name, rows in logs.items()}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        crawls=crawls,
        sources=sources,
        **logs_with_duplicates,
    )


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {
        "site_rules": read_table_rows(small_dir, "site_rules")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    "name", [name for name in batch_jobs() if not name.startswith("listings_")]
)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    expected = [("all", None, None, 0)] if name == "approx_distinct_urls" else []
    assert batch_jobs()[name](spark, empty_dir).collect() == expected
