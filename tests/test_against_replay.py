"""Check the page and feed jobs against a sequential replay of the sample crawls."""

import re
from collections import Counter, defaultdict

import pytest

from letmill.catalog import batch_jobs
from letmill.plans.crawl import paging
from letmill.plans.extraction import feeds, site_pages
from letmill.plans.publishing.backfill import (
    backfill_rule_changes,
    read_deposits_and_years,
)
from letmill.plans.publishing.daily_load import resume_listing_load
from letmill.plans.publishing.known_homes import merge_new_listings
from letmill.plans.sites import listings
from letmill.plans.sites.candidates import DETAIL_COLUMNS
from letmill.plans.sites.custom_crawl import (
    advance_custom_crawl,
    custom_crawl_carried_fields,
    custom_crawl_fetch_list,
    custom_site_crawl,
)
from letmill.plans.sites.frontier import complete_fetch_list, crawl_frontier
from letmill.plans.sites.layouts import LAYOUTS
from letmill.plans.sites.property_sheets import property_details
from letmill.sources.rules import read_rules
from tests.plain.crawler import resolve_link, simulate_crawl
from tests.plain.pages import Document, own_text, visible_text
from tests.plain.sites import (
    find_json_nodes,
    get_latest_finished_crawls,
    host,
    get_field_text,
    load_json,
    replayed,
)
from tests.plain.values import UNPARSEABLE, clean, none_if_unparseable, resolve
from tests.support import (
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


def pick(row, *columns):
    return {column: row[column] for column in columns}


def get_response_keys(page):
    return pick(page, "response_id", "source", "crawl_id")


@pytest.fixture
def store(data_dir):
    return replayed(data_dir)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_listings_per_layout(spark, data_dir, store, layout):
    expected = [
        row
        for row in store.all("listings")
        if store.sources[row["source"]]["layout"] == layout
    ]
    assert expected
    assert_same_rows(batch_jobs()[f"listings_{layout}"](spark, data_dir), expected)


def test_union_sources_includes_all_layouts(spark, data_dir, store):
    assert_same_rows(listings.union_sources(spark, data_dir), store.all("listings"))


def test_available_homes(spark, data_dir, store):
    latest_crawls = get_latest_finished_crawls(data_dir)
    available_listings = [
        row for row in store.all("listings") if row["status"] == "available"
    ]
    expected = [
        row
        for row in available_listings
        if latest_crawls.get(row["source"]) == row["crawl_id"]
    ]
    assert_same_rows(listings.available_homes(spark, data_dir), expected)


def test_listing_rejects(spark, data_dir, store):
    assert_same_rows(listings.listing_rejects(spark, data_dir), store.all("rejects"))


def test_property_details(spark, data_dir, store):
    assert_same_rows(property_details(spark, data_dir), store.all("sheets"))


def test_crawl_frontier(spark, data_dir, store):
    attempts = Counter(
        (row["source"], row["crawl_id"], row["url"], row["kind"])
        for row in store.responses
    )
    stopped_crawls = {
        (row["source"], row["crawl_id"])
        for row in read_table_rows(data_dir, "crawls")
        if not row["finished_at"]
    }
    expected = [
        row
        | {
            "attempts": attempts[tuple(row.values())],
            "stopped": (row["source"], row["crawl_id"]) in stopped_crawls,
        }
        for row in store.all("missing")
    ]
    assert_same_rows(crawl_frontier(spark, data_dir), expected)


def test_staged_listings(spark, data_dir, store):
    latest_crawls = get_latest_finished_crawls(data_dir)
    expected = []
    for row in store.all("listings"):
        if (
            row["status"] == "available"
            and latest_crawls.get(row["source"]) == row["crawl_id"]
        ):
            price = row["price"] if 100 <= (row["price"] or 0) <= 20_000 else None
            dropped_by = 200 if not price else 250 if not clean(row["city"]) else None
            layout = None if dropped_by else store.sources[row["source"]]["layout"]
            rent_per_m2 = (
                price / row["livingsurface"]
                if layout and (row["livingsurface"] or 0) > 0
                else None
            )
            staged = {
                "price": price,
                "layout": layout,
                "rent_per_m2": rent_per_m2,
                "dropped_by": dropped_by,
            }
            expected.append(
                pick(row, "source", "id", "crawl_id", "url", "city", "livingsurface")
                | staged
            )
    assert_same_rows(listings.publish_staged_listings(spark, data_dir), expected)


def test_custom_crawl_with_page_callback(spark, data_dir, store):
    expected = []
    for crawl in store.crawls.values():
        queue = [crawl.site["start_url"]]
        depths = {queue[0]: 0}
        for page in (
            page for url in queue for page in crawl.pages.values() if page["url"] == url
        ):
            document, depth = Document(page["body"]), depths[page["url"]]
            for href in (
                document.items({"locator": "a", "take": "@href"})
                if page["kind"] == "index"
                else ()
            ):
                if (link := resolve(href.strip(), page["final_url"])) not in depths:
                    depths[link] = depth + 1
                    queue.append(link)
            titles = [
                visible_text(element)
                for element in document.root.iter()
                if element.tag in ("h1", "h2")
            ]
            if page["kind"] == "detail" and any(titles[:1]):
                row = {
                    "id": page["final_url"],
                    "url": page["url"],
                    "title": titles[0],
                    "depth": depth,
                }
                expected.append(get_response_keys(page) | row)
    assert_same_rows(custom_site_crawl(spark, data_dir), expected)


def extract_index_hrefs(page):
    return (
        Document(page["body"]).items({"locator": "a", "take": "@href"})
        if page["kind"] == "index"
        else []
    )


def read_traced(page, fields):
    def coalesce_fields(record, *keys):
        return next(
            filter(None, (clean(get_field_text(record, key)) for key in keys)), None
        )

    if page["kind"] == "detail":
        titles = [
            visible_text(element)
            for element in Document(page["body"]).root.iter()
            if element.tag in ("h1", "h2")
        ]
        inherited_fields = {
            name: fields.get(name) for name in ("id", "title", "found_on", "place")
        }
        return [
            inherited_fields
            | {"url": page["url"], "heading": "".join(titles[:1]) or None}
        ], []
    links = [(href, {}) for href in extract_index_hrefs(page)]
    for record in (
        find_json_nodes(load_json(page["body"]), "objects[*]")
        if page["kind"] == "feed"
        else ()
    ):
        record_fields = {
            "id": coalesce_fields(record, "id", "object_code"),
            "title": coalesce_fields(record, "title", "short_title"),
        }
        links += [(coalesce_fields(record, "url"), record_fields)] * bool(
            coalesce_fields(record, "url")
        )
    numbered_links = (
        (link, meta | {"place": n})
        for n, (link, meta) in enumerate(links, fields.get("place", 0) + 1)
    )
    return [], [
        (resolve_link(link, page), meta | {"found_on": page["url"]})
        for link, meta in numbered_links
    ]


def test_custom_crawl_propagates_fields(spark, data_dir, store):
    traversals = (
        simulate_crawl(crawl.pages.values(), crawl.site["start_url"], read_traced)[0]
        for crawl in store.crawls.values()
    )
    expected = [
        get_response_keys(page) | row
        for visited in traversals
        for page, _, rows in visited
        for row in rows
    ]
    assert_same_rows(custom_crawl_carried_fields(spark, data_dir), expected)


def replay_fetcher_crawls(data_dir, store, parse_page):
    """Yield each crawl's key, visited pages, and missing URLs with their depth, referrer and attempt count."""

    def parse_and_filter_links(page, fields):
        domain, (rows, links) = store.sources[page["source"]][
            "allowed_domain"
        ], parse_page(page, fields)
        links = (
            (url.partition("#")[0], meta)
            for url, meta in links
            if url.lower().startswith(("http://", "https://"))
        )
        return rows, [
            link
            for link in links
            if domain is None or f".{host(link[0])}".endswith(f".{domain.lower()}")
        ]

    planned_crawls = {
        (run["source"], run["crawl_id"])
        for run in read_table_rows(data_dir, "crawls")
        if run["kept"] == "pages"
    }
    attempts = Counter(
        (row["source"], row["crawl_id"], row["url"]) for row in store.responses
    )
    for key in (
        key for key in planned_crawls | store.crawls.keys() if key[0] in store.sources
    ):
        pages = store.crawls[key].pages if key in store.crawls else {}
        visited, requested = simulate_crawl(
            pages.values(), store.sources[key[0]]["start_url"], parse_and_filter_links
        )
        missing_urls = requested.keys() - {url for url, _ in pages}
        yield key, visited, [
            (*key, url, *requested[url], attempts[*key, url]) for url in missing_urls
        ]


def test_custom_crawl_fetch_list(spark, data_dir, store):
    def parse_page(page, _):
        return [], [
            (resolve_link(href, page), {}) for href in extract_index_hrefs(page)
        ]

    expected = [
        row
        for *_, missing in replay_fetcher_crawls(data_dir, store, parse_page)
        for row in missing
    ]
    assert collect_sorted_tuples(
        custom_crawl_fetch_list(spark, data_dir), "*"
    ) == sorted(expected, key=repr)


def test_crawl_step_outputs_items_requests_and_progress(
    spark, data_dir, store, tmp_path
):
    progress_df = advance_custom_crawl(spark, data_dir, str(tmp_path), max_attempts=1)
    expected, items, requests = [], [], []
    for key, visited, missing in replay_fetcher_crawls(data_dir, store, read_traced):
        items += (
            extracted := [
                get_response_keys(page) | row
                for page, _, rows in visited
                for row in rows
            ]
        )
        requests += (pending := [row for row in missing if not row[-1]])
        max_depth = max((depth for _, depth, _ in visited), default=None)
        expected.append(
            (
                *key,
                len(visited),
                len(extracted),
                max_depth,
                len(pending),
                len(missing) - len(pending),
                not pending,
            )
        )
    assert collect_sorted_tuples(progress_df.drop("failed"), "*") == sorted(
        expected, key=repr
    )
    assert_same_rows(spark.read.json(str(tmp_path / "rows")), items)
    columns = "source", "crawl_id", "url", "depth", "referrer", "attempts"
    assert collect_sorted_tuples(
        spark.read.json(str(tmp_path / "requests")), *columns
    ) == sorted(requests, key=repr)


def test_backfill_matches_full_run_with_new_rules(spark, data_dir, store, tmp_path):
    rules = read_deposits_and_years(read_rules(spark, data_dir))
    tables = {
        name: read_table_rows(data_dir, name)
        for name in ("sources", "responses", "feed_filters")
    }
    updated_store = replayed(
        write_tables(tmp_path, site_rules=[rule._asdict() for rule in rules], **tables)
    )
    key_columns = ("source", "crawl_id", "id")
    expected = []
    before, after = (
        {tuple(map(row.get, key_columns)): row for row in replay.all("listings")}
        for replay in (store, updated_store)
    )
    for old, new in ((before.get(key), after.get(key)) for key in before | after):
        changed_fields = (
            ",".join(sorted(name for name in old if old[name] != new[name]))
            if old and new
            else ""
        )
        change = (
            "added"
            if not old
            else "removed" if not new else "changed" if changed_fields else "same"
        )
        new_values = {
            name: new and new[name]
            for name in ("deposit", "construction_year", "livingsurface")
        }
        expected.append(
            pick(old or new, *key_columns)
            | new_values
            | {"change": change, "changed_fields": changed_fields}
        )
    assert_same_rows(
        backfill_rule_changes(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "listings")).drop("layout"),
        after.values(),
    )


def test_resumed_load_matches_uninterrupted_load(spark, data_dir, store):
    expected = []
    for run in read_table_rows(data_dir, "crawls"):
        crawl = store.crawls.get((run["source"], run["crawl_id"]))
        if run["finished_at"] and crawl and (rows := crawl.listings.values()):
            prices = [row["price"] for row in rows if row["price"] is not None]
            totals = {
                "listings": len(rows),
                "available": sum(row["status"] == "available" for row in rows),
            }
            totals |= {
                "total_price": sum(prices) if prices else None,
                "crawl_day": run["started_at"].date(),
            }
            expected.append(crawl.key | totals)
    assert_same_rows(resume_listing_load(spark, data_dir), expected)


def test_merge_new_listings(spark, data_dir, store):
    latest_crawls = get_latest_finished_crawls(data_dir)
    columns = ("source", "id", "crawl_id", "status", "price")
    merged = {}
    for row in sorted(
        read_table_rows(data_dir, "listing_archive"),
        key=lambda row: (row["scraped_at"], row["row_id"]),
    ):
        action = "withdrawn" if row["source"] in latest_crawls else "untouched"
        merged[row["source"], row["id"]] = pick(row, *columns) | {
            "action": action,
            "old_price": row["price"],
        }
    for row in store.all("listings"):
        if latest_crawls.get(row["source"]) == row["crawl_id"]:
            old = merged.get((row["source"], row["id"]))
            is_unchanged = old and pick(old, "price", "status") == pick(
                row, "price", "status"
            )
            action = (
                "inserted" if not old else "unchanged" if is_unchanged else "updated"
            )
            merged[row["source"], row["id"]] = pick(row, *columns) | {
                "action": action,
                "old_price": old and old["price"],
            }
    assert_same_rows(merge_new_listings(spark, data_dir), merged.values())


def test_feed_records(spark, data_dir, store):
    expected = []
    for page in store.pages("feed"):
        for pos, record in store.records(page):
            fields = store.fields(page, record)
            row = {
                name: none_if_unparseable(fields.get(name))
                for name in feeds.COMMON_COLUMNS
            }
            photo_count = len(fields["photos"]) if "photos" in fields else None
            expected.append(
                get_response_keys(page)
                | row
                | {"pos": pos, "layout": page["layout"], "photo_count": photo_count}
            )
    assert_same_rows(feeds.scan_feed_records(spark, data_dir), expected)


def test_stored_filter_sets(spark, data_dir, store):
    expected = [
        get_response_keys(page)
        | {
            "filter_set": filter_set,
            "pos": pos,
            "id": clean(get_field_text(record, "id")),
        }
        for page in store.pages("feed")
        if page["layout"] == "nested_feed"
        for pos, record in store.records(page)
        for filter_set in {condition["filter_set"] for condition in store.filters}
        if store.passes(filter_set, record)
    ]
    assert_same_rows(feeds.filter_feed_by_spec(spark, data_dir), expected)


@pytest.mark.parametrize(("offset", "size"), [(0, 100), (3, 4), (5, 2000)])
def test_feed_slice(spark, data_dir, store, offset, size):
    rows_by_crawl = defaultdict(list)
    pages = [
        page
        for page in store.pages("feed")
        if page["layout"] in ("nested_feed", "flat_feed")
    ]
    pages.sort(
        key=lambda page: (
            int([*re.findall(r"pageNumber=(\d+)", page["url"]), 0][0]),
            page["response_id"],
        )
    )
    for page in pages:
        rows = rows_by_crawl[page["source"], page["crawl_id"]]
        for pos, record in store.records(page):
            rows.append(
                get_response_keys(page)
                | {
                    "record_no": len(rows) + 1,
                    "pos": pos,
                    "id": store.fields(page, record)["id"],
                }
            )
    expected = [
        row for rows in rows_by_crawl.values() for row in rows[offset : offset + size]
    ]
    assert_same_rows(feeds.slice_feed(spark, data_dir, offset, size), expected)


def test_cards_and_next_links(spark, data_dir, store):
    expected_cards, expected_links = [], []
    for page in store.pages("index"):
        (cards, next_url), page_keys = store.index(page), get_response_keys(
            page
        ) | pick(page, "url")
        for pos, (link, badge, _) in (
            enumerate(cards, 1) if cards else [(0, (None, None, None))]
        ):
            expected_cards.append(
                page_keys
                | {
                    "pos": pos,
                    "detail_url": link,
                    "status_raw": badge,
                    "unequal": cards is None,
                }
            )
        if next_url:
            expected_links.append(page_keys | {"next_url": next_url})
    assert_same_rows(site_pages.extract_cards(spark, data_dir), expected_cards)
    assert_same_rows(site_pages.extract_next_link(spark, data_dir), expected_links)


def test_pagination(spark, data_dir, store):
    expected = []
    for crawl in store.crawls.values():
        has_next_rule = any(
            rule["field"] == "next" for rule in store.rules[crawl.layout, "index"]
        )
        page = has_next_rule and crawl.pages.get((crawl.site["start_url"], "index"))
        visited_urls = []
        while page:
            visited_urls.append(page["url"])
            next_url = store.index(page)[1]
            next_page = crawl.pages.get((next_url, "index"))
            stop_reason = (
                "end"
                if not next_url
                else (
                    "cycle"
                    if next_url in visited_urls
                    else None if next_page else "missing"
                )
            )
            expected.append(
                get_response_keys(page)
                | {
                    "page_no": len(visited_urls),
                    "url": visited_urls[-1],
                    "next_url": next_url,
                    "ending": stop_reason,
                }
            )
            page = not stop_reason and next_page
    assert_same_rows(paging.walk_pagination(spark, data_dir), expected)


def test_next_page_by_number(spark, data_dir, store):
    expected = []
    for page in store.pages("index"):
        if page["layout"] == "script_pager" and (
            match := re.search(r"_paged=(\d+)", page["final_url"])
        ):
            cards, page_no = store.index(page)[0], int(match[1])
            decision = (
                "empty"
                if not cards
                else (
                    "rented" if any("Verhuurd" in card[2] for card in cards) else "next"
                )
            )
            next_url = (
                page["final_url"].replace(match[0], f"_paged={page_no + 1}", 1)
                if decision == "next"
                else None
            )
            expected.append(
                get_response_keys(page)
                | {"page_no": page_no, "decision": decision, "next_url": next_url}
            )
    assert_same_rows(paging.next_page_by_number(spark, data_dir), expected)


def test_raw_fields_and_hit_rates(spark, data_dir, store):
    expected, hits_by_rule = [], defaultdict(list)
    for page in store.pages("detail"):
        document = Document(page["body"])
        for rule in store.rules[page["layout"], "detail"]:
            texts = [text for item in document.items(rule) if (text := clean(item))]
            extracted = {
                "item_count": len(texts),
                "raw_value": "\n".join(texts) or None,
            }
            expected.append(
                get_response_keys(page) | pick(rule, "rule_id", "field") | extracted
            )
            hits_by_rule[
                page["source"], rule["rule_id"], rule["layout"], rule["field"]
            ].append(bool(texts))
    assert_same_rows(site_pages.extract_raw_fields(spark, data_dir), expected)

    hit_rates_df = site_pages.rule_hit_rates(spark, data_dir)
    totals = [
        (*key, len(hits), sum(hits), sum(hits) / len(hits))
        for key, hits in hits_by_rule.items()
    ]
    assert_same_rows(
        hit_rates_df, [dict(zip(hit_rates_df.columns, row)) for row in totals]
    )


def test_extracts_typed_fields_from_all_detail_pages(spark, data_dir, store):
    expected = []
    for page in store.pages("detail"):
        fields = store.fields(page)
        typed_fields = {
            name: none_if_unparseable(fields.get(name)) for name in DETAIL_COLUMNS
        }
        unparseable_fields = ",".join(
            sorted(name for name, value in fields.items() if value is UNPARSEABLE)
        )
        string_fields = {
            "photos": ";".join(typed_fields["photos"] or []),
            "unreadable": unparseable_fields,
        }
        expected.append(
            get_response_keys(page)
            | pick(page, "url", "layout")
            | typed_fields
            | string_fields
        )
    assert_same_rows(site_pages.extract_fields(spark, data_dir), expected)


def test_feature_labels(spark, data_dir, store):
    features, pages_by_label = [], defaultdict(set)
    for page in store.pages("detail"):
        rules = [
            rule
            for rule in store.rules[page["layout"], "detail"]
            if rule["label_is"] or rule["label_has"]
        ]
        document = Document(page["body"])
        for locator, extractor in {(rule["locator"], rule["take"]) for rule in rules}:
            for element in document.find({"locator": locator}):
                label, texts = "".join(own_text(element)[:1]), list(
                    filter(clean, document.take(element, extractor))
                )
                if clean(label) and texts:
                    is_mapped = any(
                        label == rule["label_is"]
                        or (rule["label_has"] or "\0") in label
                        for rule in rules
                    )
                    features.append(
                        get_response_keys(page)
                        | {
                            "label": clean(label),
                            "value": clean(texts[0]),
                            "is_mapped": is_mapped,
                        }
                    )
                    if not is_mapped:
                        pages_by_label[page["layout"], clean(label)].add(
                            (page["source"], page["response_id"])
                        )
    assert_same_rows(
        site_pages.extract_labeled_values(spark, data_dir).drop("pos", "layout"),
        features,
    )
    expected = [
        {
            "layout": layout,
            "label": label,
            "page_count": len(page_keys),
            "source_count": len(dict(page_keys)),
        }
        for (layout, label), page_keys in pages_by_label.items()
    ]
    assert_same_rows(site_pages.unmapped_feature_labels(spark, data_dir), expected)
