"""Sequential reference implementation that replays crawls page by page, in fetch order."""

import json
import re
from collections import defaultdict
from functools import cache
from itertools import count, takewhile

from letmill.schemas import LISTING_COLUMNS
from tests.plain import values
from tests.plain.pages import Document, markup
from tests.plain.values import UNPARSEABLE, clean, none_if_unparseable, status
from tests.support import read_table_rows

INVALID_JSON = object()
ADDRESS_FIELDS = {"street", "house_number", "zipcode", "place"}


def load_json(body):
    try:
        return json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return INVALID_JSON


def find_json_nodes(node, path):
    nodes = [node]
    for step in re.findall(r"\[.*?\]|[^.\[]+", path):
        if step.startswith("["):
            array_slice = (
                slice(None)
                if step == "[*]"
                else slice(int(step[1:-1]), int(step[1:-1]) + 1)
            )
            nodes = [
                child
                for parent in nodes
                if isinstance(parent, list)
                for child in parent[array_slice]
            ]
        else:
            nodes = [
                parent[step]
                for parent in nodes
                if isinstance(parent, dict) and step in parent
            ]
    return nodes


def as_text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def get_field_text(record, key):
    return as_text(record.get(key)) if isinstance(record, dict) else None


def scalars(record, rule):
    flattened = [
        x
        for node in find_json_nodes(record, rule["locator"])
        for x in (node if isinstance(node, list) else [node])
    ]
    return [text for text in map(as_text, flattened) if text is not None]


def host(url):
    match = re.search("://([^/?#]*)", url or "")
    return (match and match[1].split("@")[-1].split(":")[0].lower()) or None


def matches_filter(condition, record):
    value = get_field_text(record, condition["field"])
    op = condition["op"].upper()
    if op == "GTE":
        amount = none_if_unparseable(values.number("number", value, "lat"))
        return amount is not None and amount >= float(condition["operands"][0])
    in_operands = value in condition["operands"]
    return in_operands if op == "EQ" else op in ("NE", "NIN") and not in_operands


class Store:
    """Input tables from one data directory and the results of replaying all its crawls."""

    def __init__(self, data_dir):
        self.sources = {
            row["source"]: row for row in read_table_rows(data_dir, "sources")
        }
        self.filters = read_table_rows(data_dir, "feed_filters")
        self.rules = defaultdict(list)
        for rule in sorted(
            read_table_rows(data_dir, "site_rules"), key=lambda rule: rule["priority"]
        ):
            self.rules[rule["layout"], rule["kind"]].append(rule)
        self.responses = list(
            {
                row["response_id"]: row
                for row in read_table_rows(data_dir, "responses")
            }.values()
        )
        self.accepted, self.crawls = [], {}
        for row in sorted(
            self.responses, key=lambda row: (row["fetched_at"], row["response_id"])
        ):
            if site := self.sources.get(row["source"]):
                crawl = self.crawls.setdefault(
                    (row["source"], row["crawl_id"]), Crawl(self, site, row["crawl_id"])
                )
                accepted_statuses = [
                    *range(200, 300),
                    *filter(None, site["extra_statuses"] or []),
                ]
                if row["body"] is not None and row["http_status"] in accepted_statuses:
                    self.accepted.append(
                        row
                        | {
                            "final_url": row["final_url"] or row["url"],
                            "layout": site["layout"],
                        }
                    )
                    crawl.pages.setdefault((row["url"], row["kind"]), self.accepted[-1])
        for crawl in self.crawls.values():
            crawl.replay()

    def pages(self, kind):
        return [
            page
            for crawl in self.crawls.values()
            for page in crawl.pages.values()
            if page["kind"] == kind
        ]

    def all(self, attribute):
        return [
            row
            for crawl in self.crawls.values()
            for row in getattr(crawl, attribute).values()
        ]

    def winner(self, page, field, extract_items):
        rules = [
            rule
            for rule in self.rules[page["layout"], page["kind"]]
            if rule["field"] == field
        ]
        for rule in rules:
            if any(map(clean, items := extract_items(rule))):
                return rule, items
        return (rules[0], []) if rules else (None, None)

    def fields(self, page, record=None):
        extract_items = (
            (lambda rule: scalars(record, rule))
            if page["kind"] == "feed"
            else Document(page["body"]).items
        )
        names = {rule["field"] for rule in self.rules[page["layout"], page["kind"]]} - {
            "record"
        }
        return {
            name: values.parse(
                *self.winner(page, name, extract_items), page["final_url"]
            )
            for name in names
        }

    def records(self, page):
        paths = [
            rule["locator"]
            for rule in self.rules[page["layout"], "feed"]
            if rule["field"] == "record"
        ]
        return (
            list(enumerate(find_json_nodes(load_json(page["body"]), paths[0]), 1))
            if paths
            else []
        )

    def passes(self, filter_set, record):
        return all(
            matches_filter(condition, record)
            for condition in self.filters
            if condition["filter_set"] == filter_set
        )

    def index(self, page):
        """Return the (link, badge, markup) cards, or None if link and badge counts differ, and the next page URL."""
        document = Document(page["body"])

        def extract_all(field, scope=None):
            return self.winner(page, field, lambda rule: document.items(rule, scope))[1]

        def extract_first(field, scope=None):
            return (extract_all(field, scope) or [None])[0]

        card_rules = [
            rule
            for rule in self.rules[page["layout"], "index"]
            if rule["field"] == "card"
        ]
        links = extract_all("link") or []
        badges = extract_all("badge")
        if card_rules:
            cards = [
                (
                    extract_first("link", node),
                    extract_first("badge", node),
                    markup(node),
                )
                for node in document.find(card_rules[0])
            ]
        elif badges is None or len(badges) == len(links):
            cards = [(link, badges and badges[i], "") for i, link in enumerate(links)]
        else:
            cards = None
        base_url = page["final_url"]
        cards = cards and [
            (values.resolve(clean(link), base_url), clean(badge), text)
            for link, badge, text in cards
        ]
        return cards, values.resolve(clean(extract_first("next")), base_url)


class Crawl:
    def __init__(self, store, site, crawl_id):
        self.store = store
        self.site = site
        self.layout = site["layout"]
        self.key = {"source": site["source"], "crawl_id": crawl_id}
        self.pages = {}
        self.listings = {}
        self.rejects = {}
        self.missing = {}
        self.sheets = {}

    def fetch(self, url, kind):
        if url is not None and (url, kind) not in self.pages:
            self.missing[url, kind] = self.key | {"url": url, "kind": kind}
        return self.pages.get((url, kind))

    def allowed(self, url):
        domain = self.site["allowed_domain"]
        return domain is None or f".{host(url)}".endswith(f".{domain.lower()}")

    def reject(self, page, pos, reason):
        entry = {"response_id": page["response_id"], "pos": pos, "reason": reason}
        self.rejects[tuple(entry.values())] = entry | self.key | {"url": page["url"]}

    def listing(self, fields, required_fields):
        """Build a listing row and return it with the names of its unparseable or missing required fields."""
        invalid_fields = [
            name
            for name, value in fields.items()
            if value is UNPARSEABLE and name != "price"
        ]
        row = {
            name: none_if_unparseable(fields.get(name)) for name in LISTING_COLUMNS
        } | self.key
        row["status"], row["photos"] = row["status"] or "available", ";".join(
            row["photos"] or []
        )
        row["available_date"], row["countryid"] = (
            values.parse_numeric_date(row["availablefromdate"]),
            1,
        )
        return row, invalid_fields + [
            name for name in required_fields if row[name] is None
        ]

    def offer(self, page, pos, fields, required_fields):
        row, invalid_fields = self.listing(fields, required_fields)
        for reason in invalid_fields:
            self.reject(page, pos, reason)
        if not invalid_fields:
            self.listings.setdefault(row["id"], row)

    def replay(self):
        if self.layout.endswith("_feed"):
            self.read_feeds()
        elif (self.layout, "index") in self.store.rules:
            self.read_details(
                {link for link in self.walk() if self.fetch(link, "detail")}
            )
        if self.layout == "script_pager":
            self.read_sheets()

    def wanted_records(self, page):
        for pos, record in self.store.records(page):
            fields = self.store.fields(page, record)
            if self.layout == "nested_feed":
                is_eligible = status(
                    fields["badge"]
                ) == "available" and self.store.passes("standard", record)
                fields["url"] = (
                    fields["slug"]
                    and f"https://{self.site['host']}/woning/{fields['slug']}"
                )
            elif self.layout == "flat_feed":
                is_eligible = fields["badge"] == "Beschikbaar"
                parts = [
                    fields["city"],
                    fields["street"] and fields["street"].replace(" ", "-"),
                    fields["id"],
                ]
                fields["url"] = (
                    f"https://{self.site['host']}/woning?{'/'.join(parts)}"
                    if all(parts)
                    else None
                )
            else:
                expected = (
                    ("Beschikbaar", "huur")
                    if self.layout == "rich_feed"
                    else ("beschikbaar", "per maand")
                )
                is_eligible = (fields["badge"], fields["offer"]) == expected
            if is_eligible:
                yield pos, fields

    def read_feeds(self):
        self.fetch(self.site["start_url"], "feed")
        for page in (page for page in self.pages.values() if page["kind"] == "feed"):
            if load_json(page["body"]) is INVALID_JSON:
                self.reject(page, 0, "not_json")
            for pos, fields in self.wanted_records(page):
                if self.layout in ("rich_feed", "thin_feed") and fields["url"]:
                    if not (detail_page := self.fetch(fields["url"], "detail")):
                        continue
                    fields |= self.store.fields(detail_page)
                self.offer(page, pos, fields, ["id", "url"])

    def total_pages(self, page):
        try:
            data, _ = json.JSONDecoder().raw_decode(
                page["body"].split("window.FWP_JSON = ")[1]
            )
            return data["preload_data"]["settings"]["pager"]["total_pages"]
        except (LookupError, ValueError):
            return 0

    def is_rented(self, link):
        page = self.pages.get((link, "detail"))
        return page is not None and self.store.fields(page)["status"] == "rented"

    def walk(self):
        page = self.fetch(self.site["start_url"], "index")
        visited_urls = set()
        if self.layout == "script_pager":
            for page_no in range(1, self.total_pages(page) + 1 if page else 0):
                page = self.fetch(f"{self.site['start_url']}?_paged={page_no}", "index")
                cards = self.store.index(page)[0] if page else []
                if all(badge == "Verhuurd" for _, badge, _ in cards):
                    break
                yield from (link for link, _, _ in cards)
            return
        while page and page["url"] not in visited_urls:
            visited_urls.add(page["url"])
            cards, next_url = self.store.index(page)
            if cards is None:
                self.reject(page, 0, "unequal_lists")
            if self.layout == "feature_table":
                links = [
                    link
                    for link, badge, _ in cards
                    if "AVAILABLE" in (badge or "").split()
                ]
            else:
                links = [
                    link
                    for link, badge, _ in cards or []
                    if status(badge) == "available"
                ]
            if self.layout == "house_slider":
                links = list(filter(self.allowed, links))
                if all(map(self.is_rented, links)):
                    return
            yield from links
            if self.layout == "banner_list" or (
                self.layout == "card_grid" and cards is not None and not links
            ):
                return
            page = self.fetch(next_url, "index")

    def read_details(self, links):
        for page in (
            page
            for page in self.pages.values()
            if page["kind"] == "detail" and page["url"] in links
        ):
            fields = self.store.fields(page) | dict.fromkeys(
                ["id", "url"], page["final_url"]
            )
            if self.layout == "badge_list" or (
                fields.get("status") != "rented"
                and fields.get("badge") != "- verhuurd -"
            ):
                self.offer(page, 0, fields, ["title"])

    def read_sheets(self):
        pages = takewhile(
            bool,
            (
                self.pages.get((f"{self.site['start_url']}?_paged={n}", "index"))
                for n in count(1)
            ),
        )
        cards = (
            card
            for cards in takewhile(bool, (self.store.index(page)[0] for page in pages))
            for card in cards
        )
        for link, _, _ in takewhile(lambda card: "Verhuurd" not in card[2], cards):
            if self.allowed(link) and (page := self.pages.get((link, "detail"))):
                fields = self.store.fields(page | {"layout": "property_sheet"})
                missing_fields = {
                    name for name, value in fields.items() if value is None
                } - ADDRESS_FIELDS
                self.sheets[link] = (
                    self.key
                    | {"url": link}
                    | fields
                    | dict.fromkeys(missing_fields, "N/A")
                )


@cache
def replayed(data_dir):
    return Store(data_dir)


def get_latest_finished_crawls(data_dir):
    """Map each source to the ID of its latest finished crawl that stored pages."""
    crawls = sorted(
        read_table_rows(data_dir, "crawls"),
        key=lambda row: (row["started_at"], row["crawl_id"]),
    )
    return {
        row["source"]: row["crawl_id"]
        for row in crawls
        if row["kept"] == "pages" and row["finished_at"]
    }
