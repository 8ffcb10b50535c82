"""Builders for small synthetic agency sites whose markup matches the sample site rules."""

import json
from itertools import count

from tests.support import make_timestamp, read_table_rows, write_tables

BADGES = {"A": "Beschikbaar", "R": "Verhuurd", "O": "Onder optie"}
_response_ids = count(1)


def source(name, layout, **extra):
    host = f"{name}.example"
    return {
        "source": name,
        "layout": layout,
        "host": host,
        "start_url": f"https://{host}/",
        "allowed_domain": host,
    } | extra


def make_response(name, kind, path, body, **extra):
    response_id = next(_response_ids)
    fields = {
        "source": name,
        "crawl_id": 1,
        "kind": kind,
        "url": f"https://{name}.example/{path}",
        "body": body,
    }
    return (
        fields
        | {
            "response_id": response_id,
            "http_status": 200,
            "fetched_at": make_timestamp(milliseconds=response_id),
        }
        | extra
    )


def make_detail_page(
    title="Laan 1", status="Beschikbaar", rooms="3", price="€ 1.250,-"
):
    """Build detail page HTML that matches the card_grid, house_slider, span_list and script_pager rules."""
    return f"""<div class=house-info__content><h1 class=street-address>{title}</h1></div>
        <h2 class=house-info__title>{title}</h2><h1><span class=object-address-line>{title}</span></h1>
        <p><strong>Status:</strong><span>{status}</span><p><strong>Aantal kamers</strong><span>{rooms}</span>
        <p><strong>Vraagprijs</strong><span>{price}</span>
        <p><span class=transactiestatus><span class=kenmerkValue>{status}</span></span>
        <div class=object-feature-status><div class=object-feature-info>{status}</div></div>"""


def card(link, badge):
    """Build card HTML for the card_grid, house_slider and script_pager rules, omitting the badge if it is None."""
    badge_html = "" if badge is None else f"<div class=object-status>{badge}</div>"
    return f"""<div class="col-12 col-lg-6 col-xl-4"><div class=object-image>
        <a class=card-property href="{link}"><div class=card-property__image>{badge_html}</div></a></div></div>"""


def make_paginated_site(name, pages, total_pages=None):
    """Build responses from page specs such as `["AR", "", "A"]`, with one badge code per card (`?` for no badge).

    Card 2 on page 1 links to `/1-2`. If `total_pages` is set, pages are numbered and a script declares that count.
    """
    rows = []
    if total_pages is not None:
        pager_json = json.dumps(
            {"preload_data": {"settings": {"pager": {"total_pages": total_pages}}}}
        )
        rows.append(
            make_response(
                name,
                "index",
                "",
                f"<script>window.FWP_JSON = {pager_json};</script>{card('/0-1', 'Verhuurd')}",
            )
        )
    for page_no, badge_codes in enumerate(pages, 1):
        if badge_codes is not None:
            badges = {
                f"{page_no}-{pos}": BADGES.get(code)
                for pos, code in enumerate(badge_codes, 1)
            }
            cards = "".join(card(f"/{slug}", badge) for slug, badge in badges.items())
            path = "" if page_no == 1 and total_pages is None else f"?_paged={page_no}"
            rows.append(
                make_response(
                    name,
                    "index",
                    path,
                    f'{cards}<a class="next page-numbers" href="?_paged={page_no + 1}">',
                )
            )
            rows += [
                make_response(name, "detail", slug, make_detail_page(status=badge))
                for slug, badge in badges.items()
            ]
    return rows


def flat_record(house_id, **extra):
    return {
        "house_id": house_id,
        "front_status": "Beschikbaar",
        "city": "Den Velhove",
        "street": "Lange Laan",
    } | extra


def flat_feed(name, *records, path="", **extra):
    return make_response(name, "feed", path, json.dumps(records), **extra)


def make_finished_crawl(name, crawl_id, days=0):
    return {
        "source": name,
        "crawl_id": crawl_id,
        "kept": "pages",
        "started_at": make_timestamp(days=days),
        "finished_at": make_timestamp(days=days),
    }


def write_site_tables(folder, small_dir, **tables):
    """Write the given tables along with the sample site rules and feed filters."""
    config_tables = {
        name: read_table_rows(small_dir, name)
        for name in ("site_rules", "feed_filters")
    }
    return write_tables(folder, **config_tables, **tables)
