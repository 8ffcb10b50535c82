"""Reference crawler that visits stored pages sequentially in breadth-first order."""

import copy

from tests.plain.values import resolve


def simulate_crawl(pages, start_url, parse_page):
    """Return (page, depth, rows) for each visited page, and a mapping of requested URLs to (depth, referrer).

    `parse_page(page, fields)` returns a page's rows and its links as (URL, fields to pass to the linked page) pairs.
    """
    pages_by_url = {}
    requested = {start_url: (0, None)}
    visited = []
    for page in pages:
        pages_by_url.setdefault(page["url"], []).append(page)
    next_frontier = {start_url: {}}
    while next_frontier:
        frontier, next_frontier = next_frontier, {}
        frontier_pages = (
            page for url in frontier for page in pages_by_url.get(url, ())
        )
        for page in sorted(
            frontier_pages, key=lambda page: (page["fetched_at"], page["response_id"])
        ):
            rows, links = parse_page(page, copy.deepcopy(frontier[page["url"]]))
            visited.append((page, depth := requested[page["url"]][0], rows))
            for url, fields in links:
                if url not in requested:
                    requested[url], next_frontier[url] = (
                        depth + 1,
                        page["url"],
                    ), fields
    return visited, requested


def resolve_link(link, page):
    return resolve(link.strip(), page.get("final_url") or page["url"])
