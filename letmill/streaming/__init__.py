"""Structured Streaming jobs over Parquet files that arrive in `<arrivals_dir>/<table>`.

Each call processes the files that have arrived since the previous call, stops, and returns the
cumulative result. The checkpoint and output are stored under `out_dir`, so calling it again resumes the stream.
"""

from letmill.streaming.crawl import update_distinct_requests, update_fetch_health
from letmill.streaming.current_listings import update_current_listings
from letmill.streaming.listings import update_enriched_records, update_listings
from letmill.streaming.page_completion import update_crawl_steps, update_page_decisions

__all__ = [
    "update_crawl_steps",
    "update_current_listings",
    "update_distinct_requests",
    "update_enriched_records",
    "update_fetch_health",
    "update_listings",
    "update_page_decisions",
]
