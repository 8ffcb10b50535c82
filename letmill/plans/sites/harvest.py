"""Replay stored crawls as DataFrames to find their reachable pages and extract listings.

All selected layouts are processed together, in one pass per page kind. Response bodies go through a single
join, which adds the layout, and are then reduced to a few fields. Later joins use crawl and URL as the
join key, which distributes even the largest source across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from letmill.operators.responses import (
    FETCH_ORDER,
    PAGE_KEY,
    filter_accepted_responses,
    get_earliest_records,
)
from letmill.operators.rows import first_per_key, skew_join, union_all
from letmill.plans.sites import candidates, walk
from letmill.plans.sites.layouts import (
    LAYOUTS,
    FeedLayout,
    Layout,
    PageLayout,
    has_layout,
    start_kind,
)
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS
from letmill.sources.rules import FeedFilter, Rule, read_filter_sets, read_rules
from letmill.sources.tables import read_responses_and_sources
from letmill.workspace import (
    fits_broadcast,
    materialize,
    run_concurrently,
    ensure_min_parallelism,
    materialize_as_parquet,
)

_DETAIL_PAGE_KEY = [*CRAWL_KEY, "page_url"]


def _deduplicate_listings(valid_listings: DataFrame) -> DataFrame:
    return first_per_key(
        valid_listings, [*CRAWL_KEY, "id"], [*FETCH_ORDER, "pos"]
    ).selectExpr(*LISTING_COLUMNS)


class Harvest:
    """Parse the crawls in `responses`, or only the given `crawls`, using the rules for each source's layout."""

    def __init__(
        self,
        responses: DataFrame,
        sources: DataFrame,
        rules: list[Rule],
        filter_sets: Mapping[str, list[FeedFilter]],
        layouts: Iterable[Layout] = LAYOUTS.values(),
        crawls: DataFrame | None = None,
    ):
        self.responses = responses
        self.rules = rules
        self.filter_sets = filter_sets
        self.layouts = list(layouts)
        self.sources = sources.filter(has_layout(self.layouts))
        self._chosen = (
            self.sources
            if crawls is None
            else self.sources.join(crawls.select(*CRAWL_KEY), "source")
        )
        self._paged = [
            layout for layout in self.layouts if isinstance(layout, PageLayout)
        ]
        self._feeds = [
            layout for layout in self.layouts if isinstance(layout, FeedLayout)
        ]
        self._enriched = [layout for layout in self._feeds if layout.has_details]

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        layouts: Iterable[Layout] = LAYOUTS.values(),
        crawls: DataFrame | None = None,
        source: str | None = None,
        rules: list[Rule] | None = None,
    ) -> Harvest:
        """Load the tables in `data_dir`, optionally filtering by `crawls` or `source`, or overriding the `rules`."""
        layouts = list(layouts)
        needs_filter_sets = any(
            isinstance(layout, FeedLayout) and layout.filter_set for layout in layouts
        )
        filter_sets = read_filter_sets(spark, data_dir) if needs_filter_sets else {}
        rules = read_rules(spark, data_dir) if rules is None else rules
        return cls(
            *read_responses_and_sources(spark, data_dir, source),
            rules,
            filter_sets,
            layouts,
            crawls,
        )

    @property
    def listings(self) -> DataFrame:
        """The earliest valid listing for each crawl and id."""
        valid_listings, _ = self._assessed
        return _deduplicate_listings(valid_listings)

    def listings_of(self, layouts: Iterable[Layout]) -> DataFrame:
        """Return the `listings` of sources with the given layouts, filtering before deduplication."""
        valid_listings, _ = self._assessed
        sources = self.sources.filter(has_layout(layouts)).select("source")
        return _deduplicate_listings(
            skew_join(valid_listings, sources, ["source"], "left_semi")
        )

    @property
    def rejects(self) -> DataFrame:
        """One row per rejected page or record and `reason`."""
        _, rejects = self._assessed
        return rejects

    @property
    def wanted_pages(self) -> DataFrame:
        """The `url` and `kind` of each page the crawls require, whether or not it is stored."""
        detail_stop_layouts = [
            layout for layout in self._paged if layout.stops_on_details
        ]
        index_pages, details, records = self._read(
            detail_stop_layouts, self._enriched, candidates.RECORD_HELPER_COLUMNS
        )
        join_keys = [key for key in CRAWL_KEY if key in self._chosen.columns]
        crawls = (
            self.responses.select(*CRAWL_KEY).distinct().join(self._chosen, join_keys)
        )
        required_page_dfs = [
            crawls.select(
                *CRAWL_KEY, col("start_url").alias("url"), start_kind().alias("kind")
            )
        ]
        if self._paged:
            reached = walk.find_reached_pages(index_pages, self._paged, details)
            required_page_dfs.append(
                reached.selectExpr(*CRAWL_KEY, "next_url AS url", "'index' AS kind")
            )
            required_page_dfs.append(
                walk.get_followed_links(reached, self._paged).withColumn(
                    "kind", lit("detail")
                )
            )
        if self._enriched:
            required_page_dfs.append(records.selectExpr(*PAGE_KEY, "'detail' AS kind"))
        return union_all(required_page_dfs).filter("url IS NOT NULL").distinct()

    @cached_property
    def _accepted(self) -> DataFrame:
        """The accepted responses of the selected crawls.

        The selection's size is checked up front; otherwise Spark would shuffle every response body before
        finding that the selection is small enough to broadcast.
        """
        crawls = (
            materialize_as_parquet(self._chosen.select(*CRAWL_KEY))
            if "crawl_id" in self._chosen.columns
            else None
        )
        if crawls is None or not fits_broadcast(crawls):
            return filter_accepted_responses(self.responses, self._chosen)
        responses = skew_join(self.responses, broadcast(crawls), CRAWL_KEY, "left_semi")
        # Repartition to avoid skew: a small subset of the log, such as the latest crawls, sits in only a few files.
        if 2 * responses.count() < self.responses.count():
            responses = responses.repartition(
                crawls.sparkSession.sparkContext.defaultParallelism, "response_id"
            )
        return filter_accepted_responses(responses, self.sources)

    def _read(
        self,
        detail_layouts: list[Layout],
        feed_layouts: list[FeedLayout],
        columns: Mapping[str, str],
    ) -> list:
        """Materialize index pages, typed detail responses and feed records in one pass each; None if not needed."""
        accepted = self._accepted

        def extract_feed_records() -> DataFrame:
            responses = ensure_min_parallelism(
                accepted.filter((col("kind") == "feed") & has_layout(feed_layouts))
            )
            records = candidates.wanted_records(
                responses,
                self.rules,
                feed_layouts,
                self.filter_sets,
                columns,
                every_body=True,
            )
            return (
                get_earliest_records(materialize(records), "page_url")
                .filter("is_wanted")
                .drop("is_wanted")
            )

        passes = [
            lambda: (
                materialize(walk.build_index_pages(accepted, self.rules, self._paged))
                if self._paged
                else None
            ),
            lambda: (
                materialize(
                    candidates.extract_typed_details(
                        accepted, self.rules, detail_layouts
                    )
                )
                if detail_layouts
                else None
            ),
            lambda: extract_feed_records() if feed_layouts else None,
        ]
        return run_concurrently(self.responses.sparkSession, passes)

    @cached_property
    def _assessed(self) -> tuple[DataFrame, DataFrame]:
        index_pages, details, records = self._read(
            [*self._paged, *self._enriched], self._feeds, candidates.RECORD_COLUMNS
        )

        def get_earliest_details(layouts: list[Layout]) -> DataFrame:
            return first_per_key(
                details.filter(has_layout(layouts)), _DETAIL_PAGE_KEY, FETCH_ORDER
            )

        candidate_dfs = []
        if self._paged:
            reached = walk.find_reached_pages(index_pages, self._paged, details)
            followed_links = walk.get_followed_links(
                reached, self._paged
            ).withColumnRenamed("url", "page_url")
            pages = get_earliest_details(self._paged).join(
                followed_links, _DETAIL_PAGE_KEY, "left_semi"
            )
            candidate_dfs += [
                candidates.build_page_candidates(pages, self._paged),
                candidates.build_unequal_list_candidates(reached),
            ]
        if self._enriched:
            records = skew_join(
                records,
                candidates.to_detail_struct(get_earliest_details(self._enriched)),
                PAGE_KEY,
                "left",
            )
            is_missing_detail = (
                has_layout(self._enriched) & isnotnull("url") & isnull("detail")
            )
            records = candidates.fill_from_detail(records.filter(~is_missing_detail))
        if self._feeds:
            candidate_dfs.append(candidates.build_record_candidates(records))
        return candidates.split_rejects(materialize(union_all(candidate_dfs)))
