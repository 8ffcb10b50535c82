"""Resumable incremental load of finished crawls into a listings table partitioned by crawl day.

A single pass stages all pending days in the `extracted` table, which is reused after a restart. Each day
is then published and committed separately. Data is always written before its ledger entry, so a
partially written day is absent from the ledger and the next run overwrites it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from letmill.functions.status import AVAILABLE
from letmill.operators.crawls import get_finished_crawls
from letmill.operators.rows import skew_join
from letmill.plans.sites.harvest import Harvest
from letmill.schemas import CRAWL_KEY, LISTING_COLUMNS, to_ddl
from letmill.sources.partitions import (
    overwrite_present,
    read_or_empty,
    replace_partitions,
)
from letmill.sources.tables import read_table
from letmill.workspace import (
    resolve_output_folder,
    run_concurrently,
    materialize_as_parquet,
)

_DAY_STATE_COLUMNS = ["crawl_day", "responses"]
_LEDGER_SCHEMA = "crawl_day date, responses bigint, listings bigint"
_LISTINGS_SCHEMA = to_ddl({**LISTING_COLUMNS, "crawl_day": "date"})


def read_loaded_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current contents of the listings table."""
    return read_or_empty(spark, f"{out_dir}/listings", _LISTINGS_SCHEMA)


class DailyLoad:
    """A single load run over a snapshot of the crawls that had finished when it started."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir
        responses = read_table(spark, data_dir, "responses")
        response_counts = responses.groupBy(*CRAWL_KEY).agg(
            count_distinct("response_id").alias("responses")
        )
        crawls = get_finished_crawls(read_table(spark, data_dir, "crawls")).join(
            response_counts, CRAWL_KEY
        )
        self._crawls = materialize_as_parquet(
            crawls.withColumn("crawl_day", col("started_at").cast("date"))
        )
        self._days = self._crawls.groupBy("crawl_day").agg(
            F.sum("responses").alias("responses")
        )

    def pending_days(self) -> list[date]:
        """Return the days to load, in order. A late-finishing crawl or late response makes a loaded day pending again."""
        return sorted(row.crawl_day for row in self._pending().collect())

    def run(self) -> None:
        """Load all pending days. A day may use only one task, so several are written concurrently."""
        days = self._extracted_days()
        batch_size = self._spark.sparkContext.defaultParallelism
        for start in range(0, len(days), batch_size):
            self._publish(days[start : start + batch_size])

    def run_first_day(self) -> None:
        """Load pending days up to and including the first with listings, as a smoke test before the full load."""
        for day in self._extracted_days():
            self._publish([day])
            if day.listings:
                return

    def _stored(self, relative_path: str, schema: str) -> DataFrame:
        return read_or_empty(self._spark, f"{self._out_dir}/{relative_path}", schema)

    def _pending(self) -> DataFrame:
        return self._days.join(
            self._stored("loaded_days", _LEDGER_SCHEMA), _DAY_STATE_COLUMNS, "left_anti"
        )

    def _extracted_days(self) -> list[Row]:
        """Extract the pending days that are not yet staged, and return the ledger entries of all pending days."""
        unstaged_days = (
            self._pending()
            .join(
                self._stored("extracted_days", _LEDGER_SCHEMA),
                _DAY_STATE_COLUMNS,
                "left_anti",
            )
            .collect()
        )
        if unstaged_days:
            day_filter = col("crawl_day").isin([day.crawl_day for day in unstaged_days])
            crawls = self._crawls.filter(day_filter).select(*CRAWL_KEY, "crawl_day")
            days = self._days.filter(day_filter)
            listings = skew_join(
                Harvest.of_tables(self._spark, self._data_dir, crawls=crawls).listings,
                crawls,
                CRAWL_KEY,
            )
            replace_partitions(
                listings, f"{self._out_dir}/extracted", "crawl_day", covering=days
            )
            counts = (
                self._stored("extracted", _LISTINGS_SCHEMA)
                .filter(day_filter)
                .groupBy("crawl_day")
                .count()
            )
            ledger_entries = days.join(counts, "crawl_day", "left").selectExpr(
                *_DAY_STATE_COLUMNS, "ifnull(count, 0) AS listings"
            )
            ledger_entries.write.mode("append").parquet(
                f"{self._out_dir}/extracted_days"
            )
        return sorted(
            self._pending()
            .join(self._stored("extracted_days", _LEDGER_SCHEMA), _DAY_STATE_COLUMNS)
            .collect()
        )

    def _publish(self, days: Sequence[Row]) -> None:
        table_path = f"{self._out_dir}/listings"
        writes = [
            partial(overwrite_present, self._rows(day), table_path, "crawl_day")
            for day in days
            if day.listings
        ]
        run_concurrently(self._spark, writes)
        for day in days:
            literals = (
                f"DATE '{day.crawl_day}'",
                f"{day.responses}L",
                f"{day.listings}L",
            )
            ledger_entry = (
                self._spark.range(1, numPartitions=1)
                .selectExpr(*literals)
                .toDF(*_DAY_STATE_COLUMNS, "listings")
            )
            if not day.listings:
                replace_partitions(
                    self._rows(day), table_path, "crawl_day", covering=ledger_entry
                )
            ledger_entry.write.mode("append").parquet(f"{self._out_dir}/loaded_days")

    def _rows(self, day: Row) -> DataFrame:
        listings = self._stored(
            f"extracted/crawl_day={day.crawl_day}", to_ddl(LISTING_COLUMNS)
        )
        return listings.withColumn("crawl_day", lit(day.crawl_day))


def resume_listing_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first day, resume for the rest, rerun for late-arriving data, and summarize the table per crawl."""
    output_dir = resolve_output_folder(spark, out_dir, "resume_listing_load")
    DailyLoad(spark, data_dir, output_dir).run_first_day()
    DailyLoad(spark, data_dir, output_dir).run()
    DailyLoad(spark, data_dir, output_dir).run()
    return (
        read_loaded_listings(spark, output_dir)
        .groupBy(*CRAWL_KEY, "crawl_day")
        .agg(
            count("*").alias("listings"),
            count_if(col("status") == AVAILABLE).alias("available"),
            F.sum("price").alias("total_price"),
        )
    )
