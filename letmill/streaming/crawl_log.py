"""A Parquet log of a stream's rows for active crawls, in which each micro-batch looks up its crawls' history.

The table is partitioned by day and then by crawl bucket. A lookup reads only its crawls' buckets,
for the days that can contain their rows. Files are sorted by crawl and use small row groups and
pages, so that the Parquet reader can skip the other crawls in those buckets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from letmill.operators.rows import skew_join
from letmill.schemas import CRAWL_KEY
from letmill.streaming.runs import MAX_CRAWL_DURATION
from letmill.workspace import list_entry_names, setting

# Part of the storage layout, so it must not change while a stream has an existing log.
NUM_BUCKETS = 32

# Maximum number of crawl IDs to push down to the Parquet reader. Above this, only the semi join filters crawls.
NAMED_CRAWLS = 10_000

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.row.count.limit": 500,
}


def get_crawl_bucket() -> Column:
    """Return the hash bucket for a row's crawl key."""
    return pmod(xxhash64(*CRAWL_KEY), lit(NUM_BUCKETS))


def _list_active_partitions(
    batch: DataFrame, path: str, start_dates: dict[int, date]
) -> list[str]:
    """List each bucket's partition paths from its start date onwards, without listing older day directories."""
    spark = batch.sparkSession
    min_day_by_bucket = {
        f"bucket={bucket}": f"day={day}" for bucket, day in start_dates.items()
    }
    days = [
        day
        for day in list_entry_names(spark, path)
        if day >= min(min_day_by_bucket.values())
    ]
    partitions = (
        (day, bucket)
        for day in days
        for bucket in list_entry_names(spark, f"{path}/{day}")
    )
    return [
        f"{path}/{day}/{bucket}"
        for day, bucket in partitions
        if bucket in min_day_by_bucket and day >= min_day_by_bucket[bucket]
    ]


def log_batch_and_read_history(
    batch: DataFrame, batch_id: int, event_time: Column, path: str
) -> DataFrame:
    """Append a materialized micro-batch to the log and return all rows from earlier batches for the same crawls.

    A batch is written to the day partition of its latest row, so days more than `MAX_CRAWL_DURATION` before
    a row contain no data for its crawl. A replayed batch is appended again, so readers must deduplicate.
    """
    spark = batch.sparkSession
    log_rows = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
    time_ranges = (
        batch.groupBy(get_crawl_bucket())
        .agg(F.min(event_time), F.max(event_time))
        .collect()
    )
    if not time_ranges:
        return batch
    partition_paths = _list_active_partitions(
        batch,
        path,
        {
            bucket: (min_time - MAX_CRAWL_DURATION).date()
            for bucket, min_time, _ in time_ranges
        },
    )
    history = (
        spark.read.schema(log_rows.schema)
        .format("parquet")
        .load(partition_paths)
        .filter(col("batch_id") < batch_id)
    )
    crawl_ids = batch.select("crawl_id").distinct().limit(NAMED_CRAWLS + 1).collect()
    if len(crawl_ids) <= NAMED_CRAWLS:
        history = history.filter(
            f"crawl_id IN ({', '.join(f'{row.crawl_id}L' for row in crawl_ids)})"
        )

    bucketed = log_rows.withColumn("bucket", get_crawl_bucket()).hint(
        "rebalance", "bucket"
    )
    writer = (
        bucketed.sortWithinPartitions("bucket", "crawl_id")
        .write.partitionBy("bucket")
        .options(**_PARQUET_WRITE_OPTIONS)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        writer.mode("append").parquet(
            f"{path}/day={max(max_time for *_, max_time in time_ranges).date()}"
        )
    return skew_join(
        history, batch.select(*CRAWL_KEY).distinct(), CRAWL_KEY, "left_semi"
    ).drop("batch_id")
