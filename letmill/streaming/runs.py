"""Shared streaming utilities: watermarks, available-now execution, and idempotent writes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from letmill.functions.dates import to_instant
from letmill.operators.rows import last_per_key
from letmill.sources.partitions import overwrite_present, read_or_empty
from letmill.workspace import setting

# Rows may arrive three days late and a crawl may take three days. The extra hour retains rows that fall
# exactly on a boundary, even when Spark counts days in a time zone with daylight saving time.
MAX_LATENESS = timedelta(days=3, hours=1)
MAX_CRAWL_DURATION = timedelta(days=3, hours=1)

# A Python worker holds a few Arrow batches at a time, so this bounds its memory regardless of input volume.
ARROW_BATCH_BYTES = 1024 * 1024

_log = logging.getLogger(__name__)


def _deduplicate_within_arrow_batches(
    stream_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep one row per key in each Arrow batch, as streaming would send all duplicates of a hot key to one task."""

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream_df.mapInArrow(keep_first, stream_df.schema)


def deduplicate_stream(
    stream_df: DataFrame,
    keys: list[str],
    time_col: str,
    watermark_col: str = "event_time",
) -> DataFrame:
    """Deduplicate a stream on `keys`, adding `time_col` as the event-time column `watermark_col`.

    A key's state expires twice the allowed lateness after its first event time. This covers duplicates
    that are timestamped up to one crawl duration later and then arrive with the maximum allowed lateness.
    """
    events_df = _deduplicate_within_arrow_batches(stream_df, keys).withColumn(
        watermark_col, to_instant(col(time_col))
    )
    return events_df.withWatermark(
        watermark_col, f"{MAX_LATENESS.total_seconds():.0f} seconds"
    ).dropDuplicatesWithinWatermark(keys)


def run_available_now(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    out_dir: str,
    output_mode: str = "append",
) -> None:
    """Call `write_fn` on each micro-batch of the available data, resuming from the checkpoint in `out_dir`."""
    query, dropped_by_batch = None, {}

    def count_late_rows() -> None:
        """Record rows dropped by the watermark. Runs after each batch, as Spark retains only recent progress."""
        if query and (progress := query.lastProgress) and progress.numInputRows:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_late_rows()
        write_fn(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    # No output waits for the watermark, so state eviction can be deferred to the next non-empty batch.
    with (
        setting(
            stream_df.sparkSession,
            "spark.sql.streaming.noDataMicroBatches.enabled",
            "false",
        ),
        setting(
            stream_df.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(ARROW_BATCH_BYTES),
        ),
    ):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    count_late_rows()
    if late_row_count := sum(dropped_by_batch.values()):
        _log.warning(
            "%s lacks %d rows that arrived more than %s late",
            out_dir,
            late_row_count,
            MAX_LATENESS,
        )


def append_batch(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch to a Parquet table idempotently. A replayed batch overwrites its own partition."""
    overwrite_present(
        batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), path, "batch_id"
    )


def append_stream(stream_df: DataFrame, out_dir: str, table_name: str) -> DataFrame:
    """Append the stream's rows to a table, and return that table."""
    path = f"{out_dir}/{table_name}"
    run_available_now(
        stream_df,
        lambda batch_df, batch_id: append_batch(batch_df, batch_id, path),
        out_dir,
    )
    return read_or_empty(stream_df.sparkSession, path, stream_df.schema).drop(
        "batch_id"
    )


def read_latest_revisions(
    spark: SparkSession, path: str, schema: str, keys: list[str]
) -> DataFrame:
    """Return the latest row per key, by batch ID, from an append-only table of revisions."""
    return last_per_key(
        read_or_empty(spark, path, f"{schema}, batch_id bigint"), keys, ["batch_id"]
    ).drop("batch_id")
