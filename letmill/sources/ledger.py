"""Track processed sources so that a rerun can skip those whose input is unchanged.

The ledger is an append-only Parquet table in which the latest entry per source takes precedence. A run
invalidates its sources before modifying their output and records their fingerprints afterwards. Partial output
from an interrupted run is therefore never treated as complete, even if the next run reverts to earlier settings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, to_json, xxhash64

from letmill.operators.rows import last_per_key, skew_join, union_all
from letmill.sources.partitions import read_or_empty
from letmill.workspace import materialize_as_parquet

# Maximum number of source names to push down to the Parquet reader. Above this, a semi join is used.
NAMED_SOURCES = 1000


def compute_input_fingerprints(
    sources: DataFrame, inputs: Sequence[DataFrame], settings: str | None
) -> DataFrame:
    """Compute a 64-bit fingerprint (`stamp`) per source from its own row, its rows in `inputs` and the job `settings`.

    Row order, file layout and duplicates have no effect. If `settings` is None, `stamp` is null and matches no entry.
    """
    if settings is None:
        return sources.selectExpr("source", "bigint(null) AS stamp")
    hashes = union_all(
        table.select(
            "source",
            xxhash64(lit(settings), lit(table_index), to_json(struct("*"))).alias(
                "hash"
            ),
        )
        for table_index, table in enumerate([sources, *inputs])
    )
    fingerprints = (
        hashes.distinct().groupBy("source").agg(bit_xor("hash").alias("stamp"))
    )
    return fingerprints.join(sources, "source", "left_semi")


@contextmanager
def outdated_sources(stamps: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the sources whose fingerprint does not match their latest ledger entry, and record it on success."""
    ledger = read_or_empty(
        stamps.sparkSession, path, "source string, stamp bigint, entry bigint"
    )
    last_entry = ledger.agg(F.max("entry")).first()[0] or 0
    outdated = materialize_as_parquet(
        stamps.join(
            last_per_key(ledger, ["source"], ["entry"]),
            ["source", "stamp"],
            "left_anti",
        )
    )

    def append_entries(fingerprint_expr: str, entry: int) -> None:
        outdated.selectExpr(
            "source", f"{fingerprint_expr} AS stamp", f"{entry}L AS entry"
        ).write.mode("append").parquet(path)

    append_entries("bigint(null)", last_entry + 1)
    yield outdated.select("source")
    append_entries("stamp", last_entry + 2)


def filter_by_sources(sources: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to the given `sources`. Tables partitioned by source benefit from partition pruning."""
    source_names = [row.source for row in sources.limit(NAMED_SOURCES + 1).collect()]
    if len(source_names) > NAMED_SOURCES:
        return [skew_join(table, sources, ["source"], "left_semi") for table in tables]
    return [table.filter(col("source").isin(source_names)) for table in tables]
