"""A merge-on-read table of homes, where the cost of an upsert is proportional to the rows upserted.

Each upsert writes a new Parquet directory followed by a commit marker, so an interrupted write leaves
the table unchanged. Reads deduplicate rows across all active parts. When parts accumulate, the
newer ones are compacted into one, which rewrites each row only a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from letmill.operators.rows import last_per_key
from letmill.schemas import HOME_KEY, to_ddl
from letmill.workspace import create_marker, list_entry_names, get_size_bytes

MAX_PARTS = 8


class Part(NamedTuple):
    """A data directory with one row per home, covering versions `first` through `last`."""

    first: int
    last: int
    name: str


def newest_version(rows: DataFrame) -> DataFrame:
    """Return the row with the highest `version` for each home."""
    return last_per_key(rows, HOME_KEY, ["version"])


@dataclass(frozen=True)
class HomeTable:
    """A single-writer table of homes. `resolve` reduces rows, tagged with their part's `version`, to one per home."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    resolve: Callable[[DataFrame], DataFrame] = newest_version

    def parts(self) -> list[Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        committed_parts = [
            Part(*map(int, name.split("-")[:2]), name)
            for name in list_entry_names(self.spark, f"{self.path}/markers")
        ]
        active_parts = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def superseded(self) -> list[str]:
        """Return the paths of obsolete parts and markers. They are retained until explicitly expired."""
        active_names = {part.name for part in self.parts()}
        base_dirs = (f"{self.path}/markers", f"{self.path}/parts")
        return [
            f"{base_dir}/{name}"
            for base_dir in base_dirs
            for name in list_entry_names(self.spark, base_dir)
            if name not in active_names
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first upsert."""
        return self._resolved(self.parts())

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must have at most one row per home. Existing files are never modified."""
        parts = self.parts()
        version = parts[-1].last + 1 if parts else 0
        parts += self._write(rows, version, version)
        if len(parts) > MAX_PARTS:
            sizes = [get_size_bytes(self.spark, self._folder(part)) for part in parts]
            compaction_start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
            )
            if compaction_start is not None:
                self._write(
                    self._resolved(parts[compaction_start:]),
                    parts[compaction_start].first,
                    parts[-1].last,
                )

    def _folder(self, part: Part) -> str:
        return f"{self.path}/parts/{part.name}"

    def _resolved(self, parts: Sequence[Part]) -> DataFrame:
        rows = self.spark.read.schema(
            to_ddl({**self.columns, "version": "bigint"})
        ).parquet(*map(self._folder, parts))
        return (self.resolve(rows) if len(parts) > 1 else rows).select(*self.columns)

    def _write(self, rows: DataFrame, first: int, last: int) -> list[Part]:
        part = Part(first, last, f"{first}-{last}-{uuid.uuid4().hex}")
        rows.select(
            *self.columns, lit(last).cast("bigint").alias("version")
        ).write.parquet(self._folder(part))
        if self._resolved([part]).isEmpty():
            return []
        create_marker(self.spark, f"{self.path}/markers/{part.name}")
        return [part]
