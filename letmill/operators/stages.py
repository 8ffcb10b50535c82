"""Hooks for a user's own page functions and listing steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct
from pyspark.sql.types import StructType

from letmill.markup import Page
from letmill.operators.page_functions import apply_page_function, as_schema, own_names
from letmill.operators.rows import union_all
from letmill.workspace import (
    materialize,
    ensure_min_parallelism,
    materialize_as_parquet,
)

_ORIGINAL_KEY_COLUMN = "original_key"


class Stage(NamedTuple):
    """A step that changes, adds or drops rows or columns. Lower priorities run first."""

    priority: int
    transform: Callable[[DataFrame], DataFrame]


def _sort_by_priority(stages: Iterable[Stage]) -> list[Stage]:
    return sorted(stages, key=lambda stage: stage.priority)


def apply_stages(rows: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Run the stages from the lowest priority up; equal priorities keep the order given."""
    for stage in _sort_by_priority(stages):
        rows = rows.transform(stage.transform)
    return rows


def trace_stages(
    rows: DataFrame, stages: Iterable[Stage], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like `apply_stages`, and also give each dropped row as it entered the stage that is its `dropped_by`.

    Rows carry a copy of their unique `keys`, so a stage may change those. A stage that leaves the copy
    out must keep the keys as they are. Every result is stored, so each stage runs exactly once.
    """
    rows = materialize(rows.withColumn(_ORIGINAL_KEY_COLUMN, struct(*keys)))
    dropped = [rows.limit(0).withColumn("dropped_by", lit(None).cast("int"))]
    for stage in _sort_by_priority(stages):
        entering, rows = rows, materialize(rows.transform(stage.transform))
        if _ORIGINAL_KEY_COLUMN not in rows.columns:
            entering, rows = (
                frame.withColumn(_ORIGINAL_KEY_COLUMN, struct(*keys))
                for frame in (entering, rows)
            )
        # Only keys are compared. Storing the lost ones measures them, so if they are few no whole row is shuffled.
        lost = materialize_as_parquet(
            entering.select(_ORIGINAL_KEY_COLUMN).join(
                rows.select(_ORIGINAL_KEY_COLUMN), _ORIGINAL_KEY_COLUMN, "left_anti"
            )
        )
        dropped.append(
            entering.join(lost, _ORIGINAL_KEY_COLUMN, "left_semi").withColumn(
                "dropped_by", lit(stage.priority)
            )
        )
    return rows.drop(_ORIGINAL_KEY_COLUMN), union_all(dropped).drop(
        _ORIGINAL_KEY_COLUMN
    )


def flat_map_pages(
    pages: DataFrame,
    function: Callable[[Page], Iterable[Any]],
    schema: StructType | str,
    markup: str = "html",
    long_paragraphs: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run a function that turns one page into any number of rows with `schema`.

    Returns the rows, numbered per page as `pos`, and the pages on which the function failed, with
    their `error`. Both keep the other columns of `pages`, and the function runs once per page.
    Clashing names are settled by `own_names`, first for the columns of `pages` and then for `schema`.
    """

    def read(html: str) -> Iterable[Any]:
        return (
            (row,) if isinstance(row, str) else row
            for row in function(Page(html, long_paragraphs))
        )

    aliases = {
        name: "markup" if name == markup else f"kept_{place}"
        for place, name in enumerate(pages.columns)
    }
    results = apply_page_function(
        ensure_min_parallelism(pages).toDF(*aliases.values()),
        [aliases.pop(markup)],
        read,
        schema,
    )
    results = materialize(results.drop("links"))
    rows = results.select(*aliases.values(), posexplode("rows").alias("place", "row"))
    rows = rows.select(*aliases.values(), col("place") + 1, "row.*")
    names = own_names([*aliases, *as_schema(schema).names], ["pos"])
    names.insert(len(aliases), "pos")
    failures = results.filter("error IS NOT NULL").drop("rows")
    return rows.toDF(*names), failures.toDF(*own_names(aliases, ["error"]), "error")
