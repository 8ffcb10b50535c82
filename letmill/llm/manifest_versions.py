"""Update and diff manifests across dataset versions without rereading the texts they cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, when

from letmill.llm.manifest import (
    FIELDS,
    Manifest,
    compute_leaves,
    build_manifest_from_leaves,
)
from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet


def update_manifest(
    manifest: Manifest,
    added: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
) -> Manifest:
    """Return a new manifest after deleting all rows with an id in `removed` and inserting the `added` rows.

    The result matches a full rebuild, but only `added` is hashed; the other leaves are reused. `fields` and
    `group` must match the original build. To replace a document, include it in both DataFrames. A null
    `doc_id` in `removed` deletes rows with a null id, and unknown ids are ignored. Adding an existing row
    creates a duplicate leaf. The input manifest is not modified.
    """
    retained = skew_join(
        manifest.entries, manifest.groups.select("tree", "group"), ["tree"]
    )
    if removed is not None:
        removed_ids = removed.select("doc_id").distinct()
        retained = skew_join(
            retained.withColumn("doc_id", col("document.doc_id")),
            removed_ids,
            ["doc_id"],
            "left_anti",
        )
    _, *keep_cols = (
        f"`{name}`" for name in manifest.entries.schema["document"].dataType.names
    )
    new_leaves = compute_leaves(added, fields, group, keep_cols)
    return build_manifest_from_leaves(
        retained.select(new_leaves.columns).union(new_leaves),
        manifest.log.builder_levels,
    )


def _get_segment_roots(manifest: Manifest) -> DataFrame:
    """Return each leaf segment's `group`, `block` and root (its last node, which commits to all of its leaves)."""
    roots = manifest.log.segments.filter("base = 0").selectExpr(
        "tree", "block", "element_at(nodes, -1) AS top"
    )
    return materialize_as_parquet(
        skew_join(roots, manifest.groups.select("tree", "group"), ["tree"])
    )


def _get_leaves_in_changed_segments(
    manifest: Manifest, roots: DataFrame, other_roots: DataFrame
) -> DataFrame:
    changed_segments = skew_join(
        roots, other_roots, ["group", "block", "top"], "left_anti"
    )
    entries = manifest.entries.withColumn(
        "block", shiftright("index", manifest.log.builder_levels)
    )
    return entries.join(changed_segments, ["tree", "block"], "left_semi").select(
        "document.doc_id", "leaf"
    )


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each `doc_id` whose rows differ, with its `rows_added` and `rows_removed` counts and `change` type.

    `change` is `added`, `removed`, or `changed` if both counts are nonzero. Unlike proof verification, this
    also detects rows missing from a copy. Segments with the same root at the same position are skipped, and
    only the remaining leaves are compared. Duplicate rows are counted individually, and null is treated as a
    regular id. Both manifests must hash the same fields; either may be empty.
    """
    old_roots = _get_segment_roots(old)
    new_roots = _get_segment_roots(new)
    old_leaves = _get_leaves_in_changed_segments(old, old_roots, new_roots).withColumn(
        "gain", lit(-1)
    )
    new_leaves = _get_leaves_in_changed_segments(new, new_roots, old_roots).withColumn(
        "gain", lit(1)
    )
    deltas = (
        old_leaves.union(new_leaves)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain <> 0")
    )
    counts = deltas.groupBy("doc_id").agg(
        expr("sum(greatest(gain, 0)) AS rows_added"),
        expr("sum(greatest(-gain, 0)) AS rows_removed"),
    )
    change_type = (
        when(col("rows_removed") == 0, "added")
        .when(col("rows_added") == 0, "removed")
        .otherwise("changed")
    )
    return counts.withColumn("change", change_type)
