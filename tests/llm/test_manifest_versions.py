"""Test incremental manifest updates against full rebuilds, and version diffs against multiset differences."""

from collections import Counter

import pytest

from letmill.llm import manifest_versions
from letmill.llm.manifest import build_manifest
from letmill.llm.manifest_versions import compare_manifests, update_manifest
from tests.llm.test_manifest import (
    ROWS,
    leaf_of,
    make_rows,
    reference_build_manifest,
    table,
)
from tests.support import assert_same_rows, rows_of

DUPLICATE_ROW = ROWS[5]
OLD_ROWS = ROWS + [DUPLICATE_ROW] * 12


def reference_diff_versions(old_rows, new_rows):
    old_counts, new_counts = (
        Counter((row["doc_id"], leaf_of(row)) for row in rows)
        for rows in (old_rows, new_rows)
    )
    added, removed = (
        Counter(doc_id for doc_id, _ in diff.elements())
        for diff in (new_counts - old_counts, old_counts - new_counts)
    )
    for doc_id in added | removed:
        change_type = (
            "changed"
            if added[doc_id] and removed[doc_id]
            else "added" if added[doc_id] else "removed"
        )
        yield {
            "doc_id": doc_id,
            "rows_added": added[doc_id],
            "rows_removed": removed[doc_id],
            "change": change_type,
        }


@pytest.fixture(scope="module")
def old(spark):
    return build_manifest(table(spark, OLD_ROWS), keep=["source"], builder_levels=4)


def test_update_matches_full_rebuild_and_diff_reports_changes(spark, old):
    updated_rows = [ROWS[20] | {"text": "other"}, ROWS[21] | {"lang": "new"}]
    removed_rows = (
        [row for row in ROWS if row["lang"] == "Z"]
        + updated_rows * 2
        + [DUPLICATE_ROW | {"doc_id": None}]
    )
    added_rows = (
        updated_rows
        + [DUPLICATE_ROW] * 40
        + [DUPLICATE_ROW | {"doc_id": 10**15, "text": None}]
    )
    new_rows = [
        row
        for row in OLD_ROWS
        if row["doc_id"] not in {removed["doc_id"] for removed in removed_rows}
    ] + added_rows

    new_manifest = update_manifest(
        old, table(spark, added_rows), table(spark, removed_rows)
    )
    assert (
        new_manifest.root() == reference_build_manifest(new_rows)[0][0][3]
        and new_manifest.entries.dtypes == old.entries.dtypes
    )
    assert_same_rows(
        compare_manifests(old, new_manifest),
        expected := list(reference_diff_versions(OLD_ROWS, new_rows)),
    )
    assert {row["change"] for row in expected} == {"added", "removed", "changed"}


def test_diff_after_append_compares_only_last_segment(spark, old):
    new_manifest = update_manifest(
        old, table(spark, [DUPLICATE_ROW | {"doc_id": 10**15}])
    )
    segment_roots = map(manifest_versions._get_segment_roots, (new_manifest, old))
    last_segment_size = (
        sum(row["lang"] == DUPLICATE_ROW["lang"] for row in OLD_ROWS) % 16 + 1
    )
    assert (
        manifest_versions._get_leaves_in_changed_segments(
            new_manifest, *segment_roots
        ).count()
        == last_segment_size
    )
    assert not rows_of(compare_manifests(old, old))


def test_update_and_diff_handle_empty_manifest(spark):
    empty_manifest = build_manifest(table(spark, []))
    rows = make_rows({"en": 3})
    new_manifest = update_manifest(empty_manifest, table(spark, rows), table(spark, []))
    assert new_manifest.root() == reference_build_manifest(rows)[0][0][3]
    assert_same_rows(
        compare_manifests(new_manifest, empty_manifest),
        reference_diff_versions(rows, []),
    )
