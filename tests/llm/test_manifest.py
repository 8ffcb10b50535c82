"""Test the manifest against reference Merkle trees, and its log against a recursive postorder traversal."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from letmill.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    check_proofs,
    verify_documents,
)
from tests.llm.corpus import EDGE_CASE_DOCS, sha256
from tests.support import rows_of, collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def leaf_of(row):
    values = (row[field] if row[field] is None else str(row[field]) for field in FIELDS)
    return sha256(
        "".join(
            "-" if value is None else f"{len(value.encode())}:{value}"
            for value in values
        )
    )


def build_merkle_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [
                sha256("".join(levels[-1][i : i + 2]))
                for i in range(0, len(levels[-1]), 2)
            ]
        )
    return levels


def build_merkle_proof(levels, leaf_index):
    siblings = (
        (nodes, leaf_index >> level ^ 1) for level, nodes in enumerate(levels[:-1])
    )
    return [
        (nodes[sibling] if sibling < len(nodes) else None, sibling % 2 == 0)
        for nodes, sibling in siblings
    ]


def reference_build_manifest(rows):
    """Return the (row, leaf, subroot, root, proof) entries and the Merkle tree levels for each language."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_of(row))
    ):
        rows_by_lang[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    sorted_groups = [rows_by_lang[lang_key] for lang_key in sorted(rows_by_lang)]
    trees = [
        build_merkle_levels(list(map(leaf_of, lang_rows)))
        for lang_rows in sorted_groups
    ]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees])
    return [
        (
            row,
            levels[0][leaf_index],
            levels[-1][0],
            top_tree[-1][0],
            build_merkle_proof(levels, leaf_index)
            + build_merkle_proof(top_tree, tree_index),
        )
        for tree_index, (lang_rows, levels) in enumerate(zip(sorted_groups, trees))
        for leaf_index, row in enumerate(lang_rows)
    ], trees


def table(spark, rows):
    empty_df = spark.createDataFrame([], SCHEMA)
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMA).repartition(3)
        if rows
        else empty_df
    )


def make_rows(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        dict(zip(FIELDS, (n * 37 % 211 - 50, "s", lang, n, f"tëxt {n}")))
        for n, lang in enumerate(langs)
    ]


ROWS = make_rows({None: 2, "": 1, "en": 67, "de": 16, "Z": 17, "￿": 3, "😀": 4})
ROWS += [
    dict.fromkeys(FIELDS) | {"doc_id": doc_id, "text": text}
    for doc_id, text in EDGE_CASE_DOCS
]


@pytest.fixture(scope="module")
def manifest(spark):
    conflicting_cols = dict.fromkeys(
        ["leaf", "tree", "index", "group", "document", "a.b"], lit("mine")
    )
    return build_manifest(
        table(spark, ROWS).withColumns(conflicting_cols),
        keep=["leaf"],
        builder_levels=2,
    )


def test_proofs_match_reference_merkle_trees(manifest):
    rows = rows_of(check_proofs(manifest.proofs(), col("leaf")))
    actual = [
        (
            row["document"]["doc_id"],
            row["leaf"],
            row["subroot"],
            row["root"],
            [(*step.values(),) for step in row["proof"]],
        )
        for row in rows
    ]
    expected = [
        (row["doc_id"], *rest) for row, *rest in reference_build_manifest(ROWS)[0]
    ]
    assert (
        sorted(actual, key=repr) == sorted(expected, key=repr)
        and manifest.root() == expected[0][3]
    )
    assert all(row["verified"] and row["document"]["leaf"] == "mine" for row in rows)


def test_proofs_use_only_equi_joins(manifest):
    assert not re.search(
        "NestedLoop|Cartesian",
        manifest.proofs()._jdf.queryExecution().executedPlan().toString(),
    )


def test_log_matches_postorder_traversal_of_each_tree(manifest):
    def traverse_postorder(levels, level, index):
        for child in (
            range(2 * index, min(2 * index + 2, len(levels[level - 1])))
            if level
            else ()
        ):
            yield from traverse_postorder(levels, level - 1, child)
        yield level, levels[level][index]

    expected = [
        (tree_index, position, *node)
        for tree_index, levels in enumerate(reference_build_manifest(ROWS)[1])
        for position, node in enumerate(traverse_postorder(levels, len(levels) - 1, 0))
    ]
    assert sorted(collect_sorted_tuples(manifest.log.nodes(), "*")) == expected


def test_saved_manifest_verifies_original_rows_and_rejects_modified_or_unknown_rows(
    spark, manifest, tmp_path
):
    manifest.write(str(tmp_path))
    loaded_manifest = Manifest.read(spark, str(tmp_path))
    original_rows = ROWS[::9] + ROWS[-len(EDGE_CASE_DOCS) :]
    changes = [
        {"text": "other"},
        {"lang": "de"},
        {"source": None},
        {"source": "", "lang": "sen"},
        {"doc_id": 777},
    ]
    results = rows_of(
        verify_documents(
            table(spark, original_rows + [ROWS[10] | change for change in changes]),
            loaded_manifest,
        )
    )
    assert sorted(row["leaf"] for row in results if row["verified"]) == sorted(
        map(leaf_of, original_rows)
    )
    assert [row["doc_id"] for row in results if row["proof"] is None] == [777]
    assert (
        len(results) == len(original_rows) + len(changes)
        and loaded_manifest.root() == manifest.root()
    )


def test_handles_single_row_and_empty_input(spark):
    single_row_manifest, empty_manifest = (
        build_manifest(table(spark, ROWS[5 : 5 + count])) for count in (1, 0)
    )
    assert collect_sorted_tuples(single_row_manifest.proofs(), "root", "proof") == [
        (leaf_of(ROWS[5]), [])
    ]
    assert (
        empty_manifest.root() is None
        and not rows_of(empty_manifest.proofs())
        and empty_manifest.proofs().dtypes == single_row_manifest.proofs().dtypes
    )
