"""Merkle manifest of a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each group of rows (by default, each language) forms the leaves of one tree. The roots of those trees, the
subroots, are the leaves of the top-level tree (`crown`). Given a trusted root, a single document can be
verified from its proof alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from letmill.llm.append_log import BUILDER_LEVELS, EMPTY_PROOF, AppendLog, digest_to_hex
from letmill.operators.ordering import with_exclusive_running_total
from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row. Each field is encoded as `<UTF-8 length>:<text>`, or `-` if null."""
    values = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


class Manifest(NamedTuple):
    """The materialized tables of a manifest.

    `entries` has one row per document: the `document` struct, its `leaf` hash, and that leaf's `tree` and
    `index`. `groups` has one row per tree: its `group` and number of `leaves`.
    """

    entries: DataFrame
    groups: DataFrame
    log: AppendLog
    crown: AppendLog

    def root(self) -> str | None:
        """Return the root hash that commits to the whole dataset, or None if the dataset is empty."""
        row = self.crown.roots().select(digest_to_hex("node")).first()
        return row and row[0]

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Return `entries` (all by default) with their hex `leaf`, `subroot` and `root`, and their inclusion `proof`."""
        root = self.crown.roots().select(
            "tree",
            digest_to_hex("node").alias("anchors"),
            expr(EMPTY_PROOF).alias("proof"),
        )
        subroots = self.log.roots().select(
            lit(0).alias("tree"), col("tree").alias("index"), digest_to_hex("node")
        )
        subroot_proofs = self.crown.proofs(
            subroots.toDF("tree", "index", "about"), root
        )
        subroot_proofs = subroot_proofs.selectExpr(
            "index AS tree",
            "struct(about AS subroot, anchors AS root) AS anchors",
            "proof",
        )
        requested = (self.entries if entries is None else entries).withColumn(
            "about", struct("document", "leaf")
        )
        leaf_proofs = self.log.proofs(requested, subroot_proofs).withColumn(
            "leaf", digest_to_hex("about.leaf")
        )
        return leaf_proofs.select(
            "about.document", "tree", "index", "leaf", "anchors.*", "proof"
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The single-row `head` table, which holds the root, is written last."""
        for name, table in zip(
            self._fields,
            (self.entries, self.groups, self.log.segments, self.crown.segments),
        ):
            table.write.parquet(f"{path}/{name}")
        log_params = {
            name: lit([log.builder_levels, log.top_base])
            for name, log in zip(("log", "crown"), self[2:])
        }
        head = self.entries.sparkSession.range(1, numPartitions=1).withColumns(
            log_params
        )
        head.select(
            lit(self.root()).cast("string").alias("root"), *log_params
        ).write.parquet(f"{path}/head")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest saved by `write`."""
        head, entries, groups, log, crown = (
            spark.read.parquet(f"{path}/{name}") for name in ("head", *cls._fields)
        )
        log_params = head.first()
        return cls(
            entries,
            groups,
            AppendLog(log, *log_params.log),
            AppendLog(crown, *log_params.crown),
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    keep: Sequence[str] = (),
    builder_levels: int = BUILDER_LEVELS,
) -> Manifest:
    """Hash the `fields` of every row in a single scan and build Merkle trees over the hashes. No text is shuffled.

    Leaves are sorted by `doc_id` (nulls first), then by hash; each duplicate row gets its own leaf. Groups
    are sorted bytewise (nulls first). A single leaf is its own subroot, and a single subroot is the root.
    Null and empty values hash differently. An entry's `document` contains `doc_id` and the `keep` columns;
    all other columns are ignored. Empty input produces a manifest with no entries.
    """
    return build_manifest_from_leaves(
        compute_leaves(docs, fields, group, keep), builder_levels
    )


def compute_leaves(
    docs: DataFrame, fields: Sequence[str], group: str, keep: Sequence[str]
) -> DataFrame:
    """Project each row to the columns a manifest needs: `document`, `group` and the binary `leaf` hash."""
    columns = {
        "document": struct("doc_id", *keep),
        "group": col(group),
        "leaf": unhex(leaf_hash(fields)),
    }
    return docs.select(*columns.values()).toDF(*columns)


def build_manifest_from_leaves(leaves: DataFrame, builder_levels: int) -> Manifest:
    """Sort the output of `compute_leaves`, then build the per-group trees and the top-level tree."""
    leaves = materialize_as_parquet(
        leaves.withColumn("copy", monotonically_increasing_id())
    )

    groups = materialize_as_parquet(
        leaves.groupBy("group").agg(count("*").alias("leaves"))
    )
    groups = materialize_as_parquet(
        with_exclusive_running_total(groups, [], ["group"], lit(1), "tree")
    )
    entries = with_exclusive_running_total(
        leaves, ["group"], ["document.doc_id", "leaf", "copy"], lit(1), "index"
    )
    entries = materialize_as_parquet(
        skew_join(entries, groups, ["group"]).drop("group", "copy")
    )

    log = AppendLog.build(entries.withColumnRenamed("leaf", "node"), builder_levels)
    subroots = log.roots().selectExpr(
        "0 AS tree", f"{groups.count()}L AS leaves", "tree AS index", "node"
    )
    return Manifest(
        entries.drop("leaves"), groups, log, AppendLog.build(subroots, builder_levels)
    )


def check_proofs(proofs: DataFrame, leaf: Column) -> DataFrame:
    """Add `folded_root`, recomputed from the hex `leaf` and the row's `proof`, and `verified`, true if it equals `root`."""

    def compute_parent_hash(node: Column, step: Column) -> Column:
        sibling = ifnull(step["sibling"], lit(""))
        return sha2(
            when(step["on_left"], concat(sibling, node)).otherwise(
                concat(node, sibling)
            ),
            256,
        )

    recomputed = proofs.withColumn(
        "folded_root", aggregate("proof", leaf, compute_parent_hash)
    )
    return recomputed.withColumn(
        "verified", ifnull(col("folded_root") == col("root"), lit(False))
    )


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify rows against a manifest, returning each row's `doc_id`, `leaf`, `proof`, `folded_root` and `verified`.

    Each row uses the proof of the first entry that matches it exactly, falling back to the first with the same id.
    A row whose id is not in the manifest has no proof and fails verification.
    """
    rows = docs.select("doc_id", unhex(leaf_hash(fields)).alias("leaf"))
    entries = manifest.entries.select(
        "document.doc_id", "leaf", struct("tree", "index").alias("place")
    )
    for match_col, join_keys in (
        ("equal", ["doc_id", "leaf"]),
        ("namesake", ["doc_id"]),
    ):
        rows = skew_join(
            rows,
            entries.groupBy(*join_keys).agg(F.min("place").alias(match_col)),
            join_keys,
            "left",
        )
    rows = materialize_as_parquet(
        rows.withColumn("place", coalesce("equal", "namesake")).select(
            "doc_id", "leaf", "place.*"
        )
    )
    matched_entries = manifest.entries.join(
        rows.select("tree", "index").distinct(), ["tree", "index"]
    )
    proofs = skew_join(
        rows,
        manifest.proofs(matched_entries).drop("document", "leaf"),
        ["tree", "index"],
        "left",
    )
    return check_proofs(
        proofs.withColumn("leaf", digest_to_hex("leaf")), col("leaf")
    ).drop("tree", "index")
