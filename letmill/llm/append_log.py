"""Merkle trees stored as postorder append logs, built and read in aligned segments.

A node is appended as soon as its last leaf is available, so its position can be computed from the sizes of
the preceding subtrees and the log needs no pointers. Each builder takes an aligned block of leaves, which forms
an entire subtree, and writes one segment. The segment roots are the inputs to the next tier of builders.
By default, four tiers cover a trillion leaves, and no task needs more than one segment at a time.

A node is the SHA-256 of its children's concatenated lowercase hex digests. The last node of a level may have one child.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from letmill.llm.documents import add_batched_columns
from letmill.operators.rows import union_all
from letmill.workspace import materialize_as_parquet

BUILDER_LEVELS = 10
EMPTY_PROOF = "cast(array() AS array<struct<sibling: string, on_left: boolean>>)"


def digest_to_hex(digest: Column | str) -> Column:
    """Convert a binary digest to lowercase hex, the format used for hashing and display."""
    return lower(F.hex(digest))


def _first_leaf(level: Column, index: Column) -> Column:
    return call_function("shiftleft", index.cast("bigint"), level)


def _ancestor(level: Column, leaf_index: Column) -> Column:
    return call_function("shiftright", leaf_index, level)


def postorder_position(level: Column, index: Column, n_leaves: Column) -> Column:
    """Return the log position of node `index` at `level` in a tree with `n_leaves` leaves.

    Positions, levels and indices are zero-based. The leaves before leaf `n` form one perfect subtree per set
    bit of `n`, and a subtree of `k` leaves has `2k - 1` nodes. A node is stored `level` positions after its last leaf.
    """
    last_leaf = least(_first_leaf(level, index + 1), n_leaves) - 1
    return 2 * last_leaf - bit_count(last_leaf) + level


def _build_postorder_nodes(inputs: list[bytes], height: int) -> list[bytes]:
    """Return the input digests and `height` levels of their ancestors, in postorder."""
    log, stack = [], []
    for index, node in enumerate(inputs):
        log.append(node)
        for level in range(height):
            if index >> level & 1:
                node = stack.pop() + node
            elif index < len(inputs) - 1:
                break
            node = sha256(node.hex().encode()).digest()
            log.append(node)
        stack.append(node)
    return log


def _build_segments(blocks: pa.Array) -> list:
    return [[_build_postorder_nodes(**block) for block in blocks.to_pylist()]]


class AppendLog(NamedTuple):
    """Append logs for any number of Merkle trees, stored as one row per segment.

    Each row holds the `tree` and its leaf count (`leaves`), the level (`base`) and count (`width`) of the
    segment's inputs, its index within the tier (`block`), and its `nodes`, which span `height` levels above the inputs.
    """

    segments: DataFrame
    builder_levels: int
    top_base: int

    @classmethod
    def build(
        cls, leaves: DataFrame, builder_levels: int = BUILDER_LEVELS
    ) -> AppendLog:
        """Build logs from rows of `tree`, `leaves` (leaf count), `index` (contiguous from 0) and `node` (digest)."""
        if not 1 <= builder_levels <= 16:
            raise ValueError("A builder spans from 1 to 16 levels.")
        tree_height = expr("if(leaves = 1, 0, length(bin(leaves - 1)))")
        sorted_nodes = sort_array(collect_list(struct("index", "node")))["node"]
        inputs, tiers = leaves, []
        for base in count(0, builder_levels):
            blocks = inputs.groupBy(
                "tree", "leaves", shiftright("index", builder_levels).alias("block")
            )
            height = least(greatest(tree_height - base, lit(0)), lit(builder_levels))
            metadata_cols = {
                "base": lit(base),
                "width": size("inputs"),
                "height": height,
            }
            blocks = blocks.agg(sorted_nodes.alias("inputs")).withColumns(metadata_cols)
            segments = add_batched_columns(
                blocks,
                struct("inputs", "height"),
                _build_segments,
                "nodes array<binary>",
            )
            tiers.append(materialize_as_parquet(segments.drop("inputs")))
            if tiers[-1].filter("block > 0").isEmpty():
                return cls(union_all(tiers), builder_levels, base)
            inputs = tiers[-1].selectExpr(
                "tree", "leaves", "block AS index", "element_at(nodes, -1) AS node"
            )

    def roots(self) -> DataFrame:
        """Return each `tree` with its leaf count (`leaves`) and root digest (`node`)."""
        root_segments = self.segments.filter(col("base") == self.top_base)
        return root_segments.selectExpr(
            "tree", "leaves", "element_at(nodes, -1) AS node"
        )

    def nodes(self) -> DataFrame:
        """Return each tree's full log as one row per `position`, with its `level` and `node`."""
        level = col("own_level")
        index = col("own_index")
        width = col("width")
        levels = self.segments.withColumn(
            "own_level", explode(sequence(lit(0), "height"))
        )
        levels = levels.filter("own_level > 0 OR base = 0")
        nodes = levels.withColumn(
            "own_index", explode(sequence(lit(0), _ancestor(level, width - 1)))
        )
        global_index = _first_leaf(self.builder_levels - level, col("block")) + index
        return nodes.select(
            "tree",
            postorder_position(col("base") + level, global_index, col("leaves")).alias(
                "position"
            ),
            (col("base") + level).alias("level"),
            digest_to_hex(col("nodes")[postorder_position(level, index, width)]).alias(
                "node"
            ),
        )

    def _steps(self, index: Column) -> Column:
        """Return the proof steps within the row's segment: the siblings of an input and of its ancestors."""
        local_index = index.bitwiseAND((1 << self.builder_levels) - 1)
        width = col("width")

        def build_proof_step(level: Column) -> Column:
            sibling = _ancestor(level, local_index).bitwiseXOR(1)
            position = when(
                _first_leaf(level, sibling) < width,
                postorder_position(level, sibling, width),
            )
            return struct(
                digest_to_hex(col("nodes")[position]).alias("sibling"),
                (sibling % 2 == 0).alias("on_left"),
            )

        return transform(
            F.slice(sequence(lit(0), "height"), 1, col("height")), build_proof_step
        )

    def proofs(self, requested_leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add an inclusion `proof` for each requested leaf: a bottom-up array of `sibling` and `on_left` structs.

        `sibling` is null for a node without one. `requested_leaves` has at most one row per `tree` and `index`.
        `root_proofs` has one row per tree, with the `proof` that continues above its root. Their respective
        `about` and `anchors` columns pass through. The upper part of a proof is computed once per segment,
        so the lookups per node are bounded by the number of inputs in a segment.
        """

        def join_tier(base: int, upper_proofs: DataFrame) -> DataFrame:
            return self.segments.filter(col("base") == base).join(
                upper_proofs, ["tree", "block"]
            )

        def extend_proofs(segments: DataFrame, members: Column) -> DataFrame:
            with_steps = transform(
                members,
                lambda member: member.withField("steps", self._steps(member["index"])),
            )
            members_df = segments.select("tree", "anchors", "proof", inline(with_steps))
            return members_df.withColumn("proof", concat("steps", "proof")).drop(
                "steps"
            )

        start = shiftleft("block", self.builder_levels)
        inputs = transform(
            sequence(start, start + col("width") - 1),
            lambda idx: struct(idx.alias("index")),
        )
        upper_proofs = (
            self.segments.filter(col("base") == self.top_base)
            .select("tree", "block")
            .join(root_proofs, "tree")
        )
        for base in range(self.top_base, 0, -self.builder_levels):
            upper_proofs = extend_proofs(
                join_tier(base, upper_proofs), inputs
            ).withColumnRenamed("index", "block")
        blocks = requested_leaves.groupBy(
            "tree", shiftright("index", self.builder_levels).alias("block")
        )
        blocks = blocks.agg(collect_list(struct("index", "about")).alias("members"))
        return extend_proofs(
            join_tier(0, upper_proofs).join(blocks, ["tree", "block"]), col("members")
        )
