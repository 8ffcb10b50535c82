"""Stable shards by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from letmill.workspace import materialize_as_parquet

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
USUAL_JUMPS = 32
BLOCK_BITS = 12
PIECE_ROWS = 10_000
_LOW_32_BITS_MASK = 2**32 - 1


def _next_lcg_state(state: Column) -> Column:
    """`state * MULTIPLIER + 1` modulo 2^64, from products of halves, which ANSI arithmetic lets through."""
    factor_high = (LCG_MULTIPLIER + 2**31) >> 32
    factor_low = LCG_MULTIPLIER - (factor_high << 32)
    high = shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    new_low = low * factor_low + 1
    new_high = shiftright(new_low, 32) + high * factor_low + low * factor_high
    return shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_32_BITS_MASK))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to `shards - 1`, of a 64-bit `key`.

    A key jumps to ever higher shards and stays on the last that exists, which takes about
    ln(shards) jumps. The rare key that needs over `USUAL_JUMPS` goes on in a second loop.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")

    def at(shard: Column, state: Column) -> Column:
        return struct(
            shard.cast("bigint").alias("shard"), _next_lcg_state(state).alias("state")
        )

    def target(walk: Column) -> Column:
        return floor(
            (walk["shard"] + 1)
            * (float(2**31) / (shiftrightunsigned(walk["state"], 33) + 1))
        )

    def jump(walk: Column, _: Column) -> Column:
        return when(target(walk) < shards, at(target(walk), walk["state"])).otherwise(
            walk
        )

    def finish(walk: Column) -> Column:
        rest = sequence(walk["shard"], lit(shards))
        return (
            when(target(walk) < shards, aggregate(rest, walk, jump))
            .otherwise(walk)["shard"]
            .cast("int")
        )

    usual = sequence(lit(1), lit(min(shards, USUAL_JUMPS)))
    return aggregate(usual, at(lit(0), key.cast("bigint")), jump, finish)


def shard_for_key(key: str, shards: int) -> Column:
    """The shard of a key column of any type. All null keys share one shard."""
    return jump_hash(xxhash64(key), shards)


def _split_skewed_ties(
    docs: DataFrame, draw: Column, name: str, piece_rows: int
) -> DataFrame:
    """Add the column `name`, which cuts the rows that share a `draw` into pieces; null where one piece will do."""
    ties = materialize_as_parquet(
        docs.groupBy(draw.alias(name))
        .count()
        .filter(col("count") > piece_rows)
        .select(name)
    )
    if ties.isEmpty():
        return docs.withColumn(name, lit(None).cast("array<bigint>"))
    tied, others = (
        docs.join(ties, draw == col(name), how) for how in ("left_semi", "left_anti")
    )
    piece = array(draw, expr(f"monotonically_increasing_id() div {piece_rows}"))
    # Equal rows differ only in where they were read, so that is stored before two steps rely on it.
    return others.unionByName(
        materialize_as_parquet(tied.withColumn(name, piece)), allowMissingColumns=True
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    order: Sequence[str] = ("doc_id",),
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Add `shard`, which only `key` and `shards` decide, and `slot`, which numbers a shard's rows from 0.

    With one more shard, a row either stays or moves to the new one. Slots follow the hash of the
    `order` columns, which shuffles a shard reproducibly. They are counted within ranges of that hash,
    so no task sorts a whole shard. Rows that tie in `order`, such as repeated ones, take adjacent slots
    in any order; more than `piece_rows` of them are counted in pieces, by many tasks. Null is a key
    like any other, and texts play no part. See the package for the rules on odd rows.
    """
    piece, block, before = (
        f"{name}_{uuid.uuid4().hex}" for name in ("piece", "block", "before")
    )
    draw = xxhash64(*order)
    place = struct(
        shard_for_key(key, shards).alias("shard"),
        shiftright(draw, 64 - BLOCK_BITS).alias("range"),
        piece,
    )
    rows = (
        _split_skewed_ties(docs, draw, piece, piece_rows)
        .withColumn(block, place)
        .drop(piece)
    )
    up_to_block = F.sum("count").over(
        Window.partitionBy(f"{block}.shard").orderBy(block)
    )
    starts = (
        rows.groupBy(block)
        .count()
        .select(block, (up_to_block - col("count")).alias(before))
    )
    slot = (
        col(before)
        + row_number().over(Window.partitionBy(block).orderBy(draw, *order))
        - 1
    )
    return (
        rows.join(starts, block)
        .withColumns({"shard": col(block)["shard"], "slot": slot})
        .drop(block, before)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new folder as Parquet: one folder per shard, files in slot order."""
    pieces = sharded.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    pieces.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
