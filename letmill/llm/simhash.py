"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay codewords as fuzzy join keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment
matches exactly and the next decodes to a shared codeword. A bucket key pairs an exact segment with
such a codeword, which assigns each fingerprint to at most 18 of roughly 2^35 buckets.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    inline,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from letmill.llm.documents import (
    add_batched_columns,
    join_document_results,
    document_key,
    whole_text,
)
from letmill.llm.golay import CHECK_BITS, WORD_BITS, with_nearby_codewords
from letmill.llm.words import Words, bounds_from_counts, group_ids_from_bounds
from letmill.operators.components import connected_components
from letmill.operators.rows import skew_join
from letmill.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SEGMENT_BITS = (22, 21, 21)
MAX_BUCKET_SIZE = 64


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    (joined, space_offsets), bounds = words.spaced(), words.bounds()
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_bounds = bounds_from_counts(shingle_counts)
    text_ids = group_ids_from_bounds(shingle_bounds)
    starts = np.arange(len(text_ids)) + (bounds - shingle_bounds)[text_ids]
    ends = np.minimum(starts + shingle_words, bounds[text_ids + 1])
    shingles = map(
        joined.__getitem__,
        map(
            slice,
            memoryview(space_offsets[starts] + 1),
            memoryview(space_offsets[ends]),
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_ids)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(
                text_ids * 256 + byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            @ byte_to_bits
        )
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None]
        )
    return [fingerprints.view("<i8").ravel()]


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit `fingerprint`, with each bit set if it is set in over half of the text's XXH64 shingle hashes.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A text with too few words forms
    a single shingle; null texts and texts without words have fingerprint 0.
    """
    return add_batched_columns(
        docs,
        whole_text(),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def _golay_buckets(fingerprints: DataFrame) -> DataFrame:
    segments = [
        shiftrightunsigned("fingerprint", sum(SEGMENT_BITS[:i])).bitwiseAND(2**bits - 1)
        for i, bits in enumerate(SEGMENT_BITS)
    ]
    segment_pairs = (
        struct((exact * len(segments) + i).alias("exact"), fuzzy.alias("fuzzy"))
        for i, (exact, fuzzy) in enumerate(zip(segments, segments[1:] + segments[:1]))
    )
    decoded = with_nearby_codewords(
        fingerprints.select("fingerprint", inline(array(*segment_pairs))), "fuzzy"
    )
    bucket = shiftleft("exact", WORD_BITS - CHECK_BITS).bitwiseOR(col("codeword"))
    return decoded.select("fingerprint", bucket.alias("bucket"))


def _one_bit_buckets(fingerprints: DataFrame) -> DataFrame:
    """Emit a bucket for every value within one bit. Fingerprints within two bits share a bucket; each holds at most 65."""
    flipped = expr(
        "transform(sequence(0, 63), bit -> fingerprint ^ shiftleft(1L, bit))"
    )
    return fingerprints.select(
        "fingerprint",
        explode(array_append(flipped, col("fingerprint"))).alias("bucket"),
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each pair (`fingerprint`, `other`) of distinct fingerprints within `max_distance` bits, at least once.

    Buckets larger than `max_bucket_size` are not compared pairwise. Their members are reassigned to
    one-bit buckets instead, so no pair is missed and the work per fingerprint has a fixed bound.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The Golay keys cover distances from 0 to {MAX_DISTANCE} bits."
        )
    members = _golay_buckets(fingerprints)
    members = materialize_as_parquet(
        skew_join(
            members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
    )
    rebucketed = _one_bit_buckets(
        members.filter(col("count") > max_bucket_size).select("fingerprint").distinct()
    )
    members = (
        members.filter(col("count") <= max_bucket_size)
        .drop("count")
        .unionByName(rebucketed)
    )
    pairs = members.join(members.withColumnRenamed("fingerprint", "other"), "bucket")
    return pairs.filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
    ).drop("bucket")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its group's first document as `first`."""
    fingerprinted = add_fingerprints(
        docs.select(document_key().alias("key"), "text"), shingle_words
    )
    fingerprinted = materialize_as_parquet(fingerprinted.drop("text"))
    min_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    fingerprint_groups = materialize_as_parquet(
        fingerprinted.groupBy("fingerprint").agg(min_key)
    )
    components = connected_components(
        find_near_duplicate_pairs(
            fingerprint_groups.select("fingerprint"), max_distance
        ),
        "fingerprint",
        "other",
    )
    fingerprint_groups = fingerprint_groups.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    fingerprint_groups = fingerprint_groups.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    canonical_keys = fingerprint_groups.groupBy("component").agg(
        F.min("first")["key"].alias("first")
    )
    return skew_join(
        fingerprinted,
        skew_join(fingerprint_groups.drop("first"), canonical_keys, ["component"]),
        ["fingerprint"],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts without words share
    fingerprint 0 and so form one group. Rows with a null id are grouped normally; a group of only such rows has
    a null `component_id`. Duplicate rows are preserved, other columns are dropped, and no text is shuffled.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_groups` group: the one with the lowest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the other columns.
    """
    canonical_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = first")
        .groupBy("key")
        .count()
    )
    other_cols = docs.drop("doc_id", "text").columns
    payload = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in other_cols)
    ).alias("rest")
    rows = join_document_results(
        docs.select("doc_id", "text", payload),
        canonical_counts,
        lambda result: {"copies": result["count"]},
    )
    unique_rows = rows.filter("copies = 1").drop("copies")
    selected_payload = min_by("rest", xxhash64(col("rest").cast("string"))).alias(
        "rest"
    )
    deduplicated_rows = (
        rows.filter("copies > 1").groupBy("doc_id", "text").agg(selected_payload)
    )
    return (
        unique_rows.unionByName(deduplicated_rows)
        .select("doc_id", "text", "rest.*")
        .to(docs.schema.toNullable())
    )
