"""Tests that the weighted MinHash collision rate matches the weighted (generalised) Jaccard similarity."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from letmill.llm.weighted_sampling import (
    add_signatures,
    signature_to_hex,
    estimate_jaccard_similarity,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, words
from tests.support import collect_sorted_tuples


def weighted_jaccard(left, right):
    left = Counter(words(left.lower()))
    right = Counter(words(right.lower()))
    return (left & right).total() / (left | right).total()


def mix_hash(value, salt=0):
    value = (value + (salt + 1) * 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def reference_compute_signature(text):
    """Return the hex signature using a scalar implementation of Ioffe's consistent weighted sampling."""

    def sample_gamma(bits):
        return -sum(
            math.log(((half >> 9) + 0.5) / 2**23) for half in divmod(bits, 2**32)
        )

    def compute_score_and_hash(term, weight, sample_index):
        first_hash = mix_hash(xxhash.xxh3_64_intdigest(term.encode()), sample_index)
        third_hash = first_hash * (mix_hash(first_hash) | 1) % 2**64
        r = sample_gamma(first_hash)
        c = sample_gamma(mix_hash(first_hash))
        beta = (third_hash >> 41) / 2**23
        level = math.floor(math.log(weight) / r + beta)
        return (
            c / (math.exp(r * (level - beta)) * math.exp(r)),
            ((third_hash >> 8) + level) % 2**32,
        )

    weights = Counter(words((text or "").lower())).items()
    return "".join(
        "%08x"
        % min(
            (compute_score_and_hash(*item, sample_index) for item in weights),
            default=(0, 0),
        )[1]
        for sample_index in range(64)
    )


def test_signatures_match_scalar_reference(spark):
    rows = [
        *((n, prose(n, 25 * n).title() + " ka" * n**3) for n in range(1, 12)),
        *EDGE_CASE_DOCS[:3],
        *EDGE_CASE_DOCS[4:10],
    ]
    for text, signature in collect_sorted_tuples(
        add_signatures(documents(spark, rows)),
        "text",
        signature_to_hex(col("signature")),
    ):
        assert signature == reference_compute_signature(text)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    base = prose(1, 300)
    pairs = [
        ("a", "a a"),
        ("a " * 3 + "b", "a " + "b " * 3),
        ("a " * 1000 + "b " * 10, "A " * 700 + "c " * 300),
        (base, base[:1400] + prose(2, 100)),
        (base, prose(3, 300)),
        (base, " ".join(reversed(base.upper().split()))),
        ("one two", "three"),
    ]
    signatures_df = add_signatures(
        spark.createDataFrame(pairs, "one string, other string"),
        {"a": "one", "b": "other"},
        4096,
    )
    for left, right, estimate in signatures_df.select(
        "one", "other", estimate_jaccard_similarity(col("a"), col("b"))
    ).collect():
        assert estimate == pytest.approx(weighted_jaccard(left, right), abs=0.03)


def test_signature_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_tuples(
            add_signatures(documents(spark, EDGE_CASE_DOCS, partitions)),
            "text",
            signature_to_hex(col("signature")),
        )
        for partitions in (1, 12)
    )
    assert single_partition == multi_partition
    assert all(
        len(signature) == 512 and (set(signature) == {"0"}) == (not words(text))
        for text, signature in multi_partition
    )
