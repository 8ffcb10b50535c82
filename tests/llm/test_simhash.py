"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_set, create_map, lit

from letmill.llm import reports
from letmill.llm.golay import with_nearby_codewords
from letmill.llm.simhash import drop_near_duplicates, find_near_duplicate_pairs
from tests.llm.corpus import documents, prose, words
from tests.support import assert_same_rows, collect_sorted_tuples


def fingerprint(text):
    doc_words = words((text or "").encode().lower().decode())
    shingles = [
        " ".join(doc_words[pos : pos + 3])
        for pos in range(max(len(doc_words) - 2, min(len(doc_words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_groups_match_brute_force(spark, corpus_dir, corpus):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in corpus]
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, doc_fingerprint in fingerprints
                if doc_fingerprint in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{value:016x}",
            "component_id": get_component_id(value),
        }
        for n, value in fingerprints
    ]
    assert_same_rows(reports.simhash_groups(spark, corpus_dir), expected)


def test_words_within_hamming_distance_two_share_a_codeword(spark):
    rng = random.Random(0)
    pairs = [
        (word := rng.getrandbits(23), word ^ 1 << i ^ 1 << j)
        for i in range(23)
        for j in range(23)
    ]
    words_df = spark.createDataFrame(
        [(word,) for word in set().union(*pairs)], "word bigint"
    )
    codewords = dict(
        with_nearby_codewords(words_df, "word")
        .groupBy("word")
        .agg(collect_set("codeword"))
        .collect()
    )
    assert set(map(len, codewords.values())) == {1, 6} and all(
        set(codewords[left]) & set(codewords[right]) for left, right in pairs
    )


@pytest.mark.parametrize(
    "max_distance, crowded", [(2, 10_000), (2, 64), (2, 1), (1, 8)]
)
def test_finds_all_near_duplicate_pairs_regardless_of_bucket_size(
    spark, max_distance, crowded
):
    rng = random.Random(1)
    centres = [0, *(rng.getrandbits(64) for _ in range(150))]
    skewed_centres = [centres[0]] * 500 + centres * 6
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in skewed_centres
    }
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )
    actual = {
        frozenset(value % 2**64 for value in pair)
        for pair in find_near_duplicate_pairs(
            fingerprints_df, max_distance, crowded
        ).collect()
    }
    expected = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]
    assert actual == set(map(frozenset, expected))


def test_deduplicates_to_one_row_per_group(spark):
    long_text = prose(1, 5000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, "two"),
        (7, "two"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows).select(
        create_map(lit("a"), lit(1)).alias("rest"), "text", "doc_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_tuples(
        deduplicated, "doc_id"
    ) == [(3,), (7,), (8,), (None,)]
