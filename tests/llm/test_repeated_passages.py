"""Tests for passage removal against a brute-force window index, and for recompression anchor consistency."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from letmill.llm import repeated_passages, reports
from letmill.llm.documents import read_corpus_table
from letmill.llm.recompression import compute_anchors_and_symbols, compute_window_hashes
from letmill.llm.repeated_passages import remove_repeated_passages
from letmill.llm.symbol_rounds import recompress
from letmill.llm.words import mix
from tests.llm.corpus import documents, prose, sha256, count_text_shuffles, words
from tests.support import assert_same_rows, rows_of


def reference_remove_repeated_passages(corpus, window):
    """Yield (doc_id, original words, retained words) for each document."""
    tokenized = [(doc_id, words(text)) for doc_id, text in corpus]
    min_doc_id_by_hash = {}

    def hash_windows(doc_id, doc_words):
        return (
            ()
            if doc_id is None
            else (
                hash(tuple(doc_words[pos : pos + window]))
                for pos in range(len(doc_words) - window + 1)
            )
        )

    for doc_id, doc_words in tokenized:
        for window_hash in hash_windows(doc_id, doc_words):
            min_doc_id_by_hash[window_hash] = min(
                doc_id, min_doc_id_by_hash.get(window_hash, doc_id)
            )
    for doc_id, doc_words in tokenized:
        repeat_starts = [
            pos
            for pos, window_hash in enumerate(hash_windows(doc_id, doc_words))
            if min_doc_id_by_hash[window_hash] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in repeat_starts for offset in range(window)
        }
        yield doc_id, doc_words, [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]


def test_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(doc_words),
            "n_removed": len(doc_words) - len(retained_words),
        }
        | {"kept_sha256": sha256(" ".join(retained_words))}
        for doc_id, doc_words, retained_words in reference_remove_repeated_passages(
            corpus, 50
        )
    ]
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(reports.substring_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_handles_runs_periodic_text_and_truncated_passages(spark, window):
    rng = random.Random(window)
    passages = [
        words(prose(1, 150)),
        ["a"] * 150,
        ["a", "b"] * 75,
        rng.choices("ab", k=150),
        list("aabab") * 30,
    ]

    def sample_span():
        start = rng.randrange(60)
        return rng.choice(passages)[start : start + rng.choice([3, 20, 49, 50, 51, 90])]

    rows = [
        (n, " ".join(word for _ in range(rng.randint(1, 4)) for word in sample_span()))
        for n in range(300)
    ]
    result = rows_of(remove_repeated_passages(documents(spark, rows), window))
    expected = {
        doc_id: retained_words
        for doc_id, _, retained_words in reference_remove_repeated_passages(
            rows, window
        )
    }
    assert {row["doc_id"]: words(row["text"]) for row in result} == expected


def test_handles_long_near_duplicates_and_runs(spark):
    original = words(prose(1, 300_000))
    edited = ["edit" if pos % 100 == 0 else word for pos, word in enumerate(original)]
    rows = enumerate(
        map(" ".join, [original, edited, ["a"] * 50, ["b"] + ["a"] * 100_000])
    )
    result = remove_repeated_passages(documents(spark, list(rows)))
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 297_000,
        2: 0,
        3: 100_000,
    }


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    shared = prose(1, 50)
    rows = [
        (1, f"{shared}\n{shared}"),
        (2, f" Own\tstart.\n{shared.replace(' ', '  ')} Own\n\nend. "),
    ]
    first, second = rows_of(
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id")
    )
    assert (first["text"], first["removed_spans"]) == (rows[0][1], [])
    assert (second["text"], second["removed_spans"]) == (
        " Own\tstart.\nOwn\n\nend. ",
        [{"start": 2, "end": 52}],
    )


def test_shuffles_text_once_with_or_without_extra_columns(spark, small_dir):
    assert count_text_shuffles(reports.substring_dedup(spark, small_dir)) == 1
    assert (
        count_text_shuffles(
            remove_repeated_passages(read_corpus_table(spark, small_dir, "documents"))
        )
        == 1
    )


def test_recompress_shares_symbol_ids_only_for_equal_text_and_drops_unique_text(spark):
    rng = random.Random(0)
    passage = [
        token
        for _ in range(200)
        for token in [rng.randrange(6)] * rng.choice([1, 1, 2, 9])
    ]
    texts = [[*range(100 * n + 10, 100 * n + 10 + n * 7), *passage] for n in range(3)]
    occurrences = (
        (n, pos, token)
        for n, text in enumerate(texts)
        for pos, token in enumerate(text)
    )
    rows = [
        {"key": {"doc_id": n}, "name": token, "start": pos, "end": pos + 1}
        for n, pos, token in occurrences
    ]
    symbols = rows_of(recompress(spark.createDataFrame(pa.Table.from_pylist(rows)), 3))
    expansions = {}
    for symbol in symbols:
        tokens = texts[symbol["key"]["doc_id"]][symbol["start"] : symbol["end"]]
        assert (
            expansions.setdefault(symbol["name"], tokens) == tokens and max(tokens) < 10
        )
    assert len(symbols) < 3 * 100 and sum(
        symbol["end"] - symbol["start"] for symbol in symbols
    ) > 2.8 * len(passage)


def test_high_level_symbols_alone_verify_interior_of_long_repeat(spark, monkeypatch):
    span_columns = ["key", "first AS start", "after AS end"]
    monkeypatch.setattr(
        repeated_passages,
        "_repeated_windows",
        lambda _, ends, __: ends.selectExpr(*span_columns).limit(0),
    )
    rows = [
        (1, prose(1, 3000)),
        (2, prose(1, 3000)),
        (3, f"{prose(2, 77)} {prose(1, 3000)} {prose(3, 50)}"),
    ]
    removed_counts = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert (removed_counts[1], removed_counts[2]) == (
        0,
        3000,
    ) and 2800 < removed_counts[3] <= 3000


def anchors(text, window, cut=0):
    return compute_anchors_and_symbols(text, np.array([cut]), window)[0]


@settings(max_examples=400, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    alphabet_size=st.sampled_from([1, 2, 3, 8, 1000]),
    window=st.integers(1, 70),
)
def test_anchor_and_hash_depend_only_on_window_contents(seed, alphabet_size, window):
    rng = np.random.default_rng(seed)
    text = mix(
        np.tile(rng.integers(alphabet_size, size=rng.integers(1, 200)), 200)[:200], seed
    )
    full_text_anchors = anchors(text, window)
    hashes = compute_window_hashes(text, window)
    for pos in rng.integers(200 - window + 1, size=5):
        assert (
            anchors(text[pos : pos + window], window)[0]
            == full_text_anchors[pos]
            == anchors(text, window, cut=pos)[pos]
        )
        assert compute_window_hashes(text[pos : pos + window], window)[0] == hashes[pos]
    contents = [text[pos : pos + window].tobytes() for pos in range(200 - window + 1)]
    assert len(set(contents)) == len(set(hashes[: len(contents)]))


def test_anchors_are_sparse_in_varied_text():
    window_anchors = anchors(mix(np.random.default_rng(0).zipf(1.2, 100_000)), 50)
    assert (
        np.count_nonzero(window_anchors[1:] != window_anchors[:-1])
        < len(window_anchors) / 15
    )
