"""Tests for periodic runs and maximal pairs against a brute-force word comparison at every lag."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.maximal_pairs import find_close_maximal_pairs
from letmill.llm.periodic_runs import collapse_periodic_runs
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, words
from tests.support import rows_of, collect_sorted_tuples


def find_matches_at_lag(sequence, lag):
    """Return (start, length) for every maximal span that repeats `lag` positions later."""
    edges = np.flatnonzero(
        np.diff(sequence[:-lag] == sequence[lag:], prepend=False, append=False)
    )
    return zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist())


def reference_collapse_runs(doc_words, min_words=6, min_repeats=4):
    """Return the periodic runs as (start, length, period) and the words left after collapsing them."""
    sequence = np.array(list(map(hash, doc_words)))
    periods = {}
    for period in range(1, len(doc_words) // min_repeats + 1):
        for start, match_length in find_matches_at_lag(sequence, period):
            if match_length + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, match_length + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [
        word for pos, word in enumerate(doc_words) if pos not in dropped_positions
    ]


def extract_runs_and_words(row):
    return [tuple(run.values()) for run in row["runs"]], words(row["text"])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 6),
    st.randoms(),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_close_maximal_pairs_match_brute_force(
    pattern, repeats, rng, min_length, ratio
):
    sequence = np.array(
        [word if rng.random() < 0.9 else rng.randrange(9) for word in pattern * repeats]
        + [-1]
    )
    expected = [
        (start, lag, length)
        for lag in range(1, len(sequence))
        for start, length in find_matches_at_lag(sequence, lag)
        if length >= max(min_length, ratio * lag)
    ]
    assert sorted(find_close_maximal_pairs(sequence, min_length, ratio)) == sorted(
        expected
    )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (11, 3)])
def test_collapses_nested_overlapping_and_truncated_runs(spark, limits):
    rng = random.Random(0)

    def generate_nested_runs(depth):
        parts = [
            generate_nested_runs(depth - 1) if depth else rng.choice("abé")
            for _ in range(rng.randint(1, 3))
        ]
        pattern = [word for part in parts for word in part]
        return (pattern * rng.randint(1, 7))[rng.randrange(2) :]

    rows = [(n, " ".join(generate_nested_runs(n % 3))) for n in range(400)]
    result = rows_of(collapse_periodic_runs(documents(spark, rows), *limits))
    assert {row["doc_id"]: extract_runs_and_words(row) for row in result} == {
        n: reference_collapse_runs(words(text), *limits) for n, text in rows
    }


def test_preserves_remaining_whitespace_and_document_boundaries(spark):
    rows = [
        (1, " Say:\tha ho\nha ho ha  ho ha ho ha\n\nEnd. "),
        (2, "a a a"),
        (3, "a a a"),
        *EDGE_CASE_DOCS,
    ]
    result = collapse_periodic_runs(
        documents(spark, rows, 1).sortWithinPartitions("doc_id")
    )
    expected = [(1, " Say:\tha ho\n\nEnd. ", 7), *((*row, 0) for row in rows[1:])]
    assert collect_sorted_tuples(result, "doc_id", "text", "n_collapsed") == sorted(
        expected, key=repr
    )


def test_handles_long_runs_and_phrase_with_many_left_contexts(spark):
    numbered_text = " ".join(f"{n} all rights are reserved here" for n in range(30_000))
    rows = [
        (1, "go " * 200_000),
        (2, "x " + f"{prose(1, 40_000)} " * 5),
        (3, numbered_text),
    ]
    result = rows_of(collapse_periodic_runs(documents(spark, rows)).orderBy("doc_id"))
    assert [extract_runs_and_words(row)[0] for row in result] == [
        [(0, 200_000, 1)],
        [(1, 200_000, 40_000)],
        [],
    ]


def test_finds_runs_in_text_rewritten_by_upstream_operator(spark):
    docs = documents(
        spark,
        [(n, f"{'x' * n} ho ho ho\nPage {n} of 9\n{'ho ' * n}") for n in range(3, 9)],
    )
    actual = collect_sorted_tuples(
        collapse_periodic_runs(drop_recurring_lines(docs)), "doc_id", "n_collapsed"
    )
    assert actual == [(n, n + 2) for n in range(3, 9)]
