"""Test automaton-based contamination detection against a brute-force n-gram lookup."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from letmill.llm import decontamination, reports
from letmill.llm.automaton import UNKNOWN_WORD_ID, Automaton, bytes_per_word
from letmill.llm.decontamination import find_contamination
from letmill.llm.words import bounds_from_counts
from letmill.workspace import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    sha256,
    count_text_shuffles,
)
from tests.support import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    collect_sorted_tuples,
)


def normalize_and_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def test_matches_brute_force(spark, corpus_dir, corpus):
    ngram_index = defaultdict(set)
    for item in read_table_rows(corpus_dir, "benchmark"):
        tokens = normalize_and_tokenize(item["text"])
        for i in range(max(len(tokens) - 9, min(len(tokens), 1))):
            ngram_index[tokens[i : i + 10]].add(str(item["item_id"]))
    ngram_sizes = set(map(len, ngram_index))

    def build_expected_row(doc_id, tokens):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(tokens) - n + 1)
            if tokens[i : i + n] in ngram_index
        ]
        hit_positions = {i + offset for i, n in matches for offset in range(n)}
        item_ids = sorted(
            {item_id for i, n in matches for item_id in ngram_index[tokens[i : i + n]]}
        )
        counts = {
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
        }
        return {
            "doc_id": doc_id,
            "items_sha256": sha256(",".join(item_ids)),
            "contaminated": bool(hit_positions),
            **counts,
        }

    expected = [
        build_expected_row(doc_id, normalize_and_tokenize(text))
        for doc_id, text in corpus
    ]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(reports.benchmark_contamination(spark, corpus_dir), expected)


@pytest.fixture
def quiz(spark):
    # Synthetic benchmark items.
    items = [
        (2, "What is the façade made of, then?", "Red brick"),
        (10, "what is THE façade", None),
        (10, "what is THE façade", None),
        (None, "nameless", "?!"),
        (4, None, ""),
    ]
    return spark.createDataFrame(items, "item_id int, question string, answer string")


def test_hit_offsets_refer_to_original_text(spark, quiz):
    text = "😀 é: WHAT is\nthe  façade—no; What_is the façade made of? RED, brick! Bored bricks. Nameless"
    rows = [
        (1, text),
        (1, text),
        (2, "red"),
        (3, "brick " + prose(1, 9)),
        *EDGE_CASE_DOCS,
    ]
    results = rows_of(
        find_contamination(documents(spark, rows, 1), quiz, ["question", "answer"], 4)
    )
    assert len(results) == len(rows) and [
        row["doc_id"] for row in results if row["contaminated"]
    ] == [1, 1]
    row = next(row for row in results if row["contaminated"])
    matched_texts = [text[hit["start"] : hit["end"]] for hit in row["hits"]]
    assert matched_texts == ["What_is the façade made of", "RED, brick", "Nameless"]
    assert (row["item_ids"], row["n_hit"], row["n_words"]) == (["10", "2"], 9, 17)


def test_empty_benchmark_produces_no_hits(spark, quiz):
    result_df = find_contamination(
        documents(spark, EDGE_CASE_DOCS), quiz.limit(0), ["question"]
    )
    assert [row.n_hit for row in result_df.select("n_hit").collect()] == [0] * len(
        EDGE_CASE_DOCS
    )


def test_deduplicates_items_and_rejects_oversized_benchmark_before_collect(
    spark, monkeypatch
):
    docs_df = documents(spark, [(1, "One, two, three!")])
    duplicates_df, oversized_df = (
        spark.range(5000).selectExpr(f"{id_expr} item_id", "'one two three' text")
        for id_expr in ("1", "id")
    )
    assert find_contamination(
        docs_df, duplicates_df, memory_bytes=500
    ).first().item_ids == ["1"]
    monkeypatch.delattr(decontamination, "_words")
    with pytest.raises(ValueError, match="memory_bytes"):
        find_contamination(docs_df, oversized_df, memory_bytes=500)


TEXTS = st.lists(
    st.text("abc", max_size=14) | st.text("aaab", min_size=100, max_size=200),
    max_size=6,
)


@settings(max_examples=200, deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 7))
def test_automaton_finds_all_ngram_matches_and_their_source_items(
    items, texts, window_size
):
    vocabulary = sorted(set("".join(items)))

    def encode(strings):
        ids = [
            vocabulary.index(char) if char in vocabulary else UNKNOWN_WORD_ID
            for char in "".join(strings)
        ]
        return np.array(ids, np.int32), bounds_from_counts(
            np.array(list(map(len, strings)))
        )

    automaton, (word_ids, bounds) = Automaton.of_windows(
        *encode(items), window_size
    ), encode(texts)
    matches = zip(*automaton.matches(word_ids, bounds))
    actual = [
        (last_pos, automaton.depths(state), item_index)
        for last_pos, state in matches
        for item_index in automaton.texts_with(state)
    ]
    assert sorted(actual) == sorted(
        (text_offset + i + n - 1, n, item_index)
        for text_offset, text in zip(bounds, texts)
        for item_index, item in enumerate(items)
        if (n := min(len(item), window_size))
        for i in range(len(text) - n + 1)
        if text[i : i + n] in item
    )
    assert sum(array.nbytes for array in automaton[1:]) <= bytes_per_word(
        window_size
    ) * len(" ".join(["", *items, "."]))


def test_million_word_benchmark_requires_single_corpus_scan(spark):
    # Synthetic benchmark items with no duplicate 10-grams.
    items = np.char.add(
        "w", np.random.default_rng(0).integers(3000, size=(14_000, 70)).astype("U4")
    ).tolist()
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    )
    excerpt_rows = [
        (n, " ".join(["so", *items[n * 70][n % 50 :][: n % 20], "on"]))
        for n in range(200)
    ]
    result_df = find_contamination(
        materialize_as_parquet(documents(spark, excerpt_rows)), benchmark_df
    )
    expected = [
        (n, n % 20, [str(n * 70)]) if n % 20 >= 10 else (n, 0, []) for n in range(200)
    ]
    assert (
        sorted(collect_sorted_tuples(result_df, "doc_id", "n_hit", "item_ids"))
        == expected
    )
    assert (
        count_text_shuffles(result_df) == 0
        and result_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
