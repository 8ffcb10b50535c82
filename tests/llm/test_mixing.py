"""Tests for source mixing against a sequential, queue-based reference implementation."""

import heapq
import math
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from letmill.llm import reports
from letmill.llm.mixing import (
    PIECE_WORDS,
    mix_sources,
    join_schedule_texts,
    assign_round_robin_weights,
)
from tests.llm.corpus import EDGE_CASE_DOCS, prose, spark_xxhash64, words
from tests.support import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    collect_sorted_tuples,
)


def reference_compute_targets(sizes, weights, budget):
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        share = Fraction(
            budget - sum(3 * sizes[source] for source in capped), uncapped_weight or 1
        )
        targets = {
            source: 3 * sizes[source] if source in capped else share * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def reference_mix_sources(rows, weights):
    """Yield the expected report row for each document, using the corpus word count as the budget."""
    word_counts = [len(words(row["text"])) for row in rows]
    sizes = Counter()
    for row, count in zip(rows, word_counts):
        sizes[row["source"]] += count
    targets = reference_compute_targets(sizes, weights, sum(word_counts))
    remaining = sum(word_counts)
    taken = Counter()
    order = sorted(
        range(len(rows)),
        key=lambda n: spark_xxhash64(
            0, rows[n]["doc_id"], spark_xxhash64(rows[n]["text"])
        ),
    )

    def iter_chunks(source):
        queued_words = 0
        for n in [n for n in order if rows[n]["source"] == source] * math.ceil(
            targets[source] / sizes[source]
        ):
            for start in range(0, word_counts[n], PIECE_WORDS):
                queued_words += (chunk_size := min(PIECE_WORDS, word_counts[n] - start))
                yield Fraction(queued_words) / targets[
                    source
                ], source or "", n, chunk_size

    for *_, n, chunk_size in heapq.merge(
        *(iter_chunks(source) for source in sizes if targets[source])
    ):
        taken[n] += min(chunk_size, remaining)
        remaining -= min(chunk_size, remaining)
    for n, row in enumerate(rows):
        source_stats = {
            "source_size": sizes[row["source"]],
            "target": float(targets[row["source"]]),
        }
        yield {
            "doc_id": row["doc_id"],
            "size": word_counts[n],
            "taken": taken[n],
        } | source_stats


def test_matches_reference_without_python_udfs(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents")
    sources = sorted(
        {row["source"] for row in rows}, key=lambda source: (source is None, source)
    )
    result = reports.source_mix(spark, corpus_dir)
    assert_same_rows(
        result,
        reference_mix_sources(
            rows, {source: 1 + index % 3 for index, source in enumerate(sources)}
        ),
    )
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


# "tiny" cannot fill its quota, and redistributing the shortfall pushes "small" over its cap too.
SIZES = {"hot": 300, "mid": 40, "small": 26, "tiny": 1, "unwanted": 5, "unlisted": 5}
WEIGHTS = [
    ("hot", 1),
    ("mid", 1),
    ("mid", 0),
    ("small", 1),
    ("tiny", 4),
    ("unwanted", -2),
    ("gone", 9),
    (None, 1),
]
ROWS = [
    (n, prose(f"{source} {n}", 30 + n % 41), source)
    for source, size in SIZES.items()
    for n in range(size)
]
ROWS += [(*row, None) for row in EDGE_CASE_DOCS]


def run_mix_sources(spark, partitions=3, rows=ROWS, **options):
    columns = [
        pa.array([row[n] for row in rows], dtype)
        for n, dtype in enumerate(["int64", "string", "string"])
    ]
    docs = spark.createDataFrame(
        pa.table(columns, ["doc_id", "text", "source"])
    ).repartition(partitions)
    docs = docs.withColumns(
        dict.fromkeys(["size", "row", "key", "weight", "offset", "a.b"], lit("mine"))
    )
    weights = spark.createDataFrame(
        pa.table(list(map(list, zip(*WEIGHTS))), ["source", "weight"])
    )
    return docs, mix_sources(
        docs, weights, **{"budget": 20_000, "piece_words": 50} | options
    )


def test_schedule_stays_proportional_and_chunks_match_source_text(spark):
    docs, mix = run_mix_sources(spark)
    sizes, targets = (
        dict(collect_sorted_tuples(mix.sources, "source", name))
        for name in ("source_size", "target")
    )
    weights = dict.fromkeys(sizes, 1) | {"tiny": 4, "unwanted": 0, "unlisted": 0}
    assert (
        targets == pytest.approx(reference_compute_targets(sizes, weights, 20_000))
        and targets["small"] == 3 * sizes["small"]
    )

    chunks = rows_of(join_schedule_texts(docs, mix.schedule).orderBy("offset"))
    scheduled = Counter()
    originals = [(doc_id, source, words(text)) for doc_id, text, source in ROWS]
    for chunk in chunks:
        assert chunk["offset"] == scheduled.total() and chunk["epoch"] < 3
        scheduled[chunk["source"]] += chunk["words"]
        assert all(
            abs(scheduled[source] - target * scheduled.total() / 20_000) <= 100
            for source, target in targets.items()
        )
        span = slice(chunk["first_word"], chunk["first_word"] + chunk["words"])
        actual = chunk["doc_id"], chunk["source"], words(chunk["text"])
        assert actual in [(*key, doc_words[span]) for *key, doc_words in originals]
    assert (
        scheduled.total()
        == sum(taken for (taken,) in collect_sorted_tuples(mix.documents, "taken"))
        == 20_000
    )


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(run_mix_sources(spark, n, seed=seed)[1].schedule, "*")
        for n, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_handles_exhausted_sources_and_empty_input(spark):
    for row in rows_of(run_mix_sources(spark, budget=10**12)[1].documents):
        assert row["taken"] == 3 * row["size"] * (
            row["source"] not in ("unwanted", "unlisted")
        )
    docs, mix = run_mix_sources(spark, rows=[])
    assert not any(map(rows_of, [*mix, assign_round_robin_weights(docs, [1])]))
