"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from letmill.llm.decontamination import find_contamination
from letmill.llm.documents import read_corpus_table
from letmill.llm.simhash import near_duplicate_groups
from letmill.workspace import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_DOCS, count_text_shuffles, words
from tests.support import rows_of


def collect_doc_ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_every_stage_takes_effect(spark, corpus_dir):
    raw_docs = read_corpus_table(spark, corpus_dir, "documents")
    results = [raw_docs.selectExpr("*", "1 AS score", "2 AS ids", "3 AS key")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_parquet(stage(spark, results[-1], corpus_dir)))
    _, lang_filtered, trimmed, deduplicated, decontaminated, encoded = results
    assert all(
        docs.dtypes == raw_docs.dtypes
        for docs in (lang_filtered, trimmed, deduplicated, decontaminated)
    )
    ids_with_letters = collect_doc_ids(raw_docs.filter(r"text RLIKE '\\p{L}'"))
    assert collect_doc_ids(lang_filtered) <= ids_with_letters and len(
        collect_doc_ids(lang_filtered)
    ) > 0.99 * len(ids_with_letters)
    assert not collect_doc_ids(lang_filtered.filter("lang IS NULL"))
    has_notice = "text LIKE '%\nAll rights reserved.'"
    texts_with_notice = [
        docs.filter(has_notice).select("text").distinct()
        for docs in (lang_filtered, trimmed)
    ]
    assert texts_with_notice[0].count() > 1 >= texts_with_notice[
        1
    ].count() and not collect_doc_ids(trimmed.filter("n_chars <> length(text)"))
    component_ids = {
        row["component_id"] for row in rows_of(near_duplicate_groups(trimmed))
    }
    assert (
        collect_doc_ids(deduplicated) == component_ids
        and deduplicated.count()
        == deduplicated.select("text").distinct().count()
        < trimmed.count()
    )
    contaminated_ids = collect_doc_ids(
        find_contamination(
            deduplicated, read_corpus_table(spark, corpus_dir, "benchmark")
        ).filter("contaminated")
    )
    assert (
        contaminated_ids
        and collect_doc_ids(decontaminated)
        == collect_doc_ids(deduplicated) - contaminated_ids
    )
    assert collect_doc_ids(
        encoded.filter("round_trip AND n_tokens = size(ids) AND n_tokens > 0")
    ) == collect_doc_ids(decontaminated)


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES).values(), [8, 12, 8, 12, 12]))
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, stage, kept):
    edge_case_docs = read_corpus_table(spark, corpus_dir, "documents").filter(
        "coalesce(lang, source, string(n_chars)) IS NULL"
    )
    rows = rows_of(stage(spark, edge_case_docs, corpus_dir))
    actual = Counter((row["doc_id"], row.get("text")) for row in rows)
    non_blank_rows = [row for row in EDGE_CASE_DOCS if words(row[1])]
    expected = {
        corpus_pipeline.keep_clear_languages: non_blank_rows,
        corpus_pipeline.keep_one_per_group: {*non_blank_rows, EDGE_CASE_DOCS[0]},
        corpus_pipeline.tokenize: [(doc_id, None) for doc_id, _ in EDGE_CASE_DOCS],
    }
    assert len(rows) == kept and actual == Counter(expected.get(stage, EDGE_CASE_DOCS))
    assert all(row.get("round_trip", True) and row["source"] is None for row in rows)


@pytest.mark.parametrize(
    "stage, shuffles", list(zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 1, 0, 0]))
)
def test_only_cross_document_stages_shuffle_text_and_only_once(
    spark, small_dir, stage, shuffles
):
    assert (
        count_text_shuffles(
            stage(spark, read_corpus_table(spark, small_dir, "documents"), small_dir)
        )
        == shuffles
    )


def test_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_corpus_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_without_stale_checkpoints(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def run_pipeline(label, stop_at=None, resume=False):
        def run_stub_stage(name, spark, docs, data_dir):
            if name == stop_at:
                raise InterruptedError
            return docs.drop("text").withColumn(name, lit(label))

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(run_stub_stage, name)) for name in "abc"],
        )
        return tuple(
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path), resume)
            .select(*"abc")
            .first()
        )

    assert run_pipeline("old") == ("old", "old", "old")
    with pytest.raises(InterruptedError):
        run_pipeline("stopped", stop_at="b")
    assert (
        run_pipeline("resumed", resume=True)
        == run_pipeline("idle", resume=True)
        == ("stopped", "resumed", "resumed")
    )
