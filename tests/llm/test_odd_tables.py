"""Tests for every operator on empty tables, edge-case rows and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from letmill.llm import byte_bpe
from letmill.llm.decontamination import find_contamination
from letmill.llm.language_id import identify_languages, train_language_model
from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.periodic_runs import collapse_periodic_runs
from letmill.llm.pseudo_likelihood import score_documents, train_masked_model
from letmill.llm.repeated_passages import remove_repeated_passages
from letmill.llm.secret_scan import find_secrets, train_secret_tagger
from letmill.llm.sharding import assign_shards
from letmill.llm.simhash import near_duplicate_groups
from letmill.llm.weighted_sampling import add_signatures
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import rows_of


def round_trip(docs):
    vocabulary = byte_bpe.Vocabulary.from_ranks()
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)


OPERATORS = {
    "lines": drop_recurring_lines,
    "shards": lambda docs: assign_shards(docs, 3),
    "signatures": add_signatures,
    "tokens": round_trip,
    "passages": remove_repeated_passages,
    "runs": collapse_periodic_runs,
    "groups": near_duplicate_groups,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("1 AS item_id", "left(text, 80) AS text")
    ),
    "scores": lambda docs: score_documents(docs, train_masked_model(docs)),
    "secrets": lambda docs: find_secrets(docs, train_secret_tagger(docs, examples=200)),
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "count",
    "line",
    "tokens",
    "label",
    "draw",
    "start",
    "examples",
    "stretches",
    "lang",
    "a.b",
]
OUTPUT_COLUMN_NAMES = [
    "n_lines",
    "SHARD",
    "slot",
    "signature",
    "ids",
    "n_removed",
    "fingerprint",
    "hits",
    "n_tokens",
    "score",
]
OUTPUT_COLUMN_NAMES += ["runs", "n_collapsed"]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_collisions_edge_cases_and_empty_input(spark, name):
    extra_columns = {
        column: lit("mine") for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    result, empty_result = (
        OPERATORS[name](documents(spark, rows).withColumns(extra_columns))
        for rows in (EDGE_CASE_DOCS, [])
    )
    rows = rows_of(result)
    assert sorted((row["doc_id"] for row in rows), key=repr) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_DOCS), key=repr
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert name == "groups" or all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    assert empty_result.dtypes == result.dtypes and not rows_of(empty_result)
