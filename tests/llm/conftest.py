"""Fixtures that provide the sample documents plus edge-case rows, as a list and as Parquet tables."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def corpus_dir(data_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("corpus")
    sample_docs = pq.read_table(f"{data_dir}/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS],
        sample_docs.schema,
    )
    pq.write_table(
        pa.concat_tables([sample_docs, edge_cases]), out_dir / "documents.parquet"
    )
    shutil.copyfile(f"{data_dir}/benchmark.parquet", out_dir / "benchmark.parquet")
    return str(out_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
