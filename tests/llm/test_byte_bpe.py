"""Test byte-level BPE: token IDs against tiktoken, offsets against full-text tokenization, and lossless round trips."""

import base64
import os
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from letmill.llm import byte_bpe, reports
from tests.llm.corpus import documents, sha256
from tests.support import assert_same_rows, rows_of

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "s",
    "the",
    "é",
    "😀",
    "日",
    "1",
    "—",
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_bpe._Encoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_matches_tiktoken_and_decodes_losslessly(
    spark, corpus_dir, corpus, expected_ids
):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        digests = {
            "ids_sha256": sha256(" ".join(map(str, token_ids))),
            "decoded_sha256": sha256(text),
        }
        return {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "last_token_end": len(text),
            **digests,
        }

    assert_same_rows(
        reports.bpe_round_trip(spark, corpus_dir),
        [build_expected_row(doc_id, text or "") for doc_id, text in corpus],
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunking_preserves_token_ids(encoder, expected_ids, texts):
    assert encoder(pa.array(texts))[0].to_pylist() == list(map(expected_ids, texts))


def test_unicode_pretokenization_matches_tiktoken(encoder, expected_ids):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co", "Lo")
    ]
    texts = [f"{c}'s  {c}\n\n{c}" for c in assigned_chars]
    assert encoder(pa.array(texts))[0].to_pylist() == list(map(expected_ids, texts))


def test_full_cache_does_not_affect_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 100)
    encoder = byte_bpe._Encoder(vocabulary)
    for text in (
        "one two",
        "two three four five six seven eight",
        "one two eight nine",
    ):
        assert encoder(pa.array([text]))[0].to_pylist() == [expected_ids(text)]


def test_offsets_match_huggingface_tokenizer(spark, vocabulary):
    rows = list(enumerate(["naïve 😀 日本語  text\n", "", "plain words", "😀"]))
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in rows_of(byte_bpe.encode(documents(spark, rows, 1), vocabulary)):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"]).offsets
        )


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary, expected_ids):
    token_ids = expected_ids("ok😀")
    ids_df = spark.createDataFrame(
        enumerate([token_ids, token_ids[:-1], [None, -1, token_ids[0], 50256], None]),
        "n int, ids array<int>",
    )
    decoded = rows_of(byte_bpe.decode(ids_df, vocabulary).orderBy("n"))
    assert [row["decoded"] for row in decoded] == ["ok😀", "ok�", "ok", ""]
    assert "ok😀".encode().startswith(decoded[1]["decoded_bytes"])
