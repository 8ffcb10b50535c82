"""Detect credentials with regex patterns and a linear-chain CRF that assigns BIO tags to tokens.

The tagger's features are token shape, surrounding punctuation and words, and file type.
It adds secrets that no pattern covers; pattern matches are always retained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from letmill.llm import crf
from letmill.llm.documents import add_batched_columns, sample_excerpts, whole_text
from letmill.llm.secret_examples import Example, generate_weakly_labelled_examples
from letmill.llm.secret_features import TOKEN_BYTES, extract_token_features
from letmill.llm.secret_patterns import Finding, scan_texts
from letmill.llm.words import Words, build_struct_lists

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED = "tagged"
SAMPLE_ROWS = 1000
EXCERPT_CHARS = 120
EXAMPLES = 10_000
TRAINING_PASSES = 40

# Trailing password symbols and padding characters are not part of a token.
_TRAILING_SYMBOLS = re.compile(r"""[!#$%&*=@^]+(?=["'`<@&,;\s]|\.?(?:\s|\Z))""")


def fit_secret_tagger(examples: Sequence[Example]) -> crf.ChainModel:
    """Fit the tagger on texts with (start, end) secret spans in code points. At least one text must have a token."""
    words = Words.of(pa.array([text for text, _ in examples], pa.string()), TOKEN_BYTES)
    bounds = words.bounds()
    token_indices = np.arange(len(words))
    _, starts, ends = words.character_spans(token_indices, token_indices)
    labels = np.full(len(words), OUTSIDE)
    for (_, spans), token_slice in zip(examples, map(slice, bounds[:-1], bounds[1:])):
        for start, end in spans:
            span_tokens = token_indices[token_slice][
                (ends[token_slice] > start) & (starts[token_slice] < end)
            ]
            labels[span_tokens], labels[span_tokens[:1]] = INSIDE, BEGIN
    return crf.fit(
        extract_token_features(words),
        crf.sequence_start_mask(bounds),
        labels,
        3,
        TRAINING_PASSES,
    )


def train_secret_tagger(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    examples: int = EXAMPLES,
) -> crf.ChainModel:
    """Train the tagger on `examples` weakly labelled texts built from excerpts of up to `sample_rows` documents."""
    excerpts = [
        row.text
        for row in sample_excerpts(docs, lit("any"), sample_rows, excerpt_chars)
    ]
    return fit_secret_tagger(
        generate_weakly_labelled_examples(
            islice(cycle([*excerpts, *[""] * (1 + 2 * len(excerpts))]), examples)
        )
    )


def _predict_spans(
    texts: pa.Array, tagger: crf.ChainModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each secret found by Viterbi decoding."""
    words = Words.of(texts, TOKEN_BYTES)
    is_sequence_start = crf.sequence_start_mask(words.bounds())
    tags = tagger.best_path(
        tagger.scores(extract_token_features(words)), is_sequence_start
    )
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(is_secret, 1) & ~is_sequence_start
    first = np.flatnonzero(is_secret & ~continues_span)
    last = np.flatnonzero(is_secret & ~np.roll(continues_span, -1))
    text_ids, starts, ends = words.character_spans(first, last)
    lookahead_ends = np.minimum(words.ends[last] + 16, words.text_bounds[text_ids + 1])
    for i, lookahead in enumerate(map(slice, words.ends[last], lookahead_ends)):
        if match := _TRAILING_SYMBOLS.match(
            words.data[lookahead].tobytes().decode("latin-1")
        ):
            ends[i] += match.end()
    return text_ids, starts, ends


def _merge_findings(
    by_pattern: list[Finding], tagged: list[dict[str, int]]
) -> Iterator[tuple[str, int, int]]:
    """Yield all findings ordered by start offset, skipping tagged spans contained in a pattern match."""
    spans = [finding[:3] for finding in by_pattern] + [
        (TAGGED, span["start"], span["end"]) for span in tagged
    ]
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            max_end = max(max_end, end)
            yield kind, start, end


def _scan_batch(texts: pa.Array, tagger: crf.ChainModel) -> list:
    text_ids, starts, ends = _predict_spans(texts, tagger)
    tagged = build_struct_lists(text_ids, len(texts), start=starts, end=ends)
    return [
        [
            list(spans)
            for spans in map(_merge_findings, scan_texts(texts), tagged.to_pylist())
        ],
        tagged,
    ]


def find_secrets(docs: DataFrame, tagger: crf.ChainModel) -> DataFrame:
    """Add the columns `secrets` (`kind`, `start` and `end` of each finding) and `tagged` (all tagger spans).

    Offsets are in code points and end-exclusive. The kinds are those of `secret_patterns`, plus `tagged`
    for a tagger span not contained in any pattern match. Secrets are sorted by start, then by kind in
    that order. Null and empty texts have no secrets. See the package docstring for edge-case row handling.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int>>, tagged array<struct<start: int, end: int>>"
    return add_batched_columns(
        docs, whole_text(), partial(_scan_batch, tagger=tagger), schema
    )
