"""Weighted MinHash document signatures using improved consistent weighted sampling (Ioffe, 2010).

A document is a bag of lower-cased words weighted by term frequency. Two signatures match on a given
sample with probability equal to the generalised Jaccard similarity of those weights: the sum of
the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from letmill.llm.documents import SLICE_BYTES, add_batched_columns, whole_text
from letmill.llm.words import Words, distinct, hash_strings, mix, group_ids_from_bounds

SAMPLES = 64


def _uniform_variates(bits: np.ndarray) -> np.ndarray:
    """Return two columns of uniform variates in the open interval (0, 1), one per half of each random 64-bit value."""
    halves = (bits.view(np.uint32) >> 9).view(np.int32).astype(np.float32)
    return ((halves + np.float32(0.5)) * np.float32(2**-23)).reshape(-1, 2)


def _gamma_variates(bits: np.ndarray) -> np.ndarray:
    """Return Gamma(2, 1) variates, each the sum of two exponential variates."""
    uniforms = _uniform_variates(bits)
    return -np.log(uniforms[:, 0] * uniforms[:, 1])


def _compute_sample_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray, sample_index: int
) -> np.ndarray:
    """Pack each weighted term's score for one sample into the upper 32 bits and a (term, level) hash into the lower."""
    step_bits = mix(term_hashes, sample_index)
    scale_bits = mix(step_bits)
    phase_bits = step_bits * (scale_bits | 1)
    step = _gamma_variates(step_bits)
    scale = _gamma_variates(scale_bits)
    phase = (phase_bits >> 41).astype(np.float32) * np.float32(2**-23)
    level = np.floor(log_weights / step + phase)
    score = scale * np.exp(step * (phase - level - 1))
    sample_hash = (phase_bits >> 8).astype(np.uint32) + level.astype(np.uint32)
    return (score.view(np.uint32).astype(np.uint64) << 32) | sample_hash


def _compute_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Compute one row of samples per text. Variates are drawn once per distinct (term, weight) pair in the batch."""
    words = Words.of(texts)
    vocabulary, word_ids = distinct(words.strings())
    terms, term_ids = distinct(pc.utf8_lower(vocabulary))
    occurrences = (group_ids_from_bounds(words.bounds()) << 32) | term_ids[word_ids]
    text_term_pairs, weights = np.unique(occurrences, return_counts=True)
    weighted_terms, weighted_term_ids = distinct(
        pa.array((weights << 32) | (text_term_pairs & 0xFFFFFFFF))
    )
    weighted_terms = weighted_terms.to_numpy()
    hashes = hash_strings(terms)[weighted_terms & 0xFFFFFFFF]
    log_weights = np.log(weighted_terms >> 32).astype(np.float32)
    nonempty_text_ids, text_starts = np.unique(text_term_pairs >> 32, return_index=True)
    signatures = np.zeros((len(texts), samples), np.uint32)
    for sample_index in range(samples):
        min_keys = np.minimum.reduceat(
            _compute_sample_keys(hashes, log_weights, sample_index).take(
                weighted_term_ids
            ),
            text_starts,
        )
        signatures[nonempty_text_ids, sample_index] = min_keys.astype(np.uint32)
    return signatures.view(np.int32)


def add_signatures(
    docs: DataFrame, columns: Mapping[str, str] | None = None, samples: int = SAMPLES
) -> DataFrame:
    """Add `signature`, an array of `samples` integers, or one such column per (name, text column) in `columns`.

    A signature depends only on the text. Null, empty and blank texts have no terms and get all-zero
    signatures, so they match only each other. See the package docstring for edge-case row handling.
    """
    columns = columns or {"signature": "text"}

    def compute_batch_signatures(rows: pa.Array) -> list[pa.Array]:
        texts, text_ids = distinct(rows.flatten())
        values = _compute_signatures(texts, samples)[text_ids].ravel()
        signatures = pa.ListArray.from_arrays(
            np.arange(len(text_ids) + 1) * samples, values
        )
        return [
            pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * len(columns), signatures
            )
        ]

    packed_col = f"signatures_{uuid.uuid4().hex}"
    texts = array(*map(whole_text, columns.values()))
    with_signatures = add_batched_columns(
        docs,
        texts,
        compute_batch_signatures,
        f"{packed_col} array<array<int>>",
        SLICE_BYTES * len(columns),
    )
    return with_signatures.withColumns(
        {name: col(packed_col)[i] for i, name in enumerate(columns)}
    ).drop(packed_col)


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two signatures match."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lower-case hex digits per sample."""
    digits = transform(
        signature,
        lambda sample: lpad(F.hex(sample.cast("bigint").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(digits, ""))
