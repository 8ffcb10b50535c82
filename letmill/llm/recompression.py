"""The initial rounds of recompression (Jeż, 2015), which run map-side during the scan.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet
into left and right sets and replaces every left-right pair. A new symbol is identified by a hash of its
children, and its side is derived from that hash and the round number, so all tasks assign the same ids
without a shared dictionary. Once few symbols remain, `symbol_rounds` continues in Spark.

Identical passages produce identical symbols except near their boundaries. To track this exactly, each symbol
records its dependency range: the words that determined it. A symbol whose range lies within a window appears
in every occurrence of that window. The highest-ranked such symbol is the window's anchor. The maximal
ones tile the window and determine its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from letmill.llm.words import mix

ROUNDS = 7

# Symbols of at least this many words rarely match by chance. Among them, the one in the most windows ranks highest.
MIN_DISTINCTIVE_WORDS = 8

# Polynomial hash base whose powers encode symbol positions. Must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Symbols(NamedTuple):
    """A symbol sequence. Each symbol covers the words [`start`, `end`) and depends on the words [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _neighbour_ranges(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return each left neighbour's `low` and right neighbour's `high`, assuming one unknown word past either end."""
    return np.insert(symbols.low[:-1], 0, -1), np.append(
        symbols.high[1:], symbols.end[-1:] + 1
    )


def _merge(
    symbols: Symbols, merge_with_next: np.ndarray, is_boundary: np.ndarray, salt: int
) -> tuple[Symbols, np.ndarray]:
    """Merge flagged symbols without crossing text boundaries. Return all symbols and the indices of the new ones."""
    last = np.flatnonzero(~np.append(merge_with_next, False) | is_boundary[symbols.end])
    first = np.insert(last[:-1] + 1, 0, 0)
    hashes = symbols.name[first]
    new_indices = np.flatnonzero(last > first)
    merge_counts = (last[new_indices] - first[new_indices]).astype(np.uint64)
    hashes[new_indices] = mix(
        mix(hashes[new_indices] + merge_counts, salt) + symbols.name[last[new_indices]]
    )
    return (
        Symbols(
            hashes,
            symbols.start[first],
            symbols.end[last],
            symbols.low[first],
            symbols.high[last],
        ),
        new_indices,
    )


def compress_runs(
    symbols: Symbols, words: np.ndarray, is_boundary: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs. Dependency ranges extend by one word if that rules out a match, else by the neighbour's range."""
    hashes, start, end, low, high = symbols
    left_low, right_high = _neighbour_ranges(symbols)
    first_word = words[start]
    last_word = words[end - 1]
    low = np.where(
        last_word == np.roll(last_word, 1), left_low, np.minimum(low, start - 1)
    )
    high = np.where(
        first_word == np.roll(first_word, -1), right_high, np.maximum(high, end + 1)
    )
    return _merge(
        Symbols(hashes, start, end, low, high),
        hashes[:-1] == hashes[1:],
        is_boundary,
        0,
    )


def compress_pairs(
    symbols: Symbols, round_no: int, is_boundary: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. A left symbol depends on its right neighbour, and vice versa."""
    hashes, start, end, low, high = symbols
    left_low, right_high = _neighbour_ranges(symbols)
    is_left = (hashes & (1 << round_no)) > 0
    low = np.where(is_left, low, left_low)
    high = np.where(is_left, right_high, high)
    return _merge(
        Symbols(hashes, start, end, low, high),
        is_left[:-1] & ~is_left[1:],
        is_boundary,
        1,
    )


def _levels(
    words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield the symbols and the indices of the new ones, first for the input words and then after each step."""
    positions = np.arange(len(words), dtype=np.int32)
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[bounds] = True
    yield (
        level := (
            Symbols(words, positions, positions + 1, positions, positions + 1),
            positions,
        )
    )
    for round_no in range(ROUNDS if len(words) else 0):
        yield (level := compress_runs(level[0], words, is_boundary))
        yield (level := compress_pairs(level[0], round_no, is_boundary))


def _update_anchor_candidates(
    best_ranks: np.ndarray, symbols: Symbols, new_indices: np.ndarray, window: int
) -> None:
    """Update the sparse table `best_ranks` with new symbols. Row k covers the 2^k windows from each position."""
    hashes, start, end, low, high = (column[new_indices] for column in symbols)
    slack = np.clip(window - (high - low), 0, 63)
    rank = (
        (np.minimum(end - start, MIN_DISTINCTIVE_WORDS) << 6 | slack).astype(np.uint64)
        << 54
    ) | (hashes >> 10)
    range_start = np.maximum(high - window, 0)
    eligible = np.flatnonzero(range_start <= low)
    rank = rank[eligible]
    range_start = range_start[eligible]
    range_end = low[eligible] + 1
    row = np.log2(np.arange(1, window + 1)).astype(np.intp)[range_end - range_start - 1]
    for position in (range_start, range_end - (1 << row)):
        np.maximum.at(
            best_ranks.reshape(-1), row * best_ranks.shape[1] + position, rank
        )


def compute_anchors_and_symbols(
    words: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, Symbols]:
    """Return the anchor of each sliding window, which depends only on that window's words, and the final symbols.

    `words` are 64-bit hashes, and no symbol crosses the text boundaries in `bounds`. A window that contains
    no merged symbol, such as one inside a long run, falls back to its first word as the anchor.
    """
    levels = _levels(words, bounds)
    best_ranks = np.zeros((window.bit_length(), len(words)), np.uint64)
    (symbols, _), best_ranks[0] = next(levels), words >> 10
    for symbols, new_indices in levels:
        _update_anchor_candidates(best_ranks, symbols, new_indices, window)
    for row in range(len(best_ranks) - 1, 0, -1):
        half = 1 << (row - 1)
        parent = best_ranks[row]
        child = best_ranks[row - 1]
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return best_ranks[0], symbols


def compute_window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash each sliding window of `window` words as the position-weighted sum of its maximal symbols.

    A symbol replaces its children over a range of windows, so a difference array records only the range endpoints.
    """
    powers, inverses = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    diffs, prefix_sums = np.zeros((2, len(words) + 1), np.uint64)
    for (hashes, start, end, low, high), new_indices in _levels(words, np.array([0])):
        terms = hashes * powers[start]
        new_indices = new_indices[
            np.maximum(high[new_indices] - window, 0) <= low[new_indices]
        ]
        delta = terms[new_indices] - (
            prefix_sums[end[new_indices]] - prefix_sums[start[new_indices]]
        )
        np.add.at(diffs, np.maximum(high[new_indices] - window, 0), delta)
        np.subtract.at(diffs, low[new_indices] + 1, delta)
        prefix_sums[end] = np.cumsum(terms)
    return np.cumsum(diffs[:-1]) * inverses
