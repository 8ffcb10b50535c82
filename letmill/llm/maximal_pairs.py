"""Find maximal pairs with bounded distance in a word sequence by traversing its LCP-interval tree bottom-up.

A maximal pair is two occurrences of a substring that differ in both the preceding and the following
word. Suffixes under different children of an LCP interval differ right after its common prefix, so it is
enough to pair those with different left words (Abouelhoda et al., 2004). Each interval therefore keeps
one position list per left word. The lists are sorted, so only positions within the maximum distance are
visited, and the smaller child is always merged into the larger (Brodal et al., 1999).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np

# Maps each left word to the sorted positions of the suffixes that follow it.
ClassLists = dict[int, list[int]]


def _build_suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. Also return each suffix's rank by its first 1, 2, 4, ... words."""
    suffix_array = np.arange(len(words))
    tied = np.arange(len(words))
    keys = words
    rank = np.zeros(len(words), np.int64)
    ranks = []
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[tied[sort_order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_boundary[:-1]
        )
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + (1 << len(ranks))]
        ranks.append(rank.astype(np.int32))
    return suffix_array, ranks


def _compute_lcp_array(
    suffix_array: np.ndarray, ranks: list[np.ndarray], min_length: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the next in `suffix_array`, or 0 if below `min_length`."""
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[:-1] == prefix_ranks[1:])
    suffixes = suffix_array[candidates]
    next_suffixes = suffix_array[candidates + 1]
    lengths = np.zeros(len(candidates), np.int64)
    for level in reversed(range(len(ranks))):
        lengths += (
            ranks[level][suffixes + lengths] == ranks[level][next_suffixes + lengths]
        ) * (1 << level)
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[candidates] = np.where(lengths >= min_length, lengths, 0)
    return lcp


def _left_diverse_mask(left_words: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes in subtrees with more than one distinct left word. Other subtrees have no pairs."""
    subtree_ids = np.cumsum(np.roll(lcp, 1) == 0)
    is_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_diverse[subtree_ids[(lcp > 0) & (left_words != np.roll(left_words, -1))]] = True
    return is_diverse[subtree_ids]


def _iter_sibling_pairs(
    small: ClassLists, large: ClassLists, max_distance: int, left_words: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (first position, distance) for pairs across sibling subtrees with different left words, up to `max_distance`."""
    for left_word, positions in small.items():
        for position in positions:
            candidate_words = large.keys()
            if len(large) > 2 * max_distance:
                candidate_words &= left_words[
                    max(position - max_distance, 0) : position + max_distance + 1
                ].tolist()
            for word in candidate_words:
                if word != left_word:
                    others = large[word]
                    for other in others[
                        bisect_left(others, position - max_distance) : bisect_right(
                            others, position + max_distance
                        )
                    ]:
                        yield min(position, other), abs(position - other)


def find_close_maximal_pairs(
    words: np.ndarray, min_length: int, min_length_ratio: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first position, distance, length) for each maximal pair with `length >= min_length_ratio * distance`.

    Pairs shorter than `min_length` words are skipped. `words` must be integer ids ending in a unique sentinel.
    """
    suffix_array, ranks = _build_suffix_array(words)
    lcp = _compute_lcp_array(suffix_array, ranks, min_length)
    left_words = np.roll(words, 1)
    is_left_diverse = _left_diverse_mask(left_words[suffix_array], lcp)
    suffix_array = suffix_array[is_left_diverse]
    lcp = lcp[is_left_diverse]

    open_intervals: list[tuple[int, int, ClassLists]] = []
    for position, left_word, next_depth in zip(
        suffix_array.tolist(), left_words[suffix_array].tolist(), lcp.tolist()
    ):
        size, classes = 1, {left_word: [position]}
        while open_intervals and open_intervals[-1][0] >= next_depth:
            depth, prev_size, prev_classes = open_intervals.pop()
            small, classes = (
                (prev_classes, classes) if prev_size < size else (classes, prev_classes)
            )
            for first, distance in _iter_sibling_pairs(
                small, classes, depth // min_length_ratio, left_words
            ):
                yield first, distance, depth
            for word, positions in small.items():
                merged = classes.setdefault(word, [])
                for new_position in positions:
                    insort(merged, new_position)
            size += prev_size
        if next_depth:
            open_intervals.append((next_depth, size, classes))
