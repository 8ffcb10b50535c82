"""Token features for the secret tagger: token shape, surrounding words and punctuation, and file type."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from letmill.llm.crf import Features, sequence_start_mask
from letmill.llm.spelling import Spellings
from letmill.llm.words import Words, byte_class, distinct, group_ids_from_bounds

TOKEN_BYTES = byte_class(rb"[-A-Za-z0-9_+/\x80-\xFF]")

_CHARACTER_KINDS = (
    rb"[a-f]",
    rb"[g-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[-_]",
    rb"/",
    rb"\+",
    rb"[\x80-\xFF]",
)
_KIND_BITS = sum(
    np.frombuffer(byte_class(kind), np.uint8) << bit
    for bit, kind in enumerate(_CHARACTER_KINDS)
)
_LOWER, _UPPER, _DIGIT = 0b10000011, 0b100, 0b1000
_VOWELS = byte_class(rb"[aeiouAEIOU\x80-\xFF]")
_FILE_PUNCTUATION = tuple(map(byte_class, (rb"[:=]", rb"[(){}\[\];\"']", rb"\n")))
_LENGTH_BINS = (3, 5, 8, 10, 13, 16, 20, 24, 32, 48)

# Context cues in lowercased tokens: password, key, auth scheme, URL username, checksum, or linking word or flag.
_CUE_PATTERNS = (
    r"(passw(or)?d|passphrase|pass|pwd?)$",
    r"(secret|token|key|credentials?|auth|sig)$",
    r"^(bearer|basic)$",
    r"^//",
    r"(commit|hash|sum|digest|etag|revision|id|sha\d*|md5)$",
    r"^(is|to|by|-p|-u)$",
)
# Separators between tokens: spaces, line breaks, opening quotes, assignment operators or other punctuation.
_GAP_PATTERNS = (
    r"^ +$",
    r"\n",
    r"[<{\[]\s*$|[\s=\"']\$$",
    r"""[:=>(\s]["'`]$""",
    r"""^["']""",
    r"^:$",
    r"^=$|^>$",
    r"^ *[:=]+ +$",
    r"^\(",
    r"\s",
    r"^\.$",
    r"@$",
    r"^[&;?,]$",
    r"^[!#$%^*~&]+$",
)


def _first_match(strings: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return the 1-based index of the first matching pattern for each string, or 0 if none matches."""
    matches = [
        pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
        for pattern in patterns
    ]
    return np.select(matches, range(1, len(matches) + 1))


def _extract_shape_features(
    spellings: Spellings,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's 6-bit shape code, which summarizes how random it looks, and its fine-grained features."""
    bits = _KIND_BITS[spellings.data]
    lengths = spellings.lengths
    prev_bits = np.roll(bits, 1)
    next_bits = np.roll(bits, -1)
    prev_bits[spellings.bounds[:-1]] = next_bits[spellings.bounds[1:] - 1] = 0
    # Identifiers are made of words, so they rarely contain an isolated lowercase letter or a letter after a digit.
    is_isolated = (
        (bits & _LOWER > 0)
        & ((prev_bits | next_bits) & _LOWER == 0)
        & ((prev_bits | next_bits) & (_UPPER | _DIGIT) > 0)
    )
    transitions = spellings.totals(
        is_isolated | ((prev_bits == _DIGIT) & (bits & (_LOWER | _UPPER) > 0))
    )
    lower_trigrams = spellings.totals(
        (bits & _LOWER > 0) & (prev_bits & _LOWER > 0) & (next_bits & _LOWER > 0)
    )
    char_classes = np.bitwise_or.reduceat(bits, spellings.bounds[:-1]).astype(np.int64)

    coarse_length = np.searchsorted((6, 14, 24), lengths, "right")
    fine_length = np.searchsorted(_LENGTH_BINS, lengths, "right")
    randomness = np.where(
        transitions > 1,
        np.searchsorted((0.06, 0.12), transitions / lengths) + 1,
        transitions,
    )
    shape = (
        coarse_length << 4
        | randomness << 2
        | (char_classes & _DIGIT > 0) << 1
        | (char_classes & _UPPER > 0) & (char_classes & _LOWER > 0)
    )
    ratios = (
        coarse_length << 8 | 10 * count // lengths
        for count in (transitions, lower_trigrams, spellings.counts(_VOWELS))
    )
    first_char_class = coarse_length << 8 | bits[spellings.bounds[:-1]]
    return shape, [
        char_classes,
        fine_length,
        char_classes << 4 | coarse_length,
        *ratios,
        first_char_class,
        spellings.prefixes(4),
    ]


def extract_token_features(words: Words) -> list[Features]:
    """Extract per-token features. Coarse features are also crossed, since a linear model cannot learn interactions."""
    (vocabulary, token_ids), (gaps, gap_ids) = distinct(words.strings()), distinct(
        words.gaps()
    )
    lowercased = pc.ascii_lower(vocabulary)
    gap_spellings = Spellings(gaps)
    bounds = words.bounds()
    text_ids = group_ids_from_bounds(bounds)
    is_start = sequence_start_mask(bounds)

    def lag(values: np.ndarray, default: int = 0) -> np.ndarray:
        return np.where(is_start, default, np.roll(values, 1))

    def lead(values: np.ndarray, default: int = 0) -> np.ndarray:
        return np.roll(np.where(is_start, default, values), -1)

    def bin_punctuation_density(punctuation: bytes) -> np.ndarray:
        gap_counts = np.bincount(
            text_ids,
            (gap_spellings.counts(punctuation) > 0)[gap_ids] & ~is_start,
            len(bounds) - 1,
        )
        return np.searchsorted((0.1, 0.3), gap_counts / np.maximum(np.diff(bounds), 1))

    shapes, fine_features = _extract_shape_features(Spellings(vocabulary))
    line_break = _GAP_PATTERNS.index(r"\n") + 1
    cue = lag(_first_match(lowercased, _CUE_PATTERNS)[token_ids])
    gap = np.where(is_start, line_break, _first_match(gaps, _GAP_PATTERNS)[gap_ids])
    coarse_features = [
        shapes[token_ids],
        gap,
        lead(gap, line_break),
        cue,
        *map(lag, (gap, cue, shapes[token_ids])),
    ]
    contexts, context_ids = distinct(
        pa.array(sum(feature << 6 * i for i, feature in enumerate(coarse_features)))
    )
    shape, gap, next_gap, cue, prev_gap, prev_cue, prev_shape = (
        63 << 6 * i for i in range(len(coarse_features))
    )
    cross_masks = [
        cue | gap,
        cue | gap | shape,
        cue | gap | next_gap,
        gap | shape,
        gap | shape | next_gap,
        gap | prev_shape,
    ]
    cross_masks += [
        prev_cue | prev_gap | gap,
        prev_cue | cue | gap | shape,
        prev_shape | gap | shape,
    ]
    return [
        Features.of(0, token_ids, shapes, *fine_features),
        Features.of(
            1, context_ids, *(contexts.to_numpy() & mask for mask in cross_masks)
        ),
        Features.of(
            2, lag(token_ids, len(vocabulary)), Spellings(lowercased).suffixes(6)
        ),
        Features.of(3, lead(token_ids, len(vocabulary)), shapes),
        Features.of(4, text_ids, *map(bin_punctuation_density, _FILE_PUNCTUATION)),
    ]
