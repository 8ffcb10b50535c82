"""Tokenize an Arrow batch of texts into NumPy arrays, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values, using the SplitMix64 constants."""
    bits = values.astype(np.uint64, copy=False) + np.uint64(
        (salt + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def build_struct_lists(
    group_ids: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build `count` lists of structs from `fields`, which must be sorted by `group_ids`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(count + 1)), structs
    )


def strings_from_utf8(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 `data`, split at the offsets in `bounds`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def strings_to_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes in `data`."""
    return (data & 0xC0) == 0x80


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order as byte ranges."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenize `texts` into runs of `word_bytes`. The array must not contain nulls."""
        data, text_bounds = strings_to_utf8(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        return cls(
            data,
            text_bounds,
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def bounds(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    def only(self, selection: np.ndarray) -> Words:
        """Select words by boolean mask or index array."""
        return replace(self, starts=self.starts[selection], ends=self.ends[selection])

    def _every_other(self, start: int) -> pa.Array:
        offsets = np.concatenate(
            [[0], np.stack([self.starts, self.ends], axis=1).ravel()]
        )
        return strings_from_utf8(self.data, offsets).take(
            np.arange(start, 2 * len(self), 2)
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return self._every_other(1)

    def gaps(self) -> pa.Array:
        """Return the text between each word and the previous word in the batch."""
        return self._every_other(0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, word_ids = distinct(self.strings())
        return hash_strings(vocabulary)[word_ids]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined by single spaces, with a leading and trailing space, and the offsets of the spaces."""
        space_offsets = bounds_from_counts(self.ends - self.starts + 1)
        in_word = np.ones(space_offsets[-1] + 1, bool)
        in_word[space_offsets] = False
        joined = np.full(len(in_word), ord(" "), np.uint8)
        joined[in_word] = strings_to_utf8(self.strings())[0]
        return joined.tobytes(), space_offsets

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and code point start and end of each word range `first` to `last` within one text."""
        text_ids = np.searchsorted(self.text_bounds, self.starts[first], "right") - 1
        continuation_offsets = np.flatnonzero(is_continuation_byte(self.data))
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_bounds[text_ids],
                self.starts[first],
                self.ends[last],
            )
        )
        return text_ids, start - text_start, end - text_start
