"""Integer-encoded orthographic features, vectorized over all words of a vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from letmill.llm.words import group_ids_from_bounds, strings_to_utf8


class Spellings:
    """The UTF-8 bytes of an array of words. Affixes and n-grams of up to eight bytes are packed into integers."""

    def __init__(self, words: pa.Array):
        self.data, self.bounds = strings_to_utf8(words)
        self.lengths, self.owners = np.diff(self.bounds), group_ids_from_bounds(
            self.bounds
        )
        self._eight_bytes = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=1
        )

    def _packed(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        return self._eight_bytes[starts] & masks[sizes]

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes of each word."""
        return self._packed(self.bounds[:-1], np.minimum(size, self.lengths))

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last `size` bytes of each word."""
        sizes = np.minimum(size, self.lengths)
        return self._packed(self.bounds[1:] - sizes, sizes)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all within-word n-grams of `size` bytes and the word index of each."""
        starts = np.flatnonzero(
            np.arange(len(self.data)) + size <= self.bounds[1:][self.owners]
        )
        return self._packed(starts, size), self.owners[starts]

    def totals(self, per_byte_values: np.ndarray) -> np.ndarray:
        """Sum `per_byte_values` for each word."""
        return np.diff(
            np.append(0, np.cumsum(per_byte_values, dtype=np.int64))[self.bounds]
        )

    def counts(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes of each word that belong to `byte_class`."""
        return self.totals(
            np.frombuffer(self.data.tobytes().translate(byte_class), np.uint8)
        )
