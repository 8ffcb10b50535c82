"""Byte-level BPE over Arrow batches, using the `tokenizers` library.

The library merges characters, so every byte is mapped to one printable character. Decoding maps
those characters back to bytes and concatenates them before interpreting them as UTF-8, because a
token can end in the middle of a multi-byte character.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from letmill.llm.documents import add_batched_columns, whole_text
from letmill.llm.words import (
    bounds_from_counts,
    byte_class,
    is_continuation_byte,
    distinct,
    strings_from_utf8,
    strings_to_utf8,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
REMEMBERED_BYTES = 24 << 20
PIECES_PER_CALL = 256

_ENCODED_SCHEMA = "ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"

# Bytes that cannot start a Unicode whitespace character.
_NON_SPACE_BYTES = byte_class(rb"[^\x09-\x0D\x1C-\x20\xC2\xE1-\xE3]")


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable non-space Latin-1, else the next unused one from U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_chars)
        )
        for byte in range(256)
    ]


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair whose BPE merge produces `token`, or a different number of parts if no merge does."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level tokenizer that is serialised with the tasks, so executors do not need the tokenizer files."""

    definition: str
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, path: str | None = None) -> Vocabulary:
        """Load a rank file with one base64 token and its ID per line. Pre-tokenization uses the GPT-2 pattern.

        `path` defaults to `DEFAULT_RANKS` in the directory set by the TOKENIZER_DIR environment variable.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        byte_to_char = bytes_to_unicode()
        token_strings = {
            token: token.decode("latin-1").translate(byte_to_char)
            for token in sorted(ranks, key=ranks.get)
        }
        splits = (_find_last_merge(token, ranks) for token in token_strings)
        merges = [
            (token_strings[parts[0]], token_strings[parts[1]])
            for parts in splits
            if len(parts) == 2
        ]
        token_to_id = {token_strings[token]: rank for token, rank in ranks.items()}
        if not token_to_id.keys() >= set(byte_to_char):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str(), _bytes_by_id(tokenizer))


def _bytes_by_id(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each token ID by inverting the byte-to-character mapping. Unused IDs get empty bytes."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    token_strings = (
        id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
    )
    return pa.array(
        [token.translate(char_to_byte).encode("latin-1") for token in token_strings],
        pa.large_binary(),
    )


def _find_piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token crosses: text boundaries and the start of each word's leading space."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & np.frombuffer(
        data[1:].tobytes().translate(_NON_SPACE_BYTES), bool
    )
    is_boundary[np.maximum(text_bounds - 1, 0)] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Encodes the batches of one task. BPE merging dominates the cost, so results are cached per distinct piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.definition = vocabulary.definition
        self.lengths = pc.binary_length(vocabulary.token_bytes).to_numpy()
        self.tokenizer = None
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Adjacent pieces share a tokenizer call where the pre-tokenizer would split them anyway."""
        data, bounds = strings_to_utf8(pieces)
        split_mask = np.isin(
            bounds, _find_piece_bounds(data, bounds[[0, -1]]), kind="table", invert=True
        )
        split_mask[:-1] |= np.diff(bounds) == 1
        split_mask[::PIECES_PER_CALL] = split_mask[-1] = True
        ids = []
        for chunk in strings_from_utf8(data, bounds[split_mask]).to_pylist():
            ids += self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds_from_counts(self.lengths[ids]), bounds), ids
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        # Arrow hashes the second argument on every call, so pass the smaller array there.
        piece_idx = pc.index_in(self.known, pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        uncached = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self.known_ids, self._merge(uncached)])
        if self.known.nbytes + uncached.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self.known, self.known_ids = pa.concat_arrays([self.known, uncached]), ids
        return ids.take(cache_idx)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        self.tokenizer = self.tokenizer or Tokenizer.from_str(self.definition)
        data, text_bounds = strings_to_utf8(texts)
        pieces, piece_idx = distinct(
            strings_from_utf8(data, _find_piece_bounds(data, text_bounds))
        )
        ids = self._ids_of(pieces).take(piece_idx).flatten().to_numpy()
        byte_bounds = bounds_from_counts(self.lengths[ids])
        token_bounds = np.searchsorted(byte_bounds, text_bounds)
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(~is_continuation_byte(data), out=char_counts[1:])
        text_offsets = np.repeat(char_counts[text_bounds[:-1]], np.diff(token_bounds))
        starts = char_counts[byte_bounds[:-1] + 1] - 1 - text_offsets
        ends = char_counts[byte_bounds[1:]] - text_offsets
        return [
            pa.ListArray.from_arrays(token_bounds, values)
            for values in (ids, starts, ends)
        ]


def _decode_batch(lists: pa.Array, token_bytes: pa.Array) -> list[pa.Array]:
    """Decode each list of token IDs to its concatenated bytes."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    data, byte_bounds = strings_to_utf8(
        token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    )
    bounds = byte_bounds[
        bounds_from_counts(lists.value_lengths().fill_null(0).to_numpy())
    ]
    return [strings_from_utf8(data, bounds).cast(pa.binary())]


def _with_decoded_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "decoded", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, adding `ids` and the token offsets `token_starts` and `token_ends`.

    Offsets are in code points and end-exclusive; tokens that split a character all span it. No special tokens
    are added. Null and empty texts produce empty lists. See the package docs for how edge-case rows are handled.
    """
    return add_batched_columns(
        docs, whole_text(), _Encoder(vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, adding the exact bytes as `decoded_bytes` and their text as `decoded`.

    A truncated character decodes to U+FFFD. A null list is treated as empty. Null and out-of-vocabulary
    IDs, such as separators added after encoding, produce no bytes.
    """
    decode_fn = partial(_decode_batch, token_bytes=vocabulary.token_bytes)
    return _with_decoded_text(
        add_batched_columns(encoded_df, col("ids"), decode_fn, _DECODED_SCHEMA)
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` followed by `decode`, using one Python process per task instead of two."""
    encoder = _Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        encoded = encoder(texts)
        return encoded + _decode_batch(encoded[0], vocabulary.token_bytes)

    return _with_decoded_text(
        add_batched_columns(
            docs, whole_text(), round_trip, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
        )
    )
