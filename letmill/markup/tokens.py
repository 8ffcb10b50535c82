"""Columnar HTML tokenizer for a batch of pages: one row per tag or comment, with its trailing text."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from letmill.markup.tree import NON_VISIBLE_TAGS, TOKEN_PATTERN, normalized

COMMENT = "!"
_NO_MARKUP = ""

# Matches the content between `<` and the next `>` if it is a complete tag that does not open a raw text element.
_PLAIN_TAG = re.compile(
    r"""(/[a-z][^\s/]*+).*
      | (?!(?:script|style|title|textarea)(?![^\s/]))
        ([a-z][^\s/=]*+)(?:[^=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"[^\s/=]+", re.ASCII)


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying if zero-copy conversion is not possible."""
    return values.to_numpy(zero_copy_only=False)


def replace_where(texts: pa.Array, mask: np.ndarray, replacements) -> pa.Array:
    """Replace the values where `mask` is true with `replacements`, in order."""
    return pc.replace_with_mask(
        texts, pa.array(mask), pa.array(replacements, texts.type)
    )


class Tokens:
    """Tokens whose `name` (e.g. `p` or `/p`) and tag `source` are dictionary-encoded against `names` and `sources`.

    Page `n` spans tokens `offsets[n]:offsets[n + 1]`. Its first token holds only the leading `text`,
    and its last is an empty sentinel.

    Arrow splits the pages at every `<`. Only fragments that are not plain tags fall back to `TOKEN_PATTERN`.
    """

    def __init__(self, pages: pa.Array):
        pages = list(map(normalized, to_numpy(pages)))
        fragments = pc.split_pattern(pa.array(pages, pa.string()), "<")
        offsets = to_numpy(fragments.offsets)
        fragments = fragments.values
        parts = pc.split_pattern(fragments, ">", max_splits=1)
        part_offsets = to_numpy(parts.offsets)
        sources = parts.values.take(part_offsets[:-1]).dictionary_encode()
        self.sources: list[str] = to_numpy(sources.dictionary).tolist()
        self.names = {_NO_MARKUP: 0, COMMENT: 1}
        self.comments = []
        name_lookup = [
            self._code(tag[tag.lastindex]) if tag else 0
            for tag in map(_PLAIN_TAG.fullmatch, self.sources)
        ]
        source_ids = to_numpy(sources.indices).copy()
        name_ids = np.array(name_lookup)[source_ids]

        page_ids = np.repeat(np.arange(len(pages)), np.diff(offsets))
        is_first = np.diff(page_ids, prepend=-1) > 0
        name_ids[is_first] = 0
        text = pc.if_else(is_first, fragments, parts.values.take(part_offsets[1:] - 1))
        is_literal_lt = (
            ~is_first
            & ~to_numpy(pc.match_substring_regex(sources.dictionary, "^[a-zA-Z!?/]"))[
                source_ids
            ]
        )
        fallback_ids = np.flatnonzero(
            (~is_first & ((name_ids == 0) | (np.diff(part_offsets) < 2)))
            | np.roll(is_literal_lt, -1)
        )
        starts = np.append(0, np.cumsum(to_numpy(pc.utf8_length(fragments)) + 1))
        starts = starts[fallback_ids] - starts[offsets[page_ids[fallback_ids]]]

        is_token = np.ones_like(is_first)
        is_reparsed = np.zeros_like(is_first)
        is_verbatim = np.zeros_like(is_first)
        reparsed_texts, next_idx = [], 0
        for idx, page_id, pos in zip(
            fallback_ids.tolist(), page_ids[fallback_ids].tolist(), starts.tolist()
        ):
            if idx < next_idx:
                continue
            match = TOKEN_PATTERN.match(pages[page_id], pos and pos - 1)
            end_tag, start_tag, raw_tag, raw_text, comment, trailing_text = (
                match.groups()
            )
            if start_tag:
                name_ids[idx], source_ids[idx] = self._code(
                    raw_tag or _NAME.match(start_tag)[0]
                ), len(self.sources)
                self.sources.append(start_tag)
                is_verbatim[idx] = (
                    bool(raw_text) and raw_tag.lower() in NON_VISIBLE_TAGS
                )
            elif comment:
                name_ids[idx] = self.names[COMMENT]
                self.comments.append(comment)
            else:
                name_ids[idx] = self._code(f"/{end_tag}" if end_tag else _NO_MARKUP)
            reparsed_texts.append(raw_text or trailing_text)
            is_reparsed[idx], next_idx = True, idx + 1 + pages[page_id].count(
                "<", pos, match.end()
            )
            if next_idx > idx + 1:
                is_token[idx + 1 : next_idx] = False

        sentinel = len(fragments)
        token_indices = np.insert(
            np.flatnonzero(is_token), np.cumsum(is_token)[offsets[1:] - 1], sentinel
        )
        self.name = np.append(name_ids, 0)[token_indices]
        self.source = np.append(source_ids, 0)[token_indices]
        self.offsets = np.append(0, np.flatnonzero(token_indices == sentinel) + 1)
        text = pa.concat_arrays(
            [replace_where(text, is_reparsed, reparsed_texts), pa.array([""])]
        ).take(token_indices)
        self.has_text = to_numpy(pc.binary_length(text)) > 0
        has_entity = (
            to_numpy(pc.match_substring(text, "&"))
            & ~np.append(is_verbatim, False)[token_indices]
        )
        self.text = replace_where(
            text, has_entity, list(map(unescape, to_numpy(text.filter(has_entity))))
        )

    def _code(self, name: str) -> int:
        return self.names.setdefault(name.lower(), len(self.names))
