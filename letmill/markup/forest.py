"""Array-backed DOM trees for a batch of pages, allowing vectorized evaluation of site rules.

Produces the same results as `Page` and `locate` without allocating a Python object per element.
Elements are indexed in document order across the whole batch.
"""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate, chain, islice, pairwise
from operator import attrgetter, getitem

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from letmill.functions.text import WHITE_SPACE
from letmill.markup.locate import ExtractionTarget, parse_locator, filter_by_condition
from letmill.markup.tokens import COMMENT, Tokens, to_numpy
from letmill.markup.tree import (
    DOCUMENT_TAGS,
    NON_VISIBLE_TAGS,
    INLINE_TAGS,
    Element,
    TreeBuilder,
    read_start_tag,
)

# Parser transitions are cached by open-element stack, which only pays off for shallow stacks.
MAX_CACHED_DEPTH = 64

_SPACES = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


class _ParserTransition(dict):
    """A cached parser transition for one token. Lazily maps each following token symbol to its transition."""

    __slots__ = ("number", "path", "follow")

    def __missing__(self, symbol: int) -> _ParserTransition:
        self[symbol] = self.follow(self.path, symbol)
        return self[symbol]


def _compute_nesting(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each element's tag and depth, the number of elements each token opens, and each token's text depth.

    Nesting depends only on the token symbol and the open-element stack, so `TreeBuilder` results are cached per pair.
    """
    symbols = tokens.name * 4 + 2 * (
        to_numpy(pc.binary_length(pc.utf8_ltrim_whitespace(tokens.text))) > 0
    )
    symbols[tokens.offsets[1:] - 1] += 1
    names, symbols, cache = list(tokens.names), symbols.tolist(), {}
    opened, sizes, depths, ids_by_page = [], [], [], []

    def record_transition(builder: TreeBuilder, symbol: int) -> int:
        elements, depth = builder.step(
            names[symbol // 4].removeprefix(COMMENT), bool(symbol & 2), bool(symbol & 1)
        )
        opened.extend(
            (tokens.names.setdefault(tag, len(tokens.names)), level)
            for tag, level in elements
        )
        sizes.append(len(elements))
        depths.append(depth)
        return len(depths) - 1

    def get_transition(path: tuple, symbol: int) -> _ParserTransition:
        if len(path) > MAX_CACHED_DEPTH:
            raise OverflowError
        if (path, symbol) not in cache:
            builder = TreeBuilder(path)
            entry = cache.setdefault((path, symbol), _ParserTransition())
            entry.number, entry.path, entry.follow = (
                record_transition(builder, symbol),
                builder.path(),
                get_transition,
            )
        return cache[path, symbol]

    start = _ParserTransition()
    start.path, start.follow = (), get_transition
    for page_start, page_end in pairwise(tokens.offsets.tolist()):
        transitions = islice(
            accumulate(symbols[page_start:page_end], getitem, initial=start), 1, None
        )
        try:
            ids_by_page.append(list(map(attrgetter("number"), transitions)))
        except OverflowError:
            builder = TreeBuilder()
            ids_by_page.append(
                [
                    record_transition(builder, symbol)
                    for symbol in symbols[page_start:page_end]
                ]
            )
    ids, sizes = np.fromiter(
        chain.from_iterable(ids_by_page), np.int64, len(symbols)
    ), np.array(sizes)
    return (
        np.array(opened)[concat_ranges(offsets_from_sizes(sizes)[ids], sizes[ids])].T,
        sizes[ids],
        np.array(depths)[ids],
    )


class Forest:
    """A batch of one or more parsed pages and their `roots`. Each subtree occupies a contiguous index range."""

    def __init__(self, pages: pa.Array):
        tokens = self._tokens = Tokens(pages)
        (self._tag, depth), open_counts, text_depth = _compute_nesting(tokens)
        num_elements = len(depth)
        cumulative_opens = np.cumsum(open_counts)
        by_depth = np.argsort(depth, kind="stable")
        sort_keys = depth[by_depth] * num_elements + by_depth
        self._levels = np.split(by_depth, _find_run_offsets(depth[by_depth])[1:-1])
        self.roots = self._levels[0]

        def find_last_at_depth(level: np.ndarray, before: np.ndarray) -> np.ndarray:
            return by_depth[
                np.searchsorted(sort_keys, level * num_elements + before) - 1
            ]

        self._parent = np.where(
            depth > 0, find_last_at_depth(depth - 1, np.arange(num_elements)), -1
        )
        self._end = np.full(num_elements + 1, num_elements)
        for level in self._levels:
            self._end[level] = np.minimum(
                np.append(level[1:], num_elements), self._end[self._parent[level]]
            )

        # Merge text fragments into one node when only ignored tags separate them.
        text_parent = find_last_at_depth(text_depth, cumulative_opens)
        is_comment = tokens.name == tokens.names[COMMENT]
        text_tokens = np.flatnonzero(tokens.has_text)
        offsets = _find_run_offsets(
            text_parent[text_tokens],
            (cumulative_opens + np.cumsum(is_comment))[text_tokens],
        )
        self._text = pc.binary_join(lists(offsets, tokens.text.take(text_tokens)), "")
        self._owner = text_parent[text_tokens[offsets[:-1]]]
        self._seen = cumulative_opens[text_tokens[offsets[:-1]]]
        self._by_owner = np.argsort(self._owner, kind="stable")
        self._comment_owner = text_parent[:-1][is_comment[1:]]
        self._owned_before = offsets_from_sizes(
            np.bincount(self._owner, minlength=num_elements)
        )

        # Implied elements have no source. `html`, `head` and `body` merge the attributes of all their start tags.
        token_ids = np.repeat(np.arange(len(open_counts)), open_counts)
        is_explicit = (tokens.name[token_ids] == self._tag) & ~self._among(
            self._tag, DOCUMENT_TAGS
        )
        self._source = np.where(is_explicit, tokens.source[token_ids], -1)
        self._attrs = {-1: {}}
        self._selected: dict[str, np.ndarray] = {}
        for tag in DOCUMENT_TAGS:
            elements = self._tagged(tag)
            start_tokens = np.flatnonzero(tokens.name == tokens.names[tag])
            targets = elements[
                np.searchsorted(tokens.offsets, start_tokens, "right") - 1
            ]
            exists = targets < cumulative_opens[start_tokens]
            for target, source_id in zip(
                targets[exists].tolist(), tokens.source[start_tokens[exists]].tolist()
            ):
                if attrs := self._attributes(source_id):
                    self._source[target] = merged_id = -2 - target
                    self._attrs[merged_id] = attrs | self._attrs.get(merged_id, {})

    def find(
        self, target: ExtractionTarget, scopes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the elements matching `target` at or under each scope, and the match count per scope."""
        if target.locator not in self._selected:
            self._selected[target.locator] = self._select(target.locator)
        matches = self._selected[target.locator]
        for label, predicate in (
            (target.label_is, pc.equal),
            (target.label_has, pc.match_substring),
        ):
            if label is not None:
                matches = matches[
                    self._owned_before[matches + 1] > self._owned_before[matches]
                ]
                matches = matches[
                    to_numpy(
                        predicate(
                            self._text.take(
                                self._by_owner[self._owned_before[matches]]
                            ),
                            label,
                        )
                    )
                ]
        starts = np.searchsorted(matches, scopes)
        sizes = np.searchsorted(matches, self._end[scopes]) - starts
        if target.nth is not None:
            starts = starts + target.nth - 1
            sizes = ((sizes >= target.nth) & (target.nth > 0)).astype(int)
        return matches[concat_ranges(starts, sizes)], sizes

    def items(self, target: ExtractionTarget, scopes: np.ndarray) -> pa.ListArray:
        """Extract the raw values of `target`, as one list per scope."""
        matches, sizes = self.find(target, scopes)
        texts, counts = self._take(matches, target.take)
        return lists(offsets_from_sizes(counts)[offsets_from_sizes(sizes)], texts)

    def visible_text(self, elements: np.ndarray) -> pa.Array:
        """Return the visible text of each element."""
        nearest_hidden, nearest_block, block_keys = self._layout
        nodes, sizes = self._nodes_inside(elements)
        match_ids = np.repeat(np.arange(len(elements)), sizes)
        is_visible = nearest_hidden[self._owner[nodes]] < elements[match_ids]
        nodes = nodes[is_visible]
        match_ids = match_ids[is_visible]
        blocks_before = np.searchsorted(
            block_keys,
            nearest_hidden[self._owner[nodes]] * len(self._end) + self._seen[nodes],
        )
        line_offsets = _find_run_offsets(
            match_ids, nearest_block[self._owner[nodes]], blocks_before
        )
        lines = pc.binary_join(lists(line_offsets, self._text.take(nodes)), "")
        lines = pc.ascii_trim(pc.replace_substring_regex(lines, _SPACES, " "), " ")
        is_nonempty = to_numpy(pc.binary_length(lines)) > 0
        sizes = np.bincount(
            match_ids[line_offsets[:-1]][is_nonempty], minlength=len(elements)
        )
        return pc.binary_join(
            lists(offsets_from_sizes(sizes), lines.filter(is_nonempty)), "\n"
        )

    def markup_contains(self, elements: np.ndarray, substring: str) -> np.ndarray:
        """Return whether each element's subtree contains `substring` in text, an attribute value or a comment."""
        candidates = [
            i
            for i, source in enumerate(self._tokens.sources)
            if substring in source or "&" in source
        ]
        source_ids = [
            i
            for i in {*candidates, *self._attrs}
            if any(substring in value for value in self._attributes(i).values())
        ]
        has_match = np.isin(self._source, source_ids)
        has_match[self._owner[to_numpy(pc.match_substring(self._text, substring))]] = (
            True
        )
        has_match[
            self._comment_owner[
                np.array(
                    [substring in comment for comment in self._tokens.comments], bool
                )
            ]
        ] = True
        prefix_sums = offsets_from_sizes(has_match)
        return prefix_sums[self._end[elements]] > prefix_sums[elements]

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each element's nearest hidden and block ancestor-or-self, plus block keys sorted by hidden ancestor."""
        is_block = ~self._among(self._tag, INLINE_TAGS | NON_VISIBLE_TAGS)
        nearest = np.where(
            [self._among(self._tag, NON_VISIBLE_TAGS), is_block],
            np.arange(len(is_block)),
            -1,
        )
        for level in self._levels[1:]:
            nearest[:, level] = np.maximum(
                nearest[:, level], nearest[:, self._parent[level]]
            )
        return *nearest, np.sort(
            nearest[0, is_block] * len(self._end) + np.flatnonzero(is_block)
        )

    def _among(self, codes: np.ndarray, tags: set[str]) -> np.ndarray:
        return np.array([name in tags for name in self._tokens.names])[codes]

    def _tagged(self, tag: str) -> np.ndarray:
        return (
            np.flatnonzero(self._tag == self._tokens.names.get(tag, -1))
            if tag
            else np.arange(len(self._tag))
        )

    def _attributes(self, source_id: int) -> dict[str, str]:
        if source_id not in self._attrs:
            _, self._attrs[source_id] = read_start_tag(self._tokens.sources[source_id])
        return self._attrs[source_id]

    def _select(self, locator: str) -> np.ndarray:
        matches = None
        for direct_child, tag, conditions in parse_locator(locator):
            candidates = tag_matches = self._tagged(tag)
            if matches is not None and direct_child:
                candidates = candidates[
                    np.isin(self._parent[candidates], matches, kind="table")
                ]
            elif matches is not None:
                max_end = np.append(0, np.maximum.accumulate(self._end[matches]))
                candidates = candidates[
                    candidates < max_end[np.searchsorted(matches, candidates)]
                ]
            for condition in conditions:
                candidates = self._meeting(candidates, tag_matches, condition)
            matches = candidates
        return matches

    def _meeting(
        self,
        candidates: np.ndarray,
        tag_matches: np.ndarray,
        condition: tuple[str, ...],
    ) -> np.ndarray:
        *attribute_parts, nth = condition
        if any(attribute_parts):
            tags = [
                Element("", self._attributes(i), None, i)
                for i in np.unique(self._source[candidates]).tolist()
            ]
            return candidates[
                np.isin(
                    self._source[candidates],
                    [tag.start for tag in filter_by_condition(None, tags, condition)],
                )
            ]
        parent = np.where(
            self._parent[tag_matches] < 0, -1 - tag_matches, self._parent[tag_matches]
        )
        order = np.lexsort((self._tag[tag_matches], parent))
        sibling_offsets = _find_run_offsets(
            parent[order], self._tag[tag_matches[order]]
        )
        selected = (
            sibling_offsets[:-1] + min(int(nth), len(tag_matches) + 1) - 1
            if nth
            else sibling_offsets[1:] - 1
        )
        selected = selected[
            (selected >= sibling_offsets[:-1]) & (selected < sibling_offsets[1:])
        ]
        return candidates[
            np.isin(candidates, tag_matches[order[selected]], kind="table")
        ]

    def _nodes_inside(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._owned_before[self._end[elements]] - self._owned_before[elements]
        return (
            concat_ranges(np.searchsorted(self._seen, elements, "right"), sizes),
            sizes,
        )

    def _take(self, matches: np.ndarray, mode: str) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened values extracted from `matches`, and the value count per match."""
        if mode.startswith("@"):
            name = mode[1:].lower()
            values = pa.array(
                [self._attributes(i).get(name) for i in self._source[matches].tolist()],
                pa.string(),
            )
            return values.drop_null(), to_numpy(values.is_valid())
        if mode == "visible":
            return self.visible_text(matches), np.ones_like(matches)
        if mode == "deep":
            nodes, sizes = self._nodes_inside(matches)
            return self._text.take(nodes), sizes
        parent = self._parent[matches]
        exists = mode == "text"
        if mode == "sibling":
            exists, matches = (parent >= 0) & (
                self._end[matches] < self._end[parent]
            ), self._end[matches]
        elif mode == "parent":
            exists, matches = parent >= 0, parent
        starts = self._owned_before[matches]
        sizes = self._owned_before[matches + exists] - starts
        return self._text.take(self._by_owner[concat_ranges(starts, sizes)]), sizes
