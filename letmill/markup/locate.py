"""Select the elements matching a site rule and extract raw text from them."""

from __future__ import annotations

import re
from bisect import bisect_left
from operator import attrgetter
from typing import NamedTuple

from letmill.markup.tree import Element, Page

_CONDITION = r'([.#])([\w-]+)|\[([\w:-]+)(\*?=)"([^"]*)"\]|:(?:nth-of-type\((\d+)\)|last-of-type)'
_STEP = re.compile(rf"\s*(>?)\s*([\w-]*)((?:{_CONDITION})*)(?<![\s>])(?=[\s>]|\Z)")
_START = attrgetter("start")

# One locator step: (direct-child flag, tag, conditions).
Step = tuple[bool, str, list[tuple[str, ...]]]


class ExtractionTarget(NamedTuple):
    """The part of a site rule that specifies which elements to select and what to extract from them."""

    locator: str
    take: str = "text"
    label_is: str | None = None
    label_has: str | None = None
    nth: int | None = None


def parse_locator(locator: str) -> list[Step]:
    """Split a locator such as `div.gallery > a[rel="photo"]` into steps, or raise ValueError."""
    text = locator.strip()
    steps = [step for step in _STEP.finditer(text) if step[0]]
    if not steps or "".join(step[0] for step in steps) != text:
        raise ValueError(f"Unsupported locator: {locator!r}")
    return [
        (bool(step[1]), step[2].lower(), re.findall(_CONDITION, step[3]))
        for step in steps
    ]


def filter_by_condition(
    page: Page | None, elements: list[Element], condition: tuple[str, ...]
) -> list[Element]:
    """Return the elements that satisfy a locator condition. `page` may be None for attribute conditions."""
    prefix, name, attribute, operator, value, nth = condition
    if prefix == ".":
        return [
            e
            for e in elements
            if name in (classes := e.attrs.get("class", "")) and name in classes.split()
        ]
    if prefix == "#":
        return [e for e in elements if e.attrs.get("id") == name]
    attribute = attribute.lower()
    if operator == "=":
        return [e for e in elements if e.attrs.get(attribute) == value]
    if operator == "*=":
        return [e for e in elements if value and value in e.attrs.get(attribute, "")]
    position = slice(int(nth) - 1, int(nth)) if nth else slice(-1, None)
    selected = set()
    for parent, tag in {(e.parent, e.tag) for e in elements}:
        siblings = parent.children if parent else [page.root]
        selected.update(
            [e for e in siblings if not isinstance(e, str) and e.tag == tag][position]
        )
    return [e for e in elements if e in selected]


def _elements_in_range(elements: list[Element], start: int, end: int) -> list[Element]:
    return elements[
        bisect_left(elements, start, key=_START) : bisect_left(
            elements, end, key=_START
        )
    ]


def _filter_descendants(
    candidates: list[Element], ancestors: list[Element], direct_child: bool
) -> list[Element]:
    descendants, covered_end = [], 0
    for ancestor in ancestors:
        if ancestor.start >= covered_end:
            descendants += _elements_in_range(
                candidates, ancestor.start + 1, ancestor.end
            )
            covered_end = ancestor.end
    parents = set(ancestors)
    return (
        [e for e in descendants if e.parent in parents] if direct_child else descendants
    )


def select(page: Page, locator: str | list[Step]) -> list[Element]:
    """Return the elements matching a locator, in document order."""
    matches = None
    for direct_child, tag, conditions in (
        parse_locator(locator) if isinstance(locator, str) else locator
    ):
        candidates = page.by_tag[tag] if tag else page.elements
        matches = (
            candidates
            if matches is None
            else _filter_descendants(candidates, matches, direct_child)
        )
        for condition in conditions:
            matches = filter_by_condition(page, matches, condition)
        if not matches:
            break
    return matches


def narrow_matches(
    matches: list[Element], target: ExtractionTarget, card: Element | None = None
) -> list[Element]:
    """Restrict matches to `card` and its descendants, then apply the target's label and `nth` filters."""
    _, _, label_is, label_has, nth = target
    if card is not None:
        matches = _elements_in_range(matches, card.start, card.end)
    if label_is is not None:
        matches = [
            e
            for e in matches
            if label_is in e.children and e.own_text()[:1] == [label_is]
        ]
    if label_has is not None:
        matches = [
            e for e in matches if (texts := e.own_text()) and label_has in texts[0]
        ]
    if nth is not None:
        matches = matches[nth - 1 : nth] if nth > 0 else []
    return matches


def take(page: Page, matches: list[Element], mode: str) -> list[str]:
    """Extract raw values from matches: their text, their next sibling's or parent's text, or an attribute."""
    if mode.startswith("@"):
        name = mode[1:].lower()
        return [e.attrs[name] for e in matches if name in e.attrs]
    if mode == "visible":
        return [e.visible_text() for e in matches]
    if mode == "deep":
        return [text for e in matches for text in e.deep_text()]
    if mode == "sibling":
        matches = [
            node
            for e in matches
            for node in page.elements[e.end : e.end + 1]
            if node.parent is e.parent
        ]
    elif mode == "parent":
        matches = [e.parent for e in matches if e.parent]
    elif mode != "text":
        return []
    return [text for e in matches for text in e.own_text()]
