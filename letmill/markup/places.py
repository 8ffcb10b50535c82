"""Enumerate candidate extraction targets for site rules in a single traversal of a page."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from letmill.markup.locate import ExtractionTarget
from letmill.markup.tree import NON_VISIBLE_TAGS, Element, Page

# Attributes that sites use for photo URLs.
LINK_ATTRIBUTES = {"href", "src", "data-src", "data-srcset", "style"}

_NAME = re.compile(r"[\w-]+")


def _build_locator_step(element: Element) -> str:
    return ".".join(
        [element.tag, *filter(_NAME.fullmatch, element.attrs.get("class", "").split())]
    )


def _targets_for_element(
    element: Element, step: str, parent: str, container: str, nth: int
) -> list[ExtractionTarget]:
    """Build targets for text and links by container, for text by position or label, and for meta tags."""
    scoped_locator = f"{container} {step}"
    targets = [
        ExtractionTarget(scoped_locator, f"@{name}")
        for name in LINK_ATTRIBUTES & element.attrs.keys()
    ]
    if element.tag == "meta" and _NAME.fullmatch(
        name := element.attrs.get("itemprop", "")
    ):
        targets.append(ExtractionTarget(f'meta[itemprop="{name}"]', "@content"))
    if element.tag == "p":
        targets += [
            ExtractionTarget(scoped_locator, mode)
            for mode in ("text", "deep", "visible")
        ]
    if (text := "".join(element.own_text()[:1])).strip():
        targets.append(ExtractionTarget(f"{parent} > {step}:nth-of-type({nth})"))
        if element.tag != "p":
            targets.append(ExtractionTarget(step, "sibling", label_is=text))
            if element.start == element.parent.start + 1:
                targets.append(ExtractionTarget(step, "parent", label_is=text))
    return targets


def find_candidate_targets(page: Page) -> dict[ExtractionTarget, list[Element]]:
    """Map candidate targets, built from each element's classes and nearest ancestor with a class, to their matches.

    As in a site rule, a locator step without classes also matches elements that have classes.
    """
    sibling_counts = Counter()
    containers = {page.root: "html"}
    candidates = set()
    matches = defaultdict(list)
    steps = {element: _build_locator_step(element) for element in page.elements}
    for element in page.elements[1:]:
        parent, step = element.parent, steps[element]
        sibling_counts[parent, element.tag] += 1
        has_valid_tags = _NAME.fullmatch(parent.tag + element.tag)
        containers[element] = (
            step if has_valid_tags and "." in step else containers[parent]
        )
        nth = sibling_counts[parent, element.tag]
        if has_valid_tags and element.tag not in NON_VISIBLE_TAGS:
            if exact_targets := _targets_for_element(
                element, step, steps[parent], containers[parent], nth
            ):
                candidates.update(exact_targets)
                contexts = {(steps[parent], containers[parent]), (parent.tag, "html")}
                variants = [
                    (own_step, *context)
                    for own_step in {step, element.tag}
                    for context in contexts
                ]
                for target in {
                    target
                    for variant in variants
                    for target in _targets_for_element(element, *variant, nth)
                }:
                    matches[target].append(element)
    return {target: matches[target] for target in candidates}
