"""Lightweight HTML extraction that avoids building the full DOM tree."""

from __future__ import annotations

from html import unescape

from letmill.markup.tree import (
    IMPLIED_END_RULES,
    DOCUMENT_TAGS,
    TOKEN_PATTERN,
    VOID_TAGS,
    Element,
    Page,
    normalized,
    read_start_tag,
)


def extract_hrefs(html: str) -> list[str]:
    """Return the `href` of every `a` element, in document order."""
    start_tags = [
        token[1]
        for token in TOKEN_PATTERN.findall(normalized(html))
        if token[1].startswith(("a", "A"))
    ]
    return [
        attrs["href"]
        for tag, attrs in map(read_start_tag, start_tags)
        if tag == "a" and "href" in attrs
    ]


def extract_first_heading(html: str, tags: tuple[str, ...]) -> str:
    """Return the visible text of the first heading whose tag is in `tags`, or an empty string if there is none.

    Parsing stops at the heading's end tag. Falls back to a full parse only if nested markup could affect
    the surrounding elements.
    """
    current = None
    for token in TOKEN_PATTERN.finditer(normalized(html)):
        if current is None and not (
            (start_tag := token[2]) and start_tag.lower().startswith(tags)
        ):
            continue
        end_tag, start_tag, raw_tag, _, _, text = token.groups()
        tag, attrs = read_start_tag(start_tag) if start_tag else (None, None)
        if current is None:
            if tag not in tags:
                continue
            current = Element(tag, attrs, None, 0)
        elif end_tag and end_tag.lower() == current.tag:
            if current.parent is None:
                return current.visible_text()
            current = current.parent
        elif (
            start_tag
            and not raw_tag
            and tag not in IMPLIED_END_RULES
            and tag not in DOCUMENT_TAGS
        ):
            current.children.append(element := Element(tag, attrs, current, 0))
            current = current if tag in VOID_TAGS else element
        else:
            break
        if text:
            current.children.append(unescape(text))
    return (
        next(
            element for element in Page(html).elements if element.tag in tags
        ).visible_text()
        if current
        else ""
    )
