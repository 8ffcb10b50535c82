"""Parse an HTML page into an element tree using browser-style nesting rules.

Spark's XML functions require well-formed input, which agency pages are not. `html.parser` is also
unsuitable: depending on the Python version, it raises on some markup, emits truncated tags as text
and decodes `&param=` in a URL as an entity.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from html import entities, unescape

from letmill.functions.text import WHITE_SPACE

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = {"html", "head", "body"}
HEAD_CONTENT = set("base link meta noscript script style title".split())
SECTIONS = set(
    "article aside blockquote center dd details dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol pre section summary table ul".split()
)
ROW_GROUPS = {"thead", "tbody", "tfoot"}
CELLS = {"td", "th"}
TABLE = {"table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = (
    SECTIONS
    | ROW_GROUPS
    | CELLS
    | {"address", "button", "caption", "div", "noscript", "p", "select", "tr"}
)
FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())

# (current element, start tag) -> elements that a browser implicitly inserts between them.
IMPLIED_START_TAGS = {
    ("table", "tr"): ["tbody"],
    **{("table", cell): ["tbody", "tr"] for cell in CELLS},
    **{(group, cell): ["tr"] for group in ROW_GROUPS for cell in CELLS},
}

# Open elements that a start tag implicitly closes, as (tags to close, scope boundary tags).
_PARAGRAPH_END_RULE = ({"p"}, {"table", "button"})
IMPLIED_END_RULES = {
    **dict.fromkeys(SECTIONS | {"address", "div", "p"}, [_PARAGRAPH_END_RULE]),
    **dict.fromkeys({"dd", "dt"}, [({"dd", "dt"}, SECTIONS), _PARAGRAPH_END_RULE]),
    **dict.fromkeys(CELLS, [(CELLS, TABLE)]),
    **dict.fromkeys(ROW_GROUPS, [({"tr"}, TABLE), (ROW_GROUPS, TABLE)]),
    "tr": [(CELLS, TABLE), ({"tr"}, TABLE)],
    "li": [({"li"}, SECTIONS), _PARAGRAPH_END_RULE],
    "option": [({"option"}, {"select"})],
    "a": [({"a"}, SECTIONS)],
}

# For pages with unclosed paragraphs: a paragraph extends across other blocks until the next `<p>`.
_LONG_PARAGRAPH_END_RULES = {
    tag: [rule for rule in rules if rule is not _PARAGRAPH_END_RULE or tag == "p"]
    for tag, rules in IMPLIED_END_RULES.items()
}

# Elements that are not rendered, and elements that do not cause a line break.
NON_VISIBLE_TAGS = {"head", "script", "style"}
INLINE_TAGS = {"a", "b", "em", "font", "i", "img", "span", "strong", "sub", "sup", "u"}
_WHITESPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]+")

# Matches one markup token and its trailing text. Unterminated markup consumes the rest of the page.
_TAG_BODY_REGEX = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
TOKEN_PATTERN = re.compile(
    rf"""(?: </(?P<end>[a-z][^\s/>]*+)[^>]*+>
           | <(?P<start>(?:(?P<raw_tag>script|style|title|textarea)(?=[\s/>])|[a-z]){_TAG_BODY_REGEX})>
             (?(raw_tag)(?P<raw>(?:[^<]++|<(?!/(?P=raw_tag)[\s/>]))*+))
           | (?P<comment><!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?)
           | <[a-z].*
           | \A )
         (?P<text>(?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)")
_OVERSIZED_CHARREF_PATTERN = re.compile(
    r"&#[0-9]{100,}"
)  # may exceed Python's digit limit for int conversion
_TAG_CACHE: dict[str, tuple[str, dict[str, str]]] = {}


def _unescape_attribute_entity(entity: re.Match) -> str:
    """Unescape only complete entities in an attribute value, so `?a=1&copy=2` keeps its second query parameter."""
    return (
        unescape(entity[0])
        if entity[1] in entities.html5 or entity[1][0] == "#"
        else entity[0]
    )


def read_start_tag(source: str) -> tuple[str, dict[str, str]]:
    """Parse a start tag into its name and attributes. Short tags are cached because sites repeat them on every page."""
    pairs = _ATTRIBUTE_PATTERN.findall(source)
    name, attrs = pairs[0][0], {
        key.lower(): double or single or bare
        for key, double, single, bare in pairs[:0:-1]
    }
    if "&" in source:
        attrs = {
            key: _ENTITY_PATTERN.sub(_unescape_attribute_entity, value)
            for key, value in attrs.items()
        }
    if len(_TAG_CACHE) > 10_000:
        _TAG_CACHE.clear()
    if len(source) < 200:
        _TAG_CACHE[source] = name.lower(), attrs
    return name.lower(), attrs


def normalized(html: str) -> str:
    """Strip the byte order mark, normalize line endings to LF and replace oversized character references."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    return _OVERSIZED_CHARREF_PATTERN.sub(
        "&#0", html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
    )


class Comment(str):
    """An HTML comment node, excluded from text extraction."""


class Element:
    """An HTML element. Its subtree, including itself, is `page.elements[start:end]`."""

    __slots__ = ("tag", "attrs", "parent", "children", "start", "end")

    def __init__(
        self, tag: str, attrs: dict[str, str], parent: Element | None, start: int
    ):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.start = start
        self.end = start + 1
        self.children: list[Element | str] = []

    def own_text(self) -> list[str]:
        """Return the text nodes that are direct children of this element."""
        return [child for child in self.children if type(child) is str]

    def deep_text(self) -> list[str]:
        """Return all descendant text nodes, in document order."""
        texts, stack = [], [self]
        while stack:
            node = stack.pop()
            if type(node) is str:
                texts.append(node)
            elif not isinstance(node, str):
                stack.extend(reversed(node.children))
        return texts

    def visible_text(self) -> str:
        """Return the visible text, one line per block, with whitespace collapsed and empty lines removed."""
        fragments, stack = [], [self]
        while stack:
            node = stack.pop()
            if node is None:
                fragments.append("\n")
            elif type(node) is str:
                fragments.append(node.replace("\n", " "))
            elif not isinstance(node, str) and node.tag not in NON_VISIBLE_TAGS:
                stack.extend(
                    reversed(
                        node.children
                        if node.tag in INLINE_TAGS
                        else [None, *node.children, None]
                    )
                )
        lines = (line.strip(WHITE_SPACE) for line in "".join(fragments).split("\n"))
        return "\n".join(_WHITESPACE_PATTERN.sub(" ", line) for line in lines if line)


class TreeBuilder:
    """Builds a tree from tags and text, starting a new page or resuming from a saved open-element stack (`path`)."""

    def __init__(
        self, path: Sequence[tuple[str, bool]] = (), long_paragraphs: bool = False
    ):
        self.elements: list[Element] = []
        self.by_tag: dict[str, list[Element]] = defaultdict(list)
        self._ends = _LONG_PARAGRAPH_END_RULES if long_paragraphs else IMPLIED_END_RULES
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._overdue: set[Element] = set()
        self._current = None
        self._depths = list(range(len(path)))
        for tag, is_close_deferred in path or (("html", False), ("head", False)):
            element = self._open(tag, {})
            if is_close_deferred:
                self._overdue.add(element)
        self.root, first_child = self.elements[:2]
        self._head = first_child if first_child.tag == "head" else None

    def path(self) -> tuple[tuple[str, bool], ...]:
        """Return the open-element stack, root first, as (tag, whether its end tag is deferred) pairs."""
        path, element = [], self._current
        while element:
            path.append((element.tag, element in self._overdue))
            element = element.parent
        return tuple(reversed(path))

    def step(
        self, name: str, has_nonblank_text: bool, is_last: bool
    ) -> tuple[list[tuple[str, int]], int]:
        """Process an optional tag such as `p` or `/p`. Return (tag, depth) per new element and the next text depth."""
        if name.startswith("/"):
            self._end_tag(name[1:])
        elif name:
            self._start_tag(name, {})
        if has_nonblank_text and self._current is self._head:
            self._leave_head()
        text_parent = self._current
        if is_last:
            self._leave_head()
        new_elements = self.elements[len(self._depths) :]
        for element in new_elements:
            self._depths.append(
                self._depths[element.parent.start] + 1 if element.parent else 0
            )
        return [
            (element.tag, self._depths[element.start]) for element in new_elements
        ], self._depths[text_parent.start]

    def _start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if (
            self._current is self._head
            and tag not in HEAD_CONTENT
            and tag not in ("html", "head")
        ):
            self._leave_head()
        if tag in DOCUMENT_TAGS:
            for element in self.by_tag[tag]:
                element.attrs = attrs | element.attrs
            return
        for tags, boundary_tags in self._ends.get(tag, ()):
            self._end(tags, boundary_tags)
        for implied in IMPLIED_START_TAGS.get((self._current.tag, tag), ()):
            self._open(implied, {})
        element = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close(element)

    def _end_tag(self, tag: str) -> None:
        if tag in DOCUMENT_TAGS:
            return
        if tag == self._current.tag:
            self._close(self._current)
        elif not self._end(
            HEADINGS if tag in HEADINGS else (tag,), TABLE if tag in BLOCKS else BLOCKS
        ):
            if tag in ("p", "br"):
                self._close(self._open(tag, {}))
            elif tag in FORMATTING:
                self._overdue.update(self._open_by_tag[tag][-1:])

    def _text(self, text: str) -> None:
        if self._current is self._head and text.strip():
            self._leave_head()
        children = self._current.children
        if children and type(children[-1]) is str:
            children[-1] += text
        else:
            children.append(text)

    def _open(self, tag: str, attrs: dict[str, str]) -> Element:
        element = Element(tag, attrs, self._current, len(self.elements))
        if self._current:
            self._current.children.append(element)
        self.elements.append(element)
        self.by_tag[tag].append(element)
        self._open_by_tag[tag].append(element)
        self._current = element
        return element

    def _close(self, element: Element) -> None:
        """Close an element and its descendants, then any formatting elements whose end tag was deferred by a block."""
        current = self._current
        while current and (current.start >= element.start or current in self._overdue):
            self._open_by_tag[current.tag].pop()
            current.end, current = len(self.elements), current.parent
        self._current = current

    def _innermost(self, tags) -> int:
        """Return the index of the innermost open element matching `tags`, or -1 if there is none."""
        nearest = -1
        for tag in tags:
            if (stack := self._open_by_tag.get(tag)) and stack[-1].start > nearest:
                nearest = stack[-1].start
        return nearest

    def _end(self, tags, boundary_tags) -> bool:
        """Close the innermost open element matching `tags`, unless a scope boundary is open inside it."""
        start = self._innermost(tags)
        if start < 0 or (
            start < self._current.start and start < self._innermost(boundary_tags)
        ):
            return False
        self._close(self.elements[start])
        return True

    def _leave_head(self):
        if self._end({"head"}, ()):
            self._open("body", {})


class Page(TreeBuilder):
    """A parsed page or fragment, exposing its `html`, `root`, `elements` in document order and a `by_tag` index."""

    def __init__(self, html: str, long_paragraphs: bool = False):
        super().__init__(long_paragraphs=long_paragraphs)
        self.html = html
        for (
            end_tag,
            start_tag,
            raw_tag,
            raw_text,
            comment,
            text,
        ) in TOKEN_PATTERN.findall(normalized(html)):
            if start_tag:
                self._start_tag(
                    *(_TAG_CACHE.get(start_tag) or read_start_tag(start_tag))
                )
                if raw_text:
                    self._current.children.append(
                        raw_text
                        if raw_tag.lower() in NON_VISIBLE_TAGS
                        else unescape(raw_text)
                    )
            elif end_tag:
                self._end_tag(end_tag.lower())
            elif comment:
                self._current.children.append(Comment(comment))
            if text:
                self._text(unescape(text) if "&" in text else text)
        self._leave_head()
        self._end({"html"}, ())

    def markup_contains(self, element: Element, substring: str) -> bool:
        """Return whether the element's subtree contains `substring` in text, an attribute value or a comment."""
        return any(
            isinstance(value, str) and substring in value
            for node in self.elements[element.start : element.end]
            for value in (*node.attrs.values(), *node.children)
        )
