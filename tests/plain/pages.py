"""A naive reading of HTML on ElementTree: every locator is tried against every element."""

import re
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

VOID_TAGS = {"br", "img", "meta", "source", "link", "input", "hr"}
INLINE_TAGS = {
    "a",
    "b",
    "em",
    "font",
    "i",
    "img",
    "span",
    "strong",
    "sub",
    "sup",
    "u",
    "#comment",
}
IMPLIED_END_TAGS = {"li": {"li"}, "td": {"td"}, "tr": {"td", "tr"}}


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("#root")
        self.stack = [self.root]
        self.feed(html)
        self.close()
        self.parent = {child: parent for parent in self.root.iter() for child in parent}

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS | VOID_TAGS | {"script", "style"}:
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in IMPLIED_END_TAGS.get(tag, set()) | {"p"}:
                    del self.stack[depth:]
                elif self.stack[depth].tag not in INLINE_TAGS:
                    break
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tag == tag
        ]
        if depths:
            del self.stack[depths[-1] :]

    def handle_comment(self, data):
        SubElement(self.stack[-1], "#comment", says=data)

    def handle_data(self, data):
        current = self.stack[-1]
        if len(current):
            current[-1].tail = (current[-1].tail or "") + data
        else:
            current.text = (current.text or "") + data

    def fits(self, element, selectors):
        for selector in selectors:
            if selector[0] == ":":
                same_tag_siblings = [
                    sibling
                    for sibling in self.parent[element]
                    if sibling.tag == element.tag
                ]
                is_match = same_tag_siblings.index(element) + 1 == (
                    int(selector[13:-1]) if "(" in selector else len(same_tag_siblings)
                )
            elif selector[0] == "[":
                name, substring_op, value = re.fullmatch(
                    r'\[(.*?)(\*?)="(.*)"\]', selector
                ).groups()
                is_match = (
                    value in element.get(name, "")
                    if substring_op
                    else element.get(name) == value
                )
            elif selector[0] in ".#":
                is_match = (
                    selector[1:]
                    in element.get("class" if selector[0] == "." else "id", "").split()
                )
            else:
                is_match = element.tag == selector
            if not is_match:
                return False
        return True

    def matches(self, element, steps):
        if element.tag.startswith("#") or not self.fits(element, steps[-1]):
            return False
        if len(steps) == 1:
            return True
        if steps[-2] == [">"]:
            return self.matches(self.parent[element], steps[:-2])
        while (element := self.parent.get(element)) is not None:
            if self.matches(element, steps[:-1]):
                return True
        return False

    def find(self, rule, scope=None):
        steps = _steps(rule["locator"])
        matched = [
            e
            for e in (self.root if scope is None else scope).iter()
            if self.matches(e, steps)
        ]
        if rule.get("label_is") is not None:
            matched = [e for e in matched if own_text(e)[:1] == [rule["label_is"]]]
        if rule.get("label_has") is not None:
            matched = [
                e for e in matched if rule["label_has"] in "".join(own_text(e)[:1])
            ]
        return matched[rule["nth"] - 1 : rule["nth"]] if rule.get("nth") else matched

    def take(self, element, mode):
        if mode == "sibling":
            siblings = [e for e in self.parent[element] if e.tag != "#comment"]
            return [
                text
                for e in siblings[siblings.index(element) + 1 :][:1]
                for text in own_text(e)
            ]
        if mode[0] == "@":
            return [element.get(mode[1:])] if mode[1:] in element.attrib else []
        if mode in ("text", "parent"):
            return own_text(element if mode == "text" else self.parent[element])
        return list(element.itertext()) if mode == "deep" else [visible_text(element)]

    def items(self, rule, scope=None):
        return [
            item
            for element in self.find(rule, scope)
            for item in self.take(element, rule["take"])
        ]


@cache
def _steps(locator):
    return [
        re.findall(r"\[.*?\]|[.#:]?[^.#:\[]+", step)
        for step in re.findall(r"(?:\[.*?\]|\S)+", locator)
    ]


def own_text(element):
    return [text for text in (element.text, *(child.tail for child in element)) if text]


def markup(element):
    return " ".join(
        [
            *element.itertext(),
            *(value for node in element.iter() for value in node.attrib.values()),
        ]
    )


def visible_text(element):
    def flatten_text(node):
        if node.tag in ("head", "script", "style"):
            return ""
        text = (node.text or "") + "".join(
            flatten_text(child) + (child.tail or "") for child in node
        )
        return text if node.tag in INLINE_TAGS else f"\0{text}\0"

    return "\n".join(
        " ".join(line.split())
        for line in flatten_text(element).split("\0")
        if line.strip()
    )
