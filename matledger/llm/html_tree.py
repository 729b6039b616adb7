"""Parse HTML into block-level elements and their text, tolerating any malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from matledger.llm.html_hints import BOILERPLATE_HINTS, parse_tag_hints

ROOT = 0

# Inline elements, void elements, and elements whose content is excluded from the page text.
_INLINE_TAGS = frozenset(
    "abbr b bdi bdo big cite code data del dfn em font i img kbd mark nobr q s samp small strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Inline elements that pages also use as blocks, and the containers in which they can act as one.
_SPAN_TAGS = frozenset({"ins", "span"})
_CONTAINER_TAGS = frozenset("article body div main section".split())
# Maps each opening tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "li": {"li", "p"},
    "option": {"option"},
    "p": {"p"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Every alternative also matches at end of input, so unterminated markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(?P<raw>script|style|textarea|title)(?![\w-])[^>]*+>?(?P<inner>.*?)(?:</(?P=raw)[^>]*+>?|\Z)"
    r"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """A block-level element spanning the leaves from ``first`` up to, but excluding, ``end``."""

    tag: str
    parent: int
    hints: set[str]
    first: int
    end: int = 0


class Leaf(NamedTuple):
    """A run of text without block-level tags, with the index of its enclosing ``element``."""

    text: str
    element: int
    link_share: float

    @property
    def plain_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


class _OpenElement(NamedTuple):
    tag: str
    element: int
    shown: bool


class Tree:
    """A parsed page with its ``title`` and visible ``elements`` and ``leaves`` in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("body", ROOT, set(), 0)]
        self.leaves: list[Leaf] = []
        self._open = [_OpenElement("", ROOT, True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(raw_text).split())
        self._add_text(html[position:])
        self._end_leaf()
        for unclosed in self._open:
            self.elements[unclosed.element].end = len(self.leaves)

    def outward(self, index: int) -> Iterator[Element]:
        """Yield the element at ``index``, then its ancestors up to and including the root."""
        while index != ROOT:
            yield self.elements[index]
            index = self.elements[index].parent
        yield self.elements[ROOT]

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].shown and (self._pieces or not text.isspace()):
            self._pieces.append(_decode_entities(text))
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_leaf()
        elif tag in _INLINE_TAGS or tag in _VOID_TAGS:
            return
        elif is_closing:
            self._close(tag)
        elif not (
            attributes.endswith("/") and (tag in _HIDDEN_TAGS or tag in _SPAN_TAGS)
        ):
            self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        hints, is_hidden = parse_tag_hints(tag, attributes)
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        _, element_index, is_visible = self._open[-1]
        is_visible = is_visible and not is_hidden and tag not in _HIDDEN_TAGS
        if is_visible and self._begins_block(tag, hints):
            self._end_leaf()
            self._close("p")
            element_index = len(self.elements)
            self.elements.append(
                Element(tag, self._open[-1].element, hints, len(self.leaves))
            )
        self._open.append(_OpenElement(tag, element_index, is_visible))
        self._open_tags[tag] += 1

    def _begins_block(self, tag: str, hints: set[str]) -> bool:
        if tag not in _SPAN_TAGS:
            return tag != "a"
        between_blocks = (
            not self._pieces
            and self.elements[self._open[-1].element].tag in _CONTAINER_TAGS
        )
        return between_blocks and bool(hints & BOILERPLATE_HINTS)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements nested inside it."""
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            element_index = self._open[-1].element
            if element_index != self._open[-2].element:
                self._end_leaf()
                self.elements[element_index].end = len(self.leaves)
            self._open_tags[self._open.pop().tag] -= 1

    def _end_leaf(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1)
            self.leaves.append(Leaf(text, self._open[-1].element, link_density))
        self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    # Truncate numeric entities first, since int() rejects strings with thousands of digits.
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text
