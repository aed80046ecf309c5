"""Fault-tolerant HTML parser that builds a tree of elements and their text blocks for text extraction.

Elements are stored in document order, so a parent always precedes its children. The parser uses no recursion or
backtracking, and runs in time linear in the page size, even for deeply nested or malformed input.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Standard HTML elements, grouped by parsing and layout behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary legend address".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """html body main article section div center blockquote figure details hgroup ul ol dl hr table thead tbody tfoot
    tr td th nav menu aside header footer form fieldset dialog search""".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes noembed iframe".split()
# Start tag -> (tags it implicitly closes, scope boundaries). An element stays open if a boundary is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], ["table"]),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str
    parent: int
    block: int  # index of the nearest block-level ancestor, or of this element if it is block-level
    in_link: bool


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, stored in ``pieces`` as (enclosing element index, text) pairs."""

    owner: int
    pieces: list[tuple[int, str]]


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


class HtmlTree:
    """A parsed page. ``elements[0]`` is a synthetic root. Scripts, styles, titles and comments produce no text."""

    def __init__(self, page: str) -> None:
        self.elements = [Element("html", "", 0, 0, False)]
        self.blocks = []
        self._open, self._depths = [0], defaultdict(list)
        self._pieces, self._follows_break = [], False
        for text, is_end_tag, tag, attributes in _tokens(page):
            if text:
                self._pieces.append((self._open[-1], text))
                self._follows_break &= text.isspace()
            if tag == "br":
                self._break_line()
            elif is_end_tag:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._follows_break:
            self._end_block()
        self._pieces.append((self._open[-1], " "))
        self._follows_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close(self._innermost(["p"]))
        if tag in _IMPLICIT_CLOSE_RULES:
            depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            self._close(depth if depth > scope_depth else 0)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in ("svg", "math") and attributes.endswith("/"))
        ):
            return
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        block = index if tag in BLOCK_TAGS else parent.block
        self.elements.append(Element(tag, attributes, self._open[-1], block, in_link))
        self._depths[tag].append(len(self._open))
        self._open.append(index)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        # A misnested formatting end tag must not close block elements opened inside the formatting element.
        if (
            tag not in _FORMATTING_TAGS
            or self._open[depth] > self.elements[self._open[-1]].block
        ):
            self._close(depth)

    def _innermost(self, tags: list[str] | frozenset[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            tag = self.elements[self._open[-1]].tag
            if tag in BLOCK_TAGS:
                self._end_block()
            self._depths[tag].pop()
            self._open.pop()

    def _end_block(self) -> None:
        if self._pieces:
            self.blocks.append(Block(self.elements[self._open[-1]].block, self._pieces))
            self._pieces = []


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (decoded preceding text, is end tag, tag name, attributes) per markup token, then the trailing text."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        slash, tag, attributes = markup.groups("")
        text = _decode_entities(page[position : markup.start()])
        tag = tag.lower()
        position = markup.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash:
            tag, position = "", _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        yield text, bool(slash), tag, attributes
    yield _decode_entities(page[position:]), False, "", ""


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
