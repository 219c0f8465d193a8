"""Parse a web page into text blocks and the tree of block elements that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, and those that define page regions.
_TEXT_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
REGION_TAGS = frozenset("article center div fieldset form header main section".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = _TEXT_TAGS | REGION_TAGS | _BOILERPLATE_TAGS
PLAIN_TEXT = "#text"
# Elements excluded from text extraction, and void elements, which have no content.
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
# Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class ElementName(NamedTuple):
    """A class, id or role value tokenized into ``words``, with the ``attribute`` it came from."""

    attribute: str
    words: tuple[str, ...]


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or a named inline element that spans a whole block.

    Attributes:
        parent: The parent element, or ``None`` for the root.
        tag: The tag name.
        names: The element's classes, id and role.
        holds: The tags of its children, plus ``PLAIN_TEXT`` if it directly contains non-link text.
    """

    parent: Element | None
    tag: str = ""
    names: tuple[ElementName, ...] = ()
    holds: set[str] = field(default_factory=set)

    @property
    def wraps_headings(self) -> bool:
        """Whether this is a ``div`` or ``header`` that contains only headings."""
        return (
            self.tag in ("div", "header")
            and bool(self.holds)
            and self.holds <= HEADINGS
        )


@dataclass(slots=True)
class Block:
    """The ``text`` between two block boundaries.

    Attributes:
        element: The innermost element that contains all of the text.
        tag: The tag of the innermost block element.
        link_share: The link density, i.e. the fraction of the text inside links.
    """

    element: Element
    tag: str
    text: str
    link_share: float


class Page(NamedTuple):
    """A parsed page: its ``elements``, parents before children, and ``blocks`` in page order."""

    elements: list[Element]
    blocks: list[Block]


class _OpenTag(NamedTuple):
    """An open tag, its block element (``None`` if ignored) and the inline ``names`` in effect."""

    tag: str
    element: Element | None
    names: tuple[ElementName, ...] = ()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page([Element(None)], [])
        self._open = [_OpenTag("", self._page.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._inline_names: set[tuple[ElementName, ...]] = set()
        self._holder: Element | None = None
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if is_block:
            self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
        elif tag == "a":
            self._end("a")
        _, element, names = self._open[-1]
        if element and (is_block or tag == "br"):
            element.holds.add(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if (
            tag in _IGNORED_TAGS
            or tag in _BOILERPLATE_TAGS
            or any(map(_is_hidden_attribute, attrs))
        ):
            element = None
        elif element and is_block:
            element = Element(element, tag, _parse_names(attrs))
            names = ()
            self._page.elements.append(element)
        elif element and not (self._open_tags["pre"] or self._open_tags["code"]):
            names = names or _parse_names(attrs)
        self._open.append(_OpenTag(tag, element, names))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if element := self._open[-1].element:
            self._holder = element
            self._pieces.append(data)
            if not data.isspace():
                self._inline_names.add(self._open[-1].names)
            if self._open_tags["a"]:
                self._linked += len(data)
            elif not data.isspace():
                element.holds.add(PLAIN_TEXT)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Page:
        """Finish parsing and return the page, discarding truncated markup at the end of input."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._end_block()
        for element in reversed(self._page.elements):
            if element.wraps_headings:
                element.parent.holds |= element.holds
        return self._page

    def _end(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block, unless it is blank."""
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder
            if len(self._inline_names) == 1 and (names := self._inline_names.pop()):
                self._page.elements.append(element := Element(element, "span", names))
            link_share = min(1.0, self._linked / len(text))
            self._page.blocks.append(Block(element, self._holder.tag, text, link_share))
        self._pieces, self._inline_names, self._linked = [], set(), 0


def _is_hidden_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
    )


def _parse_names(attrs: list[tuple[str, str | None]]) -> tuple[ElementName, ...]:
    return tuple(
        ElementName(attribute, tuple(word.lower() for word in _NAME_WORD.findall(name)))
        for attribute, value in attrs
        if value and attribute in ("class", "id", "role")
        for name in value.split()
    )


def parse_page(html: str) -> Page:
    """Parse HTML into elements and blocks, decoding character references and collapsing whitespace.

    Scripts, styles, controls, hidden elements and semantic boilerplate elements, such as ``nav``
    and ``footer``, produce no blocks. Missing end tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    return parser.finish()
