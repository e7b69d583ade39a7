"""Parse HTML into lines, one per block of text, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article center div header main section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Keywords in class, id and role attributes that mark an element as boilerplate or a header.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
HEADER_KEYWORDS = frozenset("banner header masthead".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An open or closed HTML element whose text spans the line range [`first`, `end`)."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        first: int,
    ) -> None:
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        tokens = (
            {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
            if tag not in HEADING_TAGS
            else set()
        )
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.is_furniture = tag in BOILERPLATE_TAGS or not tokens.isdisjoint(
            BOILERPLATE_KEYWORDS
        )
        self.is_header = tag == "header" or not tokens.isdisjoint(HEADER_KEYWORDS)
        self.is_link = tag == "a" and "href" in attributes
        self.is_unseen = (
            tag in NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        )
        self.holds_title = tag in ("h1", "main")
        self.depth, self.path, self.block, self.container, self.article = (
            0,
            0,
            self,
            self,
            None,
        )
        if parent:
            self.is_link |= parent.is_link
            self.is_unseen |= parent.is_unseen
            self.depth = parent.depth + 1
            self.path = hash((parent.path, tag, attributes.get("class")))
            self.block = self if tag in BLOCK_TAGS else parent.block
            self.container = self if tag in CONTAINER_TAGS else parent.container
            self.article = self if tag in ("article", "main") else parent.article


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


@dataclass
class Line:
    text: str
    link_chars: int
    tags: int
    block: Element


class _LineParser(HTMLParser):
    """Track the open elements and the current line, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", {}, None, 0)
        self.blocks, self.lines = [self.current], []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while (
                block := self.current.block
            ).tag == "p" or tag in IMPLIED_END_TAGS.get(block.tag, "").split():
                self._leave(block)
        elif tag == "br":
            self._parts.append(" ")
        self._tags += 1
        if tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            self.current = Element(tag, dict(attrs), self.current, len(self.lines))
            self._open[tag].append(self.current)
            if tag in BLOCK_TAGS:
                self.blocks.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        stack = self._open[tag]
        if stack and (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or stack[-1].depth > self.current.block.depth
        ):
            self._leave(stack[-1])

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self.current.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base method raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self.current.parent:
            self._leave(self.current)
        self.current.end = len(self.lines)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._tags,
                    self.current.block,
                )
            )
        self._parts, self._link_chars, self._tags = [], 0, 0

    def _leave(self, element: Element) -> None:
        """Close an element and all of its open descendants."""
        while self.current.depth >= element.depth:
            closed, self.current = (
                self._open[self.current.tag].pop(),
                self.current.parent,
            )
            closed.end = len(self.lines)
            self.current.holds_title |= closed.holds_title


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    Blocks inherit the boilerplate (`is_furniture`) and header flags from their ancestors. An element that contains the
    title and most of the text is not flagged by its own tag or attributes, since some layouts wrap the whole page in a
    form or a "sidebar" class.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    char_offsets = [0]
    for line in parser.lines:
        char_offsets.append(char_offsets[-1] + len(line.text))
    for block in parser.blocks[1:]:
        wraps_page = (
            block.holds_title
            and 2 * (char_offsets[block.end] - char_offsets[block.first])
            > char_offsets[-1]
        )
        block.is_furniture = (
            block.is_furniture and not wraps_page or block.parent.block.is_furniture
        )
        block.is_header = (
            block.is_header and not wraps_page or block.parent.block.is_header
        )
    return parser.lines
