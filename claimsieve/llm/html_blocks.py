"""Parse possibly malformed HTML into visible text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Maps each start tag to the open elements it implicitly closes, since end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# `HTMLParser` raises on these. Browsers treat them as an invalid character and a comment.
_ENDLESS_REFERENCE, _MARKED_SECTION = re.compile(r"&#\d{100,};?"), "<!["


class Element:
    """An HTML element with its tag, its class, id and role tokens, and its position in the DOM."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.container = parent.container if parent and tag not in _BLOCK_TAGS else self
        attribute_text = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        self.names = {token.lower() for token in _NAME_PART.findall(attribute_text)}
        self.is_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.is_link
        )
        self.is_unseen = bool(
            tag in _SKIPPED_TAGS
            or (parent and parent.is_unseen)
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )


class Block(NamedTuple):
    """A block of text. `hops` is its distance in the DOM tree from the previous block."""

    text: str
    link_share: float
    element: Element
    hops: int


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks and all elements, in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    single `<br>` counts as whitespace, while two in a row end the block.
    """
    html = _ENDLESS_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        _MARKED_SECTION, "<! "
    )
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._after_break = False
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self.handle_data(" ")
            self._after_break = True
        elif tag == "br":
            self._end_block()
        elif tag == "a" and self._current.is_link:
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (enclosing_tag := self._current.container.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(enclosing_tag)
        if tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_open_count = self._open[tag] - 1
        while self._open[tag] > max(target_open_count, 0):
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        self._shallowest = min(self._shallowest, self._current.depth)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append((data, self._current))
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if not parts or not (
            text := " ".join("".join(data for data, _ in parts).split())
        ):
            return
        part_lengths = [
            (len(data.strip()), parent) for data, parent in parts if data.strip()
        ]
        link_length = sum(length for length, parent in part_lengths if parent.is_link)
        element = (
            part_lengths[0][1]
            if len(part_lengths) == 1
            else part_lengths[0][1].container
        )
        prev_element = self.blocks[-1].element if self.blocks else element
        depths = (prev_element.container.depth, element.container.depth)
        hops = sum(depths) - 2 * min(self._shallowest, *depths)
        self.blocks.append(
            Block(
                text,
                link_length / sum(length for length, _ in part_lengths),
                element,
                hops,
            )
        )
        self._shallowest = element.container.depth
