"""Parse an HTML page into text blocks annotated with their position in the DOM."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from hourlake.llm.html_text.markup import (
    BLOCK_TAGS,
    CONTAINERS,
    HEADINGS,
    IMPLIED_END_TAGS,
    VOID_TAGS,
    Zone,
    is_hidden,
    classify_zone,
)

_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z!/?]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed.

    ``tag`` is the innermost enclosing block element, and ``parent`` is the ID of its parent block.
    ``hops`` counts the block elements opened or closed since the previous block.
    """

    text: str
    link_share: float
    tag: str
    zone: Zone
    parent: int
    hops: int


class _Element(NamedTuple):
    """An open element and the state, inherited or overridden, that applies to its text."""

    tag: str = ""
    block_tag: str = ""
    number: int = 0
    parent: int = 0
    item: str = ""
    zone: Zone = Zone.UNMARKED
    in_link: bool = False
    unseen: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, tolerating missing and unmatched end tags."""
    parser = _BlockParser()
    # HTMLParser raises on "<![" and overlong references; browsers parse them as a comment and U+FFFD.
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.replace("<![", "<!_")))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._linked_chars = self._hops = self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._imply_ends(tag)
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        zone = classify_zone(tag, attributes, parent.zone)
        hidden = parent.unseen or is_hidden(tag, attributes)
        if tag in BLOCK_TAGS:
            self._elements, self._hops = self._elements + 1, self._hops + 1
            item_tag = (
                tag
                if tag in IMPLIED_END_TAGS
                else "" if tag in CONTAINERS else parent.item
            )
            dom_context = (self._elements, parent.number, item_tag)
            element = _Element(tag, tag, *dom_context, zone, parent.in_link, hidden)
        else:
            # Drop inline boilerplate, such as an ad, without splitting the enclosing block.
            hidden = hidden or (zone is Zone.BOILERPLATE and zone is not parent.zone)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            element = parent._replace(tag=tag, in_link=in_link, unseen=hidden)
        self._stack.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closing_tag = self._stack[-1].tag
            if closing_tag in BLOCK_TAGS:
                self._end_block()
                self._hops += 1
            self._open[self._stack.pop().tag] -= 1
            if closing_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if element.in_link else 0

    def close(self) -> None:
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_block(at_end=True)

    def _end_block(self, at_end: bool = False) -> None:
        """Flush the buffered text as a block. Boundaries inside hidden elements are ignored."""
        element = self._stack[-1]
        if element.unseen and not at_end:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._linked_chars / len(text), 1.0)
            dom_context = (element.block_tag, element.zone, element.parent, self._hops)
            self.blocks.append(Block(text, link_density, *dom_context))
            self._hops = 0
        self._pieces, self._linked_chars = [], 0

    def _imply_ends(self, tag: str) -> None:
        if tag == "br":
            return
        if (enclosing_tag := self._stack[-1].block_tag) == "p" or {
            enclosing_tag,
            tag,
        } <= HEADINGS:
            self.handle_endtag(enclosing_tag)
        while (item_tag := self._stack[-1].item) in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(item_tag)
