"""Parse the visible text of an HTML page into blocks, each linked to its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose content is not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not interrupt a block of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id and role attributes."""

    parent: Element | None
    tag: str
    names: tuple[str, ...] = ()
    hidden: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    """Whitespace-normalized text. ``linked`` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements and text blocks in document order. Malformed HTML is tolerated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.lstrip("\ufeff")))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(None, "body")]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._current.tag == "head" and tag not in _HEAD_CONTENT:
            self._leave()
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in dict(attrs)
        elif tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        text_length = len(data.strip())
        if text_length and self._current.tag == "head":
            self._leave()
        if not self._current.hidden:
            self._pieces.append(data)
            self._linked += text_length * self._in_link
            self._after_break &= not text_length

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.hidden:
            self._leave()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        hidden = self._current.hidden or tag in _NON_TEXT_TAGS
        if tag not in _NON_TEXT_TAGS:
            self._end_block()
            while self._current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._current.tag, ()
            ):
                self._leave()
            hidden_style_match = _HIDDEN_STYLE.search(attributes.get("style", ""))
            hidden = (
                self._current.hidden
                or "hidden" in attributes
                or bool(hidden_style_match)
            )
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names = tuple(word.lower() for word in _NAME_WORD.findall(attribute_text))
        self._current = Element(self._current, tag, names, hidden)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        self._end_block()
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        self._in_link &= closed_element.hidden
        return closed_element.tag

    def _end_block(self) -> None:
        if self._current.hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._current, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0
