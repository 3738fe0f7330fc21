"""Parse HTML into text blocks, each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that only group others, as opposed to paragraphs, lists, quotations and tables.
CONTAINER_TAGS = frozenset(("article", "div", "main", "section"))
# Class, id or role tokens that identify ads and share buttons, even within a paragraph.
PROMOTION_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts promo share sharing sponsor
    sponsored""".split()
)

# Tags that start a new text block, are void, or contain no readable text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_INLINE_TAGS = frozenset("a b em i ins small span strong".split())
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ITEM_CONTAINER_TAGS = ("dl", "ol", "table", "ul")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that is already outside Unicode, and thousands make the decoder raise.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Classes that describe a layout's state or an article's topic, not the element's purpose.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|is|tag|category)-\S*|\S*-(?:open|closed|enabled|disabled)(?!\S))"
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id and role.

    Elements with the same tags and names from the root down share a ``path`` ID. The element
    contains the blocks with indices from ``first`` (inclusive) to ``end`` (exclusive).
    """

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    path: int
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text with its enclosing ``element`` and nearest container element (``box``)."""

    text: str
    link_chars: int
    element: Element
    box: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's blocks and elements in document order. The first element is the root."""
    parser = _BlockParser()
    parser.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks, parser.elements


def split_identifier(text: str) -> frozenset[str]:
    """Split an identifier into lowercase tokens, whatever its naming convention."""
    return frozenset(map(str.lower, _NAME_PART.findall(text)))


def _names(attributes: dict[str, str]) -> frozenset[str]:
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return split_identifier(_STATE_CLASS.sub("", identifiers))


class _BlockParser(HTMLParser):
    """HTML parser that tolerates missing and unmatched end tags, in linear time at any depth."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", frozenset(), None, 0, 0)]
        self._current = self.elements[0]
        self._boxes = [self._current]
        self._open = Counter()
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unseen_tag = ""
        self._open_unseen = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag and self._ends_unseen(tag):
            self._unseen_tag = ""
        if self._unseen_tag:
            self._open_unseen[tag] += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_promotion = (
            tag in _INLINE_TAGS and attributes and _names(attributes) & PROMOTION_NAMES
        )
        if (
            tag in _NON_CONTENT_TAGS
            or is_promotion
            or (is_hidden and tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS)
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._enter(tag, _names(attributes))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._unseen_tag = ""
            self._end_block()
            while self._leave() != tag:
                pass
        elif tag in ("p", "br") and not self._unseen_tag:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        # Discard an unterminated tag or comment at the end of a truncated page; it is not text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._current:
            self._leave()

    def _ends_unseen(self, tag: str) -> bool:
        """Return whether this start tag implicitly closes a hidden paragraph, item or cell."""
        if self._unseen_tag == "p":
            return tag in _BLOCK_TAGS - _VOID_TAGS
        is_nested = any(
            self._open_unseen[container_tag] for container_tag in _ITEM_CONTAINER_TAGS
        )
        return self._unseen_tag in _IMPLIED_END_TAGS.get(tag, ()) and not is_nested

    def _enter(self, tag: str, names: frozenset[str]) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._current.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._leave()
        path = self._paths.setdefault(
            (self._current.path, tag, names), len(self._paths) + 1
        )
        self._current = Element(tag, names, self._current, path, len(self.blocks))
        self.elements.append(self._current)
        self._boxes.append(self._current if tag in CONTAINER_TAGS else self._boxes[-1])
        self._open[tag] += 1

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._boxes.pop()
        self._open[closed.tag] -= 1
        if closed.tag in ("p", "li", "td"):
            self._in_link = False
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, self._current, self._boxes[-1]))
        self._parts, self._link_chars = [], 0
