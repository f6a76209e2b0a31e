"""Parse HTML into a tree of elements and text, tolerating unclosed and unmatched tags as browsers do."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container tags can wrap an entire article. Block tags start a new block of text.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Raw text tags contain no markup. The other non-rendered tags contain markup that is never displayed as text.
_RAW_TEXT_TAGS = tuple(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = frozenset(
    (*_RAW_TEXT_TAGS, *"audio canvas datalist object select svg template video".split())
)

_CELL_TAGS = ("td", "th")
# Maps a start tag to (tags to close, scope boundary tags). It closes the innermost matching open element,
# unless a boundary element is open inside that element.
_IMPLIED_END_TAGS = {
    "a": (("a",), _CELL_TAGS),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "tfoot"), (("thead", "tbody"), ("table",))),
}
# Python rejects very long integer strings. Truncating is safe because no eight-digit number is a valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z!?/]")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``number`` is its index in document order, and ``children`` holds elements and decoded text."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    number: int
    children: list[Element | str] = field(default_factory=list)


def parse_page(html: str) -> list[Element]:
    """Return all elements that can render text, in document order. The first element is always the body."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    if not _TRUNCATED_MARKUP.match(builder.rawdata):
        builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    """Element tree builder. Indexes open elements by tag to avoid scanning the stack on deeply nested pages."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None, 0)]
        self._open: list[tuple[str, Element | None]] = [("body", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._end(("p",), _NON_RENDERED_TAGS if self._open[-1][1] is None else ())
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        parent, element = self._open[-1][1], None
        if parent and tag not in _NON_RENDERED_TAGS:
            element = Element(tag, dict(attrs), parent, len(self.elements))
            self.elements.append(element)
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, element))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self._end((tag,))

    def handle_endtag(self, tag: str) -> None:
        is_table_tag = tag in ("table", "tbody", "tfoot", "thead", "tr", *_CELL_TAGS)
        self._end(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if is_table_tag else _CELL_TAGS,
        )

    def handle_data(self, data: str) -> None:
        if element := self._open[-1][1]:
            element.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i)

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )
