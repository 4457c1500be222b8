"""Lenient HTML parser that builds a tree of block elements and extracts their visible text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from playgauge.llm.markup import EndTag, StartTag, tokens

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags and ARIA roles whose content is never part of an article.
_IGNORED_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav noscript object select svg
    template video""".split()
)
_IGNORED_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Class and id keywords that indicate boilerplate and main content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Its markup may suggest boilerplate (``suspect``) or content (``favoured``)."""

    tag: str
    parent: Element | None
    style: str = ""
    suspect: bool = False
    favoured: bool = False
    holds_main: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def count(self, chars: int, link_chars: int) -> None:
        self.chars += chars
        self.link_chars += link_chars

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A non-empty run of text between block-level tags."""

    owner: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (root first) and text blocks, both in document order."""
    builder = _TreeBuilder()
    for token in tokens(html):
        match token:
            case str():
                builder.add_text(token)
            case StartTag(tag, attributes):
                builder.open_tag(tag, attributes)
            case EndTag(tag):
                builder.close_tag(tag)
    builder.end_block()
    return builder.elements, builder.blocks


class _OpenTag(NamedTuple):
    """Parser state for the text inside an open tag. In a header, only article headings are kept."""

    tag: str
    element: Element
    muted: bool = False
    in_link: bool = False
    in_header: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0])]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner = self.elements[0]
        self._link_chars = 0
        self._after_break = False

    def open_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._stack[-1].element.tag
            ) == "p" or current_tag in tags_to_close:
                self.close_tag(current_tag)
            self._part_text()
        elif tag == "a":
            self.close_tag(tag)
        elif tag == "br":
            self._line_break()
        if tag not in _VOID_TAGS:
            self._stack.append(self._opened(tag, attributes))
            self._open[tag] += 1

    def close_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._part_text()
        while self._open[tag]:
            current_tag = self._stack[-1].tag
            if current_tag in _BLOCK_TAGS:
                self._part_text()
            self._stack.pop()
            self._open[current_tag] -= 1
            if current_tag == tag:
                break

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.muted or (
            current.in_header and not self._is_headline(current.element)
        ):
            return
        self._parts.append(text)
        self._owner = current.element
        self._after_break &= text.isspace()
        if current.in_link:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._owner.has_title |= self._owner.tag == "h1"
            self.blocks.append(Block(self._owner, text, self._link_chars))
        self._parts.clear()
        self._link_chars = 0

    def _part_text(self) -> None:
        """End the current block, unless in hidden content, which must not split surrounding text."""
        if not self._stack[-1].muted:
            self.end_block()

    def _is_headline(self, element: Element) -> bool:
        return element.tag in HEADINGS and self._in_article()

    def _in_article(self) -> bool:
        return self._open["article"] + self._open["main"] > 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._part_text()
        self.add_text(" ")
        self._after_break = True

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenTag:
        parent = self._stack[-1]
        css_class = attributes.get("class", "")
        role = attributes.get("role")
        keywords = set(
            map(
                str.lower,
                _NAME_WORDS.findall(f"{css_class} {attributes.get('id', '')}"),
            )
        )
        # Here, classes and ids reflect page layout, heading text or syntax highlighting, not purpose.
        if tag in ("html", "body", "main") or tag in HEADINGS or self._open["pre"]:
            keywords.clear()
        is_header = tag == "header" or ("header" in keywords and self._in_article())
        is_page_header = "header" in keywords and not is_header
        is_boilerplate = (
            tag == "form"
            or is_page_header
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_ignored = (
            tag in _IGNORED_TAGS
            or role in _IGNORED_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        element = parent.element
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            is_main = "main" in (tag, role)
            is_content = (
                is_main or tag == "article" or not keywords.isdisjoint(_CONTENT_WORDS)
            )
            element = Element(
                tag, parent.element, css_class, is_boilerplate, is_content, is_main
            )
            self.elements.append(element)
        is_link = tag == "a" and "href" in attributes
        in_header = parent.in_header or is_header
        return _OpenTag(
            tag,
            element,
            parent.muted or is_ignored,
            parent.in_link or is_link,
            in_header,
        )
