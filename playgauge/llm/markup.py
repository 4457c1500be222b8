"""Linear-time HTML tokenizer that follows browser parsing behaviour.

Crawled pages are often truncated inside a tag or comment. The standard library's parser can take
quadratic time on such input and returns the malformed markup as text; this tokenizer drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<name>[A-Za-z][^\s/>]*+)
        (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+) >?
      | !-- (?: -?> | .*?(?:--!?>|\Z) )
      | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING_ENDS = (" /", '"/', "'/")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE | re.ASCII)
    for name in (
        "iframe",
        "noembed",
        "noframes",
        "script",
        "style",
        "textarea",
        "title",
    )
}
_LONG_REFERENCE = re.compile("&#([0-9]{9,})")


class StartTag(NamedTuple):
    tag: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    tag: str


def tokens(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield lowercased tags and decoded text, skipping comments and raw text such as scripts."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _decode_entities(html[position : match.start()])
        position, (closing, name, raw_attributes) = match.end(), match.groups()
        if name is None:
            continue
        tag = name.lower()
        if not closing:
            attribute_pairs = _ATTRIBUTE.findall(raw_attributes)
            yield StartTag(
                tag, {key.lower(): value.strip("\"'") for key, value in attribute_pairs}
            )
        if closing or f" {raw_attributes}".endswith(_SELF_CLOSING_ENDS):
            yield EndTag(tag)
        elif tag in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    yield _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references, since Python limits the length of int() input. Eight
    # significant digits already exceed the maximum code point.
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
