"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weights. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that also look like article content.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from playgauge.llm.page_tree import HEADINGS, Block, Element, parse_page
from playgauge.llm.tasks import map_texts

_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "address",
}
_LIST_TAGS = {"ul", "ol", "dl", "blockquote", "figure"}
# When a page marks its main content with one of these tags, dissimilar siblings are excluded.
_MAIN_CONTENT_TAGS = {"article", "main"}
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
# Additional weight for paragraphs directly inside the title's container.
_TITLE_WEIGHT = 2
_SIBLING_SCORE_RATIO = 0.2
_COMMAS = ",，、،"
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)]?$""")


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Malformed HTML is parsed leniently. The text is empty if ``html`` is null or contains only
    boilerplate. Rows are processed independently, so there is no shuffle and duplicates are preserved.
    """
    return pages_df.withColumn(
        "text", map_texts(pages_df.sparkSession, main_text, "string", "html")
    )


def main_text(html: str) -> str:
    """Return the main text of a single page. If containers tie on score, the first is used."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _compute_text_statistics(elements, blocks)
    scores = _score_elements(elements, blocks, _ANCESTOR_WEIGHTS)
    best_candidate = max(elements, key=scores.get)
    content_root = _expand_container(best_candidate)

    # Score siblings only on paragraphs that share a container, because comments and teasers are
    # individually wrapped and should not add up.
    direct_scores = _score_elements(elements, blocks, _ANCESTOR_WEIGHTS[:1])
    selected = {
        content_root,
        *_find_related_siblings(
            elements, direct_scores, content_root, scores[best_candidate]
        ),
    }
    for element in elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n".join(
        block.text
        for block in blocks
        if block.owner in selected or _is_adjacent_prose(block, content_root)
    )


def _compute_text_statistics(elements: list[Element], blocks: list[Block]) -> None:
    """Count the text and link characters in each element's subtree. Parents must precede children."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.count(len(block.text), block.link_chars)
    for element in reversed(elements[1:]):
        element.parent.count(element.chars, element.link_chars)
        element.parent.holds_main |= element.holds_main
        element.parent.has_title |= element.has_title


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks under elements flagged as menus, ads or similar, unless the element wraps the article."""
    _compute_text_statistics(elements, blocks)
    boilerplate = set()
    for element in elements:
        is_large = element.chars > elements[0].chars / 2
        wraps_article = element.holds_main or (element.has_title and is_large)
        if element.parent in boilerplate or (element.suspect and not wraps_article):
            boilerplate.add(element)
    return [block for block in blocks if block.owner not in boilerplate]


def _score_elements(
    elements: list[Element], blocks: list[Block], weights: tuple[float, ...]
) -> dict[Element, float]:
    raw_scores = dict.fromkeys(elements, 0.0)
    title_containers = {
        _find_container(block) for block in blocks if block.owner.tag == "h1"
    }
    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, _COMMAS))
        block_score = (1 + comma_count + min(length / 100, 3)) * min(length / 25, 1)
        container = _find_container(block)
        for weight, ancestor in zip(weights, container.lineage()):
            raw_scores[ancestor] += weight * block_score
        if container in title_containers:
            raw_scores[container] += _TITLE_WEIGHT * block_score

    def adjust_score(element: Element, raw_score: float) -> float:
        return (raw_score + _CONTENT_BONUS * element.favoured) * (
            1 - element.link_density
        )

    return {
        element: adjust_score(element, raw_score) if raw_score else -1
        for element, raw_score in raw_scores.items()
    }


def _find_container(block: Block) -> Element:
    """Return the element containing a block, skipping paragraph, list and quotation wrappers."""
    element = block.owner.parent if block.owner.tag in _PARAGRAPH_TAGS else block.owner
    return element.parent if element.tag in _LIST_TAGS else element


def _expand_container(candidate: Element) -> Element:
    """Expand a container to its enclosing ``<article>``, if any, or to wrappers that add no text."""
    content_root = next(
        (element for element in candidate.lineage() if element.tag == "article"),
        candidate,
    )
    while (
        content_root.tag not in _MAIN_CONTENT_TAGS
        and content_root.parent
        and content_root.parent.chars == content_root.chars
    ):
        content_root = content_root.parent
    return content_root


def _find_related_siblings(
    elements: list[Element],
    scores: dict[Element, float],
    content_root: Element,
    best_score: float,
) -> list[Element]:
    """Return siblings of the content root that have a high-scoring container or the same tag and style."""
    max_subtree_scores = dict(scores)
    for element in reversed(elements[1:]):
        max_subtree_scores[element.parent] = max(
            max_subtree_scores[element.parent], max_subtree_scores[element]
        )
    min_score = max(10, _SIBLING_SCORE_RATIO * best_score)

    def is_related(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.style) == (
            content_root.tag,
            content_root.style,
        )
        if has_same_markup and (content_root.style or content_root.tag == "section"):
            return sibling.link_density < 0.25
        return max_subtree_scores[sibling] >= min_score and (
            has_same_markup or content_root.tag not in _MAIN_CONTENT_TAGS
        )

    return [
        element
        for element in elements
        if element.parent is content_root.parent and is_related(element)
    ]


def _is_link_list(element: Element) -> bool:
    """Return whether a container is mostly links. Paragraphs, table rows and cells are exempt."""
    return element.link_density > 0.6 and element.tag not in _PARAGRAPH_TAGS | {
        "td",
        "th",
        "tr",
    }


def _is_adjacent_prose(block: Block, content_root: Element) -> bool:
    """Return whether a block is a heading or sentence directly under the content root's parent."""
    if (
        _find_container(block) is not content_root.parent
        or block.link_chars >= len(block.text) / 4
    ):
        return False
    if content_root.tag in _MAIN_CONTENT_TAGS:
        return block.owner.tag == "h1" and not content_root.has_title
    is_sentence = len(block.text) > 80 or _SENTENCE_END.search(block.text) is not None
    return is_sentence or block.owner.tag in HEADINGS
