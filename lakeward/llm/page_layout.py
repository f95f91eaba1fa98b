"""Heuristics that locate the main content of a single page from its markup.

These cover what site-wide frequency counts miss: reader comments, rotating ads, and sites with
too few pages to detect a template.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from lakeward.llm.html_tree import Block, Element, parse_html

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """A block element's fingerprint, its block range, and whether it looks like article text."""

    fingerprint: int
    start: int
    end: int
    is_prose: bool


def read_page(html: str) -> tuple[list[str | None], list[Subtree]]:
    """Return each block's text (None if clearly not part of the article) and all subtrees."""
    blocks, elements = parse_html(html)
    if not blocks:
        return [], []
    boilerplate = _find_boilerplate(blocks, elements)
    weights = [
        0 if block.element in boilerplate else _count_non_link_chars(block)
        for block in blocks
    ]
    root, paragraph = _find_article(
        blocks, [e for e in elements if e not in boilerplate], weights
    )
    body = paragraph.parent or paragraph

    # A differently named sibling of the paragraphs is a callout, such as an author's note or a
    # donation request.
    prose = set()
    for element in elements:
        is_plain = (
            element.names in ("", paragraph.names, body.names) or element.tag == "h1"
        )
        is_within_prose = element.parent in prose and (root or body).contains(element)
        if element.contains(paragraph) or (is_plain and is_within_prose):
            prose.add(element)

    def is_article(block: Block) -> bool:
        is_menu = block.element not in prose and 2 * block.link_chars > len(block.text)
        is_outside = root is not None and not root.contains(block.element)
        return not (block.element in boilerplate or is_menu or is_outside)

    texts = [block.text if is_article(block) else None for block in blocks]
    return texts, [Subtree(e.fingerprint, e.first, e.end, e in prose) for e in elements]


def _count_non_link_chars(block: Block) -> int:
    return max(len(block.text) - block.link_chars, 0)


def _is_main_content(element: Element) -> bool:
    return element.tag == "main" or not {"main", "articleBody"}.isdisjoint(
        element.names.split()
    )


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    Markers are ignored on wrappers of the main content, such as ``<div class="with-sidebar">`` or
    a form around the whole page. A title inside an article's own header is kept.
    """
    cumulative_chars = [0, *accumulate(map(_count_non_link_chars, blocks))]
    cumulative_titles = [0, *accumulate(block.element.tag == "h1" for block in blocks)]

    def has_title(element: Element) -> bool:
        return cumulative_titles[element.end] > cumulative_titles[element.first]

    content_elements = (
        e for e in elements if e.tag == "main" or (e.tag == "article" and has_title(e))
    )
    main_content = next(content_elements, None)
    boilerplate, in_article = set(), set()
    for element in elements:
        if element.tag == "h1" and element.parent in in_article:
            continue
        words = map(str.lower, _NAME_WORD_PATTERN.findall(element.names))
        is_marked = (
            element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        if main_content:
            is_wrapper = element.contains(main_content)
        else:
            has_most_text = (
                2 * (cumulative_chars[element.end] - cumulative_chars[element.first])
                > cumulative_chars[-1]
            )
            is_wrapper = (
                has_title(element) and has_most_text and element.tag != "header"
            )
        if element.parent in boilerplate or (
            is_marked and not is_wrapper and element.tag != "body"
        ):
            boilerplate.add(element)
        if element.parent in in_article or (
            element.tag == "article" and element not in boilerplate
        ):
            in_article.add(element)
    return boilerplate


def _find_article(
    blocks: list[Block], elements: list[Element], weights: list[int]
) -> tuple[Element | None, Element]:
    """Return the article's root element (None if not found) and a representative paragraph."""
    prefix_sums = [0, *accumulate(weights)]
    articles = [element for element in elements if element.tag == "article"]
    title = next((element for element in elements if element.tag == "h1"), None)
    candidates = [*articles, *filter(_is_main_content, elements)]
    with_title = [
        element for element in candidates if title and element.contains(title)
    ]
    root = max(
        with_title[:1] or articles or candidates,
        key=lambda e: prefix_sums[e.end] - prefix_sums[e.first],
        default=None,
    )

    block_range = range(root.first, root.end) if root else range(len(blocks))
    weight_by_parent = Counter()
    for index in block_range:
        weight_by_parent[blocks[index].element.parent] += weights[index]
    best_idx = max(
        block_range,
        key=lambda i: (weight_by_parent[blocks[i].element.parent], weights[i]),
    )
    paragraph = blocks[best_idx].element

    if root is None and title:
        root = paragraph.parent or paragraph
        while not root.contains(title):
            root = root.parent
    return root, paragraph
