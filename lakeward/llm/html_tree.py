"""A lenient, linear-time HTML parser that produces text blocks and fingerprinted block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Element categories, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(?P<raw>{_RAW_TEXT_TAGS})(?![^\s/>]){_TAG_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_ATTRIBUTES_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose subtree spans blocks ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: str
    parent: Element | None
    first: int
    end: int = 0
    is_hidden: bool = False
    fingerprint: int = 0
    content: list[str] = field(default_factory=list)

    def contains(self, other: Element) -> bool:
        return self.first <= other.first and other.end <= self.end


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    element: Element
    link_chars: int


def parse_html(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and non-empty block elements, parents before children.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A fingerprint covers a subtree's block tags and text but excludes attributes, which often vary
    between pages.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end("")
    return builder.blocks, [
        element for element in builder.elements if element.end > element.first
    ]


def _parse_attributes(source: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }
    style = attrs.get("style", "").replace(" ", "").lower()
    names = " ".join(attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs)
    return names, "hidden" in attrs or "display:none" in style


class _TreeBuilder:
    def __init__(self):
        self._block_element = Element("", "", None, 0)
        self.blocks: list[Block] = []
        self.elements = [self._block_element]
        self._stack = [self._block_element]
        self._open_tags = Counter([""])
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, source: str) -> None:
        if not self._hiding:
            self._pieces.append(unescape(source))
            if self._open_tags.get("a"):
                self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._block_element.tag == "p"
                or self._block_element.tag in tags_to_close
            ):
                self.end(self._block_element.tag)
            self._end_block()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        element = Element(tag, names, self._block_element, len(self.blocks))
        element.is_hidden = is_hidden or tag in _NON_TEXT_TAGS
        self._stack.append(element)
        self._open_tags[tag] += 1
        self._hiding += element.is_hidden
        if is_block:
            self.elements.append(element)
            self._block_element = element

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all its open descendants."""
        is_open = self._open_tags.get(tag)
        while is_open:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._hiding -= element.is_hidden
            if element is self._block_element:
                self._end_block_element(element)
            is_open = element.tag != tag

    def _end_block_element(self, element: Element) -> None:
        self._end_block()
        element.end = len(self.blocks)
        self._block_element = element.parent
        if element.content:
            hash_input = "\n".join([element.tag, *element.content]).encode()
            element.fingerprint = xxhash.xxh3_64_intdigest(hash_input) >> 1
            if element.parent:
                element.parent.content.append(f"\t{element.fingerprint}")

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._block_element, self._link_chars))
                self._block_element.content.append(text)
            self._pieces, self._link_chars = [], 0
