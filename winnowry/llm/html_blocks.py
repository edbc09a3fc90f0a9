"""Parse a web page into a sequence of leaf blocks: runs of visible text with their tag paths."""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Container
from functools import cache, reduce
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Elements whose content is not rendered as page text.
_NON_RENDERED_TAGS = frozenset(
    "applet audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Elements that have neither content nor an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements that wrap the whole page. Their names and classes carry no information about individual blocks.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words that are often concatenated with others, as in mainmenu or commentlist.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|comment(?!ary)|cookie|footer|header|menu|newsletter|sidebar|sponsor"
)
# Class names such as has-sidebar or tag-social describe an element's surroundings or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_STEPS = 4
_LINK_BIT = 1


class Block(NamedTuple):
    """A run of visible text and its structural features.

    ``path`` encodes the enclosing tags as ``<tag>`` and the words in their class names, ids and roles as ``.word``.
    It also records the innermost block element, and how many were closed and opened since the previous block.
    ``family_share`` is the non-link text length of the block and its siblings, relative to the page's largest
    sibling group.
    """

    text: str
    path: frozenset[str]
    link_share: float
    family_share: float = 0.0


class _Element(NamedTuple):
    tag: str
    # Bitmask of the path features of this element and its ancestors. Avoids copying sets on deeply nested pages.
    marks: int
    is_shown: bool
    # Stack index of the nearest block element (this one or an ancestor), followed by the block nesting depth.
    holder: int
    depth: int
    # Serial numbers of that block element and of its parent block element.
    lineage: tuple[int, int]


def extract_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Accepts any string. If ``known`` features are given, paths omit all other tags and names except ``<a>``. This
    keeps the running time linear regardless of how many distinct ones a page nests.
    """
    parser = _parse_html(html, known)
    size_by_parent = Counter()
    for block, _, parent_id in parser.blocks:
        size_by_parent[parent_id] += len(block.text) * (1 - block.link_share)
    max_size = max(size_by_parent.values(), default=0) or 1
    decode_mask = cache(parser.marks_of)
    return [
        Block(
            block.text,
            block.path | decode_mask(mask),
            block.link_share,
            size_by_parent[parent_id] / max_size,
        )
        for block, mask, parent_id in parser.blocks
    ]


def extract_path_features(html: str) -> frozenset[str]:
    """Return the union of the path features of all blocks in the page, without building each block's full path."""
    parser = _parse_html(html, None)
    combined_mask = reduce(operator.or_, (mask for _, mask, _ in parser.blocks), 0)
    return parser.marks_of(combined_mask).union(
        *(block.path for block, _, _ in parser.blocks)
    )


def _parse_html(html: str, known: Container[str] | None) -> _BlockParser:
    parser = _BlockParser(known)
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser


def _extract_attribute_features(attributes: dict[str, str | None]) -> list[str]:
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
    )
    return [
        f".{part.lower()}"
        for pattern in (_NAME_PART_PATTERN, _BOILERPLATE_STEM_PATTERN)
        for part in pattern.findall(names)
    ]


class _BlockParser(HTMLParser):
    def __init__(self, known: Container[str] | None) -> None:
        super().__init__()
        # Tuples of (block, bitmask of enclosing features not yet added to its path, parent's serial number).
        self.blocks: list[tuple[Block, int, int]] = []
        self._known = known
        self._marks, self._places = ["<a>"], {"<a>": 0}
        self._stack = [_Element("body", 0, True, 0, 0, (0, 0))]
        self._serials = count(1)
        self._open = Counter()
        self._pieces: list[tuple[str, int]] = []
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_tag = tag in _BLOCK_TAGS
        if is_block_tag and self._stack[-1].is_shown:
            self._end_block()
        while is_block_tag and self._implies_end(tag):
            self._close_from(self._stack[-1].holder)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        is_hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        mask = parent.marks
        for feature in (
            f"<{tag}>",
            *(_extract_attribute_features(attributes) if attributes else ()),
        ):
            mask |= self._bit(feature)
        block_context = parent.holder, parent.depth, parent.lineage
        if is_block_tag:
            block_context = (
                len(self._stack),
                parent.depth + 1,
                (next(self._serials), parent.lineage[0]),
            )
        self._stack.append(
            _Element(tag, mask, parent.is_shown and not is_hidden, *block_context)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close_from(
                next(
                    i
                    for i in range(len(self._stack) - 1, 0, -1)
                    if self._stack[i].tag == tag
                )
            )
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_shown:
            self._pieces.append((data, self._stack[-1].marks))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def marks_of(self, mask: int) -> frozenset[str]:
        return frozenset(
            self._marks[set_bit.start()]
            for set_bit in re.finditer("1", f"{mask:b}"[::-1])
        )

    def _bit(self, feature: str) -> int:
        if feature not in self._places:
            if self._known is not None and feature not in self._known:
                return 0
            self._places[feature] = len(self._marks)
            self._marks.append(feature)
        return 1 << self._places[feature]

    def _implies_end(self, tag: str) -> bool:
        current = self._stack[-1]
        container = self._stack[current.holder]
        should_close = (
            container.tag in _IMPLIED_END_TAGS.get(tag, ())
            or container.tag == "p"
            and tag != "button"
        )
        return should_close and container.is_shown == current.is_shown

    def _close_from(self, stack_index: int) -> None:
        if self._stack[-1].holder >= stack_index and self._stack[stack_index].is_shown:
            self._end_block()
        while len(self._stack) > stack_index:
            self._open[self._stack.pop().tag] -= 1
        self._least_depth = min(self._least_depth, self._stack[-1].depth)

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        non_blank = [
            (len(fragment), mask) for fragment, mask in fragments if fragment.strip()
        ]
        if not non_blank:
            return
        container = self._stack[self._stack[-1].holder]
        num_closed, num_opened = (
            min(depth - self._least_depth, _MAX_STEPS)
            for depth in (self._last_depth, container.depth)
        )
        enclosing_mask = reduce(operator.and_, (mask for _, mask in non_blank))
        path = frozenset(
            [f"in {container.tag}", f"left {num_closed}", f"entered {num_opened}"]
        )
        link_share = sum(size for size, mask in non_blank if mask & _LINK_BIT) / sum(
            size for size, _ in non_blank
        )
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        self.blocks.append(
            (Block(text, path, link_share), enclosing_mask, container.lineage[1])
        )
        self._last_depth = self._least_depth = container.depth
