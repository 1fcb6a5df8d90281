"""Lenient HTML parser that builds trees of element and text nodes.

Parsing is iterative and takes linear time, even for deeply nested or malformed pages. Plain inline
elements such as `b` and `a` do not create nodes, and scripts, styles and comments are skipped.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from tableferry.llm.extraction.roles import Role, get_element_roles

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
        | !-- (?:-?>|.*?(?:--!?>|\Z))
        | [!?/] [^>]*+ (?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noembed noframes".split()
}
_SKIPPED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
# Open elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TEXT = Role.TEXT.value


class Node(NamedTuple):
    """An element or text node. Text nodes with the same `block` are joined without a separator."""

    parent: int
    roles: int
    text: str = ""
    link_chars: int = 0
    block: int = 0


class Forest:
    """Nodes of multiple pages in document order. Each page starts with a root that is its own parent.

    Attributes:
        ends: The exclusive end index of each node's subtree.
        roots: The index of each page's root.
    """

    def __init__(self, pages: Iterable[str]):
        self.nodes: list[Node] = []
        self.roots: list[int] = []
        for page in pages:
            self.roots.append(len(self.nodes))
            _TreeBuilder(self.nodes).read(page)
        self.ends = list(range(1, len(self.nodes) + 1))
        for index in reversed(range(len(self.nodes))):
            parent = self.nodes[index].parent
            self.ends[parent] = max(self.ends[parent], self.ends[index])

    def text_of(self, indices: Iterable[int]) -> str:
        """Join the given nodes' text, collapsing whitespace and separating blocks with a space."""
        parts, block = [], None
        for node in map(self.nodes.__getitem__, indices):
            if node.text:
                parts += ["" if node.block == block else " ", node.text]
                block = node.block
        return " ".join("".join(parts).split())


class _OpenElement(NamedTuple):
    tag: str
    node: int
    nearest_block: int
    in_link: bool


class _TreeBuilder:
    """Parses one page and appends its nodes to a list."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._open = [_OpenElement("", len(nodes), 0, False)]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0
        self._block = 0
        nodes.append(Node(len(nodes), 0))

    def read(self, page: str) -> None:
        position = int(page.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _SKIPPED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._run.append(" ")
            elif closing:
                self._end(tag)
            elif tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
                continue
            elif tag in _END_OF_RAW_TEXT:
                position = _END_OF_RAW_TEXT[tag].search(page, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(page[position:])
        self._finish_run(True)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text))
        self._run.append(text)
        if self._open[-1].in_link:
            self._link_chars += len(text.strip())

    def _finish_run(self, ends_block: bool) -> None:
        if self._run:
            text = "".join(self._run)
            if text.strip():
                node = Node(
                    self._open[-1].node, _TEXT, text, self._link_chars, self._block
                )
                self._nodes.append(node)
            elif text:
                ends_block = True
            self._run, self._link_chars = [], 0
        self._block += ends_block

    def _start(self, tag: str, attributes: str) -> None:
        # Ignore attributes in code blocks, where classes such as "comment" are syntax highlighting.
        in_code_block = self._depths_by_tag["pre"] or self._depths_by_tag["code"]
        is_block = tag in _BLOCK_TAGS
        roles = get_element_roles(tag, "" if in_code_block else attributes)
        if is_block or roles:
            self._finish_run(is_block)
        while is_block:
            depth = self._open[-1].nearest_block
            if self._open[depth].tag != "p" and self._open[
                depth
            ].tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self._close_from(depth)
        if tag == "a":
            self._end(tag)

        _, node, nearest_block, in_link = self._open[-1]
        if is_block or roles:
            self._nodes.append(Node(node, roles))
            node = len(self._nodes) - 1
        depth = len(self._open)
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._depths_by_tag[tag].append(depth)
        self._open.append(
            _OpenElement(tag, node, depth if is_block else nearest_block, in_link)
        )

    def _end(self, tag: str) -> None:
        """Handle an end tag. Block tags close all open descendants; inline tags never close a block."""
        depths = self._depths_by_tag[tag]
        if tag in _BLOCK_TAGS:
            self._finish_run(True)
            if depths:
                self._close_from(depths[-1])
        elif depths and depths[-1] > self._open[-1].nearest_block:
            if self._open[depths[-1] - 1].node != self._open[-1].node:
                self._finish_run(False)
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths_by_tag[self._open.pop().tag].pop()
