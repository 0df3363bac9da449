"""Block-level DOM trees of web pages, stored as flat arrays.

Nodes are block elements, plus leaf nodes for the text runs between block boundaries. Inline elements do not create
nodes, and content that a browser would not render as text is skipped. Nodes are numbered in document order, so each
subtree is a contiguous index range.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

PAGE, TEXT, ENDED = "#page", "#text", "#ended"

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
IMPLIED_TAGS = frozenset("html head body".split())

# Maps a start tag to (open elements that it implicitly closes, scope elements that stop the search for them).
IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")


class DomForest:
    """DOM trees for a batch of pages. Node `i`'s subtree is the range `[i, ends[i])`, and each root is its own parent."""

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[_Node] = []
        subtree_ends: dict[int, int] = {}
        control_parents: list[int] = []
        for html in pages:
            _TreeBuilder(nodes, subtree_ends, control_parents).read(html)
        self.tags, parents, depths, self.names, self.texts, link_chars = zip(*nodes)
        self.parents = np.array(parents)
        self.depths = np.array(depths)
        self.link_chars = np.array(link_chars)
        self.ends = np.arange(1, len(nodes) + 1)
        self.ends[list(subtree_ends)] = list(subtree_ends.values())
        self.n_controls = np.bincount(
            np.array(control_parents, int), minlength=len(nodes)
        )
        self.chars = np.fromiter(map(len, self.texts), int)
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1
        depth_order = np.argsort(self.depths, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(self.depths))[:-1])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self for which `mask` is true, falling back to the root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while not np.array_equal(ancestors, ancestors[ancestors]):
            ancestors = ancestors[ancestors]
        return ancestors


class _Node(NamedTuple):
    tag: str
    parent: int
    depth: int
    names: str
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    `node` is the index of the node that receives its content. `inline_names` holds the naming attribute values of
    the outermost inline element that has any and is open inside that node.
    """

    tag: str
    node: int
    is_block: bool
    is_hidden: bool
    inline_names: str = ""


class _TreeBuilder(HTMLParser):
    """Parses one page and appends its nodes.

    Missing end tags are implied and unmatched ones are ignored, so any input produces a tree.
    """

    def __init__(
        self,
        nodes: list[_Node],
        subtree_ends: dict[int, int],
        control_parents: list[int],
    ) -> None:
        super().__init__()
        self._nodes = nodes
        self._ends = subtree_ends
        self._controls = control_parents
        self._open = [_OpenElement(PAGE, len(nodes), True, False)]
        # Index each tag's positions in the stack of open elements to avoid scanning the stack.
        self._places = defaultdict(list, {PAGE: [0]})
        self._run: list[str] = []
        self._run_names: set[str] = set()
        self._link_chars, self._after_break = 0, False
        nodes.append(_Node(PAGE, len(nodes), 0, ""))

    def read(self, html: str) -> None:
        # Browsers treat marked sections as comments, but some versions of `html.parser` raise on them.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        if not INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._close(PAGE)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_TAGS:
            return
        if tag in FORM_CONTROL_TAGS:
            self._controls.append(self._open[-1].node)
        if tag in BLOCK_TAGS:
            self._imply_ends(tag)
        elif tag == "br" and not self._open[-1].is_hidden:
            self._break_line()
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        names = ""
        is_hidden = tag in NON_TEXT_TAGS
        if attrs:
            attr_map = dict(attrs)
            names = " ".join(filter(None, map(attr_map.get, NAMING_ATTRIBUTES)))
            is_hidden = (
                is_hidden
                or "hidden" in attr_map
                or bool(HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
            )
        if tag in BLOCK_TAGS and not is_hidden and not parent.is_hidden:
            self._open.append(_OpenElement(tag, len(self._nodes), True, False))
            self._nodes.append(
                _Node(tag, parent.node, self._nodes[parent.node].depth + 1, names)
            )
        else:
            self._open.append(
                _OpenElement(
                    tag,
                    parent.node,
                    False,
                    is_hidden or parent.is_hidden,
                    parent.inline_names or names,
                )
            )
        self._places[tag].append(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if positions := self._places[tag]:
            element = self._open[positions[-1]]
            if tag in BLOCK_TAGS or element.node == self._open[-1].node:
                self._close(tag)
            else:
                # Misnested markup: closing an inline element from inside a nested block leaves that block open.
                self._open[positions.pop()] = element._replace(tag=ENDED)
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._run.append(data)
            if not data.isspace():
                self._run_names.add(element.inline_names)
                self._link_chars += len(data) if self._places["a"] else 0
                self._after_break = False

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_run()
        self._run.append(" ")
        self._after_break = True

    def _imply_ends(self, tag: str) -> None:
        if self._open[-1].is_hidden and any(
            self._places[name] for name in NON_TEXT_TAGS
        ):
            return
        if self._places["p"]:
            self._close("p")
        if tag in IMPLIED_END_TAG_RULES and any(
            self._places[name] for name in IMPLIED_END_TAG_RULES[tag][0]
        ):
            sibling_tags, scope_tags = IMPLIED_END_TAG_RULES[tag]
            innermost_tag = max(
                sibling_tags | scope_tags, key=lambda name: self._places[name][-1:]
            )
            if innermost_tag in sibling_tags:
                self._close(innermost_tag)
        self._end_run()

    def _close(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.is_block:
                self._end_run()
                self._ends[element.node] = len(self._nodes)
            self._places[self._open.pop().tag].pop()
            while self._open and self._open[-1].tag == ENDED:
                self._open.pop()
            if element.tag == tag:
                return

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                parent = self._open[-1].node
                names = min(self._run_names) if len(self._run_names) == 1 else ""
                link_chars = min(self._link_chars, len(text))
                self._nodes.append(
                    _Node(
                        TEXT,
                        parent,
                        self._nodes[parent].depth + 1,
                        names,
                        text,
                        link_chars,
                    )
                )
            self._run, self._run_names, self._link_chars = [], set(), 0
