"""Parse HTML pages into trees of block elements and text blocks, stored in flat arrays."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from carrel.llm.arrays import find_run_starts

ROOT, TEXT = "#root", "#text"

# HTML tags grouped by rendering behavior.
_INLINE_TAGS = frozenset(
    """a abbr acronym area b base bdi bdo big body cite code col data del dfn em embed font head html i img ins kbd
    link mark meta nobr param picture q ruby s samp small source span strike strong sub sup time track tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a list in preorder, as (parent, depth, tag, class/id/role, text, link text length)."""

    def __init__(self, nodes: list[tuple]):
        super().__init__()
        self.nodes = nodes
        self.open = [(ROOT, len(nodes))]
        self.open_tags = Counter()
        self.pending = []
        self.linked = 0
        self.link_depth = 0
        nodes.append((-1, 0, ROOT, "", "", 0))

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.nodes.append(
                    (
                        self.open[-1][1],
                        len(self.open),
                        TEXT,
                        "",
                        text,
                        min(self.linked, len(text)),
                    )
                )
            self.pending, self.linked = [], 0

    def end_element(self) -> str:
        if self.open[-1][1] is not None:
            self.end_block()
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_values = ""
        is_visible = tag not in _NON_CONTENT_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role"):
                attr_values += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_visible = tag in ("html", "body")
        is_block = (
            tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS and tag != "br"
        )
        while (
            is_block
            and tag != "input"
            and (
                self.open[-1][0] == "p"
                or self.open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            )
        ):
            self.end_element()

        node_id = None
        if is_visible and self.open[-1][1] is not None:
            if tag == "a":
                self.link_depth = len(self.open)
            elif tag == "br":
                self.pending.append(" ")
            if not is_block:
                return
            self.end_block()
            node_id = len(self.nodes)
            self.nodes.append(
                (self.open[-1][1], len(self.open), tag, attr_values, "", 0)
            )
        if tag not in _VOID_TAGS:
            self.open.append((tag, node_id))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags.get(tag):
            while self.end_element() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag == "p":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.pending.append(data)
            self.linked += len(data) if self.link_depth else 0

    def add_page(self, html: str) -> None:
        # Browsers treat marked sections as comments and drop an unterminated tag at EOF; HTMLParser does neither.
        self.feed(html.replace("<![", "<! ["))
        if not self.rawdata.startswith("<") or self.rawdata == "<":
            self.close()
        while len(self.open) > 1:
            self.end_element()
        self.end_block()


@dataclass(frozen=True)
class Forest:
    """The DOM trees of a batch of pages, in document order. Each page starts with its root, whose parent is -1."""

    parent: np.ndarray
    page: np.ndarray
    levels: list[np.ndarray]
    tags: tuple[str, ...]
    names: tuple[str, ...]
    texts: tuple[str, ...]
    linked: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        """Parse one or more pages, tolerating malformed HTML and omitting content a browser would not show as text."""
        nodes = []
        for html in pages:
            _TreeBuilder(nodes).add_page(html)
        parents, depths, tags, attr_values, texts, link_lengths = zip(*nodes)
        parents = np.array(parents)
        depths = np.array(depths)
        depth_order = np.argsort(depths, kind="stable")
        levels = np.split(depth_order, find_run_starts(depths[depth_order])[1:])
        return cls(
            parents,
            np.cumsum(parents < 0) - 1,
            levels,
            tags,
            attr_values,
            texts,
            np.array(link_lengths),
        )

    @property
    def root(self) -> np.ndarray:
        """The root index of each node's page."""
        return self.levels[0][self.page]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        subtree_mask = mask.copy()
        for level in self.levels[1:]:
            subtree_mask[level] |= subtree_mask[self.parent[level]]
        return subtree_mask

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent + 1, values, len(values) + 1)[1:]
