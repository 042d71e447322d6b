"""A light tree of a web page: block elements, and the runs of text between their borders."""

from __future__ import annotations

import re
from collections.abc import Set
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that don't break a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head noscript script style svg template title".split())
#: What a head can hold; anything else ends it, since its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head link meta noscript script style template title".split())
#: Elements that end an open paragraph, whose end tag may be left out.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: What an element ends if its end tag was left out, and the elements that bound the search for it.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "td": ("td th", "tr"),
    "th": ("td th", "tr"),
    "tr": ("tr", "table"),
}
#: A tag inside one of these never ends an element around it, unless it belongs to the table itself.
CELLS = frozenset("caption table td th".split())
OF_TABLE = frozenset("caption col colgroup table tbody td tfoot th thead tr".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    tag: str
    parent: int
    words: list[str] = field(default_factory=list)  # of class, id, role and label
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    truth: int | None = None  # only in training pages


class PageTree(HTMLParser):
    """Nodes in page order, parents first. A text run is a node with tag ``#text``."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self._open: list[tuple[str, int]] = []  # element and its node, or that of the block around it
        self._run: list[str] = []
        self._run_links = self._links = self._hidden = 0
        self.feed(html or "")
        self.close()
        self._end_run()

    def _block(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _directly_in_head(self) -> bool:
        return bool(self._open) and self._open[-1][0] == "head"

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            block = self._block()
            run = Node("#text", block, text=text, link_chars=min(self._run_links, len(text)))
            run.truth = self.nodes[block].truth
            self.nodes.append(run)
        self._run, self._run_links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self._directly_in_head():
            self.handle_endtag("head")
        if tag in ("html", "body") or tag == "head" and self._directly_in_head():
            return
        if tag == "br":
            self._run.append(" ")
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[self._block()].controls += 1
        if tag in ENDS_PARAGRAPH:
            self._end(self._find({"p"}, CELLS))
        if tag in ENDS:
            ended, bounds = ENDS[tag]
            self._end(self._find(set(ended.split()), {"table", *bounds.split()} if tag in OF_TABLE else CELLS.union(bounds.split())))
        if tag in VOID:
            return
        if tag in INLINE:
            self._links += tag == "a"
            self._open.append((tag, self._block()))
            return
        self._end_run()
        self._hidden += tag in HIDDEN
        given = dict(attrs)
        words = " ".join(given.get(name) or "" for name in ("class", "id", "role", "aria-label"))
        node = Node(tag, self._block(), [word.lower() for word in WORD.findall(words)])
        node.truth = int(given["data-main"]) if "data-main" in given else self.nodes[node.parent].truth
        self.nodes.append(node)
        self._open.append((tag, len(self.nodes) - 1))

    def _find(self, tags: set[str], bounds: Set[str]) -> int | None:
        """Place of the innermost open element with one of the ``tags``, if no bound lies within it."""
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] in tags:
                return place
            if self._open[place][0] in bounds:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        self._end(self._find({tag}, {"table"} if tag in OF_TABLE else CELLS))

    def _end(self, place: int | None) -> None:
        """End the open element at ``place``, and all within it."""
        if place is None:
            return
        closed = [name for name, _ in self._open[place:]]
        if any(name not in INLINE for name in closed):
            self._end_run()
        self._links -= closed.count("a")
        self._hidden -= sum(name in HIDDEN for name in closed)
        del self._open[place:]

    def handle_data(self, data: str) -> None:
        if self._directly_in_head() and data.strip():
            self.handle_endtag("head")
        if not self._hidden:
            self._run.append(data)
            self._run_links += len(data) * (self._links > 0)
