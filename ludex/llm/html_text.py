"""HTML pages as outlines of block elements with their texts.

A small reader for a page of any quality: it knows where elements end that
nobody closed, and joins repeated neighbours, such as a text's paragraphs or a
list's entries, to one node of the outline.  Inline elements belong to the
block around them.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: Elements below this depth count as part of the one there.
MOST_DEPTH = 100

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""(?:^|[\s"'/])(class|id|role|hidden|style|aria-hidden)(?=[\s=/]|$)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

#: Elements whose content is no markup.
_RAW = {x: re.compile(rf"</{x}(?=[\s/>])[^>]*>", re.I)
        for x in ("script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp", "template", "svg")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "strike strong sub sup time tt u var ruby rb rt rp img wbr nobr picture".split())
#: Elements that run on with others in a text.
_FLOW = frozenset("p h2 h3 h4 h5 h6 ul ol dl dt dd li pre blockquote figure table tr td th thead tbody".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split())
#: What an element closes if it is open, and where the search for it ends.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"}),
}


class Page(NamedTuple):
    title: str
    parents: list[int]  #: of each node of the outline; -1 for the first, which is the page
    labels: list[str]  #: element name, then the words of its class, id and role
    blocks: list[tuple[int, str, int]]  #: node, text, and characters inside links


@lru_cache(1 << 14)
def _label(name: str, attributes: str) -> str:
    words = [name]
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and _UNSEEN.search(value):
            words.append("hidden")
        elif key in ("class", "id", "role"):
            words += [w.lower() for w in _WORD.findall(value)]
    return " ".join(words)


class _Outline:
    def __init__(self):
        self.parents, self.labels, self.children = [-1], ["page"], [[]]
        self.stack = [("page", 0)]
        self.opened = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self.held: list[str] = []
        self.linked, self.in_link = 0, False

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        self.held.append(text)
        if self.in_link:
            self.linked += len(text)

    def end_block(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                self.blocks.append((self.stack[-1][1], text, min(self.linked, len(text))))
            self.held.clear()
        self.linked = 0

    def close(self, names, stops=()) -> None:
        """End the innermost open element of ``names``, and all inside it."""
        if not any(self.opened[name] for name in names):
            return
        for at in range(len(self.stack) - 1, 0, -1):
            name = self.stack[at][0]
            if name in names:
                self.opened.subtract(x for x, _ in self.stack[at:])
                del self.stack[at:]
                return
            if name in stops:
                return

    def open(self, name: str, label: str) -> None:
        above = self.stack[-1][1]
        node = above
        if len(self.stack) <= MOST_DEPTH and name != "span":
            node = self._same(above, name, label)
            if node is None:
                node = len(self.labels)
                self.parents.append(above)
                self.labels.append(label)
                self.children.append([])
                self.children[above].append(node)
        self.stack.append((name, node))
        self.opened[name] += 1

    def _same(self, above: int, name: str, label: str) -> int | None:
        """An earlier neighbour that the element repeats."""
        for node in reversed(self.children[above]):
            if self.labels[node] == label:
                return node
            if name not in _FLOW or self.labels[node].split(" ", 1)[0] not in _FLOW:
                return None
        return None


def read_page(html: str) -> Page:
    """The outline and texts of a page; an empty one has the page's node only."""
    out, at, title = _Outline(), 0, ""
    while token := _TOKEN.search(html, at):
        if token.start() > at:
            out.text(html[at:token.start()])
        at = token.end()
        ending, name, attributes = token.groups()
        if not name:
            continue
        name = name.lower()
        if ending:
            if name == "a":
                out.in_link = False
            elif name == "span":
                out.close(("span",), _ENDS_PARAGRAPH)
            elif name not in _INLINE:
                out.end_block()
                out.close((name,), ("td", "th") if name != "table" and name not in ("tr", "tbody", "thead", "td", "th") else ())
            continue
        if name in _RAW:
            end = _RAW[name].search(html, at)
            if name == "title" and not title:
                title = " ".join(unescape(html[at:end.start() if end else len(html)]).split())
            at = end.end() if end else len(html)
        elif name == "br":
            out.held.append(" ")
        elif name == "a":
            out.in_link = True
        elif name == "span":
            out.open(name, name)
        elif name not in _INLINE and (name not in _VOID or name == "hr"):
            out.end_block()
            if name in _ENDS_PARAGRAPH:
                out.close(("p",), ("td", "th", "button", "object"))
            if name in _CLOSES:
                out.close(*_CLOSES[name])
            if name != "hr":
                out.open(name, _label(name, attributes))
    out.text(html[at:])
    out.end_block()
    return Page(title, out.parents, out.labels, out.blocks)
