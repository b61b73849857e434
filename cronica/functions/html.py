"""A lenient HTML tree for article and listing pages, built on the standard library parser.

Stored pages are often malformed: unclosed ``<p>``, ``</p>`` inside scripts, stray end
tags.  The builder keeps a stack of open elements, lets a new ``p`` close an open ``p``, ignores script and style content, closes void elements at once and
decodes entities.  Queries are a few small helpers: find by tag and attributes in document
order, and positional child paths in the XPath style used for the second site.

Elements know their children only, not their parents, so a page's tree is freed as soon as it is
no longer used and does not wait for the garbage collector.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
# Elements whose start closes an open paragraph: a new one, or a container around paragraphs.
CLOSES_P = {"p", "div", "section"}


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        """All descendant text in document order."""
        parts: list[str] = []
        _collect_text(self, parts)
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order (iterative, safe for deep pages)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find(self, tag: str, pred=lambda n: True) -> "Node | None":
        for node in self.iter():
            if node.tag == tag and pred(node):
                return node
        return None

    def find_all(self, tag: str, pred=lambda n: True) -> list["Node"]:
        return [n for n in self.iter() if n.tag == tag and pred(n)]


def _collect_text(root: Node, parts: list[str]) -> None:
    stack: list = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            stack.extend(reversed(item.children))


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.path = [self.root]  # the open elements, outermost first
        self.open = Counter()  # how many of them have each tag
        self.raw_depth = 0

    def _add(self, tag: str, attrs: list) -> Node:
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.path[-1].children.append(node)
        return node

    def _enter(self, node: Node) -> None:
        self.path.append(node)
        self.open[node.tag] += 1

    def _close(self, tag: str) -> None:
        """Closes the innermost open element with this tag, and all inside it; nothing if there is none."""
        while self.open[tag]:
            node = self.path.pop()
            self.open[node.tag] -= 1
            if node.tag == tag:
                return

    def handle_starttag(self, tag, attrs):
        if self.raw_depth:
            return
        if tag in CLOSES_P:
            self._close("p")
        node = self._add(tag, attrs)
        if tag in RAW_TEXT:
            self.raw_depth = 1
            self._enter(node)
        elif tag not in VOID:
            self._enter(node)

    def handle_startendtag(self, tag, attrs):
        if not self.raw_depth:
            self._add(tag, attrs)

    def handle_endtag(self, tag):
        if self.raw_depth:
            if tag in RAW_TEXT and self.path[-1].tag == tag:
                self.raw_depth = 0
                self._close(tag)
            return
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data):
        if not self.raw_depth:
            self.path[-1].children.append(data)


def parse_html(markup: str) -> Node:
    builder = _Builder()
    builder.feed(markup)
    builder.close()
    return builder.root


def class_is(value: str):
    """The class attribute equals ``value`` exactly (a multi-class filter)."""
    return lambda n: n.attrs.get("class") == value


def has_class(value: str):
    """``value`` is one of the element's classes."""
    return lambda n: value in n.attrs.get("class", "").split()


def child_path(root: Node, steps: list[tuple[str, int | None]]) -> list[Node]:
    """Elements matched by an XPath-like child path such as ``/html/body/div[9]``.

    Each step is (tag, 1-based index among same-tag children, or None for all of them).
    """
    current = [root]
    for tag, index in steps:
        nxt: list[Node] = []
        for node in current:
            same = [c for c in node.elements() if c.tag == tag]
            if index is None:
                nxt.extend(same)
            elif 0 < index <= len(same):
                nxt.append(same[index - 1])
        current = nxt
    return current


def parse_path(path: str) -> list[tuple[str, int | None]]:
    """``/html/body/div[9]/section`` -> [("html", None), ("body", None), ("div", 9), ...]."""
    steps = []
    for part in path.strip("/").split("/"):
        if "[" in part:
            tag, rest = part.split("[", 1)
            steps.append((tag, int(rest.rstrip("]"))))
        else:
            steps.append((part, None))
    return steps
