"""HTML pages as a tree of blocks with features for each node.

Only elements that start a new block become nodes; markup inside a block is
counted but does not split its text. Each stretch of text is a leaf. Parents
come before their children in every list.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

HEADINGS = {f"h{i}" for i in range(1, 7)}
BLOCKS = HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements whose content is never page text.
SILENT = {"applet", "audio", "button", "canvas", "datalist", "head", "iframe", "math", "noscript", "object", "script",
          "select", "style", "svg", "template", "textarea", "title", "video"}
# The only elements that may stand in a page's head; anything else ends it, as browsers do.
HEAD_CONTENT = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style",
                "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag closes an open element of these kinds, as browsers do.
CLOSES = {**{tag: {"p"} for tag in BLOCKS}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
          "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# The only elements that a slash in their start tag closes.
FOREIGN = {"svg", "math"}

# Words in class, id and role attributes that speak for article text or against it.
CONTENT_WORDS = {"article", "articlebody", "blog", "body", "content", "entry", "main", "page", "post", "story", "text"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "bar", "breadcrumb", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "discussion", "disqus", "foot", "footer", "form", "gdpr", "header", "legal",
    "links", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "reader", "recommended", "related", "replies", "reply", "responses", "search", "share", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "top", "topbar", "widget"}

FEATURES = (
    "text_leaf", "chars", "tags", "density", "link_share", "depth", "siblings", "sibling_place", "parent_share",
    "page_place", "punctuation", "block_chars", "content_words", "furniture_words", "content_above",
    "furniture_above", "heading", "paragraph", "list", "table", "article", "furniture_tag", "form", "same_siblings",
    "sibling_chars")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_FURNITURE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog"}


class PageTree(HTMLParser):
    """Parse a page into parallel lists, one entry per node; node 0 is the root."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words = ["#root"], [-1], [frozenset()]
        self.tags, self.link_chars, self.attributes = [0], [0], [{}]
        self.pieces: list[list[str]] = [[]]
        self.open: list[tuple[str, int]] = [("#root", 0)]
        # Depths of the open blocks, and of the open elements of each kind, so that no tag searches all open ones.
        self.blocks: list[int] = []
        self.depths: dict[str, list[int]] = {}
        self.silent, self.links = 0, 0
        self.leaf: int | None = None
        self.feed(html)
        self.close()
        self.text = [" ".join("".join(p).split()) for p in self.pieces]

    def _node(self, tag: str, attributes: dict[str, str | None]) -> int:
        self.leaf = None
        words = {w.lower() for key in ("class", "id", "role") for w in _ATTRIBUTE_WORD.findall(attributes.get(key) or "")}
        for column, value in ((self.tag, tag), (self.parent, self.open[-1][1]), (self.words, words), (self.pieces, []),
                              (self.tags, 0), (self.link_chars, 0), (self.attributes, attributes)):
            column.append(value)
        return len(self.tag) - 1

    def _pop(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.depths[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
                self.leaf = None
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self._pop(len(self.open) - 1)
        closes = CLOSES.get(tag, ())
        while self.blocks and self.open[self.blocks[-1]][0] in closes:
            self._pop(self.blocks[-1])
        if self.silent == 0 and tag in BLOCKS:
            node = self._node(tag, dict(attrs))
        else:
            node = self.open[-1][1]
            self.tags[node] += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            if tag in BLOCKS:
                self.blocks.append(len(self.open))
            self.open.append((tag, node))
            self.silent += tag in SILENT
            self.links += tag == "a"
        elif tag in BLOCKS:
            self.leaf = None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self._pop(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        depth = self.depths[tag][-1] if self.depths.get(tag) else 0
        # Markup inside a block does not close the block.
        if depth and (tag in BLOCKS or tag in SILENT or not self.blocks or self.blocks[-1] < depth):
            self._pop(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._pop(len(self.open) - 1)
        if self.silent or (self.leaf is None and not data.strip()):
            return
        if self.leaf is None:
            self.leaf = self._leaf()
        self.pieces[self.leaf].append(data)
        if self.links:
            self.link_chars[self.leaf] += len(data)

    def _leaf(self) -> int:
        return self._node("#text", {})


def node_features(tree: PageTree) -> list[list[float]]:
    """One row of ``FEATURES`` for each node of a page."""
    n = len(tree.tag)
    chars = [len(t) for t in tree.text]
    marks = [sum(map(t.count, ".,;!?")) if t else 0 for t in tree.text]
    tags, links, leaves = [1 + t for t in tree.tags], list(tree.link_chars), [int(t == "#text") for t in tree.tag]
    children: list[list[int]] = [[] for _ in range(n)]
    before, seen = [0] * n, 0
    for i in range(n):
        before[i] = seen
        seen += chars[i]
        if i:
            children[tree.parent[i]].append(i)
    for i in range(n - 1, 0, -1):
        for column in (chars, marks, tags, links, leaves):
            column[tree.parent[i]] += column[i]
    depth, content, furniture = [0] * n, [0] * n, [0] * n
    rows = [[0.0] * len(FEATURES) for _ in range(n)]
    for i in range(n):
        tag, up = tree.tag[i], max(tree.parent[i], 0)
        good, bad = len(tree.words[i] & CONTENT_WORDS), len(tree.words[i] & FURNITURE_WORDS)
        above = content[up], furniture[up]
        depth[i] = depth[up] + 1
        content[i] = above[0] + good + (tag in ("article", "main"))
        furniture[i] = above[1] + bad + (tag in _FURNITURE_TAGS)
        own = children[up] if i else [0]
        size = chars[i]
        rows[i] = [
            float(tag == "#text"), math.log1p(size), math.log(tags[i]), math.log1p(size / tags[i]),
            links[i] / size if size else 0.0, float(depth[i]), math.log(len(own)), 0.0, size / (chars[up] or 1),
            before[i] / (seen or 1), 100 * marks[i] / (size + 10), math.log1p(size / max(leaves[i], 1)), float(good),
            float(bad), float(above[0]), float(above[1]), float(tag in HEADINGS), float(tag in ("p", "blockquote", "pre")),
            float(tag in ("ul", "ol", "li", "dl", "dt", "dd")), float(tag in ("table", "tbody", "tr", "td", "th")),
            float(tag in ("article", "main")), float(tag in _FURNITURE_TAGS), float(tag in ("form", "fieldset")), 0.0, 0.0]
    place, same, mean = (FEATURES.index(f) for f in ("sibling_place", "same_siblings", "sibling_chars"))
    for own in children:
        kinds: dict[str, int] = {}
        for i in own:
            kinds[tree.tag[i]] = kinds.get(tree.tag[i], 0) + 1
        typical = math.log1p(sum(chars[i] for i in own) / len(own)) if own else 0.0
        for at, i in enumerate(own):
            rows[i][place], rows[i][same], rows[i][mean] = at / len(own), kinds[tree.tag[i]] / len(own), typical
    return rows
