"""The main text of web pages, chosen by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stand within a line of text; every other one starts a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the page's own text, and those of them that may stand within a sentence.
DROPPED_INLINE = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea video".split()
)
DROPPED = DROPPED_INLINE | frozenset("aside dialog footer head header menu nav title".split())
# Words in a class, id or role of what readers say on a page, however long it is.
OTHERS = frozenset("comment comments disqus replies".split())
# Words in a class, id or role that mark what surrounds the main text.
FURNITURE = OTHERS | frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that say only where or how such a part stands, as in `site-header`.
PLACES = frozenset(
    "area bar block bottom box container global inner left list main page primary right secondary "
    "section site slot top wrap wrapper".split()
)
# An element whose start ends an open one: <li> ends <li>, and so on.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# An element that keeps such an end from reaching further out.
HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}
_WORDS = re.compile(r"[a-z]+")


def furniture_words(named: str) -> set[str]:
    """The words of those names that mean furniture as a whole: `site-header`
    does, but `has-sidebar` or `category-social-media` says something else."""
    names = [set(_WORDS.findall(name)) for name in named.split()]
    return {word for name in names if name <= FURNITURE | PLACES for word in name & FURNITURE}


class Node:
    """A block element with its text and the counts of everything inside it."""

    __slots__ = ("parent", "tag", "children", "chars", "tags", "link_chars", "link_tags", "density", "total", "first", "last", "doubtful", "others")

    def __init__(self, parent: Node | None, tag: str, first: int, doubtful: bool = False, others: bool = False) -> None:
        self.parent, self.tag, self.first, self.last = parent, tag, first, first
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.doubtful = doubtful  # a form, or named like furniture
        self.others = others  # named like readers' comments


class PageTree(HTMLParser):
    """Blocks of text in page order, and the tree of block elements they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = Node(None, "body", 0)
        self.nodes = [self.body]
        self.open: list[tuple[str, Node | None]] = []
        self.n_open: Counter[str] = Counter()
        self.at = self.body
        self.blocks: list[str] = []
        self.pieces: list[str] = []
        self.links = 0
        self.dropped = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(text)
        self.pieces.clear()

    def push(self, tag: str, node: Node | None) -> None:
        self.open.append((tag, node))
        self.n_open[tag] += 1

    def close_top(self) -> None:
        tag, node = self.open.pop()
        self.n_open[tag] -= 1
        self.links -= tag == "a"
        if node is self.at:
            self.end_block()
            node.last = len(self.blocks)
            self.at = node.parent
        elif node is None and self.dropped:
            self.dropped -= 1

    def close_to(self, names: set[str], stop: set[str] | None = None) -> None:
        """Close the innermost open element among `names`, and all inside it."""
        if not any(self.n_open[name] for name in names):
            return
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in names:
                while len(self.open) > i:
                    self.close_top()
                return
            if stop and tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropped:
            if tag not in VOID:
                self.push(tag, None)
                self.dropped += 1
            return
        if tag in ("html", "body"):
            return
        if tag in VOID:
            self.at.tags += 1
            if tag != "wbr":
                self.pieces.append(" ")
            if tag == "hr":
                self.end_block()
            return
        if tag in INLINE:
            self.at.tags += 1
            self.push(tag, self.body)
            if tag == "a":
                self.at.link_tags += 1
                self.links += 1
            return
        if tag in DROPPED_INLINE:
            self.push(tag, None)
            self.dropped = 1
            return
        self.close_to({"p"}, {"table", "blockquote", "div", "li"} if tag != "p" else {"table"})
        if tag in ENDS:
            self.close_to(ENDS[tag], HOLDS[tag])
        self.end_block()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        marks = furniture_words(named) if named else set()
        if tag in DROPPED and not (tag == "header" and self.n_open["article"]):
            self.push(tag, None)
            self.dropped = 1
            return
        node = Node(self.at, tag, len(self.blocks), tag == "form" or bool(marks), bool(marks & OTHERS))
        self.at.children.append(node)
        self.nodes.append(node)
        self.push(tag, node)
        self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.close_to({tag})

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.close_to({tag})

    def handle_data(self, data: str) -> None:
        if self.dropped:
            return
        self.pieces.append(data)
        n = len(data) - data.count(" ")
        self.at.chars += n
        if self.links:
            self.at.link_chars += n

    def finish(self) -> None:
        if self.rawdata.startswith("<!"):  # a comment without an end goes on to the end of the page
            self.rawdata = ""
        self.close()
        while self.open:
            self.close_top()
        self.end_block()
        self.body.last = len(self.blocks)


def drop_furniture(tree: PageTree) -> None:
    """Take forms, furniture and readers' comments out of the tree, and their blocks.

    A form or furniture that holds most of the page's other text stays, and so does everything if nothing else
    has text: there the densities tell what is content.
    """
    if not any(node.doubtful for node in tree.nodes):
        return
    sizes = {id(node): node.chars for node in tree.nodes}
    for node in reversed(tree.nodes[1:]):
        if not node.others:
            sizes[id(node.parent)] += sizes[id(node)]
    most, gone = sizes[id(tree.body)] / 2, set()
    blocks = tree.blocks.copy()
    for node in tree.nodes[1:]:
        inside = id(node.parent) in gone
        if inside or node.others or (node.doubtful and sizes[id(node)] <= most):
            gone.add(id(node))
            if not inside:
                blocks[node.first : node.last] = [""] * (node.last - node.first)
    if not any(blocks):
        return
    tree.blocks = blocks
    kept = [node for node in tree.nodes if id(node) not in gone]
    for node in kept:
        node.children = [child for child in node.children if id(child) not in gone]
    tree.nodes = kept


def composite_density(node: Node, body: Node) -> float:
    """Characters per tag, lowered for text that is mostly links."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, node.tags or 1
    links, link_tags = node.link_chars or 1, node.link_tags or 1
    base = log(chars / max(1, chars - node.link_chars) * node.link_chars + body.link_chars / body.chars * chars + e)
    return chars / tags * log(max(chars / links * tags / link_tags, 1.0)) / base if base > 1 or node.link_chars else chars / tags


def main_blocks(tree: PageTree) -> list[str]:
    """The blocks of the page's content.

    Every node gets a composite density; the densities of its children add up
    to its sum. The node with the largest sum is content, and the least density
    on its path to the body is the threshold: wherever a node outside it is as
    dense, the subtree with the largest sum inside that node is content too. A
    node chosen inside an article stands for the whole article.
    """
    body = tree.body
    for node in tree.nodes:  # a node's own text counts like a child
        node.total = node.chars / (node.tags or 1)
    for node in reversed(tree.nodes[1:]):
        node.parent.tags += node.tags + 1
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.link_tags += node.link_tags
    if not body.chars:
        return [text for text in tree.blocks if text]
    for node in tree.nodes:
        node.density = composite_density(node, body)
        if node.parent:
            node.parent.total += node.density
    # For each node, the node with the largest sum in its subtree.
    best = {id(node): node for node in tree.nodes}
    for node in reversed(tree.nodes[1:]):
        if best[id(node)].total > best[id(node.parent)].total:
            best[id(node.parent)] = best[id(node)]
    chosen = best[id(body)]
    threshold, up = body.density, chosen
    while up:
        threshold, up = min(threshold, up.density), up.parent
    articles: dict[int, Node] = {}  # the outermost article around each node
    for node in tree.nodes:
        outer = articles.get(id(node.parent)) or (node if node.tag in ("article", "main") else None)
        if outer:
            articles[id(node)] = outer
    edges = [0] * (len(tree.blocks) + 1)
    waiting = [body]
    while waiting:
        node = waiting.pop()
        if node.density < threshold:
            continue
        found = articles.get(id(best[id(node)]), best[id(node)])
        edges[found.first] += 1
        edges[found.last] -= 1
        if found is not node:
            waiting += node.children
    return [text for text, depth in zip(tree.blocks, accumulate(edges)) if depth and text]


def main_text(html: str) -> str:
    """The page's main text, blocks joined by an empty line. A tag cut off at the
    end of the page is not text."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match("[a-zA-Z/!]", html[last + 1 : last + 2]):
        html = html[:last]
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    drop_furniture(tree)
    return "\n\n".join(main_blocks(tree))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of every page in the column `main_text`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, but not a form or named container around
    most of the page's text; character references are decoded, and white space
    inside a block becomes one space. A null, empty or text-free
    page gives an empty text, an empty table no rows. Repeated rows are kept, and a very long page is
    read whole, in time that grows with its length. Other columns pass through, whatever their names,
    except an earlier `main_text`, which is replaced.
    """

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(extracted, "string")(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(pages: DataFrame) -> DataFrame:
    """Each page's id, address, main text and its number of characters."""
    texts = extract_main_text(pages.select("page_id", "url", "html"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
