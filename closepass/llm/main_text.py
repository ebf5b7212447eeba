"""Extracting the main text of web pages by tag-path ratios.

The text blocks of a page are grouped by the path of tags that leads to them. Paths of an article
carry long blocks with much punctuation and few links; paths of menus and the like don't. Both
ratios are smoothed along the path, fused and compared with a threshold. The part of the page
that holds the paths above it is the article, with its headings, lists and captions, and with headings that
stand directly before it. An `article` or `main` element around these paths is kept whole, but for menus and the like in it.

Elements and paths are nodes that know their parent, so time grows with the page, however deeply it is nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from closepass.sources.tables import read_table

#: Paths scoring at least this share of the page's best path belong to the article.
THRESHOLD = 0.3

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements of HTML by what they do to the text around them.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr".split()
)
#: What an opening tag closes first, and what bounds the search for it.
CLOSES = {
    "p": ({"p"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, set()),
}
CLOSES |= {
    tag: CLOSES["p"]
    for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()
}

# Parts of a page outside its main text, by element and by words in class, id or role. One that holds the
# page's article, or most of its plain text, is a wrapper and doesn't count as such.
OTHER_TAGS = set("head nav footer aside form button dialog menu".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that are no wrappers of a page, however much of its text they hold.
NO_WRAPPERS = OTHER_TAGS - {"form"}
ARTICLES = ("article", "main")
OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs cookie cookies consent notice footer comment comments respond disqus replies share "
    "sharing social related newsletter subscribe signup popup modal overlay widget toolbar pagination pager login search "
    "complementary contentinfo dialog alert".split()
)


class Element(NamedTuple):
    tag: str
    #: Nodes of its tag path and of the innermost element around or at it that looks like outside the main text.
    path: int
    other: int
    linked: bool
    #: The same for the outermost article around or at it; None without one.
    article: int | None


class Block(NamedTuple):
    path: int
    text: str
    linked: int


class Piece(NamedTuple):
    text: str
    linked: bool
    other: int


class Tree:
    """Nodes with a label and a parent. Node 0 is the root; a node's number is higher than its parent's."""

    def __init__(self) -> None:
        self.parent, self.depth, self.label = [0], [0], [""]
        self.known: dict[tuple[int, str], int] = {}

    def add(self, parent: int, label: str) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.label.append(label)
        return len(self.parent) - 1

    def below(self, parent: int, label: str) -> int:
        """The one node with this label below `parent`."""
        key = (parent, label)
        if key not in self.known:
            self.known[key] = self.add(parent, label)
        return self.known[key]

    def sums(self, values: dict[int, int]) -> list[int]:
        """Sum of the values of each node and all below it."""
        total = [values.get(node, 0) for node in range(len(self.parent))]
        for node in range(len(total) - 1, 0, -1):
            total[self.parent[node]] += total[node]
        return total

    def tag(self, node: int) -> str:
        return self.label[node].partition(".")[0]


def opened(tag: str, attributes: str, parent: Element, paths: Tree, others: Tree) -> Element:
    """An element below `parent`."""
    names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes))
    words = set(re.split(r"[^a-z]+", names.lower()))
    header = parent.article is None and (tag == "header" or "header" in words)
    is_other = tag in OTHER_TAGS or header or (tag not in ("html", "body", "main") and bool(words & OTHER_NAMES))
    other = others.add(parent.other, tag) if is_other else parent.other
    article = other if parent.article is None and tag in ARTICLES else parent.article
    path = parent.path if tag in INLINE else paths.below(parent.path, f"{tag}.{names}" if names else tag)
    return Element(tag, path, other, parent.linked or tag == "a", article)


def outside(pieces: list[Piece], articles: set[int], others: Tree) -> list[bool]:
    """Whether each node of `others` lies outside the main text.

    Wrappers don't: elements that look like it but hold the main text. These are the ones around the articles that have fewest
    of them around (comments can be articles too, further in). Without articles, those that hold most of the page's plain text."""
    wrappers = set()
    if articles:
        fewest = min(others.depth[node] for node in articles)
        for node in (node for node in articles if others.depth[node] == fewest):
            while others.depth[node] and node not in wrappers:
                wrappers.add(node)
                node = others.parent[node]
    else:
        plain: Counter[int] = Counter()
        for piece in pieces:
            plain[piece.other] += 0 if piece.linked else len(piece.text.strip())
        held = others.sums(plain)
        wrappers = {node for node, n in enumerate(held) if node and 2 * n > held[0] and others.label[node] not in NO_WRAPPERS}
    found = [False]
    for node in range(1, len(others.parent)):
        found.append(found[others.parent[node]] or node not in wrappers)
    return found


def text_blocks(page: str) -> tuple[list[Block], Tree]:
    """Blocks of text outside menus and the like, in page order, and their tag paths."""
    paths, others = Tree(), Tree()
    stack = [Element("", 0, 0, False, None)]
    is_open: Counter[str] = Counter()
    found: list[tuple[int, list[Piece]]] = []
    pieces: list[Piece] = []
    path = 0
    articles: set[int] = set()

    def flush() -> None:
        nonlocal pieces
        if pieces:
            found.append((path, pieces))
            pieces = []

    def add(text: str) -> None:
        nonlocal path
        if text:
            inner = stack[-1]
            if not pieces:
                path = inner.path
            pieces.append(Piece(text, inner.linked, inner.other))
            if inner.article is not None and text.strip():
                articles.add(inner.article)

    def close(depth: int) -> None:
        is_open.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if token["end"]:
            if is_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        else:
            closed, bounds = CLOSES.get(tag, (set(), set()))
            for i in range(len(stack) - 1, 0, -1) if any(is_open[t] for t in closed) else ():
                if stack[i].tag in closed:
                    close(i)
                    break
                if stack[i].tag in bounds or (not bounds and stack[i].tag not in INLINE):
                    break
            if tag not in VOID and not token["attributes"].endswith("/"):
                stack.append(opened(tag, token["attributes"], stack[-1], paths, others))
                is_open[tag] += 1
    add(page[at:])
    flush()
    left_out = outside([piece for _, block in found for piece in block], articles, others)
    blocks = []
    for path, block in found:
        kept = [piece for piece in block if not left_out[piece.other]]
        text = " ".join("".join(html.unescape(piece.text) for piece in kept).split())
        if text:
            blocks.append(Block(path, text, sum(len(piece.text) for piece in kept if piece.linked)))
    return blocks, paths


def path_scores(blocks: list[Block], paths: Tree) -> dict[int, float]:
    """Fused ratio of each path: characters and punctuation marks per block, less linked text,
    each averaged with the ratio of everything directly below the parent."""
    totals: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in blocks:
        plain = max(len(block.text) - block.linked, 0)
        marks = len(re.findall(r"[.,;:!?…。、，！？]", block.text)) * plain / len(block.text)
        for key in (("at", block.path), ("below", paths.parent[block.path])):
            for i, value in enumerate((plain, marks, 1)):
                totals[key][i] += value

    def ratio(path: int, i: int) -> float:
        own, parent = totals["at", path], totals["below", paths.parent[path]]
        return (own[i] / own[2] + parent[i] / parent[2]) / 2

    return {path: (ratio(path, 0) * (1 + ratio(path, 1))) ** 0.5 for path in {b.path for b in blocks}}


def main_part(chosen: list[int], paths: Tree) -> int:
    """The deepest article around all chosen paths, or else the deepest element around the blocks they lead to."""
    held = paths.sums(dict.fromkeys(chosen, 1))
    shared = max((node for node, n in enumerate(held) if n == len(chosen)), key=paths.depth.__getitem__)
    node = shared
    while node and paths.tag(node) not in ARTICLES:
        node = paths.parent[node]
    return node or (paths.parent[shared] if shared in chosen else shared)


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by one space, white space inside them made one."""
    blocks, paths = text_blocks(page or "")
    if not blocks:
        return ""
    scores = path_scores(blocks, paths)
    least = THRESHOLD * max(scores.values())
    part = main_part([path for path, score in scores.items() if score >= least], paths)
    inside = [part == 0]
    for node in range(1, len(paths.parent)):
        inside.append(node == part or inside[paths.parent[node]])
    first = next(i for i, block in enumerate(blocks) if inside[block.path])
    while first and paths.tag(blocks[first - 1].path) in HEADINGS:
        first -= 1
        inside[blocks[first].path] = True
    return " ".join(b.text for b in blocks[first:] if inside[b.path])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text, n_chars` for each row of `pages` (`page_id, url, html`).

    Null and empty pages, and those without text outside menus and the like, give an empty text.
    Repeated rows and null ids are kept. Other columns are ignored.
    """
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.select("page_id", "url", "html").mapInPandas(_texts, schema).selectExpr("*", "cast(length(text) as long) as n_chars")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))
