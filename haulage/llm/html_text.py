"""The main text of web pages, found by composite text density.

Every element's density is its characters per tag, lowered by the share of them that are
links. The element whose children's densities have the largest sum holds the main text.
Elements beside the way from the body to it are text too if they are at least as dense as
the thinnest element on that way, which keeps articles that come in several parts.
Elements that are never text, by tag or by what their class or id calls them, do not count,
nor does anything in them. A class can also tell what stands beside the article in a wrapper
around both; what holds the article or main element is therefore not judged by its class.
Within an article, names often tell what its sections are about (``related-work``,
``share-price``). There, a name counts only if it says nothing else, or if most of the
element's text is links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without text of the page, or with text that is not the article's.
SKIPPED = frozenset("script style noscript template head title nav footer aside form button select textarea "
                    "iframe svg canvas object dialog menu".split())
#: Words of a class, id or role that name what surrounds an article.
SURROUNDS = frozenset("ad ads advert adverts advertisement advertising sponsored promo banner comment comments disqus "
                      "cookie cookies consent notice notices nav navbar navigation menu breadcrumb breadcrumbs "
                      "sidebar aside footer header masthead related share sharing social newsletter subscribe "
                      "popup modal search login widget pagination".split())
#: Of these, words that an article may well be about.
TOPICS = frozenset("banner header login menu modal notice notices related search share sharing social subscribe".split())
#: Words that say nothing about what an element holds.
LAYOUT = frozenset("area articles bar block bottom box button buttons card cards column container content count form global "
                   "group icon icons inline inner item items left link links list main message outer page panel posts "
                   "primary right row secondary section site slot stories text thread tools top unit wrap wrapper zone".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element that is named by a topic is short if it surrounds an article.
SHORT = 240
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Which open elements a new one ends.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}


class Node:
    __slots__ = ("tag", "parts", "parent", "skipped", "named", "hint", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, hint: str = ""):
        self.tag, self.parent, self.skipped, self.hint, self.named = tag, parent, skipped, hint, False
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _hint(tag: str, attrs: list) -> str:
    """What an element's names tell: that it is of the ``surroundings``, that it is or that the
    article has such a ``topic``, that it has to do with them in ``part``, or nothing."""
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
    found = set()
    for name in names.split() if tag not in HEADINGS else ():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        telling = words & SURROUNDS
        if telling:
            found.add("part" if words - SURROUNDS - LAYOUT else "topic" if telling <= TOPICS else "surroundings")
    return next((hint for hint in ("surroundings", "topic", "part") if hint in found), "")


class Page(HTMLParser):
    """A page as a tree, with the end tags that authors leave out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None, False)
        self.nodes = [self.root]  # parents before their children
        self.feed(html)
        self.close()
        self._skip_surroundings()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._end("p" if tag not in ENDS else None, *ENDS.get(tag, ()))
        skipped = (self.at.skipped or tag in SKIPPED or tag == "header" and not self._inside("article", "main")
                   or any(name == "hidden" for name, _ in attrs))
        node = Node(tag, self.at, skipped, _hint(tag, attrs))
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _judge_names(self) -> None:
        """Decide which elements their names tell to be surroundings."""
        marked = any(node.tag in ("article", "main") for node in self.nodes)
        within: set[int] = set()
        for node in self.nodes:
            if node.tag in ("article", "main") or id(node.parent) in within:
                within.add(id(node))
        text: dict[int, tuple[int, int]] = {}  # characters of each element, and those in links
        for node in reversed(self.nodes):
            chars = links = 0
            for part in node.parts:
                if isinstance(part, str):
                    chars += len(" ".join(part.split()))
                elif not part.skipped:
                    chars, links = chars + text[id(part)][0], links + text[id(part)][1]
            text[id(node)] = chars, chars if node.tag == "a" else links
            node.named = (node.hint == "surroundings" or node.hint != "" and (
                marked and id(node) not in within or 2 * links > chars or node.hint == "topic" and chars <= SHORT))

    def _skip_surroundings(self) -> None:
        """Skip what is named as surrounding the article, with all that it holds."""
        self._judge_names()
        for tag in ("main", "article"):
            found = [node for node in self.nodes if node.tag == tag and not node.skipped and not node.named]
            if found and all(any(above.named for above in _way_up(node)) for node in found):
                # comments can be article elements too: of several, only one that outweighs the rest is the article
                held = {id(node): _characters(node) for node in found}
                longest = max(found, key=lambda node: held[id(node)])
                if len(found) == 1 or held[id(longest)] > _characters(self.root, named=False):
                    for above in _way_up(longest):
                        above.named = False
        for node in self.nodes[1:]:
            node.skipped = node.skipped or node.named or node.parent.skipped

    def _inside(self, *tags: str) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def _end(self, *tags: str | None) -> None:
        """Close an open element of these tags, unless a container stands in between."""
        node = self.at
        while node.parent and (node.tag in INLINE or node.tag in tags):
            if node.tag in tags and not (node.parent.tag in tags):
                self.at = node.parent
                return
            node = node.parent


def _way_up(node: Node) -> Iterator[Node]:
    """The elements around one, from the inside out."""
    while node.parent:
        node = node.parent
        yield node


def _characters(top: Node, named: bool = True) -> int:
    """Characters of text in an element, with or without those in elements named as surroundings."""
    total, stack = 0, [top]
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, str):
                total += len(" ".join(part.split()))
            elif not part.skipped and (named or not part.named):
                stack.append(part)
    return total


def _measure(page: Page) -> None:
    for node in reversed(page.nodes):
        if node.skipped:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(" ".join(part.split()))
            elif not part.skipped:
                node.chars += part.chars
                node.tags += part.tags + (part.tag == "a" or part.tag not in INLINE and part.tag not in VOID)
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body = page.root
    for node in page.nodes:
        if node.skipped or not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars
                        + body.link_chars / max(1, body.chars) * node.chars + math.e)
        node.density = node.chars / tags * max(0.0, math.log(node.chars * tags / (links * link_tags) + 1)) / base


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, joined by one space, white space folded.
    Null, empty and textless pages give an empty text."""
    page = Page(html or "")
    _measure(page)
    sums = []
    for n, node in enumerate(page.nodes):
        if not node.skipped and node.tag not in INLINE:
            blocks = [part.density for part in node.parts if isinstance(part, Node) and part.tag not in INLINE and part.chars]
            sums.append((sum(blocks) if blocks else node.density, -n, node))  # of equals, the outermost
    best = max(sums, key=lambda x: x[:2])[2]
    way = [best, *_way_up(best)]
    least, on_way = min(node.density for node in way), set(map(id, way))
    out: list[str] = []

    def write(node: Node, whole: bool) -> None:
        stack = [iter([node])]
        closing = [""]
        while stack:
            part = next(stack[-1], None)
            if part is None:
                stack.pop()
                out.append(closing.pop())
            elif isinstance(part, str):
                out.append(part)
            elif not part.skipped and (whole or id(part) in on_way or part.density >= least or _within(part, best)):
                gap = "" if part.tag in INLINE else " "
                out.append(gap)
                stack.append(iter(part.parts))
                closing.append(gap)

    write(page.root, best is page.root)
    return " ".join("".join(out).split())


def _within(node: Node, other: Node) -> bool:
    while node and node is not other:
        node = node.parent
    return node is not None


def extract_pages(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """The pages with their main text in ``out_col``; an input column of that name is replaced."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn(out_col, extract(html_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
