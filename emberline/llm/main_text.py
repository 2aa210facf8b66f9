"""Main text of web pages, from containers that the pages of a host agree on.

Pages of one host share a layout. Every page scores its own containers and votes
for the path of the best one, a chain of tags and generalised classes. Spark
counts the votes of each host, and every page is then read again with the paths
that won. A page with little text of its own is so read as its host's others are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.url_filter import host_and_path
from emberline.session import new_run_dir, written

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
DROPPED = RAW | set("nav header footer aside form head noscript template svg math canvas audio video object button select "
                    "dialog menu".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot caption pre blockquote figcaption br hr ul ol dl "
             "table figure".split()) | INLINE
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
NOT_MAIN = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav "
               "navbar navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice notices "
               "alert popup modal newsletter subscribe signup login comment comments disqus replies respond share sharing "
               "social related recommended widget toolbar pagination contentinfo complementary search".split())
COMMENTS = set("comment comments disqus replies respond".split())  # may outgrow the article, unlike the others
UNSURE = {"has", "with", "no", "without"}  # "has-sidebar" names a layout, not a sidebar
ENOUGH = 0.7  # share of a page's text that marks a container as part of the main text


class Element(NamedTuple):
    """An open element. ``node`` is its container, ``mark`` the latest element around it whose classes speak against it."""

    tag: str
    node: int = 0
    dropped: bool = False
    mark: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, in pieces of (mark, text, whether linked)."""

    node: int
    headline: bool
    article: bool
    parts: list[tuple[int, str, bool]] = field(default_factory=list)
    text: str = ""
    size: int = 0


def _describe(tag: str, attributes: str) -> tuple[str, set[str]]:
    """Generalised name of an element, digits left out, and the words in its classes that mark it as not main text."""
    names = [word for _, value in ATTRIBUTE.findall(attributes) for word in re.findall(r"[a-z0-9_-]+", value.lower())]
    parts = [set(re.split(r"[-_0-9]+", name)) for name in names]
    marks = set().union(*(NOT_MAIN & words for words in parts if not UNSURE & words))
    first = re.sub(r"\d+", "", names[0]) if names else ""
    return f"{tag}.{first}" if first else tag, marks


class Page:
    """Containers and text blocks of a page, without menus, notices, forms, scripts and other dropped elements.

    Containers of equal path are one node of a tree; node 0 stands for the page, and
    parents come before their children. An element whose classes speak against it
    stays all the same if it holds most of the page's unlinked text and all of its
    headlines and articles, unless its classes speak of comments. Reading takes time
    in proportion to the page, however deep it nests.
    """

    def __init__(self, page: str | None):
        self.parents, self.names = [0], [""]
        self.children: dict[tuple[int, str], int] = {}
        self.around = [0]  # for each mark the one around it; 0 is none
        blocks = [b for b in self._read(page or "") if b.parts]
        lost = self._lost_marks(blocks)
        self.blocks = []
        for block in blocks:
            parts = [(text, linked) for mark, text, linked in block.parts if not lost[mark]]
            block.text = " ".join(html.unescape("".join(text for text, _ in parts)).split())
            block.size = max(0, len(block.text) - 2 * sum(len(text) for text, linked in parts if linked))
            if block.text:
                self.blocks.append(block)

    def _lost_marks(self, blocks: list[Block]) -> list[bool]:
        """For each mark whether the text under it is dropped. Without headlines or articles a mark has to hold nearly all text."""
        held, central = [0] * len(self.around), [0] * len(self.around)
        for block in blocks:
            for mark, text, linked in block.parts:
                size = 0 if linked else len(text.strip())
                held[mark] += size
                central[mark] += size * (block.headline or block.article)
        for mark in range(len(held) - 1, 0, -1):
            held[self.around[mark]] += held[mark]
            central[self.around[mark]] += central[mark]
        lost, share = [False] * len(held), 0.5 if central[0] else 0.9
        for mark in range(1, len(held)):
            lost[mark] = lost[self.around[mark]] or held[mark] <= share * held[0] or central[mark] < central[0]
        return lost

    def _node(self, parent: int, name: str) -> int:
        node = self.children.setdefault((parent, name), len(self.names))
        if node == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
        return node

    def _read(self, page: str) -> Iterator[Block]:
        stack, opened, at, end = [Element("")], Counter(), 0, page.rfind(">") + 1
        block = Block(0, False, False)
        while match := MARKUP.search(page, at, end):
            top = stack[-1]
            if not top.dropped and match.start() > at:
                block.parts.append((top.mark, page[at:match.start()], any(e.tag == "a" for e in stack[-3:])))
            at = match.end()
            closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
            if not tag:
                continue
            if tag not in INLINE:
                yield block
                block = None
            if closing:
                while opened[tag]:
                    gone = stack.pop().tag
                    opened[gone] -= 1
                    if gone == tag:
                        break
            elif tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            elif tag not in VOID:
                while tag in CLOSES and stack[-1].tag in CLOSES[tag] or tag not in INLINE and stack[-1].tag == "p":
                    opened[stack.pop().tag] -= 1
                stack.append(self._open(stack[-1], tag, attributes, opened["article"] > 0))
                opened[tag] += 1
            if block is None:
                block = Block(stack[-1].node, opened["h1"] > 0, opened["article"] + opened["main"] > 0)
        if at < len(page) and not stack[-1].dropped:
            block.parts.append((stack[-1].mark, page[at:], False))
        yield block

    def _open(self, top: Element, tag: str, attributes: str, in_article: bool) -> Element:
        name, marks = _describe(tag, attributes) if attributes else (tag, set())
        if tag in ("html", "body", "main", "article"):
            marks = set()
        dropped = top.dropped or tag in DROPPED and not (tag == "header" and in_article) or bool(marks & COMMENTS)
        mark = top.mark
        if marks and not dropped:
            self.around.append(mark)
            mark = len(self.around) - 1
        return Element(tag, top.node if tag in LEAVES or dropped else self._node(top.node, name), dropped, mark)

    def summed(self, values: Iterator[tuple[int, int]]) -> list[int]:
        """For each node the total of the (node, value) pairs in it and in the nodes below."""
        totals = [0] * len(self.names)
        for node, value in values:
            totals[node] += value
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals

    def line(self, node: int) -> list[int]:
        """The nodes from below the page down to ``node``."""
        nodes = []
        while node:
            nodes.append(node)
            node = self.parents[node]
        return nodes[::-1]

    def find(self, path: str) -> int | None:
        """The node of a path, if the page has one with text."""
        node = 0
        for name in path.split(">")[1:]:
            node = self.children.get((node, name))
            if node is None:
                return None
        return node if self.summed((b.node, 1) for b in self.blocks)[node] else None

    def best_container(self) -> int | None:
        """The article around the deepest container with most of the page's unlinked text.

        An article may be split into a headline, a lead and a body with containers
        of their own. So the outermost article or main element is taken, without one
        the outermost container in the body, and in any case all headlines.
        """
        held = self.summed((b.node, b.size) for b in self.blocks)
        if not held[0]:
            return None
        deepest = 0
        for node in range(1, len(held)):  # a child with most of the text comes after its parent, and has no such sibling
            if held[node] >= ENOUGH * held[0] and self.parents[node] == deepest:
                deepest = node
        line = self.line(deepest)
        tags = [self.names[node].partition(".")[0] for node in line]
        whole = next((n for n, tag in zip(line, tags) if tag in ("article", "main")), None)
        if whole is None:
            whole = next((n for n, tag in zip(line, tags) if tag not in ("html", "body")), deepest)
        headlines = self.summed((b.node, 1) for b in self.blocks if b.headline)
        while headlines[whole] < headlines[0]:
            whole = self.parents[whole]
        return whole

    def text_in(self, node: int) -> str:
        """Text of all blocks in a container, joined by a space."""
        inside = [node == 0] * len(self.names)
        for n in range(1, len(inside)):
            inside[n] = n == node or inside[self.parents[n]]
        return " ".join(block.text for block in self.blocks if inside[block.node])


def best_path(page: str | None) -> str | None:
    """Path of the page's best container, names joined by ``>`` after an empty one for the page itself."""
    read = Page(page)
    best = read.best_container()
    return None if best is None else ">".join(["", *(read.names[node] for node in read.line(best))])


def extract(page: str | None, paths: list[str]) -> str:
    """Text of the first of ``paths`` that the page has, else of its own best container."""
    read = Page(page)
    chosen = next((node for path in paths if (node := read.find(path)) is not None), None)
    return read.text_in(chosen if chosen is not None else read.best_container() or 0)


def host_paths(pages: DataFrame, kept: int = 3) -> DataFrame:
    """host and its winning container paths, best first; ``pages`` has host and html.

    Votes are summed before they are shuffled, so a host with a third of all pages
    sends one row per task and path.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = [(host, best, 1) for host, page in zip(batch["host"], batch["html"]) if (best := best_path(page)) is not None]
            yield pd.DataFrame(votes, columns=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInPandas(vote, "host string, path string, votes long")
    ranked = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), F.desc(F.length("path")), "path"))
    return (votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).withColumn("place", ranked)
            .where(F.col("place") <= kept).groupBy("host")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "path"))), lambda p: p["path"]).alias("paths")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; the text is empty where there is none.

    Null html counts as empty, pages without a host share the empty host, repeated
    pages are read one by one, and an empty table gives an empty result. The winning paths are written first, so
    that Spark knows their size when it plans the join with the pages.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(page, [] if paths is None else list(paths)) for page, paths in zip(batch["html"], batch["paths"])]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    winners = written(host_paths(pages), new_run_dir(pages.sparkSession, "main-text"), "host-paths")
    return (pages.join(winners, "host", "left").select("page_id", "url", "html", "paths")
            .mapInPandas(read, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long")))
