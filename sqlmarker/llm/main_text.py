"""The main text of web pages, by a style tree of each site.

The pages of a host are laid over each other: elements that have the same path of
tags and class names are one node.  A node whose content or inner structure is
nearly the same on all pages belongs to the site and not to the page; its entropy
is low.  Such branches are cut from every page, inside marked articles, too, unless
something inside them is important; and so are those that their markup names as menus,
adverts, forms and the like.  Copies of a page count once.  Headings and labels, such as
"Ingredients", may recur on all pages: they stay with what they stand before.  If most of
what is left stands in marked articles, these are the main text; otherwise all of it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, written

# A node needs this many pages to be judged by its entropy.
LEAST_PAGES = 5
# Entropy of a node's contents over its pages, as a share of the most that is possible.
LEAST_IMPORTANCE = 0.3

# Elements whose content is never read.
SILENT = frozenset("script style noscript template head title svg iframe object canvas select button textarea datalist annotation annotation-xml".split())
# Elements that hold no part of an article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
MAIN = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output progress q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "annotation annotation-xml math mfrac mi mn mo mover mroot mrow ms mspace msqrt msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LABELS = HEADINGS | {"dt", "th", "caption", "figcaption"}
# Which open elements a new one ends, where the end tag may be left out.
ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table", "tr"})),
    **dict.fromkeys(["tr"], ({"tr", "td", "th"}, {"table"})),
}
# Words in class names, ids and roles that tell what an element is for.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead topbar cookie cookies consent notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login comment comments comentarios kommentare disqus respond replies reply "
    "share sharing social related recommended recommendations pagination pager search complementary contentinfo dialog "
    "widget toolbar skip".split()
)


class Node:
    __slots__ = ("tag", "path", "main", "cut", "named", "code", "size")

    def __init__(self, tag: str, path: str, main: bool, cut: bool, named: bool = False, code: bool = False):
        self.tag, self.path, self.main, self.cut, self.named, self.code = tag, path, main, cut, named, code
        self.size = 0  # characters of text inside


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the paths of the nodes around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("", "", False, False)]
        self.blocks: list[tuple[tuple[str, ...], bool, str]] = []
        self.named: list[tuple[Node, ...]] = []  # of each block, the nodes around that have a telling name
        self.marked: dict[Node, tuple[Node, ...]] = {}  # innermost articles, with the nodes around each
        self.line: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            paths = tuple(node.path for node in self.open[1:] if node.tag not in INLINE)
            self.blocks.append((paths, self.open[-1].main, text))
            self.named.append(tuple(node for node in self.open if node.named))
            for node in self.open:
                node.size += len(text)

    def kept_blocks(self) -> list[tuple[tuple[str, ...], bool, str]]:
        """The blocks that lie in no element named as boilerplate.

        A name such as "with-sidebar" may stand on a wrapper of the whole page.  So an
        element stays if it holds the longest article, or most of a page without one.
        """
        article = max(self.marked, key=lambda node: node.size, default=None)
        around = self.marked.get(article, ())
        whole = self.open[0].size

        def stays(node: Node) -> bool:
            return node in around or ((article is None or (article.tag != "article" and node.main)) and 2 * node.size > whole)

        return [block for block, named in zip(self.blocks, self.named, strict=True) if all(map(stays, named))]

    def close_to(self, depth: int) -> None:
        if any(node.tag not in INLINE for node in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self.line.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_paragraph()
            self.end_block()
        if tag in ENDS:
            ended, within = ENDS[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in within:
                    break
                if self.open[depth].tag in ended:
                    self.close_to(depth)
                    if tag != "tr":
                        break
        around = self.open[-1]
        given = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden", "aria-hidden")}
        # The id of a heading names its text, and classes inside code its syntax.
        telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        code = around.code or tag in ("pre", "code")
        names = set() if code else set(re.split(r"[^a-z]+", " ".join(given.get(name, "") for name in telling).lower()))
        marks = tag in MAIN or given.get("role") in ("main", "article")
        main = around.main or marks
        cut = around.cut or tag in SILENT or tag in ASIDE or "hidden" in given or given.get("aria-hidden") == "true"
        named = bool(names & BOILERPLATE) and tag not in ("html", "body")
        cut = cut or (tag == "header" and not around.main) or (named and tag in INLINE)
        style = f"{tag}.{given['class']}".replace("/", "|") if given.get("class") else tag
        node = Node(tag, f"{around.path}/{style}", main, cut, named, code)
        if marks and not cut:
            for outer in self.open:
                self.marked.pop(outer, None)
            self.marked[node] = tuple(self.open)
        self.open.append(node)

    def end_paragraph(self) -> None:
        """A new block ends an open paragraph and the inline elements left open in it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == "p":
                return self.close_to(depth)
            if self.open[depth].tag not in INLINE:
                return None

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self.close_to(depth)
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if not self.open[-1].cut:
            self.line.append(data)


def page_blocks(html: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """Paths of the nodes around, whether inside a marked article, and text of each block."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.close_to(1)
    reader.end_block()
    return reader.kept_blocks()


def node_contents(html: str) -> dict[str, int]:
    """A hash of the text inside each node of a page, by the node's path."""
    inside: dict[str, list[str]] = {}
    for paths, _, text in page_blocks(html):
        for path in dict.fromkeys(paths):
            inside.setdefault(path, []).append(text)
    return {path: xxhash.xxh3_64_intdigest("\n".join(texts)) - (1 << 63) for path, texts in inside.items()}


def is_label(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] in LABELS


def main_text(html: str, unimportant) -> str:
    """The blocks of a page that lie in no unimportant node; marked articles come alone if they are most of it."""
    cut = set(unimportant) if unimportant is not None else set()
    kept: list[tuple[bool, str]] = []
    below: tuple[str, ...] = ()  # the nodes around the block after this one, if that stays
    for paths, main, text in reversed(page_blocks(html)):
        outside = [path for path in paths if path in cut]
        parent = paths[-2] if len(paths) > 1 else ""
        if outside and outside == [paths[-1]] and is_label(paths[-1]):
            # Right below the page's body, what follows may be anything.
            stays = parent in below and parent.rpartition("/")[2].partition(".")[0] not in ("body", "html")
        else:
            stays = not outside
        below = paths if stays else ()
        if stays:
            kept.append((main, text))
    kept.reverse()
    marked = [text for main, text in kept if main]
    texts = [text for _, text in kept]
    return "\n\n".join(marked if 2 * sum(map(len, marked)) >= sum(map(len, texts)) else texts)


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """host and path of the nodes whose contents hardly differ between a host's pages, as those of all nodes inside.

    The entropy of the contents' shares, to the base of the number of pages, is 1 if
    all pages differ and 0 if all are alike.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (host, path, content, xxhash.xxh3_64_intdigest(html) - (1 << 63))
                for host, html in zip(batch["host"], batch["html"], strict=True)
                for path, content in node_contents(html).items()
            ]
            yield pd.DataFrame(rows, columns=["host", "path", "content", "page"])

    nodes = pages.select("host", "html").mapInPandas(read, "host string, path string, content long, page long").distinct()
    contents = nodes.groupBy("host", "path", "content").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    # The entropy of shares n / total is log(total) - sum(n log n) / total.
    importance = 1 - F.sum(F.col("n") * F.log("n")) / total / F.log(total)
    judged = contents.groupBy("host", "path").agg(total.alias("pages"), importance.alias("importance"))
    judged = written(judged.where(F.col("pages") >= LEAST_PAGES), "judged_nodes")
    low = F.col("importance") < LEAST_IMPORTANCE
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    needed = judged.where(~low).select("host", F.explode(above).alias("path")).distinct()
    return judged.where(low).select("host", "path").join(needed, ["host", "path"], "left_anti")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    White space inside a block becomes one space; blocks are joined by an empty line.
    A null or empty page has an empty text.  Pages with a null url form one site.
    Repeated rows are returned as they come, and other columns of ``pages`` are ignored.
    """

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series(map(main_text, htmls, cuts), dtype=object)

    bound_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # One short list for each host that has such nodes.
    cuts = written(unimportant_nodes(pages).groupBy("host").agg(F.collect_list("path").alias("cuts")), "site_nodes")
    text = extracted("html", "cuts").alias("text")
    return pages.join(cuts, "host", "left").select("page_id", "url", text).withColumn("n_chars", F.char_length("text").cast("long"))
