"""Main text of web pages, with a style tree for every site.

The element trees of a host's pages are merged: elements with the same path of
tags and names form one node. A node's importance is the larger of two entropies
over the pages that have it, relative to the most that so many pages can have:
that of its presentation (which elements it holds) and that of its content. A
menu or notice that is the same on every page has little of either, and its
branch is removed from each page. Pages of equal text count once, so that a site
full of copies doesn't make its articles look like a menu.

Elements that say what they are need no statistics: navigation, adverts, comments
and the like go even where their texts change from page to page. Names are taken
whole, so ``no-sidebar`` is no sidebar. Text in ``article`` and ``main`` stays,
and a branch that wraps the page's only article stays whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import materialize, scratch_path, ship_package

MARK = re.compile(r"<(?:(?P<comment>!--)|(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)|[!?])")
# The rest of a tag. Quotes count only where a value begins.
TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>""")
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)
# Their content is no page text. The first ones hold plain text up to their end tag.
RAW = {*"script style textarea title iframe".split()}
UNREAD = RAW | {*"noscript template svg math select object".split()}
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
INLINE = {*"a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr br".split()}
# An element's start also ends an open one of these, unless a container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {*"article aside blockquote body div dl main ol section table ul".split()}
MAIN_TAGS = {"article", "main"}
PAGE_TAGS = {"html", "body", "main"}  # whatever their names say, they hold the page
ASIDE_TAGS = {*"aside button dialog footer head menu nav".split()}
ASIDE_WORDS = {
    *"ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies disqus footer".split(),
    *"masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split(),
}
# Words that change nothing beside one of the others, as in "site-nav" or "comment-list".
PLAIN_WORDS = {*"area articles bar block bottom box buttons container global inner item items left links list main page posts primary right secondary section site top wrap wrapper".split()}
LEAST_IMPORTANCE = 0.3
PROSE_CHARS = 100  # menus have no block as long as this


def digest(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts))) >> 2


def names_aside(name: str) -> bool:
    """Whether all words of a class name, id or role say that the element isn't part of the article."""
    words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w}
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PLAIN_WORDS


class Node:
    """Elements of a page with the same path of tags and names."""

    __slots__ = ("aside", "children", "content", "in_main", "key", "parent", "wraps")

    def __init__(self, parent: int, key: int, in_main: bool, aside: bool, wraps: bool):
        self.parent, self.key, self.in_main = parent, key, in_main
        self.aside = aside
        self.wraps = wraps  # may hold the whole page although it is set aside
        self.children: dict[int, int] = {}
        self.content = 0


class Page:
    """Blocks of text in page order, each with the node that it lies in. Time grows with the length of the source."""

    def __init__(self, source: str):
        self.nodes = [Node(-1, 0, False, False, False)]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.counts: dict[str, int] = {}
        self.pieces: list[str] = []
        self._read(source)
        self._end_block()

    def _read(self, source: str) -> None:
        at, unclosed = 0, set()
        while mark := MARK.search(source, at):
            self.pieces.append(source[at : mark.start()])
            if mark["comment"]:
                end = source.find("-->", mark.start() + 2)
                at = len(source) if end < 0 else end + 3
                continue
            rest = TAG_REST.match(source, mark.end())
            if not rest:  # cut off within a tag
                at = mark.start()
                break
            at = rest.end()
            tag = (mark["tag"] or "").lower()
            if tag in UNREAD and not mark["close"]:
                if rest[0].endswith("/>") and tag in ("svg", "math") or tag in unclosed:
                    continue
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(source, at)
                if end:
                    at = end.end()
                elif tag in RAW:
                    at = len(source)
                else:
                    unclosed.add(tag)
            elif tag and mark["close"]:
                self._close({tag}, set())
            elif tag:
                self._start(tag, rest[0])
        self.pieces.append(source[at:])

    def _end_block(self) -> None:
        text = " ".join("".join(map(html.unescape, self.pieces)).split()) if self.pieces else ""
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.pieces.clear()

    def _close(self, tags: set[str], until: set[str]) -> None:
        if not any(self.counts.get(tag) for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                if any(tag not in INLINE for tag, _ in self.open[i:]):
                    self._end_block()
                for tag, _ in self.open[i:]:
                    self.counts[tag] -= 1
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def _start(self, tag: str, attributes: str) -> None:
        node = self.open[-1][1]
        if tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
        else:
            self._close({"p"}, CONTAINERS)
            if tag in ENDS:
                self._close(ENDS[tag], CONTAINERS)
            self._end_block()
            node = self._child(self.open[-1][1], tag, attributes)
        if tag not in VOID:
            self.open.append((tag, node))
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def _child(self, parent: int, tag: str, attributes: str) -> int:
        names = sorted({re.sub("[0-9]+", "", n) for m in NAMES.finditer(attributes) for n in "".join(m.groups("")).split()})
        label = digest(tag, *names)
        above = self.nodes[parent]
        found = above.children.get(label)
        if found is None:
            found = above.children[label] = len(self.nodes)
            named = tag not in PAGE_TAGS and any(map(names_aside, names))
            loose = tag == "form" or tag == "header" and not above.in_main
            self.nodes.append(Node(parent, digest(above.key, label), above.in_main or tag in MAIN_TAGS,
                                   named or loose or tag in ASIDE_TAGS, tag not in ASIDE_TAGS))
        return found

    def article(self) -> tuple[list[dict], list[dict]]:
        """Nodes and blocks without what is set aside by name.

        If the only articles, or without any article most of the text, lie in
        branches set aside, those branches stay.
        """
        hidden = self._hidden(set())
        if not any(self.nodes[n].in_main and not hidden[n] for n, _ in self.blocks):
            hidden = self._hidden(self._wrappers())
        blocks = [(n, text) for n, text in self.blocks if not hidden[n]]
        for n, text in blocks:
            self.nodes[n].content += digest(text)
        # A node comes after its parent, so sums reach the root in one pass.
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].content += node.content
        nodes = [{"parent": n.parent, "key": n.key, "in_main": n.in_main, "presentation": digest(*sorted(n.children)),
                  "content": n.content % (1 << 62)} for n in self.nodes]
        return nodes, [{"node": n, "text": text} for n, text in blocks]

    def _hidden(self, shown: set[int]) -> list[bool]:
        hidden = []
        for i, node in enumerate(self.nodes):
            hidden.append(node.aside and i not in shown or node.parent >= 0 and hidden[node.parent])
        return hidden

    def _wrappers(self) -> set[int]:
        """Nodes set aside that hold an article, or more than half of the text if there is no article."""
        articles = any(self.nodes[n].in_main for n, _ in self.blocks)
        sizes = [0] * len(self.nodes)
        for n, text in self.blocks:
            sizes[n] += len(text) * (self.nodes[n].in_main or not articles)
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.nodes[i].parent] += sizes[i]
        least = 0 if articles else sizes[0] / 2
        return {i for i, node in enumerate(self.nodes) if node.aside and node.wraps and sizes[i] > least}


def without_branches(nodes: list[dict], blocks: list[dict], removed: set[int]) -> str:
    """The blocks as one text, without the removed branches; articles stay, and so does a page's only or longest prose."""
    gone: list[bool] = []
    for node in nodes:
        above = node["parent"] >= 0 and gone[node["parent"]]
        gone.append(not node["in_main"] and (above or node["key"] in removed))
    lost = [b["text"] for b in blocks if gone[b["node"]]]
    kept = [b["text"] for b in blocks if not gone[b["node"]]]
    if lost and (not kept or max(map(len, lost)) >= PROSE_CHARS and sum(map(len, lost)) > sum(map(len, kept))):
        kept = [b["text"] for b in blocks]
    return "\n\n".join(kept)


def host(url: Column) -> Column:
    """The lower-case host and port of a URL; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))


NODES = "array<struct<parent:int,key:long,in_main:boolean,presentation:long,content:long>>"
BLOCKS = "array<struct<node:int,text:string>>"
NODE_ARROW = pa.struct([("parent", pa.int32()), ("key", pa.int64()), ("in_main", pa.bool_()), ("presentation", pa.int64()), ("content", pa.int64())])
PAGE_ARROW = pa.struct([("nodes", pa.list_(NODE_ARROW)), ("blocks", pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())])))])


def read_pages(pages: DataFrame, markup: str, url: str, page_id: str) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``nodes`` and ``blocks`` of every page, parsed once and written to the shared folder."""

    @arrow_udf(f"struct<nodes:{NODES},blocks:{BLOCKS}>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([dict(zip(("nodes", "blocks"), Page(h.as_py() or "").article(), strict=True)) for h in batch], PAGE_ARROW)

    parsed = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host(F.col(url)).alias("host"),
                          parse.asNondeterministic()(F.col(markup)).alias("page"))
    path = scratch_path(pages.sparkSession, "pages")
    parsed.select("page_id", "url", "host", "page.*").write.option("compression", "zstd").parquet(path)
    return pages.sparkSession.read.parquet(path)


def style_nodes(parsed: DataFrame) -> DataFrame:
    """Importance of every node outside articles: ``host``, ``key``, ``pages`` and ``importance`` from 0 to 1.

    A host's pages of equal text count as one page. Equal variants are counted
    before their entropies are taken, so a host with a large share of the pages
    is never gathered in one task.
    """
    judged = F.filter("nodes", lambda n: ~n["in_main"] & (n["content"] != 0))
    # The first node is the page itself.
    distinct = parsed.select("host", F.col("nodes")[0]["content"].alias("page"), judged.alias("nodes")).groupBy("host", "page").agg(F.min("nodes").alias("nodes"))
    nodes = distinct.select("host", F.explode("nodes").alias("node")).select("host", "node.*")
    kinds = F.array(F.struct(F.lit(0).alias("kind"), F.col("presentation").alias("variant")), F.struct(F.lit(1).alias("kind"), F.col("content").alias("variant")))
    variants = nodes.select("host", "key", F.explode(kinds).alias("v")).groupBy("host", "key", "v.kind", "v.variant").count()
    total, n = F.sum("count"), F.col("count")
    entropies = variants.groupBy("host", "key", "kind").agg(total.alias("pages"), (F.log(total) - F.sum(n * F.log(n)) / total).alias("entropy"))
    share = F.when(F.col("pages") > 1, F.col("entropy") / F.log("pages")).otherwise(1.0)
    return entropies.groupBy("host", "key").agg(F.max("pages").alias("pages"), F.max(share).alias("importance"))


def main_text(pages: DataFrame, markup: str = "html", url: str = "url", page_id: str = "page_id", broadcast_rows: int = 100_000) -> DataFrame:
    """``page_id``, ``url`` and ``main_text`` of every page: blocks in page order, an empty line between.

    White space in a block becomes one space. Null, empty and text-free pages
    give an empty string, and pages without a URL form one host. Rows are never
    merged, also if their ids are repeated or missing; an empty table gives an
    empty result, and other columns are not carried over.

    The branches to remove are sent to all executors if their hosts are at most
    ``broadcast_rows``, and otherwise joined by host.
    """
    ship_package(pages.sparkSession)
    parsed = read_pages(pages, markup, url, page_id)
    low = style_nodes(parsed).where(F.col("importance") < LEAST_IMPORTANCE)
    removed = materialize(low.groupBy("host").agg(F.collect_set("key").alias("removed")))
    if removed.count() <= broadcast_rows:
        removed = F.broadcast(removed)

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pa.array([without_branches(n.as_py(), b.as_py(), set(r.as_py() or ())) for n, b, r in rows], pa.string())

    found = parsed.join(removed, "host", "left")
    return found.select("page_id", "url", extract("nodes", "blocks", "removed").alias("main_text"))
