"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A page's tree is aligned with those of neighbouring pages by
simple tree matching: blocks that have the same text in most of them belong to the template, blocks
whose text varies fill its slots.  An article or main element, or else the element that holds most of the
varying text, is the article; menus, notices, adverts, forms and comments are left out by their tags and
class names, and lines of the template also inside the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.session import scratch_path

#: Pages of a host that are aligned with their neighbours in one group.
GROUP_PAGES = 64

#: Pages with other articles that each page is aligned with.
NEIGHBOURS = 5
#: An equal text counts more in an alignment than any number of other pairs.
EQUAL = 1_000_000

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: How surely an element is left out: by a name that may also stand on what holds the article, by standing
#: beside the article, or because it is never text.
NAMED, BESIDE, NEVER = 1, 2, 3
LEFT_OUT = {
    "form": NAMED, **dict.fromkeys("aside dialog footer menu nav".split(), BESIDE),
    **dict.fromkeys("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split(), NEVER)}
ARTICLE = {"article", "main"}
#: Words in class names and ids of what does not belong to an article.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Words that add nothing to such names.  Inside an article a name counts only if it has no others: a section called
#: notice-period or share-prices belongs to the text.
PLAIN_NAMES = set(
    "area bar block body bottom box button buttons container content group icon icons inner item items left link links list main "
    "page panel post posts right section site text thread title top wrap wrapper".split())
#: Elements nested deeper than this are read as part of the one around them, which keeps trees walkable.
DEPTH = 200
#: Readers' words can be longer than the article that they follow.
TALK = {"comment", "comments", "disqus", "replies", "reply", "respond"}
#: In names such as no-sidebar, what follows says how a page is laid out, not what the element is.
LAYOUT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
#: Elements that close an open paragraph or item of the same kind.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
HEADINGS = re.compile(r"<(title|h1)\b[^>]*>(.{0,300}?)</\1", re.I | re.S)
_SPACE = re.compile(r"\s+")


class Node:
    """An element with its children, or a block of text with its words."""

    __slots__ = ("label", "children", "text", "out", "constant", "votes", "parts", "key", "weight")

    def __init__(self, label: str, text: str = "", out: int = 0):
        self.label, self.text, self.out = label, text, out
        self.children: list[Node] = []
        self.constant, self.votes = False, 0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open, self.words = [("page", self.root)], []
        self.articles = 0  # how many of the open elements are articles

    def flush(self) -> None:
        if text := _SPACE.sub(" ", "".join(self.words)).strip():
            self.open[-1][1].children.append(Node("text", text))
        self.words = []

    def shorten(self, depth: int) -> None:
        self.articles -= sum(tag in ARTICLE for tag, _ in self.open[depth:])
        del self.open[depth:]

    def close_to(self, depth: int) -> None:
        self.flush()
        self.shorten(depth)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A declaration that is none of HTML's is a comment up to its first >."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append(" ")
        named = dict(attrs)
        words = [set(re.findall(r"[a-z]+", LAYOUT.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())))
                 for k in ("class", "id", "role") if named.get(k) for name in named[k].split()]
        inside = self.articles > 0
        names = set().union(*(w for w in words if not inside or w <= LEFT_OUT_NAMES | PLAIN_NAMES))
        out = LEFT_OUT.get(tag, 0)
        if tag in ("html", "body"):
            names = set()
        elif "hidden" in named:
            out = NEVER
        elif names & LEFT_OUT_NAMES:
            out = max(out, BESIDE if names & TALK else NAMED)
        if tag in VOID or tag in INLINE and not out:
            return
        self.flush()
        closes = CLOSES.get(tag, {"p"})
        depth = len(self.open)
        while depth > 1 and self.open[depth - 1][0] in closes:
            depth -= 1
        self.shorten(depth)
        if tag == "header" or "header" in names or "masthead" in names:
            if not inside:
                out = max(out, BESIDE if tag == "header" else NAMED)
        node = self.open[-1][1]
        if len(self.open) < DEPTH or out > node.out:
            node = Node(f"{tag}.{named.get('class') or ''}", out=out)
            self.open[-1][1].children.append(node)
        self.open.append((tag, node))
        self.articles += tag in ARTICLE

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def page_tree(html: str | None) -> Node:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.flush()
    return tree.root


def prepare(node: Node) -> Node:
    """Sets what alignment compares in ``node`` and all elements below it."""
    node.parts = [prepare(x) for x in node.children if x.out < BESIDE]
    node.key = hash((node.label, node.text, *[x.key for x in node.parts]))
    node.weight = EQUAL if node.text else 1 + sum(x.weight for x in node.parts)
    return node


def _match(a: Node, b: Node, known: dict) -> int:
    """Simple tree matching: the most node pairs that keep labels, order and ancestry, where equal texts
    count EQUAL.  ``known`` keeps the tables of all pairs of elements."""
    if a.key == b.key:
        return a.weight
    if a.label != b.label:
        return 0
    left, right = a.parts, b.parts
    if not left or not right:
        return 1
    if len(left) == len(right) == 1 and left[0].text and right[0].text:
        return 2
    if (id(a), id(b)) not in known:
        # Equal children at either end are always partners in some best matching.
        first, last, least = 0, 0, min(len(left), len(right))
        while first < least and left[first].key == right[first].key:
            first += 1
        while last < least - first and left[-1 - last].key == right[-1 - last].key:
            last += 1
        above = [0] * (len(right) - first - last + 1)
        table, inner = [above], right[first:len(right) - last]
        for x in left[first:len(left) - last]:
            row = [0]
            for j, y in enumerate(inner):
                best = above[j] + _match(x, y, known)
                row.append(max(best, above[j + 1], row[j]))
            table.append(row)
            above = row
        ends = sum(x.weight for x in left[:first]) + sum(x.weight for x in left[len(left) - last:])
        known[id(a), id(b)] = 1 + ends + above[-1], first, last, table
    return known[id(a), id(b)][0]


def _vote(node: Node) -> None:
    node.votes += 1
    for x in node.parts:
        _vote(x)


def align(a: Node, b: Node, known: dict | None = None) -> None:
    """Adds a vote to every block of ``a`` whose partner in ``b`` has the same text."""
    known = {} if known is None else known
    if _match(a, b, known) < EQUAL:
        return
    if a.key == b.key:
        return _vote(a)
    _, first, last, table = known[id(a), id(b)]
    for x in a.parts[:first] + a.parts[len(a.parts) - last:]:
        _vote(x)
    i, j = len(table) - 1, len(table[0]) - 1
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            align(a.parts[first + i], b.parts[first + j], known)


def settle(node: Node, pages: int) -> None:
    """Marks the blocks that most of the ``pages`` aligned with ``node`` have as well."""
    node.constant = bool(node.text) and 2 * node.votes > pages
    for x in node.parts:
        settle(x, pages)


def varying(node: Node, out: int = 0) -> int:
    """Characters of text in ``node`` that are not part of the template, without elements below it that are
    left out more surely than ``out``."""
    return (0 if node.constant else len(node.text)) + sum(varying(x, out) for x in node.children if x.out <= out)


def uncover(page: Node) -> None:
    """Reads elements after all whose names are those of something left out, but which hold the article.

    The article is the longest article or main element, if it is longer than what is read without it.
    Within it, or on a page without any, an element with most of the varying text is never left out.
    """
    articles, stack = [], [(page, [])]
    while stack:
        node, path = stack.pop()
        for x in node.children:
            if x.children and x.out < NEVER:
                way = [*path, x]
                if x.label.split(".")[0] in ARTICLE:
                    articles.append((varying(x, NAMED), way))
                stack.append((x, way))
    node = page
    if articles:
        read = [n for n, way in articles if not any(x.out for x in way)]
        longest, way = max(articles, key=lambda a: a[0])
        if longest > (max(read) if read else varying(page, max(x.out for x in way) - 1)):
            for x in way:
                x.out = 0
            node = way[-1]
        elif read:
            node = next(way[-1] for n, way in articles if n == max(read) and not any(x.out for x in way))
    most = varying(node, NAMED) / 2
    while inner := next((x for x in node.children if x.children and x.out < BESIDE and varying(x, NAMED) > most), None):
        inner.out, node = 0, inner


def article_blocks(page: Node) -> list[str]:
    """The blocks of the articles, or else of the element that holds most of the varying text, without what is
    constant.  A block that only one other page has may be the same by chance, and stays."""
    node, articles = page, []
    stack = [page]
    while stack:
        x = stack.pop()
        if not x.out:
            if x.label.split(".")[0] in ARTICLE:
                articles.append(x)
            else:
                stack += x.children
    if articles:
        node = Node("page")
        node.children = articles[::-1]
    else:
        while (inner := max((x for x in node.children if any(y.children for y in x.children)), key=varying, default=None)) and varying(inner) > 0.8 * varying(node):
            node = inner
    blocks: list[str] = []

    def read(x: Node) -> None:
        if x.out or not articles and x.children and x.label.startswith(("div", "section", "ul", "table", "header")) and not varying(x):
            return
        if x.text and not (x.constant and x.votes > 1):
            blocks.append(x.text)
        for child in x.children:
            read(child)

    for child in node.children:
        read(child)
    return blocks


def _neighbours(names: list, at: int) -> list[int]:
    """The next pages after ``at`` with other articles than its own, one for each article."""
    met, found = {names[at]}, []
    for k in range(at + 1, at + len(names)):
        if names[k % len(names)] not in met:
            met.add(names[k % len(names)])
            found.append(k % len(names))
            if len(found) == NEIGHBOURS:
                break
    return found


def page_texts(pages: list[dict]) -> list[str]:
    """The articles of ``pages`` (url, html) of one host."""
    trees = [prepare(page_tree(p["html"])) for p in pages]
    # Copies of an article say nothing about the template.  They share their headings, or else their address.
    names = [tuple(HEADINGS.findall(p["html"] or "")) for p in pages]
    if len(set(names)) == 1:
        names = [re.split("[?#]", p["url"] or "")[0] for p in pages]
    texts = []
    for at, tree in enumerate(trees):
        near = _neighbours(names, at)
        for k in near:
            align(tree, trees[k])
        # Where nothing but template is left, the page is read as if it stood alone.
        for pages_met in (len(near), 2 * NEIGHBOURS):
            settle(tree, pages_met)
            uncover(tree)
            if blocks := article_blocks(tree):
                break
        texts.append("\n\n".join(blocks))
    return texts


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages of each group."""
    for batch in batches:
        for at in range(0, len(batch), 16):
            rows = [(p["page_id"], p["url"], text) for pages in batch.column("pages").slice(at, 16).to_pylist()
                    for p, text in zip(pages, page_texts(pages))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    White space within a block becomes one space; blocks are joined by an empty line.  Pages without
    a host form one group of their own, a page that is alone on its host is read by its tags only, and
    a null or empty page has an empty text.  Repeated rows are returned as often as they stand.
    """
    hosts = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", hosts.alias("host"))
    # Stored, so that Spark knows their size before it moves any page to join them.
    path = scratch_path(pages.sparkSession, "large-hosts")
    rows.groupBy("host").agg((F.count("*") / GROUP_PAGES).cast("int").alias("more")).where("more > 0").write.parquet(path)
    large = pages.sparkSession.read.parquet(path)
    page = F.struct("page_id", "url", "html")
    # Large hosts are dealt into many groups of about GROUP_PAGES pages.
    dealt = rows.join(large, "host", "left").withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("more", F.lit(0)) + 1))
    # Grouping alone would leave a host's pages together where a join has brought them.
    return (dealt.repartition("host", "deal").groupBy("host", "deal").agg(F.array_sort(F.collect_list(page)).alias("pages")).select("pages")
            .mapInArrow(_extract, "page_id bigint, url string, text string"))
