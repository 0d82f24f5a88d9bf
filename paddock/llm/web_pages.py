"""Main text of web pages, by a wrapper learnt from the pages of each host.

Every page becomes a small tree of block elements, in which siblings of one
kind share a node.  The trees of a host are aligned with its most common one
by simple tree matching.  Nodes whose text never changes are template; the
subtree that holds most of the changing text is where the host keeps its
articles.  Elements that a page marks as articles are evidence: they count if
their text changes and they hold most of what changes on the page.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import materialized

#: Elements inside a line of text; all others begin and end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = set("""aside button canvas dialog datalist footer form head iframe menu nav noscript object script select
style svg template textarea title""".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark what surrounds an article.
MARKS = set("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment commentlist comments
consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
notice notices pager pagination popup promo promoted promotion related replies respond search share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Elements without any text to read, whatever they hold.
UNREAD = set("button canvas datalist head iframe object script select style svg template textarea title".split())
#: Marks of menus and reader comments, which may be longer than the article; other marks also name what lies around it.
CERTAIN = set("""breadcrumb breadcrumbs comment commentlist comments disqus menu nav navbar navigation pager pagination
replies respond toolbar""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: What may stand in a head; anything else ends it.
HEAD_PARTS = set("base link meta noscript script style template title".split())
#: Closed by the start of another of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Pages that a text must be equal on to count as template.
TEMPLATE_PAGES = 3
#: Share of a host's changing text that its article element holds.
ARTICLE_SHARE = 0.6
#: Hosts whose wrappers, of about a kilobyte each, may be broadcast.
BROADCAST_HOSTS = 50_000


def name_words(names: str) -> list[str]:
    """Lower-case words that class names or an id are made of."""
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())


class PageTree(HTMLParser):
    """Block elements of a page as merged nodes, and its text blocks in order.

    ``nodes`` has (parent, label) with parents first, ``blocks`` (node, element,
    text), where the element is the innermost one that the page marks as an
    article, and ``outermost`` names the one around all others.  Elements marked
    as surroundings are left out, unless they hold the article or most of the text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: dict[tuple[int, str], int] = {(-1, "page"): 0}
        self.blocks: list[tuple[int, int, str]] = []
        self.stack: list[tuple[str, int, int, int]] = [("page", 0, -1, 0)]  # tag, node, article, element; -1 is unread
        self.elements: list[tuple[int, str]] = [(-1, "")]  # parent, and "certain" or "likely" for surroundings
        self.owners: list[int] = []  # the element of each block
        self.articles: list[tuple[int, str]] = []  # element, tag
        self.text: list[str] = []
        self.within: dict[int, int] = {-1: -1}
        self.feed(html)
        self.close()
        self.flush()
        self.leave_out_surroundings()

    def leave_out_surroundings(self) -> None:
        """Keep the blocks outside marked elements, and those in marked ones that hold the article or most text."""
        if not any(mark for _, mark in self.elements):
            return
        sizes, certain = [0] * len(self.elements), [False] * len(self.elements)
        for k, (parent, mark) in enumerate(self.elements[1:], 1):
            certain[k] = certain[parent] or mark == "certain"
        free = 0
        for owner, (_, _, text) in zip(self.owners, self.blocks):
            sizes[owner] += len(text)
            free += 0 if certain[owner] else len(text)
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[k][0]] += sizes[k]
        holders = set()
        for element, tag in self.articles:
            if tag == "main" or 2 * sizes[element] > (sizes[0] if certain[element] else free):
                element = self.elements[element][0]
                while element >= 0 and element not in holders:
                    holders.add(element)
                    element = self.elements[element][0]
        dropped = [False] * len(sizes)
        for k, (parent, mark) in enumerate(self.elements[1:], 1):
            dropped[k] = dropped[parent] or bool(mark) and k not in holders and (
                mark == "certain" or 2 * sizes[k] <= sizes[0])
        self.blocks = [block for owner, block in zip(self.owners, self.blocks) if not dropped[owner]]

    def flush(self) -> None:
        if self.text:
            _, node, article, element = self.stack[-1]
            text = " ".join("".join(self.text).split())
            self.text.clear()
            if text and element >= 0:
                self.blocks.append((node, article, text))
                self.owners.append(element)

    def end_head(self) -> None:
        """Close a head whose end tag was left out."""
        for k, (tag, *_) in enumerate(self.stack):
            if tag == "head":
                self.flush()
                del self.stack[k:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        if tag == "body" or self.stack[-1][0] == "head" and tag not in HEAD_PARTS:
            self.end_head()
        closes = SELF_CLOSING.get(tag, ())
        if self.stack[-1][0] in closes:
            self.stack.pop()
        _, parent, article, element = self.stack[-1]
        given = {k: v or "" for k, v in attrs}
        own_class, own_id = given.get("class", ""), given.get("id", "")
        names = name_words(f"{own_class} {own_id}")
        if element >= 0:
            mark = ""
            if tag not in ("html", "body", "main"):
                marks = MARKS.intersection(names)
                if article >= 0:  # ids are often made from headings there, and an article has its own header
                    whole = {own_id.lower()} & (CERTAIN if self.articles[article][1] == "article" else MARKS)
                    marks = (MARKS.intersection(name_words(own_class)) | whole) - {"header"}
                if tag in HEADINGS:
                    marks = set()
                if (tag in DROPPED - {"form"} or marks & CERTAIN or given.get("role") in ROLES or "hidden" in given
                        or given.get("aria-hidden") == "true" or tag == "header" and article < 0):
                    mark = "certain"
                elif marks or tag == "form":
                    mark = "likely"
            self.elements.append((element, mark))
            element = -1 if tag in UNREAD else len(self.elements) - 1
            if tag in ("article", "main") and not mark:
                self.within[len(self.articles)] = article
                article = len(self.articles)
                self.articles.append((element, tag))
        label = ".".join([tag, *names[:1]])
        node = self.nodes.setdefault((parent, label), len(self.nodes))
        self.stack.append((tag, node, article, element))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.flush()
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self.end_head()
        self.text.append(data)

    def outermost(self, article: int) -> int:
        while article >= 0 and self.within[article] >= 0:
            article = self.within[article]
        return article

    def skeleton(self) -> str:
        return json.dumps(list(self.nodes))


def heaviest_rise(items: list[tuple[int, int, int]]) -> list[int]:
    """Names of the items (place, weight, name) that weigh most in all while their places rise."""
    places: list[int] = []  # where the best sequences so far end, each heavier than those before it
    ends: list[int] = []
    totals, before = [], []
    for k, (place, weight, _) in enumerate(items):
        at = bisect_left(places, place)
        before.append(ends[at - 1] if at else -1)
        totals.append(weight + (totals[before[-1]] if at else 0))
        stop = at
        while stop < len(places) and totals[ends[stop]] <= totals[k]:
            stop += 1
        places[at:stop], ends[at:stop] = [place], [k]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(items[k][2])
        k = before[k]
    return found[::-1]


@lru_cache(maxsize=4096)
def aligned(page: str, template: str) -> dict[int, int]:
    """Nodes of one skeleton and their counterparts in another, by simple tree matching.

    Roots match if their labels do, and children in order, so that as many
    nodes as possible match in all.
    """
    trees = []
    for skeleton in (page, template):
        nodes = json.loads(skeleton)
        children: list[list[int]] = [[] for _ in nodes]
        for k, (parent, _) in enumerate(nodes[1:], 1):
            children[parent].append(k)
        trees.append(([label for _, label in nodes], children))
    (labels, children), (other_labels, other_children) = trees
    # siblings differ in their labels, so that a node has one possible counterpart below that of its parent
    pairs, options = [(0, 0)], []
    for a, b in pairs:  # grows on the way
        places = {other_labels[y]: (j, y) for j, y in enumerate(other_children[b])}
        options.append([])
        for x in children[a]:
            if labels[x] in places:
                j, y = places[labels[x]]
                options[-1].append((j, len(pairs)))
                pairs.append((x, y))
    sizes, chosen = [0] * len(pairs), [[]] * len(pairs)
    for k in range(len(pairs) - 1, -1, -1):  # children come after their parents
        chosen[k] = heaviest_rise([(j, sizes[p], p) for j, p in options[k]])
        sizes[k] = 1 + sum(sizes[p] for p in chosen[k])
    found, todo = {}, [0]
    while todo:
        k = todo.pop()
        found[pairs[k][0]] = pairs[k][1]
        todo += chosen[k]
    return found


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url.cast("string"), r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Per host its most common ``template`` and, by node, whether the text changes and how long it is."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "skeleton", "node", "low", "high", "chars", "pages"]
        for batch in batches:
            seen: dict[tuple[str, str, int], list[int]] = {}
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                tree = PageTree(html or "")
                skeleton, texts = tree.skeleton(), {0: ""}
                for node, _, text in tree.blocks:
                    texts[node] = f"{texts.get(node, '')}\n{text}"
                for node, text in texts.items():
                    value = xxhash.xxh64_intdigest(text) >> 1
                    one = seen.setdefault((host, skeleton, node), [value, value, 0, 0])
                    one[:] = min(one[0], value), max(one[1], value), one[2] + len(text), one[3] + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*((*k, *v) for k, v in seen.items()))], names=names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = [aligned(s, t).get(n, -1) for s, t, n in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(node, pa.int64()),
                                              *batch.columns[4:]],
                                             names=["host", "template", "node", "low", "high", "chars", "pages"])

    totals = [F.min("low").alias("low"), F.max("high").alias("high"), F.sum("chars").alias("chars"),
              F.sum("pages").alias("pages")]
    stats = "low bigint, high bigint, chars bigint, pages bigint"
    skeletons = materialized(pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string"))
                             .mapInArrow(read, f"host string, skeleton string, node bigint, {stats}")
                             .groupBy("host", "skeleton", "node").agg(*totals))
    templates = (skeletons.where("node = 0").groupBy("host")
                 .agg(F.max(F.struct("pages", "skeleton"))["skeleton"].alias("template")))
    return (skeletons.join(templates, "host").select("host", "skeleton", "template", "node", "low", "high", "chars", "pages")
            .mapInArrow(align, f"host string, template string, node bigint, {stats}").where("node >= 0")
            .groupBy("host", "template", "node").agg(*totals)
            .groupBy("host", "template").agg(F.collect_list(F.struct(  # as many as a page has nodes
                "node", "chars", (F.expr(f"pages >= {TEMPLATE_PAGES} and low = high")).alias("constant"))).alias("slots")))


@lru_cache(maxsize=4096)
def article_node(template: str, slots: tuple[tuple[int, int, bool], ...]) -> int:
    """The deepest node that holds most of the text that changes from page to page."""
    parents = [parent for parent, _ in json.loads(template)]
    mass = [0] * len(parents)
    for node, chars, constant in slots:
        mass[node] += 0 if constant else chars
    for node in range(len(parents) - 1, 0, -1):
        mass[parents[node]] += mass[node]
    best = 0
    for node in range(1, len(parents)):
        if parents[node] == best and mass[node] >= ARTICLE_SHARE * mass[0] and node in parents:
            best = node
    return best


def article_text(html: str | None, template: str | None, slots: list[dict] | None) -> str:
    """Blocks of the page's articles, one to a line."""
    tree = PageTree(html or "")
    if template is None:
        changing = [True] * len(tree.blocks)
    else:
        counterparts = aligned(tree.skeleton(), template)
        constant = {s["node"] for s in slots if s["constant"]}
        changing = [counterparts.get(node) not in constant for node, _, _ in tree.blocks]

        whole = sum(len(text) for _, _, text in tree.blocks)
        if 10 * sum(len(text) for c, (_, _, text) in zip(changing, tree.blocks) if c) < whole:
            changing = [True] * len(tree.blocks)  # the host's pages are copies, which tell nothing

    # marked articles, each outermost one with all its text unless that never changes
    outer = [tree.outermost(article) for _, article, _ in tree.blocks]
    live = {a for a, c in zip(outer, changing) if c and a >= 0}
    sizes = [len(text) if c else 0 for c, (_, _, text) in zip(changing, tree.blocks)]
    if live and 2 * sum(n for n, a in zip(sizes, outer) if a in live) >= sum(sizes):
        return "\n".join(text for a, (_, _, text) in zip(outer, tree.blocks) if a in live)
    if template is None:
        return "\n".join(text for _, _, text in tree.blocks)
    top = article_node(template, tuple((s["node"], s["chars"], s["constant"]) for s in slots))
    kept = [False] * len(tree.nodes)
    for (parent, _), node in tree.nodes.items():
        kept[node] = parent >= 0 and kept[parent] or counterparts.get(node) == top
    if not any(kept):
        kept = [True] * len(kept)
    return "\n".join(text for c, (node, _, text) in zip(changing, tree.blocks) if kept[node] and c)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; character references are decoded.  White
    space within a block becomes one space, a line break in it too, and blocks
    are joined by newlines.  A page without text, or a null one, has an empty
    text.  Null ids and addresses stay null, and pages without an address
    count as one host.  Other columns are not read.
    """
    wrappers = learn_wrappers(pages)
    if pages.select(F.approx_count_distinct(host_of(F.col("url")))).first()[0] <= BROADCAST_HOSTS:
        wrappers = F.broadcast(wrappers)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(*x) for x in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"),
                         host_of(F.col("url")).alias("host"))
            .join(wrappers, "host", "left").select("page_id", "url", "html", "template", "slots")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))
