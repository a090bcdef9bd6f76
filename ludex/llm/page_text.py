"""The main text of web pages, by wrappers learned from each site's pages.

Pages of one host come from a few templates.  Their outlines are aligned with
the host's most common one by simple tree matching, which finds the largest set
of nodes that two ordered trees share.  Aligned nodes are one slot, and all the
host's pages tell what a slot holds: texts that stay the same from article to
article, or links, are template; texts that vary are content.  A wrapper lists
the content nodes of one outline, and every page is read by its outline's
wrapper.

Some parts vary just as the article does: adverts, menus of the day, notices,
comments.  Those are known by their elements' names and classes.  Where a page
marks an article, nothing outside it is content.

Pages with the same title are versions of one article and count once, so copies
of an article don't look like a template.  Hosts with fewer than ``SITE_PAGES``
articles show no constant texts; their wrappers rest on links and names.

Defined cases: null html is empty and gives an empty text; pages without a host
count as one host; repeated rows are pages of their own.  White space is what
Unicode calls so.  Only outlines' statistics are grouped by host, in sketches of
fixed size, never the pages themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.html_text import Page, read_page
from ludex.llm.tables import read_corpus, slices, stored
from ludex.llm.url_filter import url_parts

#: Articles of a host from which on a text that stays the same is template.
SITE_PAGES = 10
#: Most different texts of a template slot, for each article.
CONSTANT_SHARE = 0.1
#: Share of characters inside links from which on a slot is a menu.
LINK_SHARE = 0.5
#: Pairs of neighbours compared in one alignment; larger lists are matched in order of their labels.
ALIGNED_PAIRS = 1_000_000

#: Elements that hold no article.
_ASIDE_ELEMENTS = frozenset("head nav footer aside form header menu button select dialog object audio video canvas map".split())
#: Words in class, id or role of what surrounds an article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted banner "
    "menu nav navbar navigation breadcrumb breadcrumbs sitemap toolbar masthead header footer copyright colophon contentinfo "
    "sidebar aside complementary widget widgets related recommended recommendations trending popular "
    "notice notices cookie cookies consent gdpr alert popup modal overlay disclaimer "
    "comment comments reply replies respond disqus discussion "
    "form login signin signup register subscribe newsletter search share sharing social pager pagination hidden".split())
_ARTICLE = frozenset(("article", "main"))


def _outline(page: Page) -> str:
    return "\n".join(f"{p}\t{label}" for p, label in zip(page.parents, page.labels))


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def align(parents: list[int], labels: list[str], base_parents: list[int], base_labels: list[str]) -> list[int | None]:
    """For each node of a tree the node of the base tree that it matches, by simple tree matching."""
    def lists(up):
        out = [[] for _ in up]
        for node, above in enumerate(up[1:], 1):
            out[above].append(node)
        return out

    below, base_below = lists(parents), lists(base_parents)
    tables: dict[tuple[int, int], list[list[int]]] = {}
    weights: dict[tuple[int, int], int] = {}

    def weight(a: int, b: int) -> int:
        """Size of the largest common tree of two nodes with the same label."""
        if labels[a] != base_labels[b]:
            return 0
        if (a, b) not in weights:
            own, other = below[a], base_below[b]
            if len(own) * len(other) > ALIGNED_PAIRS:
                own = other = ()
            row = [0] * (len(other) + 1)
            table = [row]
            for x in own:
                new = [0]
                for k, y in enumerate(other):
                    new.append(max(new[k], row[k + 1], row[k] + weight(x, y)))
                table.append(new)
                row = new
            tables[a, b], weights[a, b] = table, 1 + row[-1]
        return weights[a, b]

    found: list[int | None] = [None] * len(parents)
    weight(0, 0)
    open_pairs = [(0, 0)]
    while open_pairs:
        a, b = open_pairs.pop()
        found[a] = b
        own, other = below[a], base_below[b]
        if len(own) * len(other) > ALIGNED_PAIRS:
            at = 0
            places: dict[str, list[int]] = {}
            for y in reversed(other):
                places.setdefault(base_labels[y], []).append(y)
            for x in own:
                same = places.get(labels[x], [])
                while same and same[-1] < at:
                    same.pop()
                if same:
                    at = same.pop()
                    weight(x, at)
                    open_pairs.append((x, at))
            continue
        table, i, k = tables[a, b], len(own), len(other)
        while i and k:
            if table[i][k] == table[i - 1][k]:
                i -= 1
            elif table[i][k] == table[i][k - 1]:
                k -= 1
            else:
                i, k = i - 1, k - 1
                open_pairs.append((own[i], other[k]))
    return found


def _read_outline(outline: str) -> tuple[list[int], list[str]]:
    rows = [line.split("\t", 1) for line in outline.split("\n")]
    return [int(p) for p, _ in rows], [label for _, label in rows]


def named_content(parents: list[int], labels: list[str]) -> list[bool]:
    """For each node whether names allow it to be content."""
    words = [label.split(" ") for label in labels]
    # what holds the page's main part may be named after what is beside it, as in "with-sidebar"
    holds = [w[0] == "main" for w in words]
    in_article = [False] * len(labels)
    for node, above in enumerate(parents):
        in_article[node] = words[node][0] == "article" or above >= 0 and in_article[above]
    for node in range(len(labels) - 1, 0, -1):
        holds[node] |= words[node][0] == "h1" and in_article[node]
        holds[parents[node]] |= holds[node]
    allowed, marked = [True] * len(labels), [False] * len(labels)
    for node, above in enumerate(parents):
        name, *rest = words[node]
        aside = name in _ASIDE_ELEMENTS or not _ASIDE_WORDS.isdisjoint(rest)
        if above >= 0:
            if marked[above] and (name == "header" or rest and set(rest) & _ASIDE_WORDS == {"header"}):
                aside = False  # an article's own head
            allowed[node] = allowed[above] and (not aside or holds[node])
            marked[node] = marked[above]
        marked[node] |= allowed[node] and name in _ARTICLE
    if any(marked):
        return [a and m for a, m in zip(allowed, marked)]
    return allowed


def _texts_by_node(page: Page) -> dict[int, list]:
    """For each node with text a key of it, its characters, and those inside links."""
    found: dict[int, list] = {0: [[], 0, 0]}
    for node, text, linked in page.blocks:
        entry = found.setdefault(node, [[], 0, 0])
        entry[0].append(text)
        entry[1] += len(text)
        entry[2] += linked
    return found


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "outline_id", "node", "outline", "title", "text_id", "chars", "linked"]
    for batch in slices(batches, "html"):
        columns: list[list] = [[] for _ in names]
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = read_page(html or "")
            outline = _outline(page)
            outline_id, title = _key(outline), _key(page.title)
            for node, (texts, chars, linked) in _texts_by_node(page).items():
                row = (host, outline_id, node, None if node else outline, title, _key("\n".join(texts)), chars, linked)
                for column, value in zip(columns, row):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if n in ("host", "outline") else pa.int64()) for n, c in zip(names, columns)], names)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slot of every node of the outlines, and whether names allow it to be content."""
    names = ["host", "outline_id", "node", "slot", "headline", "allowed"]
    for batch in slices(batches, "outline"):
        columns: list[list] = [[] for _ in names]
        for host, outline_id, outline, base in zip(*(batch.column(c).to_pylist() for c in ("host", "outline_id", "outline", "base"))):
            parents, labels = _read_outline(outline)
            matched = range(len(labels)) if outline == base else align(parents, labels, *_read_outline(base))
            slots: list[int] = []
            for node, (above, same) in enumerate(zip(parents, matched)):
                slots.append(same if same is not None else _key(f"{slots[above]} {labels[node]}"))
            for node, (slot, allowed) in enumerate(zip(slots, named_content(parents, labels))):
                for column, value in zip(columns, (host, outline_id, node, slot, labels[node].split(" ")[0] == "h1", allowed)):
                    column.append(value)
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html"), url_parts(F.col("url").cast("string"))[0].alias("host"))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """host, outline_id and content (a list of nodes) for every outline in ``pages`` (page_id, url, html)."""
    observed = _with_host(pages).select("host", "html").mapInArrow(
        _observed, "host string, outline_id long, node long, outline string, title long, text_id long, chars long, linked long")
    nodes = stored(observed.groupBy("host", "outline_id", "node").agg(
        F.max("outline").alias("outline"), F.count(F.lit(1)).alias("pages"), F.hll_sketch_agg("title").alias("titles"),
        F.hll_sketch_agg("text_id").alias("texts"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")), "outline-nodes")
    outlines = nodes.where("node = 0").select("host", "outline_id", "outline", "pages")
    base = outlines.groupBy("host").agg(F.max_by("outline", F.struct("pages", "outline_id")).alias("base"))
    slots = stored(outlines.join(base, "host").select("host", "outline_id", "outline", "base").mapInArrow(
        _slots, "host string, outline_id long, node long, slot long, headline boolean, allowed boolean"), "slots")
    seen = nodes.where("chars > 0").join(slots.where("allowed"), ["host", "outline_id", "node"])
    titles, texts = (F.hll_sketch_estimate(F.hll_union_agg(c)) for c in ("titles", "texts"))
    template = (seen.groupBy("host", "slot").agg(titles.alias("titles"), texts.alias("texts"), F.sum("chars").alias("chars"),
                                                F.sum("linked").alias("linked"), F.bool_or("headline").alias("headline"))
                .select("host", "slot", (~F.col("headline") & (
                    (F.col("linked") > LINK_SHARE * F.col("chars"))
                    | (F.col("titles") >= SITE_PAGES) & (F.col("texts") <= CONSTANT_SHARE * F.col("titles")))).alias("template")))
    return (seen.select("host", "outline_id", "node", "slot").join(template.where("not template"), ["host", "slot"])
            .groupBy("host", "outline_id").agg(F.array_sort(F.collect_list("node")).alias("content")))


def extract_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``, read by its outline's wrapper."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string())]))
        for batch in slices(batches, "html"):
            found = [read_page(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"),
                 pa.array([_key(_outline(page)) for page in found], pa.int64()),
                 pa.array([[{"node": node, "text": text} for node, text, _ in page.blocks] for page in found], block)],
                ["page_id", "url", "host", "outline_id", "blocks"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    texts = _with_host(pages).mapInArrow(read, f"{kinds}, host string, outline_id long, blocks array<struct<node:long,text:string>>")
    kept = F.filter("blocks", lambda b: F.array_contains("content", b["node"]))
    text = F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n"), F.lit(""))
    return (texts.join(wrappers, ["host", "outline_id"], "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page, by wrappers learned from the same pages."""
    return extract_texts(pages, stored(learn_wrappers(pages), "wrappers"))


def extract_main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_texts(read_corpus(spark, data_dir, "pages"))
