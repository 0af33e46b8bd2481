"""The main text of web pages, by templates induced from the pages of each host.

A page's outline is the tree of its blocks, with runs of alike siblings as one node. The most
frequent outline of a host is its wrapper; simple tree matching aligns every other outline
with it. What stays the same over a host's pages is template, and so is what is a menu, a
footer, an advert and so on by its tag, names or links. The other slots hold the main text.
Statistics are counted over all pages; no step gathers the pages of a host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import text_slices
from sensorflow.llm.html_tree import BLOCKS, Element, block_texts, parse_page
from sensorflow.llm.tables import written
from sensorflow.operators.lookup import lookup_join, plan_lookup

# Elements that never hold main text.
FURNITURE_TAGS = frozenset("nav aside footer form button select input label menu dialog object audio video canvas".split())
# Words of class, id and role that mark an element as not part of the article.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promos?|promotion|banner|cookies?|consent|gdpr|"
    r"notices?|alert|newsletter|subscribe|subscription|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|"
    r"comments?|replies|respond|disqus|share|sharing|social|related|recommended|popup|modal|overlay|search|contentinfo|"
    r"masthead|site-header|site-footer|footer|pagination|pager|widget)(?:$|[\s_-])"
)
# A part with more of its text in links than this is a menu.
MENU_LINKS = 0.5
# Articles, headings and paragraphs may be equal on all pages and still be text of the article.
PROSE = frozenset("article main h1 h2 h3 h4 h5 h6 p pre blockquote".split())

OUTLINE = "array<struct<node:int,digest:bigint,chars:bigint,linked:bigint>>"
NODE = pa.struct([("node", pa.int32()), ("digest", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())])


class Part:
    """A node of an outline: its label, its parts, and its elements on the page.

    digest, chars and linked describe its text without the parts marked by "!": a hash, the
    length, and the length of the links in it.
    """

    __slots__ = ("label", "parts", "elements", "digest", "chars", "linked", "shape")

    def __init__(self, label: str, elements: list[Element]):
        self.label, self.elements, self.parts = label, elements, []
        self.digest = self.chars = self.linked = 0


def label_of(element: Element, inside_article: bool) -> str:
    """The tag and the first name without digits; "!" before it marks what is no main text by itself."""
    names = re.sub(r"[^a-z\s_-]+", "", element.names)
    away = element.tag in FURNITURE_TAGS or bool(names and FURNITURE_NAMES.search(names))
    away = away or (element.tag == "header" and not inside_article)
    first = names.split()[0] if names.split() else ""
    return ("!" if away else "") + element.tag + ("." + first if first else "")


def outline(root: Element) -> Part:
    """The page's blocks as a tree; neighbours with the same shape are one part."""

    def finished(part: Part) -> Part:
        merged: list[Part] = []
        for inner in part.parts:
            if merged and merged[-1].shape == inner.shape:
                merged[-1].elements += inner.elements
                merged[-1].digest = (merged[-1].digest * 31 + inner.digest) & 0x7FFFFFFFFFFFFFFF
                merged[-1].chars += inner.chars
                merged[-1].linked += inner.linked
            else:
                merged.append(inner)
        for inner in merged:
            if inner.label[0] != "!":
                part.digest = (part.digest * 37 + inner.digest) & 0x7FFFFFFFFFFFFFFF
                part.chars += inner.chars
                part.linked += inner.linked
        part.parts = merged
        part.shape = f"{part.label}({','.join(p.shape for p in merged)})" if merged else part.label
        for inner in merged:
            inner.shape = ""
        return part

    top = Part("html", [root])
    # (part, children yet to be read, inside a link, inside an article)
    ahead = [(top, iter(root.children), False, False)]
    while ahead:
        part, children, link, article = ahead[-1]
        child = next(children, None)
        if child is None:
            ahead.pop()
            if not ahead or ahead[-1][0] is not part:
                finished(part)
                if ahead:
                    ahead[-1][0].parts.append(part)
        elif isinstance(child, str):
            if text := "".join(child.split()):
                part.digest = (part.digest * 41 + xxhash.xxh3_64_intdigest(text)) & 0x7FFFFFFFFFFFFFFF
                part.chars += len(text)
                part.linked += len(text) if link else 0
        elif child.tag in BLOCKS or child.names and label_of(child, article)[0] == "!":
            label = label_of(child, article)
            ahead.append((Part(label, [child]), iter(child.children), link, article or child.tag in ("article", "main")))
        else:
            ahead.append((part, iter(child.children), link or child.tag == "a", article))
    return top


def preorder(top: Part) -> Iterator[Part]:
    ahead = [top]
    while ahead:
        part = ahead.pop()
        yield part
        ahead.extend(reversed(part.parts))


def read_shape(shape: str) -> list[tuple[str, list[int]]]:
    """The (label, numbers of the inner nodes) of an outline's nodes in preorder, from its text form."""
    nodes: list[tuple[str, list[int]]] = []
    above: list[int] = []
    for label, sign in re.findall(r"([^(),]*)([(),]|$)", shape):
        if label:
            if above:
                nodes[above[-1]][1].append(len(nodes))
            nodes.append((label, []))
        if sign == "(":
            above.append(len(nodes) - 1)
        elif sign == ")":
            above.pop()
    return nodes


@lru_cache(maxsize=4096)
def matched_nodes(shape: str, wrapper: str) -> tuple[int, ...]:
    """For each node of `shape` its partner in `wrapper`, or -1, by simple tree matching.

    Partners have equal labels and partners above them, and keep the order of siblings. Of
    all such matchings one with the most pairs is taken.
    """
    left, right = read_shape(shape), read_shape(wrapper)
    if shape == wrapper:
        return tuple(range(len(left)))
    tables: dict[tuple[int, int], list[list[int]]] = {}
    sizes: dict[tuple[int, int], int] = {}
    levels_left, levels_right = by_depth(left), by_depth(right)
    # From the leaves up, so that the inner nodes' matchings are known; nodes match at equal depth only.
    for depth in range(min(len(levels_left), len(levels_right)) - 1, -1, -1):
        for a in levels_left[depth]:
            for b in levels_right[depth]:
                if left[a][0] != right[b][0]:
                    continue
                inner_a, inner_b = left[a][1], right[b][1]
                best = [[0] * (len(inner_b) + 1)]
                for x in inner_a:
                    row, before = [0], best[-1]
                    for j, y in enumerate(inner_b):
                        row.append(max(row[j], before[j + 1], before[j] + sizes.get((x, y), 0)))
                    best.append(row)
                tables[a, b] = best
                sizes[a, b] = best[-1][-1] + 1
    partner = [-1] * len(left)
    ahead = [(0, 0)] if (0, 0) in tables else []
    while ahead:
        a, b = ahead.pop()
        partner[a] = b
        best, i, j = tables[a, b], len(left[a][1]), len(right[b][1])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                ahead.append((left[a][1][i], right[b][1][j]))
    return tuple(partner)


def by_depth(nodes: list[tuple[str, list[int]]]) -> list[list[int]]:
    levels, level = [], [0]
    while level:
        levels.append(level)
        level = [inner for node in level for inner in nodes[node][1]]
    return levels


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; the empty text if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_outlines(pages: DataFrame) -> DataFrame:
    """(host, shape, nodes) of each page with text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                shapes, nodes = [], []
                for html in part.column(1).to_pylist():
                    top = outline(parse_page(html or ""))
                    shapes.append(top.shape)
                    nodes.append([(i, p.digest, p.chars, p.linked) for i, p in enumerate(preorder(top))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shapes, pa.string()), pa.array(nodes, pa.list_(NODE))], names=["host", "shape", "nodes"])

    return pages.select("host", "html").mapInArrow(run, f"host string, shape string, nodes {OUTLINE}")


def template_nodes(wrapper: str, nodes: list[dict]) -> list[int]:
    """The numbers of the wrapper's outermost nodes that hold no main text.

    nodes has for each node of the wrapper the pages that have it, whether its text is the
    same on all of them, and the length of all its texts and of the links in them.
    """
    facts = {n["node"]: n for n in nodes}
    tree = read_shape(wrapper)
    found, ahead = [], [(0, True)]
    while ahead:
        node, above_same = ahead.pop()
        label, inner = tree[node]
        fact = facts[node]
        tag = label.lstrip("!").split(".")[0]
        same = fact["same"] and fact["pages"] > 1
        # Where all of a page repeats, or most of it, the pages are copies, which says nothing of their parts.
        constant = same and not above_same and tag not in PROSE and 2 * fact["chars"] < facts[0]["chars"]
        menu = tag not in PROSE and node and fact["linked"] > MENU_LINKS * fact["chars"]
        if label[0] == "!" or constant or menu:
            found.append(node)
        else:
            ahead.extend((i, same) for i in inner)
    return sorted(found)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, template) of each host: its most frequent outline, and the nodes that are template."""
    merged = [F.count("*").alias("pages"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")]
    shapes = written(page_outlines(pages).select("host", "shape", F.inline("nodes")).groupBy("host", "shape", "node").agg(*merged), "outlines")
    wrappers = shapes.where("node = 0").groupBy("host").agg(F.max_by("shape", F.struct("pages", "shape")).alias("wrapper"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("shape", "wrapper", "node")]
            partner = [matched_nodes(shape, wrapper)[node] for shape, wrapper, node in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(partner, pa.int32())], names=[*batch.schema.names[2:], "partner"])

    kinds = "host string, wrapper string, pages bigint, low bigint, high bigint, chars bigint, linked bigint, partner int"
    joined = shapes.join(wrappers, "host").select("shape", "node", "host", "wrapper", "pages", "low", "high", "chars", "linked")
    aligned = joined.mapInArrow(align, kinds).where("partner >= 0")
    facts = aligned.groupBy("host", "wrapper", "partner").agg(
        F.sum("pages").alias("pages"), (F.min("low") == F.max("high")).alias("same"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
    )
    whole = facts.groupBy("host", "wrapper").agg(F.collect_list(F.struct(F.col("partner").alias("node"), "pages", "same", "chars", "linked")).alias("nodes"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template = [template_nodes(w, n) for w, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(template, pa.list_(pa.int32()))], names=["host", "wrapper", "template"])

    return whole.mapInArrow(decide, "host string, wrapper string, template array<int>")


def article_text(html: str, wrapper: str | None, template: list[int] | None) -> str:
    """The text of a page's blocks that its host's wrapper does not name as template.

    Parts that the wrapper lacks are judged by their tag and names alone.
    """
    root = parse_page(html)
    top = outline(root)
    partner = matched_nodes(top.shape, wrapper) if wrapper else None
    named = frozenset(template or ())
    left_out = set()
    for i, part in enumerate(preorder(top)):
        if part.label[0] == "!" or (partner and partner[i] in named):
            left_out.update(map(id, part.elements))
    return "\n\n".join(block_texts(root, left_out))


def main_text(pages: DataFrame, keep: list[str], html: str = "html", url: str = "url") -> DataFrame:
    """The columns `keep` and `text`, the main text of each page.

    Blocks are joined by two line breaks, with white space made one space. A null or empty
    page, and one with nothing but template, has an empty text. Pages without a readable URL
    count as one host. The text of a page that has no other page of its host is found by
    tags, names and links alone. Repeated rows get equal results. A kept column named text
    gives way to the result.
    """
    kept = [name for name in keep if name.lower() != "text"]
    kinds = ", ".join(f"`{n}` {t}" for n, t in pages.select(*kept).dtypes)
    hosted = pages.select(*[F.col(n).alias(f"kept_{i}") for i, n in enumerate(kept)], F.col(html).cast("string").alias("html"), host_of(F.col(url)).alias("host"))
    wrappers = written(host_wrappers(hosted), "wrappers")
    plan = plan_lookup(wrappers, key_counts_from=hosted.select("host"), key="host")
    joined = lookup_join(hosted.withColumn("place", F.xxhash64("html")), wrappers, "host", plan, salt_by=["place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(kept)):
                rows = zip(*(part.column(len(kept) + i).to_pylist() for i in range(3)), strict=True)
                texts = [article_text(h or "", w, t) for h, w, t in rows]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(texts, pa.string())], names=[*kept, "text"])

    ordered = joined.select(*[f"kept_{i}" for i in range(len(kept))], "html", "wrapper", "template")
    return ordered.mapInArrow(run, ", ".join(filter(None, [kinds, "text string"])))
