"""Main text of web pages, by wrappers induced from pages of the same host.

A page is parsed into a tree of elements, and what menus, adverts, notices and
comments hold is left out by element and class names. What remains is an ordered
tree of text blocks. Simple tree matching aligns such trees: it finds the most
nodes that two trees have in common, parents with parents and children in their
order. Aligning the pages of a host one after the other, and keeping what each
adds, gives the host's wrapper. Then all its pages are aligned with the wrapper.
A node whose text stays the same on pages that otherwise differ is template,
inside an article too; the other nodes are slots for content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.graph import stored

#: A text is template if so many different pages of a host repeat it, and this share of those with its slot.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.5
#: Trees that are merged in one step, about; their wrappers are merged in the next, until a host and layout has one.
MERGED_TREES = 32
#: Elements below this depth count as part of the one above them.
DEPTH = 40
#: Pairs of siblings aligned in one matrix; longer lists are halved first.
CELLS = 1 << 21
#: Elements that end the block of text before them.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
HIDDEN = frozenset("aside audio button canvas dialog footer form head iframe input menu nav noscript object script select style svg template textarea title video".split())
#: Whole names in class, id or role that mark such parts. A name such as has-sidebar or comments-open tells of a layout and marks none.
MARKS = re.compile(
    r"(?:^|\s)(?!(?:page|post|entry)[_-]header)(?:(?:site|page|post|entry|main|top|bottom|primary|secondary|cookie|reader|user)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|banner|bar|body|box|buttons|consent|form|inner|items?|links|list|menu|nav|notice|posts|section|signup|slot|text|thread|unit|\d+))?(?=\s|$)",
    re.I,
)
MAIN = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
#: As in browsers, quotes only count after an equals sign, and a tag without an end takes the rest of the page.
TAG_END = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)(?:>|\Z)"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[([^>]*?)\]\]>|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+){TAG_END}", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?+|'[^']*+'?+|[^\s]*+))?+""")
#: An open element of the first set is closed by the start of one in the second.
CLOSED_BY = {"p": BLOCKS - {"body", "html", "option", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Node:
    """An element: its name, its children and strings, and whether it is no main text: ``other``, or ``marked`` if only by its class or as a form."""

    __slots__ = ("children", "kind", "main", "marked", "name", "other")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.children = name, []
        values = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(attributes))} if attributes else {}
        label = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
        self.kind = " ".join([name, *sorted(c for c in values.get("class", "").split() if not re.search(r"\d", c))]) if "class" in values else name
        unseen = "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", ""))
        self.main = name in ("article", "main") or bool(MAIN.search(label))
        self.marked = name == "form" or (name not in ("html", "body") and bool(MARKS.search(label)))
        self.other = name in HIDDEN or bool(unseen) or (self.marked and name not in ("article", "main", "header"))
        if unseen or (name in HIDDEN and name != "form"):
            self.marked = False


def parse(html: str) -> Node:
    """The element tree of a page, as browsers read missing end tags."""
    root = Node("html")
    open_nodes = [root]
    places: dict[str, list[int]] = {}  # where elements of a name are open
    blocks = [0]  # where blocks are open
    sections = [0]  # where parts with headings of their own are open

    def close(first: int) -> None:
        for node in reversed(open_nodes[first:]):
            places[node.name].pop()
        while sections[-1] >= first:
            sections.pop()
        del open_nodes[first:]
        while blocks[-1] >= first:
            blocks.pop()

    at = 0
    while at < len(html):
        tag = TOKEN.search(html, at)
        if html[at : tag.start() if tag else None]:
            open_nodes[-1].children.append(unescape(html[at : tag.start() if tag else None]))
        if not tag:
            break
        at = tag.end()
        if tag[1]:
            open_nodes[-1].children.append(tag[1])
        if not tag[3]:
            continue
        name = tag[3].lower()
        if tag[2]:
            if places.get(name) and (name in BLOCKS or places[name][-1] > blocks[-1]):
                close(places[name][-1])
            continue
        if name in ("html", "body") and len(open_nodes) == 1:
            continue
        if name in CLOSED_BY.get(open_nodes[blocks[-1]].name, ()):
            close(blocks[-1])
        node = Node(name, tag[4])
        node.other |= name == "header" and len(sections) == 1  # the site's, not an article's
        open_nodes[-1].children.append(node)
        if name in ("script", "style", "textarea", "title"):
            end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
            node.children.append(html[at : end.start() if end else None])
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[4].endswith("/"):
            places.setdefault(name, []).append(len(open_nodes))
            if name in BLOCKS:
                blocks.append(len(open_nodes))
            if name == "section" or (node.main and name not in ("html", "body")):
                sections.append(len(open_nodes))
            open_nodes.append(node)
    return root


def elements(node: Node) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node) and c.name not in VOID]


def code(text: str) -> int:
    """A 64-bit code of a text."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def open_wrappers(top: Node) -> None:
    """Let marked elements count as main text where they hold the only articles.

    With an article outside them, those inside are comments or links to others.
    """
    found: list[tuple] = []
    todo: list[tuple[Node, tuple | None]] = [(top, None)]
    while todo:
        node, around = todo.pop()
        for child in elements(node):
            if child.name in ("article", "main") and not child.other and not child.marked:
                if not around:
                    return
                found.append(around)
            elif not child.other or child.marked:
                todo.append((child, (child, around) if child.other else around))
    for around in found:
        while around and around[0].other:
            around[0].other = False
            around = around[1]


class Outline(NamedTuple):
    """The blocks of text of a page and the elements around them, in their order.

    ``depth`` and ``label`` (a code of the name) are those of each node; ``text``
    is the code of its text, 0 for an element around other nodes.
    """

    depth: list[int]
    label: list[int]
    text: list[int]


def text_blocks(html: str | None) -> tuple[list[str], Outline, int, bool]:
    """The blocks of text that are no menu, advert or the like; their outline; a code of the layout; whether they are from articles."""
    tree = parse(html or "")
    open_wrappers(tree)
    marked: list[Node] = []
    todo = [tree]
    while todo:
        node = todo.pop()
        if node.main and node.name in ("article", "main") and not node.other:
            marked.append(node)
            if node.name == "main":
                open_wrappers(node)
        elif not node.other:
            todo += reversed(elements(node))
    nodes: list[tuple[int, str, str]] = []  # depth, kind and text
    parts: list[str] = []

    def close() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            nodes.append((min(depth, DEPTH), "", text))

    for top in marked or [tree]:
        depth = 0
        todo = [top]
        while todo:
            item = todo.pop()
            if isinstance(item, int):
                close()
                depth = item
            elif isinstance(item, str):
                parts.append(item)
            elif item.name == "br":
                parts.append(" ")
            elif not item.other:
                if item.name in BLOCKS:
                    close()
                    todo.append(depth)
                    if depth < DEPTH:
                        nodes.append((depth, item.kind, ""))
                    depth += 1
                todo += reversed(item.children)
        close()
    return [text for _, _, text in nodes if text], *outlined(nodes), bool(marked)


def outlined(nodes: list[tuple[int, str, str]]) -> tuple[Outline, int]:
    """The outline of nodes without empty elements, those with nothing but a text as one node; and a code of the elements around all."""
    kept: list[tuple[int, str, str]] = []
    around = -1  # depth of the element that the last kept node is in
    for depth, kind, text in reversed(nodes):
        if text or depth == around:
            alone = not text and kept[-1][1] == "" and (len(kept) == 1 or kept[-2][0] <= depth)
            kept.append((depth, kind, kept.pop()[2] if alone else text))
            around = depth - 1
    kept.reverse()
    shared = []
    for i, (depth, kind, text) in enumerate(kept):
        if text or depth != i:
            break
        shared.append(kind)
    if sum(depth < len(shared) for depth, _, _ in kept) > len(shared):
        shared = shared[: min(depth for depth, _, _ in kept[len(shared) :])]
    labels = [code(kind.split(" ")[0]) for _, kind, _ in kept]
    return Outline([depth for depth, _, _ in kept], labels, [code(text) if text else 0 for _, _, text in kept]), code("\n".join(shared))


class Trees:
    """Simple tree matching. Subtrees of one shape have one number, so that two shapes are matched once."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.shapes: list[tuple[int, tuple[int, ...], int]] = []  # label, shapes below, nodes
        self.common: dict[tuple[int, int], int] = {}

    def read(self, outline: Outline) -> tuple[list[list[int]], list[int], list[int]]:
        """Of each node, and of the page around all as the last: the nodes below, the shape, and a code of everything in it."""
        size = len(outline.depth)
        below: list[list[int]] = [[] for _ in range(size + 1)]
        path: list[int] = []
        for i, depth in enumerate(outline.depth):
            while path and outline.depth[path[-1]] >= depth:
                path.pop()
            below[path[-1] if path else size].append(i)
            path.append(i)
        shape, content = [0] * (size + 1), [*outline.text, 0]
        for i in [*range(size - 1, -1, -1), size]:
            key = outline.label[i] if i < size else 0, tuple(shape[k] for k in below[i])
            if key not in self.numbers:
                self.numbers[key] = len(self.shapes)
                self.shapes.append((*key, 1 + sum(self.shapes[k][2] for k in key[1])))
            shape[i] = self.numbers[key]
            if below[i]:
                content[i] = hash(tuple(content[k] for k in below[i]))
        return below, shape, content

    def matched(self, a: int, b: int) -> int:
        """How many nodes two shapes have in common."""
        if a == b:
            return self.shapes[a][2]
        if self.shapes[a][0] != self.shapes[b][0]:
            return 0
        if (a, b) not in self.common:
            first, second = self.shapes[a][1], self.shapes[b][1]
            self.common[a, b] = 1 + int(self.best(first, second, None, None)[-1]) if first and second else 1
        return self.common[a, b]

    def weights(self, a: Sequence[int], b: Sequence[int], same: np.ndarray | None, unit: int) -> np.ndarray:
        """What it is worth to align each of the shapes ``a`` with each of ``b``."""
        (kinds, at), (others, to) = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True)
        worth = np.array([[self.matched(int(i), int(j)) for j in others] for i in kinds], np.int64)[at][:, to]
        return worth if same is None else worth * unit + (same & (worth > 0))

    def best(self, a: Sequence[int], b: Sequence[int], content_a: np.ndarray | None, content_b: np.ndarray | None, steps: list | None = None) -> np.ndarray:
        """The worth of aligning all of ``a`` with the first 0, 1, ... of ``b``; ``steps`` gets the same for each beginning of ``a``."""
        row, unit = np.zeros(len(b) + 1, np.int64), 1 + len(b)
        block = max(1, CELLS // len(b))
        for at in range(0, len(a), block):
            same = None if content_a is None else content_a[at : at + block, None] == content_b
            for worth in self.weights(a[at : at + block], b, same, unit):
                new = row.copy()
                np.maximum(new[1:], row[:-1] + worth, out=new[1:])
                row = np.maximum.accumulate(new)
                if steps is not None:
                    steps.append(row)
        return row

    def siblings(self, a: list[int], b: list[int], content_a: np.ndarray, content_b: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of places in two lists of shapes that have the most nodes in common; of such, the most with equal texts."""
        if a == b:
            return [(i, i) for i in range(len(a))]
        if not a or not b:
            return []
        if len(a) > 1 and len(a) * len(b) > CELLS:
            half = len(a) // 2
            left = self.best(a[:half], b, content_a[:half], content_b)
            right = self.best(a[:half - 1 : -1], b[::-1], content_a[:half - 1 : -1], content_b[::-1])
            cut = int(np.argmax(left + right[::-1]))
            after = self.siblings(a[half:], b[cut:], content_a[half:], content_b[cut:])
            return [*self.siblings(a[:half], b[:cut], content_a[:half], content_b[:cut]), *((i + half, j + cut) for i, j in after)]
        steps = [np.zeros(len(b) + 1, np.int64)]
        self.best(a, b, content_a, content_b, steps)
        pairs, j = [], len(b)
        for i in range(len(a), 0, -1):
            if steps[i][j] > steps[i - 1][j]:
                j = int(np.searchsorted(steps[i], steps[i][j]))
                pairs.append((i - 1, j - 1))
                j -= 1
        return pairs[::-1]

    def aligned(self, page: Outline, wrapper: Outline, read: tuple | None = None) -> dict[int, int]:
        """The node of the wrapper for each node of the page that has one. ``read`` is what ``read`` gives for the wrapper."""
        (below, shape, content), (places, form, known) = self.read(page), read or self.read(wrapper)
        found: dict[int, int] = {}
        todo = [(len(page.depth), len(wrapper.depth))]
        while todo:
            a, b = todo.pop()
            first, second = below[a], places[b]
            own, other = (np.array([codes[k] for k in nodes], np.int64) for codes, nodes in ((content, first), (known, second)))
            for i, j in self.siblings([shape[k] for k in first], [form[k] for k in second], own, other):
                found[first[i]] = second[j]
                todo.append((first[i], second[j]))
        return found

    def merged(self, wrapper: Outline, page: Outline) -> Outline:
        """The wrapper with the nodes that only the page has, each after the one that it follows there."""
        read = self.read(wrapper)
        found = self.aligned(page, wrapper, read)
        own, other = read[0], self.read(page)[0]
        of_page = {w: p for p, w in found.items()}
        out = Outline([], [], [])
        todo: list[tuple[int, int | None, int | None]] = [(-1, len(wrapper.depth), len(page.depth))]
        while todo:
            depth, w, p = todo.pop()
            if depth >= 0:
                source, node = (wrapper, w) if w is not None else (page, p)
                for values, column in zip(out, source, strict=True):
                    values.append(column[node])
                out.depth[-1] = depth
            below: list[tuple[int, int | None, int | None]] = []
            rest = iter(own[w] if w is not None else ())
            for k in other[p] if p is not None else ():
                if k in found:
                    for node in rest:
                        below.append((depth + 1, node, of_page.get(node)))
                        if node == found[k]:
                            break
                else:
                    below.append((depth + 1, None, k))
            below += [(depth + 1, node, None) for node in rest]
            todo += reversed(below)
        return out


def induced(pages: list[Outline]) -> Outline:
    """The wrapper of some pages: all their nodes, those that match as one."""
    trees, wrapper = Trees(), Outline([], [], [])
    for page in pages:
        wrapper = trees.merged(wrapper, page)
    return wrapper


def without_template(texts: list[str], page: Outline, slots: dict[int, int], template: set[tuple[int, int]], article: bool) -> list[str]:
    """The blocks of a page that are no template; ``slots`` are the nodes of the wrapper for those of the page.

    An article that would lose most of its text is a copy of others, not one
    with a template around its text, and stays whole.
    """
    leaves = [i for i, text in enumerate(page.text) if text]
    kept = [text for text, i in zip(texts, leaves, strict=True) if (slots.get(i), page.text[i]) not in template]
    return texts if article and 2 * sum(map(len, kept)) < sum(map(len, texts)) else kept


def main_text(html: str | None) -> str:
    """The blocks of main text of a single page, one a line."""
    return "\n".join(text_blocks(html)[0])


OUTLINE = "struct<depth:array<int>,label:array<long>,text:array<long>>"
LISTS = pa.struct([("depth", pa.list_(pa.int32())), ("label", pa.list_(pa.int64())), ("text", pa.list_(pa.int64()))])


def aligned_pages(host: pa.Array, layout: pa.Array, page: pa.Array, wrapper: pa.Array) -> Iterator[tuple[Outline, dict[int, int]]]:
    """Each page and its nodes' places in the wrapper, which is read once for all pages of its host and layout."""
    trees, known = Trees(), {}
    for i, at in enumerate(zip(host.to_pylist(), layout.to_pylist(), strict=True)):
        if at not in known:
            whole = Outline(**wrapper[i].as_py())
            known[at] = whole, trees.read(whole)
        own = Outline(**page[i].as_py())
        yield own, trees.aligned(own, *known[at])


def merged_wrappers(pages: DataFrame) -> DataFrame:
    """The ``wrapper`` of each ``host`` and ``layout`` with ``TEMPLATE_PAGES`` pages or more, merged from all of them.

    A tree that equals one in the wrapper adds no node, so each different tree is
    merged once. Trees are dealt into small groups, each merged by itself, then
    the wrappers of the groups likewise, so that no task merges all of a large host.
    """

    @F.arrow_udf(OUTLINE)
    def merged(groups: pa.Array) -> pa.Array:
        return pa.array([induced([Outline(**o) for o in own.as_py()])._asdict() for own in groups], LISTS)

    trees = pages.groupBy("host", "layout", F.col("outline.depth").alias("depth"), F.col("outline.label").alias("label")).agg(
        F.min("outline.text").alias("text"), F.count("*").alias("n"))
    trees = stored(trees.select("host", "layout", F.xxhash64("depth", "label").alias("nth"), F.struct("depth", "label", "text").alias("outline"), "n"), "trees")
    most = trees.groupBy("host", "layout").count().agg(F.max("count")).first()[0] or 0
    groups = 1
    while groups * MERGED_TREES < most:
        groups *= MERGED_TREES
    while groups:
        own = trees.groupBy("host", "layout", F.pmod("nth", F.lit(groups)).alias("nth")).agg(
            F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.col("nth").alias("of"), "outline"))).alias("own"))
        if groups == 1:
            own = own.where(f"n >= {TEMPLATE_PAGES}")
        trees = stored(own.select("host", "layout", "nth", merged("own.outline").alias("outline"), "n"), "wrappers")
        groups //= MERGED_TREES
    return trees.select("host", "layout", F.col("outline").alias("wrapper"))


def host_templates(pages: DataFrame) -> DataFrame:
    """The ``wrapper`` of each ``host`` and ``layout``, and its ``template``: nodes and the texts they repeat.

    ``pages`` has the ``outline`` of every page. Pages with the same text around
    a node count once for it. Layouts without a template are left out. The result
    is stored, so that its size is known and a small table travels to the pages.
    """

    @F.arrow_udf("array<struct<slot:int,text:long,rest:long>>")
    def slots(host: pa.Array, layout: pa.Array, page: pa.Array, wrapper: pa.Array) -> pa.Array:
        out = []
        for own, places in aligned_pages(host, layout, page, wrapper):
            total = sum(own.text)
            found = {(slot, own.text[i]) for i, slot in places.items() if own.text[i]}
            rows = [(slot, text, total - text) for slot, text in found] + [(slot, 0, total) for slot in {slot for slot, _ in found}]
            out.append([{"slot": slot, "text": text, "rest": (rest + 2**63) % 2**64 - 2**63} for slot, text, rest in rows])
        return pa.array(out, pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.int64()), ("rest", pa.int64())])))

    pages = pages.where("host != '' and size(outline.text) > 0")
    wrappers = merged_wrappers(pages)
    found = pages.join(wrappers, ["host", "layout"]).select("host", "layout", F.inline(slots("host", "layout", "outline", "wrapper")))
    count = found.distinct().groupBy("host", "layout", "slot", "text").agg(F.count("*").alias("n"))
    count = stored(count.where(f"n >= {TEMPLATE_PAGES}"), "slots")
    of_slot = count.where("text = 0").select("host", "layout", "slot", F.col("n").alias("of"))
    texts = count.where("text != 0").join(of_slot, ["host", "layout", "slot"]).where(f"n >= {TEMPLATE_SHARE} * of")
    texts = texts.groupBy("host", "layout").agg(F.collect_list(F.struct("slot", "text")).alias("template"))
    return stored(wrappers.join(texts, ["host", "layout"]), "templates")


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every whole page.

    One row per page: ``row`` (its columns but the html) and ``main_text``. Pages are
    parsed once and stored as blocks of text. The template of a host comes from all
    its pages of a layout, which is the elements around everything else; layouts with
    fewer than ``TEMPLATE_PAGES`` different pages, and pages without a host, have
    none. Null and empty pages have empty text.
    """

    @F.arrow_udf(f"struct<texts:array<string>,outline:{OUTLINE},layout:long,article:boolean>")
    def parsed(html: pa.Array) -> pa.Array:
        found = [text_blocks(h.as_py()) for h in html]
        columns = [pa.array(values, kind) for values, kind in zip(
            ([f[0] for f in found], [f[1]._asdict() for f in found], [f[2] for f in found], [f[3] for f in found]),
            (pa.list_(pa.string()), LISTS, pa.int64(), pa.bool_()), strict=True)]
        return pa.StructArray.from_arrays(columns, ["texts", "outline", "layout", "article"])

    host = F.lower(F.regexp_extract(F.col(f"`{url_column}`").cast("string"), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*others).alias("row"), host.alias("host"), parsed(F.col(f"`{html_column}`").cast("string")).alias("page"))
    rows = stored(rows.select("row", "host", "page.*"), "blocks")

    @F.arrow_udf("array<string>")
    def kept(host: pa.Array, layout: pa.Array, texts: pa.Array, page: pa.Array, wrapper: pa.Array, template: pa.Array, article: pa.Array) -> pa.Array:
        sets: dict[tuple, set[tuple[int, int]]] = {}
        out = []
        for i, (own, places) in enumerate(aligned_pages(host, layout, page, wrapper)):
            at = host[i].as_py(), layout[i].as_py()
            if at not in sets:
                sets[at] = {(t["slot"], t["text"]) for t in template[i].as_py()}
            out.append(without_template(texts[i].as_py(), own, places, sets[at], article[i].as_py()))
        return pa.array(out, pa.list_(pa.string()))

    rows = rows.join(host_templates(rows.select("host", "layout", "outline")), ["host", "layout"], "left")
    plain = rows.where("template is null").select("row", "texts")
    cleaned = rows.where("template is not null").select("row", kept("host", "layout", "texts", "outline", "wrapper", "template", "article").alias("texts"))
    return plain.union(cleaned).select("row", F.array_join("texts", "\n").alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
