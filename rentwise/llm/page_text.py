"""Main text of web pages by wrapper induction.

Pages of one host and one layout are filled from a common template. How often
each text recurs is counted over all pages of a host and of each of its layouts.
A page's tree of elements is also aligned with trees of other pages by simple
tree matching: the largest set of node pairs that keeps tags, parents and the
order of siblings. The article is the element that holds most of the text that
doesn't recur, as long as what stands around it mostly does. What the template
puts into it is left out: texts on most pages that stand at matching nodes.
Elements whose tag or class names their purpose (menus, adverts, forms,
comments) never count.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b[^>]*?(?:/>|>.*?(?:</\1\s*>|\Z))"
    # A quote starts a value only after an equals sign; a stray one is part of the tag.
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
DROPPED_TAGS = frozenset("aside button dialog footer form head menu nav".split())
#: Words of a class, id or role that mark what is not the article.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in one class name, as in "sidebar-left"; any other word changes its meaning.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons col column container content form group header icon icons inner item items "
    "left link links list main media outer page panel post posts primary right row secondary section site slot text title "
    "top unit wrap wrapper".split()
)
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_SCOPES = frozenset("article body div dl main ol section table td th ul".split())


@dataclass
class Node:
    """A block element with its child elements and the texts that stand directly in it."""

    tag: str
    parent: Node | None
    dropped: bool
    within_article: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


def _is_dropped(tag: str, attributes: str, within_article: bool) -> bool:
    if tag in DROPPED_TAGS or (tag == "header" and not within_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for a, b, c in _NAMES.findall(attributes):
        for name in (a or b or c).split():
            words = {w for w in _WORD.findall(_CAMEL.sub("-", name).lower()) if len(w) > 1}
            if not words.isdisjoint(DROPPED_NAMES) and words <= DROPPED_NAMES | LAYOUT_WORDS:
                return True
    return False


def parse(page: str) -> tuple[Node, list[str], list[Node]]:
    """The page's tree of block elements, its text blocks in order, and the element of each."""
    root = node = Node("", None, False)
    blocks: list[str] = []
    owners: list[Node] = []
    pieces: list[str] = []
    skipped: list[str] = []  # open inline elements inside one that is dropped

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text and not node.dropped:
                node.blocks.append(len(blocks))
                blocks.append(text)
                owners.append(node)

    for _, closing, tag, attributes, text in _TOKEN.findall(page):
        if text:
            if not skipped:
                pieces.append(text)
            continue
        tag = tag.lower()
        if not tag:
            continue
        if tag in VOID:
            if tag == "br":
                pieces.append(" ")
            elif tag == "hr":
                flush()
            continue
        if tag in INLINE:
            if skipped:
                if closing and tag in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(tag) :]
                elif not closing:
                    skipped.append(tag)
            elif attributes and not closing and _is_dropped(tag, attributes, True):
                skipped.append(tag)
            continue
        flush()
        skipped.clear()
        if closing:
            at = node
            while at.parent and at.tag != tag:
                at = at.parent
            if at.parent:
                node = at.parent
            continue
        # A new block ends an open paragraph, and a new item the item before it.
        ends = _CLOSES.get(tag, set()) | {"p"}
        at = node
        while at.parent and (at.tag in ends or at.tag not in _SCOPES):
            if at.tag in ends:
                node = at.parent
            at = at.parent
        within = node.within_article or node.tag in ("article", "main")
        child = Node(tag, node, node.dropped or _is_dropped(tag, attributes, within), within)
        node.children.append(child)
        if not attributes.endswith("/"):
            node = child
    flush()
    return root, blocks, owners


@dataclass
class Outline:
    """What an element looks like to the alignment: its tag, checksums of its texts and its children.

    Neighbouring children of one shape, such as paragraphs or the rows of a
    table, are one. Pages may be nested to any depth, so nothing here recurses.
    """

    tag: str
    texts: list[int]
    children: list[Outline]
    shape: int = 0  # stands for the tags of the element and all below

    def __post_init__(self) -> None:
        self.shape = self.shape or _number(f"{self.tag}({','.join(str(c.shape) for c in self.children)})")

    def absorb(self, other: Outline) -> None:
        """Add the texts of an outline of the same shape."""
        pairs = [(self, other)]
        while pairs:
            own, more = pairs.pop()
            own.texts += more.texts
            pairs += zip(own.children, more.children)

    def pack(self) -> str:
        """As JSON: tag, texts and number of children of every element, parents first."""
        found, stack = [], [self]
        while stack:
            node = stack.pop()
            found.append((node.tag, node.texts, len(node.children)))
            stack += reversed(node.children)
        return json.dumps(found, separators=(",", ":"))

    @staticmethod
    def unpack(packed: str) -> Outline:
        built: list[Outline] = []
        for tag, texts, count in reversed(json.loads(packed)):
            children = built[len(built) - count :][::-1]
            del built[len(built) - count :]
            built.append(Outline(tag, texts, children))
        return built[0]


def outline(root: Node, blocks: list[str]) -> Outline:
    """The outline of a page without its dropped elements."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [c for c in node.children if not c.dropped]
    built: dict[int, Outline] = {}
    for node in reversed(order):
        children: list[Outline] = []
        for child in node.children:
            if child.dropped:
                continue
            part = built.pop(id(child))
            if children and children[-1].shape == part.shape:
                children[-1].absorb(part)
            else:
                children.append(part)
        built[id(node)] = Outline(node.tag, [zlib.crc32(blocks[b].encode()) for b in node.blocks], children)
    return built[id(root)]


def _alignment(values: list[list[int]]):
    """Table of the best sums over pairs in order, for all first rows and columns."""
    width = len(values[0]) if values else 0
    if len(values) * width > 4096:
        table = np.zeros((len(values) + 1, width + 1), dtype=np.int32)
        for i, row in enumerate(values):
            table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + np.array(row)))
        return table
    table = [[0] * (width + 1)]
    for row in values:
        above, best = table[-1], [0]
        for j, value in enumerate(row):
            best.append(max(above[j + 1], best[j], above[j] + value))
        table.append(best)
    return table


def matched_texts(a: Outline, b: Outline) -> set[int]:
    """Checksums of texts that stand at matching elements of two pages.

    The matching is the largest that keeps tags, parents and the order of
    siblings. How many elements of two subtrees match depends on their shapes
    alone, so it is computed once for any two shapes.
    """
    sizes: dict[tuple[int, int], int] = {}
    stack = [(a, b)]
    while stack:
        x, y = stack[-1]
        if (x.shape, y.shape) in sizes:
            stack.pop()
            continue
        if x.tag != y.tag:
            sizes[x.shape, y.shape] = 0
            continue
        rows, columns = ({c.shape: c for c in n.children}.values() for n in (x, y))
        missing = [(c, d) for c in rows for d in columns if (c.shape, d.shape) not in sizes]
        if missing:
            stack += missing
            continue
        table = _alignment([[sizes[c.shape, d.shape] for d in y.children] for c in x.children])
        sizes[x.shape, y.shape] = 1 + int(table[-1][-1])
    found: set[int] = set()
    stack = [(a, b)] if a.tag == b.tag else []
    while stack:
        x, y = stack.pop()
        found |= set(x.texts) & set(y.texts)
        table = _alignment([[sizes[c.shape, d.shape] for d in y.children] for c in x.children])
        i, j = len(x.children), len(y.children)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                stack.append((x.children[i], y.children[j]))
    return found


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


@dataclass
class Template:
    """What the pages of a host, or of one of its layouts, have in common."""

    references: list[tuple[int, Outline]]  # number and outline of some pages
    common: set[int]  # checksums of the texts on more than half of the pages, at least three
    recurring: set[int]  # and of those on a tenth of them

    @staticmethod
    def read(packed: str) -> Template:
        found = json.loads(packed)
        pages, texts = found["pages"], found.get("texts") or []
        outlines = {page["number"]: Outline.unpack(page["outline"]) for page in found["references"]}
        return Template(
            list(outlines.items()),
            {t["text"] for t in texts if 2 * t["times"] > pages and t["times"] >= 3},
            {t["text"] for t in texts if 2 * t["times"] > pages or t["times"] >= 3},
        )


def _region(root: Node, owners: list[Node], sizes: list[int], fresh: set[int]) -> Node:
    """The element that holds the article; ``fresh`` are the blocks that don't recur."""
    held: dict[int, list[int]] = {}  # fresh and recurring characters per element
    marked: dict[int, Node] = {}
    for i, owner in enumerate(owners):
        held.setdefault(id(owner), [0, 0])[i not in fresh] += sizes[i]
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += node.children
    for node in reversed(order):  # children before their parents
        if id(node) not in held:
            continue
        if node.tag in ("article", "main"):
            marked[id(node)] = node
        if node.parent:
            above = held.setdefault(id(node.parent), [0, 0])
            above[0] += held[id(node)][0]
            above[1] += held[id(node)][1]
    if marked:
        # Of nested elements with the same text, the inner one comes first.
        return max(marked.values(), key=lambda m: (held[id(m)][0], sum(held[id(m)])))
    top = root
    while True:
        inner = max((c for c in top.children if c.children and id(c) in held), key=lambda c: held[id(c)][0], default=None)
        if not inner:
            return top
        (all_fresh, all_recurring), (new, recurring) = held[id(top)], held[id(inner)]
        if 2 * new <= all_fresh or all_recurring - recurring < all_fresh - new:
            return top
        top = inner


def extract(page: str | None, templates: list[Template]) -> str:
    """The main text of a page, given the templates of its layout and its host."""
    if not page:
        return ""
    root, blocks, owners = parse(page)
    if not blocks:
        return ""
    sums = [zlib.crc32(b.encode()) for b in blocks]
    common = set().union(*(t.common for t in templates))
    recurring = set().union(*(t.recurring for t in templates))
    matched: set[int] = set()
    if not common.isdisjoint(sums):
        own, number = outline(root, blocks), _number("\n".join(blocks))
        # A copy of the page itself says nothing about the template.
        for other, reference in {n: r for t in templates for n, r in t.references}.items():
            if other != number:
                matched |= matched_texts(own, reference)
    constant = common & matched
    fresh = {i for i, s in enumerate(sums) if s not in recurring}
    top = _region(root, owners, list(map(len, blocks)), fresh or set(range(len(blocks))))
    inside, stack = set(), [top]
    while stack:
        node = stack.pop()
        inside.add(id(node))
        stack += node.children
    chosen = []
    for i, owner in enumerate(owners):
        # A heading may stand outside a plain element that holds its article.
        heading = owner.tag == "h1" and i in fresh and top.tag not in ("article", "main")
        if (id(owner) in inside or heading) and sums[i] not in constant:
            chosen.append(blocks[i])
    return "\n".join(chosen)


def _learn_templates(pages: DataFrame) -> DataFrame:
    """Templates of ``pages`` (``host``, ``html``) as JSON, by ``host`` and ``layout``; null stands for all layouts."""

    def sketch(batches):
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                root, blocks, _ = parse(page.as_py())
                tree = outline(root, blocks)
                texts = sorted({zlib.crc32(b.encode()) for b in blocks})
                rows.append((host, tree.shape, _number("\n".join(blocks)), texts, tree.pack()))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "layout", "number", "texts", "outline"]
            )

    known = pages.where("host <> '' and html is not null").select("host", "html")
    sketches = known.mapInArrow(sketch, "host string, layout long, number long, texts array<long>, outline string")
    # Copies of a page count once.
    sketches = materialize(sketches.dropDuplicates(["host", "layout", "number"]), "page-sketches")
    groups = sketches.withColumn("layout", F.explode(F.array("layout", F.lit(None).cast("long"))))
    reference = F.struct("number", "outline")
    sizes = groups.groupBy("host", "layout").agg(
        F.count(F.lit(1)).alias("pages"), F.array(F.min(reference), F.max(reference)).alias("references")
    )
    # Of a written table Spark knows the size and broadcasts a small one.
    sizes = materialize(sizes.where("pages > 1"), "layouts")
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("layout").eqNullSafe(F.col("_layout"))
    texts = (
        groups.select("host", "layout", F.explode("texts").alias("text"))
        .groupBy("host", "layout", "text")
        .agg(F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .join(sizes.select(F.col("host").alias("_host"), F.col("layout").alias("_layout"), "pages"), same)
        .where("10 * times >= pages")
        .groupBy("_host", "_layout")
        .agg(F.sort_array(F.collect_list(F.struct("text", "times"))).alias("texts"))
    )
    packed = F.to_json(F.struct("pages", "references", "texts"))
    return materialize(sizes.join(texts, same, "left").select("host", "layout", packed.alias("template")), "templates")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars``. A null or empty page has an empty text. All pages of a host
    show its template; a page without a host, or alone on it, is judged by its
    elements alone. Other columns are left out.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = _learn_templates(rows)
    kinds = dict(pages.dtypes)

    def lay_out(batches):
        for batch in batches:
            layouts = []
            for page in batch.column("html"):
                root, blocks, _ = parse(page.as_py() or "")
                layouts.append(outline(root, blocks).shape)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, pa.int64())], [*batch.schema.names, "layout"])

    def work(batches):
        names = ["page_id", "url", "text"]
        known: dict[str, Template] = {}
        for batch in batches:
            texts = []
            for page, *found in zip(*(batch.column(name) for name in ("html", "of_layout", "of_host"))):
                templates = []
                for packed in dict.fromkeys(f.as_py() for f in found if f.is_valid):
                    if packed not in known:
                        if len(known) >= 1000:
                            known.clear()
                        known[packed] = Template.read(packed)
                    templates.append(known[packed])
                texts.append(extract(page.as_py(), templates))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    of_layout = templates.where("layout is not null").withColumnRenamed("template", "of_layout")
    of_host = templates.where("layout is null").select("host", F.col("template").alias("of_host"))
    return (
        rows.mapInArrow(lay_out, f"page_id {kinds['page_id']}, url string, html string, host string, layout long")
        .join(of_layout, ["host", "layout"], "left")
        .join(of_host, "host", "left")
        .select("page_id", "url", "html", "of_layout", "of_host")
        .mapInArrow(work, f"page_id {kinds['page_id']}, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
