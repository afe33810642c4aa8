"""Main text of web pages, with wrappers inferred for each layout of a host.

A page is read as a stream of text blocks in elements. Where it has an article or
main element, only the blocks inside can be its text, without adverts, reader comments and
teasers of other articles. All pages are grouped by host and layout, and aligned to
infer the wrapper of each group (see ``page_wrappers``). What belongs to the template
goes; what fills its slots is the text. In articles headings and labels stay, though each has them.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from climetrics.llm.page_wrappers import TEXT, Node, aligned, folded, has_slots, template_texts
from climetrics.llm.text import read_corpus
from climetrics.operators.joins import bounded
from climetrics.session import materialize

# One page can't tell template from text, and two may be alike by chance.
AGREEING_PAGES = 3
# Wrappers that a task holds before it passes them on, and parts in which those of a host are joined first.
HELD_WRAPPERS = 2000
PARTS = 64
# Elements deeper than this count as content of the one there.
DEEPEST = 150

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
LEFT_OUT = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu", "svg", "iframe", "object"}
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# These tell what follows or stands beside them, so they belong to an article even if all articles have them.
LABELS = HEADINGS | {"caption", "dt", "figcaption", "summary", "td", "th"}
# A class, id or role made up of these words marks an element as something other than the article.
LEFT_OUT_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                  "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
                  "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
                  "sponsored", "subscribe", "widget"}
# These may stand beside them in such a name, as in "share-buttons".
PLAIN_WORDS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "group", "icons", "inner",
               "item", "items", "left", "link", "links", "list", "main", "right", "section", "signup", "site", "top", "wrap",
               "wrapper", "articles", "content", "posts", "reader", "slot", "stories", "thread", "unit", "user"}

# A quote opens a value only after an equals sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?/][^>]*>|[^<]+|<", re.I | re.S)
OPEN_TAG = re.compile(r"<[a-z/!?]", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)
HOST = r"^[^:/?#]+://([^/?#]*)"
# A new element of these kinds ends an open one of its row.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _is_marked(name: str, label: str) -> bool:
    """Whether an element looks like something other than the article, by its name or its class, id or role."""
    if name in LEFT_OUT:
        return True
    if not label or name in HEADINGS or name in ("body", "html", "main"):
        return False
    names = (set(re.findall("[a-z]+", own)) for own in label.split())
    return any(words & LEFT_OUT_WORDS and words <= LEFT_OUT_WORDS | PLAIN_WORDS for words in names)


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


class _Element:
    """An element with the element before it in the same one, and how much text is in it, links apart."""

    __slots__ = ("name", "tag", "path", "outer", "before", "last", "block", "top", "branch", "depth", "in_content", "in_link", "marked", "chars",
                 "unlinked", "left_out", "hidden")

    def __init__(self, name: str, label: str, outer: _Element | None):
        self.name, self.outer, self.last = name, outer, None
        # Numbers in names tell pages apart, not layouts.
        self.tag = f"{name}.{re.sub('[0-9]+', '', label)}" if label else name
        if outer:
            self.before, outer.last = outer.last, self
            self.block = outer.block if name in INLINE else self
            self.depth, self.path = outer.depth + 1, _hash(outer.path, self.tag) if name not in INLINE else outer.path
            # The one around this below the body, and the last around it that wrappers look into.
            self.top = self if outer.name in ("", "html", "body") else outer.top
            self.branch = self if name not in INLINE and self.depth <= DEEPEST else outer.branch
        else:
            self.before, self.block, self.top, self.branch, self.depth, self.path = None, self, self, self, 0, 0
        within = bool(outer and outer.in_content)
        self.marked = _is_marked(name, label) or name == "header" and not within
        self.in_content = name in CONTENT or within
        # Comments and the like beside or in an article can't be the article, however long.
        self.hidden = bool(outer and outer.hidden) or self.marked and self.in_content
        self.in_link = name == "a" or bool(outer and outer.in_link)
        self.chars = self.unlinked = 0
        self.left_out = False


def _leave_out(elements: list[_Element]) -> None:
    """Leave out marked elements and teasers, but none that holds the longest article.

    Without an article, elements with more than half of the page's text stay. Link
    text counts only on pages without other text, so that a long menu is not taken for the text.
    """
    for element in reversed(elements[1:]):
        element.outer.chars += element.chars
        element.outer.unlinked += element.unlinked
    page, holders = elements[0], set()
    open_ones = [element for element in elements if element.name in CONTENT and not element.hidden]
    articles = [element for element in open_ones if element.name == "article"]
    longest = at = max(articles or open_ones, key=lambda element: element.chars, default=None)
    while at:
        holders.add(id(at))
        at = at.outer
    for element in articles:
        if id(element) in holders or 2 * element.chars > longest.chars:
            continue
        while element.outer and id(element.outer) not in holders:
            element = element.outer
        if element.outer is longest:
            continue  # a part of the article
        element.marked = True
        if element.before and element.before.name in HEADINGS and element.outer.name != "article":
            element.before.marked = True
    for element in elements[1:]:
        most = not holders and (2 * element.unlinked > page.unlinked if page.unlinked else 2 * element.chars > page.chars)
        element.left_out = element.outer.left_out or element.marked and not most and id(element) not in holders


def blocks(page: str) -> list[tuple[_Element, str]]:
    """The text blocks of a page outside menus, notices, forms and the like, with the element around each.

    Character references are decoded and white space becomes one space. Elements
    left open end with the element around them; a block element ends an open paragraph. The
    time grows with the length of the page, whatever is in it.
    """
    last = page.rfind(">") + 1
    if unfinished := OPEN_TAG.search(page, last):
        page = page[:unfinished.start()]
    elements = [_Element("", "", None)]
    stack, open_names = elements[:], Counter()
    held: list[tuple[_Element, str]] = []
    found: list[tuple[_Element, list[tuple[_Element, str]]]] = []

    def end_block() -> None:
        nonlocal held
        if held:
            found.append((stack[-1].block, held))
            held = []

    def close(names: set[str]) -> None:
        while (ended := stack.pop().name) not in names:
            open_names[ended] -= 1
        open_names[ended] -= 1

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if token[1] is None and (token[0][0] != "<" or token[0] == "<"):
                held.append((stack[-1], token[0]))
                length = len(token[0].strip())
                stack[-1].chars += length
                stack[-1].unlinked += 0 if stack[-1].in_link else length
            continue
        name = name.lower()
        if name in INLINE:
            if name in VOID:
                held.append((stack[-1], " "))
                continue
        else:
            end_block()
            if name in VOID:
                continue
        if token[2]:
            if open_names[name]:
                close({name})
            continue
        if name not in INLINE and open_names["p"]:
            close({"p"})
        if stack[-1].name in ENDS.get(name, ()):
            close({stack[-1].name})
        label = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])).lower() if "=" in token[4] else ""
        stack.append(_Element(name, label, stack[-1]))
        elements.append(stack[-1])
        open_names[name] += 1
    end_block()
    _leave_out(elements)
    texts = ((around, " ".join(html.unescape("".join(part for element, part in parts if not element.left_out)).split()))
             for around, parts in found)
    return [(around, text) for around, text in texts if text]


def article(found: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """The blocks inside article and main elements."""
    return [part for part in found if part[0].in_content]


def layout(found: list[tuple[_Element, str]]) -> int:
    """Hash of the elements with text that stand side by side below the page's body or outermost element."""
    return _hash(*sorted({element.top.tag for element, _ in found}))


def page_tree(found: list[tuple[_Element, str]]) -> Node:
    """The page as a wrapper of its own: its elements with text, from the outermost in."""
    page = Node("", 0, 1, False, None, [])
    nodes: dict[int, Node] = {}

    def node_of(element: _Element) -> Node:
        chain, element = [], element.branch
        while element.outer and id(element) not in nodes:
            chain.append(element)
            element = element.outer.branch
        node = nodes.get(id(element), page)
        for inner in reversed(chain):
            node.inside.append(Node(inner.tag, inner.path, 1, False, None, []))
            node = nodes[id(inner)] = node.inside[-1]
        return node

    for element, text in found:
        node_of(element).inside.append(Node(TEXT, element.path, 1, False, text, []))

    def fold(node: Node) -> Node:
        return node._replace(inside=folded([fold(inner) for inner in node.inside]))

    return fold(page)


def _key(around: _Element, text: str) -> int:
    """Hash of a block and its place, by which templates know it."""
    return _hash(around.path, text)


def slots(found: list[tuple[_Element, str]], template: Iterable[int]) -> list[tuple[_Element, str]]:
    """The blocks of the page's article, else all blocks, outside the template (hashes).

    Nothing goes where that would take all blocks, or half of an article: such pages are copies of each other.
    """
    known, inside = set(template), article(found)
    kept = [part for part in inside or found if not known or inside and part[0].name in LABELS or _key(*part) not in known]
    if inside and 2 * sum(len(text) for _, text in kept) <= sum(len(text) for _, text in inside):
        return inside
    return kept or found


def main_text(page: str, template: Iterable[int] = ()) -> str:
    """The blocks of the page that fill slots of its ``template`` (see :func:`slots`), joined by empty lines."""
    return "\n\n".join(text for _, text in slots(blocks(page), template))


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array, template: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "", own.as_py() or ()) for page, own in zip(pages, template)], pa.string())


def _rows(wrappers: dict[tuple[str, int], Node]) -> pa.RecordBatch:
    hosts, layouts = zip(*wrappers) if wrappers else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(layouts, pa.int64()),
                                       pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "layout", "wrapper"])


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers (host, layout, wrapper) of the pages (host, html) that a task has. Blocks are known by their hashes."""
    wrappers: dict[tuple[str, int], Node] = {}
    for batch in batches:
        for host_name, page in zip(*(column.to_pylist() for column in batch.columns)):
            found = blocks(page)
            if found:
                key = host_name, layout(found)
                tree = page_tree([(around, str(_key(around, text))) for around, text in article(found) or found])
                wrappers[key] = aligned(wrappers[key], tree) if key in wrappers else tree
        if len(wrappers) > HELD_WRAPPERS:
            yield _rows(wrappers)
            wrappers = {}
    yield _rows(wrappers)


def _align_wrappers(group: pa.Table) -> pa.Table:
    """One wrapper from those of the same host and layout."""
    packed = group.column("wrapper")
    wrapper = Node.of(json.loads(packed[0].as_py()))
    for other in packed[1:]:
        wrapper = aligned(wrapper, Node.of(json.loads(other.as_py())))
    return pa.Table.from_batches([_rows({(group.column("host")[0].as_py(), group.column("layout")[0].as_py()): wrapper})])


@F.arrow_udf(ArrayType(LongType()))
def _template(wrappers: pa.Array) -> pa.Array:
    """Hashes of the blocks in each template; none where pages have no slot, as they are copies of one."""
    nodes = (Node.of(json.loads(wrapper.as_py())) for wrapper in wrappers)
    return pa.array([[int(key) for _, key in template_texts(node, AGREEING_PAGES, CONTENT)] if has_slots(node) else []
                     for node in nodes], pa.list_(pa.int64()))


@F.arrow_udf(LongType())
def _layout(pages: pa.Array) -> pa.Array:
    """Layout of each page; null for those without text."""
    found = (blocks(page.as_py() or "") for page in pages)
    return pa.array([layout(own) if own else None for own in found], pa.int64())


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty for null and for anything else."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, layout, template) from pages (url, html): hashes of what the wrapper inferred from all pages has in common."""
    kind = "host string, layout long, wrapper string"
    partial = (pages.where("html IS NOT NULL").select(host(F.col("url")).alias("host"), "html").mapInArrow(_align_pages, kind)
               .withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS))))
    for keys in (["host", "layout", "part"], ["host", "layout"]):  # a host on all tasks is joined in parts first
        partial = partial.groupBy(*keys).applyInArrow(_align_wrappers, kind)
    return partial.select("host", "layout", _template("wrapper").alias("template")).where(F.size("template") > 0)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, ...) with the main text in ``text``; empty where there is none or html is null."""
    templates = materialize(host_templates(pages.select("url", "html")))
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name != "text"]
    own = pages.select("url", "html", F.struct("*").alias("page"))
    if templates.isEmpty():
        return own.select(*kept, _main_text("html", F.lit(None).cast("array<long>")).alias("text"))
    known = templates.select(F.col("host").alias("own_host"), F.col("layout").alias("own_layout"), "template")
    return (own.withColumn("layout", _layout("html"))
            .join(bounded(known), (host(F.col("url")) == F.col("own_host")) & (F.col("layout") == F.col("own_layout")), "left")
            .select(*kept, _main_text("html", "template").alias("text")))


def pages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
