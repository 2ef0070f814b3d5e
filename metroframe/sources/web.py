"""Web extraction over a table of fetched pages ``(page_id, url, status, content_type, body)``.

HTML is parsed per page with the standard library's ``html.parser`` into a
small element tree (unclosed cells, rows, list items and paragraphs are
closed implicitly).  Parsing runs inside ``mapInPandas`` and emits long rows;
de-duplication, filters, ranking and caps are Spark operations on them.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An opening tag closes these still-open elements first (up to the given boundary).
IMPLICIT_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "body", "main", "article", "section", "td", "th", "li"}),
}
SKIPPED = {"script", "style", "nav", "footer", "header"}
BLOCKS = {"p", "li", "h1", "h2", "h3", "h4", "td", "th"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs=None, parent=None):
        self.tag, self.attrs, self.children, self.parent = tag, dict(attrs or []), [], parent

    def text(self, skip: set | None = None) -> str:
        """Text content in document order, leaving out ``skip`` elements."""
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif not (skip and node.tag in skip):
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self, skip: set | None = None):
        """Elements in document order, not descending into ``skip`` tags."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if skip and node.tag in skip:
                continue
            yield node
            stack.extend(reversed([c for c in node.children if not isinstance(c, str)]))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in IMPLICIT_CLOSE:
            closes, boundary = IMPLICIT_CLOSE[tag]
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in boundary:
                    break
                if t in closes:
                    del self.stack[i:]
                    break
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Sections of unknown kinds, such as ``<![x[y]]>``, are comments to a browser."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def parse_html(body: str) -> Node:
    builder = TreeBuilder()
    builder.feed(body)
    builder.close()
    return builder.root


def collapse(text: str) -> str:
    return re.sub(r"\s+", " ", text).strip()


def html_pages(pages: DataFrame) -> DataFrame:
    """One row per page id with an HTML body (the earliest fetch when a page was stored twice)."""
    is_html = F.col("body").isNotNull() & (
        F.lower(F.coalesce(F.col("content_type"), F.lit(""))).contains("html") | F.ltrim("body").startswith("<"))
    first = pages.where(is_html).groupBy("page_id").agg(
        F.min(F.struct("fetched_at", "url", "body")).alias("f"))
    return first.select("page_id", "f.url", "f.body")


# --- links ---------------------------------------------------------------------------


def _anchors(batches):
    for b in batches:
        out = []
        for r in b.itertuples(index=False):
            root = parse_html(r.body)
            pos = 0
            for node in root.iter():
                if node.tag == "a" and "href" in node.attrs:
                    href = node.attrs.get("href") or ""
                    try:
                        target = urljoin(r.url, href)
                    except ValueError:  # not an address, such as an unclosed [
                        continue
                    out.append((r.page_id, pos, target, node.text().strip()))
                    pos += 1
        yield pd.DataFrame(out, columns=["page_id", "seq", "url", "text"])


def page_links(pages: DataFrame, pattern: str | None = None, cap: int = 100) -> DataFrame:
    """Resolved anchor links per page, filtered by a case-insensitive pattern, first occurrence per URL.

    ``position`` ranks kept links; only the first ``cap`` are returned and
    ``total`` counts all kept links.
    """
    links = html_pages(pages).mapInPandas(_anchors, "page_id long, seq int, url string, text string")
    if pattern:
        links = links.where(F.col("url").rlike(f"(?i){pattern}"))
    firsts = links.groupBy("page_id", "url").agg(F.min(F.struct("seq", "text")).alias("f"))
    w = Window.partitionBy("page_id").orderBy("f.seq")
    ranked = firsts.select("page_id", "url", F.substring("f.text", 1, 200).alias("text"),
                           (F.row_number().over(w) - 1).cast("int").alias("position"),
                           F.count(F.lit(1)).over(Window.partitionBy("page_id")).cast("int").alias("total"))
    return ranked.where(F.col("position") < cap).select("page_id", "position", "url", "text", "total")


# --- visible text ------------------------------------------------------------------------


def matches(node: Node, selector: str) -> bool:
    """Whether an element matches a tag (``p``), class (``.note``) or id (``#main``) selector."""
    if selector.startswith("."):
        return selector[1:] in (node.attrs.get("class") or "").split()
    if selector.startswith("#"):
        return node.attrs.get("id") == selector[1:]
    return node.tag == selector.lower()


def _blocks(limit: int, selector: str | None = None):
    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                root = parse_html(r.body)
                scope = None
                for tag in ("main", "article", "body"):
                    scope = next((n for n in root.iter(SKIPPED) if n.tag == tag), None)
                    if scope is not None:
                        break
                scope = scope or root
                pos = 0
                for node in (root if selector else scope).iter(SKIPPED):
                    if (matches(node, selector) if selector else node.tag in BLOCKS):
                        t = collapse(node.text(SKIPPED))
                        if t:
                            out.append((r.page_id, pos, t))
                            pos += 1
                            if pos >= limit:
                                break
            yield pd.DataFrame(out, columns=["page_id", "position", "text"])
    return run


def page_text(pages: DataFrame, limit: int = 200, selector: str | None = None) -> DataFrame:
    """Visible text blocks (p, li, h1-h4, td, th) of the main content, scripts and navigation removed.

    With a ``selector`` (tag, ``.class`` or ``#id``), the blocks are the
    matching elements anywhere in the page instead.
    """
    return html_pages(pages).mapInPandas(_blocks(limit, selector), "page_id long, position int, text string")


# --- tables ---------------------------------------------------------------------------------


def _rows_of(table: Node):
    """(header cells, body rows) of a table, not descending into nested tables."""
    header, body = None, []
    for node in table.iter():
        if node is not table and node.tag == "table":
            continue
        if node.tag != "tr" or _owner_table(node) is not table:
            continue
        cells = [c for c in node.children if not isinstance(c, str) and c.tag in ("td", "th")]
        texts = [c.text().strip() for c in cells]
        in_head = _inside(node, "thead", table)
        if header is None and (in_head or (not body and cells and all(c.tag == "th" for c in cells))):
            header = texts
        elif in_head:
            header = texts
        else:
            body.append(texts)
    return header, body


def _owner_table(node: Node):
    p = node.parent
    while p is not None and p.tag != "table":
        p = p.parent
    return p


def _inside(node: Node, tag: str, stop: Node) -> bool:
    p = node.parent
    while p is not None and p is not stop:
        if p.tag == tag:
            return True
        p = p.parent
    return False


def clean_table(header, body):
    """Trimmed headers; all-empty rows dropped, then columns empty in every kept row."""
    width = max([len(header or [])] + [len(r) for r in body]) if (header or body) else 0
    names = list(header or [])
    names += [str(i) for i in range(len(names), width)]
    rows = [r + [""] * (width - len(r)) for r in body]
    rows = [r for r in rows if any(v != "" for v in r)]
    keep = [j for j in range(width) if any(r[j] != "" for r in rows)]
    return [names[j] for j in keep], [[r[j] for j in keep] for r in rows]


def _tables(limit: int, index: int | None):
    def run(batches):
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                tables = [n for n in parse_html(r.body).iter() if n.tag == "table"][:limit]
                for t_index, t in enumerate(tables):
                    if index is not None and t_index != index:
                        continue
                    names, rows = clean_table(*_rows_of(t))
                    for ri, row in enumerate(rows):
                        for name, value in zip(names, row):
                            out.append((r.page_id, t_index, ri, name, value, len(rows), len(names)))
            yield pd.DataFrame(out, columns=["page_id", "table_index", "row_index", "column", "value", "rows", "columns"])
    return run


CELL_SCHEMA = "page_id long, table_index int, row_index int, column string, value string, rows int, columns int"


def table_cells(pages: DataFrame, limit: int = 20, index: int | None = None) -> DataFrame:
    """Cleaned cells of the first ``limit`` tables of each page (or only table ``index``)."""
    return html_pages(pages).mapInPandas(_tables(limit, index), CELL_SCHEMA)


NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def table_inventory(pages: DataFrame, limit: int = 20) -> DataFrame:
    """Per kept column of each non-empty table: the cleaned shape, the header and its kind."""
    cells = table_cells(pages, limit)
    numeric = F.regexp_replace(F.regexp_replace(F.trim("value"), ",", ""), r"^\$", "").rlike(NUMBER_TEXT)
    return cells.groupBy("page_id", "table_index", "column").agg(
        F.first("rows").alias("rows"), F.first("columns").alias("columns"),
        F.count_if((F.col("value") != "") & ~numeric).alias("_text"),
    ).select("page_id", "table_index", "rows", "columns", "column",
             F.when(F.col("_text") == 0, "number").otherwise("text").alias("kind"))


# --- JSON records ------------------------------------------------------------------------------

RECORD_KEYS = ["records", "data", "results", "items", "result", "value", "rows"]


class _Number(str):
    """A JSON number as written, so that long ones keep all digits."""


class _Members(list):
    """Keys and values of a JSON object, in the order given."""


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _compact(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Members):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    lone_surrogate = isinstance(value, str) and any("\ud800" <= c <= "\udfff" for c in value)
    return json.dumps(value, ensure_ascii=lone_surrogate)


def record_texts(body: str | None) -> tuple[bool, list[str | None] | None]:
    """Whether a body is a JSON object or array, and the elements of its record array; those that aren't objects are None.

    The records are the root array, or the first array under a known key,
    each key tried at the root and then inside the object under ``result``.
    """
    try:
        root = json.loads(body or "", object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_not_json)
        found = root if isinstance(root, list) and not isinstance(root, _Members) else None
        if isinstance(root, _Members):
            outer = dict(root)
            inner = dict(outer["result"]) if isinstance(outer.get("result"), _Members) else {}
            values = [place.get(key) for key in RECORD_KEYS for place in (outer, inner)]
            found = next((v for v in values if isinstance(v, list) and not isinstance(v, _Members)), None)
        return isinstance(root, list), None if found is None else [_compact(x) if isinstance(x, _Members) else None for x in found]
    except (ValueError, RecursionError):
        return False, None


def _json_bodies(pages: DataFrame) -> DataFrame:
    """(page_id, url, is_json, records) of the first fetch of each page."""
    order = [c for c in ("fetched_at",) if c in pages.columns]
    first = pages.where(F.col("body").isNotNull()).groupBy("page_id").agg(
        F.min(F.struct(*order, "body", "url")).alias("f")).select("page_id", "f.url", "f.body")

    def parse(batches):
        for b in batches:
            found = [record_texts(x) for x in b["body"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "is_json": [x for x, _ in found],
                                "records": [x for _, x in found]})

    likely = first.where(F.col("body").rlike(r"^\s*[\[{]"))
    return likely.mapInPandas(parse, "page_id long, url string, is_json boolean, records array<string>")


def json_records(pages: DataFrame) -> DataFrame:
    """Record objects of JSON bodies (see ``record_texts``), as compact JSON text with keys in the order given."""
    rows = _json_bodies(pages).select("page_id", F.posexplode("records").alias("record_index", "record"))
    return rows.where(F.col("record").isNotNull())


def non_tabular(pages: DataFrame) -> DataFrame:
    """JSON bodies without any record."""
    empty = F.size(F.filter(F.coalesce("records", F.array().cast("array<string>")), lambda x: x.isNotNull())) == 0
    return _json_bodies(pages).where(F.col("is_json") & empty).select("page_id", "url")


# --- hosts -------------------------------------------------------------------------------------


def known_domain(pages: DataFrame, domains: list[str]) -> DataFrame:
    """Lower-cased host of each URL and whether it is a listed domain or a subdomain of one.

    The host is read from the text, so that a blank or an underscore in a URL does not hide it.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^@/?#]*@)?(\[[^\]/?#]*\]|[^/:?#]*)", 1))
    host = F.when(host != "", host)
    listed = [d.lower() for d in domains]
    known = F.lit(False)
    for d in listed:
        known = known | (host == d) | host.endswith("." + d)
    return pages.select("page_id", host.alias("host"), F.when(host.isNotNull(), known).otherwise(F.lit(False)).alias("known"))
