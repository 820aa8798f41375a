"""Fetched web pages to rows.

Spark has no HTML parser, so each page is parsed on the executors with
Python's standard ``html.parser`` inside ``mapInPandas``: pages stream
through in Arrow batches, one page at a time, and a malformed page yields
whatever elements parse instead of failing the task.  Filtering (status,
URL kind) happens in Spark first so only relevant pages reach Python.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}


CELL, ROW, SECTION = ("td", "th"), ("tr",), ("thead", "tbody", "tfoot")
#: Open elements of the same table that a new one of these ends, as end tags may be left out.
ENDS = {"td": CELL, "th": CELL, "tr": CELL + ROW, **dict.fromkeys(SECTION, CELL + ROW + SECTION)}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(parts).strip()

    def iter(self):
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                yield n
                stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def classes(self) -> list:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _end_open(self, tags):
        node = self.cur
        while node is not None and node.tag != "table":
            if node.tag in tags:
                self.cur = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self._end_open(ENDS.get(tag, ()))
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        pass
    return b.root


def _nearest(node: Node, tags) -> Node | None:
    p = node.parent
    while p is not None and p.tag not in tags:
        p = p.parent
    return p


def table_rows(table: Node) -> list:
    """Rows of a table (nearest-table ownership), each a list of cell nodes."""
    rows = []
    for tr in table.iter():
        if tr.tag == "tr" and _nearest(tr, ("table",)) is table:
            cells = [c for c in tr.iter() if c.tag in ("td", "th") and _nearest(c, ("tr",)) is tr]
            rows.append(cells)
    return rows


def tables_of(root: Node) -> list:
    return [n for n in root.iter() if n.tag == "table"]


def by_id(root: Node, element_id: str, tag: str | None = None) -> Node | None:
    for n in root.iter():
        if n.attrs.get("id") == element_id and (tag is None or n.tag == tag):
            return n
    return None


def by_class(root: Node, tag: str, cls: str) -> Node | None:
    for n in root.iter():
        if n.tag == tag and n.attrs.get("class") == cls:
            return n
    return None


# ------------------------------------------------------------ page batches

def _pages_ok(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


CELLS_SCHEMA = "page_id bigint, page string, table_idx int, row_idx int, col_idx int, cell string"


def _cells(batches):
    for pdf in batches:
        out = []
        for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            page = url.rsplit("/", 1)[-1]
            for ti, t in enumerate(tables_of(parse_html(html))):
                for ri, cells in enumerate(table_rows(t)):
                    for ci, c in enumerate(cells):
                        out.append((pid, page, ti, ri, ci, c.text()))
        yield pd.DataFrame(out, columns=["page_id", "page", "table_idx", "row_idx", "col_idx", "cell"])


def html_table_cells(pages: DataFrame) -> DataFrame:
    return _pages_ok(pages).select("page_id", "url", "html").mapInPandas(_cells, CELLS_SCHEMA)


WATCH_SCHEMA = "page_id bigint, url string, row_idx int, raw_symbol string"


def _watch_cells(batches):
    for pdf in batches:
        out = []
        for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            tables = tables_of(parse_html(html))
            pick = next((t for t in tables if "cwl-symbols" in t.classes()), None)
            if pick is None:
                pick = next((t for t in tables if "W(100%)" in t.classes()), None)
            if pick is None:
                continue
            ri = 0
            for cells in table_rows(pick):
                tds = [c for c in cells if c.tag == "td"]
                if tds:
                    out.append((pid, url, ri, tds[0].text()))
                    ri += 1
        yield pd.DataFrame(out, columns=["page_id", "url", "row_idx", "raw_symbol"])


def watchlist_cells(pages: DataFrame) -> DataFrame:
    """First cell of each data row of a page's symbol table."""
    return _pages_ok(pages).select("page_id", "url", "html").mapInPandas(_watch_cells, WATCH_SCHEMA)


LINKS_SCHEMA = "page_id bigint, link_idx int, link string"


def _links(link_class: str):
    def run(batches):
        for pdf in batches:
            out = []
            for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                cut = url.find("/s")
                root = url[:cut] if cut >= 0 else url
                i = 0
                for n in parse_html(html).iter():
                    if n.tag == "a" and n.attrs.get("class") == link_class and "href" in n.attrs:
                        out.append((pid, i, root + n.attrs["href"]))
                        i += 1
            yield pd.DataFrame(out, columns=["page_id", "link_idx", "link"])
    return run


def extract_links(pages: DataFrame, link_class: str = "a-link-normal s-no-outline") -> DataFrame:
    return _pages_ok(pages).select("page_id", "url", "html").mapInPandas(_links(link_class), LINKS_SCHEMA)


PRODUCT_SCHEMA = "page_id bigint, url string, title string, price string, rating string, reviews string, " \
                 "availability string"


def product_fields(root: Node) -> tuple:
    def txt(n):
        return n.text() if n is not None else None

    title = txt(by_id(root, "productTitle", "span")) or ""
    price = txt(by_class(root, "span", "a-price-whole"))
    if price is None:
        price = txt(by_id(root, "priceblock_dealprice", "span"))
    rating = txt(by_class(root, "i", "a-icon a-icon-star a-star-4-5"))
    if rating is None:
        rating = txt(by_class(root, "span", "a-icon-alt"))
    reviews = txt(by_id(root, "acrCustomerReviewText", "span"))
    avail = None
    box = by_id(root, "availability", "div")
    if box is not None:
        span = next((n for n in box.iter() if n.tag == "span" and n is not box), None)
        avail = txt(span)
    return (title, price or "", rating or "", reviews or "", avail if avail is not None else "Not Available")


def _products(batches):
    for pdf in batches:
        out = []
        for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            out.append((pid, url) + product_fields(parse_html(html)))
        yield pd.DataFrame(out, columns=["page_id", "url", "title", "price", "rating", "reviews", "availability"])


def product_listing(pages: DataFrame) -> DataFrame:
    """Product fields of '/dp/' pages, keeping rows with a title and no '<'."""
    prod = _pages_ok(pages).filter(F.col("url").contains("/dp/")).select("page_id", "url", "html")
    rows = prod.mapInPandas(_products, PRODUCT_SCHEMA)
    fields = ("title", "price", "rating", "reviews", "availability")
    clean = F.col("title") != ""
    for c in fields:
        clean = clean & ~F.col(c).contains("<")
    return rows.filter(clean)


METRIC_IDS = ("mkt-cap", "pe-ratio", "div-yield", "vol-avg", "eps")
METRIC_PATTERN = re.compile(r"(\D+?)([\d,.]+)")
METRICS_SCHEMA = "page_id bigint, metric_id string, label string, number_text string, page_time_text string"


def _metrics(batches):
    for pdf in batches:
        out = []
        for pid, html in zip(pdf["page_id"], pdf["html"]):
            root = parse_html(html)
            stamp = by_id(root, "page-time")
            stamp_text = stamp.text() if stamp is not None else None
            for mid in METRIC_IDS:
                node = by_id(root, mid)
                if node is None:
                    out.append((pid, mid, "N/A", None, stamp_text))
                    continue
                text = node.text()
                m = METRIC_PATTERN.match(text)
                if m:
                    out.append((pid, mid, m.group(1).strip(), m.group(2), stamp_text))
                else:
                    out.append((pid, mid, text, None, stamp_text))
        yield pd.DataFrame(out, columns=["page_id", "metric_id", "label", "number_text", "page_time_text"])


def page_metrics(pages: DataFrame) -> DataFrame:
    quotes = _pages_ok(pages).filter(F.col("url").contains("/quote/")).select("page_id", "html")
    raw = quotes.mapInPandas(_metrics, METRICS_SCHEMA)
    number = F.regexp_replace("number_text", ",", "")
    from barlake.functions.scalars import parse_decimal

    return raw.select(
        "page_id", "metric_id", "label", "number_text",
        parse_decimal(number).alias("value"),
        F.try_to_timestamp(F.trim("page_time_text"), F.lit("dd/MM/yyyy hh:mm a")).alias("page_time"),
    )
