"""Finding the anchors of HTML pages, on the executors.

Spark has no HTML reader, so each page is scanned in Python inside an
Arrow-batched ``mapInArrow``: a tokenizer splits the markup into tags, comments
and text (the rules of the standard library's ``html.parser``, several times
faster), and a stack of open elements repairs the markup the way a browser
does for the cases listing pages need:

* tag and attribute names are case-insensitive;
* comments, ``<script>`` and ``<style>`` hold no anchors;
* an anchor ends at ``</a>``, at the next ``<a>`` start tag, or when an element
  that was open before it closes (``<td><a href=x>f</td>``);
* character references are decoded in text and attribute values;
* the first of duplicate attributes wins and a valueless ``href`` is ''.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.sources.arrow_types import arrow_type

# Elements that never have content, so they are never on the open-element stack.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
     "param", "source", "track", "wbr"]
)

# A start tag of the key closes the nearest open element of the listed kinds,
# searching no further than the listed boundaries.
_IMPLIED_END = {
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr", "td", "th"), ("table", "tbody", "thead", "tfoot")),
    "li": (("li",), ("ul", "ol")),
    "option": (("option",), ("select",)),
}


# Markup tokens, tried in this order at each '<'.  Text is whatever lies
# between them.  Comments close at '-->' or '--!>'; some elements hold only text
# up to their end tag; a start tag runs to the first '>' outside a quoted
# attribute value.  Markup that never closes takes the rest of the page, as in a
# browser.  Quantifiers give nothing back, so a page is scanned once.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<raw>script|style|title|textarea)(?=[\t\n\r\f />])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>(?P<body>.*?)(?=</(?P=raw)[\s/>]|\Z)"""
    r"""|<(?P<start>[A-Za-z][^\t\n\r\f />\x00]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</(?P<end>[A-Za-z][^\t\n\r\f />\x00]*+)[^>]*+>"""
    r"""|<[!?][^>]*+>"""
    r"""|<(?:/?[A-Za-z]|[!?]).*""",
    re.S | re.I,
)
# An attribute's name and, after an equals sign, its value: quoted or up to the
# next white space.
_ATTR = re.compile(
    r"""(?P<name>[^\s/][^\s/=]*+)(?P<value>\s*+=\s*+(?:"(?P<double>[^"]*+)"|'(?P<single>[^']*+)'|(?P<plain>\S*+)))?"""
)


def _first_href(attrs: str) -> str | None:
    """Value of the first href attribute, references decoded; '' when it has
    no value; None when absent."""
    for m in _ATTR.finditer(attrs):
        if m["name"].lower() == "href":
            return unescape(m["double"] or m["single"] or m["plain"] or "")
    return None


def scan_anchors(html: str) -> list[tuple[str, str | None]]:
    """Anchors of one page as ``(text, href)`` in document order.

    Keeps a stack of open elements.  The open anchor is remembered by its
    stack position, so it ends when the stack is cut at or below it: by its
    own end tag, by another ``<a>``, by the end tag of an element opened
    before it, or by a start tag that implicitly closes such an element.
    """
    anchors: list[tuple[str, str | None]] = []
    stack: list[str] = []
    open_tags: Counter[str] = Counter()  # of the stack, so that end tags without a start cost no search
    at = -1  # stack position of the open anchor, -1 when none
    href: str | None = None
    text: list[str] = []
    pos = 0

    def cut(index: int) -> None:
        nonlocal at, href, text
        if 0 <= at and index <= at:
            anchors.append(("".join(text), href))
            at, href, text = -1, None, []
        open_tags.subtract(stack[index:])
        del stack[index:]

    def push(tag: str) -> None:
        stack.append(tag)
        open_tags[tag] += 1

    for m in _TOKEN.finditer(html):
        if at >= 0 and m.start() > pos:
            text.append(unescape(html[pos:m.start()]))
        pos = m.end()
        kind = m.lastgroup
        if kind == "attrs":
            tag = m.group("start").lower()
            if tag in VOID_ELEMENTS:
                continue
            implied = _IMPLIED_END.get(tag)
            if implied is not None and any(open_tags[k] for k in implied[0]):
                kinds, bounds = implied
                for i in range(len(stack) - 1, -1, -1):
                    name = stack[i]
                    if name in kinds:
                        cut(i)
                        break
                    if name in bounds:
                        break
            if tag == "a":
                if at >= 0:
                    cut(at)
                push("a")
                at, href, text = len(stack) - 1, _first_href(m.group("attrs")), []
            else:
                push(tag)
        elif kind == "end":
            tag = m.group("end").lower()
            if open_tags[tag]:
                i = len(stack) - 1
                while stack[i] != tag:
                    i -= 1
                cut(i)
        elif kind == "body" or kind == "raw":
            tag = m.group("raw").lower()
            push(tag)
            if at >= 0 and m.group("body"):
                text.append(unescape(m.group("body")) if tag in ("title", "textarea") else m.group("body"))
    if at >= 0:
        if pos < len(html):
            text.append(unescape(html[pos:]))
        anchors.append(("".join(text), href))
    return anchors


# Page source scanned before its anchors are handed on, in characters.
PIECE_CHARS = 1 << 20


def _anchor_rows(batches, passthrough: list[str], schema: pa.Schema, keep_empty: bool):
    """Anchors of the batches' pages.  Pages are taken out of their batch one by
    one, and anchors leave after every ``PIECE_CHARS`` of source, so a worker holds
    little besides the batch itself."""
    for batch in batches:
        kept = [batch.column(batch.schema.get_field_index(c)) for c in passthrough]
        rows, ids, texts, hrefs = [], [], [], []
        scanned = 0

        def piece() -> pa.RecordBatch:
            take = pa.array(rows, type=pa.int64())
            columns = [c.take(take) for c in kept]
            columns += [
                pa.array(ids, type=pa.int32()),
                pa.array(texts, type=pa.string()),
                pa.array(hrefs, type=pa.string()),
            ]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for row, page in enumerate(batch.column(batch.schema.get_field_index("html"))):
            html = page.as_py()
            if html is None:
                continue
            found = scan_anchors(html)
            for position, (text, href) in enumerate(found, start=1):
                rows.append(row)
                ids.append(position)
                texts.append(text)
                hrefs.append(href)
            if keep_empty and not found:
                rows.append(row)
                ids.append(None)
                texts.append(None)
                hrefs.append(None)
            scanned += len(html)
            if scanned >= PIECE_CHARS:
                yield piece()
                rows, ids, texts, hrefs = [], [], [], []
                scanned = 0
        yield piece()


def extract_anchors(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per anchor of every page with non-NULL ``html``.

    Output: the page's other columns, then ``id`` (1-based position among all
    anchors of the page), ``text`` (all text inside the anchor, '' when none)
    and ``href`` (first href value, '' when valueless, NULL when absent).
    With ``keep_empty`` a page without anchors gives one row whose ``id``,
    ``text`` and ``href`` are NULL, so per-page counts need no second scan.
    Select the columns you need before calling, since Spark cannot prune
    columns through a Python stage.
    """
    ship_package(pages.sparkSession)
    passthrough = [f.name for f in pages.schema.fields if f.name != "html"]
    out_fields = [f for f in pages.schema.fields if f.name != "html"] + [
        T.StructField("id", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema(
        [pa.field(f.name, arrow_type(f.dataType)) for f in out_fields]
    )

    def scan(batches):
        return _anchor_rows(batches, passthrough, arrow_schema, keep_empty)

    return spread(pages.where(pages["html"].isNotNull()), "page_id").mapInArrow(scan, out_schema)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a page table over every core, since the scan is CPU-bound.
    Only a table of as many files as cores is scanned where it lies: Spark also
    counts splits inside a file, but the rows of a small Parquet file all go to one
    of them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores, key)
