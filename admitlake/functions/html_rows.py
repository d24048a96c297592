"""Listing the rows of the first table body of an HTML page.

Spark's XPath functions need well-formed XML and fail on ``<br>`` and
``&nbsp;``, so pages are parsed in Python: one pass per page, stopping at the
end of the first ``<tbody>``. One pattern splits pages of plain markup; all
others go to the standard ``html.parser``, with the same outcome. Everything
after this step works on the returned arrays with built-in column functions.

The text of an element is all text inside it, tags removed, comments
dropped, entities decoded (``&nbsp;`` is U+00A0), ``<br>`` adding nothing,
nothing stripped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import udf

from admitlake.functions.shipping import ship_by_value
from admitlake.schemas import PARSED_PAGE

ship_by_value(__name__)

# Elements that never have content or an end tag.
_VOID = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)


class _FirstTableBody(Exception):
    """Raised to stop parsing once the first table body has ended."""


class _RowCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.has_tbody = False
        self.inside = False
        self.depth = 0
        self.rows: list[dict] = []
        self.row: dict | None = None
        self.stack: list[dict] = []

    # -- rows -------------------------------------------------------------
    def _open_row(self) -> None:
        self.row = {
            "cells": [],
            "spans": [],
            "divs": [],
            "href": None,
            "paragraph": None,
            "cell_hrefs": [],
            "_seen_a": False,
            "_seen_p": False,
        }
        self.stack = []

    def _close_row(self) -> None:
        if self.row is None:
            return
        while self.stack:
            self._finish(self.stack.pop())
        row = self.row
        del row["_seen_a"], row["_seen_p"]
        self.rows.append(row)
        self.row = None

    def _finish(self, el: dict) -> None:
        slot = el.get("slot")
        if slot is None:
            return
        kind, index = slot
        text = "".join(el["chunks"])
        if kind == "paragraph":
            self.row["paragraph"] = text
        else:
            self.row[kind][index] = text

    # -- parser callbacks -------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.inside:
            if tag == "tbody" and not self.has_tbody:
                self.has_tbody = True
                self.inside = True
                self.depth = 1
            return
        if tag == "tbody":
            self.depth += 1
            return
        if tag == "tr":
            self._close_row()
            self._open_row()
            return
        row = self.row
        if row is None or tag in _VOID:
            return
        el: dict = {"tag": tag, "chunks": []}
        if tag == "td":
            el["slot"] = ("cells", len(row["cells"]))
            el["cell"] = len(row["cells"])
            row["cells"].append(None)
            row["cell_hrefs"].append(None)
        elif tag == "span":
            el["slot"] = ("spans", len(row["spans"]))
            row["spans"].append(None)
        elif tag == "div":
            el["slot"] = ("divs", len(row["divs"]))
            row["divs"].append(None)
        elif tag == "p" and not row["_seen_p"]:
            row["_seen_p"] = True
            el["slot"] = ("paragraph", 0)
        elif tag == "a":
            href = dict(attrs).get("href")
            if not row["_seen_a"]:
                row["_seen_a"] = True
                row["href"] = href
            for open_el in reversed(self.stack):
                if "cell" in open_el:
                    if not open_el.get("seen_a"):
                        open_el["seen_a"] = True
                        row["cell_hrefs"][open_el["cell"]] = href
                    break
        self.stack.append(el)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.inside:
            return
        if tag == "tbody":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.inside = False
                raise _FirstTableBody
            return
        if tag == "tr":
            self._close_row()
            return
        if self.row is None:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                while len(self.stack) > i:
                    self._finish(self.stack.pop())
                return

    def handle_data(self, data: str) -> None:
        if self.row is not None:
            for el in self.stack:
                el["chunks"].append(data)


# A text and the tag after it: a start tag with quoted attributes free of
# entities or an end tag, of an element whose content is not raw text; or a comment.
_PLAIN_TAG = re.compile(
    r"([^<]*)<(?:/([a-z][a-z0-9]*)>|!--[^<>-]*-->"
    r"|(?!script|style|textarea|title|xmp|iframe|no|plaintext)([a-z][a-z0-9]*)((?: [a-z-]+=\"[^\"<>&]*\")*)>)"
)
_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')


def _parse_plain(html: str) -> _RowCollector | None:
    """The rows of a page made of plain tags only up to the end of its first table body, else None.

    Such a page needs no tolerance for faulty markup, and one pattern splits it
    in a fraction of the time that ``html.parser`` takes.
    """
    parser, found = _RowCollector(), _PLAIN_TAG.match(html)
    try:
        while found:
            text, closed, opened, attributes = found.groups()
            if text and parser.row is not None:
                parser.handle_data(unescape(text) if "&" in text else text)
            if closed:
                parser.handle_endtag(closed)
            elif opened:
                parser.handle_starttag(opened, _ATTRIBUTE.findall(attributes))
            found = _PLAIN_TAG.match(html, found.end())
    except _FirstTableBody:
        return parser
    return None


def parse_table_rows(html: str | None) -> dict:
    """``{"has_tbody": bool, "rows": [row, ...]}`` for one page.

    A row holds ``cells``, ``spans``, ``divs`` (every div in document order,
    nested ones separately), ``href`` (first link of the row), ``paragraph``
    (first ``<p>``) and ``cell_hrefs`` (first link of each cell).
    """
    if not html:
        return {"has_tbody": False, "rows": []}
    plain = _parse_plain(html)
    if plain is not None:
        return {"has_tbody": True, "rows": plain.rows}
    parser = _RowCollector()
    try:
        parser.feed(html)
        parser.close()
    except _FirstTableBody:
        pass
    if parser.inside:
        parser._close_row()
    return {"has_tbody": parser.has_tbody, "rows": parser.rows}


# Pages whose rows are Python objects at the same time.
PAGES_AT_ONCE = 32

_TEXTS = pa.list_(pa.string())
_ROW = pa.struct(
    {"cells": _TEXTS, "spans": _TEXTS, "divs": _TEXTS, "href": pa.string(), "paragraph": pa.string(), "cell_hrefs": _TEXTS}
)
_PAGE = pa.struct({"has_tbody": pa.bool_(), "rows": pa.list_(_ROW)})


def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The parsed pages of batches of HTML, in order, at most ``PAGES_AT_ONCE`` in an array.

    For pages that are Arrow arrays already; ``table_rows`` parses a column.
    """
    for html in batches:
        for start in range(0, len(html), PAGES_AT_ONCE):
            yield pa.array([parse_table_rows(page.as_py()) for page in html.slice(start, PAGES_AT_ONCE)], _PAGE)


# Spark sends a plain UDF a hundred rows at a time, an Arrow UDF up to 64 MB.
# Pages are large, so with Arrow every worker's memory would grow with its task.
@udf(PARSED_PAGE, useArrow=False)
def _parse_page(html: str | None) -> dict:
    return parse_table_rows(html)


# Marked non-deterministic only so that the optimizer never copies the parse
# into a pushed-down filter: each page is parsed exactly once.
_parse_page_once = _parse_page.asNondeterministic()


def table_rows(html: Column) -> Column:
    """Column of ``struct<has_tbody, rows: array<row>>`` parsed from page HTML."""
    return _parse_page_once(html)
