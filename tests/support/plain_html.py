"""Reference HTML table parser built on the standard library, used to verify the Spark expressions."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser


@dataclass
class Element:
    tag: str
    attributes: dict
    pieces: list = field(default_factory=list)

    @property
    def text(self):
        return " ".join("".join(self.pieces).split())

    def has_class(self, name):
        return name in (self.attributes.get("class") or "").split()


@dataclass
class Table:
    element: Element
    depth: int
    rows: list = field(default_factory=list)
    anchors: list = field(default_factory=list)
    open_group: str | None = None
    open_row: list | None = None
    open_cell: Element | None = None
    open_anchor: Element | None = None

    @property
    def texts(self):
        return [[cell.text for cell in row] for row in self.rows]


class _TableParser(HTMLParser):
    _ROW_GROUPS = ("tbody", "thead", "tfoot", "caption", "colgroup", "col")
    _UNSHOWN = ("script", "style")

    def __init__(self):
        super().__init__()
        self.tables = []
        self._open = []
        self._shown = True

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)))
        self._shown = tag not in self._UNSHOWN
        if tag == "table":
            for table in self._open:
                table.open_anchor = None
            if self._open and not (
                self._open[-1].open_cell or self._open[-1].open_group == "caption"
            ):
                self._open.pop()
            self.tables.append(Table(element, len(self._open)))
            self._open.append(self.tables[-1])
        elif self._open:
            table = self._open[-1]
            self._end_part(table, tag)
            if tag in self._ROW_GROUPS:
                table.open_group = tag
            elif tag in ("tr", "td", "th") and table.open_group not in (
                "thead",
                "tfoot",
            ):
                table.open_group = "tbody"
            if tag in ("tr", "td", "th") and table.open_row is None:
                table.open_row = []
                table.rows.append(table.open_row)
            if tag in ("td", "th"):
                table.open_cell = element
                table.open_row.append(element)
            if tag == "a":
                table.open_anchor = element
                for enclosing_table in self._open:
                    enclosing_table.anchors.append(element)

    def handle_endtag(self, tag):
        self._shown = True
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in self._ROW_GROUPS:
            if tag == self._open[-1].open_group:
                self._end_part(self._open[-1], tag)
                self._open[-1].open_group = None
        elif self._open:
            cell = self._open[-1].open_cell
            if not (cell and {tag, cell.tag} == {"td", "th"}):
                self._end_part(self._open[-1], tag)

    def handle_data(self, data):
        if self._open and self._shown:
            for element in filter(
                None, (self._open[-1].open_cell, self._open[-1].open_anchor)
            ):
                element.pieces.append(data)

    def _end_part(self, table, tag):
        if tag in ("tr", *self._ROW_GROUPS):
            table.open_row = None
        if tag in ("td", "th", "tr", *self._ROW_GROUPS):
            table.open_cell = table.open_anchor = None
        if tag == "a":
            table.open_anchor = None


@cache
def tables_in(html, css_class=None):
    parser = _TableParser()
    parser.feed(html or "")
    # close() would emit a truncated tag as text, whereas a browser drops it.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    return [
        table
        for table in parser.tables
        if css_class is None or table.element.has_class(css_class)
    ]
