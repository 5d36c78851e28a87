"""Visible text of web pages, laid out as a reader sees it.

A tree builder applies the end tags that HTML lets authors leave out, and skips
what is not shown: scripts, styles, the head, comments, and elements hidden by
attribute or inline style.  Rendering keeps the layout: one line per block with
a blank line between paragraphs, list items with bullets or numbers and
indentation, preformatted text as written, and table cells aligned in columns.

Defined cases: null and empty pages give an empty text; text without tags is kept
as it is but for white space; unclosed and stray tags never fail; nesting deeper
than ``MAX_DEPTH`` is flattened, which loses no text; repeated ids are rendered
separately; only the id and html columns are read.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 200
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set(
    "head title script style template noscript iframe object audio video canvas datalist "
    "desc defs metadata annotation annotation-xml".split()
)
DRAWN = {"svg", "math"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCK = SPACED | set(
    "html body div section article aside main nav header footer address form fieldset li dt dd "
    "tr thead tbody tfoot caption figcaption details summary hr option legend".split()
)
PARTS_OF_TABLE = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
#: An opening tag ends these open elements, looking no further than the last set.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
BLANK = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element with its children, which are nodes or strings."""

    __slots__ = ("tag", "attrs", "children", "shown")

    def __init__(self, tag: str, attrs: dict[str, str | None], shown: bool = True) -> None:
        self.tag, self.attrs, self.shown = tag, attrs, shown
        self.children: list[Node | str] = []


def _is_shown(tag: str, attrs: dict[str, str | None]) -> bool:
    return not (
        tag in UNSEEN or "hidden" in attrs or HIDING_STYLE.search(attrs.get("style") or "")
        or (tag == "input") or (tag == "dialog" and "open" not in attrs)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _close_implied(self, tag: str) -> None:
        if tag in BLOCK and tag not in PARTS_OF_TABLE:
            self._end({"p"}, {"td", "th", "table", "button"})
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])

    def _end(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = dict(attrs)
        if tag == "html":
            return
        self._close_implied(tag)
        if self.open[-1].tag == "head" and tag not in UNSEEN | {"meta", "link", "base"}:
            self.open.pop()
        node = Node(tag, named, _is_shown(tag, named))
        self.open[-1].children.append(node)
        if tag not in VOID and (len(self.open) < MAX_DEPTH or not node.shown):
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only inside formulas and drawings does "/>" end an element.
        if self.open[-1].tag == tag and any(node.tag in DRAWN for node in self.open):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        within = {"table"} if tag not in ("table", "body", "html") else set()
        self._end({tag}, within - {tag})

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def _width(text: str) -> int:
    return sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text
    )


class _Page:
    """Collects lines; a gap of one blank line is made only between lines of text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        text = BLANK.sub(" ", text)
        if text.startswith(" ") and (not self.now or self.now[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.now.append(text)

    def end_line(self, keep: bool = False) -> None:
        line = "".join(self.now).rstrip(" ")
        self.now = []
        if line or keep:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(line)


def _render_children(node: Node, page: _Page) -> None:
    number = int(s) if (s := node.attrs.get("start") or "").isdecimal() and len(s) < 10 else 1
    for child in node.children:
        if isinstance(child, str):
            page.write(child)
        elif child.shown:
            if child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                _render_item(child, page, mark)
            else:
                _render(child, page)


def _render_item(node: Node, page: _Page, mark: str) -> None:
    page.end_line()
    own = _Page()
    _render_children(node, own)
    own.end_line()
    for i, line in enumerate(own.lines or [""]):
        page.now = [(mark if i == 0 else " " * len(mark)) + line]
        page.end_line(keep=True)


def _render(node: Node, page: _Page) -> None:
    tag = node.tag
    if tag == "br":
        page.end_line(keep=True)
    elif tag == "img":
        page.write(node.attrs.get("alt") or "")
    elif tag == "table":
        _render_table(node, page)
    elif tag == "pre":
        page.end_line()
        page.gap = True
        for line in _plain(node).strip("\n").split("\n"):
            page.now = [line]
            page.end_line(keep=True)
        page.gap = True
    elif tag in BLOCK:
        page.end_line()
        page.gap |= tag in SPACED
        _render_children(node, page)
        page.end_line()
        page.gap |= tag in SPACED
    else:
        _render_children(node, page)


def _plain(node: Node) -> str:
    parts = []
    for child in node.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.shown:
            parts.append("\n" if child.tag == "br" else _plain(child))
    return "".join(parts)


def _span(cell: Node | str, name: str) -> int:
    """Columns or rows that a cell covers, by the limits that browsers set."""
    value = "" if isinstance(cell, str) else (cell.attrs.get(name) or "").strip()
    number = int(value) if value.isascii() and value.isdigit() and len(value) < 9 else 1
    return max(1, min(number, 1000 if name == "colspan" else 65534))


def _render_table(table: Node, page: _Page) -> None:
    """Rows with cells padded to the start of their column; other content as blocks."""
    page.end_line()
    page.gap = True
    # Cells with their column and the columns they cover; rows still covered from above, by column.
    rows: list[list[tuple[int, int, list[str]]]] = []
    covered: dict[int, int] = {}
    waiting: list[Node | str] = list(reversed(table.children))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            page.write(part)
        elif part.shown and part.tag in ("thead", "tbody", "tfoot"):
            waiting.extend(reversed(part.children))
        elif part.shown and part.tag == "tr":
            cells, column = [], 0
            below = {c: n - 1 for c, n in covered.items() if n > 1}
            for cell in part.children:
                own = _Page()
                if isinstance(cell, str):
                    own.write(cell)
                elif cell.shown:
                    _render_children(cell, own)
                own.end_line()
                if own.lines or (isinstance(cell, Node) and cell.shown):
                    while column in covered:
                        column += 1
                    wide, high = _span(cell, "colspan"), _span(cell, "rowspan")
                    cells.append((column, wide, own.lines or [""]))
                    if high > 1:
                        below |= dict.fromkeys(range(column, column + wide), high - 1)
                    column += wide
            rows.append(cells)
            covered = below
        elif part.shown:
            _render(part, page)
    page.end_line()
    widths = [0] * max((column + wide for cells in rows for column, wide, _ in cells), default=0)
    for cells in rows:
        for column, wide, lines in cells[:-1]:
            if wide == 1:
                widths[column] = max(widths[column], *map(_width, lines))
    starts = [0, *accumulate(width + 2 for width in widths)]
    for cells in rows:
        for k in range(max((len(lines) for *_, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                gap = max(starts[column] - _width(line), 2) if column else 0
                line += " " * gap + (lines[k] if k < len(lines) else "")
            page.now = [line]
            page.end_line(keep=True)
    page.gap = True


def render_html(html: str | None) -> str:
    """All visible text of one page, with its layout."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    page = _Page()
    _render_children(builder.root, page)
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id`` and the visible ``text`` of every page."""
    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [render_html(h.as_py()) for h in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return source.mapInArrow(run, f"id {kind}, text string")
