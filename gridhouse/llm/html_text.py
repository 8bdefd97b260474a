"""Extract plain text from HTML pages, preserving their visual layout.

All visible text is kept, including menus and footers. Blocks start on a new line and paragraphs
are separated by a blank line. List items get a marker and a hanging indent, table cells are
aligned in columns, and preformatted text keeps its whitespace. Rendering requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from gridhouse.llm.batches import map_texts
from gridhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)

_BULLET = "- "
_CELL_SEPARATOR = " | "
# Cap padding so that one oversized cell cannot inflate every row. Wider text overflows its column.
_MAX_COLUMN_WIDTH = 60
_MAX_PADDING = 400
_MAX_CELL_SPAN = 64
_PREFORMATTED_TAGS = ("pre", "textarea", "xmp")
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_PRESERVES_WHITESPACE = {
    "pre": True,
    "pre-wrap": True,
    "break-spaces": True,
    "normal": False,
}
_COLLAPSIBLE_WHITESPACE = re.compile("[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Map rows of `page_id` and `html` to `page_id` and `text`.

    Returns one row per input row, regardless of its ID; other columns are not read. Null HTML or a
    page with no visible content yields an empty string. Malformed HTML is repaired, never rejected.
    """
    html_df = pages.selectExpr("page_id", "make_valid_utf8(nvl(html, '')) AS text")
    return map_texts(
        html_df,
        lambda batch: {"text": [render(html) for html in batch.to_pylist()]},
        "text string",
    )


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    page = Page(html.removeprefix("\ufeff").replace("\r\n", "\n"))
    return "\n".join(_render_children(page.root, _RenderContext(page)))


class _ListMarkers:
    """Generates bullets or numbers for one list. Markers must be requested in item order."""

    def __init__(self, list_element: Element) -> None:
        self._ordered = list_element.tag == "ol"
        self._kind = list_element.attributes.get("type")
        self._step = -1 if "reversed" in list_element.attributes else 1
        item_count = len(list_element.children_named("li"))
        self._next = _get_int_attribute(
            list_element, "start", item_count if self._step < 0 else 1
        )

    def of(self, item: Element) -> str:
        if not self._ordered:
            return _BULLET
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        if self._kind in ("a", "A") and 1 <= number <= 26:
            return f"{chr(ord(self._kind) + number - 1)}. "
        return f"{number}. "


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element. `markers` belongs to the enclosing list."""

    page: Page
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None

    def entering(self, style: dict[str, str]) -> _RenderContext | None:
        """Return the context inside an element with `style`, or None for `display: none`."""
        if style.get("display") == "none":
            return None
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            return self._replace(visible=style["visibility"] == "visible")
        return self


class _LineBuffer:
    """Accumulates output lines, collapsing the margins of adjacent blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._blank_line_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "")
        self._pieces.clear()
        self._add(line.rstrip())

    def margin(self, blank_line: bool) -> None:
        if self._pieces:
            self.break_line()
        self._blank_line_due |= blank_line

    def place(self, lines: Sequence[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with `marker` and indenting the rest."""
        for line in lines:
            self._add((marker + line).rstrip())
            marker = " " * len(marker)

    def _add(self, line: str) -> None:
        if self._blank_line_due and line and self.lines and self.lines[-1]:
            self.lines.append("")
        self._blank_line_due = False
        if line or self.lines:
            self.lines.append(line)


def _render_children(element: Element, context: _RenderContext) -> list[str]:
    """Render an element's children into a new buffer and return its lines."""
    buffer = _LineBuffer()
    for child in element.children:
        _render_node(child, buffer, context)
    buffer.margin(False)
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _render_node(
    node: Element | str, buffer: _LineBuffer, parent_context: _RenderContext
) -> None:
    if isinstance(node, str):
        if parent_context.visible:
            buffer.write(node, parent_context.preformatted)
        return
    tag = node.tag
    style = parent_context.page.style_of(node)
    context = parent_context.entering(style)
    if context is None:
        return
    is_block = (
        style["display"] in _BLOCK_DISPLAYS
        if "display" in style
        else tag in _LINE_BREAKING_TAGS
    )
    is_block |= tag == "table"
    needs_blank_line = tag in PARAGRAPH_TAGS and not (
        tag in LIST_TAGS and context.markers
    )
    if tag in _PREFORMATTED_TAGS or style.get("white-space") in _PRESERVES_WHITESPACE:
        context = context._replace(
            preformatted=_PRESERVES_WHITESPACE.get(style.get("white-space"), True)
        )
    if tag in LIST_TAGS:
        context = context._replace(markers=_ListMarkers(node))

    if is_block:
        buffer.margin(needs_blank_line)
    if tag == "br":
        buffer.break_line()
    elif tag == "table":
        buffer.place(_render_table(node, context))
    elif tag == "li" and is_block:
        marker = context.markers.of(node) if context.markers else _BULLET
        buffer.place(_render_children(node, context), marker)
    elif tag in ("blockquote", "dd") and is_block:
        buffer.place(_render_children(node, context), "  ")
    else:
        is_collapsed = tag == "details" and "open" not in node.attributes
        for child in (
            node.children_named("summary")[:1] if is_collapsed else node.children
        ):
            _render_node(child, buffer, context)
    if is_block:
        buffer.margin(needs_blank_line)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


def _render_table(table: Element, context: _RenderContext) -> list[str]:
    """Render a table's rows, preceded by its caption and any other content outside its cells."""
    preamble = _LineBuffer()

    def iter_parts(
        parent: Element, parent_context: _RenderContext, tags: frozenset[str]
    ) -> Iterator[tuple]:
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags:
                _render_node(child, preamble, parent_context)
            elif (
                child_context := parent_context.entering(
                    parent_context.page.style_of(child)
                )
            ) is not None:
                if child.tag in ROW_GROUP_TAGS:
                    yield from iter_parts(child, child_context, tags)
                else:
                    yield child, child_context

    rows: list[list[_Cell]] = []
    rowspan_ends: dict[int, int] = {}
    for row, row_context in iter_parts(table, context, ROW_GROUP_TAGS | {"tr"}):
        cells, column = [], 0
        for cell, cell_context in iter_parts(row, row_context, CELL_TAGS):
            while rowspan_ends.get(column, 0) > len(rows):
                column += 1
            colspan, rowspan = (
                _get_cell_span(cell, name) for name in ("colspan", "rowspan")
            )
            rowspan_ends.update(
                dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
            )
            cells.append(
                _Cell(column, column + colspan, _render_children(cell, cell_context))
            )
            column += colspan
        rows.append(cells)
    preamble.margin(False)
    offsets = _compute_column_offsets([cell for cells in rows for cell in cells])
    return [
        *preamble.lines,
        *(line for cells in rows for line in _render_row(cells, offsets)),
    ]


def _compute_column_offsets(cells: Sequence[_Cell]) -> list[int]:
    """Compute each column's start offset so that cells fit within the columns they span."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        cells_by_end_column[cell.end_column].append(cell)
    offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0) + 1):
        end_offsets = (
            offsets[cell.first_column]
            + min(max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH)
            for cell in cells_by_end_column[column]
        )
        offsets.append(max([offsets[-1], *end_offsets]) + len(_CELL_SEPARATOR))
    return offsets


def _render_row(cells: Sequence[_Cell], offsets: Sequence[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    fragments: list[list[str]] = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in cells if height else ():
        separator = _CELL_SEPARATOR if cell.first_column else ""
        for i, text in enumerate(cell.lines or [""]):
            padding = min(
                offsets[cell.first_column] - len(separator) - line_widths[i],
                _MAX_PADDING,
            )
            fragments[i].append(" " * padding + separator + text)
            line_widths[i] += _display_width(fragments[i][-1])
    return ["".join(line) for line in fragments]


def _display_width(text: str) -> int:
    """Return the number of columns that `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in text
    )


def _get_cell_span(cell: Element, name: str) -> int:
    return min(max(_get_int_attribute(cell, name), 1), _MAX_CELL_SPAN)


def _get_int_attribute(element: Element, name: str, default: int = 1) -> int:
    """Parse an integer attribute, returning `default` if it is missing or not numeric."""
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
