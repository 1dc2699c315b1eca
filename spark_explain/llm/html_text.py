"""Extract all visible text from HTML pages, laid out as in a text browser.

Paragraphs and headings are separated by blank lines, and other blocks by line breaks. List markers, nesting and
preformatted whitespace are preserved, and table cells are aligned in columns. Boilerplate is not removed.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from spark_explain.functions.columns import ColumnOrName
from spark_explain.llm.html_styles import AncestorMatches, Styles
from spark_explain.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUPS,
    Element,
    Page,
    tag_set,
)
from spark_explain.llm.texts import apply_arrow_udf, text_or_empty

# Default browser rendering of elements, unless overridden by CSS.
NON_RENDERED_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
LINE_BREAK_TAGS = BLOCK_TAGS | tag_set("caption legend option textarea")
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
INDENTED_TAGS = tag_set("blockquote dd")
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Padding limits keep the output size proportional to the input size. Text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 400
MAX_COLUMN_SPAN = 100
COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]+")
_INTEGER = re.compile(r"\s*(-?\d{1,9})", re.ASCII)
_DISPLAY_BREAKS = {
    "block": 1,
    "flex": 1,
    "grid": 1,
    "list-item": 1,
    "table": 1,
    "table-row": 1,
}


def render_html_column(html: ColumnOrName) -> Column:
    """Render an HTML column to a struct of ``title`` and visible ``text``, processing each row independently.

    Both fields are empty for a null or empty page. Malformed, truncated, very long and deeply nested pages are
    rendered in full. Duplicate rows give identical results, an empty table stays empty, and no other column is read.
    """
    return apply_arrow_udf(
        render,
        pa.struct({"title": pa.string(), "text": pa.string()}),
        text_or_empty(html),
    )


def render(html: str) -> tuple[str, str]:
    """Return the title and visible text of one page."""
    page, flow = Page(html), _TextFlow()
    styles = Styles(page.style_sheets)
    _, ancestry = styles.of(page.html, AncestorMatches())
    # Traverse with an explicit stack to avoid recursion. Each generator yields one generator per child element.
    stack = [_visit(page.body, _RenderContext(styles, flow), ancestry)]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return page.title or "", flow.text()


class _TextFlow:
    """A text buffer that collapses spaces and line breaks by deferring them until more text is written."""

    def __init__(self) -> None:
        self.indent, self.marker = "", ""
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def text(self) -> str:
        return "".join(self._parts)

    def separate(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def add(self, text: str, white_space: str) -> None:
        if white_space not in ("pre", "pre-line", "pre-wrap", "break-spaces"):
            self._add_words(text)
            return
        for line_no, line in enumerate(text.split("\n")):
            self._breaks += line_no > 0
            if white_space == "pre-line":
                self._add_words(line)
            elif line:
                self._write(line)

    def _add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._space = text.endswith(" ")

    def _write(self, text: str) -> None:
        if self._breaks or not self._parts:
            self._parts.append(
                "\n" * (self._breaks if self._parts else 0)
                + (self.marker or self.indent)
            )
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""


class _ListMarkers:
    """Generates the bullet or number for each item in a list."""

    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _parse_int_attribute(
            element, "start", n_items if self._step < 0 else 1
        )
        self._type = element.attributes.get("type", "1")

    def marker(self, item: Element) -> str:
        if not self._is_ordered:
            return "- "
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return (
            f"{_format_list_number(number, item.attributes.get('type', self._type))}. "
        )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (``a``, ``A``) or Roman numerals (``i``, ``I``), falling back to digits."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            text = ascii_lowercase[letter_index] + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            repeats, number = divmod(number, value)
            text += symbol * repeats
    return (text.upper() if list_type.isupper() else text) or str(number)


class _Table:
    """Lays out table cells on a grid, with a separate text flow for each cell."""

    def __init__(self) -> None:
        self._rows: list[list[tuple[int, int, _TextFlow]]] = []
        self._taken_until: dict[int, int] = {}

    def start_group(self) -> None:
        self._taken_until.clear()

    def start_row(self) -> None:
        self._rows.append([])

    def start_cell(self, cell: Element) -> _TextFlow:
        row, row_no = self._rows[-1], len(self._rows)
        start = row[-1][1] if row else 0
        while self._taken_until.get(start, 0) > row_no:
            start += 1
        end = start + min(
            max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
        )
        self._taken_until.update(
            dict.fromkeys(
                range(start, end), row_no + _parse_int_attribute(cell, "rowspan", 1)
            )
        )
        row.append((start, end, _TextFlow()))
        return row[-1][2]

    def text(self) -> str:
        rows = [
            [(*span, text.split("\n")) for *span, flow in row if (text := flow.text())]
            for row in self._rows
        ]
        widths: Counter[int] = Counter()
        for start, end, lines in sorted(
            (cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]
        ):
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            widths[end - 1] += max(
                required_width - sum(widths[column] for column in range(start, end)), 0
            )
        offsets = list(
            accumulate(
                (widths[column] for column in range(max(widths, default=0))), initial=0
            )
        )
        return "\n".join(
            line for row in rows for line in _render_row_lines(row, offsets)
        )


def _render_row_lines(
    cells: list[tuple[int, int, list[str]]], offsets: list[int]
) -> Iterator[str]:
    height = max((len(lines) for *_, lines in cells), default=0)
    parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for column, _, lines in cells:
        for i, line in enumerate(lines):
            if line:
                padding = max(
                    min(offsets[column], MAX_TABLE_WIDTH) - line_widths[i],
                    COLUMN_GAP if parts[i] else 0,
                )
                parts[i].append(" " * padding + line)
                line_widths[i] += padding + _display_width(line)
    return map("".join, parts)


def _display_width(line: str) -> int:
    """Return the width in a monospace font, counting combining marks as 0 and wide characters as 2."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    styles: Styles
    flow: _TextFlow
    is_visible: bool = True
    white_space: str = "normal"
    items: _ListMarkers | None = None
    table: _Table | None = None


def _visit(
    element: Element, context: _RenderContext, ancestry: AncestorMatches
) -> Iterator[Iterator]:
    """Render an element, yielding a generator for each child element in document order."""
    tag, flow = element.tag, context.flow
    style, ancestry = context.styles.of(element, ancestry)
    if _is_hidden(element, style):
        return
    if tag == "br":
        flow.break_line()
        return
    n_breaks = _count_line_breaks(tag, style, context)
    child_context = _build_child_context(element, style, context)
    indent = flow.indent
    flow.separate(n_breaks)
    if tag == "li" and n_breaks:
        flow.marker = (flow.marker or indent)[:MAX_INDENT] + (
            context.items.marker(element) if context.items else "- "
        )
        flow.indent = " " * len(flow.marker)
    elif tag in INDENTED_TAGS:
        flow.indent = indent[:MAX_INDENT] + "  "

    for child in _visible_children(element):
        if not isinstance(child, str):
            yield _visit(child, child_context, ancestry)
        else:
            child_context.flow.add(
                child if child_context.is_visible else " ", child_context.white_space
            )

    if tag == "table":
        flow.separate(1)
        flow.add(child_context.table.text(), "pre")
    elif tag == "li":
        flow.marker = ""
    elif style.get("display") == "table-cell":
        flow.add(" ", "normal")
    flow.indent = indent
    flow.separate(n_breaks)


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    """Return whether the element is hidden.

    The body is never treated as hidden, since pages only hide it until their scripts have run.
    """
    if element.tag in NON_RENDERED_TAGS or element.tag == "body":
        return element.tag != "body"
    if "display" in style:
        return style["display"] == "none"
    return (
        "hidden" in element.attributes
        or element.tag == "dialog"
        and "open" not in element.attributes
    )


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _count_line_breaks(tag: str, style: dict[str, str], context: _RenderContext) -> int:
    display = style.get("display", "")
    if display.startswith(("inline", "contents")):
        return 0
    if tag in BLANK_LINE_TAGS:
        return 1 if tag in LIST_TAGS and context.items else 2
    return 1 if tag in LINE_BREAK_TAGS else _DISPLAY_BREAKS.get(display, 0)


def _build_child_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    tag = element.tag
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style or tag in PREFORMATTED_TAGS:
        context = context._replace(white_space=style.get("white-space", "pre"))
    if tag in LIST_TAGS:
        return context._replace(items=_ListMarkers(element))
    if tag == "table":
        return context._replace(table=_Table())
    if tag in CELLS:
        return context._replace(flow=context.table.start_cell(element))
    if tag == "tr":
        context.table.start_row()
    elif tag in ROW_GROUPS:
        context.table.start_group()
    return context
