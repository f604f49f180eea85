"""Plain-text layout of an HTML tree, in the style of a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

from tripkit.llm.html_styles import StyleSheets
from tripkit.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    ROW_GROUPS,
    Element,
    tag_set,
)

# The parts of the HTML standard's default style sheet that affect text output.
NON_RENDERED_TAGS = tag_set(
    "script style title template noscript noembed noframes iframe datalist rp audio video canvas desc"
)
BLANK_LINE_TAGS = HEADING_TAGS | tag_set(
    "p pre blockquote table figure dl hr listing xmp"
)
LIST_TAGS = tag_set("ul ol menu dir")
PREFORMATTED_TAGS = tag_set("pre textarea listing xmp")

# Cells wider than this are written in full but do not widen their column, to avoid padding all the other rows.
MAX_COLUMN_WIDTH = 60
COLUMN_GAP = 2
MAX_CELL_SPAN = 100

WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


class _InheritedState(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    # Holds the next item number of the enclosing list, or None if the list is unordered.
    counter: list[int | None] | None = None


class _TextBuilder:
    """Accumulates text. Adjacent block breaks collapse to the largest; leading and trailing breaks are dropped."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if body := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(body)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(body)

    def text(self) -> str:
        return "".join(self._parts)


class PageRenderer:
    """Renders one HTML page as plain text."""

    def __init__(self, root: Element):
        self._root = root
        self._sheets = StyleSheets(root)

    def text(self) -> str:
        return self._boxed(self._root, _InheritedState())

    def _boxed(self, element: Element, state: _InheritedState) -> str:
        builder = _TextBuilder()
        self._contents(element, state, builder)
        return builder.text()

    def _shown(
        self, element: Element, state: _InheritedState
    ) -> Iterator[tuple[Element | str, _InheritedState, str]]:
        """Yield each child that takes part in the layout, with its inherited state and declared ``display``."""
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if isinstance(child, str):
                if state.visible and not is_collapsed:
                    yield child, state, ""
            elif child.tag not in NON_RENDERED_TAGS and not (
                is_collapsed and child.tag != "summary"
            ):
                style = self._style(child)
                if style.get("display") != "none":
                    yield child, (
                        _inherit_state(state, style) if style else state
                    ), style.get("display", "")

    def _style(self, element: Element) -> dict[str, str]:
        attributes, style = element.attributes, {}
        if element.tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if "hidden" in attributes or (
            element.tag == "dialog" and "open" not in attributes
        ):
            style["display"] = "none"
        return style | self._sheets.style_of(element)

    def _contents(
        self, element: Element, state: _InheritedState, builder: _TextBuilder
    ) -> None:
        for index, (child, child_state, display) in enumerate(
            self._shown(element, state)
        ):
            if not isinstance(child, str):
                num_breaks = _count_line_breaks(
                    child.tag, display, in_list=child_state.counter is not None
                )
                builder.separate(num_breaks)
                self._element(child, child_state, builder)
                builder.separate(num_breaks)
            elif child_state.preformatted:
                builder.verbatim(
                    child.removeprefix("\n")
                    if not index and element.tag in PREFORMATTED_TAGS
                    else child
                )
            else:
                builder.flow(child)

    def _element(
        self, element: Element, state: _InheritedState, builder: _TextBuilder
    ) -> None:
        if element.tag == "br":
            builder.break_line()
        elif element.tag == "table":
            self._table(element, state, builder)
        elif element.tag == "li":
            marker, counter = "- ", state.counter
            if counter and counter[0] is not None:
                number = _get_int_attribute(element, "value", counter[0])
                marker, counter[0] = f"{number}. ", number + 1
            if item_text := self._boxed(element, state):
                builder.verbatim(
                    marker + re.sub(r"\n(?=.)", "\n" + " " * len(marker), item_text)
                )
        elif element.tag in LIST_TAGS:
            start_number = (
                _get_int_attribute(element, "start", 1) if element.tag == "ol" else None
            )
            self._contents(element, state._replace(counter=[start_number]), builder)
        else:
            self._contents(element, state, builder)

    def _table(
        self, table: Element, state: _InheritedState, builder: _TextBuilder
    ) -> None:
        rows: list[list[tuple[Element, str]]] = [[]]

        def collect_rows(parent: Element, parent_state: _InheritedState) -> None:
            for child, child_state, _ in self._shown(parent, parent_state):
                if isinstance(child, str):
                    builder.flow(child)
                elif child.tag in CELLS:
                    rows[-1].append((child, self._boxed(child, child_state)))
                elif child.tag == "tr" or child.tag in ROW_GROUPS:
                    rows.append([])
                    collect_rows(child, child_state)
                else:
                    self._contents(child, child_state, builder)
                    builder.separate(1)

        collect_rows(table, state)
        builder.verbatim("\n".join(_align_table_rows([row for row in rows if row])))


def _inherit_state(parent: _InheritedState, style: dict[str, str]) -> _InheritedState:
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    preformatted = (
        style["white-space"].startswith("pre")
        if "white-space" in style
        else parent.preformatted
    )
    return _InheritedState(visible, preformatted, parent.counter)


def _count_line_breaks(tag: str, display: str, in_list: bool) -> int:
    if display.startswith("inline") and tag not in ("li", "table"):
        return 0
    if tag in BLANK_LINE_TAGS or (tag in LIST_TAGS and not in_list):
        return 2
    return int(
        tag in BLOCK_TAGS
        or tag == "option"
        or display in ("block", "flex", "grid", "list-item")
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute, "").strip()
    return int(value) if re.fullmatch("-?[0-9]{1,9}", value) else default


def _width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
    )


def _align_table_rows(rows: list[list[tuple[Element, str]]]) -> Iterator[str]:
    """Yield the lines of a table, with each cell aligned to the offset of the first column it spans."""
    grid, occupied_until, spans_by_end = [], {}, {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell, text in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_CELL_SPAN
            )
            occupied_until.update(
                dict.fromkeys(
                    range(column, end),
                    row_index + _get_int_attribute(cell, "rowspan", 1),
                )
            )
            cell_lines = text.split("\n")
            width = max(
                (_width(line) for line in cell_lines if len(line) <= MAX_COLUMN_WIDTH),
                default=0,
            )
            grid[-1].append((column, cell_lines))
            spans_by_end.setdefault(end, []).append((column, width + COLUMN_GAP))
            column = end

    offsets = [0]
    for end in range(1, max(spans_by_end, default=0) + 1):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(
                        offsets[column] + width
                        for column, width in spans_by_end.get(end, ())
                    ),
                ]
            )
        )
    for row in grid:
        for texts in zip_longest(*(cell_lines for _, cell_lines in row), fillvalue=""):
            parts, line_width = [], 0
            for (column, _), text in zip(row, texts):
                if text:
                    padding = max(
                        offsets[column] - line_width, COLUMN_GAP if parts else 0
                    )
                    parts.append(" " * padding + text)
                    line_width += padding + _width(text)
            yield "".join(parts)
