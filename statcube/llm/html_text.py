"""Extract visible text from HTML, laid out as a text browser would render it."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, chain, count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from statcube.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    ROW_GROUPS,
    Element,
    TreeBuilder,
)
from statcube.llm.texts import make_text_udf

# Rendering categories from the HTML standard's default stylesheet.
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)
_BLANK_LINE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hr menu ol p pre table ul".split()
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELLS | {"caption", "legend", "option", "tr"}
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_INLINE_DISPLAY_VALUES = ("contents", "inline")

# Cap alignment at these widths so padding cannot bloat the output. Cells are never truncated.
_WIDEST_COLUMN = 60
_WIDEST_TABLE = 400
_COLUMN_GAP = 2

_WHITESPACE_PATTERN = re.compile("[ \t\n\f\r]{2,}|[\t\n\f\r]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|opacity|visibility|white-space)\s*:\s*([\w.-]+)"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the visible text of `html` into a `text` column, in one pass without a shuffle.

    Block elements start new lines, and blank lines separate paragraphs, headings, lists and tables.
    List items get bullets or numbers, and table cells are aligned in columns. The head, scripts,
    comments, and content hidden by attributes, inline styles or simple CSS rules are excluded.
    Malformed or truncated markup yields whatever text it contains; a null or empty page yields an
    empty string. Duplicate rows are preserved.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, lambda batch: [*map(visible_text, batch)], pa.string()
    )
    return pages.withColumn("text", extract_udf("html"))


def visible_text(page: str) -> str:
    """Return the visible text of a single HTML page."""
    tree = TreeBuilder(page)
    return "\n".join(
        _TextFlow(_parse_style_rules(tree.styles)).lay_out(tree.root, _InheritedState())
    )


@dataclass(frozen=True)
class _InheritedState:
    """Rendering state inherited by child nodes; `markers` comes from the enclosing list."""

    visible: bool = True
    preformatted: bool = False
    markers: Iterator[str] | None = None


class _TextFlow:
    """Renders the text and block elements of a page, list item or table cell into lines."""

    def __init__(self, rules: dict[str, dict[str, str]]) -> None:
        self._rules = rules
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space_due = self._gap_due = False

    def lay_out(self, element: Element, inherited: _InheritedState) -> list[str]:
        """Render an element's contents as lines of text."""
        self._add_contents(element, inherited)
        self._end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _shown(
        self, parent: Element, inherited: _InheritedState
    ) -> Iterator[tuple[Element | str, _InheritedState, str]]:
        """Yield (child, inherited state, `display` value) for each displayed child."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if inherited.visible and not is_collapsed:
                    yield child, inherited, ""
            elif child.tag not in _INVISIBLE_TAGS and (
                not is_collapsed or child.tag == "summary"
            ):
                style = _compute_style(child, self._rules)
                if style.get("display") != "none" and style.get("opacity") != "0":
                    yield child, _compute_inherited_state(
                        child, style, inherited
                    ), style.get("display", "")

    def _add_contents(self, parent: Element, inherited: _InheritedState) -> None:
        for styled_child in self._shown(parent, inherited):
            self._add(*styled_child)

    def _add(
        self, node: Element | str, inherited: _InheritedState, display: str
    ) -> None:
        if isinstance(node, str):
            self._add_text(node, inherited.preformatted)
        elif node.tag == "br":
            self._end_line()
        elif display.startswith(_INLINE_DISPLAY_VALUES) or not (
            display or node.tag in _LINE_BREAK_TAGS
        ):
            self._add_contents(node, inherited)
        else:
            self._add_block(node, inherited)

    def _add_block(self, block: Element, inherited: _InheritedState) -> None:
        needs_blank_line = block.tag in _BLANK_LINE_TAGS and not (
            block.tag in _LIST_TAGS and inherited.markers
        )
        self._end_block(needs_blank_line)
        if block.tag == "table":
            self._add_table(block, inherited)
        elif block.tag == "li":
            self._add_indented(
                block, inherited, next(inherited.markers or repeat("- "))
            )
        elif block.tag in ("blockquote", "dd"):
            self._add_indented(block, inherited, "  ")
        elif block.tag in _LIST_TAGS:
            self._add_contents(block, replace(inherited, markers=_list_markers(block)))
        else:
            self._add_contents(block, inherited)
        self._end_block(needs_blank_line)

    def _add_indented(
        self, block: Element, inherited: _InheritedState, marker: str
    ) -> None:
        for line in _TextFlow(self._rules).lay_out(block, inherited):
            self._emit(marker + line if line else "")
            marker = " " * len(marker)

    def _add_table(self, table: Element, inherited: _InheritedState) -> None:
        """Render a table, placing captions and any content outside cells before the rows."""
        rows: list[list[tuple[Element, list[str]]]] = []

        def collect_rows(parent: Element, inherited: _InheritedState) -> None:
            for child, child_state, display in self._shown(parent, inherited):
                tag = "" if isinstance(child, str) else child.tag
                if tag in CELLS and parent.tag == "tr":
                    rows[-1].append(
                        (child, _TextFlow(self._rules).lay_out(child, child_state))
                    )
                elif tag == "tr" or tag in ROW_GROUPS:
                    rows.extend([[]] if tag == "tr" else [])
                    collect_rows(child, child_state)
                else:
                    self._add(child, child_state, display)

        collect_rows(table, inherited)
        self._end_block()
        for line in _render_table(rows):
            self._emit(line)

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._append(line)
                self._end_line()
            self._append(remainder)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._append(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def _append(self, text: str) -> None:
        if text:
            self._line.append(f" {text}" if self._space_due and self._line else text)
            self._space_due = False

    def _end_line(self) -> None:
        self._emit("".join(self._line))
        self._line = []

    def _end_block(self, needs_blank_line: bool = False) -> None:
        if self._line:
            self._end_line()
        self._gap_due |= needs_blank_line

    def _emit(self, line: str) -> None:
        """Append a line, skipping blank lines at the start or when a block separator is pending."""
        if line:
            if self._gap_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._gap_due = False
        if line or self._lines and not self._gap_due:
            self._lines.append(line)


def _render_table(rows: list[list[tuple[Element, list[str]]]]) -> Iterator[str]:
    """Yield aligned table lines from each cell's lines, honoring `colspan` and `rowspan`."""
    positioned_rows = list(_assign_cell_columns(rows))
    widths: dict[int, int] = defaultdict(int)
    for start_col, end_col, lines in sorted(
        chain(*positioned_rows), key=lambda cell: cell[1] - cell[0]
    ):
        cell_width = (
            min(max(map(_display_width, lines), default=0), _WIDEST_COLUMN)
            + _COLUMN_GAP
        )
        widths[end_col - 1] += max(
            cell_width - sum(widths[col] for col in range(start_col, end_col)), 0
        )
    col_offsets = [0, *accumulate(widths[col] for col in range(max(widths, default=0)))]
    for row in positioned_rows:
        fragments = defaultdict(list)
        line_widths = defaultdict(int)
        for start_col, _, lines in row:
            for line_idx, line in enumerate(filter(None, lines)):
                min_padding = _COLUMN_GAP if line_widths[line_idx] else 0
                padding = max(
                    min(col_offsets[start_col], _WIDEST_TABLE) - line_widths[line_idx],
                    min_padding,
                )
                fragments[line_idx].append(" " * padding + line)
                line_widths[line_idx] += padding + _display_width(line)
        yield from map("".join, fragments.values())


def _assign_cell_columns(
    rows: list[list[tuple[Element, list[str]]]],
) -> Iterator[list[tuple]]:
    """Yield each row's cells as (start column, exclusive end column, lines) tuples."""
    next_free_row: dict[int, int] = {}
    max_cols = _WIDEST_TABLE // _COLUMN_GAP
    for row_idx, row in enumerate(rows):
        cells, col = [], 0
        for cell, lines in row:
            while next_free_row.get(col, 0) > row_idx:
                col += 1
            end_col = col + min(max(_parse_int_attribute(cell, "colspan"), 1), max_cols)
            spanned_cols = range(col, min(end_col, max_cols))
            next_free_row |= dict.fromkeys(
                spanned_cols,
                row_idx + (_parse_int_attribute(cell, "rowspan") or len(rows)),
            )
            cells.append((col, end_col, lines))
            col = end_col
        yield cells


def _display_width(line: str) -> int:
    """Return a line's display width, counting wide characters as 2 and combining marks as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("F", "W")) for char in base_chars
    )


def _list_markers(list_element: Element) -> Iterator[str]:
    if list_element.tag != "ol":
        return repeat("- ")
    return (
        f"{number}. " for number in count(_parse_int_attribute(list_element, "start"))
    )


def _parse_int_attribute(element: Element, attribute: str) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else 1


def _parse_style_rules(stylesheets: list[str]) -> dict[str, dict[str, str]]:
    """Map each CSS selector to its declarations, skipping nested rules such as in `@media`."""
    rules: dict[str, dict[str, str]] = {}
    for stylesheet in stylesheets:
        depth = 0
        selectors = ""
        parts = re.split("([{}])", _CSS_COMMENT_PATTERN.sub("", stylesheet))
        for text, brace in zip(parts[0::2], parts[1::2]):
            if brace == "{":
                depth = depth + 1
                selectors = text.rpartition(";")[2]
                continue
            if depth == 1 and (
                declarations := dict(_CSS_DECLARATION_PATTERN.findall(text.lower()))
            ):
                for selector in selectors.split(","):
                    rules.setdefault(selector.strip(), {}).update(declarations)
            depth = max(depth - 1, 0)
    return rules


def _compute_style(
    element: Element, rules: dict[str, dict[str, str]]
) -> dict[str, str]:
    """Resolve an element's style by increasing precedence: attributes, tag, class, id, inline."""
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    style = {"display": "none"} if is_hidden else {}
    if rules:
        suffixes = [f".{name}" for name in attributes.get("class", "").split()]
        suffixes.append(f"#{attributes.get('id', '')}")
        for selector in (
            tag,
            *(prefix + suffix for suffix in suffixes for prefix in ("", tag)),
        ):
            style |= rules.get(selector, {})
    if "style" in attributes:
        style |= _CSS_DECLARATION_PATTERN.findall(attributes["style"].lower())
    return style


def _compute_inherited_state(
    element: Element, style: dict[str, str], inherited: _InheritedState
) -> _InheritedState:
    if style.get("visibility") in ("collapse", "hidden", "visible"):
        inherited = replace(inherited, visible=style["visibility"] == "visible")
    if white_space := style.get(
        "white-space", "pre" if element.tag in _PREFORMATTED_TAGS else ""
    ):
        inherited = replace(inherited, preformatted=white_space.startswith("pre"))
    return inherited
