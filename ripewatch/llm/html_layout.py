"""The visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import html
import re
import textwrap
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comment, a tag with its attributes, or a declaration; an unfinished one runs to the end.
_MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+"""
    r"""|<[!?/][^>]*+>?+""", re.S)
_ATTR = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s"'>]+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
RAW = {"script", "style", "xmp", "iframe", "noembed", "noframes", "textarea", "title"}
HIDDEN = {"area", "audio", "canvas", "datalist", "dialog", "head", "iframe", "noembed",
          "noframes", "object", "script", "style", "svg", "template", "title", "video"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}

# Blocks and the empty lines that set them off from their neighbours.
BLOCKS = {
    "address": 0, "article": 0, "aside": 0, "blockquote": 1, "body": 0, "caption": 0,
    "center": 0, "dd": 0, "details": 0, "div": 0, "dl": 1, "dt": 0, "fieldset": 0,
    "figcaption": 0, "figure": 1, "footer": 0, "form": 0, "h1": 1, "h2": 1, "h3": 1, "h4": 1,
    "h5": 1, "h6": 1, "header": 0, "hr": 1, "legend": 0, "li": 0, "main": 0, "menu": 1, "nav": 0,
    "ol": 1, "option": 0, "p": 1, "pre": 1, "section": 0, "select": 0, "summary": 0, "table": 1,
    "ul": 1,
}
LISTS = {"ul", "ol", "menu"}
CELLS = {"td", "th"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}

# A start tag ends open elements of these kinds, but none outside the given borders.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}),
    "tr": ({"tr"} | CELLS | {"caption"}, {"table"}),
    **{tag: (ROW_GROUPS | {"tr", "caption"} | CELLS, {"table"}) for tag in ROW_GROUPS},
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
ENDS_PARAGRAPH = set(BLOCKS) - {"body", "caption", "option", "legend", "select"}

# Wider cells run over several lines.  A column is wider only for a long word, up to the second.
CELL_CHARS = 40
MAX_PADDED_CELL = 200

# As deep as browsers nest elements.
MAX_LIST_INDENT = 512


class _Node:
    __slots__ = ("tag", "hidden", "closed", "start", "span", "rows", "children")

    def __init__(self, tag: str, attrs: str = "") -> None:
        self.tag = tag
        self.children: list[_Node | str] = []
        found = {}
        if attrs and not attrs.isspace():
            for name, value in _ATTR.findall(attrs):
                found.setdefault(name.lower(), html.unescape(value.strip("\"'")))
        shown = tag not in HIDDEN or tag == "dialog" and "open" in found
        self.hidden = not shown or "hidden" in found or bool(_HIDING_STYLE.search(found.get("style", "")))
        self.closed = tag == "details" and "open" not in found
        self.start = _number(found.get("start"), 1)
        self.span = min(max(_number(found.get("colspan"), 1), 1), 1000)
        self.rows = min(max(_number(found.get("rowspan"), 1), 0), 65534) or 65534  # 0: all that follow

    def shown(self) -> list[_Node | str]:
        """The children that may be seen: only the summary of details that are closed."""
        if not self.closed:
            return self.children
        return [c for c in self.children if isinstance(c, _Node) and c.tag == "summary"][:1]


def _number(value: str | None, default: int) -> int:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,9}", value.strip()) else default


def build_tree(source: str) -> _Node:
    """The elements of a page as a tree, with the end tags that HTML lets authors leave out."""
    root = _Node("body")
    stack, count = [root], Counter()

    def close(kinds: set[str], borders: set[str]) -> None:
        """End the outermost open element of ``kinds`` inside the innermost border."""
        if not any(count[k] for k in kinds):
            return
        at = 0
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in kinds:
                at = i
            elif stack[i].tag in borders:
                break
        while at and len(stack) > at:
            count[stack.pop().tag] -= 1

    def add(node: _Node | str) -> None:
        if count["head"] and (node.strip() if isinstance(node, str) else node.tag not in IN_HEAD):
            if stack[-1].tag == "head":
                close({"head"}, set())
        stack[-1].children.append(node)

    at = 0
    while at < len(source):
        found = _MARKUP.search(source, at)
        if found is None:
            add(html.unescape(source[at:]))
            break
        if found.start() > at:
            add(html.unescape(source[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            if tag and not found["end"]:
                close({"head"}, set())
            continue
        if found["end"]:
            if tag == "br":
                add(_Node("br"))
            elif tag == "p" and not count["p"]:
                add(_Node("p"))
            elif tag in HEADINGS:
                close(HEADINGS, CELLS)
            else:
                close_last(stack, count, tag)
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, CELLS | {"table"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        node = _Node(tag, found["attrs"])
        add(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
            if tag in ("textarea", "xmp"):
                node.children.append(source[at:end.start() if end else len(source)])
            at = end.start() if end else len(source)
        if tag not in VOID:
            stack.append(node)
            count[tag] += 1
    return root


def close_last(stack: list[_Node], count: Counter, tag: str) -> None:
    """End the innermost open ``tag``; one outside the current table cell stays open."""
    if not count[tag]:
        return
    borders = set() if tag in CELLS | ROW_GROUPS | {"table", "tr"} else CELLS
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            while len(stack) > i:
                count[stack.pop().tag] -= 1
            return
        if stack[i].tag in borders:
            return


class _Box:
    """Lines laid out so far, and the line being filled."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.gap = 0
        self.indent = 0
        self.marker = ""

    def text(self, text: str) -> None:
        """Running text: white space collapses to one space, none at a line's start."""
        flat = _SPACE.sub(" ", text)
        if flat == " " or not flat:
            self.space = self.space or bool(flat)
            return
        if self.line:
            if self.space or flat[0] == " ":
                self.line.append(" ")
        else:
            self._begin()
        self.line.append(flat.strip(" "))
        self.space = flat[-1] == " "

    def _begin(self) -> None:
        if self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0
        self.line.append(" " * (self.indent - 2 * (self.indent > 0 and bool(self.marker))) + self.marker)
        self.marker = ""

    def end_line(self) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.space = False

    def block(self, gap: int) -> None:
        """Start or end a block with at least ``gap`` empty lines before what follows."""
        self.end_line()
        self.gap = max(self.gap, gap)

    def rows(self, rows: list[str]) -> None:
        """Lines that are already laid out."""
        for row in rows:
            self.end_line()
            self._begin()
            self.line.append(row)
        self.end_line()


def _wrapped(lines: list[str]) -> list[str]:
    """The lines of a cell, those that are too wide cut between words."""
    if all(len(line) <= CELL_CHARS for line in lines):
        return lines
    return [part for line in lines for part in (textwrap.wrap(
        line, CELL_CHARS, break_long_words=False, break_on_hyphens=False) if len(line) > CELL_CHARS else [line])]


def _placed(rows: list[list[tuple[list[str], int, int]]]) -> list[list[tuple[int, list[str], int]]]:
    """The cells of each row with their first column, beside cells that reach down from above."""
    out: list[list[tuple[int, list[str], int]]] = []
    taken: dict[int, int] = {}  # columns and the number of rows for which they are taken
    for row in rows:
        free, below, column = [], {c: n - 1 for c, n in taken.items() if n > 1}, 0
        for lines, span, deep in row:
            while column in taken:
                column += 1
            free.append((column, lines, span))
            if deep > 1:
                below.update(dict.fromkeys(range(column, column + span), deep - 1))
            column += span
        out.append(free)
        taken = below
    return out


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows as text with the columns aligned."""
    placed = _placed(rows)
    widths: Counter = Counter()
    for row in placed:
        for column, lines, span in row:
            if span == 1:
                widths[column] = max(widths[column], *(min(len(n), MAX_PADDED_CELL) for n in lines or [""]))
    starts, at = [], 0
    for column in range(max((c + span for row in placed for c, _, span in row), default=0)):
        starts.append(at)
        at += widths[column] + 2
    out = []
    for row in placed:
        for k in range(max((len(lines) for _, lines, _ in row), default=0)):
            text = ""
            for column, lines, _ in row:
                if k < len(lines) and lines[k]:
                    gap = "  " if text else ""
                    text = (text + gap).ljust(starts[column]) + lines[k]
            out.append(text)
    return out


def render(source: str | None) -> str | None:
    """The visible text of one page; null for null.

    Blocks stand on their own lines, paragraphs, headings, lists and tables are set off by an
    empty line, list items carry a bullet or number and are indented, and table cells are
    aligned in columns, wide ones over several lines.  Head, scripts, styles, templates, hidden
    elements and the contents of closed details give no text.
    """
    if source is None:
        return None
    boxes, tables, lists, pre = [_Box()], [], [], 0
    todo: list[tuple[_Node | str, bool]] = [(build_tree(source), True)]
    while todo:
        node, enter = todo.pop()
        box = boxes[-1]
        if isinstance(node, str):
            if pre:
                first, *more = node.split("\n")
                if first:
                    box.line or box._begin()
                    box.line.append(first)
                for line in more:
                    box.line or box._begin()
                    box.end_line()
                    if line:
                        box._begin()
                        box.line.append(line)
            else:
                box.text(node)
            continue
        tag = node.tag
        if enter:
            if node.hidden:
                continue
            todo.append((node, False))
            todo.extend((child, True) for child in reversed(node.shown()))
            if tag == "br":
                box.line or box._begin()
                box.end_line()
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELLS and tables:
                boxes.append(_Box())
            elif tag in BLOCKS:
                nested = tag in LISTS and lists
                box.block(0 if nested else BLOCKS[tag])
                if tag in LISTS:
                    lists.append(node.start if tag == "ol" else None)
                    box.indent += 2 * (len(lists) <= MAX_LIST_INDENT)
                elif tag == "li":
                    number = lists[-1] if lists else None
                    box.marker = "- " if number is None else f"{number}. "
                    if number is not None:
                        lists[-1] = number + 1
                pre += tag == "pre"
            continue
        if tag == "table":
            rows = tables.pop()
            box.block(0 if len(boxes) > 1 else 1)
            box.rows(_aligned(rows))
            box.block(0 if len(boxes) > 1 else 1)
        elif tag in CELLS and tables:
            box.end_line()
            boxes.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((_wrapped(box.lines), node.span, node.rows))
        elif tag in BLOCKS:
            if tag in LISTS:
                box.indent -= 2 * (len(lists) <= MAX_LIST_INDENT)
                lists.pop()
            box.block(0 if tag in LISTS and lists else BLOCKS[tag])
            if tag == "li":
                box.marker = ""
            pre -= tag == "pre"
    boxes[0].end_line()
    return "\n".join(boxes[0].lines)


def visible_text(pages: DataFrame, source: Column | str = "html",
                 into: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in column ``into`` (replaced if present).

    A null page gives null, an empty or wholly hidden one an empty text.
    """
    @F.pandas_udf("string")
    def laid_out(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([render(s) for s in sources], dtype=object)

    return pages.withColumn(into, laid_out(F.col(source) if isinstance(source, str) else source))
