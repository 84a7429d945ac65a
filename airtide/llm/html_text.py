"""The visible text of web pages, laid out as a reader sees it.

A small tree is built with the tags that authors leave out.  Hidden elements
are skipped, blocks stand apart, list items carry marks, and table cells line
up in columns, also those that span several columns or rows.  A table that would
need far more blanks than it has text has its cells as lines instead, so
the text of a page is at most ``PADDING`` times as long as the page.
"""

from __future__ import annotations

import io
import re
from bisect import bisect_left
from collections.abc import Generator, Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import text_of

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript iframe object canvas datalist audio video title defs symbol".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table ul""".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
# Opening a tag of the left closes an open one of the right, looking no further up than the elements named second.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"optgroup", "option"}, {"select"}),
    "tbody": ({"thead", "tbody", "tr"}, {"table"}), "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
}
CLOSES_P = BLOCKS - {"html", "body", "li", "dt", "dd", "summary", "legend"}
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# Whether a drawing shows the text inside of these; other elements do as the one around them.
DRAWN = {"svg": False, "text": True, "foreignobject": True}
# Characters of a laid out table for each character of its text, at most.
PADDING = 20
# The most columns and rows that browsers let a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
BLANKS = re.compile(r"[ \t\n\f\r]+")
# Tags that end across open cells, up to their table.
TABLE_PARTS = set("table thead tbody tfoot tr td th".split())


class Node(list):
    """An element: its children in order, text among them as ``str``.

    A ``hidden`` element is left out whole.  One that is not ``visible`` or not
    ``drawn`` only loses its own text: elements inside may be visible again.
    """

    def __init__(self, tag: str, given: dict[str, str | None], around: Node | None = None):
        super().__init__()
        self.tag, self.given = tag, given
        style = given.get("style") or ""
        said = VISIBILITY.findall(style)
        self.hidden = tag in HIDDEN or "hidden" in given or bool(NOT_SHOWN.search(style))
        self.visible = said[-1].lower() == "visible" if said else around is None or around.visible
        self.drawn = DRAWN.get(tag, around is None or around.drawn)

    def span(self, name: str, most: int) -> int:
        """How many columns or rows a cell takes; a ``rowspan`` of 0 means all that follow."""
        given = re.match(r"\s*(\d{1,9})", self.given.get(name) or "", re.A)
        return min(int(given[1]) or (most if name == "rowspan" else 1), most) if given else 1

    def options(self) -> list[Node]:
        """The options of a ``select`` that the page shows: its chosen or first one, or all of a list box."""
        found, left = [], [self]
        while left:
            node = left.pop()
            if node.tag == "option":
                found.append(node)
            else:
                left += [c for c in reversed(node) if isinstance(c, Node) and not c.hidden]
        if "multiple" in self.given or self.span("size", MOST_ROWS) > 1:
            return found
        return ([o for o in found if "selected" in o.given] or found[:1])[-1:]


class Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]
        # Where the elements of each tag stand in ``open``.
        self.depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"head"}, set())
        if tag in CLOSES_P:
            self._close({"p"}, {"td", "th", "table", "li"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        node = Node(tag, dict(attrs), self.open[-1])
        self.open[-1].append(node)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, ({"table"} if tag in TABLE_PARTS else {"td", "th", "table"}) - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].visible and self.open[-1].drawn:
            self.open[-1].append(data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        depth = self._last(tags)
        if depth and depth >= self._last(within):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()

    def _last(self, tags: set[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)


def unrolled(job: Generator):
    """The result of ``job``, which yields each generator whose result it needs; nesting may be of any depth."""
    jobs, result = [job], None
    while jobs:
        try:
            jobs.append(jobs[-1].send(result))
            result = None
        except StopIteration as done:
            jobs.pop()
            result = done.value
    return result


class Page:
    """Lines of text; ``gap`` line breaks are due before the next word.

    ``blocks`` tells whether blocks or blank lines divide the text.
    """

    def __init__(self) -> None:
        self.out: list[str] = []
        self.gap, self.blank = 0, False
        self.blocks = self.block_due = False

    def breaks(self, lines: int) -> None:
        if lines:
            self.gap, self.blank, self.block_due = max(self.gap, lines), False, True

    def write(self, text: str, exact: bool = False) -> None:
        plain = text if exact else BLANKS.sub(" ", text)
        if not plain.strip(" "):
            self.blank |= bool(plain)
            return
        self.blocks |= bool(self.out) and (self.block_due or self.gap > 1) or exact and "\n" in plain
        self.block_due = False
        if self.gap or not self.out:
            self.out.append("\n" * (self.gap if self.out else 0))
            plain = plain if exact else plain.lstrip(" ")
        elif self.blank or plain[0] == " ":
            self.out.append(" ")
            plain = plain.lstrip(" ")
        self.gap, self.blank = 0, not exact and plain.endswith(" ")
        self.out.append(plain if exact else plain.rstrip(" "))

    def render(self, nodes: Iterable[Node | str], parent: str) -> Generator:
        number = 0
        for node in nodes:
            if isinstance(node, str):
                self.write(node, parent == "pre")
            elif node.hidden:
                continue
            elif node.tag == "br":
                self.gap, self.blank = self.gap + 1, False
            elif node.tag == "table":
                self.breaks(2)
                for text, lines in (yield table_parts(node)):
                    self.breaks(lines)
                    self.write(text, exact=True)
                    self.breaks(lines)
                self.breaks(2)
            elif node.tag == "select":
                for option in node.options():
                    self.breaks(int("multiple" in node.given))
                    self.blank = True
                    yield self.render(option, "option")
                self.blank = True
            else:
                lines = 2 if node.tag in SPACED else 1 if node.tag in BLOCKS else 0
                self.breaks(lines)
                number += node.tag == "li"
                if node.tag == "li" and node.visible:
                    self.write(f"{number}. " if parent == "ol" else "- ")
                    self.blank = True
                self.blank |= node.tag in DRAWN
                yield self.render(node, "pre" if parent == "pre" else node.tag)
                self.blank |= node.tag in DRAWN
                self.breaks(lines)


def table_parts(table: Node) -> Generator:
    """Texts of the table, each with the line breaks around it; text outside of cells comes first.

    Cells start where their column does, line by line.  In a row where a cell
    holds several blocks, the cells follow each other as blocks instead.
    """
    rows, loose = [], Page()

    def visit(node: Node) -> Generator:
        for child in node:
            if isinstance(child, str):
                loose.write(child)
            elif child.hidden:
                continue
            elif child.tag == "tr":
                cells = [c for c in child if isinstance(c, Node) and c.tag in ("td", "th")]
                yield loose.render([c for c in child if isinstance(c, str) or c.tag not in ("td", "th")], "tr")
                rows.append([])
                for cell in cells:
                    if not cell.hidden:
                        page = Page()
                        yield page.render(cell, cell.tag)
                        rows[-1].append((page, cell.span("colspan", MOST_COLUMNS), cell.span("rowspan", MOST_ROWS)))
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield visit(child)
            else:
                yield loose.render([child], "table")
                loose.breaks(1)

    yield visit(table)
    parts, aligned = [("".join(loose.out), 1)], []
    for row, places in zip(rows, placed([[cell[1:] for cell in row] for row in rows]), strict=True):
        texts = ["".join(page.out) for page, *_ in row]
        if any(page.blocks for page, *_ in row):
            parts += [(text, 2) for text in texts]
        else:
            aligned.append((len(parts), [(*place, text.split("\n")) for place, text in zip(places, texts, strict=True)]))
            parts.append(("", 1))
    for (at, _), text in zip(aligned, lined_up([cells for _, cells in aligned]), strict=True):
        parts[at] = text, 1
    return parts


def placed(rows: list[list[tuple[int, int]]]) -> Iterable[list[tuple[int, int]]]:
    """The first column of each cell and the one after its last, from the columns and rows that cells span."""
    held: list[tuple[int, int, int]] = []
    for at, row in enumerate(rows):
        held = [h for h in held if h[2] > at]
        column, taken, places, new = 0, iter(held), [], []
        block = next(taken, None)
        for columns, deep in row:
            while block and block[0] <= column:
                column, block = max(column, block[1]), next(taken, None)
            places.append((column, column + columns))
            if deep > 1:
                if new and new[-1][1:] == (column, at + deep):
                    column = new.pop()[0]
                new.append((column, places[-1][1], at + deep))
            column = places[-1][1]
        held = sorted(held + new) if new else held
        yield places


def lined_up(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """The text of each row of cells (first column, column after the last, lines) with all columns aligned."""
    columns = sorted({first for row in rows for first, _, _ in row})
    reach: dict[int, list[tuple[int, int]]] = {}
    for first, end, lines in (cell for row in rows for cell in row):
        reach.setdefault(bisect_left(columns, end), []).append((first, max(map(len, lines)) + 2))
    starts: dict[int, int] = {}
    for i, column in enumerate(columns):
        starts[column] = max([starts[first] + width for first, width in reach.get(i, [])]
                             + [starts[columns[i - 1]] if i else 0])
    size, laid_out = 0, []
    for row in rows:
        laid_out.append([[] for _ in range(max((len(lines) for *_, lines in row), default=0))])
        for first, _, lines in row:
            for out, part in zip(laid_out[-1], lines, strict=False):
                if part:
                    out.append((starts[first], part))
                size += len(part) + 1
    if sum(line[-1][0] + len(line[-1][1]) for row in laid_out for line in row if line) > PADDING * size:
        return ["\n".join(line for *_, lines in row for line in lines if line) for row in rows]
    texts = []
    for row in laid_out:
        out = []
        for line in row:
            text = io.StringIO()
            for start, part in line:
                text.write(" " * (start - text.tell()) + part)
            out.append(text.getvalue())
        texts.append("\n".join(out))
    return texts


def rendered(node: Node) -> Generator:
    page = Page()
    yield page.render(node, node.tag)
    return "".join(page.out)


def visible_text(html: str) -> str:
    """All visible text of one page."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    return unrolled(rendered(tree.open[0]))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with column ``text``, the visible text of ``html``; NULL and empty pages have empty text."""

    @F.pandas_udf("string")
    def of_pages(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)

    return pages.withColumn("text", of_pages(text_of("html")))
