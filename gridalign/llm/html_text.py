"""Text of a web page as a reader sees it: a small tree builder and a layout-aware renderer.

The builder closes and opens the tags that HTML lets authors leave out. The renderer skips what is
never shown, separates blocks, marks list items, keeps preformatted text and lines up table cells.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
SPACES = re.compile(r"[ \t\n\r\f]+")
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
ALONE = VOID | RAW  # never hold elements
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes datalist audio video canvas object".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr menu".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header html legend li main nav "
    "option optgroup search section summary tr".split()
)
#: Start tags that end an open element: the elements they end, and those that shield what is outside them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"caption", "thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"caption", "thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"caption", "thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
MAX_DEPTH = 150  # what elements nested deeper hold is kept side by side
WIDE_CELL = 80  # longer cells don't widen their column
ALIGNED_WIDTH = 400  # columns that would start further right follow the cell before them


@dataclass
class Element:
    """An element with its attributes and, in order, its texts and elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(source: str) -> Element:
    """The page's tree. Anything that isn't a tag is text; unmatched end tags and a tag cut off by the page's end are ignored."""
    root = Element("#page")
    open_: list[Element] = [root]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of open elements, by tag

    def start(element: Element) -> None:
        open_[-1].children.append(element)
        if len(open_) >= MAX_DEPTH and _shown(element):
            # What it holds goes on beside it. Hidden elements keep theirs, as nobody descends into them.
            element = Element(element.tag, element.attributes, open_[-1].children)
        places[element.tag].append(len(open_))
        open_.append(element)

    def end(tags: set[str], shields: set[str]) -> None:
        innermost = max((places[t][-1] for t in tags if places[t]), default=0)
        if innermost and all(not places[t] or places[t][-1] <= innermost for t in shields):
            for element in open_[innermost:]:
                places[element.tag].pop()
            del open_[innermost:]

    at = 0
    while match := TOKEN.search(source, at):
        if match.start() > at:
            open_[-1].children.append(html.unescape(source[at : match.start()]))
        at = match.end()
        if at == len(source) and source[-1] != ">":
            break
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if tag == "br":
                open_[-1].children.append(Element("br"))
            else:
                end({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag in BLOCKS and tag not in ("option", "optgroup"):
            end({"p"}, {"td", "th", "table", "button"})
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in ("td", "th") and open_[-1].tag in ("table", "thead", "tbody", "tfoot"):
            start(Element("tr"))
        attributes = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(match[3])} if match[3] else {}
        element = Element(tag, attributes)
        if tag not in ALONE:
            start(element)
            continue
        open_[-1].children.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I).search(source, at)
            body = source[at : close.start()]
            element.children.append(html.unescape(body) if tag in ("textarea", "title") else body)
            at = close.end()
    if at < len(source):
        open_[-1].children.append(html.unescape(source[at:]))
    return root


def _shown(element: Element) -> bool:
    a = element.attributes
    if element.tag in HIDDEN or "hidden" in a or NOT_SHOWN.search(a.get("style", "")):
        return False
    return not (element.tag == "dialog" and "open" not in a)


class Lines:
    """Rendered lines, with at most one empty line between blocks."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line = ""
        self.gap = False

    def text(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self.line += text

    def end_line(self, keep_empty: bool = False) -> None:
        line = self.line.rstrip(" ")
        self.line = ""
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.done:
                self.done.append("")
            self.gap = False
            self.done += lines


def render(element: Element) -> list[str]:
    """Lines of an element's visible content."""
    out = Lines()
    _render_into(out, element, 0)
    out.end_line()
    return out.done


def _render_into(out: Lines, element: Element, number: int) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
    for child in children:
        if isinstance(child, str):
            out.text(child)
        elif not _shown(child):
            continue
        elif child.tag == "br":
            out.end_line(keep_empty=True)
        elif child.tag == "input":
            if child.attributes.get("type", "text").lower() in ("text", "submit", "button", "reset", "search", "email", "url"):
                out.text(child.attributes.get("value", ""))
        elif child.tag not in BLOCKS:
            _render_into(out, child, number)
        else:
            out.end_line()
            out.gap |= child.tag in SPACED
            if child.tag == "li":
                number += 1
                mark = f"{number}. " if element.tag == "ol" else "- "
                out.add([(mark if i == 0 else " " * len(mark) if line else "") + line for i, line in enumerate(render(child))])
            elif child.tag == "table":
                out.add(_table(child))
            elif child.tag == "pre":
                out.add(_flat(child).removeprefix("\n").rstrip().split("\n") if _flat(child).strip() else [])
            else:
                start = child.attributes.get("start", "")
                _render_into(out, child, int(start) - 1 if child.tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 0)
            out.end_line()
            out.gap |= child.tag in SPACED


def _flat(element: Element) -> str:
    """Visible text with its own white space."""
    return "".join(
        c if isinstance(c, str) else "\n" if c.tag == "br" else _flat(c) if _shown(c) else "" for c in element.children
    )


def _span(cell: Element, name: str, most: int) -> int:
    """Columns or rows that a cell covers; HTML itself sets the highest number."""
    span = cell.attributes.get(name, "")
    return min(int(span), most) if re.fullmatch(r"[1-9]\d{0,8}", span) else 1


def _table(table: Element) -> list[str]:
    """A table's caption, and its rows with the cells of each column lined up."""
    lines: list[str] = []
    rows: list[list[tuple[int, list[str]]]] = []  # each cell's column and lines
    widths: defaultdict[int, int] = defaultdict(int)
    covered: list[tuple[int, int, int]] = []  # columns (from, to) that cells of earlier rows cover, for how many rows
    for part in _parts(table):
        if part.tag != "tr":
            lines += render(part)
            continue
        column, cells, left = 0, [], list(reversed(covered))
        covered = [(a, b, n - 1) for a, b, n in covered if n > 1]
        for cell in (c for c in part.children if isinstance(c, Element) and _shown(c)):
            while left and left[-1][0] <= column:
                column = max(column, left.pop()[1])
            cells.append((column, render(cell)))
            until, down = column + _span(cell, "colspan", 1000), _span(cell, "rowspan", 65534)
            if down > 1:
                covered.append((column, until, down - 1))
            column = until
        covered.sort()
        rows.append(cells)
        for at, text in cells:
            if at + 1 < column:
                widths[at] = max([widths[at], *(len(x) for x in text if len(x) <= WIDE_CELL)])
    begins, known = {}, 0
    for at in sorted({at for cells in rows for at, _ in cells}):
        begins[at] = min(known + 2 * at, ALIGNED_WIDTH)
        known += widths[at]
    for cells in rows:
        for i in range(max((len(text) for _, text in cells), default=0)):
            line = ""
            for at, text in cells:
                if i < len(text) and text[i]:
                    line = (line + "  " if line else "").ljust(begins[at]) + text[i]
            lines.append(line.rstrip())
    return lines


def _parts(table: Element) -> Iterator[Element]:
    """Rows of a table in order, and whatever else it shows."""
    for child in table.children:
        if isinstance(child, str):
            if child.strip():
                yield Element("#text", {}, [child])
        elif _shown(child):
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _parts(child)
            else:
                yield child


def page_text(source: str | None) -> str:
    """All visible text of a page; empty for a missing page."""
    return "\n".join(render(parse(source))) if source else ""


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages(page_id, html)``."""

    @F.pandas_udf("string")
    def texts(sources: pd.Series) -> pd.Series:
        return sources.map(page_text, na_action=None).astype(object)

    return pages.select("page_id", texts("html").alias("text"))
