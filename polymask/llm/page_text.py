"""The visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that HTML allows to be left out. Elements that a
browser hides (scripts, styles, heads, templates, ``hidden``, ``display: none``) are skipped. Blocks
start new lines, paragraphs and headings are set apart by an empty line, list items get a bullet or
their number, and the cells of a table are padded to aligned columns. Elements may be nested to any
depth.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object canvas audio video datalist title".split())
#: Elements that may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Further elements that are not drawn inside drawings and formulas.
NOT_DRAWN = {"svg": frozenset("defs desc metadata symbol clippath mask pattern marker".split()), "math": frozenset(["annotation", "annotation-xml"])}
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = APART | frozenset("html body div section article aside header footer nav main address fieldset form li dt dd tr caption figcaption details summary hr legend".split())
#: Open elements that a new one ends, and the elements that this does not reach beyond.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_BLANKS = re.compile(r"[ \t\n\r\f]+")
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(hidden|collapse|visible)(?![\w-])", re.I)
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})(?![0-9])")
#: The most columns and rows that a cell may span in HTML.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
#: Lists inside more lists than this are not indented further; else a page of nested lists would grow with its square.
INDENTED_LISTS = 100


class Node:
    """An element; ``within`` is "svg" or "math" inside a drawing or formula, ``seen`` tells whether its
    own text is visible (elements in it may differ), ``lists`` counts the list items around it."""

    __slots__ = ("tag", "attributes", "children", "within", "seen", "lists")

    def __init__(self, tag: str, attributes: dict[str, str | None], within: str = "", seen: bool = True, lists: int = 0):
        self.tag, self.attributes, self.children, self.within, self.lists = tag, attributes, [], within, lists
        stated = _VISIBILITY.findall(attributes.get("style") or "")
        self.seen = stated[-1].lower() == "visible" if stated else seen

    @property
    def hidden(self) -> bool:
        """Whether nothing in the element is shown."""
        return self.tag in HIDDEN or self.tag in NOT_DRAWN.get(self.within, ()) or "hidden" in self.attributes or bool(_NOT_SHOWN.search(self.attributes.get("style") or ""))

    def number(self, name: str, default: int) -> int:
        found = _INTEGER.match(self.attributes.get(name) or "")
        return int(found[1]) if found else default

    def loose(self, children: list) -> Node:
        """A block with some of the children."""
        block = Node("div", {}, seen=self.seen, lists=self.lists)
        block.children = children
        return block


class Tree(HTMLParser):
    """``open`` holds the elements that have not ended yet, ``places`` where each kind stands in it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()

    def _end(self, at: int) -> None:
        for node in self.open[at:]:
            self.places[node.tag].pop()
        del self.open[at:]

    def _last(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end(len(self.open) - 1)
        ends, bounds = ({"p"}, {"td", "th", "li", "dd", "button"}) if tag in BLOCKS and tag not in IMPLIED else IMPLIED.get(tag, (set(), set()))
        if ends:
            bound = self._last(bounds)
            inside = [places[k] for places in map(self.places.__getitem__, ends) if (k := bisect_right(places, bound)) < len(places)]
            if inside:
                self._end(min(inside))
        parent = self.open[-1]
        within = parent.tag if parent.tag in NOT_DRAWN else "" if parent.tag == "foreignobject" else parent.within
        node = Node(tag, dict(attrs), within, parent.seen, len(self.places["li"]))
        parent.children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        node = self.open[-1]
        if node.tag == tag and (node.within or tag in NOT_DRAWN) and not node.children:  # elsewhere the slash means nothing
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag):
        at = self._last([tag])
        if at and at >= self._last(["table"]):  # an end tag in a cell closes nothing outside it
            self._end(at)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and _BLANKS.sub("", data):
            self._end(len(self.open) - 1)
        self.open[-1].children.append(data)


class Page:
    """Lines of text with the blank space that blocks ask for."""

    def __init__(self):
        self.lines: list[str] = [""]
        self.space = False

    def text(self, data: str, as_is: bool) -> None:
        if as_is:
            first, *rest = data.split("\n")
            self.lines[-1] += first
            self.lines += rest
            return
        words = _BLANKS.sub(" ", data)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if words:
            if self.space and self.lines[-1] and not self.lines[-1].endswith(" "):
                self.lines[-1] += " "
            self.lines[-1] += words.rstrip(" ")
            self.space = words.endswith(" ")

    def new_line(self, apart: bool = False) -> None:
        self.space = False
        if self.lines[-1]:
            self.lines.append("")
        if apart and len(self.lines) > 1 and self.lines[-2]:
            self.lines.append("")

    def finish(self) -> list[str]:
        out: list[str] = []
        for line in (x.rstrip() for x in self.lines):
            if line or (out and out[-1]):
                out.append(line)
        while out and not out[-1]:
            out.pop()
        return out


#: A step of the layout: it yields the steps that it needs and gets their results.
Step = Generator["Step", object, object]


def _result(step: Step):
    """Runs a step and all that it needs, without a nested call for nested elements."""
    waiting, value = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(value))
            value = None
        except StopIteration as done:
            waiting.pop()
            value = done.value
    return value


def _lines(node: Node, as_is: bool = False) -> Step:
    page = Page()
    yield _render(node, page, as_is)
    return page.finish()


def _add(page: Page, lines: list[str], first: str = "", rest: str = "") -> None:
    page.new_line()
    for i, line in enumerate(lines or [""]):
        page.lines[-1] = ((rest if i else first) + line).rstrip() if line or not i else ""
        page.lines.append("")


def _render(node: Node, page: Page, as_is: bool) -> Step:
    step = -1 if node.tag == "ol" and "reversed" in node.attributes else 1
    number = 0
    if node.tag == "ol":
        items = sum(isinstance(c, Node) and c.tag == "li" for c in node.children) if step < 0 else 1
        number = node.number("start", items) - step
    for child in node.children:
        if isinstance(child, str):
            if node.seen:
                page.text(child, as_is)
        elif child.hidden:
            continue
        elif child.tag == "br":
            page.lines.append("")
            page.space = False
        elif child.tag == "img":
            if child.seen:
                page.text(child.attributes.get("alt") or "", False)
        elif child.tag == "table":
            page.new_line(True)
            _add(page, (yield _table(child)))
            page.new_line(True)
        elif child.tag == "li":
            number = child.number("value", number + step)
            mark = "" if not child.seen else f"{number}. " if node.tag == "ol" else "- "
            lines = yield _lines(child, as_is)
            if lines or child.seen:
                _add(page, lines, mark, " " * len(mark) if child.lists < INDENTED_LISTS else "")
        elif child.tag in BLOCKS:
            apart = child.tag in APART and not (node.tag == "li" and child.tag in ("ul", "ol"))
            page.new_line(apart)
            yield _render(child, page, as_is or child.tag == "pre")
            page.new_line(apart)
        elif child.within == "svg" and child.tag in ("text", "foreignobject"):
            page.new_line()
            yield _render(child, page, as_is)
            page.new_line()
        else:
            yield _render(child, page, as_is or child.tag == "textarea")


def _table(table: Node) -> Step:
    """A line per row and line of its cells, in columns as wide as their widest cell. A cell that
    spans rows or columns has its text in the first and leaves the others blank. What stands in the
    table but in no cell comes before it."""
    above: list[str] = []
    rows: list[list[list[str]]] = []
    taken: dict[int, int] = {}  # by column, the first row that is free again
    left = [table]
    while left:
        node = left.pop()
        inner = [c for c in node.children if isinstance(c, Node) and not c.hidden]
        if node.tag == "tr":
            cells: list[list[str]] = []
            above += yield _lines(node.loose([c for c in node.children if isinstance(c, str) or c.tag not in ("td", "th")]))
            for c in (c for c in inner if c.tag in ("td", "th")):
                while taken.get(len(cells), 0) > len(rows):
                    cells.append([])
                columns = min(max(c.number("colspan", 1), 1), MOST_COLUMNS)
                down = min(c.number("rowspan", 1), MOST_ROWS)
                if down != 1:
                    end = len(rows) + (down if down > 0 else MOST_ROWS if down == 0 else 1)  # 0: all rows that follow
                    taken.update(dict.fromkeys(range(len(cells), len(cells) + columns), end))
                cells.append((yield _lines(c)))
                cells += [[]] * (columns - 1)
            rows.append(cells)
        elif node.tag in ("table", "thead", "tbody", "tfoot"):
            taken.clear()  # cells end with their group of rows
            left += reversed(inner)
            above += yield _lines(node.loose([c for c in node.children if isinstance(c, str)]))
        else:
            above += yield _lines(node)
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], max(map(len, cell), default=0))
    out = above
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[i] if i < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return out


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for null."""
    return "\n".join(_result(_lines(Tree(html or "").root)))


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col, text`` for every row. Null and empty pages have an empty text, broken markup is
    read as browsers do where that is simple, and other columns are not looked at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([visible_text(h.as_py()) for h in batch.column("html")], pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
