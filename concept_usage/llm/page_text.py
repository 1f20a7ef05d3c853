"""The visible text of web pages, laid out roughly as a browser shows it.

A page is read tag by tag into a stack of open elements. Tags that authors leave
out are implied: a new paragraph ends the one before, a new table cell the last
cell. What a browser hides is left out. Blocks stand on lines of their own, list
items carry their bullet or number, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from concept_usage.llm.staging import add_columns

_MARKUP = re.compile(r"<(?=[a-zA-Z!?/])")
_TAG = re.compile(
    r"""<(/?+)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+|(?=>)))*+)>"""
)
_TAG_START = re.compile(r"</?[a-zA-Z]")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
_LAYOUT_ATTRIBUTE = re.compile(r"hidden|style|open|span|start|value", re.IGNORECASE)
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\f\r]+")

#: Elements without content, and those whose content is text up to their own end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
    for name in "script style title textarea xmp iframe noembed noframes noscript".split()
}
#: Elements that browsers don't show.
_HIDDEN = set("template datalist audio video canvas rp annotation annotation-xml".split())
#: Elements that start and end a line; those of ``_SPACED`` also keep a blank line around them.
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl pre blockquote figure table hr xmp fieldset".split())
_BLOCKS = _SPACED | set(
    "address article aside caption center dd details dialog dir div dt figcaption footer form header hgroup "
    "legend li main nav optgroup option search section summary tbody td tfoot th thead tr".split()
)
_LISTS = ("ul", "ol", "menu", "dir")
_CELLS = ("td", "th")
_GROUPS = ("thead", "tbody", "tfoot")
#: What the start of an element ends, if it is still open within the same list or table.
_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "optgroup": ("option", "optgroup"),
    "td": (*_CELLS, "caption"),
    "th": (*_CELLS, "caption"),
    "tr": (*_CELLS, "caption", "tr"),
    **dict.fromkeys(_GROUPS, (*_CELLS, "caption", "tr", *_GROUPS)),
}
_WITHIN = {"li": _LISTS, "dt": ("dl",), "dd": ("dl",)} | dict.fromkeys(("tr", "caption", *_CELLS, *_GROUPS), ("table",))

#: Wider cells don't widen their column, and wider tables are not aligned.
WIDEST_CELL, WIDEST_TABLE = 60, 400
#: Lists within more lists are not indented further; tables within more tables become plain blocks.
DEEPEST_INDENT, DEEPEST_TABLE = 12, 12


class _Column:
    """Lines of text that fill up from the top: the page, or one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.gap = False
        self.marker = ""
        self.indents: list[str] = []

    def write(self, text: str) -> None:
        """Add running text, in which any white space counts as one space."""
        words = _SPACES.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            if self.line and self.space:
                self.line.append(" ")
            self.space = words[-1] == " "
            self.line.append(words.rstrip(" "))

    def write_as_is(self, text: str) -> None:
        """Add text whose spaces and line breaks count."""
        for k, line in enumerate(text.split("\n")):
            if k:
                self._end_line(keep_empty=True)
            if line:
                self.line.append(line)

    def break_line(self) -> None:
        self._end_line(keep_empty=bool(self.lines and self.lines[-1] and not self.gap))

    def end_block(self, spaced: bool) -> None:
        if self.line:
            self._end_line()
        self.space = False
        self.gap |= spaced

    def _end_line(self, keep_empty: bool = False) -> None:
        text = "".join(self.line).replace("\xa0", " ").rstrip()
        self.line, self.space = [], False
        if text or keep_empty:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        """Add finished lines, the first behind the marker of a list item that begins here."""
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        indent = "".join(self.indents[:DEEPEST_INDENT])
        for line in lines:
            if line and self.marker:
                self.lines.append(indent[: -len(self.marker)] + self.marker + line)
                self.marker = ""
            else:
                self.lines.append(indent + line if line else "")

    def finish(self) -> list[str]:
        self.end_block(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


@dataclass
class _Table:
    rows: list[list[tuple[int, int, list[str]]]] = field(default_factory=list)
    #: Columns taken by cells that reach down: first column -> (row after the last, column after the last).
    taken: dict[int, tuple[int, int]] = field(default_factory=dict)

    def place(self, lines: list[str], across: int, down: int) -> None:
        row = len(self.rows)
        column = self.rows[-1][-1][0] + self.rows[-1][-1][1] if self.rows[-1] else 0
        while self.taken.get(column, (0, 0))[0] >= row:
            column = self.taken[column][1]
        if down > 1:
            self.taken[column] = (row + down - 1, column + across)
        self.rows[-1].append((column, across, lines))

    def lay_out(self) -> list[str]:
        """All rows as lines: cells side by side, or one below the other where one holds several long lines."""
        widths: dict[int, int] = {}
        for column, across, lines in (cell for row in self.rows for cell in row):
            width = max(map(len, lines), default=0)
            fits = across == 1 and width <= WIDEST_CELL
            widths[column] = max(widths.get(column, 0), width if fits else 0)
        left, total = {}, 0
        for column in sorted(widths):
            left[column] = total
            total += widths[column] + 2 if widths[column] else 0
        if total > WIDEST_TABLE:
            left = dict.fromkeys(left, 0)
        out: list[str] = []
        for row in self.rows:
            if any(len(lines) > 1 and max(map(len, lines)) > WIDEST_CELL for _, _, lines in row):
                out.extend(line for _, _, lines in row for line in lines)
                continue
            side_by_side = [""] * max((len(lines) for _, _, lines in row), default=0)
            for column, _, lines in row:
                for k, line in enumerate(lines):
                    if line:
                        before = side_by_side[k] and side_by_side[k] + "  "
                        side_by_side[k] = before.ljust(left[column]) + line
            out.extend(side_by_side)
        return out


@dataclass
class _Element:
    name: str
    gone: bool
    visible: bool
    as_is: bool
    #: Whether it takes part in the layout as a list item, a table or a cell.
    placed: bool = False
    across: int = 1
    down: int = 1
    next_number: int = 1


def _number(text: str | None, default: int, most: int) -> int:
    found = re.match(r"\s*(-?[0-9]{1,9})", text or "")
    return min(int(found[1]), most) if found else default


class _Page:
    def __init__(self) -> None:
        self.stack = [_Element("body", False, True, False)]
        #: Places in the stack: of each name, of all blocks, and of tables and cells.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks, self.scopes = [0], [0]
        self.columns, self.tables = [_Column()], []

    def write(self, text: str) -> None:
        top = self.stack[-1]
        if text and top.visible and not top.gone:
            text = html.unescape(text) if "&" in text else text
            (self.columns[-1].write_as_is if top.as_is else self.columns[-1].write)(text)

    def _limit(self, name: str) -> int:
        """The place in the stack beyond which a tag of this name ends nothing."""
        if name not in _BLOCKS:
            return self.scopes[-1] if name in _HIDDEN else self.blocks[-1]
        around = max((self.places[n][-1] for n in _WITHIN.get(name, ()) if self.places[n]), default=0)
        return around if _WITHIN.get(name) == ("table",) else max(around, self.scopes[-1])

    def _close(self, name: str, limit: int) -> None:
        if self.places[name] and self.places[name][-1] > limit:
            for _ in range(len(self.stack) - self.places[name][-1]):
                self._pop()

    def start(self, name: str, attributes: dict[str, str]) -> None:
        for other in _ENDS.get(name, ()):
            self._close(other, self._limit(name))
        if name in _BLOCKS and name not in ("option", "optgroup", "legend"):
            self._close("p", self.scopes[-1])
        if name in _CELLS and self.places["table"] and not self._in_table("tr"):
            self.start("tr", {})
        column, above = self.columns[-1], self.stack[-1]
        style = attributes.get("style", "")
        gone = above.gone or name in _HIDDEN or "hidden" in attributes or bool(_UNSEEN.search(style))
        gone |= name == "dialog" and "open" not in attributes
        if name in _VOID:
            if name == "br" and not gone:
                column.break_line()
            elif name == "hr" and not gone:
                column.end_block(True)
            return
        stated = _VISIBILITY.search(style)
        visible = stated[1].lower() == "visible" if stated else above.visible
        element = _Element(name, gone, visible, above.as_is or name in ("pre", "textarea", "xmp"))
        if name in _BLOCKS and not gone:
            column.end_block(name in _SPACED and not (name in _LISTS and self.places["li"]))
            self._place(element, attributes)
        place = len(self.stack)
        self.stack.append(element)
        self.places[name].append(place)
        if name in _BLOCKS:
            self.blocks.append(place)
        if name in ("table", "caption", *_CELLS):
            self.scopes.append(place)

    def _in_table(self, name: str) -> bool:
        return bool(self.places[name]) and self.places[name][-1] > self.places["table"][-1]

    def _place(self, element: _Element, attributes: dict[str, str]) -> None:
        name, column = element.name, self.columns[-1]
        if name == "ol":
            element.next_number = _number(attributes.get("start"), 1, 10**9)
        elif name in ("li", "dd"):
            column.marker = "- " if name == "li" else ""
            around = self.stack[self._limit("li")]
            if name == "li" and around.name == "ol":
                number = _number(attributes.get("value"), around.next_number, 10**9)
                around.next_number = number + 1
                column.marker = f"{number}. "
            column.indents.append(" " * (len(column.marker) or 2))
            if len(column.indents) > DEEPEST_INDENT:
                column.marker = ""
            element.placed = True
        elif name == "table" and len(self.tables) < DEEPEST_TABLE:
            self.tables.append(_Table())
            element.placed = True
        elif name in ("tr", *_CELLS) and self.places["table"] and self.stack[self.places["table"][-1]].placed:
            if name == "tr":
                self.tables[-1].rows.append([])
            elif self.tables[-1].rows:
                element.across = max(_number(attributes.get("colspan"), 1, 1000), 1)
                element.down = max(_number(attributes.get("rowspan"), 1, 65534), 1)
                self.columns.append(_Column())
                element.placed = True

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br", {})
        elif name == "table":
            self._close(name, 0)
        elif name[:1] == "h" and name[1:] in {*"123456"}:
            open_headings = [h for h in ("h1", "h2", "h3", "h4", "h5", "h6") if self.places[h]]
            self._close(max(open_headings, key=lambda h: self.places[h][-1], default=name), self.scopes[-1])
        else:
            self._close(name, self._limit(name))

    def _pop(self) -> None:
        element = self.stack.pop()
        name = element.name
        self.places[name].pop()
        for places in (self.blocks, self.scopes):
            if places[-1] == len(self.stack):
                places.pop()
        if element.gone or name not in _BLOCKS:
            return
        if element.placed and name in _CELLS:
            self.tables[-1].place(self.columns.pop().finish(), element.across, element.down)
            return
        column = self.columns[-1]
        column.end_block(name in _SPACED and not (name in _LISTS and self.places["li"]))
        if element.placed and name == "table":
            lines = self.tables.pop().lay_out()
            if any(lines):
                column.add(lines)
                column.gap = True
        elif element.placed:
            column.indents.pop()
            column.marker = ""

    def finish(self) -> str:
        while len(self.stack) > 1:
            self._pop()
        return "\n".join(self.columns[0].finish())


def visible_text(source: str) -> str:
    """The text that a browser shows for the markup ``source``, in lines.

    Left out are comments, scripts, styles, the title, and elements hidden by an
    attribute or inline style. The tags of ``html``, ``head`` and ``body`` are
    ignored, so pages that scripts reveal only once loaded keep their text.
    Folded ``details`` count as visible, since readers can open them.
    """
    page, at = _Page(), 0
    while opening := _MARKUP.search(source, at):
        page.write(source[at : opening.start()])
        at = opening.start()
        tag = _TAG.match(source, at)
        if tag is None:
            # a tag that never ends takes the rest of the page with it, as in browsers
            at = len(source) if _TAG_START.match(source, at) else _COMMENT.match(source, at).end()
            continue
        at = tag.end()
        name = tag[2].lower()
        if name in ("html", "head", "body"):
            continue
        if tag[1]:
            page.end(name)
            continue
        drawing = page.places["svg"] or page.places["math"]
        if drawing and tag[3].endswith("/"):
            continue
        attributes = {}
        if _LAYOUT_ATTRIBUTE.search(tag[3]):
            # of attributes given twice, the first counts
            for found in reversed(list(_ATTRIBUTE.finditer(tag[3]))):
                attributes[found[1].lower()] = html.unescape(found[2] or found[3] or found[4] or "")
        if name in _RAW:
            end = _RAW[name].search(source, at)
            inner, at = source[at : end.start() if end else len(source)], end.start() if end else len(source)
            if name in ("textarea", "xmp"):
                page.start(name, attributes)
                page.write(inner.removeprefix("\n"))
                page.end(name)
            continue
        page.start(name, attributes)
        if name == "pre" and source[at : at + 1] == "\n":
            at += 1
    page.write(source[at:])
    return page.finish()


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the visible text of ``column`` in ``text``, in place of the markup.

    A null page has null text; one that shows nothing has an empty text. Other
    columns are kept, but for an earlier ``text``. Each page is read on its own,
    so the work needs no shuffle.
    """

    def render(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = (source.as_py() for source in batch.column(column))
        return [pa.array([None if t is None else visible_text(t.replace("\r\n", "\n")) for t in texts], pa.string())]

    return add_columns(pages, render, "text string", column).drop(column)
