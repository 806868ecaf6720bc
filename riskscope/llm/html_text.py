"""Render the visible text of web pages, laid out as a reader would see it.

Tags are read into a stack of open elements. As in a browser, tags may be implied: a new
paragraph ends the one before, a cell belongs to a row even if none was opened. Elements that
are not shown (scripts, styles, the head, ``hidden``, ``display:none``) contribute nothing.
Every other text is kept: blocks start on lines of their own, with a blank line between
paragraphs; list items get a dash or a number; table cells are padded so that columns align;
preformatted text keeps its spaces.

Time and output grow in step with a page, however broken or hostile it is: places of open elements
are looked up and not searched, unclosed quotes are looked into a few times only, and a column is no
wider than ``_WIDEST`` characters, beyond which a cell pushes the next ones aside.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_QUOTED = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+")
_PATIENCE = 20  # unclosed quotes in a page that are looked into; then a tag ends at the first >
_WIDEST = 80
_PADDING = 20  # times a table row's text that its cells may be padded to
_SPACE = re.compile(r"[ \t\n\f\r]+")
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?")
_NOT_SHOWN = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPAN = re.compile(r"\s*(\d{1,3})")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_HIDDEN = frozenset("head script style template noscript title iframe noembed noframes object "
                    "audio video canvas datalist".split())
#: What an element of a drawing holds: shapes (True), drawn text (False) or a part of the page.
_DRAWING = {"svg": True, "text": False, "foreignobject": None}
_NOT_DRAWN = frozenset("defs symbol clippath mask pattern marker".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_SPACED = frozenset("p ul ol dl table pre blockquote figure h1 h2 h3 h4 h5 h6 hr".split())
_BLOCK = _SPACED | frozenset("address article aside body details dialog dd div dt fieldset figcaption "
                             "footer form header html legend li main menu nav section summary "
                             "caption option center".split())
_CELLS = frozenset(("td", "th"))
_ROWS = _CELLS | {"tr"}
_PARTS = _ROWS | {"thead", "tbody", "tfoot", "caption"}
#: tag: (open elements that it ends, elements beyond which it ends nothing)
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
         "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
         "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS | {"caption"}, {"table"}),
         **{t: (_PARTS, {"table"}) for t in ("thead", "tbody", "tfoot", "caption")}}


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class _Box:
    """Lines of text with pending blank lines and list indents."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.indent = ""
        self.marker = ""

    def write(self, text: str, keep_spaces: bool) -> None:
        if keep_spaces:
            first, *rest = text.split("\n")
            self.line.append(first)
            for more in rest:
                self.end_line(always=True)
                self.line.append(more)
            return
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line).rstrip()
        self.line.clear()
        if text:
            self.add(text)
        elif always and self.lines:
            self.lines.append("")

    def add(self, text: str) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        self.lines.append(self.indent + self.marker + text)
        if self.marker:
            self.indent, self.marker = self.indent + " " * len(self.marker), ""

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap = self.gap or spaced


class _Table:
    def __init__(self) -> None:
        self.rows: list[list[tuple[list[str], int]]] = []

    def lines(self) -> Iterator[str]:
        widths: dict[int, int] = {}
        for row in self.rows:
            at = 0
            for text, span in row:
                if span == 1:
                    widths[at] = max([widths.get(at, 0), *(n for t in text if (n := len(t)) <= _WIDEST)])
                at += span
        for row in self.rows:
            cells, at = [], 0
            for text, span in row:
                known = [widths[c] + 2 for c in range(at, at + span) if c in widths]
                cells.append((text, max(sum(known) - 2, 0)))
                at += span
            tall = max((len(text) for text, _ in cells), default=0)
            if tall * sum(width for _, width in cells) > _PADDING * (100 + sum(len(t) for text, _ in cells for t in text)):
                yield from (line for text, _ in cells for line in text)  # one cell below the other
                continue
            for k in range(tall):
                yield "  ".join([(text[k] if k < len(text) else "").ljust(width) for text, width in cells]).rstrip()


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, bool, object]] = []  # tag, shown, what its end restores
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag among them
        self.boxes = [_Box()]
        self.tables: list[_Table] = []
        self.counters: list[int | None] = []
        self.pre = 0
        self.drawing: bool | None = None  # as in _DRAWING

    @property
    def shown(self) -> bool:
        return not self.open or self.open[-1][1]

    def _last(self, tags: frozenset | set) -> int:
        """The place of the innermost open element with one of the tags, or -1."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _end_until(self, ends: frozenset | set, barrier: set) -> None:
        """End the open elements down to the outermost one in ``ends`` within the barrier."""
        inside = self._last(barrier)
        outermost = min((self.places[t][k] for t in ends
                         if (k := bisect_right(self.places[t], inside)) < len(self.places[t])), default=None)
        while outermost is not None and len(self.open) > outermost:
            self._end()

    def start(self, tag: str, attributes: str) -> None:
        if any(t == "head" for t, *_ in self.open[:3]) and tag not in _IN_HEAD:
            self._end_until({"head"}, set())
        if tag in _PARTS:
            if not self.tables:
                return
            self._end_until(*_ENDS[tag])
            if tag in _CELLS and not (self.open and self.open[-1][0] == "tr"):
                self.start("tr", "")
        elif tag in _ENDS:
            self._end_until(*_ENDS[tag])
        if tag in _BLOCK:
            if self.drawing is not None:
                self._end_until({"svg"}, {"foreignobject"})
            self._end_until({"p"}, {"table", "td", "th", "button", "object", "caption"})
        values = _attributes(attributes) if attributes else {}
        shown = (self.shown and tag not in _HIDDEN and "hidden" not in values
                 and not _NOT_SHOWN.search(values.get("style", ""))
                 and not (self.drawing is not None and tag in _NOT_DRAWN))
        if tag == "br":
            if shown:
                self.boxes[-1].end_line(always=True)
            return
        box, saved = self.boxes[-1], None
        if shown:
            if tag in _BLOCK:
                nested = tag in ("ul", "ol", "dl") and bool(self.counters)
                box.block(tag in _SPACED and not nested)
            if tag == "hr":
                box.add("---")
            if tag in ("ul", "ol"):
                self.counters.append(0 if tag == "ol" else None)
            elif tag == "li":
                saved = (box.indent, box.marker)
                box.indent = box.indent + " " * len(box.marker)
                if self.counters and self.counters[-1] is not None:
                    self.counters[-1] += 1
                    box.marker = f"{self.counters[-1]}. "
                else:
                    box.marker = "- "
            elif tag in ("dd", "blockquote"):
                saved = (box.indent, box.marker)
                box.indent += "  "
            elif tag == "table":
                self.tables.append(_Table())
            elif tag == "tr":
                self.tables[-1].rows.append([])
            elif tag in _CELLS:
                span = _SPAN.match(values.get("colspan", ""))
                saved = max(1, int(span[1])) if span else 1
                self.boxes.append(_Box())
            elif tag == "pre":
                self.pre += 1
            elif tag in _DRAWING:
                saved = self.drawing
                if tag == "svg" or saved is not None:
                    self.drawing = _DRAWING[tag]
                if self.drawing is False:  # labels stand apart
                    box.write(" ", False)
        if tag not in _VOID:
            closed = attributes.endswith("/") and (tag == "svg" or self.drawing is not None)
            self.places[tag].append(len(self.open))
            self.open.append((tag, shown, saved))
            if closed:
                self._end()

    def _end(self) -> None:
        tag, shown, saved = self.open.pop()
        self.places[tag].pop()
        if not shown:
            return
        if tag in _CELLS:
            cell = self.boxes.pop()
            cell.end_line()
            self.tables[-1].rows[-1].append((cell.lines, saved))
            return
        box = self.boxes[-1]
        if tag in _BLOCK:
            nested = tag in ("ul", "ol", "dl") and len(self.counters) > 1
            box.block(tag in _SPACED and not nested)
        if tag in ("ul", "ol"):
            self.counters.pop()
        elif tag in ("li", "dd", "blockquote"):
            box.indent, box.marker = saved
        elif tag == "table":
            box.gap = True
            for line in self.tables.pop().lines():
                box.add(line) if line else None
            box.gap = True
        elif tag == "pre":
            self.pre -= 1
        elif tag in _DRAWING:
            if self.drawing is False:
                box.write(" ", False)
            self.drawing = saved

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        elif self.places[tag]:
            barrier = {"table"} if tag in _PARTS else set() if tag in ("table", "body", "html") else _CELLS
            place = self.places[tag][-1]
            while place > self._last(barrier) and len(self.open) > place:
                self._end()

    def text(self, text: str) -> None:
        if self.shown and not self.drawing and text and (self.pre or not (self.open and self.open[-1][0] in
                                                     ("table", "tr", "thead", "tbody", "tfoot"))
                                    or text.strip()):
            self.boxes[-1].write(unescape(text), bool(self.pre))

    def finish(self) -> str:
        while self.open:
            self._end()
        self.boxes[0].end_line()
        return "\n".join(self.boxes[0].lines).strip("\n")


def render(html: str | None) -> str:
    """The visible text of a page; NULL and pages without visible text give an empty text."""
    html, page = html or "", _Page()
    at = look = 0  # what is read, and where the next tag may start
    last, patience = html.rfind(">"), _PATIENCE
    while (m := _TOKEN.search(html, look)) is not None:
        look = stop = m.end()
        if m[2] is not None:
            if look > last:
                continue  # nothing closes it, so it is text
            if patience:
                stop = _QUOTED.match(html, look).end()
            if not patience or html[stop:stop + 1] != ">":
                patience -= bool(patience)
                stop = html.index(">", look)
        page.text(html[at:m.start()])
        attributes, at = html[look:stop], stop + (m[2] is not None)
        look = at
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            page.end(tag)
            continue
        page.start(tag, attributes)
        if tag in _RAW:  # up to its end tag, nothing in it is a tag
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            page.text(html[at:close.start() if close else len(html)])
            at = look = close.end() if close else len(html)
            page.end(tag)
    page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) for every row of ``pages`` (page_id, html, ...); repeated rows stay. A NULL page
    has an empty text."""
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([render(h.as_py()) for h in batch.column(1)],
                                           pa.string())], ["page_id", "text"])
    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(
        rendered, "page_id long, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page of the folder."""
    return extract_text(read(spark, source_dir, "pages"))
