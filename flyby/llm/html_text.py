"""The visible text of web pages, laid out as a browser would show it.

A tree is built from the tags, with the elements that HTML implies but lets
authors leave out.  Rendering then follows the layout: blocks start lines and
keep their spacing, list items get marks and indents, and the cells of a table
stand in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements of other languages than HTML; in them, a tag with a slash at its end closes itself.
FOREIGN = {"svg", "math"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED_BLOCKS = set("address article aside blockquote dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                    "hr main menu nav ol p pre section table ul".split())
BLOCKS = SPACED_BLOCKS | set("body caption center dd details dialog div dt figcaption hgroup html legend li "
                             "optgroup option search summary tbody td tfoot th thead tr".split())
NEVER_SHOWN = set("audio canvas datalist head iframe noembed noframes noscript object rp script style template title "
                  "video".split())
# Of a drawing, only the contents of these are text.
DRAWN_TEXT, NOT_DRAWN = {"text", "foreignobject"}, set("clippath defs desc marker mask metadata pattern symbol".split())

# Any other tag, and text, ends a head that was left open.
HEAD_ONLY = set("base basefont bgsound head link meta noframes noscript script style template title".split())
BLANKS = " \t\n\r\f"

# A start tag ends the open elements of the first set, unless one of the second lies between.
LISTS, TABLES = {"ul", "ol", "menu"}, {"table"}
CELLS, SECTIONS = {"td", "th"}, {"thead", "tbody", "tfoot"}
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS | {"caption"}, TABLES), "th": (CELLS | {"caption"}, TABLES), "tr": (CELLS | {"tr", "caption"}, TABLES),
    **dict.fromkeys(SECTIONS, (CELLS | SECTIONS | {"tr", "caption"}, TABLES)),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
PARAGRAPH_LIMITS = CELLS | {"table", "button", "caption", "object"}

# Deeper elements become siblings, as in browsers; hidden ones stay hidden.
MAX_DEPTH = 200
# A column is padded to its widest cell up to this width.
MAX_PADDED = 40

KEPT_SPACE = "\0"  # stands for a space that must not collapse, until lines are final
UNEVEN_SPACES = re.compile(r"[ \t\r\f]{2,}|[\t\r\f]")
# A comment, a declaration, or a tag with its slash, name and attributes.  What the
# end of the page cuts off still matches, so no place is read twice.
MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"']++)))?""")
USED_ATTRIBUTES = re.compile("hidden|style|open|start|value|span", re.IGNORECASE)
RAW_TEXT = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
            for tag in "iframe noembed noframes noscript script style textarea title xmp".split()}
HIDING = re.compile(r"display\s*:\s*none")
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def attributes_of(text: str) -> dict[str, str]:
    """Attributes of a tag; one without a value has an empty one, of repeated ones the first counts."""
    found = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class TreeBuilder:
    """Builds the tree of a page, closing and opening what its tags imply."""

    def __init__(self, html: str) -> None:
        self.root = Element("html")
        self.open = [self.root]
        # Tags that are open in and from a hidden element below the greatest depth.
        self.unseen: list[str] = []
        at = 0
        while markup := MARKUP.search(html, at):
            self.text(html[at:markup.start()])
            at = markup.end()
            slash, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if slash:
                self.end_tag(tag)
                continue
            closed = attributes.endswith("/") and self.closes_itself(tag, attributes)
            self.start_tag(tag, attributes_of(attributes) if tag == "foreignobject" or USED_ATTRIBUTES.search(attributes) else {}, closed)
            if tag in RAW_TEXT and not closed:
                end = RAW_TEXT[tag].search(html, at).start()
                self.text(html[at:end])
                at = end
        self.text(html[at:])

    def close_nearest(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` that no element of ``limits`` encloses."""
        at = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limits:
                break
            if self.open[i].tag in tags:
                at = i
        if at is not None:
            del self.open[at:]

    def closes_itself(self, tag: str, attributes: str) -> bool:
        """Whether the slash at the end of a tag closes it: only in SVG and MathML, and not in an unquoted value."""
        inner = tag if tag in FOREIGN else next(
            (e.tag for e in reversed(self.open) if e.tag in FOREIGN or e.tag == "foreignobject"), None)
        return inner in FOREIGN and not any(value[4] and value.end() == len(attributes) for value in ATTRIBUTE.finditer(attributes))

    def start_tag(self, tag: str, attributes: dict[str, str], closed: bool = False) -> None:
        if self.unseen:
            ends = IMPLIED_ENDS.get(tag, [set()])[0] | ({"p"} if tag in BLOCKS else set())
            if len(self.unseen) > 1 or self.unseen[0] not in ends:
                if not closed and tag not in VOID:
                    self.unseen.append(tag)
                return
            self.unseen.clear()
        if tag in ("html", "body") and any(e.tag == tag for e in self.open):
            return
        if tag not in HEAD_ONLY:
            self.end_head()
        if tag in BLOCKS:
            self.close_nearest({"p"}, PARAGRAPH_LIMITS)
        if tag in IMPLIED_ENDS:
            self.close_nearest(*IMPLIED_ENDS[tag])
        if tag in CELLS and self.open[-1].tag in SECTIONS | TABLES:
            self.add(Element("tr"))
        self.add(Element(tag, attributes), closed)

    def add(self, element: Element, closed: bool = False) -> None:
        self.open[-1].children.append(element)
        if closed or element.tag in VOID:
            return
        if len(self.open) < MAX_DEPTH:
            self.open.append(element)
        elif not shown(element, True):
            self.unseen.append(element.tag)

    def end_tag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                while self.unseen.pop() != tag:
                    pass
            return
        limits = set() if tag in TABLES | {"html", "body"} else TABLES if tag in CELLS | SECTIONS | {"tr"} else CELLS | TABLES
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def end_head(self) -> None:
        """Close the head if it is the innermost open element."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def text(self, text: str) -> None:
        if text and not self.unseen:
            text = unescape(text)
            if text.strip(BLANKS):
                self.end_head()
            self.open[-1].children.append(text)


class Lines:
    """Lines of a block; text collects until a line or a block ends."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.text: list[str] = []
        self.gap = False

    def end_text(self) -> None:
        if not self.text:
            return
        lines = [UNEVEN_SPACES.sub(" ", line).strip(" ") for line in "".join(self.text).split("\n")]
        self.text = []
        if any(lines):
            self.add(lines if lines[-1] else lines[:-1], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        """Append finished lines, with an empty line on both sides if ``spaced``."""
        if lines:
            if (self.gap or spaced) and self.done:
                self.done.append("")
            self.done += lines
            self.gap = spaced


def shown(element: Element, visible: bool) -> bool | None:
    """Whether text right inside the element is visible; None if nothing in it is displayed."""
    style = element.attributes.get("style", "").lower()
    if (element.tag in NEVER_SHOWN or "hidden" in element.attributes or HIDING.search(style)
            or element.tag == "dialog" and "open" not in element.attributes):
        return None
    rule = VISIBILITY.search(style)
    return rule[1] == "visible" if rule else visible


def has_room(element: Element) -> bool:
    """Whether an element of a drawing is drawn at all: a foreignObject needs a width and a height."""
    own = element.attributes
    return element.tag != "foreignobject" or all(
        own.get(side, "0") != "0" or re.search(rf"(?<![\w-]){side}\s*:", own.get("style", "")) for side in ("width", "height"))


def texts_of_drawing(drawing: Element) -> Iterator[Element]:
    """The outermost elements of a drawing that hold text."""
    for child in drawing.children:
        if isinstance(child, Element) and shown(child, True) and child.tag not in NOT_DRAWN:
            if child.tag in DRAWN_TEXT:
                if has_room(child):
                    yield child
            else:
                yield from texts_of_drawing(child)


def render(element: Element, visible: bool, preformatted: bool = False) -> list[str]:
    """The lines of a block element."""
    out = Lines()
    number = int(n) if re.fullmatch(r"-?\d{1,9}", n := element.attributes.get("start") or "1") else 1

    def inline(parent: Element, visible: bool, preformatted: bool) -> None:
        nonlocal number
        folded = parent.tag == "details" and "open" not in parent.attributes
        for place, child in enumerate(parent.children):
            if isinstance(child, str):
                if visible and not folded:
                    if parent.tag == "pre" and not place:
                        child = child.removeprefix("\n")
                    text = child.replace("\xa0", KEPT_SPACE)
                    out.text.append(text.replace(" ", KEPT_SPACE).replace("\t", KEPT_SPACE * 4) if preformatted
                                    else text.replace("\n", " "))
                continue
            if (seen := shown(child, visible)) is None:
                continue
            if folded and child.tag != "summary":
                continue
            if child.tag == "br":
                out.text.append("\n")
            elif child.tag == "svg":
                for drawn in texts_of_drawing(child):
                    out.text.append(" ")
                    inline(drawn, seen, preformatted)
            elif child.tag in BLOCKS:
                out.end_text()
                pre = preformatted or child.tag == "pre"
                lines = render_table(child, seen) if child.tag == "table" else render(child, seen, pre)
                if child.tag == "li" and re.fullmatch(r"-?\d{1,9}", own := child.attributes.get("value", "")):
                    number = int(own)
                if child.tag == "li" and lines:
                    mark = f"{number}. " if element.tag == "ol" else "- "
                    number += element.tag == "ol"
                    lines = indented(lines, mark, " " * len(mark))
                elif child.tag in ("dd", "blockquote"):
                    lines = indented(lines, "  ", "  ")
                nested = child.tag in LISTS and element.tag == "li"
                out.add(lines, child.tag in SPACED_BLOCKS and not nested)
                out.gap |= child.tag == "hr"
            else:
                inline(child, seen, preformatted or child.tag == "textarea")

    inline(element, visible, preformatted)
    out.end_text()
    return out.done


def indented(lines: list[str], first: str, rest: str) -> list[str]:
    return [(rest if i else first) + line if line else line for i, line in enumerate(lines)]


def render_table(table: Element, visible: bool) -> list[str]:
    """Text outside of rows, then the rows with their cells in columns."""
    above: list[str] = []
    rows: list[list[tuple[int, list[str]]]] = []

    def size(cell: Element, direction: str) -> int:
        span = cell.attributes.get(direction) or ""
        return min(int(span), 1000) if re.fullmatch(r"[1-9]\d{0,8}", span) else 1

    # Columns that cells of rows above reach down into, and for how many more rows.
    reached: dict[int, int] = {}

    def row_of(parent: Element, visible: bool) -> list[tuple[int, list[str]]]:
        row, column, below = [], 0, {at: rows - 1 for at, rows in reached.items() if rows > 1}
        for child in parent.children:
            if isinstance(child, str) and not child.strip():
                continue
            cell = child if isinstance(child, Element) and child.tag in CELLS else Element("td", {}, [child])
            if (seen := shown(cell, visible)) is not None:
                while column in reached:
                    column += 1
                row.append((column, render(cell, seen)))
                width, height = size(cell, "colspan"), size(cell, "rowspan")
                below |= {at: height - 1 for at in range(column, column + width) if height > 1}
                column += width
        reached.clear()
        reached.update(below)
        return row

    def collect(parent: Element, visible: bool) -> None:
        for child in parent.children:
            if isinstance(child, str) or child.tag not in SECTIONS | {"tr"}:
                above.extend(render(Element("div", {}, [child]), visible))
            elif (seen := shown(child, visible)) is not None:
                if child.tag == "tr":
                    rows.append(row_of(child, seen))
                else:
                    collect(child, seen)

    collect(table, visible)
    widths: dict[int, int] = {}
    for row in rows:
        for column, lines in row:
            widths[column] = max([widths.get(column, 0), *(len(x) for x in lines if len(x) <= MAX_PADDED)])
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    out = above
    for row in rows:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for column, lines in row:
                if i < len(lines) and lines[i]:
                    line += " " * max(starts[column] - len(line), 2 if line else 0) + lines[i]
            out.append(line)
    return out


def visible_text(html: str | None) -> str:
    """The text of a page as lines."""
    root = TreeBuilder((html or "").replace(KEPT_SPACE, "")).root
    lines = (line.replace(KEPT_SPACE, " ").rstrip() for line in render(root, True))
    return "\n".join(lines).strip("\n")


def render_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``visible_text``, replacing one of that name.

    All text that a browser would show is kept, in order:

    * scripts, styles, comments, the head, and elements hidden by an attribute or
      by their own style are left out; ``visibility: visible`` shows text again;
    * blocks start new lines, with an empty line around paragraphs, headings,
      lists, tables and the like; other white space collapses, except in ``pre``;
    * list items begin with ``- `` or their number, and nest by indents;
    * table cells stand in columns; wide cells push the rest of their row.

    Rules of style sheets are not applied.  NULL, empty and textless pages
    give an empty text; broken markup is read as far as browsers would.
    """
    @F.arrow_udf("string")
    def rendered(batch: pa.Array) -> pa.Array:
        return pa.array([visible_text(html.as_py()) for html in batch], pa.string())

    return pages.withColumn("visible_text", rendered(html_col))
