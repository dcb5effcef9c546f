"""The visible text of web pages, laid out as a reader sees it.

Elements open and close as in a browser: a new list item, cell, row or paragraph
ends the one before it, and an end tag closes what it left open. Scripts, styles,
the head and hidden elements show nothing. Blocks stand on lines of their own,
paragraphs and the like with an empty line between; list items get their marks and
are indented by level; table cells are aligned in columns.

A null or empty page has an empty text. Broken mark-up never fails: a ``<`` that
opens no tag is text, and what is left open ends with the page.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
#: What may stand in a head; anything else ends it.
IN_HEAD = {"html", "head", "title", "meta", "link", "base", "basefont", "bgsound", "noframes", "script", "style", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "form", "hr"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "dd", "details", "div", "dt", "fieldset", "figcaption", "figure", "footer",
    "header", "li", "main", "nav", "option", "section", "summary", "tr", "caption",
}
#: What a start tag ends, and the elements within which it looks for it.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
WIDEST_COLUMN = 40


def hides(attributes: str) -> bool:
    """Whether a tag's attributes hide its element."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and HIDING_STYLE.search(html.unescape("".join(values))):
            return True
    return False


class Area:
    """Lines laid out so far, and the words of the line being filled."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def end_line(self, spaced: bool = False) -> None:
        line = " ".join("".join(self.words).split())
        self.words.clear()
        if line:
            self.add([line])
        self.gap |= spaced

    def add(self, lines: list[str]) -> None:
        if not lines:
            return
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class Element:
    def __init__(self, name: str, area: Area, shown: bool) -> None:
        self.name, self.area, self.shown = name, area, shown
        self.items = 0  # of a list
        self.rows: list[list[str]] = []  # of a table


def _aligned(rows: list[list[str]]) -> list[str]:
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = min(max(widths[i], len(cell)), WIDEST_COLUMN)
    return [line for row in rows if (line := "  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip())]


def visible_text(page: str | None) -> str:
    """The page's text with its layout."""
    page = page or ""
    top = Element("", Area(), True)
    stack = [top]

    def nearest(names: set[str]) -> Element | None:
        return next((e for e in reversed(stack) if e.name in names), None)

    def close() -> None:
        element = stack.pop()
        area, outer = element.area, stack[-1].area
        if not element.shown:
            return
        if element.name in BLOCKS or area is not outer:
            area.end_line(element.name in SPACED)
        if element.name == "table":
            outer.add(_aligned(element.rows))
            outer.gap = True
        elif area is not outer:
            if element.name == "li":
                of = nearest({"ul", "ol"})
                of = of or stack[-1]
                of.items += 1
                mark = f"{of.items}. " if of.name == "ol" else "- "
                outer.add([(" " * len(mark) if i else mark) + x if x else x for i, x in enumerate(area.lines or [""])])
            elif (table := nearest({"table"})) is not None:  # a cell
                table.rows = table.rows or [[]]
                table.rows[-1].append(" ".join(x for x in area.lines if x))

    def close_to(names: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                while len(stack) > depth:
                    close()
                return
            if stack[depth].name in within:
                return

    def write(text: str) -> None:
        if stack[-1].name == "head" and text.strip():
            close()
        here = stack[-1]
        if text and here.shown:
            text = html.unescape(text)
            if any(e.name == "pre" for e in stack[-3:]):
                here.area.end_line()
                here.area.add(text.strip("\n").split("\n"))
            else:
                here.area.words.append(text)

    at = 0
    for token in TOKEN.finditer(page):
        write(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["end"]:
            close_to({name}, {"table"} if name not in ("table", "body", "html") else set())
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            close()
        if name in ENDS:
            close_to(*ENDS[name])
        elif name in BLOCKS:
            close_to({"p"}, {"td", "th", "li", "table", "div"})
        here = stack[-1]
        shown = here.shown and name != "head" and not hides(token["rest"])
        if shown and (name in BLOCKS or name == "br"):
            here.area.end_line(name in SPACED)
        if name in VOID:
            continue
        own = name in ("li", "td", "th") and (name == "li" or nearest({"table"}) is not None)
        stack.append(Element(name, Area() if own else here.area, shown))
        if name == "tr" and (table := nearest({"table"})) is not None:
            table.rows.append([])
    write(page[at:])
    while len(stack) > 1:
        close()
    top.area.end_line()
    return "\n".join(top.area.lines).strip("\n")


def render_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the visible text in place of the mark-up."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action=None)

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every stored page."""
    return render_pages(read_table(spark, folder, "pages"))
