"""Main text of web pages by line-block distribution.

Markup is stripped so that each block element gives one line. Elements that
never hold the article (scripts, menus, forms, adverts, comments and the like)
go with their content, unless they turn out to wrap the article or most of the
page. In pages that mark their article, all lines of the outermost ``article``
or ``main`` element with the most text are the text, short ones too.

In other pages the text lengths of sliding windows of lines are summed: the sum
surges where text begins and dives where it ends. All lines from the first surge
to the last dive are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import read_table, whole_text

WINDOW = 3
#: Characters in a window at which text surges, in pages that do not mark their article.
SURGE = 80

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.DOTALL
)
#: Elements whose content is code or no markup; they end at their own end tag only.
RAW = frozenset("script style noscript template textarea title svg iframe".split())
#: Elements that never belong to an article.
ASIDE = frozenset("head nav aside footer form menu dialog button select".split())
CONTAINER = frozenset("article main".split())
#: Share of a page's text above which an element is the page's wrapper, whatever its name says.
MOST = 0.75
#: Elements that may lack an end tag: the start tags that end them, and the elements around them.
UNCLOSED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
}
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that mark an element as no part of the article.
HINTS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo"""
    r"""|cookies?|consent|disqus|footer|masthead|menu|nav|navigation|navbar|newsletter|notice|pager|pagination|popup|promo|promoted|related|replies"""
    r"""|share|sharing|sidebar|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z])""",
    re.IGNORECASE,
)


class Aside:
    """An element that may be no part of the article, from its start tag on."""

    def __init__(self, name: str, start: int, inside: int, marked: int, wraps: bool):
        self.name, self.start, self.inside, self.marked, self.wraps = name, start, inside, marked, wraps
        self.end, self.depth, self.around = 0, 1, 0

    def ends_before(self, name: str, closing: str) -> bool:
        """Whether HTML ends the element before this tag, although its own end tag is missing."""
        if self.name == "p":
            return name != "p" and closing != "" and name not in INLINE or not closing and name not in INLINE and name not in VOID | RAW | {"button", "select", "option"}
        starts, parents = UNCLOSED.get(self.name, ((), ()))
        if name in parents:
            self.around += -1 if closing else 1
        return self.around < 0 or not self.around and not closing and name in starts

    def ends_with(self, name: str, closing: str) -> bool:
        if name == self.name and not (self.around and name in UNCLOSED):
            self.depth += -1 if closing else 1
        return not self.depth


def lines(page: str) -> list[tuple[str, int]]:
    """The text lines of a page without elements outside the article, each with the number of the outermost container that holds it, or 0."""
    pieces: list[tuple[str | None, int]] = []  # texts, and None where a line ends
    asides: list[Aside] = []
    opened: list[Aside] = []
    inside, containers, marked, at = 0, 0, 0, 0

    def close(first: int) -> None:
        nonlocal inside
        inside = opened[first].inside
        for aside in opened[first:]:
            aside.end, aside.marked = len(pieces), marked - aside.marked
        del opened[first:]

    def add(text: str | None) -> None:
        pieces.append((text, containers if inside else 0))

    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        closing, name, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z", re.IGNORECASE).search(page, at)
            at = end.end()
            continue
        if (first := next((n for n, a in enumerate(opened) if a.ends_before(name, closing)), None)) is not None:
            close(first)
        if (first := next((n for n, a in enumerate(opened) if a.ends_with(name, closing)), None)) is not None:
            close(first)
            continue
        hinted = not closing and HINTS.search(attributes) is not None
        if name in CONTAINER:
            add(None)
            containers += not closing and not inside
            marked += not closing and not hinted
            inside = max(0, inside + (-1 if closing else 1))
        elif not closing and name not in VOID and (name in ASIDE or name == "header" and not inside or hinted) and name not in ("body", "html"):
            if name not in INLINE:
                add(None)
            opened.append(Aside(name, len(pieces), inside, marked, name == "form" or name not in ASIDE | {"header"}))
            asides.append(opened[-1])
        elif name == "br":
            add(" ")
        elif name not in INLINE:
            add(None)
    add(page[at:])
    if opened:
        close(0)

    sizes = [0, *accumulate(len("".join((text or "").split())) for text, _ in pieces)]
    dropped = bytearray(len(pieces))
    for aside in asides:
        whole = aside.marked == marked if marked else sizes[aside.end] - sizes[aside.start] > MOST * sizes[-1]
        if not (aside.wraps and whole):
            dropped[aside.start : aside.end] = b"\1" * (aside.end - aside.start)

    found, parts, holder = [], [], 0
    for (text, container), gone in zip([*pieces, (None, 0)], [*dropped, 0]):
        if gone:
            continue
        if text is not None:
            parts.append(text)
            holder = container
        elif parts:
            if line := " ".join(html.unescape("".join(parts)).split()):
                found.append((line, holder))
            parts = []
    return found


def main_text(page: str) -> str:
    """The article of a page, one line for each block; empty if there is no text."""
    found = lines(page)
    held: Counter = Counter()
    for text, container in found:
        held[container] += len(text)
    del held[0]
    if held:
        article = max(held, key=held.__getitem__)
        return "\n".join(text for text, container in found if container == article)
    sizes = [len(text) for text, _ in found]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    start, end = 0, len(found)
    if max(sums, default=0) >= SURGE:
        while sums[start] < SURGE:
            start += 1
        while end - start > 1 and sum(sizes[max(start, end - WINDOW) : end]) < SURGE:
            end -= 1
    return "\n".join(text for text, _ in found[start:end])


def extract_text(page: Column | str) -> Column:
    """The main text of an HTML page. Null counts as empty."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py()) for x in pages), pa.string())

    return extracted(whole_text(page))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length, in place of the HTML and of columns of those names.

    Each row is read by itself, so repeated rows, null ids and an empty table
    need no special care."""
    text = pages.withColumn("text", extract_text(html_col))
    return text.drop(html_col).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_pages(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")
