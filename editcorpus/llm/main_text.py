"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element becomes a line and each side
part, such as a menu or an advert, leaves a run of blank lines.  Text lengths
are summed: over elements, to tell the one that holds the story from teasers,
and over windows of neighbouring lines, where the body runs from the first
surge to the last dive.  Lists of links outside the body are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines whose text lengths are summed.
WINDOW = 3
#: Characters in a window that count as a surge.
SURGE = 80

BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never shown as text.
UNSEEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements that hold side parts of a page.
SIDE = frozenset("aside dialog footer form header menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in the names of a side part's class, id or role, whatever its element.
MARKS = frozenset(
    "ad ads advert advertisement advertisements banner breadcrumb breadcrumbs complementary consent cookie cookies "
    "menu modal navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: The same for reader comments.
COMMENTS = frozenset("comment comments disqus respond".split())
#: Names with such a word describe a page's layout or state ("with-sidebar", "comments-open"), not a side part.
LAYOUT = frozenset("closed content disabled enabled has layout main no open page with without wrapper".split())


@dataclass
class _Part:
    """An open or closed side part (``comments``: of readers), or an article."""

    tag: str
    comments: bool = False
    depth: int = 1
    #: The first line of a story that starts inside.
    story: int | None = None
    #: Plain text right inside, not in a part within.
    size: int = 0


@dataclass
class _Line:
    text: str
    linked: int
    heading: bool
    sides: tuple[_Part, ...]
    articles: tuple[_Part, ...]

    @property
    def plain(self) -> int:
        """The line's length, or 0 if most of it is links."""
        return len(self.text) if 2 * self.linked < len(self.text) else 0


class _Lines(HTMLParser):
    """Collects lines of text with the side parts and articles around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.sides: list[_Part] = []
        self.articles: list[_Part] = []
        self.linked = self.link = 0
        self.unseen, self.depth, self.heading = "", 0, False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.linked, self.heading, tuple(self.sides), tuple(self.articles)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag not in ("article", "main", "h1") or self.unseen in ("script", "style"):
                self.depth += tag == self.unseen
                return
            self.unseen = ""  # an element that was never closed ends where a story starts
        if tag in UNSEEN:
            if tag in BLOCKS:
                self.end_line()
            self.unseen, self.depth = tag, 1
            return
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        for part in reversed(self.sides):
            if part.tag == tag:
                part.depth += 1
                break
        names = [set(re.split(r"[\W_]+", name)) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        names = [words for words in names if not words & LAYOUT]
        comments = any(words & COMMENTS for words in names)
        side = comments or any(words & MARKS for words in names) or tag in SIDE and not (tag == "header" and self.articles)
        if tag not in VOID and tag not in ("html", "body") and side:
            self.end_line()
            self.sides.append(_Part(tag, comments))
        elif tag in ("article", "main", "h1"):
            for part in self.sides:
                part.story = len(self.lines) if part.story is None else part.story
            if tag != "h1":
                self.articles.append(_Part(tag))
        elif tag == "a":
            self.link += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.depth -= tag == self.unseen
            if self.depth == 0:
                self.unseen = ""
            return
        if tag in BLOCKS:
            self.end_line()
            self.heading = False
        for n in range(len(self.sides) - 1, -1, -1):
            if self.sides[n].tag == tag:
                self.sides[n].depth -= 1
                if self.sides[n].depth == 0:
                    self.end_line()
                    for part in self.sides[n:]:
                        part.depth = 0
                    del self.sides[n:]
                    return
                break
        if tag == "a":
            self.link = max(0, self.link - 1)
        elif open_here := [n for n, part in enumerate(self.articles) if part.tag == tag]:
            del self.articles[open_here[-1] :]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers do, whatever the section's keyword is

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.strip())


def _without_sides(lines: list[_Line]) -> list[_Line | None]:
    """The lines outside side parts; each run of lines inside leaves ``WINDOW`` blanks (None).

    A part that was never closed ends where a story starts in it.  A part that
    holds most of the page's plain text is none, unless it holds comments.
    """
    total = 0
    for line in lines:
        if not any(part.comments for part in line.sides):
            total += line.plain
        if line.sides:
            line.sides[-1].size += line.plain
    outside = any(line.plain and not line.sides for line in lines)

    def hides(part: _Part, place: int) -> bool:
        if part.depth and part.story is not None and place >= part.story:
            return False
        return part.comments or 2 * part.size <= total or (outside and part.story is None)

    kept: list[_Line | None] = []
    for place, line in enumerate(lines):
        if not any(hides(part, place) for part in line.sides):
            kept.append(line)
        elif not kept or kept[-1] is not None:
            kept += [None] * WINDOW
    return kept


def _story(lines: list[_Line | None]) -> list[_Line | None]:
    """The lines of the articles with the most plain text, or those outside if they have more.

    An article inside another is a comment or a teaser, unless it is the longer one.
    """
    sizes: dict[int, int] = {}
    around: dict[int, tuple[_Part, ...]] = {}
    for line in filter(None, lines):
        inner = line.articles[-1] if line.articles else None
        sizes[id(inner)] = sizes.get(id(inner), 0) + len(line.text) * (line.plain > 0 or line.heading)
        around[id(inner)] = line.articles[:-1]
    loose = sizes.pop(id(None), 0)
    longest = max(sizes.values(), default=0)
    if not sizes or loose > longest:
        chosen = {id(None)} if loose else set(sizes)
    else:
        chosen = {part for part, size in sizes.items() if 2 * size >= longest}
        chosen = {part for part in chosen if sizes[part] == longest or not any(id(outer) in chosen for outer in around[part])}
    return [line for line in lines if line is None or id(line.articles[-1] if line.articles else None) in chosen]


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by one space; empty if there is none.

    Every line of the story counts, however short, except those that are mostly
    links and lie before the first window of ``SURGE`` characters or after the
    last one.  Headings count even if they are links.
    """
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _story(_without_sides(page.lines))
    sizes = np.array([line.plain if line else 0 for line in lines], np.int64)
    kept = np.array([line is not None and (line.plain > 0 or line.heading) for line in lines], bool)
    surges = np.flatnonzero(np.convolve(sizes, np.ones(WINDOW, np.int64)) >= SURGE) if sizes.any() else []  # by a window's last line
    if len(surges):
        first = max(0, surges[0] - WINDOW + 1)
        body = first + np.flatnonzero(kept[first : surges[-1] + 1])
        kept[body[0] : body[-1] + 1] = True
    return " ".join(line.text for line, keep in zip(lines, kept) if line and keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Null, empty and text-free pages give an empty text.  Nothing is cut from
    long pages; repeated rows are read alike and other columns ignored.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select("page_id", "url", text("html").alias("text"))
