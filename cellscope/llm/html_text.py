"""Main text of web pages by text-to-tag ratios.

Parser events of a page become lines, one for each block of text.  A line's
ratio is its characters for each tag in it.  The ratios are smoothed along the
page with a Gaussian, and a threshold at half their mean clusters the lines into
content and the rest.  Of the containers side by side on a page, those that hold
most of the content are followed inwards, down to where the text itself lies;
all blocks there are returned, short ones too.  So menus, notices and footers
are left out even where no tag or class names them.  Elements that are marked
as something other than the article are left out at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellscope.llm.words import small_batches

#: Elements that never belong to the article.
SKIPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "iframe", "svg", "button",
           "select", "textarea", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words in an element's class, id or role that mark it likewise.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
         "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: Words beside "header" that make it the head of the article and not of the page.
OWN_HEAD = {"article", "content", "entry", "post", "story", "title"}
ARTICLES = {"article", "main"}
CONTAINERS = {"article", "body", "div", "html", "main", "section", "table", "td", "center"}
BLOCKS = CONTAINERS | SKIPPED - {"svg", "button", "select", "audio", "video", "object", "canvas"} | {
    "address", "blockquote", "br", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "hr", "li", "ol", "p", "pre", "summary", "tbody", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out: which open ones end where a new one starts, and what they don't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
SIGMA = 2.0
#: Least content of a container against its fullest neighbour.
SHARE = 0.5

_KERNEL = np.exp(-np.arange(-6, 7) ** 2 / (2 * SIGMA ** 2))


class Line(NamedTuple):
    text: str
    tags: int
    container: int
    heading: str  # its tag, or empty


class Open(NamedTuple):
    """An element without its end tag yet, and what held before it."""

    tag: str
    skipped: bool
    container: int
    in_article: bool


def is_marked(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether a class, id or role tells that an element is not part of the article."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = set(re.split(r"[^a-z]+", name))
                marks = words & MARKS
                if marks and (marks != {"header"} or not in_article and words.isdisjoint(OWN_HEAD)):
                    return True
    return False


class PageLines(HTMLParser):
    """Collects a ``Line`` for every block outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents = [(-1, "")]  # of each container: its parent and tag
        self.open: list[Open] = []
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.skipped = 0
        self.text: list[str] = []
        self.tags = 0
        self.container = 0
        self.in_article = False
        self.heading = ""

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed, and counting them takes time

    def close_from(self, i: int) -> None:
        """End the ``i``-th open element and all inside it."""
        self.container, self.in_article = self.open[i].container, self.open[i].in_article
        for element in self.open[i:]:
            self.skipped -= element.skipped
            self.depth[element.tag] -= 1
        del self.open[i:]

    def close_nearest(self, tags: set[str], limits: set[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``limits`` is nearer."""
        if any(self.depth[tag] for tag in tags):
            i = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag in tags or self.open[i].tag in limits)
            if self.open[i].tag in tags:
                self.close_from(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self.end_line()
            if tag != "br":
                self.close_nearest({"p"}, BLOCKS)
            if tag in ENDS:
                self.close_nearest(*ENDS[tag])
        self.tags += 1
        if tag in VOID:
            return
        skipped = tag in SKIPPED and not (tag == "header" and self.in_article)
        if not skipped and attrs and tag not in ("html", "body", "article", "main"):
            skipped = is_marked(attrs, self.in_article)
        # An inline element matters only if it is skipped, or if its end tag could be taken for that of such a one.
        if block or skipped or self.depth[tag]:
            self.open.append(Open(tag, skipped, self.container, self.in_article))
            self.depth[tag] += 1
            self.skipped += skipped
        if block:
            self.heading = tag if tag in HEADINGS else ""
            self.in_article |= tag in ARTICLES
            if tag in CONTAINERS and not self.skipped:
                self.parents.append((self.container, tag))
                self.container = len(self.parents) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.heading = ""
        if self.depth[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)

    def end_line(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.lines.append(Line(line, self.tags, self.container, self.heading))
            self.text = []
        self.tags = 0


def content_cluster(ratios: np.ndarray) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio of at least half the mean."""
    smooth = np.convolve(ratios, _KERNEL)[6:-6] / np.convolve(np.ones(len(ratios)), _KERNEL)[6:-6]
    return smooth >= 0.5 * smooth.mean()


def content_regions(lines: list[Line], parents: list[tuple[int, str]]) -> list[bool]:
    """Tells for each container whether it belongs to the article.

    Content is followed from the page inwards.  Where a container has content or
    a heading of its own, or is marked as an article, all of it belongs.
    Elsewhere those of its containers do that hold at least ``SHARE`` of the
    content of the fullest one, a main heading, or a marked article.
    """
    content = content_cluster(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    held, own, title = [0] * len(parents), [False] * len(parents), [False] * len(parents)
    for line, c in zip(lines, content.tolist()):
        held[line.container] += len(line.text) * c
        own[line.container] |= c or line.heading != ""
        title[line.container] |= line.heading == "h1"
    for i in range(len(parents) - 1, 0, -1):
        parent, tag = parents[i]
        held[parent] += held[i]
        title[parent] |= title[i] or tag in ARTICLES and held[i] > 0
    fullest = [0] * len(parents)
    for i, (parent, _) in enumerate(parents[1:], 1):
        fullest[parent] = max(fullest[parent], held[i])
    # A container is followed if it may hold an article, and whole if it is inside one.
    followed, whole = [True] + [False] * (len(parents) - 1), [own[0]] + [False] * (len(parents) - 1)
    for i, (parent, tag) in enumerate(parents[1:], 1):
        followed[i] = followed[parent] and (title[i] or tag in ARTICLES or held[i] >= max(1, SHARE * fullest[parent]))
        whole[i] = whole[parent] or followed[i] and (own[i] or tag in ARTICLES)
    return whole


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one to a line; empty if the page has none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    inside = content_regions(page.lines, page.parents)
    return "\n".join(line.text for line in page.lines if inside[line.container])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; null and empty pages have an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.selectExpr("CAST(page_id AS bigint) page_id", "CAST(url AS string) url", "html").mapInArrow(run, "page_id bigint, url string, text string")
