"""Main text of web pages from the text-to-tag ratio of their lines.

The standard library's parser streams a page's events. Block elements end a line;
each line knows its text, how many tags and link characters it had, and the
containers it lies in. Elements that are no article by tag or role (menus, footers,
scripts) or that are hidden are left out as they stream by.

The text-to-tag ratios of the lines, links not counted, are smoothed with a Gaussian,
and lines above the standard deviation form the content regions. They decide which
part of the page is the article: its article elements, if they hold most of the regions,
or else the smallest container that holds nearly all of them and every line beside them.
That part is taken whole, with its short lines and lists of links.

An element whose class or id says nothing but that it is an advert, a notice, reader
comments or the like is left out, unless the article lies in it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("head title script style noscript template nav header footer aside button select textarea label iframe object svg canvas audio video dialog menu".split())
CONTAINERS = frozenset("body main article section div td center".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class or id that hint at something other than the article.
BOILERPLATE = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead topbar toolbar cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended trending comment comments respond reply replies disqus discussion widget search pagination pager".split()
)
#: Words that say nothing more when they come with one of those.
NEUTRAL = frozenset("area articles bar block bottom box button buttons container inner item items left links list outer panel posts right section slot top unit wrap wrapper".split())
#: Those that count for an article element too, as single comments are often marked up as articles.
COMMENTS = frozenset(("comment", "comments"))
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A container that holds this part of the regions leaves out its neighbours.
NEARLY_ALL = 0.9
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


@dataclass(slots=True)
class Line:
    inside: int  # number of the innermost container around it
    pieces: list[tuple[int, bool, str]] = field(default_factory=list)  # container, whether in a link, and text
    tags: int = 0
    heading: bool = False


@dataclass(slots=True)
class Element:
    tag: str
    left_out: bool
    numbered: bool  # whether it is one of the containers


class LineReader(HTMLParser):
    """Collects the lines of one page that may be part of its article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = [Line(0)]
        self.open: list[Element] = []
        self.n_open: Counter[str] = Counter()
        self.outer = [0]  # for each container, numbered as they open, the one around it
        self.suspects: set[int] = set()
        self.articles: set[int] = set()
        self.inside = 0
        self.hidden = self.links = self.headings = 0

    def new_line(self) -> None:
        if self.lines[-1].pieces or self.lines[-1].inside != self.inside:
            self.lines.append(Line(self.inside))

    def is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT:
            return not (tag == "header" and any(self.n_open[t] for t in ARTICLES))  # an article's own heading
        if tag in ("body", "html", *ARTICLES):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in ROLES or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
        return False

    def is_suspect(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether a class or id is made of words that name something other than the article."""
        if tag in ("body", "html"):
            return False
        hints = COMMENTS if tag in ARTICLES else BOILERPLATE
        for name in (name for k, v in attrs if k in ("class", "id") and v for name in v.split()):
            words = {p.lower() for p in NAME_PARTS.findall(name)}
            if words & hints and words <= hints | NEUTRAL:
                return True
        return tag == "form"

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.new_line()
        self.lines[-1].tags += 1
        if tag == "br" and self.lines[-1].pieces:
            self.lines[-1].pieces.append((self.inside, False, " "))
        if tag in VOID:
            return
        if tag == "p":
            self.close_element("p", ("p",))
        left_out, suspect = self.is_left_out(tag, attrs), self.is_suspect(tag, attrs)
        self.open.append(Element(tag, left_out, suspect or tag in CONTAINERS))
        self.n_open[tag] += 1
        self.hidden += left_out
        self.links += tag == "a"
        self.headings += tag in HEADINGS
        if self.open[-1].numbered:
            self.outer.append(self.inside)
            self.inside = len(self.outer) - 1
            if suspect:
                self.suspects.add(self.inside)
            elif tag in ARTICLES and not self.hidden:
                self.articles.add(self.inside)
            if tag not in INLINE:
                self.new_line()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def close_element(self, tag: str, through: tuple[str, ...] | None = None) -> None:
        """Close the innermost open ``tag`` with all that it holds, if only elements of ``through`` or inline ones lie between."""
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i].tag
            if name == tag:
                for closed in self.open[i:]:
                    self.hidden -= closed.left_out
                    self.links -= closed.tag == "a"
                    self.headings -= closed.tag in HEADINGS
                    self.n_open[closed.tag] -= 1
                    if closed.numbered:
                        self.inside = self.outer[self.inside]
                del self.open[i:]
                return
            if through and name not in through and name not in INLINE:
                return

    def handle_endtag(self, tag):
        self.lines[-1].tags += 1
        # A stray end tag of an inline element or paragraph closes nothing outside its block.
        self.close_element(tag, ("p",) if tag in INLINE or tag == "p" else None)
        if tag not in INLINE:
            self.new_line()

    def handle_data(self, data):
        if not self.hidden:
            line = self.lines[-1]
            line.pieces.append((self.inside, self.links > 0, data))
            line.heading |= self.headings > 0


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean of each value and its two neighbours on either side."""
    full = np.convolve(ratios, KERNEL)[2:-2]
    return full / np.convolve(np.ones(len(ratios)), KERNEL)[2:-2]


def summed(own: list[float], outer: list[int]) -> list[float]:
    """For each container the sum over itself and all that it holds."""
    total = own.copy()
    for c in range(len(outer) - 1, 0, -1):  # inner containers have higher numbers than those around them
        total[outer[c]] += total[c]
    return total


def left_out_by_name(reader: LineReader) -> list[bool]:
    """For each container, whether it is or lies in a suspect element without an article; none, if that is the whole page."""
    outer = reader.outer
    articles = summed([c in reader.articles for c in range(len(outer))], outer)
    out = [False] * len(outer)
    for c in range(1, len(outer)):
        out[c] = out[outer[c]] or c in reader.suspects and not articles[c]
    seen = any(not out[c] and text.strip() for line in reader.lines for c, _, text in line.pieces)
    return out if seen else [False] * len(outer)


def article_parts(reader: LineReader, content: list[float], needed: set[int]) -> list[bool]:
    """For each container, whether it belongs to the article.

    ``content`` is the text of the content regions that lie directly in each container;
    ``needed`` are those with a region or heading of their own.
    """
    outer = reader.outer
    held = summed(content, outer)
    inside = [False] * len(outer)
    for c in range(1, len(outer)):
        inside[c] = inside[outer[c]] or c in reader.articles and held[c] > 0
    if 2 * sum(x for x, i in zip(content, inside) if i) >= held[0]:
        return inside
    heaviest = [0] * len(outer)
    for c in range(1, len(outer)):
        if held[c] > held[heaviest[outer[c]]] or not heaviest[outer[c]]:
            heaviest[outer[c]] = c
    top = 0
    while top not in needed and heaviest[top] and held[heaviest[top]] >= NEARLY_ALL * held[top]:
        top = heaviest[top]
    inside = [c == top for c in range(len(outer))]
    for c in range(top + 1, len(outer)):
        inside[c] = inside[outer[c]]
    return inside


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text but links."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    out = left_out_by_name(reader)
    lines, texts, plain = [], [], []
    for line in reader.lines:
        pieces = [(linked, text) for c, linked, text in line.pieces if not out[c]]
        if text := " ".join("".join(text for _, text in pieces).split()):
            lines.append(line)
            texts.append(text)
            plain.append(max(0, len(text) - sum(len(text.strip()) for linked, text in pieces if linked)))
    if not lines:
        return ""
    ratios = smoothed(np.array(plain, float) / np.array([max(line.tags, 1) for line in lines]))
    regions = (ratios > 0) & (ratios >= min(ratios.std(), ratios.max()))
    if not regions.any():
        return ""
    content = [0.0] * len(reader.outer)
    for line, size, region in zip(lines, plain, regions):
        content[line.inside] += size * region
    article = article_parts(reader, content, {line.inside for line, region in zip(lines, regions) if region or line.heading})
    return "\n".join(text for line, text in zip(lines, texts) if article[line.inside])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and the html column, read as a whole. Returns one
    row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``. Null and empty pages
    have an empty text. Broken markup is read as far as it can be; other columns are
    ignored; rows are not shuffled.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html_col).mapInArrow(run, "page_id long, url string, text string, n_chars long")
