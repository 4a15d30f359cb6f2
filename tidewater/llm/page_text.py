"""Main text of web pages by composite text density.

For every block element the characters per tag are computed, weighted down where
the text is made of links.  The sum of the densities of its children and its own
text tells how much running text an element holds.  The element with the
greatest sum is the article.  The least density on its path to the body is the
threshold for further parts of the article beside that path.

Elements marked as menus, adverts or comments are left out, unless they are
wrapped around the article.  Names that may also belong to an article's section,
such as "related-work", only count against sparse or linked text.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt "
    "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold the main text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas video audio map nav footer aside "
    "button select textarea input dialog menu".split())
# Words in an element's class or id that mark adverts, notices and reader comments.
ALWAYS_NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor(?:ed|s)?|promo(?:tion|ted)?|cookies?|consent|comments?|respond|disqus"
    r"|newsletter|paywall)(?:$|[\s_-])", re.IGNORECASE)
# Words that name other parts of a page when they end a class or id, as in "site-menu".
PART = re.compile(
    r"(?:^|[\s_-])(?:banner|notice|alert|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead"
    r"|related|recommended|share|sharing|social|subscribe|login)(?P<more>$|[\s_-])", re.IGNORECASE)
# Before another word, as in "related-posts" or "social-history", they only count
# against elements with this share of linked characters or so few characters a tag.
LINKED_SHARE = 0.3
SPARSE_CHARS_PER_TAG = 25
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
# Start tags that end an open element of the given kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("body html table ul ol dl div article section main td th blockquote".split())


class _Element:
    """An element with the text events that lie inside it and its totals."""

    __slots__ = ("tag", "parent", "marked", "doubtful", "first", "last", "own_chars", "chars", "tags", "link_chars",
                 "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: _Element | None, first: int, marked: tuple[int, int] | None = None):
        self.tag, self.parent, self.first, self.last = tag, parent, first, None
        self.marked = marked   # place in the page, if marked as noise
        self.doubtful = False  # whether sparse or linked text makes it noise
        self.own_chars = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class _Page(HTMLParser):
    """Elements in page order and the page's text events; None in the events ends a block.

    Elements marked as noise are dropped but for those that start at the places
    in ``wrappers``; with None all are kept.
    """

    def __init__(self, wrappers: frozenset[tuple[int, int]] | None = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.marks = False             # whether any element is marked
        self.events: list[str | None] = []
        self.root = _Element("body", None, 0)
        self.elements = [self.root]
        self.open = [self.root]
        self.dropped: list[str] = []   # open tags from the outermost dropped element on
        self.link_depth = 0            # open elements around the current link; 0 outside links

    def handle_starttag(self, tag, attrs):
        if self.dropped:
            if tag not in VOID:
                self.dropped.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.events.append(" ")
        elif tag not in INLINE:
            self._close_implied(tag)
            self.events.append(None)
        if tag in VOID:
            return
        marked = None
        if self._is_never_text(tag) or tag in INLINE and any(name == "hidden" for name, _ in attrs):
            self.dropped.append(tag)
            return
        if tag not in INLINE and self._is_marked(tag, attrs):
            self.marks, marked = True, self.getpos()
            if self.wrappers is not None and marked not in self.wrappers:
                self.dropped.append(tag)
                return
        if tag == "a":
            self.open[-1].tags += 1
            self.open[-1].link_tags += 1
            self.link_depth = len(self.open)
        if tag in INLINE:
            return
        element = _Element(tag, self.open[-1], len(self.events), marked)
        element.doubtful = marked is None and tag not in ("article", "main") and any(
            name in ("class", "id") and PART.search(value or "") for name, value in attrs)
        self.elements.append(element)
        self.open.append(element)

    def _is_never_text(self, tag: str) -> bool:
        # An article's own header holds its title.
        return tag in DROPPED or tag == "header" and not any(e.tag in ("article", "main") for e in self.open)

    def _is_marked(self, tag: str, attrs) -> bool:
        if tag == "form":
            return True
        if tag in ("article", "main", "header"):
            return False
        values = {name: value or "" for name, value in attrs}
        return ("hidden" in values or values.get("role", "").lower() in NOISE_ROLES
                or any(ALWAYS_NOISE.search(names) or any(m["more"] not in ("-", "_") for m in PART.finditer(names))
                       for names in (values.get("class", ""), values.get("id", ""))))

    def _close_implied(self, tag: str) -> None:
        kinds = CLOSES.get(tag, {"p"})
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in kinds:
                self._close(depth)
                return
            if self.open[depth].tag in CONTAINERS:
                return

    def _close(self, depth: int) -> None:
        for element in self.open[depth:]:
            element.last = len(self.events)
        del self.open[depth:]
        if depth < self.link_depth:
            self.link_depth = 0

    def handle_endtag(self, tag):
        if self.dropped:
            if tag in self.dropped:
                del self.dropped[len(self.dropped) - 1 - self.dropped[::-1].index(tag):]
                return
            if not any(e.tag == tag for e in self.open[1:]):
                return
            self.dropped.clear()   # an outer element ends, and the dropped one with it
        if tag == "a":
            self.link_depth = 0
        if tag in INLINE:
            return
        self.events.append(None)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data):
        if self.dropped:
            return
        self.events.append(data)
        chars = len(data) - data.count(" ") - data.count("\n")
        self.open[-1].chars += chars
        if self.link_depth:
            self.open[-1].link_chars += chars
        else:
            self.open[-1].own_chars += chars

    def finish(self) -> None:
        self.close()
        self._close(0)


def _measure(elements: list[_Element]) -> None:
    """Totals, composite densities and density sums; children come after their parents."""
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.tags += element.tags + 1
        parent.link_chars += element.link_chars
        parent.link_tags += element.link_tags
    body = elements[0]
    body_links = body.link_chars / max(body.chars, 1)
    for element in elements:
        if not element.chars:
            continue
        tags = max(element.tags, 1)
        plain = max(element.chars - element.link_chars, 1)
        base = math.log(element.chars / plain * element.link_chars + body_links * element.chars + math.e)
        ratio = element.chars / max(element.link_chars, 1) * tags / max(element.link_tags, 1)
        element.density = element.chars / tags * math.log(max(ratio, 1.0)) / base
    for element in elements:
        element.density_sum += element.own_chars
        if element.parent is not None:
            element.parent.density_sum += element.density


def _is_sparse(element: _Element) -> bool:
    """Whether the element is made of links or of scraps of text."""
    return (element.link_chars > LINKED_SHARE * element.chars
            or element.chars < SPARSE_CHARS_PER_TAG * (element.tags + 1))


def _plain_density(element: _Element) -> float:
    """Characters outside links per tag, which unlike the composite density does not grow with the element."""
    return (element.chars - element.link_chars) / max(element.tags, 1)


def _content(elements: list[_Element]) -> tuple[_Element, list[_Element]]:
    """The article, and with it further parts beside its path to the body, in page order."""
    best = max(elements, key=lambda e: e.density_sum)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # Pages that mark their article say where the densest element's surroundings end.
    for element in path:
        if element.tag in ("article", "main"):
            return element, [element]
    beside = [e for e in elements if e.parent in path[1:] and e not in path and e.chars]
    # Without a headline of its own, the article begins with the one before it.
    headlines = [e.first for e in elements if e.tag == "h1" and e.chars > e.link_chars]
    begin = best.first
    if not any(best.first <= at < best.last for at in headlines):
        begin = max((at for at in headlines if at < best.first), default=begin)
    # A part elsewhere needs half the density of the sparsest element around the article.
    threshold = min(map(_plain_density, path)) / 2
    parts = [e for e in beside if _plain_density(e) >= threshold
             or begin < e.last <= best.first and e.link_chars <= LINKED_SHARE * e.chars]
    return best, sorted([best, *parts], key=lambda e: e.first)


def _read(html: str, wrappers: frozenset[tuple[int, int]] | None = frozenset()) -> _Page:
    page = _Page(wrappers)
    page.feed(html)
    page.finish()
    _measure(page.elements)
    return page


def _wrappers(elements: list[_Element]) -> frozenset[tuple[int, int]]:
    """Places of the marked elements around the article.

    The article is what the page marks as such, or holds its headline, or else
    is the densest element; of several, those inside the fewest marked elements.
    """
    def around(element: _Element | None) -> frozenset[tuple[int, int]]:
        places = set()
        while element is not None:
            if element.marked:
                places.add(element.marked)
            element = element.parent
        return frozenset(places)

    for tags in (("article", "main"), ("h1",)):
        if found := [around(e) for e in elements if e.tag in tags and e.chars]:
            fewest = min(map(len, found))
            return frozenset().union(*(places for places in found if len(places) == fewest))
    return around(max(elements, key=lambda e: e.density_sum))


def main_text(html: str) -> str:
    """The article of a page as one line: blocks in page order, joined by one space.

    Empty for null and empty pages and for pages without running text.
    """
    page = _read(html or "")
    if page.marks and not any(e.tag in ("article", "main") and e.chars for e in page.elements):
        if wrappers := _wrappers(_read(html, None).elements):
            page = _read(html, wrappers)
    if not page.root.chars:
        return ""
    article, content = _content(page.elements)
    for element in page.elements:
        around = element.first <= article.first and article.last <= element.last
        if element.doubtful and element.chars and not around and _is_sparse(element):
            page.events[element.first:element.last] = [None] * (element.last - element.first)
    blocks = []
    for element in content:
        block: list[str] = []
        for event in [*page.events[element.first:element.last], None]:
            if event is not None:
                block.append(event)
            elif block:
                blocks.append(" ".join("".join(block).split()))
                block = []
    return " ".join(filter(None, blocks))


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())


def extract_main_text(html: Column) -> Column:
    """Main text of the page in ``html``; see :func:`main_text`."""
    return _main_texts(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = tables.read(spark, data_dir, "pages", "page_id", "url", "html")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
