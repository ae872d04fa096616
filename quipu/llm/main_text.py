"""The main text of web pages.

A page is read into a tree of elements, as leniently as browsers do.  Every
stretch of text gives points for its length and its commas to the element that
holds it and, halved at each step, to the elements around that one; links take
their share away.  The element with the most points holds the article.  It is
kept together with those of its siblings that read like text too; menus, notices,
adverts, forms and comments are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quipu.llm.batches import small_batches
from quipu.session import materialize

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold an article's text.
HIDDEN = frozenset("""aside audio button canvas dialog embed fieldset footer form head iframe input menu nav noscript
    object option script select style svg template textarea title video""".split())
#: An open element (key) ends when one of these begins within it.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
#: Elements that an end tag or a new list item does not reach across.
BARRIERS = frozenset("article aside body footer header main nav ol section table td th ul".split())
#: Words in class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply search
    share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Words in class, id or role that speak for an article in spite of the others.
ARTICLE_NAMES = frozenset("article body content main page post story wrapper".split())
#: Elements that say that they hold the main text, and the points that this is worth.
NAMED = {"article": 25.0, "main": 10.0}
#: Share of the best points from which a sibling is kept.
SIBLING = 0.2
#: Share of linked characters from which a list of links counts as a menu.
LINKED = 0.5


class Element:
    __slots__ = ("tag", "parent", "block", "place", "hidden", "points", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Element | None, place: int, hidden: bool) -> None:
        self.tag, self.parent, self.place, self.hidden = tag, parent, place, hidden
        #: The element whose blocks of text it adds to.
        self.block = parent.block if parent and tag in INLINE else self
        self.points = 0.0
        self.chars = self.linked = self.links = 0


def _names(attributes: list[tuple[str, str | None]]) -> set[str]:
    values = [v for k, v in attributes if k in ("class", "id", "role") and v]
    return {w.lower() for v in values for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", v)}


class Page(HTMLParser):
    """Collects a page's blocks of text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", None, 0, False)
        self.elements, self.open = [root], [root]
        self.blocks: list[tuple[Element, str]] = []
        self.text: list[str] = []
        self.linked = 0
        #: How many elements of each kind are open; spares a search for end tags without a start.
        self.count: defaultdict[str, int] = defaultdict(int)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            holder = self.open[-1].block
            self.blocks.append((holder, text))
            holder.chars += len(text)
            holder.linked += min(self.linked, len(text))
        self.text.clear()
        self.linked = 0

    def close(self) -> None:
        # A tag or comment that the page ends within is no text.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_block()

    def _end(self, tag: str) -> None:
        """Closes the innermost open element of that kind, with all within it."""
        while True:
            element = self.open.pop()
            self.count[element.tag] -= 1
            if element.tag == tag:
                return

    def _reaches(self, tags: set[str] | frozenset[str]) -> str | None:
        """The innermost open element of these kinds, unless a barrier lies between."""
        for element in reversed(self.open):
            if element.tag in tags:
                return element.tag
            if element.tag in BARRIERS:
                return None
        return None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if self.count["p"] and self._reaches(frozenset("p")):
                self._end("p")
            ended = {k for k, by in ENDED_BY.items() if tag in by and self.count[k]}
            while ended and (k := self._reaches(ended)):
                self._end(k)
        if tag in VOID:
            return
        around = self.open[-1]
        names = _names(attributes)
        hidden = around.hidden or tag in HIDDEN or (
            tag not in ("html", "body") and bool(names & SURROUNDINGS) and not names & ARTICLE_NAMES)
        # The header of an article belongs to it, that of a page does not.
        hidden = hidden or (tag == "header" and not self.count["article"] and not self.count["main"])
        hidden = hidden or any(k == "hidden" or (k == "style" and "display:none" in (v or "").replace(" ", ""))
                               for k, v in attributes)
        element = Element(tag, around, len(self.elements), hidden)
        self.elements.append(element)
        self.open.append(element)
        self.count[tag] += 1
        if tag == "a":
            around.links += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.count["a"]:
            self.linked += len(" ".join(data.split()))


def _score(page: Page) -> None:
    """Gives every element the points of the text in and below it."""
    for holder, text in page.blocks:
        if holder.hidden:
            continue
        points = 1 + len(text) / 100 + text.count(",")
        # A paragraph is judged by what it stands in.
        element = holder.parent if holder.tag == "p" and holder.parent else holder
        while element is not None and points > 0.01:
            element.points += points
            element, points = element.parent, points / 2
    for element in reversed(page.elements[1:]):
        if not element.hidden:
            for total in ("chars", "linked", "links"):
                setattr(element.parent, total, getattr(element.parent, total) + getattr(element, total))
    for element in page.elements:
        element.points += NAMED.get(element.tag, 0.0) if element.chars else 0.0
        element.points *= 1 - element.linked / max(element.chars, 1)


def _is_menu(element: Element) -> bool:
    return element.links > 2 and element.linked > LINKED * element.chars


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, with
    white space inside a block turned into single spaces.  Empty if the page
    holds no text outside its surroundings."""
    page = Page()
    page.feed(html or "")
    page.close()
    _score(page)
    candidates = [e for e in page.elements if not e.hidden and e.tag not in INLINE and e.chars]
    if not candidates:
        return ""
    best = max(candidates, key=lambda e: (e.points, -e.place))
    # An article that holds the best element belongs together as a whole.
    around = best
    while around is not None:
        if around.tag == "article":
            best = around
        around = around.parent
    kept = {e.place for e in candidates
            if e is best or (e.parent is best.parent and e.points >= SIBLING * best.points)}
    inside = [False] * len(page.elements)
    for e in page.elements:
        within = e.parent is not None and inside[e.parent.place]
        inside[e.place] = not e.hidden and (e.place in kept or (within and not _is_menu(e)))
    return "\n".join(text for holder, text in page.blocks if inside[holder.place])


@F.arrow_udf(StringType())
def _main_texts(column: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py()) for html in column], pa.string())


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds (or replaces) a column with the main text of each page; it is
    never null.  Each row is read on its own, so repeated rows get equal texts."""
    return pages.withColumn(into, F.coalesce(_main_texts(F.col(html)), F.lit("")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    with small_batches(spark):
        texts = materialize(extract_main_text(pages).drop("html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
