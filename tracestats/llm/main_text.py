"""The article text of raw web pages, found by scoring the page's element tree.

Every paragraph earns points for its length and commas, less the share of it
that is links, and passes them on to the elements around it.  The element with
the most points is the core of the article.  If an ``article`` or ``main``
element holds it, that is the article; otherwise the text around the core
belongs to it too, except page furniture and blocks that are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of an article.
NOISE_TAGS = frozenset(
    "aside button footer head header iframe nav noscript object script select style svg template textarea title".split()
)
# What may stand in the head; anything else ends it, as its end tag is optional.
HEAD_TAGS = frozenset("base head html link meta noscript object script style template title".split())
# Names in a class, id or role of texts that can outgrow the article, but are never it.
OTHER_TEXTS = frozenset(
    "breadcrumb breadcrumbs comment comments consent cookie cookies nav navbar navigation related".split()
)
# Names of page furniture that wrappers of whole pages bear at times.
FURNITURE = frozenset(
    "ad ads advert advertisement banner complementary contentinfo footer header menu newsletter notice popup promo "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that say where or how furniture stands: "site-footer" is a footer, "has-sidebar" no sidebar.
PLACES = frozenset(
    "area bar block bottom box buttons container global inner item items left links list main posts primary right "
    "secondary section site text top wrap wrapper".split()
)
# Names that begin or end with these belong to comments or adverts: "user-comments", "ad-slot".
TELLING = frozenset("ad ads advert advertisement comment comments newsletter sponsor sponsored".split())
# Unless they begin with these: "has-ads", "no-comments".
STATES = frozenset("has no not with without".split())
# With these, a header is the article's own, which holds its title; comments stay comments.
OWNERS = frozenset(("article", "entry", "page", "post"))
ARTICLES = frozenset(("main", "article"))
WHOLE = ARTICLES | {"html", "body"}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
CLOSES_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIBLING_SHARE = 0.2
LINK_SHARE = 0.5

_WORDS = re.compile(r"[a-z]+")
_CODE_TAG = re.compile(r"<(/?)(?:script|style)\b", re.IGNORECASE)
_CUT_TAG = re.compile(r"<(?:[A-Za-z/!][^>]*)?")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    noise: bool
    marked: bool = False
    titled: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    articles_inside: int = 0
    articles_around: int = 0
    score: float = 0.0
    kept: bool = False

    def around(self) -> Iterator[Element]:
        element: Element | None = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(eq=False)
class Block:
    inside: Element
    text: str
    points: float
    link_chars: int


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words of the class, id and role names that consist of names of furniture and places
    only, and ``advert`` for names that begin or end like comments or adverts."""
    found: set[str] = set()
    for name in " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split():
        words = set(_WORDS.findall(name))
        ends = _WORDS.findall(name)
        if ends and ends[0] not in STATES and not TELLING.isdisjoint((ends[0], ends[-1])):
            found.add("advert")
        if words <= OTHER_TEXTS | FURNITURE | PLACES or words - OTHER_TEXTS <= OWNERS | PLACES:
            found |= words
    return found


class ArticleParser(HTMLParser):
    """Collects a page's text blocks, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.inside = Element("", None, False)
        self.elements = [self.inside]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            link_chars = min(self._link_chars, len(text))
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_chars / len(text))
            self.blocks.append(Block(self.inside, text, points, link_chars))
        self._text, self._link_chars, self._in_link = [], 0, False

    def _leave(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if not any(self._open[tag] for tag in tags):
            return
        target = next(element for element in self.inside.around() if element.tag in tags or element.tag in within)
        if target.tag in tags:
            while self.inside is not target.parent:
                self._open[self.inside.tag] -= 1
                self.inside = self.inside.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        if tag == "br":
            self._text.append(" ")
        if tag == "body" or self.inside.tag == "head" and tag not in HEAD_TAGS:
            self._leave(("head",))
        if tag in BLOCKS:
            self._end_block()
            if self.inside.tag == "p":
                self._leave(("p",))
            self._leave(CLOSES_ITSELF.get(tag, ()), ("ul", "ol", "dl", "table"))
        if tag in VOID or tag not in BLOCKS and tag not in NOISE_TAGS:
            return
        names = set() if tag in WHOLE else _names(attrs)
        own_header = tag == "header" and any(self._open[article] for article in ARTICLES)
        noise = self.inside.noise or tag in NOISE_TAGS and not own_header or not OTHER_TEXTS.isdisjoint(names)
        self.inside = Element(tag, self.inside, noise, tag == "form" or not FURNITURE.isdisjoint(names))
        self.elements.append(self.inside)
        self._open[tag] += 1
        if tag in HEADINGS:
            for element in self.inside.around():
                element.titled = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in BLOCKS:
            self._end_block()
        if tag in BLOCKS or tag in NOISE_TAGS:
            self._leave((tag,))

    def handle_data(self, data: str) -> None:
        if self.inside.tag == "head" and data.strip():
            self._leave(("head",))
        if not self.inside.noise:
            self._text.append(data)
            self._link_chars += len(data) * self._in_link

    def close(self) -> None:
        super().close()
        self._end_block()


def _drop_furniture(page: ArticleParser) -> None:
    """Turns marked elements into noise and removes their blocks.

    An article's own header stays if it holds a heading.

    A form or an element named like furniture that holds most of the page's
    points is a wrapper and stays, unless an ``article`` or ``main`` element
    with text stands beside it."""
    for element in page.elements[1:]:
        untitled = element.tag == "header" and not element.titled
        element.noise = element.noise or element.parent.noise or untitled
        element.marked = element.marked and (element.tag != "header" or untitled)
    page.blocks = [block for block in page.blocks if not block.inside.noise]
    for block in page.blocks:
        block.inside.points += block.points
        block.inside.chars += len(block.text)
        block.inside.link_chars += block.link_chars
    for element in reversed(page.elements[1:]):  # children come after their parents
        element.parent.points += element.points
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    top = page.elements[0]
    for element in page.elements[1:]:
        small = element.marked and element.points <= top.points / 2
        element.noise = element.noise or element.parent.noise or small
    is_article = lambda element: element.tag in ARTICLES and element.points > 0 and not element.noise
    for element in reversed(page.elements[1:]):
        element.articles_inside += is_article(element)
        element.parent.articles_inside += element.articles_inside
    for element in page.elements[1:]:
        element.articles_around = element.parent.articles_around + is_article(element.parent)
        beside = element.articles_inside + element.articles_around < top.articles_inside
        element.noise = element.noise or element.parent.noise or element.marked and beside
    page.blocks = [block for block in page.blocks if not block.inside.noise]


def _without_open_comment(html: str) -> str:
    """The page up to a comment that never ends; in scripts and style sheets it is none."""
    start = html.find("<!--", html.rfind("-->") + 1)
    while start >= 0:
        tag = _CODE_TAG.search(html, start)
        if tag is None or not tag[1]:
            return html[:start]
        start = html.find("<!--", tag.end())
    return html


def article_text(html: str | None) -> str:
    """The page's article, one line per block; empty if there is no text.

    If the best element lies in an ``article`` or ``main`` element, that whole
    element is taken.  Otherwise the best element is taken with all that stands
    around it on the page, short blocks included, except page furniture and
    parts that are mostly links; headings stay even as links."""
    html = _without_open_comment(html or "")
    last = html.rfind("<")
    if last >= 0 and _CUT_TAG.fullmatch(html, last):
        html = html[:last]
    page = ArticleParser()
    page.feed(html)
    page.close()
    _drop_furniture(page)
    if not page.blocks:
        return ""
    for block in page.blocks:
        holder = block.inside.parent if block.inside.tag == "p" and block.inside.parent else block.inside
        for distance, element in zip((1, 2, 4, 8), holder.around()):
            element.score += block.points / distance
    best = max(page.elements, key=lambda element: element.score)
    article = next((element for element in best.around() if element.tag in ARTICLES), None)
    best = article or best
    around = set() if article else set(best.around()) - {best}
    for element in page.elements:  # parents come before their children
        if article:
            beside = element.parent is not None and element.parent is best.parent
            belongs = beside and element.score >= SIBLING_SHARE * best.score
        else:
            is_text = element.tag in HEADINGS or element.link_chars <= LINK_SHARE * element.chars
            belongs = element.parent in around and element not in around and is_text
        element.kept = element is best or belongs or element.parent is not None and element.parent.kept
    return "\n".join(
        block.text
        for block in page.blocks
        if block.inside.kept or block.inside in around and block.link_chars <= LINK_SHARE * len(block.text)
    )


def article_of(html: Column) -> Column:
    """Article text of a column of raw pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([article_text(page) for page in pages], dtype=object)

    return extract(html)


def extract_articles(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with one more column ``into``: the article text.

    Null and empty pages give empty text; broken or cut-off markup is read as
    far as it goes; repeated rows are treated alike; a column already named
    ``into`` is replaced."""
    return pages.withColumn(into, article_of(F.col(html_col).cast("string")))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of the whole ``pages`` table."""
    found = extract_articles(read_texts(spark, tables_dir, "pages", ("page_id", "url", "html")))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
