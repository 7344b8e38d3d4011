"""Extract the main text of web pages.

The standard library's HTML parser streams a page's events into lines, one per
block element.  Each line has a text-to-tag ratio: its characters outside links
per tag.  Smoothing the ratios with a Gaussian lets short paragraphs share in
their neighbours' weight, and a threshold tells which regions of the page are text.

The ratios only choose regions and never drop lines from one.  A declared article
is always content as a whole, lists of links and its own header and footer
included.  Where most text stands outside articles, everything in the nearest
element around the chosen divisions is content, but for menus (divisions that are
mostly links) before the first and after the last of them.

What pages declare to be something else never counts: menus, headers, footers,
sidebars, notices, adverts, forms, comments, scripts and styles, by element name
or by the words in ``class``, ``id`` and ``role``.  An element that holds the
page's article is none of these, whatever its name.  Inside an article only whole
names count, as its own sections may be called "related work" or "search"; words
that can mean nothing else, such as "comments", count there too unless the element
holds most of the article.  Articles among comments are comments.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by a newline.  Markup that breaks off at the end of a page
is dropped.  A null or empty page has the empty text.  Time and memory grow in
proportion to the length of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.llm.batches import map_texts

SMOOTHING = 1.0
#: Lines count as content from this share of the page's mean ratio.
THRESHOLD = 0.5

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
_NOT_CONTENT = frozenset(
    "nav header footer aside form script style noscript template head iframe object svg math canvas audio video "
    "button select textarea dialog menu".split())
#: Never shown as text, even around an article.
_NOT_SHOWN = frozenset(
    "script style noscript template iframe object svg math canvas audio video button select textarea".split())
_ARTICLE = frozenset(["article", "main"])
#: Articles in these are teasers, unless the page has no other.
_ASIDE = frozenset("nav header footer aside article".split())
_REGIONS = frozenset("article main section div td body".split())
_NOT_CONTENT_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|"
    r"masthead|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])")
#: Whole names of what pages put into an article without its being part of it.
_FURNITURE = frozenset(
    "ad ads advert advertisement advertising ad-container ad-slot ad-wrapper adsbygoogle banner-ad breadcrumb breadcrumbs "
    "comments comments-area comments-section comment-list comment-form comment-respond cookie-banner cookie-consent "
    "cookie-notice disqus_thread menu nav navbar navigation newsletter newsletter-signup pagination popup post-navigation "
    "promo related related-articles related-posts related-stories respond search-form share share-buttons share-links "
    "sharing sidebar social social-links social-share sponsored subscribe toolbar widget complementary contentinfo "
    "search".split())
#: Their ids are link targets named after a heading of the text.
_TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
_COMMENT = frozenset(["comment", "comment-body"])
#: Elements for comments, but not those that tell whether a page has any ("with-comments").
_COMMENTS = re.compile(r"(?:^|\s)(?!with-|has-|no-|show-|hide-)(?:\w+-)*comments?(?:-(?:area|container|list|section|thread|wrapper))?(?:$|\s)")
#: Words in ``class`` that mean furniture in an article too.
_CLEAR_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|cookies?|newsletter|notices?)(?:$|[\s_-])")
#: Elements whose end tag may be missing, and what ends them.
_ENDED_BY = {"p": _REGIONS | _NOT_CONTENT | frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr".split()),
             "li": frozenset(["li"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "tr": frozenset(["tr"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "option": frozenset(["option"])}
_BROKEN_END = re.compile(r"<(?:[/!?a-zA-Z][^<>]*)?\Z")


class _Line:
    __slots__ = ("pieces", "tags", "region")

    def __init__(self, region: int):
        # Text, the element it stands in, and whether it is linked.
        self.pieces: list[tuple[str, int, bool]] = []
        self.tags, self.region = 0, region


class PageLines(HTMLParser):
    """Turns a page's events into lines.

    Elements are numbered in page order.  Whether one is hidden is known only at
    the end of the page, as an article may still follow inside it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        # Open elements: name, number, region (the number of an element).
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.blocks = [0]  # which of them are no inline elements
        self.counts: Counter[str] = Counter()  # open elements by name
        self.for_comments: set[int] = set()
        self.comments = 0  # how many of those are open
        self.parents, self.names, self.other = [0], [""], [False]
        # Elements in an article with a clear name, and the characters and article of each element.
        self.doubtful: list[int] = []
        self.sizes, self.article_of = [0], [0]
        self.articles: list[tuple[int, bool]] = []  # number, whether it is a teaser or comment
        self.line = _Line(0)

    def _inside(self, names: frozenset[str]) -> bool:
        return any(self.counts[name] for name in names)

    def _end_line(self) -> None:
        if self.line.pieces:
            self.lines.append(self.line)
        self.line = _Line(self.open[-1][2])

    def _close(self, depth: int) -> None:
        for name, number, _ in self.open[depth:]:
            self.counts[name] -= 1
            self.comments -= number in self.for_comments
        del self.open[depth:]
        if self.blocks[-1] >= depth:
            while self.blocks[-1] >= depth:
                self.blocks.pop()
            self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDED_BY.get(self.open[self.blocks[-1]][0], ()):
            self._close(self.blocks[-1])
        self.line.tags += 1
        if tag == "br":
            self.line.pieces.append((" ", self.open[-1][1], False))
        if tag in _VOID:
            if tag not in _INLINE:
                self._end_line()
            return
        _, parent, region = self.open[-1]
        number, inside_article = len(self.parents), self._inside(_ARTICLE)
        self.parents.append(parent)
        self.names.append(tag)
        self.other.append(tag in _NOT_CONTENT and not (inside_article and tag in ("header", "footer")) or any(name == "hidden" for name, _ in attrs)
                          or tag not in ("html", "body", "article", "main") and _is_furniture(tag, attrs, inside_article))
        classes = _names(attrs, ("class",)) if attrs else []
        if tag in _ARTICLE:
            self.articles.append((number, self._inside(_ASIDE) or self.comments > 0 or not _COMMENT.isdisjoint(classes)))
        elif inside_article and classes and _CLEAR_NAMES.search(" ".join(classes)):
            self.doubtful.append(number)
        self.sizes.append(0)
        self.article_of.append(number if tag in _ARTICLE else self.article_of[parent])
        if classes and tag not in ("html", "body") and _COMMENTS.search(" ".join(classes)):
            self.for_comments.add(number)
            self.comments += 1
        if tag in _REGIONS and not inside_article:
            region = number
        self.open.append((tag, number, region))
        self.counts[tag] += 1
        if tag not in _INLINE:
            self.blocks.append(len(self.open) - 1)
            self._end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.line.tags += 1
        if self.counts[tag]:
            self._close(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.open[depth][0] == tag))

    def handle_data(self, data: str) -> None:
        element = self.open[-1][1]
        self.line.pieces.append((data, element, self.counts["a"] > 0))
        self.sizes[element] += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()

    def common_element(self, numbers: set[int]) -> int:
        """The nearest element that is or holds all of these."""
        first, *others = numbers
        for other in others:
            while first != other:  # parents have smaller numbers
                first, other = min(first, other), self.parents[max(first, other)]
        return first

    def inside(self, around: int) -> set[int]:
        """An element and all elements in it."""
        found = {around}
        for number in range(around + 1, len(self.parents)):
            if self.parents[number] in found:
                found.add(number)
        return found

    def hidden(self) -> list[bool]:
        """Whether the text of each element is no content."""
        around = {0}
        for number in [n for n, aside in self.articles if not aside] or [n for n, _ in self.articles]:
            while number not in around:
                around.add(number)
                number = self.parents[number]
        sizes = list(self.sizes)
        for number in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[number]] += sizes[number]
        for number in self.doubtful:
            self.other[number] |= 2 * sizes[number] <= sizes[self.article_of[number]]
        hidden = [False]
        for number in range(1, len(self.parents)):
            other = self.other[number] and (number not in around or self.names[number] in _NOT_SHOWN)
            hidden.append(hidden[self.parents[number]] or other)
        return hidden


def _names(attrs: list[tuple[str, str | None]], kinds: tuple[str, ...]) -> list[str]:
    return " ".join(value or "" for name, value in attrs if name in kinds).lower().split()


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    """Whether an element's class, id or role says that it is no content."""
    if not attrs:
        return False
    if inside_article:
        return not _FURNITURE.isdisjoint(_names(attrs, ("class", "role") if tag in _TITLED else ("class", "id", "role")))
    return bool(_NOT_CONTENT_NAMES.search(" ".join(_names(attrs, ("class", "id", "role")))))


def content_regions(page: PageLines, regions: np.ndarray, sizes: np.ndarray, linked: np.ndarray,
                    tags: np.ndarray) -> set[int]:
    """The regions that are content, given each line's region, characters, linked characters and tags."""
    plain = np.maximum(sizes - linked, 0)
    ratios, reach = plain / np.maximum(tags, 1), int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    smooth = np.convolve(ratios, kernel)[reach:-reach] / weight
    high, total = smooth >= THRESHOLD * smooth.mean(), np.bincount(regions, sizes)
    above = np.bincount(regions, sizes * high)
    present = set(regions.tolist())
    articles = {r for r in present if page.names[r] in _ARTICLE}
    chosen = {r for r in present if above[r] > 0 and 2 * above[r] >= total[r]} - articles
    if not articles:
        chosen.add(int(np.bincount(regions, plain * high).argmax()) if plain.any() else int(regions[0]))
    if not chosen or sum(total[r] for r in articles) >= sum(total[r] for r in chosen):
        return articles | chosen
    around = page.common_element(chosen)
    lines = np.flatnonzero(np.isin(regions, list(chosen)))
    between = set(regions[lines[0]:lines[-1] + 1].tolist())
    links = np.bincount(regions, linked)
    return articles | chosen | {r for r in present & page.inside(around) if r in between or 2 * links[r] < total[r]}


def main_text(html: str) -> str:
    """The main text of one page."""
    page = PageLines()
    page.feed(_BROKEN_END.sub("", html))
    page.close()
    hidden, lines = page.hidden(), []
    for line in page.lines:
        pieces = [(text, linked) for text, element, linked in line.pieces if not hidden[element]]
        text = " ".join("".join(text for text, _ in pieces).split())
        if text:
            lines.append((text, sum(len(text) for text, linked in pieces if linked), line))
    if not lines:
        return ""
    regions, sizes, linked, tags = np.array(
        [(line.region, len(text), linked, line.tags) for text, linked, line in lines]).T
    kept = content_regions(page, regions, sizes, linked, tags)
    return "\n".join(text for text, _, line in lines if line.region in kept)


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns to keep and ``text``, one row per input row."""
    def make():
        return lambda texts: [[main_text(t) for t in texts]]

    return map_texts(pages, keep, html, make, [T.StructField("text", T.StringType())])
