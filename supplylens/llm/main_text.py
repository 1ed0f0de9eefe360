"""The main text of web pages, from the density of text among tags.

Events of the standard library's HTML parser give the page's lines with their text and
tags. The ratio of text to tags, smoothed with a Gaussian over neighbouring lines,
parts the lines into content and surroundings. What the page marks as an article weighs
more, and such a mark settles short lines; marked navigation, adverts and comments are left out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import with_small_batches

#: Elements that begin a new line of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text of the page.
SKIPPED = frozenset("button datalist iframe noscript object option script select style svg template textarea title".split())
#: Elements around an article, unless they turn out to hold it.
AROUND = frozenset("aside dialog footer form head header menu nav".split())
#: Words in classes, ids and roles of what surrounds an article.
SURROUNDINGS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|byline|captcha|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|gdpr|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|pager|popup|privacy|promo\w*|"
    r"recommend\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget")
#: Elements for whole parts of a page. A name of several words marks these by its first or last word, others by all its words.
PARTS = frozenset("aside center dialog div fieldset footer form header iframe menu nav ol section table ul".split())
#: First words in the names of articles that readers wrote.
ANSWERS = frozenset("comment comments replies reply".split())
#: First words of names that tell how a page is laid out around an element, not what the element is.
LAYOUT = frozenset("has hide is no not show with without".split())
#: Elements that an open element of the same kind ends, as browsers read them.
CLOSED_BY_NEXT = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
SIGMA = 1.0
#: How much more the ratio of a line in a marked article counts.
ARTICLE_WEIGHT = 2.0


def names_surroundings(tag: str, told: dict[str, str | None]) -> bool:
    """Whether a class, id or role says that an element belongs to what surrounds an article."""
    for name in " ".join(told.get(k) or "" for k in ("class", "id", "role")).lower().replace("_", "-").split():
        words = [word for word in name.split("-") if word]
        hits = [SURROUNDINGS.fullmatch(word) is not None for word in words]
        if words and words[0] not in LAYOUT and (
                all(hits) or (tag in PARTS and (hits[0] or hits[-1])) or (tag == "article" and words[0] in ANSWERS)):
            return True
    return False


class PageLines(HTMLParser):
    """Collects lines as [pieces, tags, number of the article around it or 0].

    A piece is (text, whether it is a link, mark), where the mark is the number of the
    innermost element around it that looks like surroundings, or 0. Elements end where
    browsers end them; broken declarations count as comments.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []
        self.skipping = self.links = self.begun = 0
        self.articles: list[int] = []
        self.lines: list[list] = [[[], 0, 0]]
        #: Of each mark: the mark around it, its characters, and the headlines and articles that begin in it.
        self.parents, self.sizes, self.landmarks = [0], [0], [0]

    def parse_html_declaration(self, i: int) -> int:
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _mark(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _article(self) -> int:
        return self.articles[-1] if self.articles else 0

    def _line(self) -> None:
        if self.lines[-1][0] or self.lines[-1][1]:
            self.lines.append([[], 0, 0])
        self.lines[-1][2] = self._article()

    def _count(self, tag: str, by: int) -> None:
        self.links += by * (tag == "a")
        if tag in ("article", "main"):
            if by > 0:
                self.begun += 1
                self.articles.append(self.begun)
            else:
                self.articles.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if self.open and self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
                self.handle_endtag(self.open[-1][0])
            self._line()
        elif tag == "br":
            self.lines[-1][0].append((" ", False, 0))
        self.lines[-1][1] += 1
        if tag in VOID:
            return
        told = dict(attrs)
        hidden = "hidden" in told or told.get("aria-hidden") == "true" or "display:none" in (told.get("style") or "").replace(" ", "")
        # An article's own header is part of it.
        own_header = bool(self.articles) and tag in ("header", "div") and "header" in f"{tag} {told.get('class')}"
        mark = self._mark()
        if tag not in ("html", "body", "main") and not own_header and (
                hidden or tag in AROUND or names_surroundings(tag, told)):
            self.parents.append(mark)
            self.sizes.append(0)
            self.landmarks.append(0)
            mark = len(self.parents) - 1
        elif tag in ("article", "main", "h1"):
            self.landmarks[mark] += 1
        self.open.append((tag, tag in SKIPPED, mark))
        self.skipping += tag in SKIPPED
        self._count(tag, 1)
        if tag in BLOCKS:
            self.lines[-1][2] = self._article()

    def handle_endtag(self, tag: str) -> None:
        depth = next((n for n in range(len(self.open) - 1, -1, -1) if self.open[n][0] == tag), None)
        if depth is None:
            return
        for name, skip, _ in self.open[depth:]:
            self.skipping -= skip
            self._count(name, -1)
        del self.open[depth:]
        self.lines[-1][1] += 1
        if tag in BLOCKS:
            self._line()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.lines[-1][0].append((data, self.links > 0, self._mark()))
            self.sizes[self._mark()] += len(data.strip())

    def left_out(self) -> list[bool]:
        """Whether the text of each mark surrounds the article.

        A marked element that holds most of the page's text and begins an article or its
        headline is a frame around the page. What is marked within it is judged by itself.
        """
        sizes, landmarks = self.sizes[:], self.landmarks[:]
        for n in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[n]] += sizes[n]
            landmarks[self.parents[n]] += landmarks[n]
        out = [False]
        for n in range(1, len(sizes)):
            frame = 2 * sizes[n] > sizes[0] and (landmarks[n] > 0 or landmarks[0] == 0)
            out.append(out[self.parents[n]] or not frame)
        return out


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """A Gaussian average of each value and its neighbours."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    spread = np.convolve(values, weights)[reach: reach + len(values)]
    return spread / np.convolve(np.ones(len(values)), weights)[reach: reach + len(values)]


def main_text(html: str) -> str:
    """The article's blocks, joined by line breaks; white space within a block becomes one space.

    A line belongs to the text if its smoothed text-to-tag ratio exceeds the threshold,
    half of the page's standard deviation, and most of it is no link. Lines in a marked
    article weigh more. Where most of an article's text belongs, its other lines do too.
    An article with most of the page's text may consist of links. Pages without text, or
    with nothing but surroundings, give an empty text; no page is too broken to be read.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    out = page.left_out()
    lines = []
    for pieces, tags, article in page.lines:
        kept = [(text, link) for text, link, mark in pieces if not out[mark]]
        text = " ".join("".join(text for text, _ in kept).split())
        if text:
            lines.append((text, tags, sum(len(text) for text, link in kept if link), article))
    if not lines:
        return ""
    size, tags, linked, article = (np.array(x) for x in zip(*((len(text), *rest) for text, *rest in lines)))
    ratio = smoothed(size / np.maximum(1, tags) * np.where(article > 0, ARTICLE_WEIGHT, 1.0))
    held = np.bincount(article, size)
    main = (article > 0) & (2 * held[article] > size.sum())
    good = (ratio >= 0.5 * ratio.std()) & ((2 * linked <= size) | main)
    whole = 2 * np.bincount(article, size * good) > held
    good |= (article > 0) & whole[article]
    return "\n".join(text for (text, *_), kept in zip(lines, good) if kept)


def extract_text(html: Column) -> Column:
    """``main_text`` of a column; null counts as empty."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` (empty if there is none) and ``n_chars``, for every page."""
    return (with_small_batches(pages).select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
