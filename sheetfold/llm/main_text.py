"""The main text of web pages, found by how dense the text of each line is.

A page is read once as a stream of parser events and cut into lines at block elements. Each line has a
ratio of text to tags. The ratios are smoothed with a Gaussian and split into two clusters: dense lines, which
are prose, and sparse ones, such as menus. The element that holds the dense lines is the content region, and
all of it is kept, short paragraphs and headings included, but for parts whose element or name says
that they are something else: menus, adverts, notices, forms or readers' comments.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.session import ship_library

# Elements that don't end a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold other blocks and whose end tags can't be left out.
CONTAINERS = frozenset("address article aside blockquote button center details dialog div dl fieldset figure footer form "
                       "header iframe main menu nav noscript object ol script section select style table template "
                       "textarea title ul".split())
NOT_CONTENT = frozenset("aside button dialog footer form header iframe menu nav noscript object script select style "
                        "template textarea title".split())
# An article may stand in one of these, be it by mistake or because its end tag is missing.
WRAPPERS = frozenset(("footer", "form", "header", "menu", "nav"))
# Words in the names of elements (class, id or role) that hold no content.
NAMES = frozenset("ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation "
                  "newsletter notice popup promo promoted related search share sidebar social sponsor sponsored "
                  "subscribe toolbar".split())
# Names such as has-sidebar describe the page, not the element.
DESCRIPTIVE = frozenset("has no with without".split())

# A tag that a cut-off page ends in.
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2)
SMOOTHING /= SMOOTHING.sum()


def _named_otherwise(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether the element's names say that it isn't content."""
    for key, value in attributes:
        if key in ("hidden", "aria-hidden") and value != "false":
            return True
        if key in ("class", "id", "role"):
            for name in (value or "").split():
                words = re.findall("[A-Z]?[a-z]+", name) or [name.lower()]
                words = [w.lower() for w in words]
                if words[0] not in DESCRIPTIVE and (words[0] in NAMES or words[-1] in NAMES):
                    return True
    return False


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, enclosing element, and whether it may be content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parents, self.kinds = [0], ["page"]
        # Open elements: tag, number and whether their text may be content.
        self.open: list[tuple[str, int, bool]] = [("page", 0, True)]
        # The element that holds the first main heading.
        self.titled: int | None = None
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, element, content = self.open[-1]
            self.lines.append((text, self.tags, element, content))
            self.tags = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "h1" and self.titled is None and self.open[-1][2]:
            self.titled = self.open[-1][1]
        if tag in CONTAINERS:
            named = _named_otherwise(attrs)
            content = self.open[-1][2] and not named
            inside = [t for t, _, _ in self.open]
            if tag == "article" and "article" in inside:
                # Articles within an article are its readers' comments.
                content = False
            elif tag in ("article", "main"):
                content = not named and self._causes() <= WRAPPERS
            elif tag == "header":
                # The header of an article holds its title.
                content = content and "article" in inside
            elif tag in NOT_CONTENT:
                content = False
            self.parents.append(self.open[-1][1])
            self.kinds.append(tag)
            self.open.append((tag, len(self.kinds) - 1, content))

    def _causes(self) -> set[str]:
        """The open elements whose text isn't content, though that around them is."""
        return {tag for (_, _, before), (tag, _, own) in zip(self.open, self.open[1:], strict=False) if before and not own}

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Skip declarations up to their end, as browsers do, whatever they hold."""
        if self.rawdata.startswith("<!--", i):
            return self.parse_comment(i)
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters of smoothed text-to-tag ratios."""
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, mode="valid")
    limit = smooth.mean()
    while True:
        dense = smooth >= limit
        if dense.all():
            return dense
        middle = (smooth[dense].mean() + smooth[~dense].mean()) / 2
        if middle <= limit:
            return dense
        limit = middle


def extract(html: str) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    page = _Lines()
    page.feed(CUT_TAG.sub("", html))
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    dense = dense_lines(np.array([len(text) / max(tags, 1) for text, tags, _, _ in page.lines]))
    held = [0] * len(page.kinds)
    for (text, _, element, content), is_dense in zip(page.lines, dense, strict=True):
        if content:
            # Sparse lines only tell between elements without any dense line.
            held[element] += len(text) * 1000 if is_dense else 1
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    # Elements are numbered in page order, so inner ones come later.
    articles = [k for k, kind in enumerate(page.kinds) if kind in ("article", "main") and 2 * held[k] >= held[0]]
    region = max(articles or [k for k, n in enumerate(held) if 10 * n >= 9 * held[0]])
    if not articles and page.titled is not None:
        # Without an element for the article, take the innermost one that holds the heading as well.
        around = {0}
        while page.titled:
            around.add(page.titled)
            page.titled = page.parents[page.titled]
        while region not in around:
            region = page.parents[region]
    inside = [k == region for k in range(len(held))]
    for k in range(region + 1, len(held)):
        inside[k] = inside[page.parents[k]]
    return " ".join(text for text, _, element, content in page.lines if content and inside[element])


def main_text(html: Column) -> Column:
    """The main text of pages; a null or empty page, or one without content, gives empty text."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    ship_library(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
