"""Main text of web pages: text-to-tag ratio per line, smoothed and clustered.

A streaming parser turns the page into lines, one per block element. Each line
has its text and the number of tags in it. The ratio of characters outside
links to tags is high in prose and low in menus and lists of links. Its
logarithm, smoothed with a Gaussian over neighbouring lines and compared with
the median of the higher lines, marks the lines of prose, however long a
single one is. Articles and the regions (other containers) that hold such
lines are the content, with their short lines and headings and the regions
inside them. A region inside them with a low ratio, since most of its text is
in links, is an advert or a box of links and is left out.

Elements whose name, role or class says that they are not content (navigation,
footers, adverts, forms, comments, ...) never become lines. A class that only
contains such a word, like has-sidebar, says nothing: the text decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.word_hashes import text_slices

SMOOTHING = 1.5
LEAST_SHARE = 0.25
#: A region with a low ratio and more than this share of its characters in links is not content.
LINKED_SHARE = 0.5

#: Elements whose content is never text of the page.
_SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea".split())
#: Elements that hold page furniture.
_FURNITURE = frozenset("nav footer aside form menu dialog button".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_REGIONS = frozenset("article main section div td body".split())
#: Words that mark page furniture.
_MARK = (
    r"(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotions?|related|replies|"
    r"search|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|toolbar|widgets?)"
)
#: Words that only say whose it is, where it is or what it is made of.
_PLACE = r"(?:site|main|global|top|bottom|primary|secondary|area|bar|block|box|buttons?|form|icons?|items?|links?|lists?|posts?|section|slot|unit|\d+)"
_OWNER = r"(?:users?|readers?|visitors?|(?:article|blog|page|story)(?![_-]+header))"
_PART = r"(?:articles?|body|containers?|content|inner|messages?|pages?|panel|stories|text|thread|wrap|wrapper)"
#: A whole class, id or role of such words. Others, as in has-sidebar, content-sidebar-wrap or related-work, may name a
#: layout or a topic.
_MARKS = re.compile(rf"(?<!\S)(?:(?:{_PLACE}|{_OWNER})[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_PLACE}|{_PART}))*(?!\S)", re.IGNORECASE)
#: Headers inside an article are part of it.
_ARTICLE_HEADER = re.compile(rf"header(?:[_-]+(?:{_PLACE}|{_PART}))*", re.IGNORECASE)


class _Line(NamedTuple):
    text: str
    tags: int
    linked: int
    region: int
    in_article: bool


class _Lines(HTMLParser):
    """Collects the lines, and the tag and enclosing region of each region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.text: list[str] = []
        self.tags, self.linked, self.in_link, self.in_title = 0, 0, False, False
        self.skipped, self.depth = "", 0
        self.regions, self.opened, self.articles = [("", 0)], [("", 0)], 0

    def _break(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.linked, self.regions[-1][1], self.articles > 0))
            self.tags, self.linked = 0, 0
        self.text.clear()

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _SILENT or tag in _FURNITURE or (tag == "header" and not self.articles):
            return True
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        if not named or tag in ("html", "body", "article", "main"):
            return False
        return any(not self.articles or not _ARTICLE_HEADER.fullmatch(found[0]) for found in _MARKS.finditer(named))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth += 1
            if tag not in ("article", "main", "body") or self.skipped in _SILENT - {"head"}:
                return
            self.skipped = ""  # furniture that was never closed ends where the content starts
        if tag not in _INLINE:
            self._break()
        if tag not in _VOID and self._is_furniture(tag, attrs):
            self.skipped, self.depth = tag, 1
            return
        self.tags += 1
        if tag == "h1":
            self.in_title = True
        if tag == "a":  # a title that links to its own page is still a title
            self.in_link = not self.in_title and any(name == "href" for name, _ in attrs)
        if tag in _REGIONS:
            self.opened.append((tag, self.regions[-1][1]))
            self.regions.append((tag, len(self.opened) - 1))
            self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID or tag not in _SILENT | _FURNITURE:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth or tag in ("body", "html"):
                self.skipped = ""
            return
        if tag not in _INLINE:
            self._break()
        if tag == "a" or tag not in _INLINE:  # a link that was never closed ends with its block
            self.in_link = False
        if tag not in _INLINE:
            self.in_title = False
        if tag in _REGIONS and any(name == tag for name, _ in self.regions):
            while True:
                name, _ = self.regions.pop()
                self.articles -= name in ("article", "main")
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def _content(lines: list[_Line], regions: list[tuple[str, int]]) -> list[bool]:
    """Whether each region, given by its tag and the region around it, is content."""
    alone = np.log1p([(len(line.text) - line.linked) / (1 + line.tags) for line in lines])
    smooth = _smoothed(alone)
    least, least_of_region = (np.median(of[of >= of.max() / 2]) + np.log(LEAST_SHARE) for of in (smooth, alone))
    has_prose, sums = [False] * len(regions), [[0, 0, 0] for _ in regions]
    for line, prose in zip(lines, ((smooth >= least) | (alone == alone.max())).tolist()):
        of = sums[line.region]
        sums[line.region] = [of[0] + len(line.text), of[1] + line.linked, of[2] + line.tags]
        has_prose[line.region] |= prose
    for region in range(len(regions) - 1, 0, -1):
        outer = regions[region][1]
        sums[outer] = [a + b for a, b in zip(sums[outer], sums[region])]
    content, boxed = [has_prose[0]], [False]
    for (tag, outer), (size, linked, tags), prose in zip(regions[1:], sums[1:], has_prose[1:]):
        is_box = tag in ("div", "section") and linked > LINKED_SHARE * size and np.log1p((size - linked) / (1 + tags)) < least_of_region
        boxed.append(boxed[outer] or is_box)
        inside = content[outer] and regions[outer][0] not in ("", "body")
        content.append(not boxed[-1] and (prose or inside or tag in ("article", "main")))
    return content


def main_text(html: str | None) -> str:
    """The page's main text: lines in page order, joined by a space; empty if there is none.

    On a page that marks its article, all of it is taken but furniture, adverts
    and boxes of links, and nothing outside it.
    Character references are decoded. A page cut off anywhere is read as far
    as it goes.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._break()
    lines = [line for line in parser.lines if line.in_article] or parser.lines
    if not lines:
        return ""
    content = _content(lines, parser.opened)
    return " ".join(line.text for line in lines if content[line.region])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``html``, ...) with ``text``, the main text, and ``n_chars``, its code points, instead of ``html``.

    A null or empty page has an empty text. Columns named ``text`` or
    ``n_chars`` are replaced; all others stay.
    """
    pages = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            batch = batch.drop_columns(["html"])
            yield batch.append_column("text", pa.array(texts, pa.string())).append_column("n_chars", pa.array([*map(len, texts)], pa.int64()))

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInArrow(extract, f"{fields}text string, n_chars long")
