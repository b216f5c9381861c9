"""Main text of web pages by smoothed text-to-tag ratios.

A streaming parser turns a page into lines, one for each block of text, and
counts the tags between them. Prose has much text for few tags; menus and
link lists have the reverse. The ratios are smoothed with a Gaussian, so a
short paragraph within an article is carried by its neighbours, and lines
above one standard deviation form the content clusters. The element that
holds these clusters is the content region, and all its blocks are returned
except those inside parts whose markup says that they are something else. So
pages without telling markup have a main text too. Where such parts hold more
text than the article, the region is sought again among what they leave.
A name or a form says so only of smaller parts: page-wide wrappers often have
names like "has-sidebar", and some web frameworks put a form around the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text no reader sees as a part of the page.
UNSEEN = frozenset("head title script style noscript template iframe object svg canvas".split())
#: Elements that never hold the article's own text.
OTHER_PARTS = frozenset("nav header footer aside button select textarea dialog menu".split())
#: Elements that are never all of an article.
SMALL_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre section".split())
#: The same said by a class, id or role, as one of its words.
OTHER_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|sponsor(ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|contentinfo"
    r"|sidebar|complementary|widget|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|disqus|replies|share|social|related"
    r"|recommended|search)(?![a-z])"
)
#: A start tag ends an open element of these kinds.
SELF_ENDING = {"p": None, "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
SMOOTHING = 1.0
#: The region holds at least this share of the content.
REGION_SHARE = 0.8
#: A named part or form with more than this share of the content is a wrapper; beside an article's text, with more than REGION_SHARE.
WRAPPER_SHARE = 0.5


@dataclass
class Line:
    text: str
    tags: int
    path: tuple[int, ...]  # numbers of the open elements, outermost first
    other: bool


class PageLines(HTMLParser):
    """Collects the lines of one page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.kinds: dict[int, str] = {}
        self.named: set[int] = set()  # forms, and elements with one of OTHER_NAMES
        self._open: list[tuple[str, int, bool]] = []
        self._parts: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text and not any(tag in UNSEEN for tag, _, _ in self._open):
            self.lines.append(Line(text, self._tags, tuple(n for _, n, _ in self._open), bool(self._open) and self._open[-1][2]))
            self._tags = 0

    def _close(self, tags: str) -> None:
        """Close the innermost open element of these kinds, if no table or list stands between."""
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags.split():
                del self._open[k:]
                return
            if self._open[k][0] in ("table", "ul", "ol", "dl", "select"):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self._end_line()
            if any(t == "p" for t, _, _ in self._open):
                self._close("p")
            if SELF_ENDING.get(tag):
                self._close(SELF_ENDING[tag])
        if tag in VOID:
            return
        names = " ".join((value or "").lower() for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        plain = tag in ("html", "body", "main", "article")
        other = tag in OTHER_PARTS or hidden
        number = len(self.kinds)
        self.kinds[number] = tag
        if tag == "form" or (not plain and OTHER_NAMES.search(names)):
            self.named.add(number)
        self._open.append((tag, number, other or (bool(self._open) and self._open[-1][2])))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Weighted means with Gaussian weights; at the edges over what there is."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    whole = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    return whole / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]


def _content(lines: list[Line]) -> list[Line]:
    """The lines of the content clusters."""
    ratios = smoothed(np.array([len(line.text) / max(line.tags, 1) for line in lines]))
    return [line for line, dense in zip(lines, ratios >= ratios.std()) if dense]


def _held(lines: list[Line]) -> dict[int, int]:
    """Characters in each element."""
    held: dict[int, int] = {}
    for line in lines:
        for n in line.path:
            held[n] = held.get(n, 0) + len(line.text)
    return held


def _leave_out_named(page: PageLines) -> None:
    """Mark the lines in named parts and forms, except in those that wrap most of the content."""
    if not any(n in page.named for line in page.lines if not line.other for n in line.path):
        return
    lines = [line for line in page.lines if not line.other]
    content = _content(lines) or lines
    held, total = _held(content), sum(len(line.text) for line in content)
    articles = [line for line in content if any(page.kinds[n] in ("article", "main") for n in line.path)]
    wrappers = set()
    for n in page.named:
        if held.get(n, 0) > WRAPPER_SHARE * total:
            beside = any(n not in line.path for line in articles)
            around = any(page.kinds[k] in ("article", "main") for line in articles if n in line.path for k in line.path[line.path.index(n) :])
            if around or not beside or held[n] > REGION_SHARE * total:
                wrappers.add(n)
    for line in page.lines:
        line.other = line.other or any(n in page.named and n not in wrappers for n in line.path)


def _region(lines: list[Line], kinds: dict[int, str]) -> list[Line]:
    """The lines of the innermost element with most of the content, or of the article or main element that it is in."""
    content = _content(lines) or lines
    held, total = _held(content), sum(len(line.text) for line in content)
    inside = max(([n for n in line.path if held[n] >= REGION_SHARE * total] for line in content), key=len)
    named = [n for kind in ("main", "article") for n in inside if kinds[n] == kind]
    blocks = named or [n for n in inside if kinds[n] not in INLINE and kinds[n] not in SMALL_BLOCKS]
    return [line for line in lines if blocks[-1] in line.path] if blocks else lines


def main_text(html: str | None) -> str:
    """The article's blocks in page order, parted by an empty line; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    _leave_out_named(page)
    own = [line for line in page.lines if not line.other]
    if not own:
        return ""
    region = [line for line in _region(page.lines, page.kinds) if not line.other]
    return "\n\n".join(line.text for line in _region(region or own, page.kinds))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The columns of `pages` but html, with text and n_chars, one row per row. A null html gives an empty text."""
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    pages = pages.select(*others, "html")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*others, "text", "n_chars"],
            )

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema.fields[:-1])
    return pages.mapInArrow(extracted, f"{kinds}text string, n_chars long")


def run_main_text(spark: SparkSession, tables: str) -> DataFrame:
    return extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
