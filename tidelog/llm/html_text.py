"""Main text of web pages by tag-path ratios.

Text blocks that share a tag path usually play the same part in a page. Per
path, the length and punctuation of its text are aggregated, weighed by what
links, forms and the names of elements say; the scores are smoothed along the
page, fused and thresholded. The blocks that pass are the article, with lower
ones such as headings from the part of the page that holds most of them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# Elements without text for readers.
SKIPPED = frozenset("applet audio button canvas datalist head iframe map math noscript object select script style svg template textarea video".split())
# Elements whose text is seldom part of an article.
DOUBTFUL = frozenset("aside dialog footer form menu nav".split())
# Words in a class, id or role that name menus, adverts, notices, comments and the like.
DOUBTFUL_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer discussion disqus footer hidden masthead menu menubar modal nav navbar navigation newsletter notice notices pagination pager "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription teaser toolbar widget widgets".split()
)
ARTICLE = frozenset(("article", "main"))
# What the score of a doubtful block, or of one that is all links, is multiplied by.
DOUBT = 0.1
# So much of a page's text may lie in blocks with lower values than the usual one.
USUAL = 0.25
# The part of the page around so much of the passing text is the article's, and lower smoothed scores pass there.
REGION_SHARE = 0.6
REGION_EASE = 3
# An open element of the first kind ends where one of the second kind starts, or at the end of its parent.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": frozenset(("td", "th", "tr")),
    "th": frozenset(("td", "th", "tr")),
    "tr": frozenset(("tr",)),
    "option": frozenset(("option",)),
    "h1": frozenset("article h1 h2 h3 p section".split()),
}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।؟،]")


class Element:
    """An element of a page; what its ancestors say is noted when it opens, so that nothing climbs up from each block."""

    def __init__(self, tag: str, parent: Element | None, doubtful: bool, path: int):
        self.tag, self.parent, self.doubtful, self.path = tag, parent, doubtful, path
        self.skipped = tag in SKIPPED or parent is not None and parent.skipped
        self.linked = tag == "a" or parent is not None and parent.linked
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        # The innermost element that is no part of a line.
        self.block: Element = parent.block if tag in INLINE else self
        # Characters of text inside, and those in blocks that pass.
        self.size = self.passing = 0


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0


class _Blocks(HTMLParser):
    """Splits a page into text blocks, tolerating unclosed and stray tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, False, 0)
        # In page order, so parents come before their children.
        self.elements = [self.open]
        self.paths: dict[tuple[int, str], int] = {}
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def _doubts(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in DOUBTFUL or tag == "header" and not self.open.in_article:
            return True
        if tag in ("html", "body") or tag in ARTICLE and not attributes:
            return False
        for name, value in attributes:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or "", re.I):
                return True
            if name in ("class", "id", "role"):
                for one in (value or "").lower().split():
                    words = re.split(r"[-_]+", one)
                    if DOUBTFUL_NAMES.intersection(words) and words[0] not in ("has", "with", "no"):
                        return True
        return False

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies around it."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        at, closed = self.open, [self.open.tag]
        while at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
            closed.append(at.tag)
        self.open_tags.subtract(closed)
        self.open = at.parent

    def handle_starttag(self, tag, attributes):
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self.block = None
            ended = frozenset(open_tag for open_tag, starts in CLOSED_BY.items() if tag in starts)
            if ended:
                self._close(ended, frozenset("article aside body div dl form main nav ol section table ul".split()) - ended)
        if tag == "hr":
            return
        path = self.paths.setdefault((self.open.path, tag), len(self.paths) + 1)
        self.open = Element(tag, self.open, self._doubts(tag, attributes), path)
        self.elements.append(self.open)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block = None
        self._close(frozenset((tag,)), frozenset() if tag not in INLINE else frozenset(("body", "div", "li", "p", "td")))

    def handle_data(self, data):
        if self.open.skipped:
            return
        if self.block is None:
            self.block = Block(self.open.block)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.open.linked:
            self.block.linked += len("".join(data.split()))


def content_scores(paths: list[int], texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block, text length and punctuation of its whole tag path per block, weighed and fused: as it is, and smoothed along the page.

    Values above those of most text count alike, so that one very long block does not dwarf an article. Doubtful blocks are smoothed among themselves, so that they neither gain from the article nor part it.
    """
    _, group = np.unique(paths, return_inverse=True)
    blocks = np.bincount(group)
    order = np.argsort(weights <= DOUBT, kind="stable")
    mass = weights * [len(x) for x in texts]
    own, fused = np.ones(len(texts)), np.ones(len(texts))
    for values in ([len(x) for x in texts], [1 + len(PUNCTUATION.findall(x)) for x in texts]):
        ratio = ((np.bincount(group, values) / blocks)[group] * weights)[order]
        rising = np.argsort(ratio, kind="stable")
        sums = np.cumsum(mass[order][rising])
        ratio = np.minimum(ratio, ratio[rising][np.searchsorted(sums, USUAL * sums[-1])])
        own[order] *= ratio / ratio.max()
        near = np.convolve(np.pad(ratio, 1, mode="edge"), (0.25, 0.5, 0.25), mode="valid")
        fused[order] *= near / near.max()
    return np.sqrt(own) * weights / weights.max(), np.sqrt(fused) * weights / weights.max()


def _trusted_elements(elements: list[Element]) -> set[Element]:
    """Elements that are no doubt part of the article: around most of the page's text, or around its main element."""
    trusted = {x for x in elements if 2 * x.size > elements[0].size}
    named = [x for x in elements if x.size and x.tag in ARTICLE and (x.tag == "main" or not x.doubtful)]
    at = max(named, key=lambda x: (x.tag == "main", x.size), default=None)
    while at is not None:
        trusted.add(at)
        at = at.parent
    return trusted


def _region(elements: list[Element]) -> Element:
    """The innermost element around most of the passing text, or the article element that it belongs to."""
    # More than half of the text lies in one element of each level at most, so these form a chain.
    shared = [x for x in elements if x.passing >= REGION_SHARE * elements[0].passing]
    while len(shared) > 1 and shared[-1].tag in CLOSED_BY:
        shared.pop()
    return next((x for x in shared if x.tag in ARTICLE), shared[-1])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line ends.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, unless such an element holds most of the page's
    text or its main element. Character references are decoded, and white space
    inside a block becomes one space. Null and empty pages have no text.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = []
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    if not blocks:
        return ""
    elements = parser.elements
    for block in blocks:
        block.element.size += len(block.text)
    for element in elements[:0:-1]:
        element.parent.size += element.size
    trusted, doubted = _trusted_elements(elements), set()
    for element in elements:
        if element.parent in doubted or element.doubtful and element not in trusted:
            doubted.add(element)
    doubtful = np.array([block.element in doubted for block in blocks])
    linked = np.array([min(1.0, block.linked / len(block.text.replace(" ", ""))) for block in blocks])
    weights = np.where(doubtful, DOUBT, 1 - (1 - DOUBT) * linked)
    own, smoothed = content_scores([block.element.path for block in blocks], [block.text for block in blocks], weights)
    limit = smoothed.std()
    for block, score in zip(blocks, own):
        if score >= limit:
            block.element.passing += len(block.text)
    for element in elements[:0:-1]:
        element.parent.passing += element.passing
    near = {_region(elements)}
    for element in elements:
        if element.parent in near:
            near.add(element)
    return "\n".join(block.text for block, score, eased in zip(blocks, own, smoothed) if score >= limit or block.element in near and eased >= limit / REGION_EASE)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page; a column of that name is replaced."""

    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", F.pandas_udf(run, "string")(F.coalesce(html_column, F.lit(""))))
