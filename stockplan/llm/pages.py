"""Main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its words and link density,
those of the blocks around it, and the elements it stands in, and a decision tree says whether it
belongs to the article. The tree is fitted to a small labelled table, kept here as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.sources.tables import read_table

SILENT = frozenset("script style noscript template svg math iframe object canvas select textarea button title audio video map datalist".split())
"""Elements whose text is never shown as prose."""

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
"""Elements that don't end a text block; all others do."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

FRAME = frozenset("nav footer aside menu dialog".split())
"""Elements that frame the content of a page."""

ARTICLE = frozenset("article main".split())

FRAME_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|subscribe|newsletter|"
    r"signup|login|nav|navbar|navigation|menu\w*|breadcrumbs?|sidebar\w*|footer|masthead|toolbar|pagination|pager|related|recommended|"
    r"share|sharing|social|comments?|commentlist|respond|disqus\w*|replies|widgets?|skiplink)(?![a-z])"
)
"""Words in class, id and role that mark page furniture and reader comments."""

OWN_PROSE = re.compile(r"(?<![a-z])(comments?|commentlist|respond|disqus\w*|replies|cookies?|consent|gdpr|notice|popup|modal|overlay)(?![a-z])")
"""Frame names of parts that can hold more prose than the article, whatever else is in the name."""

WHOLE_NAMES = re.compile(r"ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|related|recommended|newsletter")
"""Names that mean a frame if they stand alone. As a part of a name they may also describe the layout of what is inside."""

LAYOUT_NAMES = re.compile(r"\S*(?<![a-z])(has|with|no|without)-\S*")
"""Names that say what an element's page layout has, not what the element is."""

WRAPPED = 0.8
"""Share of the page's prose above which a form or an element with a frame word in its name is taken for a wrapper around the content."""

ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
}
"""Start tags that end elements left open before them, and the elements within which they do."""

ENDS_NO_PARAGRAPH = INLINE | SILENT | VOID - {"hr"}
PARAGRAPH_WITHIN = {"td", "th", "caption", "button", "object"}


class Block(NamedTuple):
    """Text of a block, its words, the words in links, and whether it stands in a frame or an article."""

    text: str
    words: int
    linked: int
    framed: bool
    article: bool


class Element(NamedTuple):
    """An open element: its tag, whether its text is shown, and its frames; ``article`` counts those around its article."""

    tag: str = ""
    silent: bool = False
    frames: tuple[int, ...] = ()
    article: int | None = None


class _Reader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        self.places: list[Element] = []  # where each block stands
        self.certain: list[bool] = []  # of each frame: whether it can't be a wrapper around the content
        self.text: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            place = self.open[-1]
            self.blocks.append(Block(" ".join(words), len(words), min(self.linked, len(words)), bool(place.frames), place.article is not None))
            self.places.append(place)
        self.text, self.linked = [], 0

    def close_from(self, at: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.open[at:])
        del self.open[at:]

    def end_open(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``tags`` that the innermost of ``within`` holds."""
        first = max((i for i, e in enumerate(self.open) if e.tag in within), default=0)
        at = next((i for i in range(first, len(self.open)) if self.open[i].tag in tags), None)
        if at is not None:
            self.close_from(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag not in ENDS_NO_PARAGRAPH:
            self.end_open({"p"}, PARAGRAPH_WITHIN)
        if tag in ENDED_BY:
            self.end_open(*ENDED_BY[tag])
        if tag in VOID:
            return
        if tag == "a" and self.links:
            self.handle_endtag("a")
        _, silent, frames, article = self.open[-1]
        names = LAYOUT_NAMES.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower())
        hidden = any(k == "hidden" or (k == "style" and v and re.search(r"display\s*:\s*none", v)) for k, v in attrs)
        headed = article is None and (tag == "header" or re.search(r"(?<![a-z])header(?![a-z])", names))  # an article may have its own
        whole = any(WHOLE_NAMES.fullmatch(name) and (name != "header" or article is None) for name in names.split())
        certain = bool(tag in FRAME or whole or (headed and tag == "header") or OWN_PROSE.search(names))
        if tag in ARTICLE and article is None:
            article = len(frames)
        if tag not in ("html", "body") and (certain or headed or tag == "form" or FRAME_NAMES.search(names)):
            frames = (*frames, len(self.certain))
            self.certain.append(certain)
        self.open.append(Element(tag, silent or tag in SILENT or hidden, frames, article))
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close_from(at)
                return
            if tag in INLINE and self.open[at].tag not in INLINE:  # a stray tag ends no block around it
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())

    def framed_blocks(self) -> list[Block]:
        """The blocks, framed only by what frames them and not the page's content.

        What may be a wrapper is no frame if it holds nearly all prose outside the certain frames. If every article
        still stands in a frame, what is around the articles is none either.
        """
        held, total = [0] * len(self.certain), 0
        for block, place in zip(self.blocks, self.places, strict=True):
            if not any(self.certain[f] for f in place.frames[place.article or 0 :]):
                total += block.words - block.linked
                for frame in place.frames:
                    held[frame] += block.words - block.linked
        real = [certain or words <= WRAPPED * total for certain, words in zip(self.certain, held, strict=True)]
        wrapped = all(any(real[f] for f in p.frames[: p.article]) for p in self.places if p.article is not None)
        return [
            block._replace(framed=any(real[f] for f in place.frames[(place.article or 0) if wrapped else 0 :]))
            for block, place in zip(self.blocks, self.places, strict=True)
        ]


def read_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in page order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.framed_blocks()


LABELLED = """
1/1- 1/1- 2/2- 1/1- 8+ 45/2+ 30+ 3+ 60/1+ 2/2- 3/3- 2/2-
2/2- 1/1- 3/3- 5+ 3+ 38+ 2+ 52/4+ 25+ 4/4- 6/6- 5/5- 4-
7+ 40+ 2/2-
4+ 90+ 12/12- 9/9- 11/10-
6+ 14+ 22+ 1+ 17+ 9+ 31+ 3/3- 1/1-
3/3- 4/4- 2- 3/3- 2/2- 2- 1/1- 3/3- 4-
1/1- 1/1- 1/1- 1/1- 28+ 1/1- 1/1- 3-
120+
1- 2/2- 2/2- 9+ 70/6+ 4+ 12+ 8+ 11+ 44+ 5/5- 3- 4/4- 4/4- 4/4- 6-
5+ 33/3+ 48/2+ 6/5- 41+ 29/2+ 7/7- 8/8- 7/7-
2/2- 3/3- 10+ 4+ 18+ 20/5+ 16+ 24+ 2/2- 14/9- 2/2-
6+ 55+ 4+ 10/1+ 12/1+ 9+ 47+ 1/1- 1/1- 5- 1/1-
12+ 3/3- 80+ 65+ 2+ 2/2-
3/3- 8/8- 7/6- 9/9- 8/7- 6/6- 2/2-
1/1- 5+ 26+ 2+ 3/3- 2/2-
5+ 21+ 1+ 15/12- 13/13- 2/2-
7+ 40+ 25+
5+ 60+ 12+ 33+
1/1- 2/2- 3/3- 6+ 50+ 20+
4+ 28+ 9+ 3+
2/2- 8+ 45/3+ 70/2+
9+ 35+ 6+
1/1- 2/2- 1/1- 1+ 40+ 25+
3/3- 1/1- 2+ 33+ 20+ 1/1- 1/1-
2/2- 2/2- 3+ 50+ 12+ 2/2-
1/1- 4+ 19+ 60+ 3/3- 1- 2/2- 3/3-
7/7- 60+ 40+ 2/2-
1/1- 9/9- 35+ 20+ 8+
6/6- 5+ 70+ 8/8- 30+ 25+
8/8- 7/7- 5/5- 12+ 45+ 30+
5/5- 18+ 22+ 6/6- 50+ 9/9- 26+
1/1- 1/1- 5+ 18+ 24+ 15+
[ 4+ 50+ 22+ ]
6- [ 3+ 1+ 2+ 35+ ]
2/2- 30- [ 5+ 60+ 45/4+ 1+ 30+ 2+ 3/3+ 40+ 25+ 12/11+ ] 20- 3/3-
9- 2- 70- [ 8+ 60+ 2+ ] 40- 12- 1/1- 25-
[ 1+ 1+ 2+ 1/1+ 50+ 14/14+ 6+ ] 55/3- 8/8- 60-
2/2- 1/1- [ 30+ ] 4- 33/5-
"""
"""Made-up pages without their frames, block by block, and whether each block belongs to the main text (+) or not (-).

A block is written as its words, and after a slash those in links. Brackets stand around an article element.
"""


def describe(sizes: list[tuple[int, int]], within: list[bool]) -> np.ndarray:
    """Features of blocks in page order: place, then words and link density of each block, the one before and the one after.

    The place is 2 within an article element, 0 outside it, and 1 on pages that have none.
    """
    place = [2.0 * inside for inside in within] if any(within) else [1.0] * len(within)
    density = np.array([(0, 0.0), *((words, linked / words) for words, linked in sizes), (0, 0.0)])
    return np.column_stack([place, density[1:-1], density[:-2], density[2:]])


class Split(NamedTuple):
    """A tree node: rows with ``feature`` up to ``most`` go to ``low``, the others to ``high``."""

    feature: int
    most: float
    low: Split | bool
    high: Split | bool


def fit_tree(features: np.ndarray, main: np.ndarray, depth: int = 6) -> Split | bool:
    """Decision tree by Gini impurity; ties go to the first feature and the lowest bound."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() > 0.5)
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for most in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= most
            impurity = sum(part.sum() * (1 - part.mean()) for part in (main[low], main[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, float(most))
    if best is None:
        return bool(main.mean() > 0.5)
    low = features[:, best[1]] <= best[2]
    return Split(best[1], best[2], fit_tree(features[low], main[low], depth - 1), fit_tree(features[~low], main[~low], depth - 1))


def learn(labelled: str = LABELLED) -> Split | bool:
    """Tree for labelled pages in text form."""
    features, main = [], []
    for page in labelled.strip().split("\n"):
        sizes, within, inside = [], [], False
        for block in page.split():
            if block in "[]":
                inside = block == "["
                continue
            words, _, linked = block[:-1].partition("/")
            sizes.append((int(words), int(linked or 0)))
            within.append(inside)
            main.append(block[-1] == "+")
        features.append(describe(sizes, within))
    return fit_tree(np.concatenate(features), np.array(main))


def is_main(features: np.ndarray, tree: Split | bool) -> bool:
    """Whether the tree takes a block into the main text."""
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.most else tree.high
    return tree


def main_text(html: str | None, tree: Split | bool) -> str:
    """Main text of a page, its blocks joined by one space; empty if there is none.

    Frames go first. Of what remains, the tree decides by the words and links of each block and its neighbours.
    """
    blocks = [b for b in read_blocks(html) if not b.framed]
    if not blocks:
        return ""
    features = describe([(b.words, b.linked) for b in blocks], [b.article for b in blocks])
    return " ".join(b.text for b, row in zip(blocks, features.tolist()) if is_main(row, tree))


def extracted(html: str) -> Column:
    """Main text of a column of pages. Null and empty pages give an empty text."""
    tree = learn()

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, tree) for page in batch], dtype=object)

    return read(F.col(html))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
