"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block elements. Each block has a word count, a link density and the
place it stands in, and knows the same of its neighbours. A decision tree, trained on a small
labelled table of blocks, tells content from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

# Elements whose text is never read, and those that start a new block.
SKIPPED = "script style title noscript template svg iframe object select textarea button".split()
BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NOT_CLOSED = frozenset(("hr", "br"))
# Elements, roles and words of class names or ids that mark what surrounds an article.
SIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices"
    " notification pager pagination popup promo promoted promotion recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# What holds articles other than the page's own.
OTHERS_TAGS = frozenset("aside dialog footer menu nav".split())
OTHERS_NAMES = frozenset("comment comments disqus promoted recommended related replies reply sponsored".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({'|'.join(SKIPPED)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OPEN, ARTICLE, SIDE = 0, 1, 2


@dataclass(eq=False)
class Element:
    """An open or closed block element; ``holds`` tells whether the page's article is in it."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    others: bool = False
    holds: bool = False
    place: int = OPEN


@dataclass
class Block:
    """Text between two block borders: where it stands, its words, and how many of them are links."""

    element: Element
    place: int = OPEN
    text: str = ""
    words: int = 0
    linked: int = 0
    parts: list[str] = field(default_factory=list)


# Labelled blocks of made-up pages: place, words, linked words, and 1 for content.
LABELLED_PAGES = (
    ((2, 9, 9, 0), (2, 6, 0, 0), (1, 11, 0, 1), (1, 64, 2, 1), (1, 3, 0, 1), (1, 120, 5, 1), (1, 1, 0, 1), (2, 14, 1, 0)),
    ((2, 30, 0, 0), (1, 8, 0, 1), (1, 2, 0, 1), (1, 35, 0, 1), (1, 12, 12, 0), (1, 40, 3, 1), (2, 80, 4, 0), (2, 25, 0, 0)),
    ((0, 1, 1, 0), (0, 1, 1, 0), (0, 2, 2, 0), (0, 7, 0, 1), (0, 55, 1, 1), (0, 90, 4, 1), (0, 41, 0, 1), (0, 6, 4, 0)),
    ((0, 3, 3, 0), (0, 4, 4, 0), (0, 30, 0, 1), (0, 5, 0, 1), (0, 70, 6, 1), (0, 22, 0, 1), (0, 3, 3, 0), (0, 5, 5, 0)),
    ((0, 2, 0, 0), (0, 3, 3, 0), (0, 25, 21, 0), (0, 48, 2, 1), (0, 4, 0, 1), (0, 33, 0, 1), (0, 18, 16, 0), (0, 4, 0, 0)),
    ((2, 1, 0, 0), (1, 1, 0, 1), (1, 4, 0, 1), (1, 2, 0, 1), (2, 3, 3, 0), (2, 60, 0, 0), (2, 110, 2, 0), (2, 2, 0, 0)),
    ((0, 5, 5, 0), (0, 3, 0, 0), (0, 6, 6, 0), (0, 8, 8, 0), (0, 16, 0, 1), (0, 140, 8, 1), (0, 9, 0, 1), (0, 45, 1, 1)),
    ((1, 6, 0, 1), (1, 9, 1, 1), (1, 5, 5, 0), (1, 7, 7, 0), (1, 20, 2, 1), (1, 15, 6, 1), (2, 12, 12, 0), (2, 40, 9, 0)),
    # Without an element for the article: headings, short paragraphs and lists between menus.
    ((0, 1, 1, 0), (0, 2, 2, 0), (0, 1, 1, 0), (0, 3, 0, 1), (0, 9, 0, 1), (0, 2, 0, 1), (0, 60, 1, 1), (0, 3, 3, 0)),
    ((0, 4, 4, 0), (0, 5, 0, 1), (0, 2, 0, 1), (0, 3, 0, 1), (0, 2, 0, 1), (0, 1, 0, 1), (0, 30, 0, 1), (0, 2, 0, 1)),
    ((0, 6, 0, 1), (0, 4, 0, 1), (0, 1, 0, 1), (0, 12, 8, 1), (0, 25, 2, 1), (0, 2, 2, 0), (0, 2, 2, 0), (0, 1, 1, 0)),
    ((0, 4, 0, 1), (0, 12, 0, 1), (0, 2, 0, 1), (0, 7, 0, 1), (0, 3, 3, 0), (0, 8, 8, 0), (0, 3, 0, 0), (0, 5, 5, 0)),
    # Sentences of an article that are mostly links.
    ((1, 5, 0, 1), (1, 10, 8, 1), (1, 30, 1, 1), (1, 6, 5, 1), (1, 8, 7, 1), (1, 12, 11, 1), (1, 4, 4, 0), (1, 3, 3, 0)),
    ((0, 2, 2, 0), (1, 42, 0, 1), (1, 10, 8, 1), (0, 2, 2, 0), (0, 5, 5, 0), (1, 3, 0, 1), (1, 9, 8, 1), (0, 4, 4, 0)),
    ((0, 3, 3, 0), (1, 12, 0, 1), (1, 11, 10, 1), (1, 70, 2, 1), (0, 6, 6, 0), (0, 40, 0, 1), (0, 12, 8, 1), (0, 45, 0, 1)),
    ((0, 1, 1, 0), (1, 6, 0, 1), (0, 1, 1, 0), (0, 1, 1, 0), (1, 90, 1, 1), (0, 9, 9, 0), (0, 25, 1, 1), (0, 30, 24, 0)),
    ((0, 2, 2, 0), (0, 30, 0, 1), (0, 1, 0, 1), (0, 1, 0, 1), (0, 2, 2, 0), (0, 1, 0, 1), (0, 2, 0, 1), (0, 3, 3, 0)),
    ((0, 1, 1, 0), (0, 2, 0, 1), (0, 2, 0, 1), (0, 2, 2, 0), (0, 80, 0, 1), (0, 2, 0, 1), (0, 4, 4, 0), (0, 2, 2, 0)),
    # Labels between links.
    ((0, 5, 5, 0), (0, 3, 0, 0), (0, 5, 5, 0), (0, 2, 0, 0), (0, 9, 9, 0), (0, 1, 0, 0), (0, 4, 4, 0), (0, 4, 0, 0), (0, 7, 7, 0)),
)


def text_blocks(html: str) -> list[Block]:
    """The page's blocks that have text, in page order."""
    root = Element("")
    blocks, open_tags, elements, links = [Block(root)], [root], [], 0

    def add(text: str) -> None:
        if text:
            block = blocks[-1]
            block.parts.append(text)
            if links:
                block.linked += len(unescape(text).split())

    at = 0
    for markup in _MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        closing, tag, attributes = markup[2], (markup[3] or "").lower(), markup[4]
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCK_TAGS:
            if closing:
                if any(element.tag == tag for element in open_tags):
                    while open_tags.pop().tag != tag:
                        pass
            else:
                if open_tags[-1].tag == "p" or open_tags[-1].tag == tag in ("li", "dt", "dd", "td", "th", "tr"):
                    open_tags.pop()
                if tag not in NOT_CLOSED:
                    around = open_tags[-1]
                    element = Element(tag, attributes, around, around.others or _has_others(tag, attributes))
                    elements.append(element)
                    open_tags.append(element)
                    if tag in ("article", "main") and not element.others:
                        while around and not around.holds:
                            around.holds, around = True, around.parent
            links = 0
            blocks.append(Block(open_tags[-1]))
    add(html[at:])
    for element in elements:  # each after the one around it
        element.place = _place(element.tag, element.attributes, element.parent.place, element.holds)
    for block in blocks:
        block.place = block.element.place
        words = unescape("".join(block.parts)).split()
        block.text, block.words = " ".join(words), len(words)
    return [b for b in blocks if b.words]


@lru_cache(10_000)
def _marks(attributes: str) -> tuple[frozenset[str], frozenset[str], bool]:
    """The words of an element's class and id, its roles, and whether it is hidden."""
    names, roles, hidden = set(), set(), False
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key in ("class", "id"):
            names.update(part.lower() for part in _NAME_PART.findall(value))
        elif key == "role":
            roles.update(value.lower().split())
        else:
            hidden |= key == "hidden" or "display:none" in value.replace(" ", "").lower()
    return frozenset(names), frozenset(roles), hidden


@lru_cache(10_000)
def _has_others(tag: str, attributes: str) -> bool:
    """Whether articles in this element aren't the page's own."""
    if tag in ("body", "html", "main"):
        return False
    names, roles, hidden = _marks(attributes)
    return hidden or tag in OTHERS_TAGS or "complementary" in roles or bool(names & OTHERS_NAMES)


@lru_cache(10_000)
def _place(tag: str, attributes: str, around: int, holds: bool) -> int:
    """Where an element's text stands: in the article, beside it, or not known.

    What holds the page's article is no surroundings, whatever its name.
    """
    if around == SIDE or tag in ("body", "html"):
        return around
    names, roles, hidden = _marks(attributes)
    side_names, side_tag = names & SIDE_NAMES, tag in SIDE_TAGS
    if around == ARTICLE:  # an article's own header holds its title
        side_names, side_tag = side_names - {"header"}, side_tag and tag != "header"
    if tag == "article":  # its other names tell of the page's layout
        side_names = side_names & OTHERS_NAMES
    if not holds and (hidden or side_tag or roles & SIDE_ROLES or side_names and not (tag == "main")):
        return SIDE
    return ARTICLE if tag in ("article", "main") or "main" in roles else around


def block_features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Place, words and link density of each block (place, words, linked) and of its neighbours."""
    own = np.array([(place, words, linked / max(words, 1)) for place, words, linked in blocks], float).reshape(-1, 3)
    edge = np.zeros((1, 3))
    around = np.vstack([edge, own, edge])
    return np.hstack([own, around[:-2, 1:], around[2:, 1:]])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree of (column, border, below, above) nodes by the least Gini impurity."""
    share = labels.mean()
    best = (2 * share * (1 - share) * len(labels) - 1e-9, None, None)
    for column in range(features.shape[1]) if depth else ():
        values = np.unique(features[:, column])
        for border in (values[1:] + values[:-1]) / 2:
            below = features[:, column] < border
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            if impurity < best[0]:
                best = (impurity, column, float(border))
    _, column, border = best
    if column is None:
        return int(share >= 0.5)
    below = features[:, column] < border
    return column, border, grow_tree(features[below], labels[below], depth - 1), grow_tree(features[~below], labels[~below], depth - 1)


def classify(tree: tuple | int, row: list[float]) -> int:
    while not isinstance(tree, int):
        column, border, below, above = tree
        tree = below if row[column] < border else above
    return tree


def trained_tree() -> tuple | int:
    """The tree of the labelled pages."""
    features = np.vstack([block_features([block[:3] for block in page]) for page in LABELLED_PAGES])
    return grow_tree(features, np.array([block[3] for page in LABELLED_PAGES for block in page]))


def main_text(html: str, tree: tuple | int) -> str:
    """The content blocks of a page, joined by spaces."""
    blocks = text_blocks(html)
    rows = block_features([(b.place, b.words, b.linked) for b in blocks]).tolist()
    return " ".join(b.text for b, row in zip(blocks, rows, strict=True) if classify(tree, row))


def main_text_column(html: Column) -> Column:
    """The main text of a column of pages; null pages give the empty text."""
    tree = trained_tree()

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, tree) for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, its main ``text`` and the text's length ``n_chars``."""
    found = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return found.select("*", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each stored web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
