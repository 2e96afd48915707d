"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags.  Each block is
described by its word count and link density, those of its neighbours, and
the elements around it, and a small decision tree says whether it belongs to
the article.  The tree is grown here from the labelled examples below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratingsmith.llm.tables import read_corpus_table

# Comments and elements whose content is never text, up to their end or the page's; controls and drawings, which end
# before the next paragraph or section if their end tag is missing; then any tag; then other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(svg|object|select|button)\b(?:[^>]*[^>/])?>(?:(?!<(?:/?(?:p|div|article|main|section|h[1-6]|ul|ol|table|form)|/?\2)\b).)*</\2\s*>"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br input svg object select option button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
MAIN_TAGS = frozenset("article main".split())
# Words that name an aside, alone or with words for its place or form: "footer" and "site-footer", but not "has-footer".
DISCUSSION = r"comments?|reply|replies|respond|disqus"
HEADER = r"header|masthead"
ASIDE_WORDS = (r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|sidebar|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|"
               r"social|related|newsletter|subscribe|signup|login|popup|modal|footer|toolbar|widgets?")
PLACE_WORDS = (r"site|page|main|global|top|bottom|left|right|primary|secondary|mobile|list|box|bar|area|wrap|wrapper|container|section|block|"
               r"inner|links?|posts|items?|buttons?|icons?|media|slot|unit|form|message|text|\d+")


def _naming(words: str) -> re.Pattern[str]:
    """Matches names with a whole token of ``words`` and words for a place or form."""
    place = rf"(?:{PLACE_WORDS})"
    return re.compile(rf"(?<!\S)(?:{place}[-_]+)*+(?:{words})(?:[-_]+(?:{place}|{words}))*(?!\S)", re.I)


DISCUSSION_NAMES, HEADER_NAMES, ASIDE_NAMES = _naming(DISCUSSION), _naming(HEADER), _naming(f"{ASIDE_WORDS}|{DISCUSSION}")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "in_aside", "in_main", "heading", "paragraph")
# Labelled blocks of typical pages: the features in the order above, then whether the block is main text.
EXAMPLES = (
    # navigation, breadcrumbs and link lists
    (6, 1.0, 0, 0, 4, 1.0, 1, 0, 0, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 0, 0), (3, 1.0, 1, 1.0, 9, 0.1, 0, 0, 0, 0, 0),
    (12, 0.9, 6, 1.0, 40, 0.0, 0, 0, 0, 0, 0), (5, 0.8, 60, 0.0, 4, 1.0, 0, 0, 0, 0, 0), (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0, 0),
    # adverts, notices, sidebars, forms, comments and footers, however long
    (12, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0, 1, 0), (45, 0.0, 60, 0.0, 30, 0.0, 1, 0, 0, 1, 0), (30, 0.1, 45, 0.0, 12, 0.2, 1, 1, 0, 1, 0),
    (8, 0.0, 50, 0.0, 0, 0, 1, 0, 0, 1, 0), (70, 0.0, 80, 0.0, 70, 0.0, 1, 1, 0, 1, 0), (4, 0.0, 90, 0.0, 25, 0.0, 1, 1, 1, 0, 0),
    (3, 0.0, 2, 1.0, 20, 0.0, 1, 0, 1, 0, 0), (120, 0.0, 20, 0.0, 20, 0.0, 1, 0, 0, 1, 0),
    # headings and paragraphs inside an article element, however short
    (9, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1, 0, 1), (60, 0.0, 9, 0.0, 80, 0.0, 0, 1, 0, 1, 1), (4, 0.0, 60, 0.0, 8, 0.0, 0, 1, 0, 1, 1),
    (1, 0.0, 12, 0.0, 1, 0.0, 0, 1, 0, 1, 1), (200, 0.02, 4, 0.0, 90, 0.0, 0, 1, 0, 1, 1), (10, 0.3, 70, 0.0, 70, 0.0, 0, 1, 0, 1, 1),
    (5, 1.0, 50, 0.0, 60, 0.0, 0, 1, 0, 1, 1), (3, 0.0, 0, 0.0, 0, 0.0, 0, 1, 0, 1, 1),
    # list items, table cells and quotations inside an article element
    (4, 0.0, 12, 0.0, 5, 0.0, 0, 1, 0, 0, 1), (1, 0.0, 1, 0.0, 2, 0.0, 0, 1, 0, 0, 1), (30, 0.0, 40, 0.0, 60, 0.0, 0, 1, 0, 0, 1),
    (3, 1.0, 4, 0.0, 3, 1.0, 0, 1, 0, 0, 1), (6, 0.0, 30, 0.0, 3, 1.0, 0, 1, 1, 0, 1), (2, 0.0, 3, 0.0, 2, 0.0, 0, 1, 1, 0, 1),
    (4, 0.0, 30, 0.0, 3, 1.0, 0, 1, 0, 1, 1), (3, 0.0, 8, 0.5, 2, 1.0, 0, 1, 0, 0, 1), (2, 0.0, 9, 0.0, 6, 1.0, 0, 1, 0, 0, 1),
    (2, 0.0, 0, 0.0, 2, 1.0, 0, 1, 0, 1, 1), (4, 0.0, 3, 0.0, 5, 1.0, 0, 1, 0, 0, 1), (3, 0.0, 5, 0.2, 9, 0.6, 0, 1, 0, 1, 1),
    # pages without an article element: prose between prose, and headings above it
    (60, 0.0, 50, 0.0, 40, 0.0, 0, 0, 0, 1, 1), (35, 0.05, 8, 0.0, 70, 0.0, 0, 0, 0, 1, 1), (25, 0.0, 60, 0.0, 3, 0.0, 0, 0, 0, 1, 1),
    (8, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1, 0, 1), (110, 0.1, 0, 0.0, 0, 0.0, 0, 0, 0, 1, 1), (14, 0.0, 55, 0.0, 45, 0.0, 0, 0, 0, 1, 1),
    (18, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1, 1),
    # prose that lies in plain divisions, between line breaks
    (80, 0.0, 2, 1.0, 5, 0.0, 0, 0, 0, 0, 1), (40, 0.1, 60, 0.0, 3, 1.0, 0, 0, 0, 0, 1), (25, 0.0, 9, 0.0, 30, 0.0, 0, 0, 0, 0, 1),
    # short pages without an article element: a heading and short paragraphs
    (4, 0.0, 0, 0.0, 5, 0.0, 0, 0, 1, 0, 1), (5, 0.0, 4, 0.0, 4, 0.0, 0, 0, 0, 1, 1), (3, 0.0, 5, 0.0, 0, 0.0, 0, 0, 0, 1, 1),
    (2, 0.0, 3, 0.0, 1, 1.0, 0, 0, 0, 1, 1), (1, 0.0, 2, 1.0, 6, 0.0, 0, 0, 1, 0, 1),
    (2, 0.0, 1, 1.0, 2, 0.0, 0, 0, 1, 0, 1), (2, 0.0, 0, 0.0, 2, 0.0, 0, 0, 1, 0, 1), (3, 0.0, 2, 0.0, 3, 0.0, 0, 0, 1, 0, 1),
    # stray labels and captions outside any article
    (3, 0.0, 2, 1.0, 4, 0.5, 0, 0, 0, 0, 0), (4, 0.0, 5, 0.0, 3, 0.0, 0, 0, 0, 0, 0), (2, 0.0, 4, 0.0, 2, 1.0, 0, 0, 1, 0, 0),
    (6, 0.0, 3, 0.5, 2, 0.0, 0, 0, 0, 0, 0),
)


@dataclass
class Element:
    """An open element: whether its tag or its names mark an aside, and whether its tag marks main text."""

    tag: str
    aside: bool
    named_aside: bool
    discussion: bool
    main: bool


@dataclass
class Block:
    """One run of text between block-level tags."""

    around: list[Element]
    in_main: bool
    heading: bool
    paragraph: bool
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    @property
    def in_aside(self) -> bool:
        """Known only at the page's end, as an element that turns out to hold the article is no aside by name."""
        return any(x.aside or x.named_aside for x in self.around)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, tolerant of tags that never close."""
    blocks: list[Block] = []
    open_: list[Element] = []
    heading, paragraph, links, at = False, False, 0, 0
    current: Block | None = None

    def add(piece: str) -> None:
        nonlocal current
        if not piece:
            return
        if current is None:
            current = Block(open_.copy(), any(x.main for x in open_), heading, paragraph)
            blocks.append(current)
        current.pieces.append(piece)
        if links:
            current.linked.append(piece)

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "a":
            links = 0 if found[3] else 1
        if not tag or tag in INLINE:
            if tag == "br":
                add(" ")
            continue
        current, links, paragraph = None, 0, tag == "p" and not found[3]
        if tag in ("td", "th", "dt", "dd") and found[3]:
            continue
        if len(tag) == 2 and tag[0] == "h" and tag[1] in "123456":
            heading = not found[3]
        if tag in VOID or tag in ("p", "li"):
            continue
        if found[3]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k].tag == tag:
                    del open_[k:]
                    break
        else:
            names = " ".join("".join(x) for x in NAMES.findall(found[5] or ""))
            main, inside = tag in MAIN_TAGS, any(x.main for x in open_)
            # An article's own header holds its title.
            own_header = tag == "header" and inside
            named = bool(names) and not (main or own_header or tag in ("html", "head", "body")) and bool(
                ASIDE_NAMES.search(names) or not inside and HEADER_NAMES.search(names))
            if main:
                # What holds the article is no aside, whatever its name; but comments are often articles of their own.
                for x in open_:
                    x.named_aside &= x.discussion and tag == "article"
                    # Some sites wrap the whole page in one form.
                    x.aside &= x.tag != "form"
            open_.append(Element(tag, tag in ASIDE_TAGS and not own_header, named, named and bool(DISCUSSION_NAMES.search(names)), main))
    add(page[at:])
    return [b for b in blocks if b.text()]


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    words = np.array([len(b.text().split()) for b in blocks], float)
    links = np.array([len(" ".join(b.linked).split()) for b in blocks], float) / np.maximum(words, 1)
    around = [np.concatenate([[0], x[:-1]]) if first else np.concatenate([x[1:], [0]]) for first in (1, 0) for x in (words, links)]
    return np.column_stack([words, np.minimum(links, 1), *around, *([getattr(b, k) for b in blocks] for k in ("in_aside", "in_main", "heading", "paragraph"))])


@dataclass(frozen=True)
class Node:
    """A test ``feature <= limit``, or a leaf with its answer."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.below.decide(rows[low]), self.above.decide(rows[~low])
        return out


def grow_tree(rows: np.ndarray, answers: np.ndarray, depth: int = 5) -> Node:
    """Split where the Gini impurity falls most, until leaves are pure or ``depth`` is reached."""
    share = answers.mean()
    if depth == 0 or share in (0, 1):
        return Node(bool(share >= 0.5))
    best = (np.inf, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (answers[low], answers[~low]))
            best = min(best, (impurity, feature, limit))
    _, feature, limit = best
    if feature < 0:
        return Node(bool(share >= 0.5))
    low = rows[:, feature] <= limit
    return Node(bool(share >= 0.5), feature, limit, grow_tree(rows[low], answers[low], depth - 1),
                grow_tree(rows[~low], answers[~low], depth - 1))


@cache
def block_classifier() -> Node:
    table = np.array(EXAMPLES, float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The blocks of main text, in page order, with an empty line between them; empty for a null or empty page."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    keep = block_classifier().decide(block_features(blocks))
    return "\n\n".join(b.text() for b, kept in zip(blocks, keep) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page, repeated rows included."""
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(convert, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_corpus_table(spark, data_dir, "pages"))
