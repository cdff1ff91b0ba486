"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags.  A block is described
by its number of words, the share of them in links, the same figures of its
neighbours, and whether it lies in the page's article, outside it, or in a part
that is named as something else.  A decision tree trained on a small labelled table tells
main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.llm.page_examples import WRITTEN_PAGES, composed_pages
from reportforge.llm.words import text_or_empty

# Elements whose content is never page text.
_SILENT = "script|style|title|template|textarea|iframe"
# The same, but only up to their own closing tag: without one, just the tag is left out.
_SILENT_IF_CLOSED = "noscript|select|button|svg|object"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<(?!svg\b[^>]*/>)({_SILENT_IF_CLOSED})\b[^>]*+>(?:[^<]++|<(?!/?\2\b))*+</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr br td th input label noscript select button svg object".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that name a part other than the main text.
_OTHER_TAGS = frozenset("nav footer aside form dialog menu".split())
_OTHER_NAMES = frozenset(
    "nav navigation menu footer sidebar aside ad ads advert advertisement adverts sponsored promo banner cookie cookies "
    "consent notice comment comments reply replies form newsletter subscribe signup share social related breadcrumb "
    "breadcrumbs popup modal widget pagination disclaimer".split()
)
# Words after such a name that only say what shape or place the part has, as in "comment-list".
_SHAPE_NAMES = frozenset(
    "area articles bar block bottom box button buttons col column container content group holder icons inner item items "
    "left link links list main media outer panel posts right row section site slot stories text this top unit us wrap "
    "wrapper".split()
)
# Parts that are never a mere frame around the main text, and names of parts that may be longer than it.
_FIXED_TAGS = frozenset("nav footer aside dialog menu".split())
_TALK_NAMES = frozenset("comment comments reply replies".split())
# Words of running text outside all named parts from which on a page has its main text there.
_RUNNING_WORDS = 20
# An article counts as the page's main one unless so many times its words run outside it.
TEASER_SHARE = 3
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


TREE_DEPTH = 7


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    links: float
    other: bool
    article: bool
    # 0 in a part named as something else or outside the page's article, 2 inside it, 1 if the page has none.
    place: int = 1


@dataclass
class Part:
    """An element whose tag or name says that it isn't main text, with the words in it."""

    parent: int
    tag: str
    talk: bool
    words: int = 0
    article_words: int = 0


def _names(attributes: str) -> set[str]:
    """What the class, id and role call an element: ``comment`` for ``comment-list``, ``history`` for ``social-history``."""
    names = set()
    for found in _NAMED.finditer(attributes):
        for name in "".join(filter(None, found.groups())).split():
            words = [w for w in re.split(r"[^a-z]+", _CAPITAL.sub("-", name).lower()) if len(w) > 1]
            while len(words) > 1 and words[-1] in _SHAPE_NAMES:
                words.pop()
            names.update(words[-1:])
    return names


def _is_other(tag: str, names: set[str], in_article: bool) -> bool:
    if tag in ("html", "body"):  # their names describe the whole page
        return False
    if tag in _OTHER_TAGS or (tag == "header" and not in_article):
        return True
    return not names.isdisjoint(_OTHER_NAMES) or ("header" in names and not in_article)


def _other_parts(parts: list[Part], blocks: list[Block], places: list[tuple[int, int | None]]) -> list[bool]:
    """Which parts are other than main text, and not just a frame around the article or most of the page.

    ``places`` has for each block its innermost part, and that of the article it is in.
    """
    free = 0.0
    for block, (part, article_part) in zip(blocks, places, strict=True):
        if part < 0:
            free += block.words * (1 - block.links)
        else:
            parts[part].words += block.words
            parts[part].article_words += block.words * (part == article_part)
    for part in reversed(parts):
        if part.parent >= 0:
            parts[part.parent].words += part.words
            parts[part.parent].article_words += part.article_words
    total = sum(b.words for b in blocks)
    other: list[bool] = []
    for part in parts:
        frame = part.article_words > free and not part.talk
        if free < _RUNNING_WORDS:
            frame = frame or part.article_words > 0 or 2 * part.words > total
        other.append(part.tag in _FIXED_TAGS or not frame or (part.parent >= 0 and other[part.parent]))
    return other


def page_blocks(page: str) -> list[Block]:
    """Cut a page into blocks, with character references decoded and white space collapsed."""
    blocks: list[Block] = []
    parts: list[Part] = []
    places: list[tuple[int, int | None]] = []
    # Open block-level elements: name, innermost part, and the innermost part around the article if inside one.
    open_tags: list[tuple[str, int, int | None]] = [("", -1, None)]
    plain: list[str] = []
    linked: list[str] = []
    in_link = False

    def close_block() -> None:
        words = html.unescape("".join(plain)).split()
        if words:
            in_links = len(html.unescape(" ".join(linked)).split())
            _, part, article = open_tags[-1]
            blocks.append(Block(" ".join(words), len(words), min(1.0, in_links / len(words)), False, article is not None))
            places.append((part, article))
        plain.clear()
        linked.clear()

    def add(text: str) -> None:
        plain.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            add(page[at : mark.start()])
        at = mark.end()
        tag = (mark[4] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not mark[3]
            if tag in ("br", "td", "th"):
                plain.append(" ")
            continue
        close_block()
        if tag in _VOID:
            continue
        if not mark[3]:
            if open_tags[-1][0] == "p":  # a paragraph ends where the next block starts
                open_tags.pop()
            _, part, article = open_tags[-1]
            names = _names(mark[5])
            if _is_other(tag, names, article is not None):
                parts.append(Part(part, tag, not names.isdisjoint(_TALK_NAMES)))
                part = len(parts) - 1
            elif tag in ("article", "main"):
                article = part
            if article is None and tag in ("article", "main"):
                article = -2  # the element is itself a named part
            open_tags.append((tag, part, article))
        elif any(name == tag for name, *_ in open_tags):
            while open_tags.pop()[0] != tag:
                pass
    add(page[at:])
    close_block()
    other = _other_parts(parts, blocks, places)
    for block, (part, _) in zip(blocks, places, strict=True):
        block.other = part >= 0 and other[part]
    # A short article beside much more running text is a teaser, and the text is elsewhere.
    running = [(b.article, b.words if b.article else b.words * (1 - b.links)) for b in blocks if not b.other]
    inside = sum(words for article, words in running if article)
    has_article = inside > 0 and TEASER_SHARE * inside >= sum(words for article, words in running if not article)
    for block in blocks:
        block.place = 0 if block.other or (has_article and not block.article) else 1 + block.article
    return blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Words, link density, the same of both neighbours, and where the block lies."""
    sizes = [(0.0, 0.0), *((float(b.words), b.links) for b in blocks), (0.0, 0.0)]
    return [
        (*sizes[i + 1], *sizes[i], *sizes[i + 2], float(b.place)) for i, b in enumerate(blocks)
    ]


def train_tree(spark: SparkSession) -> tuple:
    """Fit the decision tree to the labelled blocks.

    Returns nested ``(feature, threshold, left, right)`` tuples with 1.0 for main
    text and 0.0 for other text at the leaves.
    """
    rows = []
    for page in (*WRITTEN_PAGES, *composed_pages()):
        blocks = page_blocks(page)
        for block in blocks:
            block.words -= 1  # the label
        rows += [
            (float(b.text[0] == "+"), Vectors.dense(f)) for b, f in zip(blocks, block_features(blocks), strict=True)
        ]
    table = spark.createDataFrame(rows, ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=TREE_DEPTH, minInstancesPerNode=3, seed=1).fit(table.coalesce(1))

    def read(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def is_main_text(tree: tuple | float, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree == 1.0


def main_text(page: str, tree: tuple | float) -> str:
    """The main-text blocks of ``page`` in order, joined by empty lines."""
    blocks = page_blocks(page)
    kept = [b.text for b, f in zip(blocks, block_features(blocks), strict=True) if is_main_text(tree, f)]
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``.

    A null page is empty, and a page without main text gives an empty string.
    Broken markup is read as far as it goes.  Repeated rows are kept, other
    columns are ignored and an empty table gives an empty result.
    """
    tree = train_tree(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            texts = [main_text(page.as_py(), tree) for page in given.column(2)]
            yield pa.record_batch([given.column(0), given.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    extracted = chosen.mapInArrow(extract, "page_id bigint, url string, text string")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
