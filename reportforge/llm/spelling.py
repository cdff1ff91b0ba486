"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit takes at most one letter away and adds at most one, so the
letter counts of near words differ by two at most.  Words are points in the space
of letter counts, and k-d trees over these points answer which words are close
enough; only for these is the order of the letters compared.

There is a tree for each word length, searched by the words of that length and of
the length below.  The upper part of a large tree deals the words into cells, one
to a group of Spark's, and copies a word to each cell that its edits can reach.
Every cell grows the lower part of its tree.  Planes fitted to a sample only
decide how even the cells are; no pair of near words is missed.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportforge.llm.words import stored, text_or_empty

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
# How much more frequent a word must be than its variant.
FORM_RATIO = 10
# Words of one length that a group holds before the tree is dealt out, and those that its upper planes are fitted to.
CELL_WORDS = 20_000
SAMPLE_WORDS = 4_000
# Words in a leaf, whose letters are compared without further splits.
LEAF_WORDS = 64

# Letters are counted in classes by the last five bits of their code point, which keeps a-z apart.
CLASSES = 32
MOST_COUNTED = 100


@dataclass
class Plane:
    """Words with at most ``limit`` letters of class ``letter`` lie below, the others above."""

    letter: int
    limit: int
    below: Plane | int = 0
    above: Plane | int = 0


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word, with counts above ``MOST_COUNTED`` cut to it."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(owner * CLASSES + (codes & (CLASSES - 1)), minlength=len(words) * CLASSES)
    return np.minimum(counts, MOST_COUNTED).astype(np.int8).reshape(len(words), CLASSES)


def halving_plane(counts: np.ndarray) -> Plane | None:
    """The plane that splits the points most evenly; None if all are equal."""
    middle = np.partition(counts, len(counts) // 2, axis=0)[len(counts) // 2]
    limits = np.stack([middle - 1, middle])
    below = np.stack([(counts <= limit).sum(axis=0) for limit in limits])
    evenness = np.minimum(below, len(counts) - below)
    row, letter = np.unravel_index(np.argmax(evenness), evenness.shape)
    return Plane(int(letter), int(limits[row, letter])) if evenness[row, letter] else None


@dataclass
class Search:
    """Words on their way down a tree: positions, and the letters that reaching this part adds and takes away."""

    who: np.ndarray
    added: np.ndarray
    taken: np.ndarray

    def across(self, plane: Plane, counts: np.ndarray, low: np.ndarray, high: np.ndarray, may_take: int) -> tuple[Search, Search]:
        """Those whose edits can reach the part below the plane, and the part above it."""
        have = counts[self.who, plane.letter].astype(np.int16)
        # What the box around this part asked of the letter already counts once.
        added = self.added + np.maximum(plane.limit + 1 - have, 0) - np.maximum(low[plane.letter] - have, 0)
        taken = self.taken + np.maximum(have - plane.limit, 0) - np.maximum(have - high[plane.letter], 0)
        down, up = taken <= may_take, added <= 1
        return Search(self.who[down], self.added[down], taken[down]), Search(self.who[up], added[up], self.taken[up])


def _everyone(count: int) -> Search:
    return Search(np.arange(count), np.zeros(count, np.int16), np.zeros(count, np.int16))


def _halves(plane: Plane, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper bounds of the part below the plane and the lower bounds of the part above it."""
    under, over = high.copy(), low.copy()
    under[plane.letter], over[plane.letter] = plane.limit, plane.limit + 1
    return under, over


def _whole_space() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(CLASSES, np.int16), np.full(CLASSES, MOST_COUNTED, np.int16)


def upper_planes(counts: np.ndarray, depth: int) -> Plane | int:
    """Planes fitted to sample points, ``depth`` levels of them, with numbered cells at the end."""
    numbers = iter(range(2**depth))

    def grown(part: np.ndarray, left: int) -> Plane | int:
        plane = halving_plane(part) if left and len(part) else None
        if plane is None:
            return next(numbers)
        down = part[:, plane.letter] <= plane.limit
        plane.below, plane.above = grown(part[down], left - 1), grown(part[~down], left - 1)
        return plane

    return grown(counts, depth)


def reached_cells(tree: Plane | int, counts: np.ndarray, may_take: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each cell: its number, the rows of ``counts`` whose edits can reach it, and which of these lie in it."""
    waiting = [(tree, _everyone(len(counts)), *_whole_space())]
    while waiting:
        node, search, low, high = waiting.pop()
        if not isinstance(node, Plane):
            yield node, search.who, search.added + search.taken == 0
        elif len(search.who):
            below, above = search.across(node, counts, low, high, may_take)
            under, over = _halves(node, low, high)
            waiting += [(node.below, below, low, under), (node.above, above, over, high)]


def one_letter_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``others`` are one edit from which ``words``; letters by position and word, ``others`` as long or one longer."""
    length = len(words)
    size = np.min_scalar_type(2 * length)
    if len(others) == length:
        differing = np.zeros((words.shape[1], others.shape[1]), size)
        for word, other in zip(words, others, strict=True):
            differing += word[:, None] != other
        return differing == 1
    matching = np.zeros((words.shape[1], others.shape[1]), size)
    for some, more in ((words, others[:-1]), (words[::-1], others[:0:-1])):
        equal = np.ones(matching.shape, bool)
        for word, other in zip(some, more, strict=True):
            equal &= word[:, None] == other
            matching += equal
    return matching >= length


def near_pairs(points: np.ndarray, letters: np.ndarray, counts: np.ndarray, other_letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words: ``letters`` and ``counts`` are searched among the ``points`` with ``other_letters``."""
    may_take = int(len(letters) == len(other_letters))
    found = [np.empty((2, 0), np.int64)]
    waiting = [(np.arange(len(points)), _everyone(len(counts)), *_whole_space())]
    while waiting:
        part, search, low, high = waiting.pop()
        if not len(search.who) or not len(part):
            continue
        plane = halving_plane(points[part]) if len(part) > LEAF_WORDS else None
        if plane is None:
            # Anagrams can't be split, so a leaf may be large; it is compared piece by piece.
            for start in range(0, len(part), LEAF_WORDS):
                piece = part[start : start + LEAF_WORDS]
                who, near = np.nonzero(one_letter_apart(letters[:, search.who], other_letters[:, piece]))
                found.append(np.stack([search.who[who], piece[near]]))
            continue
        below, above = search.across(plane, counts, low, high, may_take)
        under, over = _halves(plane, low, high)
        down = points[part, plane.letter] <= plane.limit
        waiting += [(part[down], below, low, under), (part[~down], above, over, high)]
    pairs = np.concatenate(found, axis=1)
    return pairs[0], pairs[1]


def _letters(words: list[str]) -> np.ndarray:
    """Letters of equally long words, one row per position."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)
    return np.ascontiguousarray(codes.T.astype(np.min_scalar_type(codes.max())))


def _searched_cell(cell: pa.Table) -> pa.Table:
    """Near words of one cell: for each word that has any, how many and the most frequent."""
    words, n, own = (cell.column(name).to_pylist() for name in ("word", "n", "own"))
    size = np.array([len(word) for word in words])
    inside = np.flatnonzero(own)
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(inside):
        length = size[inside[0]]
        member = [words[i] for i in inside]
        points, targets = letter_counts(member), _letters(member)
        for searched in (length, length - 1):
            who = np.flatnonzero(size == searched)
            if not len(who):
                continue
            seeking = [words[i] for i in who]
            one, other = near_pairs(points, _letters(seeking), letter_counts(seeking), targets)
            one, other = who[one], inside[other]
            # Words of one length find each other from both sides.
            both = [(one, other)] if searched == length else [(one, other), (other, one)]
            for word, neighbour in both:
                np.add.at(near, word, 1)
                np.minimum.at(best, word, rank[neighbour])
    has = np.flatnonzero(near)
    most = [order[best[i]] for i in has]
    columns = [[words[i] for i in has], near[has], [words[i] for i in most], [n[i] for i in most]]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "n_near", "form", "form_n"])


def _dealt(trees: dict[int, Plane | int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Copy each word to the cells that it lies in or can reach, in the trees of its own and the next length."""

    names = ["tree", "cell", "word", "n", "own"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), dtype=object)
            n = batch.column(1).to_numpy()
            size = np.array([len(word) for word in words])
            for length in np.unique(size):
                same = np.flatnonzero(size == length)
                counts = letter_counts(list(words[same]))
                for longer in (0, 1):
                    tree = int(length) + longer
                    for cell, who, inside in reached_cells(trees.get(tree, 0), counts, may_take=1 - longer):
                        rows = same[who]
                        own = inside & (longer == 0)
                        columns = [np.full(len(rows), tree), np.full(len(rows), cell), words[rows], n[rows], own]
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Words one edit from others in ``words(word, n)``, each once and none empty.

    Returns ``word, n_near``, and ``form, form_n``, the most frequent near word (of
    equals the first in code-point order).  Words without near ones have no row.
    """
    size = F.char_length("word").alias("length")
    crowded = words.groupBy(size).count().filter(F.col("count") > CELL_WORDS).collect()
    trees: dict[int, Plane | int] = {}
    if crowded:
        # A few thousand words of each such length, chosen by their hashes alone.
        every = F.create_map(*[F.lit(v) for r in crowded for v in (r["length"], -(-r["count"] // SAMPLE_WORDS))])
        sample = words.select("word", size).filter(F.pmod(F.xxhash64("word"), every[F.col("length")]) == 0)
        chosen: dict[int, list[str]] = {r["length"]: [] for r in crowded}
        for row in sample.orderBy("word").collect():
            chosen[row["length"]].append(row["word"])
        for r in crowded:
            depth = (-(-r["count"] // CELL_WORDS) - 1).bit_length()
            trees[r["length"]] = upper_planes(letter_counts(chosen[r["length"]]), depth)
    cells = words.select("word", "n").mapInArrow(_dealt(trees), "tree bigint, cell bigint, word string, n bigint, own boolean")
    # A fixed number of partitions: cells take little space but long to search, so merged partitions would leave cores idle.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cells.repartition(partitions, "tree", "cell").groupBy("tree", "cell").applyInArrow(_searched_cell, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("_less"), "form", "form_n")).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "_best.form", "_best.form_n")


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, the end of each word's chain of forms.

    Every form is ``FORM_RATIO`` times as frequent as the one before, so chains have
    few links and only the words still under way are looked up again.
    """
    forms = stored(words.filter(F.col("form").isNotNull()).select("word", "form"), "spelling-forms")
    further = forms.select(F.col("word").alias("root"), F.col("form").alias("_next"))
    moving = forms.select("word", F.col("form").alias("root"))
    ended = []
    while not ended or not moving.isEmpty():
        looked = stored(moving.join(further, "root", "left"), "spelling-roots")
        ended.append(looked.filter(F.col("_next").isNull()).select("word", "root"))
        moving = looked.filter(F.col("_next").isNotNull()).select("word", F.col("_next").alias("root"))
    roots = ended[0]
    for more in ended[1:]:
        roots = roots.unionByName(more)
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word of ``docs(text)`` occurs, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_or_empty("text"), F.lit(WORD), F.lit(0))).alias("run"))
    as_written = runs.filter(F.char_length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("_n"))
    # Distinct words are far fewer than occurrences, so the case is changed once for each.
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return as_written.groupBy(word).agg(F.sum("_n").alias("n")).filter(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the spelling variants of the words of ``docs(text)``; one row per word.

    Words are runs of the letters A to Z and U+00C0 to U+00FF with at least
    ``min_length`` letters and ``min_count`` occurrences.  Returns ``word, form,
    root, n, n_near, form_n``: ``form`` is the near word that occurs most often (of
    equals the first in code-point order), if it does ``ratio`` times as often, and
    ``root`` is where the forms lead.  Null and empty texts have no words, repeated
    rows count each time, other columns are ignored, and an empty table gives an
    empty result.
    """
    words = stored(word_counts(docs, min_length, min_count), "spelling-words")
    judged = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    judged = judged.select(
        "word",
        F.when(is_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    return _with_roots(stored(judged, "spelling-near")).select("word", "form", "root", "n", "n_near", "form_n")
