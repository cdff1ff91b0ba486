"""Exact Jaccard join of documents on their word n-grams.

Documents link when their shingle sets are similar enough, and a component is
everything that links reach.  The join has two parts.

* Regions.  Sets that link differ in few shingles.  If the space of shingle
  hashes is cut into more ranges than that, linked sets agree on at least one
  whole range, so equal range contents bring together every pair that can link,
  and hardly any other.  Documents connected in this way form a region.
* Pivots.  Inside a region the Jaccard distance does the rest: pivot documents
  create Voronoi cells, the triangle inequality says which documents near a
  boundary have to be copied into a neighbouring cell, and cells are joined in
  the same way until they are small enough to compare all their sets.

Both parts are exact: no candidate is dropped and no group is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.words import stored, text_or_empty
from reportforge.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Sizes of sets that share their ranges: each band ends at this multiple of its start.
BAND_RATIO = 1.5
# Shingles compared by one task at a time; larger regions are dealt out in blocks.
BLOCK_SHINGLES = 2_000_000
# Documents below which a cell is compared pair by pair, and pivots of a larger one.
CELL_DOCUMENTS = 64
PIVOTS = 8
# Word hashes remembered by one Python worker.
REMEMBERED_WORDS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = digest = xxhash.xxh64_digest(word)
        return digest


_HASHES = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words, A-Z in lower case.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    # Bytes split and lower their case by ASCII rules alone.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)] if words else [], dtype=np.uint64)
    hashes = np.frombuffer(b"".join(map(_HASHES.__getitem__, words)), dtype=np.uint64)
    runs = len(words) - size + 1
    combined = hashes[:runs].copy()
    for i in range(1, size):
        combined = combined * _MIX_2 + hashes[i : i + runs]
    return np.unique(_mixed(combined))


@lru_cache(maxsize=8)
def _small_size(percent: int) -> int:
    """Largest set that can lose only one shingle to a linked one."""
    n = 1
    while n + 1 - math.ceil((n + 1) * percent / 100) <= 1:
        n += 1
    return n


@lru_cache(maxsize=256)
def _range_edges(band: int, percent: int) -> tuple[np.ndarray, int]:
    """Where the hash ranges of a band start, and how many empty ones its sets may ignore.

    The smaller of two linked sets is in the band, and they differ in at most
    ``(1 - s) / s`` of its size.  With ``spare`` ranges beyond that and one more,
    linked sets agree on more than ``spare`` ranges, so on one with content
    unless both have more empty ranges than that.
    """
    smallest = (_small_size(percent) + 1) * BAND_RATIO**band
    needed = math.floor(smallest * BAND_RATIO * (100 - percent) / percent) + 1
    for spare in range(needed):
        ranges = needed + spare
        load = smallest / ranges
        empty = ranges * math.exp(-load)
        if spare >= empty + 3 * math.sqrt(empty * (1 - (1 + load) * math.exp(-load))):
            break
    return np.array([(i << 64) // (needed + spare) for i in range(needed + spare)], dtype=np.uint64), spare


def range_signatures(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """One or two groups of 64-bit numbers, each with a count.

    Linked sets have a group in which they agree on at least as many numbers as
    either set's count says.
    """
    n, small = len(shingles), _small_size(percent)
    mixed = _mixed(shingles)
    found = []
    if percent * n <= 100 * small:
        # Small sets: what two linked ones share is either set without a few shingles.
        lost = range(n - math.ceil(n * percent / 100) + 1)
        without = [sum(int(m) for m in drop) for k in lost for drop in combinations(mixed, k)]
        total = sum(int(m) for m in mixed)
        found.append((np.array([(total - w) % (1 << 64) for w in without], dtype=np.uint64), 1))
    if n > small:
        start = small + 1
        own = math.floor(math.log(n / start) / math.log(BAND_RATIO) + 1e-9)
        # A set is also the larger partner of sets in the band below, if they can be large enough.
        above = own == 0 or 100 * start * BAND_RATIO**own < percent * n
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        for band in [own] if above else [own, own - 1]:
            edges, _ = _range_edges(band, percent)
            at = np.append(np.searchsorted(shingles, edges), n)
            contents = totals[at[1:]] - totals[at[:-1]]
            names = _mixed(contents + np.arange(1, len(edges) + 1, dtype=np.uint64) * _MIX_2 + np.uint64(band))
            filled = at[1:] > at[:-1]
            # Every shingle that differs spoils one range; the rest agree, a few of them by being empty.
            smaller = min(n, start * BAND_RATIO ** (band + 1))
            agreeing = int(filled.sum()) - math.floor(smaller * (100 - percent) / percent)
            found.append((names[filled], agreeing) if agreeing > 0 else (names, 1))
    return found


class _Sets:
    """Shingle sets laid end to end, so one set is compared with many at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.ids = np.split(flat, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(int(flat.max()) + 1, dtype=bool)

    def shared(self, one: int, others: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of ``one`` with ``others``, whose ids are ``flat``."""
        self.marked[self.ids[one]] = True
        counts = np.add.reduceat(self.marked[flat], starts, dtype=np.int64)
        self.marked[self.ids[one]] = False
        return counts


def join_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each of the non-empty sets, the smallest position that links reach from it."""
    data = _Sets(sets)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def link(one: int, others: np.ndarray, shared: np.ndarray) -> None:
        union = data.sizes[one] + data.sizes[others] - shared
        for other in others[100 * shared >= percent * union]:
            a, b = sorted((root(one), root(int(other))))
            parent[b] = a

    reach = 2 * (100 - percent) / 100 + 1e-9
    waiting = [np.arange(len(sets))]
    while waiting:
        cell = waiting.pop()
        starts = np.concatenate([[0], np.cumsum(data.sizes[cell])])
        flat = np.concatenate([data.ids[i] for i in cell])
        if len(cell) > CELL_DOCUMENTS:
            # Pivots: each next one is the document farthest from those before.
            distances = np.empty((0, len(cell)))
            pivot = 0
            for _ in range(PIVOTS):
                shared = data.shared(int(cell[pivot]), cell, flat, starts[:-1])
                link(int(cell[pivot]), cell, shared)
                distances = np.vstack([distances, 1 - shared / (data.sizes[cell[pivot]] + data.sizes[cell] - shared)])
                pivot = int(np.argmax(distances.min(axis=0)))
            # Linked documents lie in one cell or within twice the linking distance of its boundary.
            inside = distances <= distances.min(axis=0) + reach
            parts = [cell[row] for row in inside if row.sum() > 1]
            if sum(len(p) ** 2 for p in parts) < 0.7 * len(cell) ** 2:
                waiting += parts
                continue
        for i in range(len(cell) - 1):
            at = starts[i + 1]
            link(int(cell[i]), cell[i + 1 :], data.shared(int(cell[i]), cell[i + 1 :], flat[at:], starts[i + 1 : -1] - at))
    return [root(i) for i in range(len(sets))]


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (hash of the set), its signatures and ``copy_of``.

    Of the documents of one batch with the same set, only the first has
    signatures and the others name it in ``copy_of``.  So a group of copies that
    fills a third of the table costs few rows in the shuffle that follows.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            ids = given.column(0).to_pylist()
            first: dict[bytes, int] = {}
            columns: list[list] = [[] for _ in range(7)]
            for doc, text in zip(ids, given.column(1), strict=True):
                shingles = shingle_set(text.as_py(), size)
                content = xxhash.xxh3_128_digest(shingles.tobytes())
                known = len(shingles) == 0 or doc is None or first.setdefault(content, doc) != doc
                groups = [] if known else range_signatures(shingles, percent)
                groups += [(np.array([], dtype=np.uint64), 0)] * (2 - len(groups))
                copy_of = first.get(content) if known and len(shingles) and doc is not None else None
                row = (len(shingles), content, copy_of, *(x for g in groups for x in (g[0].view(np.int64), g[1])))
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            longs = pa.list_(pa.int64())
            types = [pa.int64(), pa.binary(), pa.int64(), longs, pa.int32(), longs, pa.int32()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["doc_id", "n_shingles", "content", "copy_of", "names_0", "least_0", "names_1", "least_1"]
            yield pa.record_batch([pa.array(ids, pa.int64()), *arrays], names=names)

    schema = (
        "doc_id bigint, n_shingles bigint, content binary, copy_of bigint, "
        "names_0 array<bigint>, least_0 int, names_1 array<bigint>, least_1 int"
    )
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _regions(described: DataFrame) -> DataFrame:
    """``doc_id, region`` of the documents that may link, connected through shared signatures."""

    def groups(what: str) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(i).alias("part"), F.col(f"{what}_{i}").alias(what)) for i in (0, 1)]))

    named = described.select("doc_id", groups("names")).select("doc_id", "part", F.explode("names").alias("name"))
    by_name = Window.partitionBy("name").orderBy("doc_id")
    before, after = F.lag("doc_id").over(by_name), F.lead("doc_id").over(by_name)
    agreed = named.select("*", before.alias("before"), after.alias("after")).filter(
        (F.col("before") != F.col("doc_id")) | (F.col("after") != F.col("doc_id"))
    )
    agreed = stored(agreed.select("doc_id", "part", "name"), "near-agreements")
    # A document that agrees with others on fewer signatures than any link needs has no links.
    # This leaves out documents that only have a passage in common.
    enough = (
        agreed.groupBy("doc_id", "part")
        .agg(F.count(F.lit(1)).alias("_agreed"))
        .join(described.select("doc_id", groups("least")), ["doc_id", "part"])
        .filter((F.col("_agreed") >= F.col("least")) & (F.col("least") > 0))
        .select("doc_id", "part")
        .distinct()
    )
    near = agreed.join(enough, ["doc_id", "part"]).select(F.col("doc_id").alias("src"), before.alias("dst")).dropna()
    copies = described.select(F.col("doc_id").alias("src"), F.col("copy_of").alias("dst")).dropna()
    edges = stored(near.unionByName(copies).distinct(), "near-candidates")
    return connected_components(edges).select(F.col("id").alias("doc_id"), F.col("component").alias("region"))


def _links(docs: DataFrame, distinct: DataFrame, size: int, percent: int) -> DataFrame:
    """Join the sets of each region; ``src, dst`` pairs tie every document to the first it reaches."""
    # Regions above the block size are dealt into blocks, and every two blocks meet in one task.
    whole = distinct.groupBy("region").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    dealt = distinct.join(whole.filter("n > 1"), "region").withColumn(
        "own", F.when(F.col("blocks") == 1, 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("doc_id").alias("_id"), "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    )
    # Stored, so that the planner knows its size and leaves the texts in place where it is small.
    met = stored(met, "near-blocks")
    texts = met.join(docs, F.col("_id") == F.col("doc_id")).select("region", "a", "b", "doc_id", "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = texts.repartition(partitions, "region", "a", "b").sortWithinPartitions("region", "a", "b", "doc_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def joined() -> pa.RecordBatch:
            roots = join_sets(sets, percent) if len(sets) > 1 else []
            pairs = [(ids[i], ids[r]) for i, r in enumerate(roots) if ids[i] != ids[r]]
            return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["src", "dst"])

        for given in batches:
            keys = zip(*(given.column(i).to_pylist() for i in range(3)), strict=True)
            for now, doc, text in zip(keys, given.column(3).to_pylist(), given.column(4), strict=True):
                if now != key:
                    yield joined()
                    key, ids, sets = now, [], []
                ids.append(doc)
                sets.append(shingle_set(text.as_py(), size))
        yield joined()

    return gathered.mapInArrow(join, "src bigint, dst bigint")


def near_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Components of near-equal documents in ``docs(doc_id, text)``; one row per input row.

    Returns ``doc_id, n_shingles`` (distinct word n-grams) and ``component_id``,
    the smallest ``doc_id`` that links reach, itself included.  Two documents link
    when ``100 * shared >= similarity_percent * united`` shingles.  Documents
    without words, null texts among them, link with nothing.  Rows with the same
    id count as one document; rows without an id are in no component.  Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text"))
    described = stored(_describe(texts, shingle_words, similarity_percent), "near-documents")
    in_region = stored(described.select("doc_id", "n_shingles", "content").join(_regions(described), "doc_id"), "near-regions")
    # Documents with the same set are one for the join.
    distinct = in_region.groupBy("region", "content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    links = stored(_links(texts, distinct.select("region", "doc_id", "n_shingles"), shingle_words, similarity_percent), "near-links")
    reached = connected_components(links).select(F.col("id").alias("_first"), F.col("component").alias("_component"))
    firsts = distinct.select("region", "content", F.col("doc_id").alias("_first")).join(reached, "_first", "left")
    components = (
        in_region.join(firsts, ["region", "content"])
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("_component", "_first")).alias("component_id"))
    )
    return described.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, that come first in their component.

    Of rows that repeat both id and text one stays; rows without an id stay.
    """
    components = near_components(docs, shingle_words, similarity_percent)
    found = components.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    # Few documents are dropped or repeated; stored, their lists have a size that the planner knows.
    later = stored(found.filter(F.col("component_id") != F.col("doc_id")).select("doc_id"), "near-later")
    repeated = stored(found.filter((F.col("component_id") == F.col("doc_id")) & (F.col("rows") > 1)).select("doc_id"), "near-repeated")
    once = docs.join(later.unionByName(repeated), "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))
