"""Near-duplicates by SimHash, compared in bit slices.

A document's fingerprint has a bit for each bit of its shingle hashes, set where
most of them have it set, so similar texts differ in few bits.  Two fingerprints
within the radius agree on at least two of ``radius + 2`` segments.  Those that
agree on a pair of segments form a cell, and cells are compared in blocks: the
block is stored as 64 planes of one bit per fingerprint, each step adds one plane
of differences to the distances of a whole row at once, and a row is left as soon
as all its distances are beyond the radius.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.llm.words import stored, text_or_empty
from reportforge.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 5
# Differing bits of linked fingerprints.
RADIUS = 3
# Fingerprints compared at once.  Larger cells are dealt into parts of this size.
BLOCK_ROWS = 2048
# Shingles whose bits are counted at once.
COUNTED_SHINGLES = 65_280

ALL_ONES = np.uint64(2**64 - 1)


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the runs of ``size`` words of ``text``, A-Z in lower case, repeats included.

    A shorter text has one shingle, all its words; without words it is zero.
    """
    # Bytes split and lower their case by ASCII rules alone.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], [end - 1 for end in ends[min(size, len(words)) - 1 :]])
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans]), dtype=np.uint8)
    hashes = hashes.reshape(-1, BITS // 8)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_SHINGLES):
        bits = np.unpackbits(hashes[start : start + COUNTED_SHINGLES], axis=1)
        whole = np.zeros((-(-len(bits) // 255) * 255, BITS), dtype=np.uint8)
        whole[: len(bits)] = bits
        # Up to 255 ones fit in a byte, which numpy adds fastest.
        ones += whole.reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def near_rows(prints: np.ndarray, radius: int) -> dict[int, int]:
    """For each of the distinct 64-bit ``prints`` with others within ``radius`` bits, their positions as set bits."""
    count = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(count, BITS // 8), axis=1)

    def packed(rows: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(rows), -(-count // 64) * 64), dtype=np.uint8)
        wide[:, :count] = rows
        return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)

    planes = packed(bits.T)
    rows = np.arange(count)
    # A row isn't compared with itself, nor with the lanes that fill the last word.
    far = packed(np.eye(count, dtype=np.uint8)) | ~packed(np.ones((1, count), dtype=np.uint8))
    # Distances are counted in bit slices that start so high that they overflow beyond the radius.
    first = 2 ** radius.bit_length() - 1 - radius
    counters = [np.full_like(far, ALL_ONES if first >> i & 1 else 0) for i in range(radius.bit_length())]
    for at, plane in enumerate(planes):
        carry = plane ^ np.where(bits[rows, at], ALL_ONES, np.uint64(0))[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if at % 4 == 3:
            alive = (far != ALL_ONES).any(axis=1)
            if alive.mean() < 0.8:
                rows, far, counters = rows[alive], far[alive], [c[alive] for c in counters]
                if not len(rows):
                    return {}
    alive = (far != ALL_ONES).any(axis=1)
    return {int(row): int.from_bytes(near.tobytes(), "little") for row, near in zip(rows[alive], ~far[alive], strict=True)}


def groups_within(near: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Tie each position to the first one that links reach from it."""
    left = set(near)
    for first in near:
        if first not in left:
            continue
        left.discard(first)
        reached = 1 << first
        waiting = near[first]
        while waiting:
            lowest = waiting & -waiting
            reached |= lowest
            at = lowest.bit_length() - 1
            left.discard(at)
            yield at, first
            waiting = (waiting | near[at]) & ~reached


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), size) for text in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text")).mapInArrow(run, "doc_id bigint, print bigint")


def _segment_pairs(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` segments, as signed 64-bit numbers."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    segments = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(segments, 2)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """``src, dst`` pairs that tie together the distinct fingerprints ``prints(print)`` within the radius."""

    def cell_of(part: int, mask: int) -> Column:
        return F.xxhash64(F.lit(part), F.col("print").bitwiseAND(F.lit(mask)))

    cells = prints.select("print", F.explode(F.array(*[cell_of(*pair) for pair in enumerate(_segment_pairs(radius))])).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / BLOCK_ROWS).cast("int")
    # Every two parts of a large cell meet in one block.
    dealt = cells.join(shared, "cell").select("print", "cell", parts.alias("parts"), F.pmod(F.xxhash64("print"), parts).cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    met = dealt.select("print", "cell", "own", other).select(
        "print", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(block: np.ndarray) -> pa.RecordBatch:
            prints = np.unique(block)
            pairs = np.array(list(groups_within(near_rows(prints.view(np.uint64), radius))), dtype=np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], names=["src", "dst"])

        prints, blocks = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch.column(0).to_numpy()])
            blocks = np.concatenate([blocks, batch.column(1).to_numpy()])
            start = 0
            # Small cells are compared together, since a few more rows cost little.
            for end in np.flatnonzero(blocks[1:] != blocks[:-1]) + 1:
                if end - start >= BLOCK_ROWS:
                    yield compared(prints[start:end])
                    start = end
            prints, blocks = prints[start:], blocks[start:]
        if len(prints):
            yield compared(prints)

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(run, "src bigint, dst bigint")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Components of near-equal documents in ``docs(doc_id, text)``; one row per input row.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that links reach, itself included.  Fingerprints link when
    at most ``radius`` bits differ.  Texts without words, null texts among them,
    have fingerprint zero and link like any other.  Rows that repeat an id are
    documents of their own; a null id is never a ``component_id`` unless its
    component has no other.  Other columns are ignored; an empty table gives an
    empty result.
    """
    described = stored(_fingerprints(docs, shingle_words), "simhash-documents")
    distinct = stored(described.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")), "simhash-prints")
    reached = connected_components(stored(_links(distinct.select("print"), radius), "simhash-links"))
    # Fingerprints of one document without links need no look-up, and they are most.
    tied = distinct.join(reached.withColumnRenamed("id", "print"), "print", "left").filter("component is not null or rows > 1")
    tied = stored(tied.select("print", "first", F.coalesce("component", "print").alias("component")), "simhash-tied")
    firsts = tied.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(tied.join(firsts, "component").select("print", "component_id"), "simhash-components")
    return described.join(found, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
