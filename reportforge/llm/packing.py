"""Packing tokenised documents into sequences of one length.

Each task packs the documents it reads, a block at a time.  A document gives its
full windows as they are and one remainder.  For the remainders the ways to fill
a window with up to three pieces are enumerated, non-negative least squares
finds how often to use each way so that together they match the histogram of
lengths, and the counts are rounded down.  What is left over is packed greedily,
cutting a piece only where no whole piece fits.

There is no shuffle, and memory is bounded by the block, so the cost grows in
proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportforge.llm.tokens import encoder_for, read_definition
from reportforge.llm.words import text_or_empty

WINDOW = 2048
# Lengths are counted in this many classes; a piece wastes less than one class.
LENGTH_CLASSES = 128
# Remainders packed together, about 60 MB of ids.
BLOCK_PIECES = 16_384
# Pieces sent to Spark at once, at most 16 MB of ids.
OUTPUT_PIECES = 2_000

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def window_fillings(classes: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to fill ``classes`` with one to three lengths.

    Returns how often each length (row ``length - 1``) occurs in each way
    (column), and the product of that matrix with itself.
    """
    ways = [(classes,)]
    ways += [(a, classes - a) for a in range(1, classes // 2 + 1)]
    ways += [
        (a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)
    ]
    matrix = np.zeros((classes, len(ways)))
    for column, way in enumerate(ways):
        for length in way:
            matrix[length - 1, column] += 1
    return matrix, matrix.T @ matrix


def repeat_counts(histogram: np.ndarray) -> np.ndarray:
    """How often to use each filling: non-negative least squares, active-set method."""
    matrix, gram = window_fillings(len(histogram))
    wanted = matrix.T @ histogram
    counts = np.zeros(matrix.shape[1])
    active: list[int] = []
    for _ in range(4 * len(histogram)):
        gradient = wanted - gram[:, active] @ counts[active]
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-6 * max(1.0, histogram.sum()):
            break
        active.append(best)
        while active:
            solved = np.linalg.lstsq(gram[np.ix_(active, active)], wanted[active], rcond=None)[0]
            if solved.min() > 0:
                counts[active] = solved
                break
            # Step towards the solution until the first count reaches zero, and drop that one.
            current = counts[active]
            falling = solved <= 0
            step = np.min(current[falling] / np.maximum(current[falling] - solved[falling], 1e-12))
            counts[active] = current + step * (solved - current)
            gone = [a for a, drop in zip(active, falling & (counts[active] <= 1e-9), strict=True) if drop]
            gone = gone or [active[int(np.argmin(counts[active]))]]
            counts[gone] = 0
            active = [a for a in active if a not in gone]
    return counts


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, classes: int = LENGTH_CLASSES) -> list[list[tuple[int, int, int]]]:
    """Pack pieces of the given lengths, each shorter than ``window``.

    Returns one list for each sequence with ``(piece, start, length)`` parts; a
    piece occurs more than once if it was cut.
    """
    grain = window // classes
    stacks: list[list[int]] = [[] for _ in range(classes + 1)]
    for piece in np.argsort(-lengths, kind="stable"):
        stacks[-(-int(lengths[piece]) // grain)].append(int(piece))
    histogram = np.array([len(s) for s in stacks[1:]], dtype=float)
    sequences = []
    matrix, _ = window_fillings(classes)
    counts = repeat_counts(histogram)
    for way in np.flatnonzero(counts >= 1):
        parts = [int(c) + 1 for c in np.flatnonzero(matrix[:, way]) for _ in range(int(matrix[c, way]))]
        needed = {c: parts.count(c) for c in parts}
        for _ in range(min([int(counts[way]), *(len(stacks[c]) // n for c, n in needed.items())])):
            pieces = [stacks[c].pop() for c in parts]
            sequences.append([(p, 0, int(lengths[p])) for p in pieces])
    # The rest: the largest piece that fits, else the head of the largest one left.
    starts: dict[int, int] = {}
    room, current = window, []
    top = classes
    while True:
        while top and not stacks[top]:
            top -= 1
        if not top:
            break
        fitting = next((c for c in range(min(top, room // grain), 0, -1) if stacks[c]), 0)
        piece = stacks[fitting or top].pop()
        start = starts.get(piece, 0)
        left = int(lengths[piece]) - start
        taken = min(left, room)
        current.append((piece, start, taken))
        room -= taken
        if taken < left:
            starts[piece] = start + taken
            stacks[-(-(left - taken) // grain)].append(piece)
            top = classes
        if room < grain:
            sequences.append(current)
            room, current = window, []
    return [*sequences, current] if current else sequences


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack every id into sequences of at most ``window``.

    Returns one row per piece: ``doc_id, start`` (ids of its document before
    it), ``length, ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Each document ends with
    ``end_id``, so a null or empty text is one id.  Repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no
    pieces.
    """
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        next_id = (TaskContext.get().partitionId() << 33) - 1
        rows: list[tuple] = []
        waiting: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows, strict=True)]
            rows.clear()
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        def pack_waiting() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for sequence in pack_lengths(np.array([len(w[2]) // 4 for w in waiting]), window):
                next_id += 1
                offset = 0
                for piece, start, length in sequence:
                    doc, before, ids, total = waiting[piece]
                    rows.append((doc, before + start, length, ids[4 * start : 4 * (start + length)], total, next_id, offset))
                    offset += length
                if len(rows) >= OUTPUT_PIECES:
                    yield batch()
            waiting.clear()

        for given in batches:
            for doc, text in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    next_id += 1
                    rows.append((doc, start, window, ids[4 * start : 4 * (start + window)], total, next_id, 0))
                    if len(rows) >= OUTPUT_PIECES:
                        yield batch()
                if whole < total:
                    waiting.append((doc, whole, ids[4 * whole :], total))
                if len(waiting) >= BLOCK_PIECES:
                    yield from pack_waiting()
        if waiting:
            yield from pack_waiting()
        if rows:
            yield batch()

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")).mapInArrow(pack, PIECE_SCHEMA)
