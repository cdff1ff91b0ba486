"""Token files that answer queries while compressed: one wavelet matrix per shard.

A wavelet matrix keeps the ids of a shard as bit-planes.  The first plane holds
the highest bit of every id; each next plane holds the next bit, after the ids
have been reordered so that those with a 0 in the plane before come first.
With running counts of ones it gives any token, counts an id in any range and
finds its occurrences, each in one step per bit.

A shard is one row of a Parquet table, so Spark reads and writes the files on any
storage, and each row can be used alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.tokens import encoder_for, read_definition
from reportforge.llm.words import text_or_empty

# Tokens after which a shard is closed; its documents stay whole.
SHARD_TOKENS = 1_000_000
# Bits between two running counts.
RANK_BITS = 512

SHARD_SCHEMA = (
    "part int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "zeros array<bigint>, planes binary, ranks binary"
)
_SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())),
        ("planes", pa.binary()),
        ("ranks", pa.binary()),
    ]
)


class WaveletMatrix:
    """Bit-planes of a sequence of ids with rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: bytes, ranks: bytes):
        self.n = n
        self.zeros = zeros
        self._planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        self._ranks = np.frombuffer(ranks, "<u4").reshape(len(zeros), -1)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        n, zeros, planes, ranks = len(ids), [], [], []
        blocks = len(ids) // RANK_BITS + 1
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.zeros(blocks * RANK_BITS // 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(ones)
            in_block = np.bitwise_count(packed.reshape(blocks, -1)).sum(axis=1, dtype="<u4")
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(in_block, dtype="<u4") - in_block).tobytes())
            # Ids move by position, since random bits make a mask slow.
            low = np.flatnonzero(~ones)
            zeros.append(len(low))
            ids = np.concatenate([ids[low], ids[np.flatnonzero(ones)]])
        return cls(n, zeros, b"".join(planes), b"".join(ranks))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self._planes.tobytes(), self._ranks.tobytes()

    def _ones_before(self, level: int, position: int) -> int:
        block, inside = divmod(position, RANK_BITS)
        start = block * RANK_BITS // 8
        bits = np.unpackbits(self._planes[level, start : start + RANK_BITS // 8], count=inside) if inside else ()
        return int(self._ranks[level, block]) + int(np.sum(bits))

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = self._planes[level, position >> 3] >> (7 - (position & 7)) & 1
            ones = self._ones_before(level, position)
            value = value << 1 | int(one)
            position = zeros + ones if one else position - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a range end up below the last plane."""
        for level, zeros in enumerate(self.zeros):
            first, last = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + first, zeros + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` at positions from ``start`` up to ``end``."""
        if value >> len(self.zeros):
            return 0
        first, last = self._range(value, start, self.n if end is None else end)
        return last - first

    def _select(self, level: int, one: bool, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of a bit in a plane."""
        low, high = 0, self._ranks.shape[1] - 1
        while low < high:
            mid = (low + high + 1) // 2
            before = int(self._ranks[level, mid])
            low, high = (mid, high) if (before if one else mid * RANK_BITS - before) <= k else (low, mid - 1)
        before = int(self._ranks[level, low])
        start = low * RANK_BITS // 8
        bits = np.unpackbits(self._planes[level, start : start + RANK_BITS // 8])
        return low * RANK_BITS + int(np.flatnonzero(bits == one)[k - (before if one else low * RANK_BITS - before)])

    def find(self, value: int) -> list[int]:
        """Positions of all occurrences of ``value`` in order."""
        if value >> len(self.zeros):
            return []
        found = []
        for position in range(*self._range(value, 0, self.n)):
            for level in range(len(self.zeros) - 1, -1, -1):
                one = bool(value >> (len(self.zeros) - 1 - level) & 1)
                position = self._select(level, one, position - self.zeros[level] if one else position)
            found.append(position)
        return sorted(found)

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the reordering from the last plane up."""
        ids = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self._planes[level], count=self.n).astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level] :] | ids.dtype.type(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise ``docs(doc_id, text)`` and write the ids to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null text is empty.  Rows that repeat an
    id follow each other by text, rows without an id come first, other columns
    are ignored and an empty table gives no shards.  The order is kept by ``part``
    and ``shard``.  Fails if ``path`` exists.
    """
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        bits = max(end_id, encoder.highest_id).bit_length()
        part, shard, waiting = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.uint16 if bits <= 16 else np.uint32)
            lengths = [len(e) // 4 for e in encoded]
            encoded.clear()
            matrix = WaveletMatrix.build(ids, bits)
            row = (part, shard, len(ids), doc_ids.copy(), lengths, matrix.zeros, *matrix.to_bytes())
            doc_ids.clear()
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _SHARD_ARROW, strict=True)], schema=_SHARD_ARROW)

        for given in batches:
            for doc, text in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc)
                encoded.append(ids)
                waiting += len(ids) // 4
                if waiting >= shard_tokens:
                    yield close()
                    shard, waiting = shard + 1, 0
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode the documents of token shards.

    Returns ``part, shard, doc_id, inside`` (ids before it in its shard),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for row in given.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).decode().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["shard"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ]
                yield pa.record_batch(columns, names=["part", "shard", "doc_id", "inside", "n_tokens", "ids"])

    return shards.mapInArrow(decode, "part int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")


def with_global_start(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all earlier documents of the table, to rows of :func:`read_documents`.

    Drop ``ids`` first where they aren't needed, since the rows are shuffled.
    """
    # One row per shard: running sums inside a part, and over the totals of the parts.
    sizes = shards.select("part", "shard", "n_tokens")
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_part"))
    before = parts.select("part", (F.sum("_part").over(Window.orderBy("part")) - F.col("_part")).alias("_before"))
    offsets = sizes.withColumn("_in_part", in_part).join(before, "part").drop("n_tokens")
    start = F.col("_before") + F.col("_in_part") + F.col("inside")
    return documents.join(offsets, ["part", "shard"]).withColumn("start", start).drop("_before", "_in_part", "inside")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Where ``token`` occurs: ``doc_id`` and ``position`` in that document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for row in given.to_pylist():
                found = np.array(
                    WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).find(token), dtype=np.int64
                )
                ends = np.cumsum(row["doc_tokens"])
                owner = np.searchsorted(ends, found, side="right")
                starts = ends - row["doc_tokens"]
                columns = [pa.array([row["doc_ids"][o] for o in owner], pa.int64()), pa.array(found - starts[owner], pa.int64())]
                yield pa.record_batch(columns, names=["doc_id", "position"])

    return shards.mapInArrow(search, "doc_id bigint, position bigint")
