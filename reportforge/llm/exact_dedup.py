"""Exact deduplication through an extendible-hash index on shared files.

Texts are hashed, and the leading bits of a hash name its bucket.  The
directory starts with as many bits as the number of texts asks for and doubles
where a bucket is overfull, which splits that bucket by one bit more.  Every
distinct text is one entry of the index: texts with the same hash form a chain
and are told apart by their bytes.  The entries are written bucket by bucket,
so a later batch can look up its texts in the few files it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.words import SPACE_RUN, stored, text_or_empty

# Entries that a bucket holds before it splits.
BUCKET_ENTRIES = 100_000
# Times that the directory may double beyond its first size.  Hashes of distinct
# texts spread evenly, so a bucket is overfull by chance only and one split cures it.
MAX_DOUBLINGS = 3


def normalised(text: str | Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(text_or_empty(text), SPACE_RUN, " ")


def _top_bits(value: Column, width: int, bits: int) -> Column:
    """The first ``bits`` bits of a number that is ``width`` bits wide."""
    return F.shiftrightunsigned(value, width - bits) if bits else F.lit(0).cast("long")


def with_buckets(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Add ``bucket`` and ``depth`` to ``entries(hash, ...)``.

    ``depth`` is how many leading hash bits the bucket uses and ``bucket`` is the
    first hash of its range, so buckets are contiguous and in hash order.
    """
    first = (entries.count() // capacity).bit_length()
    deepest = first + MAX_DOUBLINGS
    cell = _top_bits(F.col("hash"), 64, deepest)
    # One row per directory cell: a few for each bucket, however large the buckets are.
    cells = entries.groupBy(cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_n"))
    depth = F.lit(deepest)
    for bits in range(deepest - 1, first - 1, -1):
        held = F.sum("_n").over(Window.partitionBy(_top_bits(F.col("_cell"), deepest, bits)))
        cells = cells.withColumn(f"_held{bits}", held)
        depth = F.when(F.col(f"_held{bits}") <= capacity, F.lit(bits)).otherwise(depth)
    directory = cells.select("_cell", depth.alias("depth"))
    bucket = F.col("_cell") - F.pmod(F.col("_cell"), F.pow(F.lit(2.0), F.lit(deepest) - F.col("depth")).cast("long"))
    return entries.join(directory, cell == F.col("_cell")).withColumn("bucket", bucket).drop("_cell")


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of the distinct texts of ``docs(doc_id, text)`` and read it back.

    One row per distinct normalised text: ``hash, text_sha256, keep_id`` (its
    smallest ``doc_id``), ``group_size, bucket, depth``.  Copies are combined
    before they are shuffled, so a text that fills a third of the table costs
    one row per task.
    """
    text = normalised("text")
    # Grouping by hash and text compares the bytes of texts whose hashes collide.
    entries = (
        docs.select("doc_id", text.alias("_text"))
        .groupBy(F.xxhash64("_text").alias("hash"), "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    owned = with_buckets(stored(entries, "dedup-entries"), capacity)
    # Each task owns a range of buckets and writes them in order.
    return stored(owned.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"), "dedup-index")


def mark_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Find exact copies among ``docs(doc_id, text)``; one row per input row.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    if they differ only in runs of ASCII white space; null counts as empty.  The
    row with the smallest ``doc_id`` stays; of rows that repeat both id and text
    one stays; null ids stay only if their group has no other.  Other columns are
    ignored; an empty table gives an empty result.
    """
    index = build_index(docs, capacity).select("hash", "text_sha256", "keep_id", "group_size")
    text = normalised("text")
    rows = (
        docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
        .groupBy("doc_id", "hash", "text_sha256")
        .agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    )
    found = rows.join(index, ["hash", "text_sha256"]).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_row") == 1)).alias("kept"),
        "text_sha256",
    )
