"""Plain and compressed text corpora read as lines with their file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File suffixes of the compression codecs Spark's text reader decodes, chosen by
# suffix: gzip, bzip2, deflate, zstandard, lz4, snappy.
CODEC_SUFFIXES = ("gz", "bz2", "deflate", "zst", "lz4", "snappy")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line): every line of every file under ``path``.

    Lines split at LF, CR or CRLF; empty lines are kept.  ``file_name`` is the
    base name of the file the line came from.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def strip_codec_suffix(name):
    """Remove one known compression suffix from a file name column."""
    alternatives = "|".join(CODEC_SUFFIXES)
    return F.regexp_replace(name, rf"\.(?:{alternatives})\z", "")


def ingest_compressed(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of a corpus of compressed files; the codec follows the suffix.

    Known suffixes are decoded and removed from the name; any other file is
    read as plain text under its own name.  Input files are only read, never
    moved or deleted.  Splittable codecs (bzip2) are read by several tasks per
    file; gzip files are read one task per file.
    """
    lines = scan_text(spark, path)
    return lines.select(strip_codec_suffix(F.col("file_name")).alias("file_name"), "line")


def read_word_lists(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """(list_name, line_no, line): every line of the word-list files under ``path``.

    ``list_name`` is the file's base name and ``line_no`` the 1-based line
    number within it, so the lexicon builders can apply "the last line wins".
    Lines are in ``encoding``, by default UTF-8; then one that isn't valid UTF-8 is read as ISO-8859-1, the usual
    encoding of older dictionary files.  Spark cuts lines at LF, CR or CRLF.  The
    file order comes from each split's start offset and the read order inside
    the split; numbering runs one task per file, which suits dictionary files.
    """
    raw = F.col("value").cast("binary")
    guessed = F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(F.decode(raw, "ISO-8859-1"))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("list_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        (F.decode(raw, encoding) if encoding else guessed).alias("line"),
    )
    order = Window.partitionBy("list_name").orderBy("_block", "_seq")
    return lines.select("list_name", F.row_number().over(order).cast("bigint").alias("line_no"), "line")
