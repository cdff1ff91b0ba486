"""Text profiling jobs over ``corpus_lines`` and the raw ``word_lists`` files.

Jobs with a ``dest`` also write their rows there as tab-separated lines and fail
if it exists; see :func:`reportforge.sources.sinks.report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.operators import text as ops
from reportforge.session import read_table
from reportforge.sources.manifest import ingest_manifest
from reportforge.sources.sinks import report
from reportforge.sources.text import ingest_compressed, read_word_lists


def polarity_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The positive/negative opinion lexicon built from the two raw word lists."""
    return ops.polarity_lexicon(read_table(spark, base_dir, "word_lists"))


def pos_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word to part-of-speech dictionary built from the raw lexicon file."""
    return ops.pos_lexicon(read_table(spark, base_dir, "word_lists"))


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence of the corpus with its line and position."""
    return ops.corpus_tokens(read_table(spark, base_dir, "corpus_lines"))


def sentiment_totals(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Corpus-wide counts of positive and negative word occurrences."""
    lexicon = ops.polarity_lexicon(read_table(spark, base_dir, "word_lists"))
    rows = ops.sentiment_totals(read_table(spark, base_dir, "corpus_lines"), lexicon)
    return report(rows, "sentiment-totals", dest)


def pos_distribution(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Token occurrences per word length and part of speech."""
    lexicon = ops.pos_lexicon(read_table(spark, base_dir, "word_lists"))
    rows = ops.pos_distribution(read_table(spark, base_dir, "corpus_lines"), lexicon)
    return report(rows, "pos-distribution", dest)


def word_length_profile(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Per word length: tagged token count and palindrome count."""
    lexicon = ops.pos_lexicon(read_table(spark, base_dir, "word_lists"))
    rows = ops.word_length_profile(read_table(spark, base_dir, "corpus_lines"), lexicon)
    return report(rows, "word-length-profile", dest)


def untagged_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every corpus word of five or more code points that the lexicon leaves untagged."""
    lexicon = ops.pos_lexicon(read_table(spark, base_dir, "word_lists"))
    return ops.untagged_tokens(read_table(spark, base_dir, "corpus_lines"), lexicon)


def corpus_file_report(
    spark: SparkSession, corpus: str, pos_lexicon_file: str, word_lists: DataFrame, dest: str | None = None
) -> DataFrame:
    """Opinion words, tagged words and palindromes of every file of a compressed corpus.

    ``corpus`` is a folder of text files, each decompressed by its suffix;
    ``pos_lexicon_file`` is the part-of-speech lexicon in ISO-8859-1;
    ``word_lists`` holds the opinion words.
    """
    pos = ops.pos_lexicon(read_word_lists(spark, pos_lexicon_file, "ISO-8859-1"))
    rows = ops.file_profile(ingest_compressed(spark, corpus), ops.polarity_lexicon(word_lists), pos)
    return report(rows, "corpus-file-report", dest)


def key_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and set phrases: the fifty pairs of neighbouring words that most exceed chance."""
    return ops.key_phrases(read_table(spark, base_dir, "corpus_lines"))


def corpus_deliveries(manifest: DataFrame, dest: str) -> DataFrame:
    """(archive, delivered, stored_name, n_bytes, md5): download and unpack a manifest's archives into the table at ``dest``.

    Run again over the same table, it fetches only what failed before.
    """
    found = ingest_manifest(manifest, dest, unpack=True)
    return found.select(F.col("file_name").alias("archive"), F.col("error").isNull().alias("delivered"), "stored_name", "n_bytes", "md5")
