"""The operators applied to whole tables, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.llm.exact_dedup import mark_copies
from reportforge.llm.licenses import scan_licenses
from reportforge.llm.line_dedup import drop_repeated_lines
from reportforge.llm.mixing import mix_documents
from reportforge.llm.near_dedup import near_components
from reportforge.llm.packing import pack_documents
from reportforge.llm.page_text import extract_pages
from reportforge.llm.quality import judge_documents
from reportforge.llm.simhash import simhash_components
from reportforge.llm.token_store import read_documents, with_global_start, write_token_shards
from reportforge.llm.tokens import vocabulary_file
from reportforge.session import read_table, scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
STORE_VOCABULARY = "byte_bpe_50k.json"


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), vocabulary_file(PACKING_VOCABULARY), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return mark_copies(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_components(read_table(spark, base_dir, "documents"), shingle_words=3, similarity_percent=90)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in documents, with family and place."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token shards and report what the files hold for each."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, base_dir, "documents"), path, vocabulary_file(STORE_VOCABULARY), end_id=2)
    shards = spark.read.parquet(path)
    documents = read_documents(shards).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_global_start(documents, shards).select("doc_id", "start", "n_tokens", "ids_crc32")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_documents(read_table(spark, base_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "broken_rule")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, base_dir, "pages"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    mixed = mix_documents(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def fingerprint_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash_components(read_table(spark, base_dir, "documents"), shingle_words=3)
