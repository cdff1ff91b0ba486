"""Streaming jobs: running review statistics, sentiment totals, station counts, trip upserts.

Every job has two parts: ``*_frame`` builds the streaming DataFrame (pure
plan, usable with any sink or trigger) and ``run_*`` drives it with the
idempotent keyed sink and returns the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.functions.text import tokens
from reportforge.operators import text as text_ops
from reportforge.operators.trips import HEADER_ID, bike_positions, keyed_trips
from reportforge.sources.tables import (
    CORPUS_LINE_SCHEMA,
    REVIEW_SCHEMA,
    SCHEMAS,
    TRIP_SCHEMA,
)
from reportforge.streaming.merged_table import MERGE_EVERY, MergedTable, run_into
from reportforge.streaming.sink import read_current, run_available, use_rocksdb_state


def stream_files(
    spark: SparkSession,
    folder: str,
    schema,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appended to ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ---- review statistics -------------------------------------------------------

def review_stats_frame(reviews: DataFrame) -> DataFrame:
    """Running (n, sum of stars) per business over rated reviews."""
    rated = reviews.filter(F.col("stars").isNotNull())
    return rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("sum_stars")
    )


def run_review_stats(spark: SparkSession, reviews: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drive the review statistics stream; return (business_id, n, avg_stars)."""
    use_rocksdb_state(spark)
    run_available(review_stats_frame(reviews), table, checkpoint)
    current = read_current(spark, table, ["business_id"])
    return current.select("business_id", "n", (F.col("sum_stars") / F.col("n")).alias("avg_stars"))


# ---- sentiment totals ----------------------------------------------------------

def sentiment_frame(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running positive/negative token occurrence counts.

    Each micro-batch's tokens are joined to the static lexicon (a stream-static
    join; the lexicon is broadcast after its size is checked) and counted per polarity.
    """
    toks = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    hits = toks.join(lexicon, "word", "inner")
    return hits.groupBy("polarity").agg(F.count(F.lit(1)).alias("n"))


def run_sentiment(
    spark: SparkSession, lines: DataFrame, word_lists: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Drive the sentiment stream; return (polarity, n)."""
    use_rocksdb_state(spark)
    lexicon = text_ops.polarity_lexicon(word_lists).cache()
    try:
        run_available(sentiment_frame(lines, lexicon), table, checkpoint)
    finally:
        lexicon.unpersist()
    return read_current(spark, table, ["polarity"]).select("polarity", "n")


# ---- trips -------------------------------------------------------------------------

def station_counts_frame(trips: DataFrame) -> DataFrame:
    """Running trip counts per start station; the loaded header row is ignored."""
    body = trips.filter(F.col("id") != HEADER_ID)
    return body.groupBy("start_station").agg(F.count(F.lit(1)).alias("n"))


def run_station_counts(spark: SparkSession, trips: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drive the station-count stream; return (start_station, n)."""
    use_rocksdb_state(spark)
    run_available(station_counts_frame(trips), table, checkpoint)
    return read_current(spark, table, ["start_station"]).select("start_station", "n")


def trip_table(spark: SparkSession, path: str, merge_every: int = MERGE_EVERY) -> MergedTable:
    """The keyed trip table at ``path``, to be fed from a stream of trip rows.

    The greatest row of an id wins whatever the order, so rows that are delivered
    again change nothing.
    """
    return MergedTable(spark, path, TRIP_SCHEMA, keyed_trips, merge_every)


def run_trip_upsert(spark: SparkSession, trips: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drive the trip upsert stream; return the current keyed trip table."""
    return run_into(trip_table(spark, table), trips, checkpoint)


def run_bike_positions(spark: SparkSession, trips: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drive the trip upsert stream; return where every bike stands.

    Positions are taken from the stored trips, so a corrected trip that turns out to
    be another bike's puts the first bike back where its last remaining trip ended.
    """
    return bike_positions(run_trip_upsert(spark, trips, table, checkpoint))


# ---- recommendations ---------------------------------------------------------------

def category_acceptance_frame(rec_log: DataFrame, items: DataFrame) -> DataFrame:
    """Running (shown, accepted) per top-level item category and hour.

    There is no watermark: a late row counts in its own hour however late it is,
    and state holds one entry per category and hour.
    """
    top_level = items.select("item_id", F.substring_index("category", ".", 1).alias("category"))
    hour = F.col("unix_ts") - F.pmod(F.col("unix_ts"), F.lit(3600))
    return (
        rec_log.join(top_level, "item_id")
        .groupBy("category", hour.cast("bigint").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("shown"), F.count_if(F.col("result") != -1).alias("accepted"))
    )


def run_category_acceptance(
    spark: SparkSession, rec_log: DataFrame, items: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Drive the acceptance stream; return (category, hour_start, shown, accepted, rate)."""
    use_rocksdb_state(spark)
    run_available(category_acceptance_frame(rec_log, items), table, checkpoint)
    current = read_current(spark, table, ["category", "hour_start"])
    return current.withColumn("rate", F.col("accepted") / F.col("shown"))


def reviews_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, folder, REVIEW_SCHEMA, pattern, max_files)


def corpus_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, folder, CORPUS_LINE_SCHEMA, pattern, max_files)


def rec_log_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, folder, SCHEMAS["rec_log"], pattern, max_files)


def trips_stream(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, folder, TRIP_SCHEMA, pattern, max_files)


# Reference SQL (DuckDB dialect) for the final result of each stream, over the
# whole source table.
REVIEW_STATS_STREAM_SQL = """
SELECT business_id, COUNT(stars) AS n, AVG(stars) AS avg_stars
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id
"""

TRIP_STATION_COUNTS_STREAM_SQL = """
SELECT start_station, COUNT(*) AS n FROM bike_trips WHERE id <> 'Trip ID' GROUP BY start_station
"""

CATEGORY_ACCEPTANCE_STREAM_SQL = """
SELECT split_part(i.category, '.', 1) AS category, l.unix_ts // 3600 * 3600 AS hour_start, COUNT(*) AS shown,
       COUNT(*) FILTER (l.result <> -1) AS accepted, COUNT(*) FILTER (l.result <> -1) / COUNT(*) AS rate
FROM rec_log l JOIN rec_items i ON i.item_id = l.item_id GROUP BY 1, 2
"""
