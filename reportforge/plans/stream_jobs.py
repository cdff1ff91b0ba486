"""Streaming jobs run over a table folder: each reads its table as a stream of
appended files and returns the result table once everything available is in.

State and result tables live in a fresh folder under the session's checkpoint
root; pass your own ``table``/``checkpoint`` paths to the ``run_*`` functions
of :mod:`reportforge.streaming.jobs` to resume a long-running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportforge.session import read_table, scratch_path
from reportforge.streaming import jobs


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def _table_files(base_dir: str, table: str) -> str:
    """A pattern that matches only the table's own path, be it one file or a folder of part files.

    A stream can start from a plain path only if that is a folder.
    """
    return f"{base_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def review_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-business review count and mean stars, maintained from a review stream."""
    table, ckpt = _paths(spark, "review-stats-stream")
    stream = jobs.reviews_stream(spark, _table_files(base_dir, "reviews"))
    return jobs.run_review_stats(spark, stream, table, ckpt)


def sentiment_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive/negative word occurrence totals, maintained from a corpus-line stream."""
    table, ckpt = _paths(spark, "sentiment-stream")
    stream = jobs.corpus_stream(spark, _table_files(base_dir, "corpus_lines"))
    return jobs.run_sentiment(spark, stream, read_table(spark, base_dir, "word_lists"), table, ckpt)


def trip_station_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip counts per start station, maintained from a trip-row stream."""
    table, ckpt = _paths(spark, "station-stream")
    stream = jobs.trips_stream(spark, _table_files(base_dir, "bike_trips"))
    return jobs.run_station_counts(spark, stream, table, ckpt)


def trip_table_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed trip table, maintained by upserting a trip-row stream."""
    table, ckpt = _paths(spark, "trip-upsert-stream")
    stream = jobs.trips_stream(spark, _table_files(base_dir, "bike_trips"))
    return jobs.run_trip_upsert(spark, stream, table, ckpt)


def bike_positions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every bike stands now, maintained from a stream of trips and corrected trips."""
    table, ckpt = _paths(spark, "bike-positions-stream")
    stream = jobs.trips_stream(spark, _table_files(base_dir, "bike_trips"))
    return jobs.run_bike_positions(spark, stream, table, ckpt)


def category_acceptance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly acceptance rate per top-level item category, maintained from a recommendation-log stream."""
    table, ckpt = _paths(spark, "category-acceptance-stream")
    stream = jobs.rec_log_stream(spark, _table_files(base_dir, "rec_log"))
    return jobs.run_category_acceptance(spark, stream, read_table(spark, base_dir, "rec_items"), table, ckpt)
