"""Bike-trip report jobs over the raw ``bike_trips`` export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportforge.operators import trips as ops
from reportforge.session import read_table
from reportforge.sources.sinks import stored_table


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bike_trips")


def trip_table_load(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Write the keyed trip table (one row per trip id, header removed) and return it.

    It goes to ``dest``, which must not exist, or without one to a new folder
    under the shared checkpoint folder.
    """
    return stored_table(ops.keyed_trips(_trips(spark, base_dir)), "trip-table", dest)


def top_start_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten stations where the most trips start."""
    return ops.top_start_stations(_trips(spark, base_dir), k)


def top_end_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten stations where the most trips end."""
    return ops.top_end_stations(_trips(spark, base_dir), k)


def top_station_pairs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest start-to-end station flows."""
    return ops.top_station_pairs(_trips(spark, base_dir), k)


def top_stations_by_mean_duration(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten start stations with the longest truncated mean duration."""
    return ops.top_stations_by_duration(_trips(spark, base_dir), k)


def san_francisco_station_durations(
    spark: SparkSession, base_dir: str, text: str = "San Francisco"
) -> DataFrame:
    """Truncated mean duration of every start station whose name mentions San Francisco."""
    return ops.station_mean_duration(_trips(spark, base_dir), text)


def zip_with_most_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rider zip code seen with the most distinct start stations."""
    return ops.zip_with_most_stations(_trips(spark, base_dir))


def subscriber_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per subscriber type."""
    return ops.subscriber_counts(_trips(spark, base_dir))


def trip_duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of valid trip durations."""
    return ops.duration_summary(_trips(spark, base_dir))


def zip_station_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct start stations per rider zip code."""
    return ops.stations_per_zip_approx(_trips(spark, base_dir))


def station_hourly_balance(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Bikes leaving and reaching each station hour by hour, from the trip table stored at ``dest``."""
    return ops.hourly_balance(trip_table_load(spark, base_dir, dest))


def bike_relocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bikes staff moved between each two stations."""
    return ops.relocations(ops.keyed_trips(_trips(spark, base_dir)))
