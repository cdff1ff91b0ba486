"""Bike-trip reports over the keyed trip table.

The raw export arrives with every field as text, its own header row loaded as
data, repeated rows, and corrected rows that reuse an id.  ``keyed_trips``
turns it into one row per trip id; every report reads that table, so a
corrected trip is counted once.

Plan notes for large inputs: keying is one shuffle by id (ids are near-unique,
so no key is hot).  The station reports then aggregate with partial (map-side)
aggregation, which absorbs a station holding a large share of all trips, and
rank with a per-partition top-k.  Durations are summed as DECIMAL(38,0), so the
sum is exact even for huge values, and divided with integer ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.functions.parsing import ascii_long
from reportforge.operators.relational import column_summary, distinct_pairs, filter_text, top_k
from reportforge.session import durable
from reportforge.sources.tables import TRIP_COLUMNS

# The id value of the export's header row when it is loaded as data.
HEADER_ID = "Trip ID"
# The subscriber_type value of that header row.
HEADER_SUBSCRIBER_TYPE = "Subscriber Type"
# The zip code placeholder for "no zip given".
MISSING_ZIP = "nil"


def without_header(trips: DataFrame) -> DataFrame:
    """Drop the loaded header row(s)."""
    return trips.filter(F.col("id") != HEADER_ID)


def keyed_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id, header removed.

    Among differing rows of one id the greatest wins, comparing the eleven
    fields as strings in column order; identical copies collapse.  The choice
    depends only on the rows, never on arrival order, so reloading the same
    rows gives the same table.
    """
    cols = list(TRIP_COLUMNS)
    best = without_header(trips).groupBy("id").agg(F.max(F.struct(*cols)).alias("_t"))
    return best.select(*[F.col(f"_t.{c}").alias(c) for c in cols])


def keyed_fields(trips: DataFrame, *fields: str) -> DataFrame:
    """``(id, *fields)`` of the keyed trip table, reading only the columns it must.

    Rows are compared field by field in column order, so the winning row's
    values up to a column are the greatest prefix up to that column: a report
    needing ``start_station`` reads ``duration``, ``start_date`` and
    ``start_station`` only, and gets exactly what ``keyed_trips`` would give.
    """
    cols = list(TRIP_COLUMNS)
    last = max(cols.index(f) for f in fields)
    prefix = cols[1 : last + 1]
    best = without_header(trips).groupBy("id").agg(F.max(F.struct(*prefix)).alias("_t"))
    return best.select("id", *[F.col(f"_t.{f}").alias(f) for f in fields])


def valid_duration(col: str = "duration") -> Column:
    """Duration in seconds when the text is all ASCII digits and fits in 64 bits."""
    return ascii_long(F.col(col))


def clean_numeric(df: DataFrame, col: str = "duration") -> DataFrame:
    """Keep rows whose ``col`` is a valid all-digit number, cast to bigint."""
    return df.withColumn(col, valid_duration(col)).filter(F.col(col).isNotNull())


def _station_counts(trips: DataFrame, station: str) -> DataFrame:
    return trips.groupBy(station).agg(F.count(F.lit(1)).alias("n"))


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations where the most trips start; ties by name."""
    counts = _station_counts(keyed_fields(trips, "start_station"), "start_station")
    return top_k(counts, k, F.col("n").desc(), F.col("start_station").asc())


def top_end_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations where the most trips end; ties by name."""
    counts = _station_counts(keyed_fields(trips, "end_station"), "end_station")
    return top_k(counts, k, F.col("n").desc(), F.col("end_station").asc())


def station_mean_duration(trips: DataFrame, text: str | None = None) -> DataFrame:
    """Truncated mean of valid durations per start station.

    ``floor(sum / count)`` with an exact sum; stations without a valid
    duration are absent.  With ``text``, only stations whose name contains it.
    """
    keyed = keyed_fields(trips, "start_station", "duration")
    if text is not None:
        keyed = filter_text(keyed, "start_station", text)
    durations = clean_numeric(keyed.select("start_station", "duration"))
    return durations.groupBy("start_station").agg(
        F.expr("sum(cast(duration AS DECIMAL(38,0))) div count(duration)").alias("avg_duration")
    )


def top_station_pairs(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (start_station, end_station) flows; ties by the two names.

    Counted with partial aggregation over the keyed trips, so a pair holding a
    large share of all trips costs one partial row per task.
    """
    counts = keyed_fields(trips, "start_station", "end_station").groupBy("start_station", "end_station").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k(
        counts, k, F.col("n").desc(), F.col("start_station").asc_nulls_last(), F.col("end_station").asc_nulls_last()
    )


def top_stations_by_duration(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` start stations with the longest truncated mean duration."""
    means = station_mean_duration(trips)
    return top_k(means, k, F.col("avg_duration").desc(), F.col("start_station").asc())


def agreed_fields(trips: DataFrame, *fields: str) -> DataFrame:
    """``(id, *fields)`` of the keyed trip table, for fields far to the right.

    Nearly all ids have one row, or equal ones.  Two hashes of the whole row show
    which ids don't, and only their rows are compared field by field; of the others
    just the fields asked for are shuffled.
    """
    rows = without_header(trips)
    whole = F.struct(F.xxhash64(*TRIP_COLUMNS), F.xxhash64(F.lit(1), *TRIP_COLUMNS))
    seen = durable(
        rows.groupBy("id").agg(F.max(F.struct(*fields)).alias("_t"), (F.min(whole) != F.max(whole)).alias("_differ"))
    )
    differing = seen.filter("_differ").select("id")
    agreed = seen.filter("not _differ").select("id", *[F.col(f"_t.{f}").alias(f) for f in fields])
    return agreed.unionByName(keyed_trips(rows.join(differing, "id", "left_semi")).select("id", *fields))


def zip_with_most_stations(trips: DataFrame, k: int = 1) -> DataFrame:
    """The zip code(s) seen with the most distinct start stations, ``nil`` excluded."""
    riders = filter_text(agreed_fields(trips, "zip_code", "start_station"), "zip_code", MISSING_ZIP, "not_equals")
    counts = distinct_pairs(riders, "zip_code", "start_station").groupBy("zip_code").agg(F.count(F.lit(1)).alias("n_stations"))
    return top_k(counts, k, F.col("n_stations").desc(), F.col("zip_code").asc())


def subscriber_counts(trips: DataFrame) -> DataFrame:
    """Trips per subscriber type, excluding the header value."""
    keyed = keyed_fields(trips, "subscriber_type").filter(F.col("subscriber_type") != HEADER_SUBSCRIBER_TYPE)
    return keyed.groupBy("subscriber_type").agg(F.count(F.lit(1)).alias("n"))


def duration_summary(trips: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of valid durations."""
    durations = clean_numeric(keyed_fields(trips, "duration").select("duration"))
    return column_summary(durations, ["duration"])


def stations_per_zip_approx(trips: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Approximate distinct start stations per rider zip code over raw rows."""
    rows = without_header(trips).filter(F.col("zip_code") != MISSING_ZIP)
    return rows.groupBy("zip_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("start_station", F.lit(lg_registers))).alias("n_stations_approx")
    )


def trip_minute(date: Column) -> Column:
    """``YYYY-MM-DD HH:MM`` of a local time written ``M/D/YYYY H:MM``; NULL for other text and impossible dates.

    The parts are checked without a time zone, so hours skipped by a clock change stay as written.
    """
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
    month, day, year, hour, minute = (F.regexp_extract(date, pattern, i) for i in range(1, 6))
    exists = F.try_make_timestamp_ntz(*[p.try_cast("int") for p in (year, month, day, hour, minute)], F.lit(0)).isNotNull()
    text = F.format_string("%s-%s-%s %s:%s", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"), F.lpad(hour, 2, "0"), minute)
    return F.when(exists, text)


def trip_hour(date: Column) -> Column:
    """``YYYY-MM-DD HH`` of a local time, by the rules of :func:`trip_minute`."""
    return F.substring(trip_minute(date), 1, 13)


def hourly_balance(keyed: DataFrame) -> DataFrame:
    """(station, hour, departures, arrivals, balance) from the keyed trip table.

    ``balance`` is what the station has gained since its first trip.  Trips are
    counted per station and hour first, so the running sum over a busy station
    reads one row per hour.
    """
    ends = F.array(
        F.struct(F.col("start_station").alias("station"), trip_hour(F.col("start_date")).alias("hour"), F.lit(1).alias("out")),
        F.struct(F.col("end_station").alias("station"), trip_hour(F.col("end_date")).alias("hour"), F.lit(0).alias("out")),
    )
    moves = keyed.select(F.inline(ends)).filter(F.col("hour").isNotNull())
    hours = moves.groupBy("station", "hour").agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals")
    )
    so_far = Window.partitionBy("station").orderBy("hour")
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def bike_positions(keyed: DataFrame) -> DataFrame:
    """(bike_no, station, since, trip_id): where each bike's last trip ended, from the keyed trip table.

    The latest end counts, of equal times the trip with the greatest id; trips
    without a valid end are left out.
    """
    ended = keyed.select("bike_no", "id", "end_station", trip_minute(F.col("end_date")).alias("since")).filter("since is not null")
    last = F.max(F.struct("since", "id", "end_station")).alias("_t")
    return ended.groupBy("bike_no").agg(last).select(
        "bike_no", F.col("_t.end_station").alias("station"), F.col("_t.since").alias("since"), F.col("_t.id").alias("trip_id")
    )


def relocations(keyed: DataFrame) -> DataFrame:
    """(from_station, to_station, moves, bikes): bikes whose next trip started elsewhere than the last one ended.

    Trips are in order of their start, equal times by id; those without a valid
    start are left out.
    """
    started = keyed.withColumn("_at", trip_minute(F.col("start_date"))).filter("_at is not null")
    trips = Window.partitionBy("bike_no").orderBy("_at", "id")
    moved = started.select("bike_no", F.lag("end_station").over(trips).alias("from_station"), F.col("start_station").alias("to_station"))
    return moved.filter("from_station <> to_station").groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("bike_no").alias("bikes")
    )


# Reference SQL (DuckDB dialect) over a table named bike_trips.
KEYED_TRIPS_SQL = """
SELECT DISTINCT ON (id) id, duration, start_date, start_station, start_terminal, end_date,
       end_station, end_terminal, bike_no, subscriber_type, zip_code
FROM bike_trips WHERE id <> 'Trip ID'
ORDER BY id, duration DESC, start_date DESC, start_station DESC, start_terminal DESC,
         end_date DESC, end_station DESC, end_terminal DESC, bike_no DESC,
         subscriber_type DESC, zip_code DESC
"""

_VALID = "CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS BIGINT) END"

TRIP_TABLE_LOAD_SQL = KEYED_TRIPS_SQL

TOP_START_STATIONS_SQL = f"""
SELECT start_station, COUNT(*) AS n FROM ({KEYED_TRIPS_SQL}) t
GROUP BY start_station ORDER BY n DESC, start_station LIMIT 10
"""

TOP_STATION_PAIRS_SQL = f"""
SELECT start_station, end_station, COUNT(*) AS n FROM ({KEYED_TRIPS_SQL}) t
GROUP BY start_station, end_station
ORDER BY n DESC, start_station NULLS LAST, end_station NULLS LAST LIMIT 10
"""

TOP_END_STATIONS_SQL = f"""
SELECT end_station, COUNT(*) AS n FROM ({KEYED_TRIPS_SQL}) t
GROUP BY end_station ORDER BY n DESC, end_station LIMIT 10
"""

TOP_STATIONS_BY_MEAN_DURATION_SQL = f"""
WITH d AS (SELECT start_station, {_VALID} AS duration FROM ({KEYED_TRIPS_SQL}) t)
SELECT start_station, CAST(SUM(CAST(duration AS HUGEINT)) // COUNT(duration) AS BIGINT) AS avg_duration
FROM d WHERE duration IS NOT NULL GROUP BY start_station
ORDER BY avg_duration DESC, start_station LIMIT 10
"""

SAN_FRANCISCO_STATION_DURATIONS_SQL = f"""
WITH d AS (SELECT start_station, {_VALID} AS duration FROM ({KEYED_TRIPS_SQL}) t
           WHERE strpos(start_station, 'San Francisco') > 0)
SELECT start_station, CAST(SUM(CAST(duration AS HUGEINT)) // COUNT(duration) AS BIGINT) AS avg_duration
FROM d WHERE duration IS NOT NULL GROUP BY start_station
"""

ZIP_WITH_MOST_STATIONS_SQL = f"""
SELECT zip_code, COUNT(DISTINCT start_station) AS n_stations FROM ({KEYED_TRIPS_SQL}) t
WHERE zip_code <> 'nil' GROUP BY zip_code ORDER BY n_stations DESC, zip_code LIMIT 1
"""

SUBSCRIBER_TYPE_COUNTS_SQL = f"""
SELECT subscriber_type, COUNT(*) AS n FROM ({KEYED_TRIPS_SQL}) t
WHERE subscriber_type <> 'Subscriber Type' GROUP BY subscriber_type
"""

TRIP_DURATION_SUMMARY_SQL = f"""
WITH d AS (SELECT {_VALID} AS duration FROM ({KEYED_TRIPS_SQL}) t)
SELECT 'duration' AS column_name, COUNT(duration) AS n, AVG(duration) AS mean,
       STDDEV_SAMP(duration) AS stddev, MIN(duration) AS min, MAX(duration) AS max
FROM d WHERE duration IS NOT NULL
"""

_HOUR = """CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
  THEN strftime(try_strptime({0}, '%m/%d/%Y %H:%M'), '%Y-%m-%d %H') END"""

STATION_HOURLY_BALANCE_SQL = f"""
WITH t AS ({KEYED_TRIPS_SQL}),
moves AS (
  SELECT start_station AS station, {_HOUR.format("start_date")} AS hour, 1 AS departed FROM t
  UNION ALL SELECT end_station, {_HOUR.format("end_date")}, 0 FROM t),
hours AS (
  SELECT station, hour, SUM(departed)::BIGINT AS departures, SUM(1 - departed)::BIGINT AS arrivals
  FROM moves WHERE hour IS NOT NULL GROUP BY station, hour)
SELECT *, (SUM(arrivals - departures) OVER (PARTITION BY station ORDER BY hour))::BIGINT AS balance FROM hours
"""

_MINUTE = """CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
  THEN strftime(try_strptime({0}, '%m/%d/%Y %H:%M'), '%Y-%m-%d %H:%M') END"""

BIKE_POSITIONS_SQL = f"""
WITH t AS (SELECT *, {_MINUTE.format("end_date")} AS since FROM ({KEYED_TRIPS_SQL}))
SELECT DISTINCT ON (bike_no) bike_no, end_station AS station, since, id AS trip_id FROM t
WHERE since IS NOT NULL ORDER BY bike_no, since DESC, id DESC
"""

BIKE_RELOCATIONS_SQL = f"""
WITH t AS (SELECT *, {_MINUTE.format("start_date")} AS started FROM ({KEYED_TRIPS_SQL})),
m AS (SELECT bike_no, lag(end_station) OVER (PARTITION BY bike_no ORDER BY started, id) AS from_station,
             start_station AS to_station FROM t WHERE started IS NOT NULL)
SELECT from_station, to_station, COUNT(*) AS moves, COUNT(DISTINCT bike_no) AS bikes
FROM m WHERE from_station <> to_station GROUP BY from_station, to_station
"""
