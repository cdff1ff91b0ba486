"""Streaming jobs: stop and restart from a checkpoint, replayed batches, final state.

Each test writes a table as several Parquet files into a folder, streams part
of it, restarts from the same checkpoint after more files arrive, and checks
the result table against the batch report over all rows.
"""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from reportforge.operators import reviews as review_ops
from reportforge.operators import text as text_ops
from reportforge.operators import trips as trip_ops
from reportforge.session import read_table
from reportforge.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA
from reportforge.streaming import jobs
from reportforge.streaming.sink import batch_writer, read_current, snapshot
from tests.conftest import data_dir, normalise


def write_parts(df, folder, n_parts, start=0):
    """Write ``df`` as ``n_parts`` files named part-<i>.parquet in ``folder``."""
    pieces = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % n_parts)
    for i in range(n_parts):
        pieces.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/tmp-{start + i}")
    return [f"{folder}/tmp-{start + i}" for i in range(n_parts)]


def move_in(spark, written, folder, names):
    """Expose written pieces to the stream as top-level files of ``folder``."""
    import glob
    import os

    for src, name in zip(written, names):
        (part,) = glob.glob(f"{src}/part-*.parquet")
        os.link(part, f"{folder}/{name}")


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_review_stats_resume_without_loss_or_double_count(spark, sf001, tmp_path):
    reviews = read_table(spark, sf001, "reviews")
    stage, src = tmp_path / "stage", tmp_path / "src"
    stage.mkdir()
    src.mkdir()
    written = write_parts(reviews, str(stage), 4)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    move_in(spark, written[:2], str(src), ["a.parquet", "b.parquet"])
    first = jobs.run_review_stats(spark, jobs.reviews_stream(spark, str(src), max_files=1), table, ckpt)
    assert first.count() > 0

    # restart after more files arrive; also a replay of the last batch changes nothing
    move_in(spark, written[2:], str(src), ["c.parquet", "d.parquet"])
    final = jobs.run_review_stats(spark, jobs.reviews_stream(spark, str(src), max_files=1), table, ckpt)
    want = review_ops.business_rating_stats(reviews).select("business_id", "n", "avg_stars")
    assert rows(final.select("business_id", "n", "avg_stars")) == rows(want)


def test_trip_upsert_matches_keyed_load_whatever_the_order(spark, sf001, tmp_path):
    trips = read_table(spark, sf001, "bike_trips")
    # deliver every row twice, the second copy in a later batch
    stage, src = tmp_path / "stage", tmp_path / "src"
    stage.mkdir()
    src.mkdir()
    written = write_parts(trips, str(stage), 3) + write_parts(trips, str(stage), 2, start=3)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    move_in(spark, written[:3], str(src), ["a.parquet", "b.parquet", "c.parquet"])
    jobs.run_trip_upsert(spark, jobs.trips_stream(spark, str(src), max_files=2), table, ckpt)
    move_in(spark, written[3:], str(src), ["d.parquet", "e.parquet"])
    final = jobs.run_trip_upsert(spark, jobs.trips_stream(spark, str(src), max_files=2), table, ckpt)
    want = trip_ops.keyed_trips(trips).select(*TRIP_COLUMNS)
    assert rows(final) == rows(want)


def test_sentiment_and_station_streams_match_batch(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "corpus_lines")
    word_lists = read_table(spark, sf001, "word_lists")
    trips = read_table(spark, sf001, "bike_trips")
    for name, df in (("lines", lines), ("trips", trips)):
        stage, src = tmp_path / f"{name}-stage", tmp_path / f"{name}-src"
        stage.mkdir()
        src.mkdir()
        move_in(spark, write_parts(df, str(stage), 3), str(src), ["a.parquet", "b.parquet", "c.parquet"])

    got = jobs.run_sentiment(
        spark, jobs.corpus_stream(spark, str(tmp_path / "lines-src"), max_files=1), word_lists,
        str(tmp_path / "s-table"), str(tmp_path / "s-ckpt"),
    )
    want = text_ops.sentiment_totals(lines, text_ops.polarity_lexicon(word_lists))
    assert rows(got) == rows(want.select("polarity", "n"))

    got = jobs.run_station_counts(
        spark, jobs.trips_stream(spark, str(tmp_path / "trips-src"), max_files=1),
        str(tmp_path / "t-table"), str(tmp_path / "t-ckpt"),
    )
    want = trips.filter(F.col("id") != trip_ops.HEADER_ID).groupBy("start_station").agg(F.count(F.lit(1)).alias("n"))
    assert rows(got) == rows(want)


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path):
    table = str(tmp_path / "table")
    write = batch_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n bigint"), 0)
    # a batch that failed half-way is re-run with the same id: no duplicate rows
    write(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    write(spark.createDataFrame([("a", 3), ("c", 1)], "k string, n bigint"), 1)
    assert rows(read_current(spark, table, ["k"])) == [("a", 3), ("b", 1), ("c", 1)]


def test_snapshot_holds_current_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    write = batch_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n bigint"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    snap = snapshot(spark, table, ["k"], str(tmp_path / "snap"))
    assert rows(snap) == [("a", 5), ("b", 1)]


@pytest.mark.parametrize("parts", [None, 3])
def test_streams_read_single_files_and_folders(spark, tmp_path, parts):
    from reportforge.plans import business_reports, stream_jobs, trip_reports

    source, base = data_dir("sf0.001"), str(tmp_path)
    for name in ("reviews", "bike_trips"):
        if parts is None:
            shutil.copy(f"{source}/{name}.parquet", base)
        else:
            read_table(spark, source, name).repartition(parts).write.parquet(f"{base}/{name}.parquet")
    # A neighbour whose name contains the table's name is not part of it.
    shutil.copy(f"{source}/links.parquet", f"{base}/reviews.parquet.old")
    stats = normalise([tuple(r) for r in stream_jobs.review_stats_stream(spark, base).collect()])
    assert stats == normalise([tuple(r) for r in business_reports.business_rating_stats(spark, source).collect()])
    trips = stream_jobs.trip_table_upsert_stream(spark, base)
    assert normalise(map(tuple, trips.collect())) == normalise(map(tuple, trip_reports.trip_table_load(spark, source).collect()))


def trip(i, **over):
    """A made-up trip row."""
    given = {c: "" for c in TRIP_COLUMNS} | {"id": str(i), "end_date": f"1/2/2014 {i % 24}:05", "end_station": f"s{i}", "bike_no": "b"}
    return tuple((given | over)[c] for c in TRIP_COLUMNS)


def test_merged_trips_are_stored_once_and_survive_failures(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "trips")
    table = jobs.trip_table(spark, path, merge_every=3)
    given = []
    for number in range(11):
        rows_now = [trip(i, duration=str(number)) for i in range(number, number + 4)]
        given += rows_now
        batch = spark.createDataFrame(rows_now, TRIP_SCHEMA)
        if number == 5:
            # The merge after this batch fails; the batch is then delivered again, to a restarted job.
            with monkeypatch.context() as failing:
                failing.setattr(table, "read", lambda: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    table.write(batch, number)
            assert rows(jobs.trip_table(spark, path).read()) == rows(trip_ops.keyed_trips(spark.createDataFrame(given, TRIP_SCHEMA)))
        table.write(batch, number)
        assert rows(table.read()) == rows(trip_ops.keyed_trips(spark.createDataFrame(given, TRIP_SCHEMA)))
    folders = sorted(f.name for f in (tmp_path / "trips").iterdir())
    assert folders == ["batch-10", "batch-6", "batch-7", "batch-8", "batch-9", "merged-5", "merged-8"]
    merged = spark.read.parquet(f"{path}/merged-8")
    assert merged.count() == merged.select("id").distinct().count() == 12
    # A restarted job doesn't remove what an earlier one stored.
    again = jobs.trip_table(spark, path, merge_every=1)
    again.write(spark.createDataFrame([trip(99)], TRIP_SCHEMA), 11)
    assert again.read().count() == 15 and (tmp_path / "trips" / "merged-5").exists()


def test_bike_falls_back_when_its_last_trip_was_anothers(spark, tmp_path):
    table = jobs.trip_table(spark, str(tmp_path / "trips"))

    def positions():
        return {r["bike_no"]: (r["station"], r["since"], r["trip_id"]) for r in trip_ops.bike_positions(table.read()).collect()}

    assert positions() == {}
    table.write(spark.createDataFrame([trip(3), trip(7), trip(8, end_date="2/30/2014 1:00"), trip(10, end_date="1/2/2014 7:05")], TRIP_SCHEMA), 0)
    assert positions() == {"b": ("s7", "2014-01-02 07:05", "7")}
    table.write(spark.createDataFrame([trip(7, duration="9", bike_no="c"), trip(1)], TRIP_SCHEMA), 1)
    assert positions() == {"b": ("s10", "2014-01-02 07:05", "10"), "c": ("s7", "2014-01-02 07:05", "7")}
