"""Reports on small inputs with results worked out by hand, and what they write."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from reportforge.operators import reviews, text, trips
from reportforge.plans import business_reports
from reportforge.sources.sinks import report
from reportforge.sources.tables import TRIP_COLUMNS


def rows(df):
    return [tuple(r) for r in df.collect()]


def businesses(spark, *addresses):
    return spark.createDataFrame([(f"b{i}", a, "List(Restaurants)") for i, a in enumerate(addresses)], "business_id string, full_address string, categories string")


def stars(spark, *given):
    return spark.createDataFrame(
        [(str(i), user, business, s) for i, (user, business, s) in enumerate(given)],
        "review_id string, user_id string, business_id string, stars double",
    )


def test_report_is_one_escaped_line_per_row(spark, tmp_path):
    dest = str(tmp_path / "out")
    df = spark.createDataFrame([("a\tb\nc\\", None, 1.5)], "x string, y string, z double")
    assert rows(report(df, "case", dest)) == rows(df)
    assert rows(spark.read.text(dest)) == [("a\\tb\\nc\\\\\t\t1.5",)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        report(df, "case", dest)


def test_job_writes_its_rows(spark, sf001, tmp_path):
    dest = str(tmp_path / "zips")
    got = business_reports.top_zip_codes(spark, sf001, dest=dest).collect()
    assert sorted(r[0] for r in rows(spark.read.text(dest))) == sorted(f"{r['zip']}\t{r['n']}" for r in got)


def test_state_token_and_zip(spark):
    ny = businesses(spark, "1 NY Plaza Ithaca, NY 14850", "2 SONY Rd")
    assert [r[0] for r in rows(reviews.businesses_in_state(ny))] == ["b0", "b0"]
    zips = businesses(spark, "x 94301", "x Texas", "x 94301-1234")
    assert rows(reviews.top_zip_codes(zips)) == [("94301", 1), ("Texas", 1)]


def test_name_mean_pools_reviews(spark):
    users = spark.createDataFrame([("u1", "Ada"), ("u2", "Ada")], "user_id string, name string")
    given = stars(spark, ("u1", "b", 5.0), ("u1", "b", 5.0), ("u2", "b", 2.0))
    assert rows(reviews.avg_rating_by_name(users, given, "Ada")) == [("Ada", 4.0)]


def test_repeated_listing_repeats_its_reviews(spark):
    listed = businesses(spark, "Stanford").union(businesses(spark, "Stanford"))
    given = stars(spark, *[("u", "b0", 1.0)] * 3)
    assert reviews.reviews_for_location(listed, given).count() == 6


def test_category_ratings(spark):
    listed = spark.createDataFrame(
        [("a", "x", "List( Bars, Food,,Bars)"), ("a", "x", "List(Food (fast))"), ("b", "x", "no brackets"), ("c", "x", None)],
        "business_id string, full_address string, categories string",
    )
    given = stars(spark, ("u", "a", 1.0), ("u", "a", 4.0), ("u", "b", 5.0), ("u", "a", None))
    assert sorted(rows(reviews.category_ratings(listed, given))) == [
        ("Bars", 1, 2, 2.5), ("Food", 1, 2, 2.5), ("Food (fast)", 1, 2, 2.5)
    ]


def trip(i, **values):
    return tuple({"id": str(i), **values}.get(c, "") for c in TRIP_COLUMNS)


def test_station_mean_uses_valid_durations(spark):
    given = [trip(i, duration=d, start_station="S") for i, d in enumerate(["3", "4", "-5", "2.5", ""])]
    df = spark.createDataFrame(given, ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    assert rows(trips.station_mean_duration(df)) == [("S", 3)]


def test_hourly_balance(spark):
    given = [
        trip(1, start_station="A", start_date="3/9/2014 2:59", end_station="B", end_date="03/09/2014 03:10"),
        trip(2, start_station="A", start_date="2/30/2014 1:00", end_station="A", end_date="3/9/2014 2:05"),
        trip(3, start_station="B", start_date="3/9/2014 24:00", end_station="A", end_date="3/10/2014 0:00"),
        trip(4, start_station="B", start_date="3/9/2014 3:10 ", end_station="C", end_date=""),
    ]
    df = spark.createDataFrame(given, ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    assert sorted(rows(trips.hourly_balance(df))) == [
        ("A", "2014-03-09 02", 1, 1, 0), ("A", "2014-03-10 00", 0, 1, 1), ("B", "2014-03-09 03", 0, 1, 1)
    ]


def test_opinion_and_length_profiles(spark):
    def lines(*given):
        return spark.createDataFrame([(f"f{i}", i, t) for i, t in enumerate(given)], "file_name string, line_no bigint, line string")

    lists = [("positive-words.txt", w) for w in ("good", "odd", "zippy")] + [("negative-words.txt", "odd")]
    lists += [("pos-lexicon.txt", w) for w in ("level×NA", "house×N", "house×tN", "cat×N")]
    words = spark.createDataFrame([(n, i, w) for i, (n, w) in enumerate(lists)], "list_name string, line_no bigint, line string")
    polarity, pos = text.polarity_lexicon(words), text.pos_lexicon(words)
    assert sorted(rows(pos)) == [("house", "verb"), ("level", "noun")]
    assert sorted(rows(text.sentiment_totals(lines("good Good good, odd zippy"), polarity))) == [("negative", 1), ("positive", 2)]
    words_line = "level house kayak abccba Level unknown"
    assert sorted(rows(text.word_length_profile(lines(words_line), pos))) == [(5, 2, 2), (6, 0, 1)]
    assert sorted(rows(text.file_profile(lines("good Good good, odd zippy", " ", words_line), polarity, pos))) == [
        ("f0", 5, 2, 1, 0, 0), ("f1", 0, 0, 0, 0, 0), ("f2", 6, 0, 0, 2, 3)
    ]
