"""Keyed trip table: the prefix-only keying equals the full keying on rows that tie late."""

from __future__ import annotations

import itertools

from reportforge.operators import trips as ops
from reportforge.sources.tables import TRIP_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in TRIP_COLUMNS)


def row(i, **over):
    base = {c: f"{c}-{i}" for c in TRIP_COLUMNS}
    base["id"] = str(i)
    base.update(over)
    return tuple(base[c] for c in TRIP_COLUMNS)


def test_keyed_fields_match_keyed_trips(spark):
    rows = [
        row(1), row(1, zip_code="zzz"),  # same id, differ only in the last column
        row(2, duration="9"), row(2, duration="10", start_station="A"),  # string order: "9" > "10"
        row(3, start_station=None), row(3),  # a null loses to any value
        row(4), row(4),  # identical copies
        row(5, end_station="B"), row(5, end_station="A", subscriber_type="x"),
        tuple("Trip ID" if c == "id" else c for c in TRIP_COLUMNS),  # the loaded header row
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    full = {r["id"]: r for r in ops.keyed_trips(df).collect()}
    cols = [c for c in TRIP_COLUMNS if c != "id"]
    for n in (1, 2):
        for fields in itertools.combinations(cols, n):
            got = {r["id"]: tuple(r[f] for f in fields) for r in ops.keyed_fields(df, *fields).collect()}
            assert got == {k: tuple(v[f] for f in fields) for k, v in full.items()}, fields

    agreed = {r["id"]: tuple(r)[1:] for r in ops.agreed_fields(df, "zip_code", "start_station").collect()}
    assert agreed == {k: (v["zip_code"], v["start_station"]) for k, v in full.items()}


def test_relocations_compare_each_trip_with_the_one_before(spark):
    def ride(i, bike, at, start, end):
        return row(i, bike_no=bike, start_date=at, start_station=start, end_station=end)

    rows = [
        ride(1, "x", "1/9/2014 8:00", "A", "B"), ride(2, "x", "1/10/2014 7:00", "B", "C"), ride(3, "x", "1/10/2014 18:00", "A", "C"),
        ride(30, "y", "1/9/2014 8:00", "A", "B"), ride(4, "y", "1/9/2014 8:00", "C", "A"),  # equal times: id 30 is before 4
        ride(5, "z", "1/9/2014 8:00", "A", "B"), ride(6, "z", "13/9/2014 9:00", "C", "D"), ride(7, "z", "1/9/2014 10:00", "B", "A"),
    ]
    table = ops.keyed_trips(spark.createDataFrame(rows + rows, SCHEMA))
    assert sorted(tuple(r) for r in ops.relocations(table).collect()) == [("B", "C", 1, 1), ("C", "A", 1, 1)]
