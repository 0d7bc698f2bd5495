"""Column functions on small hand-built rows, including nulls and edge values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farelab.functions.geo import haversine_km
from farelab.functions.numeric import is_whole, parse_number, safe_ln, shortest_repr
from farelab.functions.timeparts import with_time_parts


def test_haversine_reference_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 90.0, 0.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r[0] for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).collect()]
    assert [round(x, 6) for x in got[:4]] == [111.194927, 111.194927, 10007.543398, 20015.086796]
    assert got[4] is None


def test_haversine_symmetric_and_non_negative(spark):
    df = spark.createDataFrame([(40.7, -73.9, 40.8, -74.0), (40.75, -73.98, 40.75, -73.98)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert all(row.x == pytest.approx(row.y) and row.x >= 0 for row in r)


@pytest.mark.parametrize(
    "ts, expected",
    [
        ("2024-01-01 03:59:59", ("Sun", 23, "pm")),
        ("2024-01-01 04:00:00", ("Mon", 0, "am")),
        ("2024-01-01 15:59:59", ("Mon", 11, "am")),
        ("2024-01-01 16:00:00", ("Mon", 12, "pm")),
    ],
)
def test_fixed_offset_time_parts(spark, ts, expected):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(ts),)], "pickup_datetime timestamp_ntz")
    r = with_time_parts(df).first()
    assert (r.day_of_week, r.hour, r.am_or_pm) == expected


def test_time_parts_of_null_pickup_are_null(spark):
    df = spark.createDataFrame([(None,)], "pickup_datetime timestamp_ntz")
    r = with_time_parts(df).first()
    assert (r.local_time, r.day_of_week, r.hour, r.am_or_pm) == (None, None, None, None)


def test_zoned_time_parts_follow_daylight_saving(spark):
    rows = [(dt.datetime(2024, 7, 1, 12),), (dt.datetime(2024, 1, 15, 12),), (dt.datetime(2012, 3, 11, 2, 31, 40),)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz")
    got = [(r.offset_hours, r.hour) for r in with_time_parts(df, zone="America/New_York").collect()]
    assert got == [(-4, 8), (-5, 7), (-5, 21)]


def test_safe_ln_guards_domain(spark):
    df = spark.createDataFrame([(math.e,), (0.0,), (-3.0,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(safe_ln("x")).collect()]
    assert got[0] == pytest.approx(1.0) and got[1:] == [None, None, None, None]


def test_parse_number_spellings(spark):
    vals = ["300", "300 ", "3e2", "0.001", " 0.001", "1e-3", "0.001000", "abc", "NaN", "1.0d", "0x10", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r.n, r.w) for r in df.select(parse_number("v").alias("n")).select("n", is_whole("n").alias("w")).collect()]
    assert got[:3] == [(300.0, True)] * 3
    assert got[3:7] == [(0.001, False)] * 4
    assert got[7:] == [(None, None)] * 5


def test_shortest_repr_matches_python(spark):
    vals = [0.87, -0.0315, 1.0, 5e-05, float("nan"), None, 0.8729483726361, 12345678.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(shortest_repr("x")).collect()]
    assert got == ["0.87", "-0.0315", "1.0", "5e-05", "nan", None, "0.8729483726361", "12345678.0"]
