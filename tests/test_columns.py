"""Scalar column rules: ID cleaning, text normalisation, instants,
durations, hh:mm:ss, calendar fields and flags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmart.functions import columns as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text, want",
    [("a", "a"), ('["a"]', "a"), ('["a","b"]', "a,b"), ("['a']", "'a'"), ("[]", ""), ("a[1]", "a[1]"),
     (' ["a"]', ' ["a"]'), (None, None)],
)
def test_clean_id(spark, text, want):
    assert one(spark, C.clean_id, text) == want


@pytest.mark.parametrize(
    "text, lower, want",
    [(" A@X.test ", True, "a@x.test"), (" Ana ", False, "Ana"), ("  ", False, ""), (None, False, "UNKNOWN"),
     (None, True, "UNKNOWN"), ("\tTab ", False, "\tTab")],
)
def test_normalize_text(spark, text, lower, want):
    assert one(spark, lambda c: C.normalize_text(c, lower=lower), text) == want


@pytest.mark.parametrize(
    "text, want",
    [("2025-01-01T12:00:00.900+02:00", dt.datetime(2025, 1, 1, 10, 0, 0, 900000)),
     ("2025-01-01", dt.datetime(2025, 1, 1)),
     ("2025-03-03T06:07:56Z", dt.datetime(2025, 3, 3, 6, 7, 56)),
     ("junk", None), ("", None), ("N/A", None), ("2025-02-30T25:61:00Z", None), (None, None)],
)
def test_parse_instant(spark, text, want):
    assert one(spark, C.parse_instant, text) == want


def test_durations_truncate_each_end(spark):
    df = spark.createDataFrame(
        [("2025-01-06T11:00:00.900Z", "2025-01-06T11:00:01.100Z")], "s string, e string"
    ).select(C.parse_instant("s").alias("s"), C.parse_instant("e").alias("e"))
    row = df.select(C.duration_seconds("s", "e").alias("sec"), C.duration_ms("s", "e").alias("ms")).first()
    assert (row.sec, row.ms) == (1, 200)


@pytest.mark.parametrize(
    "ms, want",
    [(0, "00:00:00"), (59999, "00:00:59"), (360000000, "100:00:00"), (-60000, "-00:01:00"), (-500, "00:00:00"),
     (None, None)],
)
def test_hms_from_ms(spark, ms, want):
    assert one(spark, C.hms_from_ms, ms, "v long") == want


def test_mean_hms_is_exact_and_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-59900, 2), (90541200, 5), (5, 0)], "s long, n long")
    got = [r.h for r in df.select(C.mean_ms_as_hms("s", "n").alias("h")).collect()]
    assert got == ["-00:00:29", "05:01:48", None]


def test_calendar_fields_use_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 13, 5),)], "t timestamp")
    row = df.select(*[e.alias(k) for k, e in C.calendar_fields("t").items()]).first()
    assert (row.Year, row.Month, row.Week, row.Hour) == (2024, 12, 1, 13)
    assert row.CalendarDate == dt.date(2024, 12, 30)


@pytest.mark.parametrize("v, valid", [(-1, 0), (0, 1), (None, 1)])
def test_flag_valid(spark, v, valid):
    assert one(spark, C.flag_valid, v, "v long") == valid


@pytest.mark.parametrize("v, long_call", [(300, 0), (301, 1), (None, 0)])
def test_flag_long_call(spark, v, long_call):
    assert one(spark, C.flag_long_call, v, "v long") == long_call


@pytest.mark.parametrize(
    "state, abandoned",
    [("connected", 0), ("Connected", 1), ("CONNECTED ", 1), ("disconnected", 1), ("alerting", 1), (None, 0)],
)
def test_flag_abandoned_is_case_sensitive(spark, state, abandoned):
    assert one(spark, C.flag_abandoned, state) == abandoned


def test_a_time_followed_by_a_line_end_is_no_time(spark):
    rows = spark.createDataFrame([("2025-01-06T10:00:00Z\n",), ("2025-01-06T10:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(C.parse_instant("t")).collect()] == [True, False]
