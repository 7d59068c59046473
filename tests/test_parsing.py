"""Parsers and calendar helpers on the dirty spellings the feeds send.

The input values are made up for the tests, malformed on purpose.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions import (
    cancellation_reason,
    distance_km,
    duration_min,
    id_list,
    id_list_well_formed,
    is_missing,
    null_if_missing,
    pickup_timestamp,
    seven_day_period,
    week_of_year,
    weekday_name,
)


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens(spark):
    values = [None, "", "null", "NULL", " NULL ", "null ", "NaN", "none", "-", "\tnull", "x", " 4 "]
    assert _eval(spark, values, is_missing) == [True] * 10 + [False, False]
    assert _eval(spark, [" NULL ", " Customer Cancellation"], null_if_missing) == [
        None, " Customer Cancellation"]


def test_id_lists(spark):
    values = ["1, 1,5", "4;5", "x", "1, two", "0", None, "", "null", " 2 , 3 ", "7 ,8", "99999999999999999999"]
    assert _eval(spark, values, id_list) == [[1, 1, 5], [], [], [1], [0], [], [], [], [2, 3], [7, 8], []]
    assert _eval(spark, ["1, 2", "1, two", "1,,2", " 3 "], id_list_well_formed) == [True, False, False, True]


def test_pickup_times(spark):
    values = ["2021-01-01 10:00:00", "2021-01-01T10:00:00", " 2021-01-01 10:00:00 ", "2021-02-30 10:00:00",
              "2021-01-01", "null", "", None, "2021-01-01 25:00:00"]
    got = _eval(spark, values, pickup_timestamp)
    t = dt.datetime(2021, 1, 1, 10)
    assert got == [t, t, t, None, None, None, None, None, None]


def test_distances(spark):
    values = ["20km", "23.4 km", "13.4", "9.4 Km", "8KM", "5km ", "12,5km", "-3km", "unknown", "?", None,
              "1.005km", "1.004"]
    got = _eval(spark, values, distance_km)
    assert got == [Decimal("20.00"), Decimal("23.40"), Decimal("13.40"), Decimal("9.40"), Decimal("8.00"),
                   Decimal("5.00"), None, None, None, None, None, Decimal("1.01"), Decimal("1.00")]


def test_durations(spark):
    values = ["32 minutes", "20 mins", "15 minute", "40", "10min", "25MINS", "1h", "about 20", "n/a", None, "0"]
    assert _eval(spark, values, duration_min) == [32, 20, 15, 40, 10, 25, None, None, None, None, 0]


def test_cancellations(spark):
    values = ["Restaurant Cancellation", "restaurant cancellation ", " Customer Cancellation", "", "null",
              None, " other reason "]
    assert _eval(spark, values, cancellation_reason) == [
        "Restaurant Cancellation", "Restaurant Cancellation", "Customer Cancellation", None, None, None,
        "other reason"]


@pytest.mark.parametrize("first_day", range(1, 8))
def test_week_of_year_matches_a_day_counter(spark, first_day):
    days = [dt.date(2019, 12, 25) + dt.timedelta(days=i) for i in range(800)]
    got = _eval(spark, days, lambda c: week_of_year(c, first_day), "date")
    expected = []
    for d in days:
        week, cur = 1, dt.date(d.year, 1, 1)
        while cur < d:
            cur += dt.timedelta(days=1)
            if cur.isoweekday() == first_day:
                week += 1
        expected.append(week)
    assert got == expected


def test_weekday_and_periods(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2020, 12, 31), dt.date(2021, 1, 8)]
    assert _eval(spark, days, weekday_name, "date") == ["Friday", "Sunday", "Thursday", "Friday"]
    assert _eval(spark, days, lambda c: seven_day_period(c, "2021-01-01"), "date") == [1, 1, 0, 2]


def test_missing_cancellations_with_line_breaks(spark):
    texts = ["null\n", "\r", " NaN\r\n", "\tcustomer cancellation\n", " Other \n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = df.select("i", cancellation_reason(df.c).alias("r")).orderBy("i").collect()
    assert [r.r for r in got] == [None, None, None, "Customer Cancellation", "Other"]
