"""Courier shifts over midnight, months and deliveries that outlast others."""

from __future__ import annotations

from decimal import Decimal

from tests.seed import ts
from tillbook.plans.shifts import courier_shifts
from tillbook.sources import SCHEMAS


def test_shifts_by_hand(spark):
    rows = [("2021-01-31 22:00:00", "10km", "30"), ("2021-01-31 23:00:00", "1.5", "90 minutes"),  # idle from 22:30 to 23:00
            ("2021-02-01 00:10:00", None, "10"),  # during the one before
            ("2021-02-01 04:30:00", "2km", None), ("2021-02-01 04:30:00", "2km", "5"),  # exactly four hours later
            ("2021-02-01 08:35:01", "3km", "41000"),  # a second too late; lasts until after the next month began
            ("2021-03-01 10:00:00", "1km", "10"), ("null", "5km", "10")]
    orders = spark.createDataFrame([(i, 7, *r, None) for i, r in enumerate(rows)], SCHEMAS["runner_orders"])
    assert [tuple(r) for r in courier_shifts(orders).orderBy("shift_start").collect()] == [
        (7, ts("2021-01-31 22:00:00"), ts("2021-02-01 04:35:00"), 5, 270.0, Decimal("4.6500")),
        (7, ts("2021-02-01 08:35:01"), ts("2021-03-01 19:55:01"), 2, 0.0, Decimal("1.2000"))]
    assert courier_shifts(orders.limit(0)).count() == 0
