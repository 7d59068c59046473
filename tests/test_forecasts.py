"""Forecasts: held-out error on the test tables, and small cases with known results."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.ml import PipelineModel
from pytest import approx

from tests.seed import delivery_tables, ts
from tillbook.plans import forecasts
from tillbook.sources import SCHEMAS, TableStore


def orders_at(spark, times):
    """One pizza row for each time, made up for the test."""
    return spark.createDataFrame([(i, 1, 1, "", "", ts(t)) for i, t in enumerate(times)], SCHEMAS["customer_orders"])


def test_hourly_forecast_beats_the_count_of_four_weeks_before(spark, sf001):
    rows = forecasts.demand_forecast_at(spark, sf001).collect()
    counts = {}
    for r in spark.read.parquet(f"{sf001}/customer_orders.parquet").select("order_time").collect():
        key = (r.order_time.date(), r.order_time.hour)
        counts[key] = counts.get(key, 0) + 1
    last = max(day for day, _ in counts)
    days = {last + dt.timedelta(d) for d in range(-27, 29)}
    assert len(rows) == 1344 and {(r.order_date, r.hour) for r in rows} == {(d, h) for d in days for h in range(24)}
    check = [r for r in rows if r.order_date <= last]
    assert all(r.pizzas == counts.get((r.order_date, r.hour), 0) for r in check)
    assert all(r.pizzas is None for r in rows if r.order_date > last)
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    before = dt.timedelta(28)
    assert sum((r.forecast - r.pizzas) ** 2 for r in check) <= sum(
        (counts.get((r.order_date - before, r.hour), 0) - r.pizzas) ** 2 for r in check)


def test_check_uses_earlier_days_only(spark):
    # Mondays at noon: two pizzas on the first day, then four on the last one, eight weeks later.
    orders = orders_at(spark, ["2021-01-04 12:10:00"] * 2 + ["2021-03-01 12:30:00"] * 4)
    rows = {(str(r.order_date), r.hour): (r.pizzas, r.forecast) for r in forecasts.demand_forecast(orders, half_life=1e9).collect()}
    assert rows["2021-03-01", 12] == (4, approx(2 / 5))  # five Mondays before the check
    assert rows["2021-03-08", 12] == (None, approx(6 / 9))
    assert rows["2021-03-01", 13] == (0, 0)


def test_forecast_of_short_and_empty_histories(spark):
    rows = forecasts.demand_forecast(orders_at(spark, ["2021-01-04 12:10:00"])).collect()
    assert len(rows) == 1344 and sum(r.pizzas or 0 for r in rows) == 1
    assert {r.forecast for r in rows if r.pizzas is not None} == {0.0}
    assert forecasts.demand_forecast(orders_at(spark, ["2021-01-04 12:10:00"]).limit(0)).collect() == []


def test_door_times_beat_the_median(spark, sf001):
    rows = forecasts.door_time_predictions_at(spark, sf001).collect()
    times = TableStore.shared(spark, "delivery", sf001).read("door_times").collect()
    start = dt.datetime.combine(max(r.order_time for r in times).date() - dt.timedelta(90), dt.time())
    assert {r.order_id for r in rows} == {r.order_id for r in times if r.order_time >= start}
    usual = statistics.median(r.actual_minutes for r in times if r.order_time < start)
    errors = [abs(r.predicted_minutes - r.actual_minutes) for r in rows]
    assert statistics.median(errors) <= 0.8 * statistics.median(abs(usual - r.actual_minutes) for r in rows)


def test_stored_door_time_model_scores_new_orders(spark, sf001):
    forecasts.door_time_predictions_at(spark, sf001)
    model = PipelineModel.load(TableStore.shared(spark, "delivery", sf001).path("door_time_model"))
    new = spark.createDataFrame([(1, 2.0), (1, 20.0), (5, 2.0)], "pizza_count long, distance_km double")
    near, far, large = [r.predicted_minutes for r in model.transform(new).collect()]
    assert near < far and near < large


def test_first_guess_without_earlier_deliveries(spark, tmp_path):
    for name, table in delivery_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = forecasts.door_time_predictions_at(spark, str(tmp_path)).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 3, 4, 5, 7, 8, 10]
    assert {r.predicted_minutes for r in rows} == {forecasts.FIRST_GUESS_MINUTES}
