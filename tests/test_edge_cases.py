"""Edge cases the seed rows do not show; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.seed import delivery_tables, loyalty_tables, rows, ts
from tillbook.plans import delivery, ingredients, loyalty, pricing, runners
from tillbook.sources.schemas import SCHEMAS


def _purchases(spark, data):
    return spark.createDataFrame([(c, ts(d), p) for c, d, p in data], SCHEMAS["purchases"])


def test_promo_week_bounds_and_other_januaries(spark):
    _, menu, _ = loyalty_tables(spark)
    members = spark.createDataFrame([("M", ts("2021-01-10"))], SCHEMAS["members"])
    bought = _purchases(spark, [("M", "2021-01-10", 3), ("M", "2021-01-16", 3), ("M", "2021-01-17", 3),
                                ("M", "2021-01-09", 1), ("M", "2022-01-05", 3), ("M", "2021-02-01", 3)])
    # join day and six days later are doubled, seven days later is not; sushi before joining is doubled
    assert rows(loyalty.promo_points(bought, members, menu)) == [("M", 240 + 240 + 120 + 200)]
    # from the join date on, January of any year
    assert rows(loyalty.member_month_points(bought, members, menu)) == [("M", 240 * 4)]


def test_nearest_date_keeps_duplicate_rows(spark):
    _, menu, _ = loyalty_tables(spark)
    members = spark.createDataFrame([("M", ts("2021-01-10")), ("M", ts("2021-01-10"))], SCHEMAS["members"])
    bought = _purchases(spark, [("M", "2021-01-12", 3), ("M", "2021-01-12", 3), ("M", "2021-01-12", 1),
                                ("M", "2021-01-20", 2), ("M", "2021-01-10", 2)])
    assert rows(loyalty.first_after_join(bought, members, menu)) == [("M", "ramen"), ("M", "ramen"),
                                                                     ("M", "sushi")]
    assert rows(loyalty.last_before_join(bought, members, menu)) == []


def test_tied_best_sellers(spark):
    _, menu, _ = loyalty_tables(spark)
    bought = _purchases(spark, [("A", "2021-01-01", 1), ("A", "2021-01-02", 2), ("B", "2021-01-01", 3)])
    assert rows(loyalty.favorite_items(bought, menu), "customer_id", "product_name") == [
        ("A", "curry"), ("A", "sushi"), ("B", "ramen")]
    assert rows(loyalty.top_item(bought, menu)) == [("curry", 1)]


def test_zero_duration_and_unparsable_distance_leave_speed(spark):
    ro = spark.createDataFrame([
        (1, 1, "2020-01-01 10:00:00", "10km", "0", None),
        (2, 1, "2020-01-01 11:00:00", "12,5km", "20", None),
        (3, 1, "2020-01-01 12:00:00", "10km", "20 mins", None),
        (4, 1, " NULL ", "10km", "20", None),
    ], SCHEMAS["runner_orders"])
    assert rows(runners.speed(ro)) == [(1, 3, 30.0, None)]
    assert rows(runners.duration_range(ro)) == [(20, 0, 20)]
    assert rows(runners.success_rate(ro)) == [(1, 4, 3, 75.0)]


def test_exclude_and_add_same_topping_and_repeated_extras(spark):
    t = delivery_tables(spark)
    co = spark.createDataFrame([
        (1, 1, 1, "1, 7", "1, 4, 4", dt.datetime(2020, 1, 1, 18)),
        (2, 1, 2, "null", "2, 99", dt.datetime(2020, 1, 1, 18)),
    ], SCHEMAS["customer_orders"])
    lists = dict(rows(ingredients.order_list(co, t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]),
                      "order_id", "ingredient_list"))
    assert lists[1] == "Meatlovers: Bacon, BBQ Sauce, Beef, 3xCheese, Chicken, Mushrooms, Pepperoni, Salami"
    assert lists[2] == ("Vegetarian: BBQ Sauce, Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes")
    labels = dict(rows(ingredients.order_label(co, t["pizza_names"], t["pizza_toppings"]),
                       "order_id", "order_item"))
    assert labels[1] == "Meatlovers - Exclude Bacon, Onions - Extra Bacon, Cheese, Cheese"
    assert labels[2] == "Vegetarian - Extra BBQ Sauce"


def test_all_cancelled_customer_and_null_exclusions(spark):
    t = delivery_tables(spark)
    co, ro = t["customer_orders"], t["runner_orders"]
    extra = spark.createDataFrame([(9, 200, 1, None, "1", dt.datetime(2020, 1, 10, 12))],
                                  SCHEMAS["customer_orders"])
    both = co.unionByName(extra)
    summary = dict((c, (u, w)) for c, u, w in rows(delivery.change_summary(both, ro)))
    assert summary[200] == (0, 0)
    clean = dict((c, (u, w)) for c, u, w in rows(delivery.change_summary_clean(both, ro)))
    assert clean[200] == (0, 0)


def test_empty_inputs(spark):
    t = delivery_tables(spark)
    co = t["customer_orders"].limit(0)
    ro = t["runner_orders"].limit(0)
    assert rows(delivery.items_ordered(co)) == [(0,)]
    assert rows(delivery.max_order_size(co, ro)) == [(None,)]
    assert rows(delivery.max_order_size_top(co, ro)) == []
    assert rows(delivery.both_changes(co, ro)) == [(0,)]
    assert rows(runners.duration_range(ro)) == [(None, None, None)]
    assert rows(pricing.revenue(co, ro, t["pizza_prices"])) == [(Decimal("0.00"),)]
    assert rows(pricing.net_profit(co, ro, t["pizza_prices"])) == [
        (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))]
    assert rows(runners.prep_size_relation(co, ro)) == [(0, None, None, None)]
    purchases, menu, members = loyalty_tables(spark)
    assert rows(loyalty.top_item(purchases.limit(0), menu)) == []
    assert rows(loyalty.opening_day_items(purchases.limit(0), menu)) == []


def test_speeds_across_hours(spark):
    couriers = [(1, 1, "2021-01-01 18:10:00", "10km", "60 minutes", None),
                (2, 1, "2021-01-01 18:50:00", "20km", "60 minutes", None),
                (3, 1, "2021-01-01 20:05:00", "60", "60", None),
                (4, 1, "null", "null", "null", "Customer Cancellation"),
                (5, 2, "2021-01-01 18:00:00", "15km", "30 mins", None)]
    records = spark.createDataFrame(couriers, SCHEMAS["runner_orders"])
    trend = runners.speed_trend(records)
    assert rows(runners.speed(records)) == [
        (1, 1, 10.0, None), (1, 2, 20.0, 10.0), (1, 3, 60.0, 40.0), (2, 5, 30.0, None)]
    # speeds 10, 20 and 60 at positions 1, 2 and 3: slope (60 - 10) / 2
    assert rows(trend) == [(1, 3, 30.0, 25.0), (2, 1, 30.0, None)]


def test_gaps_between_visit_days(spark):
    bought = _purchases(spark, [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-03", 1),
                                ("A", "2021-01-09", 3), ("B", "2021-01-05", 1)])
    # A came on three days, two and six days apart
    assert rows(loyalty.visit_gaps(bought)) == [("A", 3, 4.0, 6), ("B", 1, None, None)]
