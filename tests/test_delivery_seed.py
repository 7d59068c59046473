"""Delivery questions on the seed rows against hand-derived answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.seed import delivery_tables, rows
from tillbook.plans import cleaning, delivery, ingredients, menu, pricing, ratings, runners


@pytest.fixture(scope="module")
def t(spark):
    return delivery_tables(spark)


def test_volumes(t):
    co = t["customer_orders"]
    assert rows(delivery.items_ordered(co)) == [(14,)]
    assert rows(delivery.unique_orders(co)) == [(10,)]
    assert rows(delivery.items_per_customer(co)) == [(101, 3), (102, 3), (103, 4), (104, 3), (105, 1)]
    assert rows(delivery.hourly_volume(co)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(delivery.weekday_volume(co)) == [
        ("Friday", 1), ("Saturday", 5), ("Thursday", 3), ("Wednesday", 5)]


def test_raw_pickup_tests(t):
    co, ro, names = t["customer_orders"], t["runner_orders"], t["pizza_names"]
    assert rows(delivery.successful_total(ro)) == [(8,)]
    assert rows(delivery.items_by_type(co, ro, names)) == [("Meatlovers", 9), ("Vegetarian", 3)]
    assert rows(delivery.max_order_size(co, ro)) == [(3,)]
    assert rows(delivery.max_order_size_top(co, ro)) == [(3,)]


def test_customer_type_counts_sorted_by_customer(t):
    got = delivery.customer_type_counts(t["customer_orders"], t["pizza_names"]).collect()
    assert [r.customer_id for r in got] == sorted(r.customer_id for r in got)
    assert sorted(tuple(r) for r in got) == [
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1)]


def test_raw_change_counts(t):
    co, ro = t["customer_orders"], t["runner_orders"]
    assert rows(delivery.changed_count(co, ro)) == [(103, 3), (104, 2), (105, 1)]
    assert rows(delivery.unchanged_count(co, ro)) == [(101, 2), (102, 3), (104, 1)]
    assert rows(delivery.change_summary(co, ro)) == [
        (101, 2, 0), (102, 3, 0), (103, 0, 3), (104, 1, 2), (105, 0, 1)]
    assert rows(delivery.both_changes(co, ro)) == [(1,)]
    assert delivery.changed_lines(co, ro, t["pizza_names"]).count() == 6


def test_null_exclusions_fall_in_neither_raw_bucket(spark, t):
    co, ro = t["customer_orders"], t["runner_orders"]
    extra = spark.createDataFrame([(1, 101, 1, None, None, dt.datetime(2020, 1, 1, 18, 5, 2))], co.schema)
    got = rows(delivery.change_summary(co.unionByName(extra), ro))
    assert got[0] == (101, 2, 0)


def test_clean_change_summary_treats_all_missing_spellings_alike(spark, t):
    co, ro = t["customer_orders"], t["runner_orders"]
    assert rows(delivery.change_summary_clean(co, ro)) == [
        (101, 2, 0), (102, 3, 0), (103, 0, 3), (104, 1, 2), (105, 0, 1)]


def test_courier_questions(t):
    co, ro = t["customer_orders"], t["runner_orders"]
    assert rows(runners.successful_orders(ro)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(runners.success_rate(ro), "runner_id", "success_pct") == [(1, 100.0), (2, 75.0), (3, 50.0)]
    pickup = {r: round(m, 2) for r, m in rows(runners.avg_pickup_minutes(co, ro))}
    assert pickup == {1: 14.33, 2: 20.01, 3: 10.47}
    prep = [(n, o, round(m, 2)) for n, o, m in rows(runners.prep_by_size(co, ro))]
    assert prep == [(1, 5, 12.36), (2, 2, 18.38), (3, 1, 29.28)]
    dist = [(c, round(d, 2)) for c, d in rows(runners.avg_distance(co, ro))]
    assert dist == [(101, 20.0), (102, 18.4), (103, 23.4), (104, 10.0), (105, 25.0)]
    assert rows(runners.duration_range(ro)) == [(40, 10, 30)]


def test_speed_and_change(t):
    got = {o: (round(s, 2), c) for _, o, s, c in rows(runners.speed(t["runner_orders"]))}
    assert {o: s for o, (s, _) in got.items()} == {
        1: 37.5, 2: 44.44, 3: 40.2, 4: 35.1, 5: 40.0, 7: 60.0, 8: 93.6, 10: 60.0}
    assert got[1][1] is None and round(got[2][1], 2) == 6.94
    assert round(got[10][1], 2) == 19.8


def test_first_delivery_before_signup(t):
    got = rows(runners.first_delivery_vs_signup(t["runners"], t["runner_orders"]),
               "runner_id", "days_before_signup")
    assert got == [(1, 366), (2, 365), (3, 366)]


def test_signups(t):
    cal = rows(runners.signup_calendar(t["runners"]), "runner_id", "weekday", "week")
    assert cal == [(1, "Friday", 1), (2, "Sunday", 2), (3, "Friday", 2), (4, "Friday", 3)]
    assert rows(runners.weekly_signups(t["runners"])) == [
        (1, dt.date(2021, 1, 1), 2), (2, dt.date(2021, 1, 8), 1), (3, dt.date(2021, 1, 15), 1)]


def test_ingredients(t):
    co, names, recipes, tops = t["customer_orders"], t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]
    std = dict(rows(ingredients.standard_list(names, recipes, tops)))
    assert std["Vegetarian"] == "Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
    assert std["Meatlovers"] == "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"
    assert rows(ingredients.top_extra(co, tops)) == [("Bacon", 4)]
    assert rows(ingredients.top_exclusion(co, tops)) == [("Cheese", 4)]
    labels = ingredients.order_label(co, names, tops).collect()
    assert len(labels) == 14
    assert "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese" in [r.order_item for r in labels]
    assert "Meatlovers" in [r.order_item for r in labels]
    lists = [r.ingredient_list for r in ingredients.order_list(co, names, recipes, tops).collect()]
    assert len(lists) == 14
    assert "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami" in lists


def test_ingredient_usage(t):
    got = ingredients.usage(t["customer_orders"], t["runner_orders"], t["pizza_recipes"],
                            t["pizza_toppings"]).collect()
    assert [tuple(r) for r in got][:2] == [("Bacon", 12), ("Mushrooms", 11)]
    usage = dict(tuple(r) for r in got)
    assert usage["Cheese"] == 10 and usage["BBQ Sauce"] == 8
    assert all(usage[n] == 9 for n in ("Beef", "Chicken", "Pepperoni", "Salami"))
    assert all(usage[n] == 3 for n in ("Onions", "Peppers", "Tomatoes", "Tomato Sauce"))
    quantities = [r.quantity for r in got]
    assert quantities == sorted(quantities, reverse=True)


def test_pricing(t):
    co, ro, prices = t["customer_orders"], t["runner_orders"], t["pizza_prices"]
    assert rows(pricing.revenue(co, ro, prices)) == [(Decimal("138.00"),)]
    assert rows(pricing.revenue_with_extras(co, ro, prices)) == [(Decimal("142.00"),)]
    assert rows(pricing.net_profit(co, ro, prices)) == [
        (Decimal("138.00"), Decimal("43.56"), Decimal("94.44"))]


def test_ratings_and_report(t):
    co, ro, rt = t["customer_orders"], t["runner_orders"], t["ratings"]
    table = ratings.latest_valid_ratings(rt, ro)
    assert table.count() == 8
    report = ratings.delivery_report(co, ro, rt)
    assert report.count() == 8
    assert report.filter("rating IS NULL").count() == 0


def test_recipes_and_menu(spark, t, tmp_path):
    assert cleaning.recipe_toppings(t["pizza_recipes"]).count() == 14
    from tillbook.sources import TableStore
    store = TableStore(spark, str(tmp_path / "menu"))
    first = rows(menu.add_pizza(store, t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]))
    again = rows(menu.add_pizza(store, t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]))
    assert first == again and len(first) == 3
    assert first[2] == (3, "Supreme", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")


def test_existing_name_adds_nothing(spark, t, tmp_path):
    from tillbook.sources import TableStore
    from tillbook.sources.schemas import SCHEMAS
    names = t["pizza_names"].unionByName(spark.createDataFrame([(7, "Supreme")], SCHEMAS["pizza_names"]))
    store = TableStore(spark, str(tmp_path / "menu"))
    got = rows(menu.add_pizza(store, names, t["pizza_recipes"], t["pizza_toppings"]))
    assert got == [(1, "Meatlovers", "1, 2, 3, 4, 5, 6, 8, 10"), (2, "Vegetarian", "4, 6, 7, 9, 11, 12"),
                   (7, "Supreme", None)]


def test_menu_recovers_from_a_stop_and_follows_the_source(spark, t, tmp_path):
    from tillbook.sources import TableStore
    from tillbook.sources.schemas import SCHEMAS
    store = TableStore(spark, str(tmp_path / "menu"))
    whole = rows(menu.add_pizza(store, t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]))
    store.replace("pizza_recipes", t["pizza_recipes"])  # as if the run had stopped before the second write
    assert rows(menu.add_pizza(store, t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"])) == whole
    more = t["pizza_names"].unionByName(spark.createDataFrame([(7, "Bianca")], SCHEMAS["pizza_names"]))
    got = rows(menu.add_pizza(store, more, t["pizza_recipes"], t["pizza_toppings"]))
    assert [r[:2] for r in got] == [(1, "Meatlovers"), (2, "Vegetarian"), (7, "Bianca"), (8, "Supreme")]
