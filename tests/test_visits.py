"""Visits, curated purchases, order problems and concurrent deliveries, with results worked out by hand.

All rows but the seed tables are made up for the tests.
"""

from __future__ import annotations

from pytest import approx

from tests.seed import delivery_tables, loyalty_tables, rows, ts
from tillbook.plans import curated, reconciliation, runners, visits
from tillbook.sources import SCHEMAS


def test_basket_pairs(spark):
    purchases, menu, _ = loyalty_tables(spark)
    # Twelve visits, of which only A's on the first of January has two items.
    assert rows(visits.basket_pairs(purchases, menu)) == [("curry", "sushi", 1, 4, 3, 1.0)]
    assert rows(visits.basket_pairs(purchases.limit(0), menu)) == []


def test_cohort_retention(spark):
    purchases, _, _ = loyalty_tables(spark)
    later = spark.createDataFrame([("D", ts("2021-03-05"), None)], SCHEMAS["purchases"])
    got = [(str(m), *rest) for m, *rest in rows(visits.cohort_retention(purchases.unionByName(later)))]
    assert got == [("2021-01-01", 0, 3, 3, 100.0), ("2021-01-01", 1, 3, 1, approx(100 / 3)),
                   ("2021-01-01", 2, 3, 0, 0.0), ("2021-03-01", 0, 1, 1, 100.0)]
    assert rows(visits.cohort_retention(purchases.limit(0))) == []


def test_join_effect(spark):
    purchases, menu, members = loyalty_tables(spark)
    # Periods of five days between January 1 and February 1. A joined on January 7, B on January 9.
    got = {r.period: r for r in visits.join_effect(purchases, menu, members, days=5).collect()}
    assert {k: r.members for k, r in got.items()} == {-1: 2, 0: 2, 1: 2, 2: 2, 3: 2, 4: 1}
    # January 7 to 11 for A: 15 + 12 + 24 on three days; January 9 to 13 for B: 10 on one day.
    assert (got[0].avg_visits, got[0].avg_spend) == (2.0, 30.5)
    # C spent 12 on January 7, which lies in A's period only.
    assert got[0].nonmember_avg_spend == 6.0
    assert (got[4].avg_visits, got[4].avg_spend, got[4].nonmember_avg_spend) == (0.0, 0.0, 0.0)
    only_members = purchases.where("customer_id <> 'C'")
    assert {r.nonmember_avg_spend for r in visits.join_effect(only_members, menu, members, days=5).collect()} == {None}


def test_curated_purchases(spark):
    _, menu, _ = loyalty_tables(spark)
    purchases = spark.createDataFrame(
        [("k1 ", ts("2021-01-01"), 1), ("K1", ts("2021-01-05"), 1), ("\tK1\r\n", ts("2021-01-05"), 1),
         ("k1", ts("2021-01-09"), 2), ("K2", ts("2021-01-09"), 2), ("k1 ", ts("2021-01-09"), None),
         ("K2", ts("2021-01-09"), 77)], SCHEMAS["purchases"])
    members = spark.createDataFrame([("K1 ", ts("2021-01-05")), ("k1", ts("2021-01-07")), ("K2", None)], SCHEMAS["members"])
    got = rows(curated.curated_purchases(purchases, menu, members), "customer_id", "product_name", "is_member", "member_rank")
    assert got == [("K1", "curry", True, 2), ("K1", "sushi", False, None), ("K1", "sushi", True, 1),
                   ("K1", "sushi", True, 1), ("K2", "curry", False, None)]
    assert rows(curated.unpriced_purchases(purchases, menu), "customer_id", "product_id") == [("K2", 77), ("k1 ", None)]


def test_order_problems(spark):
    t = delivery_tables(spark)
    orders = t["customer_orders"].unionByName(spark.createDataFrame(
        [(20, 1, 99, "", "", ts("2020-02-01 10:00:00")), (20, 2, 1, "", "", ts("2020-02-01 10:05:00")),
         (21, 1, 1, "", "", ts("2020-02-01 10:00:00"))], SCHEMAS["customer_orders"]))
    couriers = t["runner_orders"].unionByName(spark.createDataFrame(
        [(21, 9, "2020-02-01 09:00:00", "5km", "?", "Customer Cancellation"), (22, 1, "", "", "", "")], SCHEMAS["runner_orders"]))
    assert rows(reconciliation.order_problems(orders, couriers, t["runners"], t["pizza_names"])) == [
        (20, "no_courier_record"), (20, "several_customers"), (20, "several_order_times"), (20, "unknown_pizza"),
        (21, "picked_up_and_cancelled"), (21, "pickup_before_order"), (21, "trip_incomplete"), (21, "unknown_courier"),
        (22, "no_outcome"), (22, "no_pizza_rows")]


def test_concurrent_deliveries(spark):
    trips = [(1, 1, "2020-01-01 10:00:00", "20"), (2, 1, "2020-01-01 10:10:00", "20"), (3, 1, "2020-01-01 10:30:00", "5"),
             (4, 2, "2020-01-01 23:50:00", "20"), (5, 2, "2020-01-02 00:05:00", "10"), (6, 3, "2020-01-01 10:00:00", "0"),
             (7, 4, "2020-01-01 23:30:00", "30"), (8, 4, "2020-01-02 00:00:00", "1500")]
    table = spark.createDataFrame([(o, r, p, "1km", d, None) for o, r, p, d in trips], SCHEMAS["runner_orders"])
    assert rows(runners.concurrent_deliveries(table)) == [
        (1, 3, 45, 35.0, 2), (2, 2, 30, 25.0, 2), (4, 2, 1530, 1530.0, 1)]
