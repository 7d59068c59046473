"""Loyalty questions on the seed rows against their known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.seed import loyalty_tables, rows, ts
from tillbook.plans import loyalty


@pytest.fixture(scope="module")
def seed(spark):
    return loyalty_tables(spark)


def test_total_spend(seed):
    purchases, menu, _ = seed
    assert rows(loyalty.total_spend(purchases, menu)) == [("A", 76), ("B", 74), ("C", 36)]


def test_visit_days(seed):
    purchases, _, _ = seed
    assert rows(loyalty.visit_days(purchases)) == [("A", 4), ("B", 6), ("C", 2)]


def test_opening_day_items(seed):
    purchases, menu, _ = seed
    assert rows(loyalty.opening_day_items(purchases, menu)) == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]


def test_first_items_use_each_customers_own_first_day(spark, seed):
    purchases, menu, _ = seed
    later = spark.createDataFrame([("D", ts("2021-01-20"), 1)], purchases.schema)
    got = rows(loyalty.first_items(purchases.unionByName(later), menu))
    assert got == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("D", "sushi")]
    assert ("D", "sushi") not in rows(loyalty.opening_day_items(purchases.unionByName(later), menu))


def test_top_item(seed):
    purchases, menu, _ = seed
    assert rows(loyalty.top_item(purchases, menu)) == [("ramen", 8)]


def test_top_item_tie_goes_to_smaller_name(spark):
    purchases = spark.createDataFrame([("A", ts("2021-01-01"), 1), ("B", ts("2021-01-01"), 2)],
                                      loyalty_tables(spark)[0].schema)
    menu = spark.createDataFrame([(1, "b", 1), (2, "a", 1)], loyalty_tables(spark)[1].schema)
    assert rows(loyalty.top_item(purchases, menu)) == [("a", 1)]


def test_favorite_items_keep_ties(seed):
    purchases, menu, _ = seed
    assert rows(loyalty.favorite_items(purchases, menu), "customer_id", "product_name") == [
        ("A", "ramen"), ("B", "curry"), ("B", "ramen"), ("B", "sushi"), ("C", "ramen")]


def test_purchase_list_keeps_every_row(seed):
    purchases, menu, _ = seed
    assert loyalty.purchase_list(purchases, menu).count() == 15


def test_first_after_join(seed):
    purchases, menu, members = seed
    assert rows(loyalty.first_after_join(purchases, members, menu)) == [("A", "ramen"), ("B", "sushi")]


def test_first_after_join_inclusive_takes_join_date(seed):
    purchases, menu, members = seed
    assert rows(loyalty.first_after_join(purchases, members, menu, inclusive=True)) == [
        ("A", "curry"), ("B", "sushi")]


def test_last_before_join(seed):
    purchases, menu, members = seed
    assert rows(loyalty.last_before_join(purchases, members, menu)) == [
        ("A", "curry"), ("A", "sushi"), ("B", "sushi")]


def test_pre_join_rank_matches(seed):
    purchases, menu, members = seed
    got = rows(loyalty.pre_join_rank_matches(purchases, members, menu))
    d = dt.datetime
    assert got == [("A", "curry", d(2021, 1, 1)), ("A", "sushi", d(2021, 1, 1)),
                   ("B", "curry", d(2021, 1, 1)), ("B", "sushi", d(2021, 1, 4))]


def test_pre_join_totals(seed):
    purchases, menu, members = seed
    assert rows(loyalty.pre_join_totals(purchases, members, menu)) == [("A", 2, 25), ("B", 3, 40)]


def test_points(seed):
    purchases, menu, _ = seed
    assert rows(loyalty.points(purchases, menu)) == [("A", 860), ("B", 940), ("C", 360)]


def test_member_month_points(seed):
    purchases, menu, members = seed
    assert rows(loyalty.member_month_points(purchases, members, menu)) == [("A", 1020), ("B", 440)]


def test_promo_points(seed):
    purchases, menu, members = seed
    assert rows(loyalty.promo_points(purchases, members, menu)) == [("A", 1370), ("B", 820)]


def test_customer_summary(seed):
    purchases, menu, members = seed
    got = rows(loyalty.customer_summary(purchases, menu, members))
    assert got == [("A", 4, 76, 860, dt.datetime(2021, 1, 7), True),
                   ("B", 6, 74, 940, dt.datetime(2021, 1, 9), True),
                   ("C", 2, 36, 360, None, False)]


def test_member_before_after_includes_members_without_purchases(spark, seed):
    purchases, menu, members = seed
    extra = spark.createDataFrame([("Z", ts("2021-01-05")), ("A", ts("2021-01-07"))], members.schema)
    got = rows(loyalty.member_before_after(purchases, members.unionByName(extra), menu),
               "customer_id", "items_before", "spend_before", "items_after", "spend_after")
    assert got == [("A", 2, 25, 4, 51), ("B", 3, 40, 3, 34), ("Z", 0, 0, 0, 0)]


def test_purchase_ranks(seed):
    purchases, menu, _ = seed
    got = rows(loyalty.purchase_ranks(purchases, menu).filter("customer_id = 'A'"),
               "order_date", "visit_rank")
    assert [r for _, r in got] == [1, 1, 2, 3, 4, 4]


def test_unknown_and_null_products_do_not_count(spark, seed):
    purchases, menu, members = seed
    odd = spark.createDataFrame([("A", ts("2021-01-02"), 99), ("A", ts("2021-01-03"), None),
                                 ("A ", ts("2021-01-03"), 1)], purchases.schema)
    both = purchases.unionByName(odd)
    assert rows(loyalty.total_spend(both, menu)) == [("A", 76), ("A ", 10), ("B", 74), ("C", 36)]
    assert ("A", 6) in rows(loyalty.visit_days(both))
