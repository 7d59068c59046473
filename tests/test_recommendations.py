"""Suggested menu items: new to the customer, and bought as often as the most common items or more."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.seed import ts
from tillbook.plans.recommendations import item_recommendations
from tillbook.sources import SCHEMAS, SourceTables, TableStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggestions(spark, request, tmp_path, folder):
    t = SourceTables(spark, request.getfixturevalue(folder))
    names = {r.product_id: r.product_name.strip(" ").lower() for r in t.menu.collect()}
    rows = [(r.customer_id, r.order_date.date(), names.get(r.product_id)) for r in t.purchases.collect()]
    latest = max(day for _, day, _ in rows)
    found = defaultdict(lambda: defaultdict(dict))
    for r in item_recommendations(t.purchases, t.menu, TableStore(spark, str(tmp_path))).collect():
        found[r.as_of][r.customer_id][r.rank] = r.item
    check = latest - dt.timedelta(days=89)
    assert set(found) == {check, latest + dt.timedelta(days=1)}
    for as_of, suggested in found.items():
        had, later = defaultdict(set), defaultdict(set)
        for customer, day, item in rows:
            if item is not None:
                (had if day < as_of else later)[customer].add(item)
        new = {c: set(names.values()) - items for c, items in had.items()}
        assert set(suggested) == {c for c in had if new[c]}
        for c, ranked in suggested.items():
            assert sorted(ranked) == list(range(1, min(5, len(new[c])) + 1))
            assert len(set(ranked.values())) == len(ranked) and set(ranked.values()) <= new[c]
        if as_of == check:
            common = [i for i, _ in Counter(i for items in had.values() for i in items).most_common()]
            asked = [c for c in later if c in suggested]
            reached = sum(bool(later[c] & set(suggested[c].values())) for c in asked)
            plain = sum(bool(later[c] & set([i for i in common if i in new[c]][:5])) for c in asked)
            assert reached >= 0.9 * plain or len(asked) < 1000, (reached, plain, len(asked))


def test_learns_from_alike_customers(spark, tmp_path):
    # Made up for the test: half buy 1 to 3, half 4 to 6; one of each half lacks an item.
    menu = spark.createDataFrame([(i, f" Dish {i}", 1) for i in range(1, 8)], SCHEMAS["menu"])
    rows = [(f"{half}-{c}", ts("2021-01-01"), 3 * half + i) for half in (0, 1) for c in range(300) for i in (1, 2, 3) if c or i < 3]
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    found = item_recommendations(purchases, menu, TableStore(spark, str(tmp_path)))
    assert {r.customer_id: r.item for r in found.where("rank = 1 and customer_id like '%-0'").collect()} == {"0-0": "dish 3", "1-0": "dish 6"}
    assert item_recommendations(purchases.limit(0), menu, TableStore(spark, str(tmp_path))).count() == 0
