"""Change sets, item sequences and customer segments against brute force over the sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import prod

import numpy as np
import pytest

from tests.bruteforce import ids
from tillbook.plans import patterns
from tillbook.sources import SCHEMAS, SourceTables, TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_sets(spark, request, folder):
    t = SourceTables(spark, request.getfixturevalue(folder))
    names = {r.topping_id: r.topping_name for r in t.pizza_toppings.collect()}
    count, every = Counter(), 0
    for r in t.customer_orders.collect():
        changes = {f"{word} {names[i]}" for word, text in (("Exclude", r.exclusions), ("Extra", r.extras)) for i in ids(text) if i in names}
        every += 1
        count.update(c for n in range(1, len(changes) + 1) for c in combinations(sorted(changes), n))
    want = {", ".join(c): (n, n / every / prod(count[x,] / every for x in c)) for c, n in count.items() if len(c) > 1 and n >= max(10, every / 5000)}
    got = {r.changes: (r.pizzas, r.lift) for r in patterns.change_sets(t.customer_orders, t.pizza_toppings).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert patterns.change_sets(t.customer_orders.limit(0), t.pizza_toppings).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_item_sequences(spark, request, store, folder):
    t = SourceTables(spark, request.getfixturevalue(folder))
    names = {r.product_id: r.product_name.strip(" ").lower() for r in t.menu.collect()}
    days = defaultdict(lambda: defaultdict(set))
    for r in t.purchases.collect():
        if r.product_id in names:
            days[r.customer_id][names[r.product_id]].add(r.order_date.date())

    def follows(own, items):
        last = None
        for i in items:
            last = min((d for d in own.get(i, ()) if last is None or d > last), default=None)
            if last is None:
                return False
        return True

    least, want = max(10, len(days) / 10), {}
    sets = Counter(c for own in days.values() for n in (2, 3) for c in combinations(sorted(own), n))
    for items, any_order in sets.items():
        for order in permutations(items) if any_order >= least else ():
            if (n := sum(follows(own, order) for own in days.values())) >= least:
                want[" > ".join(order)] = (n, any_order, pytest.approx(100 * n / any_order))
    got = {r.pattern: tuple(r)[1:] for r in patterns.item_sequences(t.purchases, t.menu, store).collect()}
    assert {k: v for k, v in got.items() if k.count(">") < 3} == want and len(want) > 10
    assert patterns.item_sequences(t.purchases.limit(0), t.menu, store).count() == 0


def test_customer_segments(spark, sf001, store):
    t = SourceTables(spark, sf001)
    found = patterns.customer_segments(t.purchases, t.menu, store).toPandas()
    assert found.customer_id.is_unique and len(found) == t.purchases.select("customer_id").distinct().count()
    x = np.log1p(found[["recency_days", "visits", "spend"]].clip(lower=0).to_numpy(float))
    x = (x - x.mean(0)) / x.std(0)
    segment = found.segment.to_numpy()
    assert set(segment) == {1, 2, 3, 4, 5}
    means = np.stack([x[segment == s].mean(0) for s in range(1, 6)])
    assert (((x[:, None] - means) ** 2).sum(2).argmin(1) + 1 == segment).mean() >= 0.99
    assert found.groupby("segment").spend.mean().is_monotonic_decreasing
    again = patterns.customer_segments(t.purchases, t.menu, store).toPandas()
    assert dict(zip(again.customer_id, again.segment)) == dict(zip(found.customer_id, segment))
    assert store.read("segment_profile").agg({"customers": "sum"}).first()[0] == len(found)


def test_planted_and_missing_segments(spark, store):
    from tests.seed import ts  # rows made up for the test: five kinds of customers, then one kind only

    kinds = [("2021-01-01", 1), ("2021-06-01", 3), ("2021-12-01", 10), ("2021-12-30", 2), ("2021-12-31", 28)]
    rows = [(f"{k}-{c}", ts(f"{day[:8]}{1 + (int(day[8:]) + v - 1) % 28:02}"), 1) for k, (day, visits) in enumerate(kinds) for c in range(20) for v in range(visits)]
    menu = spark.createDataFrame([(1, "soup", 10)], SCHEMAS["menu"])
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    found = patterns.customer_segments(purchases, menu, store).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.customer_id[0]].add(r.segment)
    assert sorted(map(tuple, groups.values())) == [(s,) for s in (1, 2, 3, 4, 5)]
    alike = patterns.customer_segments(purchases.where("customer_id < '1'"), menu, store)
    assert {r.segment for r in alike.collect()} == {1}
    assert patterns.customer_segments(purchases.limit(0), menu, store).count() == 0
