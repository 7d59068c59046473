"""Questions without an SQL statement, against plain-Python brute force on real files."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tillbook.plans import delivery, ingredients, quality, runners


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def frames(sf001):
    names = ["customer_orders", "runner_orders", "pizza_names", "pizza_recipes", "pizza_toppings",
             "pizza_prices", "ratings", "runners"]
    return {n: bf.table(sf001, n) for n in names}


def _couriers(frames):
    out = {}
    for r in frames["runner_orders"].itertuples():
        out[r.order_id] = dict(runner_id=r.runner_id, pickup=bf.pickup(r.pickup_time),
                               km=bf.distance(r.distance), minutes=bf.duration(r.duration),
                               cancellation=bf.cancellation(r.cancellation))
    return out


def _topping_names(frames):
    return dict(zip(frames["pizza_toppings"].topping_id, frames["pizza_toppings"].topping_name))


def test_order_labels(spark, sf001, frames):
    names = dict(zip(frames["pizza_names"].pizza_id, frames["pizza_names"].pizza_name))
    tops = _topping_names(frames)
    expected = Counter()
    for r in frames["customer_orders"].itertuples():
        name = names.get(r.pizza_id)
        if name is None:
            expected[(r.order_id, r.pizza_id, None)] += 1
            continue
        label = name
        excl = [tops[i] for i in bf.ids(r.exclusions) if i in tops]
        extra = [tops[i] for i in bf.ids(r.extras) if i in tops]
        if excl:
            label += " - Exclude " + ", ".join(excl)
        if extra:
            label += " - Extra " + ", ".join(extra)
        expected[(r.order_id, r.pizza_id, label)] += 1
    got = Counter(tuple(r) for r in ingredients.order_label_at(spark, sf001).collect())
    assert got == expected


def test_order_lists(spark, sf001, frames):
    names = dict(zip(frames["pizza_names"].pizza_id, frames["pizza_names"].pizza_name))
    recipes = {p: bf.ids(t) for p, t in zip(frames["pizza_recipes"].pizza_id, frames["pizza_recipes"].toppings)}
    tops = _topping_names(frames)
    expected = Counter()
    for r in frames["customer_orders"].itertuples():
        name = names.get(r.pizza_id)
        if name is None:
            expected[(r.order_id, r.pizza_id, None)] += 1
            continue
        excl = set(bf.ids(r.exclusions))
        base = [i for i in dict.fromkeys(recipes.get(r.pizza_id, [])) if i not in excl]
        counts = Counter(i for i in base + bf.ids(r.extras) if i in tops)
        entries = sorted(counts, key=lambda i: (tops[i].lower(), tops[i], i))
        text = ", ".join(f"{counts[i]}x{tops[i]}" if counts[i] >= 2 else tops[i] for i in entries)
        expected[(r.order_id, r.pizza_id, f"{name}: {text}")] += 1
    got = Counter(tuple(r) for r in ingredients.order_list_at(spark, sf001).collect())
    assert got == expected


def test_standard_lists(spark, sf001, frames):
    tops = _topping_names(frames)
    recipes = dict(zip(frames["pizza_recipes"].pizza_id, frames["pizza_recipes"].toppings))
    expected = {}
    for pid, name in zip(frames["pizza_names"].pizza_id, frames["pizza_names"].pizza_name):
        if pid in recipes:
            listed = sorted({tops[i] for i in bf.ids(recipes[pid]) if i in tops}, key=lambda n: (n.lower(), n))
            expected[name] = ", ".join(listed)
    got = dict(tuple(r) for r in ingredients.standard_list_at(spark, sf001).collect())
    assert got == expected


def test_clean_change_summary_daily_summary_and_profile(spark, sf001, frames):
    couriers = _couriers(frames)
    prices = dict(zip(frames["pizza_prices"].pizza_id, frames["pizza_prices"].price))
    per_customer = defaultdict(lambda: [0, 0])
    order_rows = defaultdict(list)
    for r in frames["customer_orders"].itertuples():
        order_rows[r.order_id].append(r)
        delivered = couriers.get(r.order_id, {}).get("pickup") is not None
        changed = bool(bf.ids(r.exclusions) or bf.ids(r.extras))
        per_customer[r.customer_id]
        if delivered:
            per_customer[r.customer_id][1 if changed else 0] += 1
    got = {c: (u, ch) for c, u, ch in delivery.change_summary_clean_at(spark, sf001).collect()}
    assert got == {c: tuple(v) for c, v in per_customer.items()}

    daily = defaultdict(lambda: [0, 0, 0, 0, Decimal("0")])
    for oid, prs in order_rows.items():
        day = min(p.order_time for p in prs).date()
        c = couriers.get(oid, {})
        d = daily[day]
        d[0] += 1
        d[1] += len(prs)
        if c.get("pickup") is not None:
            d[2] += 1
            d[4] += sum((prices.get(p.pizza_id) or Decimal("0")) for p in prs)
        if c.get("cancellation") is not None:
            d[3] += 1
    got = {r.order_date: (r.orders, r.pizzas, r.delivered_orders, r.cancelled_orders, r.revenue)
           for r in delivery.daily_summary_at(spark, sf001).collect()}
    assert got == {k: tuple(v) for k, v in daily.items()}

    profile = {}
    for cust in {r.customer_id for r in frames["customer_orders"].itertuples()}:
        profile[cust] = dict(orders=set(), pizzas=0, dp=0, ch=0, km=[], spend=Decimal("0"))
    seen_km = set()
    for r in frames["customer_orders"].itertuples():
        p = profile[r.customer_id]
        p["orders"].add(r.order_id)
        p["pizzas"] += 1
        c = couriers.get(r.order_id, {})
        if c.get("pickup") is not None:
            p["dp"] += 1
            p["ch"] += bool(bf.ids(r.exclusions) or bf.ids(r.extras))
            p["spend"] += prices.get(r.pizza_id) or Decimal("0")
            if (r.customer_id, r.order_id) not in seen_km and c["km"] is not None:
                seen_km.add((r.customer_id, r.order_id))
                p["km"].append(c["km"])
    got = {r.customer_id: r for r in delivery.customer_profile_at(spark, sf001).collect()}
    assert set(got) == set(profile)
    for cust, p in profile.items():
        g = got[cust]
        assert (g.orders, g.pizzas, g.delivered_pizzas, g.changed_pizzas, g.spend) == (
            len(p["orders"]), p["pizzas"], p["dp"], p["ch"], p["spend"])
        mean = float(sum(p["km"]) / len(p["km"])) if p["km"] else None
        assert (g.avg_distance_km is None and mean is None) or abs(g.avg_distance_km - mean) < 1e-9


def test_data_quality(spark, sf001, frames):
    checks = {
        ("customer_orders", "exclusions"): lambda v: all(p.strip().isdigit() and p.strip().isascii()
                                                         for p in v.split(",")),
        ("customer_orders", "extras"): lambda v: all(p.strip().isdigit() and p.strip().isascii()
                                                     for p in v.split(",")),
        ("runner_orders", "pickup_time"): lambda v: bf.pickup(v) is not None,
        ("runner_orders", "distance"): lambda v: bf.distance(v) is not None,
        ("runner_orders", "duration"): lambda v: bf.duration(v) is not None,
        ("runner_orders", "cancellation"): lambda v: v.strip().lower() in (
            "restaurant cancellation", "customer cancellation"),
    }
    expected = {}
    for (t, c), ok in checks.items():
        values = list(frames[t][c])
        missing = sum(bf.is_missing(v) for v in values)
        parsed = sum((not bf.is_missing(v)) and ok(v) for v in values)
        expected[(t, c)] = (len(values), missing, parsed, len(values) - missing - parsed)
    got = {(r.table_name, r.column_name): (r.rows, r.missing, r.parsed, r.malformed)
           for r in quality.data_quality_at(spark, sf001).collect()}
    assert got == expected


def test_daily_customer_estimates_within_bounds(spark, sf001):
    from tillbook.plans import loyalty
    co = spark.read.parquet(f"{sf001}/customer_orders.parquet")
    exact = dict(co.groupBy(F.to_date("order_time")).agg(F.count_distinct("customer_id")).collect())
    for r in delivery.daily_customers_estimate_at(spark, sf001).collect():
        n = exact[r.order_date]
        assert abs(r.customers_estimate - n) <= (5 if n <= 100 else 0.05 * n)
    pu = spark.read.parquet(f"{sf001}/purchases.parquet")
    exact = dict(pu.groupBy("order_date").agg(F.count_distinct("customer_id")).collect())
    for r in loyalty.daily_customers_estimate_at(spark, sf001).collect():
        n = exact[r.order_date]
        assert abs(r.customers_estimate - n) <= (5 if n <= 100 else 0.05 * n)


def test_duration_quantiles_rank_error(spark, sf001, frames):
    couriers = _couriers(frames)
    per_runner = defaultdict(list)
    for c in couriers.values():
        if c["pickup"] is not None and c["minutes"] is not None:
            per_runner[c["runner_id"]].append(c["minutes"])
    for r in runners.duration_quantiles_at(spark, sf001).collect():
        values = sorted(per_runner[r.runner_id])
        n = len(values)
        assert r.deliveries == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - slack <= q * n <= hi + slack


def test_scorecard_agrees_with_its_parts(spark, sf001):
    from tillbook.plans import ratings
    card = {r.runner_id: r for r in runners.scorecard_at(spark, sf001).collect()}
    rate = {r.runner_id: r for r in runners.success_rate_at(spark, sf001).collect()}
    pickup = dict(runners.avg_pickup_minutes_at(spark, sf001).collect())
    table = ratings.latest_valid_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"),
                                         spark.read.parquet(f"{sf001}/runner_orders.parquet"))
    rating = dict(table.groupBy("runner_id").agg(F.avg("rating")).collect())
    known = {r.runner_id for r in spark.read.parquet(f"{sf001}/runners.parquet").collect()} | set(rate)
    assert set(card) == known
    for rid, c in card.items():
        if rid in rate:
            assert (c.assigned, c.delivered) == (rate[rid].assigned, rate[rid].delivered)
            assert abs(c.success_pct - rate[rid].success_pct) < 1e-9
        else:
            assert (c.assigned, c.delivered, c.success_pct) == (0, 0, None)
        assert c.avg_pickup_minutes == pytest.approx(pickup.get(rid), rel=1e-12) if rid in pickup \
            else c.avg_pickup_minutes is None
        assert c.avg_rating == pytest.approx(rating.get(rid), rel=1e-12) if rid in rating \
            else c.avg_rating is None
