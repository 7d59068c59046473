"""Loading raw files as typed tables, and the end-to-end runs."""

from __future__ import annotations

import re
from collections import Counter

from tillbook.plans import loading, reports
from tillbook.sources import DELIVERY_TABLES, LOYALTY_TABLES, SourceTables, TableStore


def test_loading_twice_keeps_the_same_rows(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    sources = SourceTables(spark, sf0001)
    first = sorted(loading.load_tables(sources, store, LOYALTY_TABLES).collect())
    second = sorted(loading.load_tables(sources, store, LOYALTY_TABLES).collect())
    assert first == second
    assert all(r.rows_read == r.rows_written for r in first)
    assert {r.table_name for r in first} == set(LOYALTY_TABLES)
    raw = sorted(sources.purchases.collect())
    assert sorted(store.read("purchases").collect()) == raw


def test_delivery_tables_keep_raw_text(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    sources = SourceTables(spark, sf0001)
    out = loading.load_tables(sources, store, DELIVERY_TABLES).collect()
    assert len(out) == 8 and all(r.rows_read == r.rows_written for r in out)
    assert sorted(store.read("runner_orders").collect()) == sorted(sources.runner_orders.collect())


def test_report_runs_store_every_answer(spark, sf0001):
    loyalty_run = reports.loyalty_report_run(spark, sf0001).collect()
    assert [r.question for r in loyalty_run] == [q for q, _, _ in reports.LOYALTY_QUESTIONS]
    delivery_run = reports.delivery_report_run(spark, sf0001).collect()
    assert len(delivery_run) == len(reports.DELIVERY_QUESTIONS)
    assert all(r.rows >= 1 for r in delivery_run)
    store = TableStore.shared(spark, "delivery_report", sf0001)
    sources = SourceTables(spark, sf0001)
    picked = {r.order_id for r in sources.runner_orders.collect() if re.match(r"\s*\d{4}-\d\d-\d\d[ T]", r.pickup_time or "")}
    names = {r.pizza_id: r.pizza_name for r in sources.pizza_names.collect()}
    delivered = [r for r in sources.customer_orders.collect() if r.order_id in picked]
    listed = lambda text: any(re.fullmatch(r"\s*\d+\s*", x) for x in (text or "").split(","))
    assert {r.pizza_name: r.pizzas for r in store.read("answer_items_by_type").collect()} == Counter(names[r.pizza_id] for r in delivered if r.pizza_id in names)
    assert store.read("answer_max_order_size").first()[0] == max(Counter(r.order_id for r in delivered).values())
    assert store.read("answer_both_changes").first()[0] == sum(listed(r.exclusions) and listed(r.extras) for r in delivered)


def test_delivery_report_parses_and_joins_once(spark, sf0001):
    reports.delivery_report_run(spark, sf0001)
    store = TableStore.shared(spark, "delivery_report", sf0001)
    tables = (*DELIVERY_TABLES, "customer_orders_clean", "runner_orders_clean", "delivered_pizzas", "orders", "answer_ratings")
    loaded = {name: store.read(name) for name in tables}
    for _, table, answer in reports.DELIVERY_QUESTIONS:
        plan = answer(loaded)._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE" not in plan, table  # pickup times are parsed by shape
        assert "LeftSemi" not in plan, table
