"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from tillbook.plans import curated, delivery, ingredients, loyalty, pricing, ratings, reconciliation, runners, visits

JOBS = [
    loyalty.total_spend_at, loyalty.first_after_join_at, loyalty.pre_join_rank_matches_at,
    loyalty.customer_summary_at, loyalty.promo_points_at, delivery.change_summary_at,
    delivery.daily_summary_at, delivery.customer_profile_at, runners.speed_at, runners.scorecard_at,
    ingredients.order_list_at, ingredients.usage_at, pricing.net_profit_at, ratings.delivery_report_at,
    runners.concurrent_deliveries_at, visits.basket_pairs_at, visits.cohort_retention_at, visits.join_effect_at,
    curated.curated_purchases_at, reconciliation.order_problems_at,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    from tillbook.sources import SourceTables
    t = SourceTables(spark, sf001, spread_facts=False)
    text = plan_text(loyalty.total_spend(t.purchases, t.menu))
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in text


def test_tables_are_read_plainly_unless_asked_otherwise(spark, sf001):
    from tillbook.sources import SourceTables
    assert "hashpartitioning(order_id" not in plan_text(delivery.items_ordered_at(spark, sf001))
    assert "hashpartitioning(order_id" in plan_text(SourceTables(spark, sf001, spread_facts=True).customer_orders)


def test_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(loyalty.promo_points_at(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), LessThan(order_date," in text


def test_courier_speeds_share_one_shuffle(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows shared shuffles only once it has run
    try:
        assert "ReusedExchange" in plan_text(runners.speed_at(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize("job", [runners.speed_trend_at, runners.scorecard_at], ids=["speed_trend", "scorecard"])
def test_courier_records_are_scanned_once(spark, sf001, job):
    scans = [line for line in plan_text(job(spark, sf001)).splitlines() if line.startswith("Location:")]
    assert sum("runner_orders.parquet" in line for line in scans) == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tillbook.sources import SourceTables
    t = SourceTables(spark, sf001)
    base = sorted(runners.speed(t.runner_orders).collect())
    shuffled = sorted(runners.speed(t.runner_orders.repartition(13)).collect())
    assert base == shuffled


WINDOWED = [runners.speed_at, runners.speed_trend_at, loyalty.purchase_ranks_at,
            loyalty.favorite_items_at, loyalty.first_after_join_at, loyalty.visit_gaps_at]


@pytest.mark.parametrize("job", WINDOWED, ids=[j.__name__ for j in WINDOWED])
def test_per_key_queries_never_gather_rows_in_one_partition(spark, sf001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf001))
