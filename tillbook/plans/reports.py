"""End-to-end runs: load the tables, answer every question, store one table per answer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans import cleaning, delivery, ingredients, loyalty, menu, pricing, ratings, runners
from tillbook.plans.loading import load_tables
from tillbook.sources import DELIVERY_TABLES, LOYALTY_TABLES, SourceTables, TableStore

Question = tuple[str, str, Callable[[dict[str, DataFrame]], DataFrame]]

# The loyalty question set: label, result table and how to answer it from the loaded tables.
LOYALTY_QUESTIONS: tuple[Question, ...] = (
    ("Q1", "total_spend", lambda t: loyalty.total_spend(t["purchases"], t["menu"])),
    ("Q2", "visit_days", lambda t: loyalty.visit_days(t["purchases"])),
    ("Q3", "first_items", lambda t: loyalty.first_items(t["purchases"], t["menu"])),
    ("Q4", "top_item", lambda t: loyalty.top_item(t["purchases"], t["menu"])),
    ("Q5", "favorite_items", lambda t: loyalty.favorite_items(t["purchases"], t["menu"])),
    ("Q6", "first_after_join",
     lambda t: loyalty.first_after_join(t["purchases"], t["members"], t["menu"])),
    ("Q7", "last_before_join",
     lambda t: loyalty.last_before_join(t["purchases"], t["members"], t["menu"])),
    ("Q8", "pre_join_totals",
     lambda t: loyalty.pre_join_totals(t["purchases"], t["members"], t["menu"])),
    ("Q9", "points", lambda t: loyalty.points(t["purchases"], t["menu"])),
    ("Q10", "promo_points", lambda t: loyalty.promo_points(t["purchases"], t["members"], t["menu"])),
)

# The delivery question set, in the same form. Texts are parsed and pizza rows joined to
# courier records once, by ``delivery_report_run``; the questions read what it stored.
DELIVERY_QUESTIONS: tuple[Question, ...] = (
    ("A1", "items_ordered", lambda t: delivery.items_ordered(t["customer_orders"])),
    ("A2", "unique_orders", lambda t: delivery.unique_orders(t["customer_orders"])),
    ("A3", "successful_orders", lambda t: runners.successful_orders(t["runner_orders_clean"])),
    ("A4", "items_by_type",
     lambda t: delivery.delivered_by_type(t["delivered_pizzas"], t["pizza_names"])),
    ("A5", "customer_type_counts",
     lambda t: delivery.customer_type_counts(t["customer_orders"], t["pizza_names"])),
    ("A6", "max_order_size", lambda t: delivery.largest_delivery(t["orders"])),
    ("A7", "change_summary",
     lambda t: delivery.change_summary_clean(t["customer_orders_clean"], t["runner_orders_clean"])),
    ("A8", "both_changes", lambda t: delivery.both_changes_clean(t["delivered_pizzas"])),
    ("A9", "hourly_volume", lambda t: delivery.hourly_volume(t["customer_orders"])),
    ("A10", "weekday_volume", lambda t: delivery.weekday_volume(t["customer_orders"])),
    ("B1", "weekly_signups", lambda t: runners.weekly_signups(t["runners"])),
    ("B2", "avg_pickup_minutes", lambda t: runners.pickup_minutes_by_courier(t["orders"])),
    ("B3", "prep_by_size", lambda t: runners.preparation_by_size(t["orders"])),
    ("B4", "avg_distance", lambda t: runners.distance_by_customer(t["orders"])),
    ("B5", "duration_range", lambda t: runners.duration_range(t["runner_orders_clean"])),
    ("B6", "speed", lambda t: runners.speed(t["runner_orders_clean"])),
    ("B7", "success_rate", lambda t: runners.success_rate(t["runner_orders_clean"])),
    ("C1", "standard_list",
     lambda t: ingredients.standard_list(t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"])),
    ("C2", "top_extra", lambda t: ingredients.top_extra(t["customer_orders"], t["pizza_toppings"])),
    ("C3", "top_exclusion",
     lambda t: ingredients.top_exclusion(t["customer_orders"], t["pizza_toppings"])),
    ("C4", "order_label",
     lambda t: ingredients.order_label(t["customer_orders_clean"], t["pizza_names"], t["pizza_toppings"])),
    ("C5", "order_list",
     lambda t: ingredients.order_list(t["customer_orders_clean"], t["pizza_names"], t["pizza_recipes"],
                                      t["pizza_toppings"])),
    ("C6", "usage",
     lambda t: ingredients.toppings_used(t["delivered_pizzas"], t["pizza_recipes"], t["pizza_toppings"])),
    ("D1", "revenue",
     lambda t: pricing.list_price_total(t["delivered_pizzas"], t["pizza_prices"])),
    ("D2", "revenue_with_extras",
     lambda t: pricing.total_with_extras(t["delivered_pizzas"], t["pizza_prices"])),
    ("D3", "ratings", lambda t: ratings.latest_valid_ratings(t["ratings"], t["runner_orders_clean"])),
    ("D4", "delivery_report",
     lambda t: ratings.rated_deliveries(t["orders"], t["answer_ratings"])),
    ("D5", "net_profit",
     lambda t: pricing.profit(t["delivered_pizzas"], t["orders"].filter("delivered"), t["pizza_prices"])),
    ("E", "menu_with_new_pizza",
     lambda t: menu.pizza_menu(
         t["pizza_names"].unionByName(menu.new_pizza_rows(t["pizza_names"], t["pizza_toppings"])[0]),
         t["pizza_recipes"].unionByName(menu.new_pizza_rows(t["pizza_names"], t["pizza_toppings"])[1]))),
)


def run_questions(sources: SourceTables, store: TableStore, table_names, questions,
                  cleaned: tuple[str, ...] = ()) -> DataFrame:
    """Load ``table_names``, answer ``questions`` from the stored copies, store each answer.

    ``cleaned`` names further tables that the store already holds. A question may
    also read the answers before it, under their table names.

    Returns one row per question: ``question``, ``table_name`` and ``rows``,
    the row count of the stored answer.
    """
    load_tables(sources, store, table_names)
    loaded = {name: store.read(name) for name in (*table_names, *cleaned)}
    summary = None
    for label, table, answer in questions:
        stored = loaded[f"answer_{table}"] = store.replace(f"answer_{table}", answer(loaded))
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(label).alias("question"), F.lit(f"answer_{table}").alias("table_name"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def loyalty_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the loyalty tables, answer all ten questions and store one table per answer."""
    store = TableStore.shared(spark, "loyalty_report", folder)
    return run_questions(SourceTables(spark, folder), store, LOYALTY_TABLES, LOYALTY_QUESTIONS)


def delivery_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the delivery tables, answer every question, store one table per answer."""
    store = TableStore.shared(spark, "delivery_report", folder)
    sources = SourceTables(spark, folder)
    pizzas = store.replace("customer_orders_clean", cleaning.clean_customer_orders(sources.customer_orders))
    records = store.replace("runner_orders_clean", cleaning.clean_runner_orders(sources.runner_orders))
    store.replace("delivered_pizzas", cleaning.delivered_pizzas(pizzas, records))
    store.replace("orders", cleaning.order_rollup(pizzas, records))
    return run_questions(sources, store, DELIVERY_TABLES, DELIVERY_QUESTIONS,
                         ("customer_orders_clean", "runner_orders_clean", "delivered_pizzas", "orders"))
