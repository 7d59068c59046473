"""Orders whose pizza rows, courier record and lookup tables disagree, for staff to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.cleaning import clean_runner_orders, with_clean_courier_view
from tillbook.sources import SourceTables, TableStore


def order_problems(customer_orders: DataFrame, runner_orders: DataFrame, runners: DataFrame,
                   pizza_names: DataFrame) -> DataFrame:
    """One row for each order and problem that applies to it; orders without problems are absent.

    Pizza rows are summed up by order first, so each order meets its courier record
    once. Repeated pizza rows are no problem.
    """
    named = pizza_names.select("pizza_id", F.lit(True).alias("named"))
    signed_up = runners.select("runner_id", F.lit(True).alias("signed_up"))
    orders = (customer_orders.join(named, "pizza_id", "left")
              .groupBy("order_id")
              .agg(F.lit(True).alias("ordered"),
                   (F.min("customer_id") != F.max("customer_id")).alias("customers_differ"),
                   F.min("order_time").alias("order_time"), F.max("order_time").alias("last_order_time"),
                   F.bool_or(F.col("named").isNull()).alias("unknown_pizza")))
    couriers = clean_runner_orders(runner_orders).join(signed_up, "runner_id", "left").withColumn("handed_over", F.lit(True))
    ordered, handed_over = F.col("ordered").isNotNull(), F.col("handed_over").isNotNull()
    picked_up, cancelled = F.col("pickup_time").isNotNull(), F.col("cancellation").isNotNull()
    problems = {
        "no_courier_record": ~handed_over,
        "no_pizza_rows": ~ordered,
        "several_customers": F.col("customers_differ"),
        "several_order_times": F.col("order_time") != F.col("last_order_time"),
        "unknown_pizza": F.col("unknown_pizza"),
        "unknown_courier": handed_over & F.col("signed_up").isNull(),
        "pickup_before_order": F.col("pickup_time") < F.col("order_time"),
        "picked_up_and_cancelled": picked_up & cancelled,
        "no_outcome": handed_over & ~picked_up & ~cancelled,
        "trip_incomplete": picked_up & (F.col("distance_km").isNull() | F.col("duration_min").isNull()),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in problems.items()]))
    return orders.join(couriers, "order_id", "full_outer").select("order_id", F.explode(found).alias("problem"))


ORDER_PROBLEMS_SQL = with_clean_courier_view("""
WITH c AS (SELECT * FROM clean_runner_orders)
SELECT DISTINCT order_id, 'no_courier_record' AS problem FROM customer_orders WHERE order_id NOT IN (SELECT order_id FROM c)
UNION ALL SELECT order_id, 'no_pizza_rows' FROM c WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL SELECT order_id, 'several_customers' FROM customer_orders GROUP BY order_id HAVING COUNT(DISTINCT customer_id) > 1
UNION ALL SELECT order_id, 'several_order_times' FROM customer_orders GROUP BY order_id HAVING COUNT(DISTINCT order_time) > 1
UNION ALL SELECT DISTINCT order_id, 'unknown_pizza' FROM customer_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL SELECT order_id, 'unknown_courier' FROM c WHERE runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL SELECT order_id, 'pickup_before_order' FROM c JOIN (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY 1) o
          USING (order_id) WHERE pickup_time < t
UNION ALL SELECT order_id, 'picked_up_and_cancelled' FROM c WHERE pickup_time IS NOT NULL AND cancellation IS NOT NULL
UNION ALL SELECT order_id, 'no_outcome' FROM c WHERE pickup_time IS NULL AND cancellation IS NULL
UNION ALL SELECT order_id, 'trip_incomplete' FROM c WHERE pickup_time IS NOT NULL AND (distance_km IS NULL OR duration_min IS NULL)
""")


def order_problems_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the problem list of ``folder`` as the ``order_problems`` table, replacing an earlier one."""
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("order_problems", order_problems(t.customer_orders, t.runner_orders, t.runners, t.pizza_names))
