"""Customer ratings of couriers: the ratings table, its quarantine and the delivery report.

A rating event is *valid* when its rating is 1 to 5 and its order has a
courier record whose pickup time parses. Each delivered order keeps its
latest valid event (larger ``rating_id`` on equal ``rated_at``); re-sent
copies are identical and change nothing. The latest event is chosen with a
grouped ``max_by``, which merges partial results, instead of a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import minutes_between
from tillbook.plans.cleaning import clean_runner_orders, delivered_orders, order_rollup, with_clean_courier_view
from tillbook.sources import SourceTables, TableStore

REJECT_REASONS = ("rating_missing", "rating_out_of_range", "unknown_order", "not_delivered")


def latest_ratings_per_order(ratings: DataFrame) -> DataFrame:
    """The latest event with a rating of 1 to 5 for each order, delivered or not."""
    event = F.struct("rating", "rated_at", "rating_id")
    return (ratings.filter(F.col("rating").between(1, 5))
            .groupBy("order_id")
            .agg(F.max_by(event, F.struct("rated_at", "rating_id")).alias("_e"))
            .select("order_id", "_e.*"))


def latest_valid_ratings(ratings: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order with a valid rating: its latest valid event."""
    delivered = delivered_orders(runner_orders).select("order_id", "runner_id")
    return (latest_ratings_per_order(ratings).join(delivered, "order_id", "inner")
            .select("order_id", "runner_id", "rating", "rated_at", "rating_id"))


RATINGS_TABLE_SQL = with_clean_courier_view("""
WITH v AS (SELECT r.*, c.runner_id,
                  ROW_NUMBER() OVER (PARTITION BY r.order_id ORDER BY r.rated_at DESC, r.rating_id DESC) AS k
           FROM ratings r JOIN clean_runner_orders c ON r.order_id = c.order_id
           WHERE r.rating BETWEEN 1 AND 5 AND c.pickup_time IS NOT NULL)
SELECT order_id, runner_id, rating, rated_at, rating_id FROM v WHERE k = 1
""")


def rejects(ratings: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Every rating event that cannot enter the ratings table, copies kept, with the reason."""
    known = (clean_runner_orders(runner_orders)
             .select("order_id", F.lit(True).alias("_known"),
                     F.col("pickup_time").isNotNull().alias("_delivered")))
    rating = F.col("rating")
    reason = (F.when(rating.isNull(), F.lit(REJECT_REASONS[0]))
              .when(~rating.between(1, 5), F.lit(REJECT_REASONS[1]))
              .when(F.col("_known").isNull(), F.lit(REJECT_REASONS[2]))
              .when(~F.col("_delivered"), F.lit(REJECT_REASONS[3])))
    return (ratings.join(known, "order_id", "left")
            .select("rating_id", "order_id", "rating", "rated_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


REJECTS_SQL = with_clean_courier_view("""
SELECT r.rating_id, r.order_id, r.rating, r.rated_at,
       CASE WHEN r.rating IS NULL THEN 'rating_missing'
            WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            WHEN c.order_id IS NULL THEN 'unknown_order'
            WHEN c.pickup_time IS NULL THEN 'not_delivered' END AS reason
FROM ratings r LEFT JOIN clean_runner_orders c ON r.order_id = c.order_id
WHERE r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 OR c.order_id IS NULL OR c.pickup_time IS NULL
""")


def delivery_report(customer_orders: DataFrame, runner_orders: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """One row per delivered order with pizza rows: customer, courier, rating, times, speed."""
    return rated_deliveries(order_rollup(customer_orders, runner_orders), latest_valid_ratings(ratings, runner_orders))


def rated_deliveries(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """The delivery report of an order roll-up, with each order's latest valid rating."""
    speed = F.try_divide(F.col("distance_km").cast("double") * 60.0,
                         F.when(F.col("duration_min") != 0, F.col("duration_min")).cast("double"))
    return (orders.filter(F.col("delivered"))
            .join(latest.select("order_id", "rating"), "order_id", "left")
            .select("customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
                    minutes_between(F.col("order_time"), F.col("pickup_time")).alias("pickup_minutes"),
                    "duration_min", speed.alias("speed_kmh"), "pizza_count"))


DELIVERY_REPORT_SQL = with_clean_courier_view("""
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
                  COUNT(*) AS pizza_count FROM customer_orders GROUP BY order_id),
     v AS (SELECT r.order_id, r.rating,
                  ROW_NUMBER() OVER (PARTITION BY r.order_id ORDER BY r.rated_at DESC, r.rating_id DESC) AS k
           FROM ratings r WHERE r.rating BETWEEN 1 AND 5)
SELECT o.customer_id, o.order_id, c.runner_id, v.rating, o.order_time, c.pickup_time,
       (epoch_us(c.pickup_time) - epoch_us(o.order_time)) / 60000000.0 AS pickup_minutes,
       c.duration_min,
       CASE WHEN c.duration_min <> 0 THEN CAST(c.distance_km AS DOUBLE) * 60.0 / c.duration_min END AS speed_kmh,
       o.pizza_count
FROM o JOIN clean_runner_orders c ON o.order_id = c.order_id
LEFT JOIN v ON v.order_id = o.order_id AND v.k = 1
WHERE c.pickup_time IS NOT NULL
""")


# --- jobs that build and store the tables ---------------------------------------------

def ratings_table_at(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ratings table from the raw events and store it, replacing earlier contents."""
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("ratings", latest_valid_ratings(t.ratings, t.runner_orders))


def rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected rating events to the ``ratings_rejects`` quarantine table."""
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("ratings_rejects", rejects(t.ratings, t.runner_orders))


def delivery_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery report table and return it."""
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("delivery_report",
                         delivery_report(t.customer_orders, t.runner_orders, t.ratings))
