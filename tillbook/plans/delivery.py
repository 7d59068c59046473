"""Pizza volume and change questions.

Two families live here. The *raw-text* questions answer the way a first SQL
pass over the unclean feed does: "picked up" and "has a change" are exact
comparisons against the literal text ``'null'`` and the empty string, so other
spellings such as ``'NULL'`` or ``'NaN'`` pass as values. The *strict* pickup
test rejects null, ``'null'`` and ``''``; the *loose* test only null and
``'null'``. The *clean* questions read parsed lists and parsed pickup times,
where every missing spelling is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import weekday_name
from tillbook.plans.cleaning import clean_runner_orders, duckdb_id_list, ids_in, with_clean_courier_view
from tillbook.sources import SourceTables

_EMPTY_TEXT = ("null", "")


def strict_pickup(c: Column) -> Column:
    """Raw pickup text that is neither null, ``'null'`` nor ``''``."""
    return c.isNotNull() & ~c.isin(*_EMPTY_TEXT)


def loose_pickup(c: Column) -> Column:
    """Raw pickup text that is neither null nor ``'null'`` (``''`` passes)."""
    return c.isNotNull() & (c != "null")


def raw_present(c: Column) -> Column:
    """Raw list text that is neither null, ``'null'`` nor ``''``."""
    return c.isNotNull() & ~c.isin(*_EMPTY_TEXT)


def raw_changed() -> Column:
    """A pizza row with raw exclusions or raw extras present."""
    return raw_present(F.col("exclusions")) | raw_present(F.col("extras"))


def raw_unchanged() -> Column:
    """A pizza row whose exclusions are ``'null'`` or ``''`` and extras null, ``'null'`` or ``''``.

    A null ``exclusions`` is neither changed nor unchanged.
    """
    extras = F.col("extras")
    return (F.col("exclusions").isin(*_EMPTY_TEXT)
            & (extras.isNull() | extras.isin(*_EMPTY_TEXT))).eqNullSafe(True)


def _picked(runner_orders: DataFrame, test) -> DataFrame:
    return runner_orders.filter(test(F.col("pickup_time"))).select("order_id")


# --- volumes ----------------------------------------------------------------------------

def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Number of pizza rows; identical rows are separate pizzas."""
    return customer_orders.agg(F.count(F.lit(1)).alias("total_orders"))


ITEMS_ORDERED_SQL = "SELECT COUNT(*) AS total_orders FROM customer_orders"


def items_per_customer(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows per customer."""
    return customer_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_count"))


ITEMS_PER_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS orders_count FROM customer_orders GROUP BY customer_id
"""


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders, delivered or not."""
    return customer_orders.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM customer_orders"


def successful_total(runner_orders: DataFrame) -> DataFrame:
    """Courier records passing the strict raw pickup test."""
    return runner_orders.agg(F.count_if(strict_pickup(F.col("pickup_time"))).alias("successful_runner_orders"))


SUCCESSFUL_TOTAL_SQL = """
SELECT COUNT(*) AS successful_runner_orders FROM runner_orders
WHERE pickup_time IS NOT NULL AND pickup_time <> 'null' AND pickup_time <> ''
"""


def items_by_type(customer_orders: DataFrame, runner_orders: DataFrame,
                  pizza_names: DataFrame) -> DataFrame:
    """Delivered pizzas of each type by the strict raw pickup test."""
    return (customer_orders.join(_picked(runner_orders, strict_pickup), "order_id", "left_semi")
            .join(pizza_names, "pizza_id", "inner")
            .groupBy("pizza_id", "pizza_name").agg(F.count(F.lit(1)).alias("pizza_order_count"))
            .select("pizza_name", "pizza_order_count"))


ITEMS_BY_TYPE_SQL = """
SELECT n.pizza_name, COUNT(*) AS pizza_order_count
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' AND r.pickup_time <> ''
GROUP BY n.pizza_id, n.pizza_name
"""


def customer_type_counts(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas of each type per customer, cancelled ones included, in customer order."""
    return (customer_orders.join(pizza_names, "pizza_id", "inner")
            .groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("customer_id"))


CUSTOMER_TYPE_COUNTS_SQL = """
SELECT c.customer_id, n.pizza_name, COUNT(*) AS order_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name ORDER BY c.customer_id
"""


def _delivered_order_sizes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return (customer_orders.join(_picked(runner_orders, loose_pickup), "order_id", "left_semi")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas")))


def max_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Largest delivered order (loose raw test) as one row; null when nothing qualifies."""
    return (_delivered_order_sizes(customer_orders, runner_orders)
            .agg(F.max("pizzas").alias("max_pizza_delivered_count")))


MAX_ORDER_SIZE_SQL = """
SELECT MAX(n) AS max_pizza_delivered_count FROM (
  SELECT c.order_id, COUNT(*) AS n FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' GROUP BY c.order_id)
"""


def max_order_size_top(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Largest delivered order as the top of a sort; no row when nothing qualifies."""
    return (_delivered_order_sizes(customer_orders, runner_orders)
            .orderBy(F.col("pizzas").desc()).limit(1)
            .select(F.col("pizzas").alias("max_pizza_delivered_count")))


MAX_ORDER_SIZE_TOP_SQL = """
SELECT COUNT(*) AS max_pizza_delivered_count
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY c.order_id ORDER BY 1 DESC LIMIT 1
"""


def hourly_volume(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows per hour of day of the order time; empty hours absent."""
    return (customer_orders.groupBy(F.hour("order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("volume")))


HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, COUNT(*) AS volume
FROM customer_orders GROUP BY 1
"""


def weekday_volume(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows (not orders) per weekday name of the order date."""
    return (customer_orders.groupBy(weekday_name(F.col("order_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("volume")))


WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS day, COUNT(*) AS volume FROM customer_orders GROUP BY 1
"""


# --- changes, raw text ------------------------------------------------------------------

def changed_lines(customer_orders: DataFrame, runner_orders: DataFrame,
                  pizza_names: DataFrame) -> DataFrame:
    """Distinct (customer, raw pickup text, pizza) passing ``(P and E) or X``.

    P: pickup text neither ``'null'`` nor ``''``; E: the same for exclusions;
    X: extras present. Comparisons with null are unknown, and because ``and``
    binds first, a cancelled order with extras qualifies.
    """
    p = ~F.col("pickup_time").isin(*_EMPTY_TEXT)
    e = ~F.col("exclusions").isin(*_EMPTY_TEXT)
    x = raw_present(F.col("extras"))
    return (customer_orders.join(runner_orders.select("order_id", "pickup_time"), "order_id", "inner")
            .join(pizza_names.select("pizza_id"), "pizza_id", "inner")
            .filter((p & e) | x)
            .select("customer_id", "pickup_time", "pizza_id").distinct())


CHANGED_LINES_SQL = """
SELECT DISTINCT c.customer_id, r.pickup_time, c.pizza_id
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE (r.pickup_time <> 'null' AND r.pickup_time <> '' AND c.exclusions <> 'null' AND c.exclusions <> '')
   OR (c.extras IS NOT NULL AND c.extras <> 'null' AND c.extras <> '')
"""


def _loose_delivered_rows(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return customer_orders.join(_picked(runner_orders, loose_pickup), "order_id", "left_semi")


def changed_count(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas (loose raw test) with raw exclusions or extras."""
    return (_loose_delivered_rows(customer_orders, runner_orders).filter(raw_changed())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("w_change_count")))


_RAW_JOIN = """FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'"""
_RAW_CHANGED = ("((c.exclusions <> 'null' AND c.exclusions <> '') "
                "OR (c.extras IS NOT NULL AND c.extras <> 'null' AND c.extras <> ''))")
_RAW_UNCHANGED = ("((c.exclusions = 'null' OR c.exclusions = '') "
                  "AND (c.extras IS NULL OR c.extras = 'null' OR c.extras = ''))")

CHANGED_COUNT_SQL = f"""
SELECT c.customer_id, COUNT(*) AS w_change_count {_RAW_JOIN} AND {_RAW_CHANGED}
GROUP BY c.customer_id
"""


def unchanged_count(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas (loose raw test) with neither raw exclusions nor extras."""
    return (_loose_delivered_rows(customer_orders, runner_orders).filter(raw_unchanged())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("wo_change_count")))


UNCHANGED_COUNT_SQL = f"""
SELECT c.customer_id, COUNT(*) AS wo_change_count {_RAW_JOIN} AND {_RAW_UNCHANGED}
GROUP BY c.customer_id
"""


def change_summary(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Both raw-text change counts for every ordering customer, zero-filled.

    One conditional aggregation replaces separate changed and unchanged
    queries; pizza rows are first reduced to one row per order and customer.
    """
    per_order = (customer_orders.groupBy("order_id", "customer_id")
                 .agg(F.count_if(raw_unchanged()).alias("unchanged"),
                      F.count_if(raw_changed()).alias("changed")))
    picked = _picked(runner_orders, loose_pickup).withColumn("_picked", F.lit(True))
    flag = F.coalesce(F.col("_picked"), F.lit(False))
    return (per_order.join(picked, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.sum(F.when(flag, F.col("unchanged")).otherwise(0)).cast("long").alias("wo_change_count"),
                 F.sum(F.when(flag, F.col("changed")).otherwise(0)).cast("long").alias("w_change_count")))


CHANGE_SUMMARY_SQL = f"""
SELECT c.customer_id,
       COUNT(CASE WHEN r.order_id IS NOT NULL AND {_RAW_UNCHANGED} THEN 1 END) AS wo_change_count,
       COUNT(CASE WHEN r.order_id IS NOT NULL AND {_RAW_CHANGED} THEN 1 END) AS w_change_count
FROM customer_orders c LEFT JOIN
     (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null') r
     ON c.order_id = r.order_id
GROUP BY c.customer_id
"""


def both_changes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas (loose raw test) with raw exclusions and raw extras both present."""
    both = raw_present(F.col("exclusions")) & raw_present(F.col("extras"))
    return (_loose_delivered_rows(customer_orders, runner_orders)
            .agg(F.count_if(both).alias("w_exclusions_and_extras")))


BOTH_CHANGES_SQL = f"""
SELECT COUNT(*) AS w_exclusions_and_extras {_RAW_JOIN}
  AND c.exclusions IS NOT NULL AND c.exclusions <> 'null' AND c.exclusions <> ''
  AND c.extras IS NOT NULL AND c.extras <> 'null' AND c.extras <> ''
"""


# --- changes and daily figures, cleaned -------------------------------------------------

def _delivered_flags(runner_orders: DataFrame) -> DataFrame:
    return (clean_runner_orders(runner_orders)
            .select("order_id", F.col("pickup_time").isNotNull().alias("delivered"),
                    "distance_km", "cancellation"))


def delivered_by_type(pizzas: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas of each name among delivered pizza rows."""
    counts = pizzas.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("pizzas"))
    return counts.join(pizza_names, "pizza_id").groupBy("pizza_name").agg(F.sum("pizzas").alias("pizzas"))


def largest_delivery(orders: DataFrame) -> DataFrame:
    """The most pizzas in one delivered order of the order roll-up."""
    return orders.filter("delivered").agg(F.max("pizza_count").alias("max_pizzas"))


def both_changes_clean(pizzas: DataFrame) -> DataFrame:
    """Pizzas with exclusions and extras among delivered, cleaned pizza rows."""
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    return pizzas.agg(F.count_if(both).alias("pizzas"))


def change_summary_clean(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per ordering customer, delivered pizzas with and without a parsed change, zero-filled."""
    changed = (F.size(ids_in(customer_orders, "exclusions")) > 0) | (F.size(ids_in(customer_orders, "extras")) > 0)
    per_order = (customer_orders.groupBy("order_id", "customer_id")
                 .agg(F.count_if(~changed).alias("unchanged"), F.count_if(changed).alias("changed")))
    flag = F.coalesce(F.col("delivered"), F.lit(False))
    return (per_order.join(_delivered_flags(runner_orders).select("order_id", "delivered"),
                           "order_id", "left")
            .groupBy("customer_id")
            .agg(F.sum(F.when(flag, F.col("unchanged")).otherwise(0)).cast("long").alias("unchanged_pizzas"),
                 F.sum(F.when(flag, F.col("changed")).otherwise(0)).cast("long").alias("changed_pizzas")))


def daily_summary(customer_orders: DataFrame, runner_orders: DataFrame,
                  pizza_prices: DataFrame) -> DataFrame:
    """Per order date: orders, pizzas, deliveries, cancellations and list-price revenue.

    An order is dated by its earliest order time. Revenue counts the list price
    of delivered orders' pizza rows; unpriced pizzas add nothing.
    """
    per_order = (customer_orders.join(pizza_prices.select("pizza_id", "price"), "pizza_id", "left")
                 .groupBy("order_id")
                 .agg(F.min("order_time").alias("order_time"),
                      F.count(F.lit(1)).alias("pizzas"),
                      F.sum("price").alias("list_price")))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return (per_order.join(_delivered_flags(runner_orders), "order_id", "left")
            .groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("pizzas").alias("pizzas"),
                 F.count_if(delivered).alias("delivered_orders"),
                 F.count_if(F.col("cancellation").isNotNull()).alias("cancelled_orders"),
                 F.coalesce(F.sum(F.when(delivered, F.col("list_price"))), F.lit(0))
                  .cast("decimal(19,2)").alias("revenue")))


def customer_profile(customer_orders: DataFrame, runner_orders: DataFrame,
                     pizza_prices: DataFrame) -> DataFrame:
    """One row per delivery customer: orders, pizzas, deliveries, changes, distance, spend."""
    changed = (F.size(ids_in(customer_orders, "exclusions")) > 0) | (F.size(ids_in(customer_orders, "extras")) > 0)
    per_order = (customer_orders.join(pizza_prices.select("pizza_id", "price"), "pizza_id", "left")
                 .groupBy("order_id", "customer_id")
                 .agg(F.count(F.lit(1)).alias("pizzas"),
                      F.count_if(changed).alias("changed"),
                      F.sum("price").alias("list_price")))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    distance = F.when(delivered, F.col("distance_km"))
    return (per_order.join(_delivered_flags(runner_orders), "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("pizzas").alias("pizzas"),
                 F.coalesce(F.sum(F.when(delivered, F.col("pizzas"))), F.lit(0)).cast("long")
                  .alias("delivered_pizzas"),
                 F.coalesce(F.sum(F.when(delivered, F.col("changed"))), F.lit(0)).cast("long")
                  .alias("changed_pizzas"),
                 (F.sum(distance).cast("double") / F.count(distance)).alias("avg_distance_km"),
                 F.coalesce(F.sum(F.when(delivered, F.col("list_price"))), F.lit(0))
                  .cast("decimal(19,2)").alias("spend")))


def daily_customers_estimate(customer_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: estimated distinct customers (HyperLogLog++) and exact pizza rows."""
    return (customer_orders.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
                 F.count(F.lit(1)).alias("pizzas")))


# --- the cleaned questions in DuckDB SQL -------------------------------------------------

_CHANGED = f"(len({duckdb_id_list('c.exclusions')}) > 0 OR len({duckdb_id_list('c.extras')}) > 0)"

CHANGE_SUMMARY_CLEAN_SQL = with_clean_courier_view(f"""
SELECT c.customer_id,
       COUNT(CASE WHEN r.pickup_time IS NOT NULL AND NOT {_CHANGED} THEN 1 END) AS unchanged_pizzas,
       COUNT(CASE WHEN r.pickup_time IS NOT NULL AND {_CHANGED} THEN 1 END) AS changed_pizzas
FROM customer_orders c LEFT JOIN clean_runner_orders r ON c.order_id = r.order_id
GROUP BY c.customer_id
""")

DAILY_SUMMARY_SQL = with_clean_courier_view("""
WITH o AS (SELECT c.order_id, MIN(c.order_time) AS order_time, COUNT(*) AS pizzas, SUM(p.price) AS list_price
           FROM customer_orders c LEFT JOIN pizza_prices p ON c.pizza_id = p.pizza_id
           GROUP BY c.order_id)
SELECT CAST(o.order_time AS DATE) AS order_date, COUNT(*) AS orders, CAST(SUM(o.pizzas) AS BIGINT) AS pizzas,
       COUNT(r.pickup_time) AS delivered_orders, COUNT(r.cancellation) AS cancelled_orders,
       CAST(COALESCE(SUM(CASE WHEN r.pickup_time IS NOT NULL THEN o.list_price END), 0) AS DECIMAL(19,2))
         AS revenue
FROM o LEFT JOIN clean_runner_orders r ON o.order_id = r.order_id
GROUP BY 1
""")

CUSTOMER_PROFILE_SQL = with_clean_courier_view(f"""
WITH o AS (SELECT c.order_id, c.customer_id, COUNT(*) AS pizzas,
                  COUNT(CASE WHEN {_CHANGED} THEN 1 END) AS changed, SUM(p.price) AS list_price
           FROM customer_orders c LEFT JOIN pizza_prices p ON c.pizza_id = p.pizza_id
           GROUP BY c.order_id, c.customer_id)
SELECT o.customer_id, COUNT(*) AS orders, CAST(SUM(o.pizzas) AS BIGINT) AS pizzas,
       CAST(COALESCE(SUM(CASE WHEN r.pickup_time IS NOT NULL THEN o.pizzas END), 0) AS BIGINT) AS delivered_pizzas,
       CAST(COALESCE(SUM(CASE WHEN r.pickup_time IS NOT NULL THEN o.changed END), 0) AS BIGINT) AS changed_pizzas,
       CAST(SUM(CASE WHEN r.pickup_time IS NOT NULL THEN r.distance_km END) AS DOUBLE)
         / COUNT(CASE WHEN r.pickup_time IS NOT NULL THEN r.distance_km END) AS avg_distance_km,
       CAST(COALESCE(SUM(CASE WHEN r.pickup_time IS NOT NULL THEN o.list_price END), 0) AS DECIMAL(19,2)) AS spend
FROM o LEFT JOIN clean_runner_orders r ON o.order_id = r.order_id
GROUP BY o.customer_id
""")


# --- jobs over a folder of raw tables -------------------------------------------------

def items_ordered_at(spark: SparkSession, folder: str) -> DataFrame:
    return items_ordered(SourceTables(spark, folder).customer_orders)


def items_per_customer_at(spark: SparkSession, folder: str) -> DataFrame:
    return items_per_customer(SourceTables(spark, folder).customer_orders)


def unique_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return unique_orders(SourceTables(spark, folder).customer_orders)


def successful_total_at(spark: SparkSession, folder: str) -> DataFrame:
    return successful_total(SourceTables(spark, folder).runner_orders)


def items_by_type_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return items_by_type(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_type_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return customer_type_counts(t.customer_orders, t.pizza_names)


def max_order_size_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return max_order_size(t.customer_orders, t.runner_orders)


def max_order_size_top_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return max_order_size_top(t.customer_orders, t.runner_orders)


def hourly_volume_at(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_volume(SourceTables(spark, folder).customer_orders)


def weekday_volume_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_volume(SourceTables(spark, folder).customer_orders)


def changed_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return changed_lines(t.customer_orders, t.runner_orders, t.pizza_names)


def changed_count_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return changed_count(t.customer_orders, t.runner_orders)


def unchanged_count_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unchanged_count(t.customer_orders, t.runner_orders)


def change_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return change_summary(t.customer_orders, t.runner_orders)


def both_changes_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return both_changes(t.customer_orders, t.runner_orders)


def change_summary_clean_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return change_summary_clean(t.customer_orders, t.runner_orders)


def daily_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return daily_summary(t.customer_orders, t.runner_orders, t.pizza_prices)


def customer_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return customer_profile(t.customer_orders, t.runner_orders, t.pizza_prices)


def daily_customers_estimate_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_customers_estimate(SourceTables(spark, folder).customer_orders)
