"""Cleaning the delivery feeds and rolling pizza rows up to orders.

The feeds arrive as sent: lists of topping ids and courier fields are text,
missing values have many spellings, units are optional. Cleaning jobs keep the
row count; a malformed scalar becomes null and a malformed list piece is
dropped. After cleaning, an order is *delivered* when its pickup time parses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions import (
    cancellation_reason,
    distance_km,
    duration_min,
    id_list,
    null_if_missing,
    pickup_timestamp,
)
from tillbook.sources import SourceTables, TableStore

COURIER_TEXT_COLUMNS = ("pickup_time", "distance", "duration", "cancellation")


def null_tokens(runner_orders: DataFrame) -> DataFrame:
    """Courier records with every missing-value spelling turned into a real null.

    Other values keep their exact text, spacing and case included.
    """
    return runner_orders.select(
        "order_id", "runner_id",
        *[null_if_missing(F.col(c)).alias(c) for c in COURIER_TEXT_COLUMNS])


def clean_customer_orders(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows with ``exclusions`` and ``extras`` parsed into ``array<bigint>`` lists."""
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        id_list(F.col("exclusions")).alias("exclusions"),
        id_list(F.col("extras")).alias("extras"),
        "order_time")


def ids_in(customer_orders: DataFrame, column: str) -> Column:
    """The topping ids in a list column: parsed from its text, or as they are in cleaned pizza rows."""
    parsed = isinstance(customer_orders.schema[column].dataType, ArrayType)
    return F.col(column) if parsed else id_list(F.col(column))


def clean_runner_orders(runner_orders: DataFrame) -> DataFrame:
    """Typed courier records: timestamp pickup, kilometres, minutes, canonical cancellation.

    Records that are clean already come back as they are.
    """
    if "distance_km" in runner_orders.columns:
        return runner_orders
    return runner_orders.select(
        "order_id", "runner_id",
        pickup_timestamp(F.col("pickup_time")).alias("pickup_time"),
        distance_km(F.col("distance")).alias("distance_km"),
        duration_min(F.col("duration")).alias("duration_min"),
        cancellation_reason(F.col("cancellation")).alias("cancellation"))


def delivered_orders(runner_orders: DataFrame) -> DataFrame:
    """Cleaned courier records of delivered orders (pickup time parses)."""
    return clean_runner_orders(runner_orders).filter(F.col("pickup_time").isNotNull())


def delivered_pizzas(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Pizza rows whose order was delivered."""
    return customer_orders.join(delivered_orders(runner_orders).select("order_id"), "order_id", "left_semi")


def recipe_toppings(pizza_recipes: DataFrame) -> DataFrame:
    """One row per standard topping of each recipe; repeated ids give repeated rows."""
    return pizza_recipes.select("pizza_id", F.explode(id_list(F.col("toppings"))).alias("topping_id"))


def recipe_lists(pizza_recipes: DataFrame) -> DataFrame:
    """Each recipe as ``pizza_id`` and its parsed ``recipe`` id list."""
    return pizza_recipes.select("pizza_id", id_list(F.col("toppings")).alias("recipe"))


def order_rollup(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per ordered order with its pizza count and cleaned courier record.

    ``customer_id`` is the smallest and ``order_time`` the earliest among the
    order's pizza rows. Orders without a courier record keep null courier
    fields and are not delivered; courier records without pizza rows are left
    out. The roll-up is hash partitioned by ``order_id``, so the join to the
    courier records only shuffles the courier side.
    """
    orders = (customer_orders.groupBy("order_id")
              .agg(F.min("customer_id").alias("customer_id"),
                   F.min("order_time").alias("order_time"),
                   F.count(F.lit(1)).alias("pizza_count")))
    return (orders.join(clean_runner_orders(runner_orders), "order_id", "left")
                  .withColumn("delivered", F.col("pickup_time").isNotNull())
                  .select("order_id", "customer_id", "order_time", "pizza_count", "runner_id",
                          "pickup_time", "distance_km", "duration_min", "cancellation", "delivered"))


# --- the same rules in DuckDB SQL -------------------------------------------------------

# Courier records cleaned by the same rules as ``clean_runner_orders``, in DuckDB SQL.
CLEAN_RUNNER_ORDERS_SQL = r"""
WITH t AS (SELECT order_id, runner_id,
                  upper(trim(pickup_time, E' \t\n\r\x0b\x0c')) AS p,
                  trim(distance, E' \t\n\r\x0b\x0c') AS d,
                  trim(duration, E' \t\n\r\x0b\x0c') AS u,
                  cancellation AS c
           FROM runner_orders)
SELECT order_id, runner_id,
       CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(p, 'T', ' ') AS TIMESTAMP) END AS pickup_time,
       CASE WHEN regexp_full_match(d, '([0-9]+(\.[0-9]+)?)(\s*km)?', 'i')
            THEN TRY_CAST(ROUND(CAST(regexp_extract(d, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(38,18)), 2)
                          AS DECIMAL(9,2)) END AS distance_km,
       CASE WHEN regexp_full_match(u, '([0-9]+)(\s*(minutes|minute|mins|min))?', 'i')
            THEN TRY_CAST(regexp_extract(u, '^([0-9]+)', 1) AS INTEGER) END AS duration_min,
       CASE WHEN c IS NULL OR lower(trim(c, E' \t\n\r\x0b\x0c')) IN ('', 'null', 'nan', 'none', '-') THEN NULL
            WHEN lower(trim(c, E' \t\n\r\x0b\x0c')) = 'restaurant cancellation' THEN 'Restaurant Cancellation'
            WHEN lower(trim(c, E' \t\n\r\x0b\x0c')) = 'customer cancellation' THEN 'Customer Cancellation'
            ELSE trim(c, E' \t\n\r\x0b\x0c') END AS cancellation
FROM t
"""

NULL_TOKENS_SQL = r"""
SELECT order_id, runner_id,
       CASE WHEN lower(trim(pickup_time, E' \t')) IN ('', 'null', 'nan', 'none', '-') THEN NULL ELSE pickup_time END AS pickup_time,
       CASE WHEN lower(trim(distance, E' \t')) IN ('', 'null', 'nan', 'none', '-') THEN NULL ELSE distance END AS distance,
       CASE WHEN lower(trim(duration, E' \t')) IN ('', 'null', 'nan', 'none', '-') THEN NULL ELSE duration END AS duration,
       CASE WHEN lower(trim(cancellation, E' \t')) IN ('', 'null', 'nan', 'none', '-') THEN NULL ELSE cancellation END AS cancellation
FROM runner_orders
"""

RECIPE_TOPPINGS_SQL = r"""
WITH pieces AS (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), E' \t\n\r\x0b\x0c') AS piece
                FROM pizza_recipes)
SELECT pizza_id, TRY_CAST(piece AS BIGINT) AS topping_id
FROM pieces WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL
"""


def duckdb_id_list(column: str) -> str:
    """DuckDB expression parsing ``column`` as ``id_list`` does."""
    return ("list_filter(list_transform(list_filter(list_transform(string_split(coalesce("
            f"{column}, ''), ','), lambda x: trim(x, E' \\t\\n\\r\\x0b\\x0c')), "
            "lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS BIGINT)), "
            "lambda x: x IS NOT NULL)")


CLEAN_CUSTOMER_ORDERS_SQL = f"""
SELECT order_id, customer_id, pizza_id, {duckdb_id_list('exclusions')} AS exclusions,
       {duckdb_id_list('extras')} AS extras, order_time
FROM customer_orders
"""


def with_clean_courier_view(sql: str) -> str:
    """Prefix ``sql`` with the cleaned courier records as a CTE named ``clean_runner_orders``."""
    body = sql.strip()
    head = "WITH clean_runner_orders AS (" + CLEAN_RUNNER_ORDERS_SQL + ")"
    if body[:4].upper() == "WITH":
        return head + ",\n" + body[4:]
    return head + "\n" + body


ORDER_ROLLUP_SQL = with_clean_courier_view("""
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
                  COUNT(*) AS pizza_count
           FROM customer_orders GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_time, o.pizza_count, r.runner_id,
       r.pickup_time, r.distance_km, r.duration_min, r.cancellation,
       r.pickup_time IS NOT NULL AS delivered
FROM o LEFT JOIN clean_runner_orders r ON o.order_id = r.order_id
""")


# --- jobs over a folder of raw tables -------------------------------------------------

def null_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    return null_tokens(SourceTables(spark, folder).runner_orders)


def clean_customer_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the pizza rows and store them as the ``customer_orders_clean`` table."""
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("customer_orders_clean",
                         clean_customer_orders(SourceTables(spark, folder).customer_orders))


def clean_runner_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the courier records and store them as the ``runner_orders_clean`` table."""
    store = TableStore.shared(spark, "delivery", folder)
    return store.replace("runner_orders_clean",
                         clean_runner_orders(SourceTables(spark, folder).runner_orders))


def recipe_toppings_at(spark: SparkSession, folder: str) -> DataFrame:
    return recipe_toppings(SourceTables(spark, folder).pizza_recipes)


def order_rollup_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return order_rollup(t.customer_orders, t.runner_orders)
