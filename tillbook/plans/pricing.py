"""Revenue and profit of delivered pizzas.

A pizza row is delivered when its order's pickup time parses. Money is
decimal throughout, so totals are exact to the cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.cleaning import delivered_orders, delivered_pizzas, ids_in, with_clean_courier_view
from tillbook.sources import SourceTables

# Fee per extra topping and courier pay per kilometre.
EXTRA_FEE = Decimal("1.00")
PAY_PER_KM = Decimal("0.30")

_MONEY = "decimal(19,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(_MONEY)


def revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizza_prices: DataFrame) -> DataFrame:
    """List price of every delivered pizza row; unpriced pizzas add nothing."""
    return list_price_total(delivered_pizzas(customer_orders, runner_orders), pizza_prices)


def list_price_total(pizzas: DataFrame, pizza_prices: DataFrame) -> DataFrame:
    """List price of some pizza rows; unpriced pizzas add nothing."""
    return (pizzas.join(pizza_prices.select("pizza_id", "price"), "pizza_id", "inner")
            .agg(F.coalesce(F.sum("price"), _zero()).cast(_MONEY).alias("revenue")))


def revenue_with_extras(customer_orders: DataFrame, runner_orders: DataFrame,
                        pizza_prices: DataFrame, extra_fee: Decimal = EXTRA_FEE) -> DataFrame:
    """List price plus ``extra_fee`` per parsed extra id, over delivered priced pizza rows."""
    return total_with_extras(delivered_pizzas(customer_orders, runner_orders), pizza_prices, extra_fee)


def total_with_extras(pizzas: DataFrame, pizza_prices: DataFrame, extra_fee: Decimal = EXTRA_FEE) -> DataFrame:
    """List price plus ``extra_fee`` per parsed extra id, over those of some pizza rows that have a price."""
    extras = F.size(ids_in(pizzas, "extras"))
    total = F.coalesce(F.sum("price"), _zero()) + F.lit(extra_fee) * F.coalesce(F.sum(extras), F.lit(0))
    return (pizzas.join(pizza_prices.select("pizza_id", "price"), "pizza_id", "inner")
            .agg(total.cast(_MONEY).alias("revenue")))


def net_profit(customer_orders: DataFrame, runner_orders: DataFrame, pizza_prices: DataFrame,
               per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Revenue, courier pay (``per_km`` per parsed km, each delivered order once) and profit."""
    ordered = customer_orders.select("order_id").distinct()
    driven = delivered_orders(runner_orders).join(ordered, "order_id", "left_semi")
    return profit(delivered_pizzas(customer_orders, runner_orders), driven, pizza_prices, per_km)


def profit(pizzas: DataFrame, deliveries: DataFrame, pizza_prices: DataFrame,
           per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Revenue of delivered pizza rows, courier pay for ``deliveries`` (one row each) and profit."""
    km = deliveries.agg(F.coalesce(F.sum("distance_km"), _zero()).alias("km"))
    pay = F.round(F.lit(per_km) * km.scalar(), 2).cast(_MONEY)
    return (list_price_total(pizzas, pizza_prices)
            .select("revenue", pay.alias("runner_pay"))
            .withColumn("profit", (F.col("revenue") - F.col("runner_pay")).cast(_MONEY)))


_DELIVERED = """
d AS (SELECT c.* FROM customer_orders c
      WHERE c.order_id IN (SELECT order_id FROM clean_runner_orders WHERE pickup_time IS NOT NULL))
"""

REVENUE_SQL = with_clean_courier_view("WITH " + _DELIVERED + """
SELECT CAST(COALESCE(SUM(p.price), 0) AS DECIMAL(19,2)) AS revenue
FROM d JOIN pizza_prices p ON d.pizza_id = p.pizza_id
""")

REVENUE_WITH_EXTRAS_SQL = with_clean_courier_view("WITH " + _DELIVERED + r"""
SELECT CAST(COALESCE(SUM(p.price), 0) + 1.00 * COALESCE(SUM(len(list_filter(
         list_transform(string_split(coalesce(d.extras, ''), ','), lambda x: trim(x, E' \t\n\r')),
         lambda x: regexp_full_match(x, '[0-9]+')))), 0) AS DECIMAL(19,2)) AS revenue
FROM d JOIN pizza_prices p ON d.pizza_id = p.pizza_id
""")

NET_PROFIT_SQL = with_clean_courier_view("WITH " + _DELIVERED + """,
rev AS (SELECT CAST(COALESCE(SUM(p.price), 0) AS DECIMAL(19,2)) AS revenue
        FROM d JOIN pizza_prices p ON d.pizza_id = p.pizza_id),
pay AS (SELECT CAST(ROUND(0.30 * COALESCE(SUM(distance_km), 0), 2) AS DECIMAL(19,2)) AS runner_pay
        FROM clean_runner_orders
        WHERE pickup_time IS NOT NULL AND order_id IN (SELECT order_id FROM customer_orders))
SELECT revenue, runner_pay, CAST(revenue - runner_pay AS DECIMAL(19,2)) AS profit FROM rev, pay
""")


def revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return revenue(t.customer_orders, t.runner_orders, t.pizza_prices)


def revenue_with_extras_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return revenue_with_extras(t.customer_orders, t.runner_orders, t.pizza_prices)


def net_profit_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return net_profit(t.customer_orders, t.runner_orders, t.pizza_prices)
