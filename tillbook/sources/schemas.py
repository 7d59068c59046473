"""Declared schemas of the raw tables.

Schemas are declared, never inferred: a file whose columns do not fit fails at
read time instead of silently changing the meaning of a job. Every field is
nullable because the source systems enforce no constraints.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # loyalty programme
    "purchases": _schema(("customer_id", StringType()), ("order_date", TimestampNTZType()),
                         ("product_id", LongType())),
    "menu": _schema(("product_id", LongType()), ("product_name", StringType()),
                    ("price", IntegerType())),
    "members": _schema(("customer_id", StringType()), ("join_date", TimestampNTZType())),
    # delivery service
    "customer_orders": _schema(("order_id", LongType()), ("customer_id", LongType()),
                               ("pizza_id", LongType()), ("exclusions", StringType()),
                               ("extras", StringType()), ("order_time", TimestampNTZType())),
    "runner_orders": _schema(("order_id", LongType()), ("runner_id", LongType()),
                             ("pickup_time", StringType()), ("distance", StringType()),
                             ("duration", StringType()), ("cancellation", StringType())),
    "runners": _schema(("runner_id", LongType()), ("registration_date", DateType())),
    "pizza_names": _schema(("pizza_id", LongType()), ("pizza_name", StringType())),
    "pizza_recipes": _schema(("pizza_id", LongType()), ("toppings", StringType())),
    "pizza_toppings": _schema(("topping_id", LongType()), ("topping_name", StringType())),
    "pizza_prices": _schema(("pizza_id", LongType()), ("price", DecimalType(9, 2))),
    "ratings": _schema(("rating_id", LongType()), ("order_id", LongType()),
                       ("rating", IntegerType()), ("rated_at", TimestampNTZType()),
                       ("comment", StringType())),
}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = ("customer_orders", "runner_orders", "runners", "pizza_names",
                   "pizza_recipes", "pizza_toppings", "pizza_prices", "ratings")

# Tables that grow with the business, each with columns that spread its rows
# evenly; the other tables are small fixed dimensions.
GROWING_TABLES = {
    "purchases": ("customer_id", "order_date"),
    "members": ("customer_id",),
    "customer_orders": ("order_id",),
    "runner_orders": ("order_id",),
    "runners": ("runner_id",),
    "ratings": ("rating_id",),
}
