"""Menu items that customers haven't had yet but are likely to buy."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import SourceTables, TableStore

SUGGESTIONS = 5
# Suggestions are also made as of so many days before the latest purchase, to be checked against what followed.
CHECK_DAYS = 89
# An item's buyers count as much as so many average customers; rare items then say little.
AVERAGE_CUSTOMERS = 200

SCHEMA = "as_of date, customer_id string, rank int, item string"


def buying_rates(choices: DataFrame, items: int, average: int = AVERAGE_CUSTOMERS) -> np.ndarray:
    """For each item (row), the share of its buyers who have bought each item (column).

    ``choices`` holds sets of item numbers, ``bought``, and how many customers have each,
    ``customers``. The result has the size of the menu squared, whatever the number of customers.
    """
    pairs = (choices.select("customers", "bought", F.explode("bought").alias("one"))
             .select("customers", "one", F.explode("bought").alias("other"))
             .groupBy("one", "other").agg(F.sum("customers").alias("customers")))
    both = np.zeros((items, items))
    for r in pairs.collect():
        both[r.one, r.other] = r.customers
    buyers = both.diagonal()
    everyone = choices.agg(F.sum("customers")).first()[0] or 1
    return (both + average * buyers / everyone) / (buyers[:, None] + average)


def likely_items(bought: Column, rates: np.ndarray, suggestions: int) -> Column:
    """Numbers of the items not in ``bought`` with the highest mean rate over those that are."""

    @F.pandas_udf("array<int>")
    def best(sets: pd.Series) -> pd.Series:
        sizes = sets.str.len().to_numpy(dtype=int)
        has = np.zeros((len(sets), len(rates)))
        has[np.repeat(np.arange(len(sets)), sizes), np.concatenate([np.empty(0, int), *sets])] = 1
        scores = np.where(has > 0, -1.0, has @ rates / np.maximum(sizes, 1)[:, None])
        order = np.argsort(-scores, axis=1, kind="stable")
        return pd.Series([o[:min(suggestions, len(rates) - n)] for o, n in zip(order, sizes, strict=True)])

    return best(bought)


def item_recommendations(purchases: DataFrame, menu: DataFrame, store: TableStore, suggestions: int = SUGGESTIONS,
                         check_days: int = CHECK_DAYS) -> DataFrame:
    """The likeliest new items of every customer, as of ``check_days`` before the latest purchase and of the day after it.

    Each of the two uses only purchases before its date. An item is likely where customers
    who bought the same things bought it too. Names that differ in case or outer spaces are
    one item. The suggestions are stored in ``store`` as ``item_recommendations``.
    """
    name = F.lower(F.trim("product_name"))
    names = sorted(r.item for r in menu.select(name.alias("item")).distinct().collect() if r.item is not None)
    latest = purchases.agg(F.to_date(F.max("order_date"))).first()[0]
    if latest is None or not names:
        return store.replace("item_recommendations", purchases.sparkSession.createDataFrame([], SCHEMA))
    listed = F.array(*map(F.lit, names))
    numbers = menu.select("product_id", (F.array_position(listed, name) - 1).cast("int").alias("number")).where(F.col("number") >= 0)
    first = store.replace("first_bought", purchases.join(numbers, "product_id").groupBy("customer_id", "number")
                          .agg(F.to_date(F.min("order_date")).alias("day")))

    def as_of(day: dt.date) -> DataFrame:
        customers = store.replace(f"bought_{'outlook' if day > latest else 'check'}", first.where(F.col("day") < F.lit(day))
                                  .groupBy("customer_id").agg(F.sort_array(F.collect_list("number")).alias("bought")))
        rates = buying_rates(customers.groupBy("bought").agg(F.count(F.lit(1)).alias("customers")), len(names))
        return (customers.select("customer_id", F.posexplode(likely_items(F.col("bought"), rates, suggestions)).alias("place", "number"))
                .select(F.lit(day).alias("as_of"), "customer_id", (F.col("place") + 1).alias("rank"),
                        F.element_at(listed, F.col("number") + 1).alias("item")))

    days = (latest - dt.timedelta(days=check_days), latest + dt.timedelta(days=1))
    return store.replace("item_recommendations", reduce(DataFrame.unionByName, map(as_of, days)))


def item_recommendations_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return item_recommendations(t.purchases, t.menu, TableStore.shared(spark, "recommendations", folder))
