"""The curated purchase table: clean customer ids, prices and membership in one place.

Staff read this table directly. Ids typed at the till differ in case and outer
white space; here they are one customer. Purchases that no menu row prices go to
a quarantine table as they were read, so the two tables together hold every
purchase once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.plans.loyalty import enrolled_members, priced_purchases
from tillbook.sources import SourceTables, TableStore


def clean_customer_id(c: Column) -> Column:
    """The id without outer spaces, tabs and line breaks, a to z in upper case."""
    return F.translate(F.trim(c, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)


def curated_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced purchase with its cleaned customer, whether it was made as a member, and its member rank.

    ``member_rank`` numbers a customer's dates with purchases as a member, from the
    join date on. Ranks are found on distinct (customer, date) pairs and joined back
    on both, so a customer with many purchases is never in one task.
    """
    cleaned = clean_customer_id(F.col("customer_id"))
    rows = priced_purchases(purchases.withColumn("customer_id", cleaned), menu)
    joined = enrolled_members(members.withColumn("customer_id", cleaned))
    order = Window.partitionBy("customer_id").orderBy("order_date")
    ranks = (rows.select("customer_id", "order_date").distinct()
             .join(joined, "customer_id").where(F.col("order_date") >= F.col("join_date"))
             .select("customer_id", "order_date", F.row_number().over(order).alias("member_rank")))
    return (rows.join(ranks, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_date", "product_name", "price",
                    F.col("member_rank").isNotNull().alias("is_member"), "member_rank"))


def unpriced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is missing or not on the menu, as they were read."""
    return purchases.join(menu.select("product_id"), "product_id", "left_anti").select(purchases.columns)


CURATED_PURCHASES_SQL = r"""
WITH p AS (SELECT upper(trim(customer_id, E' \t\r\n')) AS customer_id, order_date, product_id FROM purchases),
     j AS (SELECT upper(trim(customer_id, E' \t\r\n')) AS customer_id, MIN(join_date) AS join_date
           FROM members GROUP BY 1),
     c AS (SELECT p.customer_id, order_date, product_name, price, COALESCE(order_date >= join_date, FALSE) AS is_member
           FROM p JOIN menu m ON p.product_id = m.product_id LEFT JOIN j ON p.customer_id = j.customer_id)
SELECT customer_id, order_date, product_name, price, is_member,
       CASE WHEN is_member THEN CAST(DENSE_RANK() OVER (PARTITION BY customer_id, is_member ORDER BY order_date)
                                     AS INTEGER) END AS member_rank
FROM c
"""


def curated_purchases_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the curated purchases and the quarantine of ``folder``, replacing earlier ones; return the former."""
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "loyalty", folder)
    store.replace("unpriced_purchases", unpriced_purchases(t.purchases, t.menu))
    return store.replace("curated_purchases", curated_purchases(t.purchases, t.menu, t.members))
