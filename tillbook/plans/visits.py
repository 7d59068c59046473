"""Visiting patterns: items bought together, returning customers, the effect of joining.

A *visit* is one customer on one calendar date. Purchases are first brought to
one row per customer and date (or one per customer), with partial aggregates, so
a house account with a large share of all purchases never meets in one task.
What comes after that is as small as the menu and the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.loyalty import enrolled_members, priced_purchases
from tillbook.sources import SourceTables

PERIOD_DAYS = 30


# --- items bought together --------------------------------------------------------------

def basket_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of items bought on the same visit, and their lift over chance.

    Items are product names. Equal baskets are counted before pairs are made, and a
    basket never holds more items than the menu. ``lift`` compares the visits with
    both items to what independent choices would give.
    """
    visits = (priced_purchases(purchases, menu)
              .groupBy("customer_id", F.to_date("order_date").alias("day"))
              .agg(F.array_sort(F.collect_set("product_name")).alias("items")))
    baskets = visits.groupBy("items").agg(F.count(F.lit(1)).alias("visits"))
    items = (baskets.select(F.explode("items").alias("item"), "visits")
             .groupBy("item").agg(F.sum("visits").alias("visits")))
    pairs = (baskets.select("items", "visits", F.explode("items").alias("item_a"))
             .select("item_a", F.explode(F.filter("items", lambda x: x > F.col("item_a"))).alias("item_b"), "visits")
             .groupBy("item_a", "item_b").agg(F.sum("visits").alias("visits_both")))
    every = baskets.agg(F.sum("visits")).scalar().cast("double")
    return (pairs.join(items.select(F.col("item").alias("item_a"), F.col("visits").alias("visits_a")), "item_a")
            .join(items.select(F.col("item").alias("item_b"), F.col("visits").alias("visits_b")), "item_b")
            .select("item_a", "item_b", "visits_both", "visits_a", "visits_b",
                    (F.col("visits_both") * every / (F.col("visits_a").cast("double") * F.col("visits_b"))).alias("lift")))


BASKET_PAIRS_SQL = """
WITH c AS (SELECT p.customer_id, CAST(p.order_date AS DATE) AS day, m.product_name AS item
           FROM purchases p JOIN menu m ON p.product_id = m.product_id),
     v AS (SELECT DISTINCT * FROM c),
     n AS (SELECT item, COUNT(*) AS visits FROM v GROUP BY item),
     t AS (SELECT COUNT(*) AS visits FROM (SELECT DISTINCT customer_id, day FROM c)),
     b AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS visits_both
           FROM v x JOIN v y ON x.customer_id = y.customer_id AND x.day = y.day AND x.item < y.item
           GROUP BY 1, 2)
SELECT item_a, item_b, visits_both, a.visits AS visits_a, z.visits AS visits_b,
       CAST(visits_both AS DOUBLE) * t.visits / (CAST(a.visits AS DOUBLE) * z.visits) AS lift
FROM b JOIN n a ON a.item = item_a JOIN n z ON z.item = item_b CROSS JOIN t
"""


# --- returning customers ----------------------------------------------------------------

def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first month came back in each later month.

    Every purchase is a visit, whatever its product. A customer is reduced to the
    set of months with a visit. Months without visits are listed with 0 up to the
    latest month of all purchases.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    months = purchases.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    seen = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
            .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("returned")))
    latest = seen.agg(F.max("month")).scalar()
    cohorts = (seen.where(F.col("month") == F.col("cohort_month"))
               .select("cohort_month", F.col("returned").alias("customers"),
                       F.months_between(latest, "cohort_month").cast("int").alias("age"))
               .select("cohort_month", "customers", F.explode(F.sequence(F.lit(0), "age")).alias("months_since"))
               .withColumn("month", F.add_months("cohort_month", F.col("months_since"))))
    returned = F.coalesce("returned", F.lit(0)).cast("long")
    return (cohorts.join(seen, ["cohort_month", "month"], "left")
            .select("cohort_month", "months_since", "customers", returned.alias("returned"),
                    (F.lit(100.0) * returned / F.col("customers")).alias("retention_pct")))


COHORT_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM purchases),
     f AS (SELECT customer_id, MIN(month) AS cohort_month FROM v GROUP BY customer_id),
     s AS (SELECT cohort_month, COUNT(*) AS customers FROM f GROUP BY cohort_month),
     r AS (SELECT cohort_month, month, COUNT(*) AS n FROM v JOIN f USING (customer_id) GROUP BY 1, 2),
     g AS (SELECT cohort_month, customers,
                  unnest(range(date_diff('month', cohort_month, (SELECT MAX(month) FROM v)) + 1)) AS k FROM s)
SELECT g.cohort_month, CAST(k AS INTEGER) AS months_since, customers, COALESCE(n, 0) AS returned,
       100.0 * COALESCE(n, 0) / customers AS retention_pct
FROM g LEFT JOIN r ON r.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, r.month) = k
"""


# --- the effect of joining --------------------------------------------------------------

def join_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Members' visits and spend in periods of ``days`` around joining, beside non-members' spend.

    Period 0 starts on the join date, period -1 ends the day before. A member counts
    in the periods that lie within the dates of all purchases, with or without
    visits. Non-members are customers without any enrolment row; their mean spend is
    taken over the same days as each member's.

    Members with one join date share their periods, so the comparison works on one
    row per join date and period, however many members there are.
    """
    joined = enrolled_members(members).select("customer_id", F.to_date("join_date").alias("joined"))
    visits = (priced_purchases(purchases, menu)
              .groupBy("customer_id", F.to_date("order_date").alias("day"))
              .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    first = purchases.agg(F.to_date(F.min("order_date"))).scalar()
    last = purchases.agg(F.to_date(F.max("order_date"))).scalar()
    periods = (joined.groupBy("joined").agg(F.count(F.lit(1)).alias("members"))
               .select("joined", "members",
                       F.ceil(F.datediff(first, "joined") / days).alias("low"),
                       (F.floor((F.datediff(last, "joined") + 1) / days) - 1).alias("high"))
               .where(F.col("low") <= F.col("high"))
               .select("joined", "members", F.explode(F.sequence(F.col("low").cast("int"), F.col("high").cast("int"))).alias("period")))
    own = (visits.join(joined, "customer_id")
           .groupBy("joined", F.floor(F.datediff("day", "joined") / days).cast("int").alias("period"))
           .agg(F.count(F.lit(1)).alias("visits"), F.sum("spend").alias("spend")))
    others = visits.join(members.select("customer_id"), "customer_id", "left_anti")
    other_customers = others.agg(F.count_distinct("customer_id")).scalar()
    start = F.date_add("joined", F.col("period") * days)
    elsewhere = (periods.select("joined", "period", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
                 .join(others.groupBy("day").agg(F.sum("spend").alias("spend")), "day")
                 .groupBy("joined", "period").agg(F.sum("spend").alias("other_spend")))
    n = F.sum("members")
    return (periods.join(own, ["joined", "period"], "left").join(elsewhere, ["joined", "period"], "left")
            .groupBy("period")
            .agg(n.alias("members"),
                 (F.coalesce(F.sum("visits"), F.lit(0)) / n).alias("avg_visits"),
                 (F.coalesce(F.sum("spend"), F.lit(0)) / n).alias("avg_spend"),
                 (F.coalesce(F.sum(F.col("members") * F.col("other_spend")), F.lit(0)) / n).alias("other_spend"))
            .select("period", "members", "avg_visits", "avg_spend",
                    F.try_divide("other_spend", other_customers).alias("nonmember_avg_spend")))


JOIN_EFFECT_SQL = """
WITH mem AS (SELECT customer_id, CAST(MIN(join_date) AS DATE) AS joined FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     c AS (SELECT p.customer_id, CAST(p.order_date AS DATE) AS day, COALESCE(m.price, 0) AS price
           FROM purchases p JOIN menu m ON p.product_id = m.product_id),
     r AS (SELECT CAST(MIN(order_date) AS DATE) AS lo, CAST(MAX(order_date) AS DATE) AS hi FROM purchases),
     o AS (SELECT mem.customer_id, joined, k, joined + CAST(30 * k AS INTEGER) AS a, joined + CAST(30 * k + 29 AS INTEGER) AS b
           FROM mem CROSS JOIN r CROSS JOIN range(-200, 200) g(k)
           WHERE joined + CAST(30 * k AS INTEGER) >= lo AND joined + CAST(30 * k + 29 AS INTEGER) <= hi),
     s AS (SELECT o.customer_id, k, a, b, COUNT(DISTINCT c.day) AS visits, COALESCE(SUM(c.price), 0) AS spend
           FROM o LEFT JOIN c ON c.customer_id = o.customer_id AND c.day BETWEEN a AND b GROUP BY ALL),
     x AS (SELECT * FROM c WHERE customer_id NOT IN (SELECT customer_id FROM members)),
     d AS (SELECT day, SUM(price) AS spend FROM x GROUP BY day),
     w AS (SELECT p.a, COALESCE(SUM(d.spend), 0) AS spend
           FROM (SELECT DISTINCT a, b FROM o) p LEFT JOIN d ON d.day BETWEEN p.a AND p.b GROUP BY p.a)
SELECT CAST(k AS INTEGER) AS period, COUNT(*) AS members, AVG(visits) AS avg_visits, AVG(s.spend) AS avg_spend,
       AVG(w.spend) / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM x), 0) AS nonmember_avg_spend
FROM s JOIN w ON w.a = s.a GROUP BY k
"""


# --- jobs over a folder of raw tables -------------------------------------------------

def basket_pairs_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return basket_pairs(t.purchases, t.menu)


def cohort_retention_at(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(SourceTables(spark, folder).purchases)


def join_effect_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return join_effect(t.purchases, t.menu, t.members)
