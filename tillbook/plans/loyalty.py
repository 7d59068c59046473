"""Loyalty programme questions over ``purchases``, ``menu`` and ``members``.

A purchase *counts* when its ``product_id`` matches a menu row; it is then
priced by that row. Ids and customer ids are compared exactly as stored, so a
trailing space or a different case makes a different customer. Identical rows
are separate purchases and all count. A *member* is a customer with a non-null
join date; copies of an enrolment row count once.

Per-customer work is done on data pre-aggregated to one row per customer and
day before any join or window, so a house account holding a large share of
all purchases never lands in one task with its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators import dense_rank_of_value, nearest_per_key, top_with_ties
from tillbook.sources import SourceTables

# Points earned per currency unit spent, and the product names that earn a multiple.
POINTS_PER_UNIT = 10
PRODUCT_MULTIPLIERS = {"sushi": 2}
# Member multiplier in the member-month and first-week promotions.
MEMBER_MULTIPLIER = 2


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Counted purchases with their menu name and price, one row per purchase row."""
    return (purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")
                     .select("customer_id", "order_date", "product_id", "product_name", "price"))


def enrolled_members(members: DataFrame) -> DataFrame:
    """One row per member: ``customer_id`` and its non-null ``join_date``."""
    return (members.filter(F.col("join_date").isNotNull())
                   .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def _multiplier(multipliers: dict[str, int]) -> F.Column:
    out = F.lit(1)
    for name, factor in multipliers.items():
        out = F.when(F.col("product_name") == name, F.lit(factor)).otherwise(out)
    return out


def points_earned(rate: int, multipliers: dict[str, int]) -> F.Column:
    """Points of one priced purchase row: price times ``rate`` times its product multiplier."""
    return F.col("price").cast("long") * F.lit(rate) * _multiplier(multipliers)


# --- spend and visits -------------------------------------------------------------------

def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's counted purchases; null only when every price is null."""
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id").agg(F.sum("price").alias("total_amount")))


TOTAL_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer, whatever was bought."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM purchases GROUP BY customer_id
"""


# --- items ------------------------------------------------------------------------------

def opening_day_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct items each customer bought on the earliest counted purchase date of all."""
    priced = priced_purchases(purchases, menu)
    first_day = priced.agg(F.min("order_date")).scalar()
    return (priced.filter(F.col("order_date") == first_day)
                  .select("customer_id", F.col("product_name").alias("first_item_purchased"))
                  .distinct())


OPENING_DAY_ITEMS_SQL = """
WITH priced AS (SELECT p.customer_id, p.order_date, m.product_name
                FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT DISTINCT customer_id, product_name AS first_item_purchased
FROM priced WHERE order_date = (SELECT MIN(order_date) FROM priced)
"""


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct items each customer bought on their own first counted purchase date."""
    priced = priced_purchases(purchases, menu)
    firsts = priced.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return (priced.join(firsts, ["customer_id", "order_date"], "left_semi")
                  .select("customer_id", F.col("product_name").alias("first_item_purchased"))
                  .distinct())


FIRST_ITEMS_SQL = """
WITH priced AS (SELECT p.customer_id, p.order_date, m.product_name
                FROM purchases p JOIN menu m ON p.product_id = m.product_id),
     firsts AS (SELECT customer_id, MIN(order_date) AS d FROM priced GROUP BY customer_id)
SELECT DISTINCT p.customer_id, p.product_name AS first_item_purchased
FROM priced p JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d
"""


def top_item(purchases: DataFrame, menu: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most bought item names over all customers; ties go to the smaller name."""
    return (priced_purchases(purchases, menu)
            .groupBy("product_name").agg(F.count(F.lit(1)).alias("times_purchased"))
            .orderBy(F.col("times_purchased").desc(), F.col("product_name").asc())
            .limit(n))


TOP_ITEM_SQL = """
SELECT m.product_name, COUNT(*) AS times_purchased
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY times_purchased DESC, m.product_name COLLATE "C" ASC
LIMIT 1
"""


def favorite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item names with their count; every tie kept."""
    counts = (priced_purchases(purchases, menu)
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("times_purchased")))
    return top_with_ties(counts, "times_purchased", by=["customer_id"])


FAVORITE_ITEMS_SQL = """
WITH c AS (SELECT p.customer_id, m.product_name, COUNT(*) AS times_purchased
           FROM purchases p JOIN menu m ON p.product_id = m.product_id
           GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, times_purchased FROM c
WHERE times_purchased = (SELECT MAX(times_purchased) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


def purchase_list(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every counted purchase with its product name, repeated rows kept."""
    return priced_purchases(purchases, menu).select("customer_id", "product_name")


PURCHASE_LIST_SQL = """
SELECT p.customer_id, m.product_name
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def purchase_ranks(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every counted purchase with the dense rank of its date within the customer."""
    ranked = dense_rank_of_value(priced_purchases(purchases, menu), ["customer_id"],
                                 "order_date", "visit_rank")
    return ranked.select("customer_id", "order_date", "product_name", "price", "visit_rank")


PURCHASE_RANKS_SQL = """
WITH priced AS (SELECT p.customer_id, p.order_date, m.product_name, m.price
                FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT customer_id, order_date, product_name, price,
       CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS visit_rank
FROM priced
"""


# --- membership -------------------------------------------------------------------------

def first_after_join(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                     inclusive: bool = False) -> DataFrame:
    """Items each member bought on the first counted purchase date after joining.

    Strictly after by default; ``inclusive=True`` also accepts the join date.
    One row per purchase row on that date, repeats kept.
    """
    matched = nearest_per_key(priced_purchases(purchases, menu), enrolled_members(members),
                              "customer_id", "order_date", "join_date", "after", inclusive)
    return matched.select("customer_id", "product_name")


FIRST_AFTER_JOIN_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     priced AS (SELECT p.customer_id, p.order_date, m.product_name
                FROM purchases p JOIN menu m ON p.product_id = m.product_id),
     after AS (SELECT p.* FROM priced p JOIN mem ON p.customer_id = mem.customer_id
               WHERE p.order_date > mem.join_date),
     firsts AS (SELECT customer_id, MIN(order_date) AS d FROM after GROUP BY customer_id)
SELECT a.customer_id, a.product_name
FROM after a JOIN firsts f ON a.customer_id = f.customer_id AND a.order_date = f.d
"""


def last_before_join(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                     inclusive: bool = False) -> DataFrame:
    """Items each member bought on the last counted purchase date before joining, repeats kept."""
    matched = nearest_per_key(priced_purchases(purchases, menu), enrolled_members(members),
                              "customer_id", "order_date", "join_date", "before", inclusive)
    return matched.select("customer_id", "product_name")


LAST_BEFORE_JOIN_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     priced AS (SELECT p.customer_id, p.order_date, m.product_name
                FROM purchases p JOIN menu m ON p.product_id = m.product_id),
     before AS (SELECT p.* FROM priced p JOIN mem ON p.customer_id = mem.customer_id
                WHERE p.order_date < mem.join_date),
     lasts AS (SELECT customer_id, MAX(order_date) AS d FROM before GROUP BY customer_id)
SELECT b.customer_id, b.product_name
FROM before b JOIN lasts l ON b.customer_id = l.customer_id AND b.order_date = l.d
"""


def pre_join_rank_matches(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Pre-join purchases whose date rank equals the highest rank of any member.

    Within each member, pre-join purchase dates are dense-ranked (first date
    1). The set of every member's highest rank is matched against the ranks of
    all members, so a row qualifies when its rank is some member's last rank.

    Ranks are computed on the distinct (member, date) pairs, and the rank set,
    bounded by the number of distinct dates, travels as one array value; the
    purchase rows are then matched on member and date.
    """
    priced = priced_purchases(purchases, menu)
    days = (priced.select("customer_id", "order_date").distinct()
            .join(enrolled_members(members), "customer_id", "inner")
            .filter(F.col("order_date") < F.col("join_date"))
            .select("customer_id", "order_date"))
    ranked = dense_rank_of_value(days, ["customer_id"], "order_date", "visit_rank")
    last_ranks = (ranked.groupBy("customer_id").agg(F.max("visit_rank").alias("visit_rank"))
                        .agg(F.collect_set("visit_rank")).scalar())
    matching = ranked.filter(F.array_contains(last_ranks, F.col("visit_rank")))
    return (priced.join(matching, ["customer_id", "order_date"], "left_semi")
                  .select("customer_id", "product_name", "order_date"))


PRE_JOIN_RANK_MATCHES_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     pre AS (SELECT p.customer_id, p.order_date, m.product_name
             FROM purchases p JOIN menu m ON p.product_id = m.product_id
             JOIN mem ON p.customer_id = mem.customer_id
             WHERE p.order_date < mem.join_date),
     ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS r
                FROM pre)
SELECT customer_id, product_name, order_date FROM ranked
WHERE r IN (SELECT MAX(r) FROM ranked GROUP BY customer_id)
"""


def _daily(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Counted purchases pre-aggregated to one row per customer and date."""
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("amount")))


def pre_join_totals(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    return (_daily(purchases, menu)
            .join(enrolled_members(members), "customer_id", "inner")
            .filter(F.col("order_date") < F.col("join_date"))
            .groupBy("customer_id")
            .agg(F.sum("items").alias("total_items"), F.sum("amount").alias("total_amount_spent")))


PRE_JOIN_TOTALS_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, COUNT(*) AS total_items, CAST(SUM(m.price) AS BIGINT) AS total_amount_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date < mem.join_date
GROUP BY p.customer_id
"""


def member_before_after(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """For every member, items and spend before joining against from the join date on."""
    daily = _daily(purchases, menu)
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")

    def total(cond: F.Column, measure: str, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0)).cast("long").alias(name)

    return (enrolled_members(members).join(daily, "customer_id", "left")
            .groupBy("customer_id", "join_date")
            .agg(total(before, "items", "items_before"), total(before, "amount", "spend_before"),
                 total(after, "items", "items_after"), total(after, "amount", "spend_after")))


MEMBER_BEFORE_AFTER_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     priced AS (SELECT p.customer_id, p.order_date, m.price
                FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT mem.customer_id, mem.join_date,
       CAST(COALESCE(SUM(CASE WHEN order_date < join_date THEN 1 END), 0) AS BIGINT) AS items_before,
       CAST(COALESCE(SUM(CASE WHEN order_date < join_date THEN price END), 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(SUM(CASE WHEN order_date >= join_date THEN 1 END), 0) AS BIGINT) AS items_after,
       CAST(COALESCE(SUM(CASE WHEN order_date >= join_date THEN price END), 0) AS BIGINT) AS spend_after
FROM mem LEFT JOIN priced p ON p.customer_id = mem.customer_id
GROUP BY mem.customer_id, mem.join_date
"""


# --- points -----------------------------------------------------------------------------

def points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_UNIT,
           multipliers: dict[str, int] | None = None) -> DataFrame:
    """Points per customer: ``rate`` per unit spent, times a product's multiplier."""
    mult = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id").agg(F.sum(points_earned(rate, mult)).alias("total_points")))


POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT)
         AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def member_month_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                        month: int = 1, rate: int = POINTS_PER_UNIT,
                        multiplier: int = MEMBER_MULTIPLIER) -> DataFrame:
    """Members' points at ``rate * multiplier`` on purchases from the join date on in ``month``.

    The month of any year counts; purchases before joining or in other months earn nothing.
    """
    daily = _daily(purchases.filter(F.month("order_date") == month), menu)
    return (daily.join(enrolled_members(members), "customer_id", "inner")
                 .filter(F.col("order_date") >= F.col("join_date"))
                 .groupBy("customer_id")
                 .agg(F.sum(F.col("amount") * F.lit(rate * multiplier)).alias("total_points")))


MEMBER_MONTH_POINTS_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, CAST(SUM(m.price * 20) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date >= mem.join_date AND month(p.order_date) = 1
GROUP BY p.customer_id
"""


def promo_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                 cutoff: str | dt.date = "2021-02-01", promo_days: int = 7,
                 rate: int = POINTS_PER_UNIT, multipliers: dict[str, int] | None = None,
                 promo_multiplier: int = MEMBER_MULTIPLIER) -> DataFrame:
    """Members' points before ``cutoff`` (exclusive) with a first-week promotion.

    Purchases in ``[join_date, join_date + promo_days)`` earn ``promo_multiplier``
    on everything; all other purchases, including those before joining, earn
    the usual product multiplier. Multipliers never stack.
    """
    mult = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    limit = F.lit(cutoff).cast("timestamp_ntz")
    daily = (priced_purchases(purchases.filter(F.col("order_date") < limit), menu)
             .withColumn("usual", _multiplier(mult))
             .groupBy("customer_id", "order_date", "usual")
             .agg(F.sum(F.col("price").cast("long")).alias("amount")))
    in_promo = ((F.col("order_date") >= F.col("join_date"))
                & (F.col("order_date") < F.timestamp_add("DAY", F.lit(promo_days), F.col("join_date"))))
    factor = F.when(in_promo, F.lit(promo_multiplier)).otherwise(F.col("usual"))
    return (daily.join(enrolled_members(members), "customer_id", "inner")
                 .groupBy("customer_id")
                 .agg(F.sum(F.col("amount") * F.lit(rate) * factor).alias("total_points")))


PROMO_POINTS_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE
            WHEN p.order_date >= mem.join_date AND p.order_date < mem.join_date + INTERVAL 7 DAY THEN 2
            WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN mem ON p.customer_id = mem.customer_id
WHERE p.order_date < TIMESTAMP '2021-02-01 00:00:00'
GROUP BY p.customer_id
"""


# --- visit rhythm -----------------------------------------------------------------------

def visit_gaps(purchases: DataFrame) -> DataFrame:
    """Per customer: visit days, and the mean and longest gap in days between consecutive visits.

    Gaps are taken between distinct purchase dates, so the window runs over at
    most one row per customer and day. Both gap figures are null for a single visit.
    """
    days = purchases.select("customer_id", F.to_date("order_date").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("gap").alias("avg_gap_days"),
                 F.max("gap").alias("longest_gap_days")))


VISIT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM purchases),
     g AS (SELECT customer_id, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, COUNT(*) AS visits, AVG(gap) AS avg_gap_days, CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY customer_id
"""


# --- dashboards -------------------------------------------------------------------------

def customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                     rate: int = POINTS_PER_UNIT, multipliers: dict[str, int] | None = None) -> DataFrame:
    """One row per purchasing customer: visit days, spend, points and membership."""
    mult = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    rows = purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    daily = (rows.groupBy("customer_id", "order_date")
                 .agg(F.sum("price").alias("amount"), F.sum(points_earned(rate, mult)).alias("points")))
    per_customer = (daily.groupBy("customer_id")
                         .agg(F.count(F.lit(1)).alias("days_visited"),
                              F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_amount"),
                              F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("total_points")))
    return (per_customer.join(enrolled_members(members), "customer_id", "left")
                        .withColumn("is_member", F.col("join_date").isNotNull())
                        .select("customer_id", "days_visited", "total_amount", "total_points",
                                "join_date", "is_member"))


CUSTOMER_SUMMARY_SQL = """
WITH mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
             WHERE join_date IS NOT NULL GROUP BY customer_id),
     agg AS (SELECT p.customer_id, COUNT(DISTINCT p.order_date) AS days_visited,
                    CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS total_amount,
                    CAST(COALESCE(SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END), 0)
                         AS BIGINT) AS total_points
             FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
             GROUP BY p.customer_id)
SELECT agg.*, mem.join_date, mem.join_date IS NOT NULL AS is_member
FROM agg LEFT JOIN mem ON agg.customer_id = mem.customer_id
"""


def daily_customers_estimate(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase date: an estimate of distinct customers (HyperLogLog++) and exact rows."""
    return (purchases.groupBy("order_date")
                     .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
                          F.count(F.lit(1)).alias("purchases")))


# --- jobs over a folder of raw tables -------------------------------------------------

def total_spend_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return total_spend(t.purchases, t.menu)


def visit_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return visit_days(SourceTables(spark, folder).purchases)


def opening_day_items_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return opening_day_items(t.purchases, t.menu)


def first_items_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return first_items(t.purchases, t.menu)


def top_item_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_item(t.purchases, t.menu)


def favorite_items_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return favorite_items(t.purchases, t.menu)


def purchase_list_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return purchase_list(t.purchases, t.menu)


def purchase_ranks_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return purchase_ranks(t.purchases, t.menu)


def first_after_join_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return first_after_join(t.purchases, t.members, t.menu)


def last_before_join_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return last_before_join(t.purchases, t.members, t.menu)


def pre_join_rank_matches_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return pre_join_rank_matches(t.purchases, t.members, t.menu)


def pre_join_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return pre_join_totals(t.purchases, t.members, t.menu)


def member_before_after_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return member_before_after(t.purchases, t.members, t.menu)


def points_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return points(t.purchases, t.menu)


def member_month_points_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return member_month_points(t.purchases, t.members, t.menu)


def promo_points_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return promo_points(t.purchases, t.members, t.menu)


def visit_gaps_at(spark: SparkSession, folder: str) -> DataFrame:
    return visit_gaps(SourceTables(spark, folder).purchases)


def customer_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return customer_summary(t.purchases, t.menu, t.members)


def daily_customers_estimate_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_customers_estimate(SourceTables(spark, folder).purchases)
