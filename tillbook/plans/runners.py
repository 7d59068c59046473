"""Courier questions: sign-ups, pickups, preparation, distance, speed, success.

All questions here read cleaned courier records: an order is delivered when
its pickup time parses, and distances and durations are the parsed numbers.
Order-level facts come from the order roll-up, so an order with several pizzas
counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import minutes_between, seven_day_period, week_of_year, weekday_name
from tillbook.operators import linear_fit, ordered_steps
from tillbook.plans.cleaning import (
    clean_runner_orders,
    delivered_orders,
    order_rollup,
    with_clean_courier_view,
)
from tillbook.plans.ratings import latest_ratings_per_order
from tillbook.sources import SourceTables

SIGNUP_ANCHOR = "2021-01-01"


# --- sign-ups ---------------------------------------------------------------------------

def signup_calendar(runners: DataFrame, first_day: int = 7) -> DataFrame:
    """Weekday name and week of the year (weeks starting on ``first_day``) of each sign-up."""
    reg = F.col("registration_date")
    return runners.select("runner_id", "registration_date", weekday_name(reg).alias("weekday"),
                          week_of_year(reg, first_day).alias("week"))


SIGNUP_CALENDAR_SQL = """
SELECT runner_id, registration_date, dayname(registration_date) AS weekday,
       CAST(floor((dayofyear(registration_date) - 1
                   + dayofweek(date_trunc('year', registration_date))) / 7) + 1 AS INTEGER) AS week
FROM runners
"""


def weekly_signups(runners: DataFrame, anchor: str | dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Sign-ups per 7-day period counted from ``anchor``; earlier dates give week 0 or less."""
    week = seven_day_period(F.col("registration_date"), anchor)
    return (runners.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("signups"))
            .select("week",
                    F.date_add(F.lit(anchor).cast("date"), (F.col("week") - 1) * 7).alias("week_start"),
                    "signups"))


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week,
       CAST(DATE '2021-01-01' + CAST(7 * (floor((registration_date - DATE '2021-01-01') / 7)) AS INTEGER) AS DATE)
         AS week_start,
       COUNT(*) AS signups
FROM runners GROUP BY 1, 2
"""


# --- deliveries per courier -------------------------------------------------------------

def successful_orders(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders per courier; couriers without deliveries are absent."""
    return (delivered_orders(runner_orders)
            .groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders")))


def success_rate(runner_orders: DataFrame) -> DataFrame:
    """Assigned and delivered orders per courier and the delivered share in percent."""
    return (clean_runner_orders(runner_orders)
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count_if(F.col("pickup_time").isNotNull()).alias("delivered"))
            .withColumn("success_pct", F.lit(100.0) * F.col("delivered") / F.col("assigned")))


def _delivered(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("delivered"))
            .withColumn("prep_minutes", minutes_between(F.col("order_time"), F.col("pickup_time"))))


def avg_pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier, each delivered order once."""
    return pickup_minutes_by_courier(order_rollup(customer_orders, runner_orders))


def pickup_minutes_by_courier(orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier over the delivered orders of a roll-up."""
    return (_delivered(orders)
            .groupBy("runner_id").agg(F.avg("prep_minutes").alias("avg_pickup_minutes")))


def prep_by_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders and their mean preparation minutes by number of pizzas."""
    return preparation_by_size(order_rollup(customer_orders, runner_orders))


def preparation_by_size(orders: DataFrame) -> DataFrame:
    """Delivered orders of a roll-up and their mean preparation minutes by number of pizzas."""
    return (_delivered(orders)
            .groupBy("pizza_count")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("prep_minutes").alias("avg_prep_minutes")))


def prep_size_relation(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Correlation and least-squares line of preparation minutes on pizzas per order."""
    fit = linear_fit("pizza_count", "prep_minutes")
    return (_delivered(order_rollup(customer_orders, runner_orders))
            .agg(F.count(F.lit(1)).alias("orders"), fit["correlation"].alias("correlation"),
                 fit["slope"].alias("slope_minutes_per_pizza"),
                 fit["intercept"].alias("intercept_minutes")))


def avg_distance(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean parsed distance per customer over delivered orders, each order once."""
    return distance_by_customer(order_rollup(customer_orders, runner_orders))


def distance_by_customer(orders: DataFrame) -> DataFrame:
    """Mean parsed distance per customer over the delivered orders of a roll-up."""
    d = F.col("distance_km")
    return (_delivered(orders).filter(d.isNotNull())
            .groupBy("customer_id")
            .agg((F.sum(d).cast("double") / F.count(d)).alias("avg_distance_km")))


def duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest parsed duration of delivered orders, and their difference."""
    d = F.col("duration_min")
    return (delivered_orders(runner_orders).filter(d.isNotNull())
            .agg(F.max(d).alias("longest_min"), F.min(d).alias("shortest_min"))
            .withColumn("range_min", F.col("longest_min") - F.col("shortest_min")))


def duration_quantiles(runner_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per courier, approximate median and 90th percentile of delivered durations.

    ``percentile_approx`` merges partial sketches, so a busy courier is summarised
    without sorting all of its rows in one task; its rank error is ``1/accuracy``.
    """
    d = F.col("duration_min")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (delivered_orders(runner_orders).filter(d.isNotNull())
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("runner_id", "deliveries", F.col("_q")[0].cast("int").alias("p50_min"),
                    F.col("_q")[1].cast("int").alias("p90_min")))


# --- speed ------------------------------------------------------------------------------

def delivery_speed_rows(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with a parsed distance and a positive duration, with ``speed_kmh``."""
    return (delivered_orders(runner_orders)
            .filter(F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
            .withColumn("speed_kmh",
                        F.col("distance_km").cast("double") * 60.0 / F.col("duration_min")))


def delivery_speeds(runner_orders: DataFrame) -> DataFrame:
    """Speed rows with each delivery's ``position`` and ``previous`` speed within its courier.

    Deliveries are ordered by pickup time, then order id, and numbered within
    months of pickup so a busy courier is split by month.
    """
    speeds = (delivery_speed_rows(runner_orders)
              .withColumn("pickup_month", F.date_trunc("month", "pickup_time")))
    return (ordered_steps(speeds, "runner_id", "pickup_month", ["pickup_time", "order_id"], "speed_kmh")
            .drop("pickup_month"))


def speed(runner_orders: DataFrame) -> DataFrame:
    """Speed of each delivery and its change from the courier's previous delivery."""
    return (delivery_speeds(runner_orders)
            .select("runner_id", "order_id", "speed_kmh",
                    (F.col("speed_kmh") - F.col("previous")).alias("change_kmh")))


def speed_trend(runner_orders: DataFrame) -> DataFrame:
    """Per courier: deliveries, mean speed and the least-squares slope of speed per delivery.

    Deliveries are numbered 1 to n in order of pickup time, then order id. They
    are numbered and summed up within months of pickup; each month's sums are
    then moved by the number of deliveries before it. The slope is null for a
    single delivery.
    """
    within = Window.partitionBy("runner_id", "pickup_month").orderBy("pickup_time", "order_id")
    earlier = Window.partitionBy("runner_id").orderBy("pickup_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (delivery_speed_rows(runner_orders)
             .filter(F.col("runner_id").isNotNull())
             .withColumn("pickup_month", F.date_trunc("month", "pickup_time"))
             .withColumn("place", F.row_number().over(within))
             .groupBy("runner_id", "pickup_month")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("speed_kmh").alias("speeds"),
                  F.sum(F.col("place") * F.col("speed_kmh")).alias("weighted"))
             .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    n = F.col("deliveries").cast("double")
    # Positions 1 to n have mean (n + 1) / 2 and squared deviations that add up to n (n^2 - 1) / 12.
    slope = (F.col("weighted") - (n + 1) / 2 * F.col("speeds")) / (n * (n * n - 1) / 12)
    return (months.groupBy("runner_id")
            .agg(F.sum("rows").alias("deliveries"), F.sum("speeds").alias("speeds"),
                 F.sum(F.col("weighted") + F.col("before") * F.col("speeds")).alias("weighted"))
            .select("runner_id", "deliveries", (F.col("speeds") / n).alias("avg_speed_kmh"),
                    F.when(n > 1, slope).alias("slope_kmh_per_delivery")))


def first_delivery_vs_signup(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per courier with a delivery: registration date, first pickup and the days between.

    ``days_before_signup`` is positive when the first delivery came before the
    registration date; it is null for couriers missing from ``runners``.
    """
    first = (delivered_orders(runner_orders).groupBy("runner_id")
             .agg(F.min("pickup_time").alias("first_pickup")))
    return (first.join(runners.select("runner_id", "registration_date"), "runner_id", "left")
            .select("runner_id", "registration_date", "first_pickup",
                    F.datediff("registration_date", F.to_date("first_pickup")).alias("days_before_signup")))


FIRST_DELIVERY_VS_SIGNUP_SQL = with_clean_courier_view("""
WITH f AS (SELECT runner_id, MIN(pickup_time) AS first_pickup FROM clean_runner_orders
           WHERE pickup_time IS NOT NULL GROUP BY runner_id)
SELECT f.runner_id, r.registration_date, f.first_pickup,
       CAST(r.registration_date - CAST(f.first_pickup AS DATE) AS INTEGER) AS days_before_signup
FROM f LEFT JOIN runners r ON f.runner_id = r.runner_id
""")


# --- cancellations ----------------------------------------------------------------------

def cancellations(runner_orders: DataFrame) -> DataFrame:
    """Per courier and cancellation reason: cancelled orders and their share of assigned orders.

    Reasons are normalised as in the cleaned courier records; records without a
    reason are not cancelled. A cancelled record with a parsable pickup time
    still counts as cancelled here.
    """
    clean = clean_runner_orders(runner_orders)
    assigned = clean.groupBy("runner_id").agg(F.count(F.lit(1)).alias("assigned"))
    cancelled = (clean.filter(F.col("cancellation").isNotNull())
                 .groupBy("runner_id", "cancellation").agg(F.count(F.lit(1)).alias("cancelled")))
    return (cancelled.join(assigned, "runner_id", "inner")
            .withColumn("cancelled_pct", F.lit(100.0) * F.col("cancelled") / F.col("assigned"))
            .select("runner_id", "cancellation", "cancelled", "assigned", "cancelled_pct"))


CANCELLATIONS_SQL = with_clean_courier_view("""
WITH a AS (SELECT runner_id, COUNT(*) AS assigned FROM clean_runner_orders GROUP BY runner_id)
SELECT c.runner_id, c.cancellation, COUNT(*) AS cancelled, a.assigned,
       100.0 * COUNT(*) / a.assigned AS cancelled_pct
FROM clean_runner_orders c JOIN a ON c.runner_id = a.runner_id
WHERE c.cancellation IS NOT NULL
GROUP BY c.runner_id, c.cancellation, a.assigned
""")


# --- scorecard --------------------------------------------------------------------------

def scorecard(runners: DataFrame, runner_orders: DataFrame, customer_orders: DataFrame,
              ratings: DataFrame) -> DataFrame:
    """One row per courier known from sign-ups or courier records, with every courier figure.

    Order times and latest ratings are joined to the courier records by order, and
    one aggregation by courier gives all figures.
    """
    ordered = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    rated = latest_ratings_per_order(ratings).select("order_id", "rating")
    delivered = F.col("pickup_time").isNotNull()
    speed_kmh = F.when(F.col("duration_min") > 0, F.col("distance_km").cast("double") * 60.0 / F.col("duration_min"))
    work = (clean_runner_orders(runner_orders)
            .join(ordered, "order_id", "left").join(rated, "order_id", "left")
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count_if(delivered).alias("delivered"),
                 F.avg(minutes_between(F.col("order_time"), F.col("pickup_time"))).alias("avg_pickup_minutes"),
                 F.avg(F.when(delivered, speed_kmh)).alias("avg_speed_kmh"),
                 F.sum(F.when(delivered, F.col("distance_km"))).alias("total_km"),
                 F.avg(F.when(delivered, F.col("rating"))).alias("avg_rating")))
    return (runners.select("runner_id", "registration_date")
            .join(work, "runner_id", "full_outer")
            .select("runner_id", "registration_date",
                    F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
                    F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                    F.when(F.col("assigned") > 0,
                           F.lit(100.0) * F.col("delivered") / F.col("assigned")).alias("success_pct"),
                    "avg_pickup_minutes", "avg_speed_kmh",
                    F.coalesce("total_km", F.lit(0)).cast("decimal(19,2)").alias("total_km"),
                    "avg_rating"))


# --- deliveries under way at once -------------------------------------------------------

def concurrent_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Per courier: deliveries, their minutes, minutes with any under way, and the most at once.

    A delivery is under way from its pickup until its duration has passed, that
    moment left out. Deliveries are cut at midnight, and the starts and ends of each
    courier's day are put in order and counted up, so a busy courier is spread over
    its days. Deliveries without a duration above 0 take no part.
    """
    end = F.timestamp_add("MINUTE", F.col("duration_min"), F.col("pickup_time"))
    last_day = F.to_date(end - F.expr("interval 1 second"))
    midnight = F.col("day").cast("timestamp_ntz")
    start_here, stop_here = (F.greatest("pickup_time", midnight),
                             F.least("end", F.date_add("day", 1).cast("timestamp_ntz")))
    own_day = F.to_date("pickup_time") == F.col("day")
    moments = (delivered_orders(runner_orders).where(F.col("duration_min") > 0)
               .select("runner_id", "pickup_time", "duration_min", end.alias("end"),
                       F.explode(F.sequence(F.to_date("pickup_time"), last_day)).alias("day"))
               .select("runner_id", "day", F.inline(F.array(
                   F.struct(start_here.alias("at"), F.lit(1).alias("change"), F.when(own_day, F.col("duration_min")).alias("minutes")),
                   F.struct(stop_here.alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("int").alias("minutes"))))))
    # Ends come before starts of the same moment.
    order = Window.partitionBy("runner_id", "day").orderBy("at", "change")
    under_way = (moments.withColumn("under_way", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("next", F.lead("at").over(order)))
    busy = F.when(F.col("under_way") > 0, F.timestamp_diff("SECOND", F.col("at"), F.col("next")))
    return (under_way.groupBy("runner_id")
            .agg(F.count("minutes").alias("deliveries"), F.sum("minutes").alias("delivery_minutes"),
                 (F.sum(busy) / 60.0).alias("busy_minutes"), F.max("under_way").cast("int").alias("max_concurrent")))


# --- the same questions in DuckDB SQL over the cleaned courier records ---------------

_DELIVERED_ROLLUP = """
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
                  COUNT(*) AS pizza_count FROM customer_orders GROUP BY order_id),
     d AS (SELECT o.*, r.runner_id, r.pickup_time, r.distance_km, r.duration_min,
                  (epoch_us(r.pickup_time) - epoch_us(o.order_time)) / 60000000.0 AS prep_minutes
           FROM o JOIN clean_runner_orders r ON o.order_id = r.order_id
           WHERE r.pickup_time IS NOT NULL)
"""

SUCCESSFUL_ORDERS_SQL = with_clean_courier_view("""
SELECT runner_id, COUNT(*) AS successful_orders FROM clean_runner_orders
WHERE pickup_time IS NOT NULL GROUP BY runner_id
""")

SUCCESS_RATE_SQL = with_clean_courier_view("""
SELECT runner_id, COUNT(*) AS assigned, COUNT(pickup_time) AS delivered,
       100.0 * COUNT(pickup_time) / COUNT(*) AS success_pct
FROM clean_runner_orders GROUP BY runner_id
""")

AVG_PICKUP_MINUTES_SQL = with_clean_courier_view(_DELIVERED_ROLLUP + """
SELECT runner_id, AVG(prep_minutes) AS avg_pickup_minutes FROM d GROUP BY runner_id
""")

PREP_BY_SIZE_SQL = with_clean_courier_view(_DELIVERED_ROLLUP + """
SELECT pizza_count, COUNT(*) AS orders, AVG(prep_minutes) AS avg_prep_minutes
FROM d GROUP BY pizza_count
""")

PREP_SIZE_RELATION_SQL = with_clean_courier_view(_DELIVERED_ROLLUP + """
SELECT COUNT(*) AS orders,
       CASE WHEN COUNT(*) >= 2 AND MIN(pizza_count) < MAX(pizza_count) AND MIN(prep_minutes) < MAX(prep_minutes)
            THEN corr(pizza_count, prep_minutes) END AS correlation,
       CASE WHEN COUNT(*) >= 2 AND MIN(pizza_count) < MAX(pizza_count) AND MIN(prep_minutes) < MAX(prep_minutes)
            THEN regr_slope(prep_minutes, pizza_count) END AS slope_minutes_per_pizza,
       CASE WHEN COUNT(*) >= 2 AND MIN(pizza_count) < MAX(pizza_count) AND MIN(prep_minutes) < MAX(prep_minutes)
            THEN regr_intercept(prep_minutes, pizza_count) END AS intercept_minutes
FROM d
""")

AVG_DISTANCE_SQL = with_clean_courier_view(_DELIVERED_ROLLUP + """
SELECT customer_id, CAST(SUM(distance_km) AS DOUBLE) / COUNT(distance_km) AS avg_distance_km
FROM d WHERE distance_km IS NOT NULL GROUP BY customer_id
""")

DURATION_RANGE_SQL = with_clean_courier_view("""
SELECT MAX(duration_min) AS longest_min, MIN(duration_min) AS shortest_min,
       MAX(duration_min) - MIN(duration_min) AS range_min
FROM clean_runner_orders WHERE pickup_time IS NOT NULL AND duration_min IS NOT NULL
""")

_SPEEDS = """
WITH s AS (SELECT runner_id, order_id, pickup_time,
                  CAST(distance_km AS DOUBLE) * 60.0 / duration_min AS speed_kmh
           FROM clean_runner_orders
           WHERE pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min > 0)
"""

SPEED_SQL = with_clean_courier_view(_SPEEDS + """
SELECT runner_id, order_id, speed_kmh,
       speed_kmh - LAG(speed_kmh) OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS change_kmh
FROM s
""")

SPEED_TREND_SQL = with_clean_courier_view(_SPEEDS + """,
     n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS k FROM s)
SELECT runner_id, COUNT(*) AS deliveries, AVG(speed_kmh) AS avg_speed_kmh,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(speed_kmh, k) END AS slope_kmh_per_delivery
FROM n GROUP BY runner_id
""")


CONCURRENT_DELIVERIES_SQL = with_clean_courier_view("""
WITH d AS (SELECT runner_id, order_id, duration_min, pickup_time AS a, pickup_time + to_minutes(duration_min) AS b
           FROM clean_runner_orders WHERE pickup_time IS NOT NULL AND duration_min > 0),
     s AS (SELECT x.runner_id, x.order_id, COUNT(*) AS under_way
           FROM d x JOIN d y ON x.runner_id = y.runner_id AND y.a <= x.a AND x.a < y.b GROUP BY ALL),
     m AS (SELECT *, MAX(b) OVER (PARTITION BY runner_id ORDER BY a, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT m.runner_id, COUNT(*) AS deliveries, CAST(SUM(duration_min) AS BIGINT) AS delivery_minutes,
       SUM(GREATEST(0, epoch(b) - epoch(GREATEST(a, COALESCE(before, a))))) / 60.0 AS busy_minutes,
       CAST(MAX(under_way) AS INTEGER) AS max_concurrent
FROM m JOIN s ON m.order_id = s.order_id GROUP BY m.runner_id
""")


# --- jobs over a folder of raw tables -------------------------------------------------

def signup_calendar_at(spark: SparkSession, folder: str) -> DataFrame:
    return signup_calendar(SourceTables(spark, folder).runners)


def weekly_signups_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_signups(SourceTables(spark, folder).runners)


def successful_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return successful_orders(SourceTables(spark, folder).runner_orders)


def success_rate_at(spark: SparkSession, folder: str) -> DataFrame:
    return success_rate(SourceTables(spark, folder).runner_orders)


def avg_pickup_minutes_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return avg_pickup_minutes(t.customer_orders, t.runner_orders)


def prep_by_size_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return prep_by_size(t.customer_orders, t.runner_orders)


def prep_size_relation_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return prep_size_relation(t.customer_orders, t.runner_orders)


def avg_distance_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return avg_distance(t.customer_orders, t.runner_orders)


def duration_range_at(spark: SparkSession, folder: str) -> DataFrame:
    return duration_range(SourceTables(spark, folder).runner_orders)


def duration_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quantiles(SourceTables(spark, folder).runner_orders)


def speed_at(spark: SparkSession, folder: str) -> DataFrame:
    return speed(SourceTables(spark, folder).runner_orders)


def speed_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    return speed_trend(SourceTables(spark, folder).runner_orders)


def first_delivery_vs_signup_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return first_delivery_vs_signup(t.runners, t.runner_orders)


def cancellations_at(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations(SourceTables(spark, folder).runner_orders)


def scorecard_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return scorecard(t.runners, t.runner_orders, t.customer_orders, t.ratings)


def concurrent_deliveries_at(spark: SparkSession, folder: str) -> DataFrame:
    return concurrent_deliveries(SourceTables(spark, folder).runner_orders)
