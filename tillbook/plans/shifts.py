"""Working shifts of couriers, with idle time and pay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.plans.cleaning import delivered_orders, with_clean_courier_view
from tillbook.plans.pricing import PAY_PER_KM
from tillbook.sources import SourceTables

BREAK_HOURS = 4


def courier_shifts(runner_orders: DataFrame, break_hours: int = BREAK_HOURS, per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """One row per courier and shift: start, end, deliveries, minutes with none under way, and pay.

    A delivery lasts from its pickup until its duration has passed, or no time if that
    is unknown. A pickup more than ``break_hours`` after the end of all earlier ones
    starts a shift. Deliveries are put in order within months of pickup, so a busy
    courier is spread over tasks. What crosses months is carried over from one row per
    courier and month (the latest end) and from one per part of a shift.
    """
    end = F.timestamp_add("MINUTE", F.coalesce("duration_min", F.lit(0)), F.col("pickup_time"))
    rows = delivered_orders(runner_orders).select(
        "runner_id", F.date_trunc("month", "pickup_time").alias("month"), "pickup_time", end.alias("end"), "distance_km",
        F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_time")).alias("second"))
    earlier_months = Window.partitionBy("runner_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (rows.groupBy("runner_id", "month").agg(F.max("end").alias("end"))
              .select("runner_id", "month", F.max("end").over(earlier_months).alias("end_before")))

    # Equal pickups see the same earlier deliveries; only the first of them ends an idle time.
    in_month = Window.partitionBy("runner_id", "month").orderBy("second")
    until_now = in_month.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    free_from = F.greatest("end_before", F.max("end").over(in_month.rangeBetween(Window.unboundedPreceding, -1)))
    waited = F.timestamp_diff("SECOND", F.col("free_from"), F.col("pickup_time"))
    starts = F.coalesce(F.col("waited") > break_hours * 3600, F.lit(True))
    repeated = F.coalesce(F.lag("second").over(in_month) == F.col("second"), F.lit(False))
    parts = (rows.join(months, ["runner_id", "month"])
             .withColumn("free_from", free_from).withColumn("waited", waited)
             .withColumn("idle", F.when(~starts & ~repeated, F.greatest("waited", F.lit(0))))
             .withColumn("shift_start", F.max(F.when(starts, F.col("pickup_time"))).over(until_now))
             .groupBy("runner_id", "month", "shift_start")
             .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("deliveries"), F.sum("idle").alias("idle"), F.sum("distance_km").alias("km")))

    # A part without a start goes on with the latest shift of the months before.
    so_far = Window.partitionBy("runner_id").orderBy("month", F.col("shift_start").asc_nulls_first())
    return (parts.withColumn("shift_start", F.last("shift_start", ignorenulls=True).over(so_far))
            .groupBy("runner_id", "shift_start")
            .agg(F.max("end").alias("shift_end"), F.sum("deliveries").alias("deliveries"),
                 (F.coalesce(F.sum("idle"), F.lit(0)) / 60.0).alias("idle_minutes"),
                 (F.coalesce(F.sum("km"), F.lit(0)).cast("decimal(17,2)") * F.lit(per_km)).cast("decimal(19,4)").alias("pay")))


COURIER_SHIFTS_SQL = with_clean_courier_view("""
WITH p AS (SELECT runner_id, pickup_time AS a, MAX(pickup_time + to_minutes(COALESCE(duration_min, 0))) AS b,
                  COUNT(*) AS n, SUM(distance_km) AS km
           FROM clean_runner_orders WHERE pickup_time IS NOT NULL GROUP BY ALL),
     f AS (SELECT *, MAX(b) OVER (PARTITION BY runner_id ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free
           FROM p),
     s AS (SELECT *, COALESCE(a > free + INTERVAL 4 HOUR, TRUE) AS starts FROM f),
     g AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY runner_id ORDER BY a) AS shift FROM s)
SELECT runner_id, MIN(a) AS shift_start, MAX(b) AS shift_end, CAST(SUM(n) AS BIGINT) AS deliveries,
       SUM(CASE WHEN starts THEN 0 ELSE GREATEST(0, epoch(a) - epoch(free)) END) / 60.0 AS idle_minutes,
       CAST(0.30 * COALESCE(SUM(km), 0) AS DECIMAL(19,4)) AS pay
FROM g GROUP BY runner_id, shift
""")


def courier_shifts_at(spark: SparkSession, folder: str) -> DataFrame:
    return courier_shifts(SourceTables(spark, folder).runner_orders)
