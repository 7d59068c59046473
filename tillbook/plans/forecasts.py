"""Forecasts for planning: pizzas per hour, and minutes from order to door."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import minutes_between
from tillbook.plans.cleaning import order_rollup
from tillbook.sources import SourceTables, TableStore

# Days in the check and in the outlook; weeks after which a past week counts half.
HORIZON_DAYS, HALF_LIFE_WEEKS = 28, 8
# Most recent days whose orders test the model of delivery times.
TEST_DAYS = 90
# Promised while there are no past deliveries to learn from.
FIRST_GUESS_MINUTES = 45.0


# --- pizzas per hour --------------------------------------------------------------------

def demand_forecast(customer_orders: DataFrame, horizon: int = HORIZON_DAYS,
                    half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Expected pizzas for each hour of the last ``horizon`` days and of the next ones.

    An hour's forecast is the mean of the same weekday and hour in earlier weeks,
    hours without orders included; recent weeks weigh more. The last ``horizon`` days
    are forecast from what came before them and show the true ``pizzas`` beside it.
    All but the first count works on one row per hour of the calendar.
    """
    counts = (customer_orders.where(F.col("order_time").isNotNull())
              .groupBy(F.to_date("order_time").alias("order_date"), F.hour("order_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("pizzas")))
    span = (counts.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
            .where(F.col("last").isNotNull())
            .withColumn("check", F.date_sub("last", horizon - 1)))
    hours = (span.select("*", F.explode(F.sequence(F.least("first", "check"), F.date_add("last", horizon))).alias("order_date"))
             .select("*", F.dayofweek("order_date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .join(counts, ["order_date", "hour"], "left")
             .withColumn("pizzas", F.when(F.col("order_date") <= F.col("last"), F.coalesce("pizzas", F.lit(0)))))

    def mean_before(start: Column) -> Column:
        weeks = F.floor((F.datediff(start, "order_date") - 1) / 7)
        weight = F.when(F.col("order_date") < start, F.pow(F.lit(0.5), weeks / half_life))
        return F.coalesce(F.try_divide(F.sum(weight * F.col("pizzas")), F.sum(weight)), F.lit(0.0))

    means = (hours.where(F.col("order_date").between(F.col("first"), F.col("last")))
             .groupBy("weekday", "hour")
             .agg(mean_before(F.col("check")).alias("checked"), mean_before(F.date_add("last", 1)).alias("expected")))
    forecast = F.when(F.col("order_date") <= F.col("last"), F.col("checked")).otherwise(F.col("expected"))
    return (hours.where(F.col("order_date") >= F.col("check")).join(means, ["weekday", "hour"], "left")
            .select("order_date", "hour", "pizzas", F.coalesce(forecast, F.lit(0.0)).alias("forecast")))


# --- minutes from order to door ---------------------------------------------------------

def door_times(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with what is known on ordering and ``actual_minutes`` from order to door."""
    known = F.col("delivered") & F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull()
    minutes = minutes_between(F.col("order_time"), F.col("pickup_time")) + F.col("duration_min")
    return (order_rollup(customer_orders, runner_orders).where(known)
            .select("order_id", "order_time", "pizza_count", F.col("distance_km").cast("double").alias("distance_km"),
                    minutes.alias("actual_minutes")))


def learn_door_times(past: DataFrame) -> PipelineModel:
    """A linear model of ``actual_minutes`` on pizzas and distance, whose loss keeps rare long waits from ruling it."""
    features = VectorAssembler(inputCols=["pizza_count", "distance_km"], outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="actual_minutes", predictionCol="predicted_minutes", loss="huber")
    return Pipeline(stages=[features, line]).fit(past)


def door_time_predictions_at(spark: SparkSession, folder: str, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the most recent deliveries of ``folder`` from all earlier ones.

    The learned model is stored as ``door_time_model`` beside the delivery tables,
    replacing an earlier one; ``PipelineModel.load`` reads it to score new orders.
    Without earlier deliveries nothing is learned and every order gets the first guess.
    """
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "delivery", folder)
    times = store.replace("door_times", door_times(t.customer_orders, t.runner_orders))
    cutoff = times.agg(F.date_sub(F.to_date(F.max("order_time")), test_days)).scalar()
    past, recent = times.where(F.col("order_time") < cutoff), times.where(F.col("order_time") >= cutoff)
    if past.isEmpty():
        predicted = recent.withColumn("predicted_minutes", F.lit(FIRST_GUESS_MINUTES))
    else:
        model = learn_door_times(past)
        model.write().overwrite().save(store.path("door_time_model"))
        predicted = model.transform(recent)
    return predicted.select("order_id", "actual_minutes", "predicted_minutes")


# --- jobs over a folder of raw tables -------------------------------------------------

def demand_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(SourceTables(spark, folder).customer_orders)
