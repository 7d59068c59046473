"""Validation of incoming delivery files: missing, well-formed and malformed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import (
    CANCELLATION_REASONS,
    distance_km,
    duration_min,
    id_list_well_formed,
    is_missing,
    pickup_timestamp,
)
from tillbook.functions.missing import strip_space
from tillbook.plans.cleaning import with_clean_courier_view
from tillbook.sources import SourceTables


def _well_formed_reason(c: Column) -> Column:
    return F.lower(strip_space(c)).isin(*[r.lower() for r in CANCELLATION_REASONS])


# Checks per dirty text column: the table, the column and its well-formedness test.
CHECKS = (
    ("customer_orders", "exclusions", id_list_well_formed),
    ("customer_orders", "extras", id_list_well_formed),
    ("runner_orders", "pickup_time", lambda c: pickup_timestamp(c).isNotNull()),
    ("runner_orders", "distance", lambda c: distance_km(c).isNotNull()),
    ("runner_orders", "duration", lambda c: duration_min(c).isNotNull()),
    ("runner_orders", "cancellation", _well_formed_reason),
)


def _profile(df: DataFrame, table: str) -> DataFrame:
    aggs, rows = [], []
    for t, column, test in CHECKS:
        if t != table:
            continue
        c = F.col(column)
        missing = is_missing(strip_space(c))
        aggs += [F.count_if(missing).alias(f"{column}_missing"),
                 F.count_if(~missing & F.coalesce(test(c), F.lit(False))).alias(f"{column}_parsed")]
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.col("_rows").alias("rows"), F.col(f"{column}_missing").alias("missing"),
                             F.col(f"{column}_parsed").alias("parsed")))
    return (df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
            .select(F.inline(F.array(*rows)))
            .withColumn("malformed", F.col("rows") - F.col("missing") - F.col("parsed")))


def data_quality(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per dirty text column with counts of rows, missing, parsed and malformed values.

    Each table is read once and profiled in a single aggregation.
    """
    return _profile(customer_orders, "customer_orders").unionByName(_profile(runner_orders, "runner_orders"))


def _missing_sql(column: str) -> str:
    return f"({column} IS NULL OR lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) IN ('', 'null', 'nan', 'none', '-'))"


def _quality_sql(table: str, column: str, source: str, parsed: str) -> str:
    missing = _missing_sql(column)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(CASE WHEN {missing} THEN 1 END) AS missing, "
            f"COUNT(CASE WHEN NOT {missing} AND {parsed} THEN 1 END) AS parsed, "
            f"COUNT(CASE WHEN NOT {missing} AND NOT coalesce({parsed}, false) THEN 1 END) AS malformed "
            f"FROM {source}")


_LIST_OK = "regexp_full_match({c}, '\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)*')"
_COURIERS = ("(SELECT r.pickup_time, r.distance, r.duration, r.cancellation, c.pickup_time AS p, "
             "c.distance_km AS d, c.duration_min AS u FROM runner_orders r "
             "JOIN clean_runner_orders c ON r.order_id = c.order_id)")

DATA_QUALITY_SQL = with_clean_courier_view("\nUNION ALL\n".join([
    _quality_sql("customer_orders", "exclusions", "customer_orders", _LIST_OK.format(c="exclusions")),
    _quality_sql("customer_orders", "extras", "customer_orders", _LIST_OK.format(c="extras")),
    _quality_sql("runner_orders", "pickup_time", _COURIERS, "p IS NOT NULL"),
    _quality_sql("runner_orders", "distance", _COURIERS, "d IS NOT NULL"),
    _quality_sql("runner_orders", "duration", _COURIERS, "u IS NOT NULL"),
    _quality_sql("runner_orders", "cancellation", _COURIERS,
                 "lower(trim(cancellation, E' \\t\\n\\r')) IN ('restaurant cancellation', 'customer cancellation')"),
]))


def data_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return data_quality(t.customer_orders, t.runner_orders)
