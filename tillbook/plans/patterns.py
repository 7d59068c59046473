"""Patterns over all customers: changes made together, the order items are taken up in, customer segments."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import id_list
from tillbook.plans.ingredients import topping_map
from tillbook.sources import SourceTables, TableStore

# A set of changes must be on one in so many pizzas, and a sequence be followed by one in so many customers.
PIZZAS_PER_SET, CUSTOMERS_PER_SEQUENCE = 5000, 10
# Fewer pizzas or customers than this are chance.
LEAST = 10
SEGMENTS = 5
# Starts of the segmentation; the best result counts.
STARTS = 5


# --- topping changes made together ------------------------------------------------------

def change_sets(customer_orders: DataFrame, pizza_toppings: DataFrame, pizzas_per_set: int = PIZZAS_PER_SET) -> DataFrame:
    """Sets of two or more topping changes that are often made on one pizza, and their lift over chance.

    A change is 'Exclude ' or 'Extra ' and the topping's name. ``pizzas`` counts the
    rows with all changes of the set, whatever else was changed on them. ``lift``
    compares it with what independent changes would give.
    """
    def named(column: str, word: str) -> Column:
        names = F.transform(id_list(F.col(column)), lambda i: F.element_at("_names", i))
        return F.transform(F.array_compact(names), lambda n: F.concat(F.lit(word), n))

    every = customer_orders.count()
    least = max(LEAST, -(-every // pizzas_per_set))
    changed = (customer_orders.withColumn("_names", topping_map(pizza_toppings))
               .select(F.array_distinct(F.concat(named("exclusions", "Exclude "), named("extras", "Extra "))).alias("items"))
               .where(F.size("items") > 0))
    rows = changed.count()
    if rows < least:
        return customer_orders.sparkSession.createDataFrame([], "changes string, pizzas bigint, lift double")
    # Half a pizza less, so that rounding can't lose a set that is just frequent enough.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / rows).fit(changed).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("pizzas"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("pizzas") / every).alias("share"))
    return (sets.where(F.size("items") > 1).select("items", "pizzas", F.explode("items").alias("item"))
            .join(single, "item")
            .groupBy("items", "pizzas").agg(F.product("share").alias("chance"))
            .select(F.array_join("items", ", ").alias("changes"), "pizzas",
                    (F.col("pizzas") / every / F.col("chance")).alias("lift")))


# --- the order in which items are taken up ----------------------------------------------

def item_sequences(purchases: DataFrame, menu: DataFrame, store: TableStore,
                   customers_per_sequence: int = CUSTOMERS_PER_SEQUENCE) -> DataFrame:
    """Lists of items that many customers bought in that order, each on a later day than the one before.

    Sequences grow by one item at a time. Each customer keeps the earliest day on which
    each frequent sequence was complete, so the next item needs any later day. A
    longer sequence is only tried if it is frequent without its first item too.
    ``customers_any_order`` counts who bought all its items on whichever days. What
    customers followed is stored in ``store`` for each length.
    """
    item = F.lower(F.trim("product_name"))
    days = (purchases.join(menu.select("product_id", item.alias("item")), "product_id")
            .select("customer_id", "item", F.to_date("order_date").alias("day")).distinct()
            .groupBy("customer_id", "item").agg(F.collect_list("day").alias("days")))
    bought = store.replace("bought", days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("item", "days"))).alias("bought")))
    least = max(LEAST, -(-bought.count() // customers_per_sequence))

    def frequent(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pattern").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)

    each = bought.select("customer_id", F.inline("bought"))
    rows = each.select("customer_id", F.array("item").alias("pattern"), F.array_min("days").alias("day"))
    size, found = 1, []
    while True:
        common = store.replace(f"sequences_{size}", frequent(rows))
        if common.isEmpty():
            break
        found.append(common)
        followed = store.replace(f"followed_{size}", rows.join(common.select("pattern"), "pattern", "left_semi"))
        later = F.filter("days", lambda d: d > F.col("day"))
        rows = (followed.join(bought, "customer_id").select("customer_id", "pattern", "day", F.inline("bought"))
                .where(~F.array_contains("pattern", F.col("item")))
                .withColumn("day", F.array_min(later)).where(F.col("day").isNotNull())
                .withColumn("pattern", F.concat("pattern", F.array("item"))))
        tail = common.select(F.col("pattern").alias("tail"))
        rows = (rows.withColumn("tail", F.slice("pattern", 2, size)).join(tail, "tail", "left_semi")
                .select("customer_id", "pattern", "day"))
        size += 1
    if len(found) < 2:
        return purchases.sparkSession.createDataFrame([], "pattern string, customers bigint, customers_any_order bigint, order_pct double")
    sequences = reduce(DataFrame.unionByName, found[1:]).withColumn("items", F.array_sort("pattern"))
    # Customers with equal choices count together; each set is looked for where its first item was bought.
    choices = bought.select(F.col("bought.item").alias("chosen")).groupBy("chosen").agg(F.count(F.lit(1)).alias("n"))
    any_order = (choices.select("chosen", "n", F.explode("chosen").alias("first"))
                 .join(sequences.select("items", F.col("items")[0].alias("first")).distinct(), "first")
                 .where(F.size(F.array_except("items", "chosen")) == 0)
                 .groupBy("items").agg(F.sum("n").alias("customers_any_order")))
    return (sequences.join(any_order, "items")
            .select(F.array_join("pattern", " > ").alias("pattern"), "customers", "customers_any_order",
                    (100 * F.col("customers") / F.col("customers_any_order")).alias("order_pct")))


# --- customer segments ------------------------------------------------------------------

def customer_figures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer: days since the latest purchase, days with a visit, and money spent."""
    latest = purchases.agg(F.to_date(F.max("order_date"))).scalar()
    return (purchases.join(menu.select("product_id", "price"), "product_id", "left")
            .groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.sum("price").alias("spend"))
            .groupBy("customer_id")
            .agg(F.max("day").alias("last"), F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("spend"))
            .select("customer_id", F.datediff(latest, "last").alias("recency_days"), "visits", "spend"))


def customer_segments(purchases: DataFrame, menu: DataFrame, store: TableStore, segments: int = SEGMENTS) -> DataFrame:
    """Group customers by how recently, how often and for how much they buy; segment 1 spends most.

    The logarithms of the three figures are brought to one scale and clustered.
    Customers with equal figures count as one point with a weight. The size and the
    means of each segment are stored in ``store`` as ``segment_profile``.
    """
    names = ("recency_days", "visits", "spend")
    customers = store.replace("customer_figures", customer_figures(purchases, menu))
    logs = {f"_{n}": F.log1p(F.greatest(F.col(n), F.lit(0)).cast("double")) for n in names}
    scale = customers.select(*(c.alias(n) for n, c in logs.items())).agg(
        *(f(n).alias(f"{f.__name__}{n}") for n in logs for f in (F.avg, F.stddev_pop))).first()
    scaled = [F.lit(0.0) if not scale[f"stddev_pop{n}"] else (c - scale[f"avg{n}"]) / scale[f"stddev_pop{n}"] for n, c in logs.items()]
    points = customers.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = points.select("*", *(c.alias(n) for n, c in zip(logs, scaled, strict=True)))
    points = store.replace("segment_points", VectorAssembler(inputCols=list(logs), outputCol="features").transform(points).orderBy(*names))
    if points.count() <= segments:  # each kind of customer is a segment
        clustered = points.withColumn("prediction", F.row_number().over(Window.orderBy(*names)))
    else:
        models = [KMeans(k=segments, seed=seed, initMode="random", weightCol="weight", maxIter=60, tol=1e-4).fit(points) for seed in range(STARTS)]
        clustered = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    grouped = customers.join(clustered.select(*names, "prediction"), list(names))
    profile = grouped.groupBy("prediction").agg(F.count(F.lit(1)).alias("customers"), *(F.avg(n).alias(f"avg_{n}") for n in names)).collect()
    order = sorted(profile, key=lambda r: (-r.avg_spend, r.prediction))
    rows = [(i, r.prediction, *r[1:]) for i, r in enumerate(order, 1)]
    found = store.replace("segment_profile", customers.sparkSession.createDataFrame(
        rows, "segment int, prediction int, customers bigint, avg_recency_days double, avg_visits double, avg_spend double"))
    return grouped.join(found.select("segment", "prediction"), "prediction").select("customer_id", *names, "segment")


# --- jobs over a folder of raw tables -------------------------------------------------

def change_sets_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return change_sets(t.customer_orders, t.pizza_toppings)


def item_sequences_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return item_sequences(t.purchases, t.menu, TableStore.shared(spark, "patterns", folder))


def customer_segments_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return customer_segments(t.purchases, t.menu, TableStore.shared(spark, "patterns", folder))
