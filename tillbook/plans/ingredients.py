"""Ingredient questions: standard recipes, extras and exclusions, labels, usage.

Topping ids are looked up in a map built once from ``pizza_toppings`` and
passed to every task as a scalar subquery value, so label and list building
stays inside each pizza row with array functions: no explode-and-regroup,
which would need a row identity the feed does not have. Ids without a topping
row are skipped. Names sort by lower-cased name, then by exact name.

Usage counts group pizza rows by (pizza, exclusions, extras) before expanding
ingredients, so the expansion runs once per distinct combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import id_list
from tillbook.operators import top_with_ties
from tillbook.plans.cleaning import (
    delivered_pizzas,
    duckdb_id_list,
    ids_in,
    recipe_lists,
    with_clean_courier_view,
)
from tillbook.sources import SourceTables


_NAMES = "_topping_names"


def topping_map(pizza_toppings: DataFrame) -> Column:
    """``map<bigint,string>`` from topping id to name, as a scalar subquery column."""
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    return pizza_toppings.agg(F.map_from_entries(entries)).scalar()


def with_topping_names(df: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """``df`` with the topping map attached as a column for use inside array lambdas."""
    return df.withColumn(_NAMES, topping_map(pizza_toppings))


def _names(ids: Column, names: Column) -> Column:
    """Topping names of ``ids`` in list order; ids without a name are dropped."""
    return F.filter(F.transform(ids, lambda i: F.element_at(names, i)), lambda n: n.isNotNull())


def _sorted_names(arr: Column) -> Column:
    keyed = F.transform(arr, lambda n: F.struct(F.lower(n).alias("k"), n.alias("n")))
    return F.transform(F.array_sort(keyed), lambda s: s["n"])


def _ingredient_ids(recipe: Column, exclusions: Column, extras: Column) -> Column:
    """Recipe's distinct ids minus every excluded id, plus each extra occurrence."""
    base = F.coalesce(recipe, F.array().cast("array<bigint>"))
    return F.concat(F.array_except(base, exclusions), extras)


# --- recipes ----------------------------------------------------------------------------

def standard_list(pizza_names: DataFrame, pizza_recipes: DataFrame,
                  pizza_toppings: DataFrame) -> DataFrame:
    """Each recipe's distinct topping names, alphabetical and joined by ``', '``."""
    listed = F.array_distinct(_names(F.col("recipe"), F.col(_NAMES)))
    joined = pizza_names.join(recipe_lists(pizza_recipes), "pizza_id", "inner")
    return (with_topping_names(joined, pizza_toppings)
            .select("pizza_name", F.array_join(_sorted_names(listed), ", ").alias("ingredients")))


def _top_list_item(customer_orders: DataFrame, pizza_toppings: DataFrame, column: str,
                   count_name: str) -> DataFrame:
    """Most frequent topping id in a list column over all pizza rows, ties kept."""
    per_text = customer_orders.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    counts = (per_text.select(F.explode(id_list(F.col(column))).alias("topping_id"), "_rows")
              .groupBy("topping_id").agg(F.sum("_rows").alias(count_name))
              .join(pizza_toppings, "topping_id", "inner"))
    return top_with_ties(counts, count_name).select("topping_name", count_name)


def top_extra(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most added extra topping over all pizza rows, ties kept."""
    return _top_list_item(customer_orders, pizza_toppings, "extras", "times_added")


def top_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most excluded topping over all pizza rows, ties kept."""
    return _top_list_item(customer_orders, pizza_toppings, "exclusions", "times_excluded")


# --- per pizza row ----------------------------------------------------------------------

def order_label(customer_orders: DataFrame, pizza_names: DataFrame,
                pizza_toppings: DataFrame) -> DataFrame:
    """``Name - Exclude a, b - Extra c`` for every pizza row, names in list order.

    A part is appended only when it names at least one topping; the label is
    null when the pizza has no name.
    """
    names = F.col(_NAMES)
    excl = _names(ids_in(customer_orders, "exclusions"), names)
    extra = _names(ids_in(customer_orders, "extras"), names)

    def part(prefix: str, arr: Column) -> Column:
        return F.when(F.size(arr) > 0, F.concat(F.lit(prefix), F.array_join(arr, ", "))).otherwise("")

    label = F.when(F.col("pizza_name").isNotNull(),
                   F.concat(F.col("pizza_name"), part(" - Exclude ", excl), part(" - Extra ", extra)))
    return (with_topping_names(customer_orders.join(pizza_names, "pizza_id", "left"), pizza_toppings)
            .select("order_id", "pizza_id", label.alias("order_item")))


def _named_items(ids: Column, names: Column) -> Column:
    """``(lower name, name, id)`` structs of the ids that have a topping name, in list order."""
    def item(i: Column) -> Column:
        return F.struct(F.lower(F.element_at(names, i)).alias("k"), F.element_at(names, i).alias("n"),
                        i.alias("id"))

    return F.filter(F.transform(ids, item), lambda s: s["n"].isNotNull())


def order_list(customer_orders: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame,
               pizza_toppings: DataFrame) -> DataFrame:
    """``Name: 2xa, b, c`` for every pizza row: its ingredients, alphabetical, counted.

    Ingredients are the recipe's distinct toppings minus exclusions plus each
    extra, so an extra on a recipe topping shows as ``2x``. Null when the pizza
    has no name.

    Each pizza's recipe is named, sorted and listed once, on the pizza
    dimension; a row without changes takes that listing as it is. Other rows
    remove their exclusions from the sorted recipe and merge in their named
    extras; only rows with extras need counting. Intermediate arrays are kept
    as columns so nested lambdas read them instead of recomputing them.
    """
    empty = F.array().cast("array<bigint>")
    base = F.array_sort(_named_items(F.array_distinct(F.coalesce("recipe", empty)), F.col(_NAMES)))
    dims = (with_topping_names(pizza_names.join(recipe_lists(pizza_recipes), "pizza_id", "left"),
                               pizza_toppings)
            .select("pizza_id", "pizza_name", base.alias("_base"))
            .withColumn("_plain", F.array_join(F.transform("_base", lambda e: e["n"]), ", ")))
    rows = (with_topping_names(customer_orders.join(dims, "pizza_id", "left"), pizza_toppings)
            .select("order_id", "pizza_id", "pizza_name", "_base", "_plain", F.col(_NAMES),
                    ids_in(customer_orders, "exclusions").alias("_excl"), ids_in(customer_orders, "extras").alias("_extra")))
    changed = (F.size("_excl") > 0) | (F.size("_extra") > 0)
    kept = F.filter("_base", lambda e: ~F.array_contains(F.col("_excl"), e["id"]))
    rows = rows.withColumn(
        "_all", F.when(changed & F.col("pizza_name").isNotNull(),
                       F.sort_array(F.concat(kept, _named_items(F.col("_extra"), F.col(_NAMES))))))
    items = F.col("_all")

    def occurrences(e: Column) -> Column:
        return F.size(F.filter(items, lambda x: x["id"] == e["id"]))

    # A recipe names each topping once, so only extras can occur again.
    counted = F.transform(F.array_distinct(items),
                          lambda e: F.when(~F.array_contains(F.col("_extra"), e["id"]), e["n"])
                                     .when(occurrences(e) >= 2,
                                           F.concat(occurrences(e).cast("string"), F.lit("x"), e["n"]))
                                     .otherwise(e["n"]))
    names_only = F.transform(items, lambda e: e["n"])
    listed = (F.when(items.isNull(), F.col("_plain"))
              .when(F.size("_extra") > 0, F.array_join(counted, ", "))
              .otherwise(F.array_join(names_only, ", ")))
    listing = F.when(F.col("pizza_name").isNotNull(), F.concat(F.col("pizza_name"), F.lit(": "), listed))
    return rows.select("order_id", "pizza_id", listing.alias("ingredient_list"))


# --- usage ------------------------------------------------------------------------------

def _combinations(pizzas: DataFrame, *keys: Column) -> DataFrame:
    return (pizzas.groupBy(*keys, "pizza_id", ids_in(pizzas, "exclusions").alias("excl"),
                           ids_in(pizzas, "extras").alias("extra"))
            .agg(F.count(F.lit(1)).alias("_rows")))


def _expand_usage(combos: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame,
                  *keys: str) -> DataFrame:
    ids = _ingredient_ids(F.col("recipe"), F.col("excl"), F.col("extra"))
    return (combos.join(recipe_lists(pizza_recipes), "pizza_id", "left")
            .select(*keys, "_rows", F.explode(ids).alias("topping_id"))
            .groupBy(*keys, "topping_id").agg(F.sum("_rows").alias("quantity"))
            .join(pizza_toppings, "topping_id", "inner"))


def usage(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame,
          pizza_toppings: DataFrame) -> DataFrame:
    """Quantity of each topping in delivered pizzas, most used first."""
    return toppings_used(delivered_pizzas(customer_orders, runner_orders), pizza_recipes, pizza_toppings)


def toppings_used(pizzas: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Quantity of each topping in some pizza rows, most used first."""
    return (_expand_usage(_combinations(pizzas), pizza_recipes, pizza_toppings)
            .orderBy(F.col("quantity").desc(), F.lower("topping_name").asc(), F.col("topping_name"))
            .select("topping_name", "quantity"))


def monthly_usage(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame,
                  pizza_toppings: DataFrame) -> DataFrame:
    """Quantity of each topping in delivered pizzas per calendar month of the order."""
    month = F.trunc(F.to_date("order_time"), "month").alias("month")
    combos = _combinations(delivered_pizzas(customer_orders, runner_orders), month)
    return (_expand_usage(combos, pizza_recipes, pizza_toppings, "month")
            .select("month", "topping_name", "quantity"))


# --- the same questions in DuckDB SQL ----------------------------------------------------

_PARSED = r"""
toppings_of AS (SELECT topping_id, topping_name FROM pizza_toppings),
co AS (SELECT *,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','),
                                                   lambda x: trim(x, E' \t\n\r')),
                                    lambda x: regexp_full_match(x, '[0-9]+')), lambda x: CAST(x AS BIGINT)) AS excl,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','),
                                                   lambda x: trim(x, E' \t\n\r')),
                                    lambda x: regexp_full_match(x, '[0-9]+')), lambda x: CAST(x AS BIGINT)) AS extra
       FROM customer_orders)
"""

TOP_EXTRA_SQL = "WITH " + _PARSED + """
, c AS (SELECT t.topping_name, COUNT(*) AS times_added
        FROM (SELECT unnest(extra) AS topping_id FROM co) e JOIN toppings_of t USING (topping_id)
        GROUP BY t.topping_id, t.topping_name)
SELECT topping_name, times_added FROM c WHERE times_added = (SELECT MAX(times_added) FROM c)
"""

TOP_EXCLUSION_SQL = "WITH " + _PARSED + """
, c AS (SELECT t.topping_name, COUNT(*) AS times_excluded
        FROM (SELECT unnest(excl) AS topping_id FROM co) e JOIN toppings_of t USING (topping_id)
        GROUP BY t.topping_id, t.topping_name)
SELECT topping_name, times_excluded FROM c WHERE times_excluded = (SELECT MAX(times_excluded) FROM c)
"""


_USAGE_BASE = _PARSED + r""",
rec AS (SELECT pizza_id,
          list_distinct(list_transform(list_filter(list_transform(string_split(toppings, ','),
                                                                  lambda x: trim(x, E' \t\n\r')),
                                                   lambda x: regexp_full_match(x, '[0-9]+')),
                                       lambda x: CAST(x AS BIGINT))) AS recipe
        FROM pizza_recipes),
d AS (SELECT co.* FROM co WHERE order_id IN
        (SELECT order_id FROM clean_runner_orders WHERE pickup_time IS NOT NULL)),
ing AS (SELECT d.order_time,
               unnest(list_concat(list_filter(coalesce(rec.recipe, []),
                                              lambda r: NOT list_contains(d.excl, r)), d.extra)) AS topping_id
        FROM d LEFT JOIN rec USING (pizza_id))
"""

USAGE_SQL = with_clean_courier_view("WITH " + _USAGE_BASE + """
SELECT t.topping_name, COUNT(*) AS quantity
FROM ing JOIN toppings_of t USING (topping_id) GROUP BY t.topping_id, t.topping_name
""")

MONTHLY_USAGE_SQL = with_clean_courier_view("WITH " + _USAGE_BASE + """
SELECT CAST(date_trunc('month', ing.order_time) AS DATE) AS month, t.topping_name, COUNT(*) AS quantity
FROM ing JOIN toppings_of t USING (topping_id) GROUP BY 1, t.topping_id, t.topping_name
""")


STANDARD_LIST_SQL = """
WITH ids AS (SELECT r.pizza_id, unnest(""" + duckdb_id_list("r.toppings") + """) AS topping_id
             FROM pizza_recipes r),
     named AS (SELECT DISTINCT ids.pizza_id, t.topping_name
               FROM ids JOIN pizza_toppings t ON ids.topping_id = t.topping_id)
SELECT n.pizza_name,
       COALESCE((SELECT string_agg(x.topping_name, ', ' ORDER BY lower(x.topping_name), x.topping_name COLLATE "C")
                 FROM named x WHERE x.pizza_id = n.pizza_id), '') AS ingredients
FROM pizza_names n WHERE n.pizza_id IN (SELECT pizza_id FROM pizza_recipes)
"""


# --- jobs over a folder of raw tables -------------------------------------------------

def standard_list_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return standard_list(t.pizza_names, t.pizza_recipes, t.pizza_toppings)


def top_extra_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_extra(t.customer_orders, t.pizza_toppings)


def top_exclusion_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_exclusion(t.customer_orders, t.pizza_toppings)


def order_label_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return order_label(t.customer_orders, t.pizza_names, t.pizza_toppings)


def order_list_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return order_list(t.customer_orders, t.pizza_names, t.pizza_recipes, t.pizza_toppings)


def usage_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def monthly_usage_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return monthly_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)
