"""Adding a pizza to the menu dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import SourceTables, TableStore

NEW_PIZZA = "Supreme"


def new_pizza_rows(pizza_names: DataFrame, pizza_toppings: DataFrame,
                   name: str = NEW_PIZZA) -> tuple[DataFrame, DataFrame]:
    """The names row and recipe row of a pizza with every topping, unless ``name`` exists.

    The new ``pizza_id`` is one more than the largest existing id; the recipe
    lists every topping id once, ascending, joined by ``', '``. Both frames are
    empty when a pizza already has exactly that name, so adding is idempotent.
    """
    ids = (pizza_names.agg(F.max("pizza_id").alias("top"),
                           F.count_if(F.col("pizza_name") == name).alias("same"))
           .filter(F.col("same") == 0)
           .select((F.coalesce(F.col("top"), F.lit(0)) + 1).alias("pizza_id")))
    names_row = ids.select("pizza_id", F.lit(name).alias("pizza_name"))
    recipe = pizza_toppings.agg(
        F.array_join(F.array_sort(F.array_distinct(F.collect_list("topping_id"))), ", ").alias("toppings"))
    recipe_row = ids.select("pizza_id", recipe.scalar().alias("toppings"))
    return names_row, recipe_row


def pizza_menu(pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Every pizza with its recipe text as stored (null without a recipe)."""
    return pizza_names.join(pizza_recipes, "pizza_id", "left").select("pizza_id", "pizza_name", "toppings")


def add_pizza(store: TableStore, pizza_names: DataFrame, pizza_recipes: DataFrame,
              pizza_toppings: DataFrame, name: str = NEW_PIZZA) -> DataFrame:
    """Store the names and recipes with the new pizza added; return the resulting menu.

    Both tables are made from the given ones on each run and replace what is
    stored. So a rerun adds nothing twice, mends what a stop between the two writes
    left, and takes up pizzas that the source has gained.
    """
    names_row, recipe_row = new_pizza_rows(pizza_names, pizza_toppings, name)
    return pizza_menu(store.replace("pizza_names", pizza_names.unionByName(names_row)),
                      store.replace("pizza_recipes", pizza_recipes.unionByName(recipe_row)))


def add_pizza_at(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    store = TableStore.shared(spark, "menu", folder)
    return add_pizza(store, t.pizza_names, t.pizza_recipes, t.pizza_toppings)
