"""Small seed tables built in the tests, in the shape of the raw feeds.

FIXTURES.md gives the origin of the loyalty, order, courier, sign-up, recipe and
topping rows; prices and ratings are made up for the tests. The delivery text
columns hold the missing-value spellings and units that the real feeds send.

Loyalty: three customers and a three-item menu, all in January 2021.
Delivery: ten orders of fourteen pizzas in 2020, with dirty text columns.
"""

from __future__ import annotations

import datetime as dt

from tillbook.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def loyalty_tables(spark):
    sales = [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2),
             ("A", "2021-01-10", 3), ("A", "2021-01-11", 3), ("A", "2021-01-11", 3),
             ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1),
             ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
             ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3)]
    purchases = spark.createDataFrame([(c, ts(d), p) for c, d, p in sales], SCHEMAS["purchases"])
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], SCHEMAS["menu"])
    members = spark.createDataFrame([("A", ts("2021-01-07")), ("B", ts("2021-01-09"))], SCHEMAS["members"])
    return purchases, menu, members


def delivery_tables(spark):
    pizzas = [
        (1, 101, 1, "", "", "2020-01-01 18:05:02"),
        (2, 101, 1, "", "", "2020-01-01 19:00:52"),
        (3, 102, 1, "", "", "2020-01-02 23:51:23"),
        (3, 102, 2, "", None, "2020-01-02 23:51:23"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
        (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
        (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
        (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
        (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
        (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
        (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
        (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
    ]
    customer_orders = spark.createDataFrame([(o, c, p, e, x, ts(t)) for o, c, p, e, x, t in pizzas],
                                            SCHEMAS["customer_orders"])
    couriers = [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ]
    runner_orders = spark.createDataFrame(couriers, SCHEMAS["runner_orders"])
    runners = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
         (4, dt.date(2021, 1, 15))], SCHEMAS["runners"])
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], SCHEMAS["pizza_names"])
    recipes = spark.createDataFrame([(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
                                    SCHEMAS["pizza_recipes"])
    topping_names = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
                     "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
    toppings = spark.createDataFrame(list(enumerate(topping_names, start=1)), SCHEMAS["pizza_toppings"])
    import decimal
    prices = spark.createDataFrame([(1, decimal.Decimal("12.00")), (2, decimal.Decimal("10.00"))],
                                   SCHEMAS["pizza_prices"])
    delivered = [1, 2, 3, 4, 5, 7, 8, 10]
    ratings = spark.createDataFrame(
        [(100 + o, o, o % 5 + 1, ts("2020-01-12 12:00:00"), None) for o in delivered], SCHEMAS["ratings"])
    return dict(customer_orders=customer_orders, runner_orders=runner_orders, runners=runners,
                pizza_names=names, pizza_recipes=recipes, pizza_toppings=toppings,
                pizza_prices=prices, ratings=ratings)


def rows(df, *cols):
    """Sorted tuples of ``cols`` (all columns by default) for order-free comparison."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()),
                  key=lambda row: tuple((v is not None, v) for v in row))
