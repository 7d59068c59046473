"""tillbook: loyalty and food-delivery analytics as Spark DataFrame jobs.

The package answers the questions a restaurant group asks of two feeds:

* a loyalty programme (purchases priced by a menu, members with a join date):
  spend, visits, favourite items, behaviour before and after joining, points;
* a pizza delivery service (pizza rows, courier records, pizza dimensions,
  customer ratings): order volumes, courier performance, ingredient usage,
  revenue and profit, plus the cleaning of the deliberately messy text columns.

Layout:

* ``sources``   declared schemas, readers for the raw files, the table store;
* ``functions`` column expressions: missing-value tests, parsers, calendars;
* ``operators`` reusable relational building blocks (top-with-ties, as-of
  nearest match, ordered sequences, least-squares aggregates);
* ``plans``     the questions themselves, one function per question;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
