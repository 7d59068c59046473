"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored


def _linked(high: str, low: str) -> list:
    return [F.greatest(high, low).alias("high"), F.least(high, low).alias("low")]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node that ``links`` joins to another.

    ``links`` has two columns of comparable ids in any order; null ends and links of
    a node to itself count for nothing. Every step ties each node's larger
    neighbours, then its smaller ones, to the smallest node that it knows. The
    table of links never grows and becomes a star around each component's
    smallest node within a number of steps that is logarithmic in practice. A node
    with many links is joined by its id alone, which adaptive execution can split.
    """
    a, b = links.columns
    links = stored(links.select(*_linked(a, b)).where("high <> low").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low <> least").select(*_linked("low", "least"))
        links = stored(smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        last, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("sum(cast(low as decimal(38, 0)))")).first()
        if state == last:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
