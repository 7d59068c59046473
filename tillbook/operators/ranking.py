"""Ranking operators that keep ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, value: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Rows whose ``value`` is the largest (or smallest) within ``by``; every tie kept.

    Without ``by`` the best value is a one-row aggregate used as a scalar
    subquery, so the rows never meet in one partition. With ``by`` the input is
    expected to be aggregated already (one row per group and candidate), which
    bounds the window partitions.
    """
    pick = F.max if largest else F.min
    if not by:
        best = df.agg(pick(value)).scalar()
        return df.filter(F.col(value) == best)
    w = Window.partitionBy(*by)
    return (df.withColumn("_best", pick(value).over(w))
              .filter(F.col(value) == F.col("_best"))
              .drop("_best"))


def dense_rank_of_value(df: DataFrame, by: Sequence[str], value: str, name: str,
                        descending: bool = False) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` among the distinct values within ``by``.

    Equal values share a rank and ranks leave no gaps. The window runs over the
    distinct ``(by, value)`` pairs only, then the rank is joined back on
    ``by + value``, so a group with many raw rows per value stays spread out.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranks = (df.select(*by, value).distinct()
               .withColumn(name, F.dense_rank().over(Window.partitionBy(*by).orderBy(order))))
    return df.join(ranks, [*by, value], "inner")
