"""Reusable relational building blocks.

Each operator is a composition of DataFrame operations chosen so that no
single key (a house account, a busy courier) ends up in one task with all of
its raw rows: grouping happens on pre-aggregated data, and joins back to the
raw rows use keys that include a time or value column.
"""

from tillbook.operators.asof import nearest_per_key
from tillbook.operators.ranking import dense_rank_of_value, top_with_ties
from tillbook.operators.regression import linear_fit

__all__ = ["dense_rank_of_value", "linear_fit", "nearest_per_key",
           "top_with_ties"]
