"""Loading the raw files as typed tables.

Each file is read under its declared schema (nothing is inferred) and stored
as a table, replacing earlier contents so that a rerun never doubles rows.
Rows are kept exactly as read: repeats stay, nulls stay, text is untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import DELIVERY_TABLES, LOYALTY_TABLES, SourceTables, TableStore


def load_tables(sources: SourceTables, store: TableStore, names: Sequence[str]) -> DataFrame:
    """Store each named table; return ``table_name``, ``rows_read`` and ``rows_written``."""
    counts = []
    for name in names:
        raw = sources.read(name)
        stored = store.replace(name, raw)
        written = stored.agg(F.count(F.lit(1))).scalar()
        counts.append(raw.agg(F.count(F.lit(1)).alias("rows_read"))
                      .select(F.lit(name).alias("table_name"), "rows_read",
                              written.alias("rows_written")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def load_loyalty_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``purchases``, ``menu`` and ``members`` as typed loyalty tables."""
    store = TableStore.shared(spark, "loyalty", folder)
    return load_tables(SourceTables(spark, folder), store, LOYALTY_TABLES)


def load_delivery_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the eight delivery tables as typed tables, text columns uncleaned."""
    store = TableStore.shared(spark, "delivery_raw", folder)
    return load_tables(SourceTables(spark, folder), store, DELIVERY_TABLES)
