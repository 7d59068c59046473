"""Declared schemas, readers for the raw files and the table store."""

from tillbook.sources.schemas import DELIVERY_TABLES, GROWING_TABLES, LOYALTY_TABLES, SCHEMAS
from tillbook.sources.tables import SourceTables, TableStore, shared_folder, spread

__all__ = ["DELIVERY_TABLES", "GROWING_TABLES", "LOYALTY_TABLES", "SCHEMAS", "SourceTables",
           "TableStore", "shared_folder", "spread"]
