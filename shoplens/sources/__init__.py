"""Table schemas, checked loading and atomic table stores."""

from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import SchemaMismatch, ShopTables, conform, read_table, table_path

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "ShopTables", "conform",
           "read_table", "table_path"]
