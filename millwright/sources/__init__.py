"""Table access (declared schemas over Parquet) and loaders that write tables."""

from millwright.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
