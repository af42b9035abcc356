"""Schemas and readers of landed feeds and stored tables."""

from cauce.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
