"""Reading and writing tables, CSV feeds and saved reports."""

from roadflow.sources.tables import load_table, table_path

__all__ = ["load_table", "table_path"]
