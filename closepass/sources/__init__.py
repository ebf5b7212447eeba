"""Sources: landed feed pages and risk responses, and the loaded tables."""

from closepass.sources.tables import conform, read_loaded, read_table, table_path

__all__ = ["conform", "read_loaded", "read_table", "table_path"]
