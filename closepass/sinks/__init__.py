"""Sinks: CSV export and relational-database append of the loaded tables."""

from closepass.sinks.export import (
    append_to_database,
    export_csv,
    read_csv_export,
)

__all__ = ["append_to_database", "export_csv", "read_csv_export"]
