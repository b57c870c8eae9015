"""Readers for the operational tables."""

from sparkpatterns.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
