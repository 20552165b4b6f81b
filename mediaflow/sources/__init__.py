"""Readers for the captured tables, always with an explicit schema."""

from mediaflow.sources.tables import read_table, scan_responses, table_path

__all__ = ["read_table", "scan_responses", "table_path"]
