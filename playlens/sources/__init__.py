"""Readers for the playback, catalogue, context, experiment and portal tables."""

from playlens.sources.tables import conform_schema, read_catalog_table, read_table, scan_time_range, table_path

__all__ = ["conform_schema", "read_catalog_table", "read_table", "scan_time_range", "table_path"]
