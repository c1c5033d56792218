"""Readers and writers of stored tables, landed payloads and the serving export."""

from fxspark.sources.serving import read_serving, write_serving
from fxspark.sources.tables import TableSet, read_table, table_path

__all__ = ["TableSet", "read_serving", "read_table", "table_path", "write_serving"]
