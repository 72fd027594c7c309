"""Readers and writers: Parquet inputs, published tables and CSV copies."""

from cellmetry.sources.readers import (
    read_readings, read_table, read_channel_bounds, read_bin_widths, bounded_collect,
)
from cellmetry.sources.sinks import (
    publish_table, export_csv, read_csv, list_result_tables, shared_dir,
)

__all__ = [
    "read_readings", "read_table", "read_channel_bounds", "read_bin_widths", "bounded_collect",
    "publish_table", "export_csv", "read_csv", "list_result_tables", "shared_dir",
]
