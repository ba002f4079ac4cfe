"""Readers and writers. Paths, URLs and credentials are always arguments."""

from lakeloom.sources.readers import (
    load_table, read_csv, read_csv_folder, read_ride_export, read_json, read_jdbc, read_source_table,
    input_status, CSV_OPTIONS,
)
from lakeloom.sources.sinks import (
    write_csv, write_sorted_partitions, publish_partitions, replace_all, replace_partitions, write_batches,
    FolderWriter, export, read_export, write_jdbc, save_table,
)

__all__ = [
    "load_table", "read_csv", "read_csv_folder", "read_ride_export", "read_json", "read_jdbc",
    "read_source_table", "input_status", "CSV_OPTIONS", "write_csv", "write_sorted_partitions",
    "publish_partitions", "replace_all", "write_batches", "export", "read_export", "write_jdbc",
    "save_table", "replace_partitions", "FolderWriter",
]
