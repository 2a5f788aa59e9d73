"""Sources and sinks: raw tables, CSV/JSON files, feeds and warehouse tables."""

from quarry.sources.tables import (read_csv, read_json, read_table, scan_files, table_path, write_csv,
                                   write_json_feed, write_parquet, write_table)

__all__ = ["read_csv", "read_json", "read_table", "scan_files", "table_path", "write_csv", "write_json_feed",
           "write_parquet", "write_table"]
