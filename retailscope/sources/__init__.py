"""Readers and writers: shopper tables, raw CSV export lines, enriched CSV folders."""
from retailscope.sources.lookup import annual_frequency_column, with_annual_frequency
from retailscope.sources.tables import (
    current_version,
    read_csv_lines,
    read_frequency_labels,
    read_shopper_records,
    read_table,
    table_path,
    work_dir,
    write_table,
    write_versioned,
)

__all__ = [
    "annual_frequency_column",
    "current_version",
    "read_csv_lines",
    "read_frequency_labels",
    "read_shopper_records",
    "read_table",
    "table_path",
    "with_annual_frequency",
    "work_dir",
    "write_table",
    "write_versioned",
]
