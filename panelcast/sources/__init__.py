"""Readers and writers: raw delivered tables, CSV files and folders of them, stage tables, JSON records."""
from panelcast.sources.tables import (
    RAW_TABLES,
    TableStore,
    default_store,
    read_raw,
    read_series_csv,
)

__all__ = [
    "RAW_TABLES",
    "TableStore",
    "default_store",
    "read_raw",
    "read_series_csv",
]
