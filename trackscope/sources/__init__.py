"""Readers, writers and declared schemas of the catalogue's tables."""

from trackscope.sources.tables import (
    RAW_TRACK_COLUMNS,
    RAW_TRACK_SCHEMA,
    SEED_REQUEST_SCHEMA,
    TRACK_DOC_SCHEMA,
    read_csv,
    read_parquet,
    read_table,
    write_parquet,
)

__all__ = [
    "RAW_TRACK_COLUMNS",
    "RAW_TRACK_SCHEMA",
    "SEED_REQUEST_SCHEMA",
    "TRACK_DOC_SCHEMA",
    "read_csv",
    "read_parquet",
    "read_table",
    "write_parquet",
]
