"""Readers and writers: source tables, seeds, landing listings and CSV."""

from hourcast.sources.tables import (
    LINEAGE_KEY,
    RAW_PAYLOADS,
    RAW_TRIPS,
    TRIP_SOURCE_FIELDS,
    read_table,
    register_view,
    table_path,
    write_and_reload,
    write_table,
)

__all__ = [
    "LINEAGE_KEY",
    "RAW_PAYLOADS",
    "RAW_TRIPS",
    "TRIP_SOURCE_FIELDS",
    "read_table",
    "register_view",
    "table_path",
    "write_and_reload",
    "write_table",
]
