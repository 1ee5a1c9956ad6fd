"""Readers for the input tables, with fixed schemas and no inference."""

from sensorlake.sources.tables import (
    FEED_MESSAGES_SCHEMA,
    FEED_ROUTES_SCHEMA,
    METER_CATALOG_SCHEMA,
    SITES_SCHEMA,
    STORE_CELLS_SCHEMA,
    WIRE_MESSAGES_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "FEED_MESSAGES_SCHEMA",
    "FEED_ROUTES_SCHEMA",
    "METER_CATALOG_SCHEMA",
    "SITES_SCHEMA",
    "STORE_CELLS_SCHEMA",
    "WIRE_MESSAGES_SCHEMA",
    "read_table",
    "table_path",
]
