"""Fixed schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred, so a file with a drifting layout fails
loudly instead of silently changing types, and Parquet scans prune to the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WIRE_MESSAGES_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_id", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("arrival", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("line", StringType()),
    ]
)

METER_CATALOG_SCHEMA = StructType(
    [
        StructField("sensor", StringType()),
        StructField("site_id", LongType()),
        StructField("local_name", StringType()),
        StructField("family", StringType()),
        StructField("kind", StringType()),
        StructField("parent", StringType()),
        StructField("unit", StringType()),
        StructField("cadence_min", IntegerType()),
        StructField("installed", TimestampType()),
    ]
)

SITES_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_code", StringType()),
        StructField("site_name", StringType()),
        StructField("tz", StringType()),
        StructField("floor_area_m2", DoubleType()),
        StructField("commissioned", TimestampType()),
    ]
)

GATEWAY_OUTAGES_SCHEMA = "outage_id long, site_id long, down_from timestamp, down_until timestamp, drained timestamp"

STORE_CELLS_SCHEMA = StructType(
    [
        StructField("store", StringType()),
        StructField("row_key", StringType()),
        StructField("qualifier", StringType()),
        StructField("cell", StringType()),
        StructField("version_ms", LongType()),
    ]
)

FEED_MESSAGES_SCHEMA = StructType(
    [
        StructField("route", StringType()),
        StructField("received", TimestampType()),
        StructField("payload", StringType()),
    ]
)

FEED_ROUTES_SCHEMA = StructType(
    [
        StructField("route", StringType()),
        StructField("store", StringType()),
        StructField("local_names", ArrayType(StringType())),
        StructField("cursor", StringType()),
        StructField("poll_ms", IntegerType()),
    ]
)

SCHEMAS = {
    "wire_messages": WIRE_MESSAGES_SCHEMA,
    "meter_catalog": METER_CATALOG_SCHEMA,
    "sites": SITES_SCHEMA,
    "gateway_outages": GATEWAY_OUTAGES_SCHEMA,
    "store_cells": STORE_CELLS_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "feed_routes": FEED_ROUTES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
