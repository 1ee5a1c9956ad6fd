"""Joining readings to the sensor catalog, and what follows from it.

The catalog has one row per sensor and grows with the number of sites.  It
is broadcast while its row count is within the broadcast limit and joined by
shuffle otherwise, where adaptive execution splits the hot sensor's rows.
Names match exactly: case and every character count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.parse import encode_line
from sensorlake.session import small_side

NEW_TOPIC = "new_topic"
CATALOG_COLUMNS = ["sensor", "family", "kind", "parent", "site_id", "local_name"]


def catalog_side(catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The catalog columns a join needs, broadcast if the catalog is small."""
    return small_side(catalog.select(*(columns or CATALOG_COLUMNS)))


def with_catalog(readings: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Add catalog columns to readings by exact sensor name."""
    return readings.join(catalog_side(catalog), "sensor", how)


def route_by_family(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Family topic, key and rebuilt wire line of each reading.

    Sensors the catalog lacks go to ``new_topic``.
    """
    routed = readings.join(catalog_side(catalog, ["sensor", "family"]), "sensor", "left")
    return routed.select(
        "topic",
        "partition_id",
        "record_offset",
        F.coalesce(F.col("family"), F.lit(NEW_TOPIC)).alias("out_topic"),
        F.col("sensor").alias("out_key"),
        encode_line(F.col("sensor"), F.col("ts"), F.col("value")).alias("out_value"),
    )


def unknown_sensors(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensors that send readings but are missing from the catalog."""
    unknown = readings.join(catalog_side(catalog, ["sensor"]), "sensor", "left_anti")
    return unknown.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("arrival").alias("first_arrival"),
    )


def split_by_kind(readings: DataFrame) -> DataFrame:
    """Tag catalogued readings ``cumulative`` for meters and ``other`` for the rest."""
    return readings.withColumn(
        "branch", F.when(F.col("kind") == "cumulative", F.lit("cumulative")).otherwise(F.lit("other"))
    )


def with_event_time(readings: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``event_utc``: the reading's wall-clock minute read in its site's zone.

    Null when the sensor is not catalogued or its site has no zone.  Sites
    and catalog are small and broadcast when within the limit.
    """
    zones = catalog_side(catalog, ["sensor", "site_id"]).join(
        small_side(sites.select("site_id", "tz")), "site_id", "left"
    )
    return readings.join(zones.select("sensor", "tz"), "sensor", "left").withColumn(
        "event_utc", F.when(F.col("tz").isNotNull(), F.to_utc_timestamp(F.col("ts"), F.col("tz")))
    )
