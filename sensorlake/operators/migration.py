"""Merging the older store's export with the tables of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import minute_key, parse_number, strip_ws
from sensorlake.operators.cells import VALUE
from sensorlake.operators.storage import AGGREGATED, LATE, MAX_VERSIONS, RAW

VERSION_COLUMNS = ["store", "row_key", "value", "written", "partition_id", "record_offset"]
STORE_NAMES = {"rawData": RAW, "aggregatedData": AGGREGATED, "lateData": LATE}


def old_versions(cells: DataFrame) -> DataFrame:
    """Every version of the value cells of the export, under the new store names."""
    store = F.coalesce(*[F.when(F.col("store") == old, new) for old, new in STORE_NAMES.items()])
    return cells.filter((F.col("qualifier") == VALUE) & F.col("store").isin(*STORE_NAMES)).select(
        store.alias("store"),
        "row_key",
        parse_number(strip_ws("cell")).alias("value"),
        F.timestamp_millis("version_ms").alias("written"),
        F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("long").alias("record_offset"),
    )


def new_versions(raw: DataFrame, late: DataFrame, metrics: DataFrame, closings: DataFrame) -> DataFrame:
    """Every stored row with the time it was written.

    Readings are written as they arrive, and ``metrics`` (with the ``family``
    of their sensor) when ``closings`` tells that the day closed.
    """
    readings = raw.select(F.lit(RAW).alias("store"), "*").unionByName(late.select(F.lit(LATE).alias("store"), "*"), True)
    closed = metrics.join(closings.select("family", "day_end", "close_arrival"), ["family", "day_end"])
    row_key = minute_key(F.col("day_end"), F.col("label")).alias("row_key")
    aggregated = closed.select(F.lit(AGGREGATED).alias("store"), row_key, "value", F.col("close_arrival").alias("written"))
    return readings.withColumnRenamed("arrival", "written").select(*VERSION_COLUMNS).unionByName(aggregated, True)


def merge_versions(old: DataFrame, new: DataFrame, keep: int = MAX_VERSIONS) -> DataFrame:
    """The ``keep`` versions of each key that were written last, whichever store they come from.

    At equal times new versions come before old ones, and among new ones
    those of later records.
    """
    latest_first = Window.partitionBy("store", "row_key").orderBy(
        F.desc("written"), "origin", F.desc("partition_id"), F.desc("record_offset"), F.desc("value")
    )
    both = new.withColumn("origin", F.lit("new")).unionByName(old.withColumn("origin", F.lit("old")))
    ranked = both.withColumn("version_rank", F.row_number().over(latest_first)).filter(F.col("version_rank") <= keep)
    return ranked.select("store", "row_key", "version_rank", "value", "written", "origin")
