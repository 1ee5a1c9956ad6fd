"""Importing the cell export of an older key-value store.

Each row of the export is one version of one cell ``(store, row_key,
qualifier)``.  A record is folded from the newest version of each known
column; unknown columns are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import WHITE_SPACE, parse_number, strip_ws

SENSOR, VALUE, DATETIME = "cf:sensor", "cf:value", "cf:datetime"
STORES = ["rawData", "aggregatedData", "lateData"]
# Stand-in for the latest datetime of a table that has none.
EMPTY_TABLE_DATETIME = "1000-01-01 00:00"
MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _newest(qualifier: str):
    is_q = F.col("qualifier") == qualifier
    return F.max_by(F.when(is_q, F.col("cell")), F.when(is_q, F.col("version_ms")))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One typed record per ``(store, row_key)`` from the newest version of each column."""
    folded = cells.groupBy("store", "row_key").agg(
        _newest(SENSOR).alias("_sensor"),
        _newest(VALUE).alias("_value"),
        _newest(DATETIME).alias("_datetime"),
        F.count_distinct("version_ms").alias("versions"),
    )
    datetime_text = strip_ws(F.col("_datetime"))
    return folded.select(
        "store",
        "row_key",
        strip_ws(F.col("_sensor")).alias("measurement"),
        parse_number(strip_ws(F.col("_value"))).alias("value"),
        F.when(
            datetime_text.rlike(MINUTE_PATTERN), F.try_to_timestamp(datetime_text, F.lit("yyyy-MM-dd HH:mm"))
        ).alias("ts"),
        "versions",
    )


def latest_datetimes(cells: DataFrame, stores: list[str] = STORES) -> DataFrame:
    """Greatest stripped datetime text per store, or the empty-table stand-in."""
    spark = cells.sparkSession
    wanted = spark.createDataFrame([(s,) for s in stores], "store string")
    latest = (
        cells.filter(F.col("qualifier") == DATETIME)
        .groupBy("store")
        .agg(F.max(F.trim(F.col("cell"), F.lit(WHITE_SPACE))).alias("latest"))
    )
    return wanted.join(latest, "store", "left").select(
        "store", F.coalesce(F.col("latest"), F.lit(EMPTY_TABLE_DATETIME)).alias("latest")
    )
