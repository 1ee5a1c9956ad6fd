"""Keyed, versioned output tables: raw readings, daily metrics and late readings.

Tables are append-only logs of typed rows keyed ``yyyy-MM-dd HH:mm-NAME``,
partitioned by store and day.  A row key written again is a new version;
readers that want one row per key use the latest-version view, computed
here rather than by overwriting, so the full history is always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import minute_key
from sensorlake.operators.records import ARRIVAL_ORDER, arrival_position

RAW, AGGREGATED, LATE = "raw", "aggregated", "late"
# Families whose late interval readings are written to the late table.
LATE_TABLE_FAMILIES = ["energy", "water"]
MAX_VERSIONS = 4

LOG_COLUMNS = ["store", "row_key", "sensor", "ts", "value", "version"]


def raw_rows(classified: DataFrame) -> DataFrame:
    """Every catalogued reading, late or not, as a keyed raw row."""
    return classified.select(
        minute_key(F.col("ts"), F.col("sensor")).alias("row_key"),
        "sensor",
        "ts",
        "value",
        "is_late",
        "topic",
        "partition_id",
        "record_offset",
        "arrival",
    )


def late_rows(classified: DataFrame, families: list[str] = LATE_TABLE_FAMILIES) -> DataFrame:
    """Rejected readings of the interval sub-meters of ``families``."""
    late = classified.filter(
        F.col("is_late") & (F.col("kind") == "interval") & F.col("family").isin(families)
    )
    return late.select(
        minute_key(F.col("ts"), F.col("sensor")).alias("row_key"),
        "sensor",
        "ts",
        "value",
        "topic",
        "partition_id",
        "record_offset",
        "arrival",
    )


def aggregated_rows(metrics: DataFrame) -> DataFrame:
    """Daily metric rows keyed by day end and label."""
    return metrics.select(
        minute_key(F.col("day_end"), F.col("label")).alias("row_key"), "label", "day_end", "value"
    )


def versioned_log(raw: DataFrame, aggregated: DataFrame, late: DataFrame) -> DataFrame:
    """The three tables as one log with a ``version`` per store and row key.

    Versions of a key count from 1 for the oldest arrival.  Aggregated rows
    are written once per key and have version 1.
    """
    oldest_first = Window.partitionBy("store", "row_key").orderBy(*ARRIVAL_ORDER)
    readings = (
        raw.select(F.lit(RAW).alias("store"), "row_key", "sensor", "ts", "value", *ARRIVAL_ORDER)
        .unionByName(late.select(F.lit(LATE).alias("store"), "row_key", "sensor", "ts", "value", *ARRIVAL_ORDER))
        .withColumn("version", F.row_number().over(oldest_first).cast("long"))
        .select(*LOG_COLUMNS)
    )
    metrics = aggregated.select(
        F.lit(AGGREGATED).alias("store"),
        "row_key",
        F.col("label").alias("sensor"),
        F.col("day_end").alias("ts"),
        "value",
        F.lit(1).cast("long").alias("version"),
    )
    return readings.unionByName(metrics)


def written_versions(raw: DataFrame, late: DataFrame, metrics: DataFrame, close_arrivals: DataFrame) -> DataFrame:
    """Every version of every stored row with the time it was written (see ``polls``).

    Readings are written as they arrive, and ``metrics`` (with the ``family`` of their
    sensor) when their family's day closes.
    """
    columns = ["row_key", "sensor", "ts", "value", F.col("arrival").alias("written"), arrival_position().alias("version")]
    closed = metrics.join(close_arrivals, ["family", "day_end"]).select(
        F.lit(AGGREGATED).alias("store"),
        minute_key(F.col("day_end"), F.col("label")).alias("row_key"),
        F.col("label").alias("sensor"),
        F.col("day_end").alias("ts"),
        "value",
        F.col("close_arrival").alias("written"),
        F.lit(1).cast("decimal(38,0)").alias("version"),
    )
    readings = raw.select(F.lit(RAW).alias("store"), *columns).unionByName(late.select(F.lit(LATE).alias("store"), *columns))
    return readings.unionByName(closed)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Latest-version view: per row key, the row that arrived last.

    A key is a minute and a sensor, so rows are grouped by these and the key's
    text is written once per group, after the shuffle.  The remaining columns are
    fixed-width ``max_by`` buffers: a hash aggregate with a map-side combine,
    not a sort.
    """
    pos = arrival_position()
    latest = rows.groupBy("sensor", "ts").agg(
        F.max_by("value", pos).alias("value"),
        F.max_by("arrival", pos).alias("arrival"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(minute_key(F.col("ts"), F.col("sensor")).alias("row_key"), *latest.columns)


def newest_versions(rows: DataFrame, keep: int = MAX_VERSIONS) -> DataFrame:
    """The ``keep`` newest versions of each row key, ranked 1 for the latest."""
    newest_first = Window.partitionBy("row_key").orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER])
    return (
        rows.withColumn("version_rank", F.row_number().over(newest_first))
        .filter(F.col("version_rank") <= keep)
        .select("row_key", "version_rank", "sensor", "ts", "value", "arrival")
    )


def store_counts(raw: DataFrame, aggregated: DataFrame, late: DataFrame) -> DataFrame:
    """Records per output table; a table with nothing counts 0."""
    counts = [
        raw.agg(F.count(F.lit(1)).alias("records")).select(F.lit(RAW).alias("store"), "records"),
        aggregated.agg(F.count(F.lit(1)).alias("records")).select(F.lit(AGGREGATED).alias("store"), "records"),
        late.agg(F.count(F.lit(1)).alias("records")).select(F.lit(LATE).alias("store"), "records"),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def with_day(rows: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the calendar ``day`` partition column of a log row."""
    return rows.withColumn("day", F.to_date(F.col(ts)))


def write_log(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write log rows as Parquet partitioned by store (when present) and day."""
    parts = (["store"] if "store" in rows.columns else []) + ["day"]
    with_day(rows).write.mode(mode).partitionBy(*parts).parquet(path)

