"""Native event-time windows: daily aggregates, meter differences and residuals.

These queries read the accepted rows of the continuous job's raw table as a
stream, so a rejected reading never enters a window whatever the batch
boundaries, and use Spark's own windows and watermark to decide when a day
is final.  A query has a single watermark, and each family has its own, so
every family runs as a separate query.

A day ``D`` is the window ``(D - 1 day, D]``: a one-day tumbling window that
starts one minute after midnight.  With a watermark of ``delay`` days, the
window is emitted once the family has seen ``D + delay + 1 minute``, which is
exactly when the day closes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import label
from sensorlake.operators import daily, lateness



def _one_minute() -> Column:
    return F.expr("INTERVAL 1 MINUTE")


def _day_window(ts: str = "ts") -> Column:
    return F.window(ts, "1 day", "1 day", "1 minute")


def _pair_window(ts: str = "ts") -> Column:
    return F.window(ts, "2 days", "1 day", "1 minute")


def _metric(metric: Column, sensor: Column, day_end: Column, value: Column) -> list[Column]:
    return [
        metric.alias("metric"),
        sensor.alias("sensor"),
        label(metric, sensor).alias("label"),
        day_end.alias("day_end"),
        value.cast("double").alias("value"),
    ]


def accepted_stream(spark: SparkSession, raw_path: str, raw_schema: str) -> DataFrame:
    """Accepted readings of the raw table, read as a stream of files."""
    return spark.readStream.schema(raw_schema).parquet(raw_path).filter(~F.col("is_late"))


# Filters on columns other than the event time are pushed below the
# watermark, which would then follow only the filtered rows.  So every
# reading of the family stays in the aggregation, and rows of other kinds
# are excluded by conditional aggregates and a filter on their result.


def _family(accepted: DataFrame, family: str, delay_days: int) -> DataFrame:
    return accepted.filter(F.col("family") == family).withWatermark("ts", f"{delay_days} days")


def daily_window(accepted: DataFrame, family: str, delay_days: int = lateness.DEFAULT_DELAY_DAYS) -> DataFrame:
    """``AggDay`` means and sums and ``AggDayMov`` counts of one family, per closed day."""
    counted = F.col("kind") != "cumulative"
    agg = (
        _family(accepted, family, delay_days)
        .groupBy("sensor", "kind", _day_window().alias("window"))
        .agg(
            F.sum(F.when(counted, F.col("value"))).alias("total"),
            F.count(F.when(counted, F.col("value"))).alias("n"),
            F.count(F.when(counted, F.lit(1))).alias("rows"),
        )
        .filter(F.col("rows") > 0)
    )
    metric = F.when(F.col("kind") == "event", F.lit(daily.DAY_MOTION)).otherwise(F.lit(daily.DAY))
    value = F.when(F.col("kind") == "gauge", F.col("total") / F.col("n")).otherwise(F.col("total"))
    return agg.select(*_metric(metric, F.col("sensor"), F.col("window.end") - _one_minute(), value))


def _counter_pairs(rows: DataFrame) -> DataFrame:
    """Per meter and two-day window, the last reading of each of the two days."""
    meter_point = F.when(
        F.col("kind") == "cumulative", F.struct("ts", "arrival", "partition_id", "record_offset", "value")
    )
    agg = (
        rows.groupBy(F.col("sensor").alias("meter"), _pair_window().alias("window"))
        .agg(F.sort_array(F.collect_list(meter_point)).alias("points"))
        .filter(F.size("points") > 0)
    )
    day = F.col("window.end") - _one_minute()
    day_before = day - F.expr("INTERVAL 1 DAY")

    def last_on(day_end: Column) -> Column:
        on_day = F.filter(
            "points", lambda p: (p["ts"] > day_end - F.expr("INTERVAL 1 DAY")) & (p["ts"] <= day_end)
        )
        return F.try_element_at(on_day, F.lit(-1))["value"]

    return agg.select("meter", "window", day.alias("day_end"), (last_on(day) - last_on(day_before)).alias("diff"))


def counter_diff_window(accepted: DataFrame, family: str, delay_days: int = lateness.DEFAULT_DELAY_DAYS) -> DataFrame:
    """``AggDayDiff`` of one family's meters, per closed day with a reading on it and the day before."""
    pairs = _counter_pairs(_family(accepted, family, delay_days)).filter(F.col("diff").isNotNull())
    return pairs.select(*_metric(F.lit(daily.DAY_DIFF), F.col("meter"), F.col("day_end"), F.col("diff")))


def residual_window(accepted: DataFrame, family: str, delay_days: int = lateness.DEFAULT_DELAY_DAYS) -> DataFrame:
    """``AggDayRest`` of one family's meters: a second daily window keyed by meter.

    Sub-meter sums (one-day windows, keyed by their parent) and meter
    differences (two-day windows) are stamped with their window time and
    combined in a second daily window with a signed sum.
    """
    base = _family(accepted, family, delay_days)
    child = (F.col("kind") == "interval") & F.col("parent").isNotNull()
    children = (
        base.groupBy(F.col("parent").alias("meter"), _day_window().alias("window"))
        .agg(
            F.sum(F.when(child, F.col("value"))).alias("amount"),
            F.count(F.when(child, F.lit(1))).alias("rows"),
        )
        .filter(F.col("rows") > 0)
        .select("meter", F.window_time("window").alias("t"), (-F.col("amount")).alias("part"), F.lit(0).alias("has_diff"))
    )
    diffs = (
        _counter_pairs(base)
        .filter(F.col("diff").isNotNull())
        .select("meter", F.window_time("window").alias("t"), F.col("diff").alias("part"), F.lit(1).alias("has_diff"))
    )
    rest = (
        children.unionByName(diffs)
        .groupBy("meter", _day_window("t").alias("window"))
        .agg(F.sum("part").alias("value"), F.max("has_diff").alias("has_diff"))
        .filter(F.col("has_diff") == 1)
    )
    return rest.select(
        *_metric(F.lit(daily.DAY_REST), F.col("meter"), F.col("window.end") - _one_minute(), F.col("value"))
    )


def start_to_end(stream: DataFrame, path: str, checkpoint: str, *partitions: str) -> StreamingQuery:
    """Start to append a stream to Parquet at ``path``, which goes on until its input is exhausted."""
    return (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partitions)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(stream: DataFrame, path: str, checkpoint: str, *partitions: str) -> StreamingQuery:
    """Append a stream to Parquet at ``path`` until its input is exhausted."""
    query = start_to_end(stream, path, checkpoint, *partitions)
    query.awaitTermination()
    return query


def run_all_to_end(streams: Mapping[str, tuple[DataFrame, str]]) -> None:
    """Append each stream to Parquet at its path, all at the same time; each has a checkpoint of its own.

    A query spends much of its time on small tasks that save its state, and others can
    use the cluster meanwhile.  If one fails, the others are stopped.
    """
    queries = [start_to_end(stream, path, checkpoint) for path, (stream, checkpoint) in streams.items()]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
