"""Daily metrics: means, sums, motion counts, meter differences and residuals.

All metrics of a day come from one aggregation of the accepted readings per
sensor and day.  Cumulative meters are additionally grouped by event minute,
so the meter's counter (its reading with the greatest minute, ties going to
the latest arrival) falls out of the same pass.  Every aggregate buffer is
fixed-width, so Spark runs a hash aggregate with a map-side combine and a
sensor that sends a large share of the rows never overloads one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import label
from sensorlake.operators.records import arrival_position

# Metric names as they appear in labels such as ``AggDay[B000017.TH1]``.
DAY = "AggDay"
DAY_MOTION = "AggDayMov"
DAY_DIFF = "AggDayDiff"
DAY_REST = "AggDayRest"

# Daily metrics stamped at or before this wall-clock minute are warm-up and
# dropped, except motion counts.
DEFAULT_START = "2020-01-01 00:00:00"

METRIC_COLUMNS = ["metric", "sensor", "label", "day_end", "value"]


def metric_rows(df: DataFrame, metric: str | Column, value: Column) -> DataFrame:
    """Shape rows with ``sensor`` and ``day_end`` into metric rows."""
    metric = F.lit(metric) if isinstance(metric, str) else metric
    return df.select(
        metric.alias("metric"),
        F.col("sensor"),
        label(metric, F.col("sensor")).alias("label"),
        F.col("day_end"),
        value.cast("double").alias("value"),
    )


def daily_stats(accepted: DataFrame) -> DataFrame:
    """One row per sensor and day (and per minute for cumulative meters).

    ``accepted`` holds distinct accepted readings with catalog columns and
    ``day_end``.  Output: ``sensor``, ``day_end``, ``family``, ``kind``,
    ``parent``, ``meter_ts`` (the minute, cumulative meters only), ``total``,
    ``n`` and ``last_value`` (value of the latest arrival in the group).
    """
    meter_ts = F.when(F.col("kind") == "cumulative", F.col("ts"))
    return (
        accepted.withColumn("meter_ts", meter_ts)
        .groupBy("sensor", "day_end", "family", "kind", "parent", "meter_ts")
        .agg(
            F.sum("value").alias("total"),
            F.count("value").alias("n"),
            F.max_by("value", arrival_position()).alias("last_value"),
        )
    )


def _per_day(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("meter_ts").isNull())


def daily_means(stats: DataFrame, kind: str = "gauge") -> DataFrame:
    """``AggDay`` mean per sensor of ``kind`` and day."""
    rows = _per_day(stats).filter(F.col("kind") == kind)
    return metric_rows(rows, DAY, F.col("total") / F.col("n"))


def daily_sums(stats: DataFrame, family: str | None = None, kind: str = "interval") -> DataFrame:
    """``AggDay`` sum per sensor of ``kind`` (and ``family``, if given) and day."""
    rows = _per_day(stats).filter(F.col("kind") == kind)
    if family is not None:
        rows = rows.filter(F.col("family") == family)
    return metric_rows(rows, DAY, F.col("total"))


def motion_counts(stats: DataFrame) -> DataFrame:
    """``AggDayMov``: sum of event values per motion sensor and day."""
    rows = _per_day(stats).filter(F.col("kind") == "event")
    return metric_rows(rows, DAY_MOTION, F.col("total"))


def meter_counters(stats: DataFrame) -> DataFrame:
    """Counter of each cumulative meter and day: ``sensor``, ``day_end``, ``counter``."""
    return (
        stats.filter(F.col("meter_ts").isNotNull())
        .groupBy("sensor", "day_end")
        .agg(F.max_by("last_value", "meter_ts").alias("counter"))
    )


def counter_diffs(counters: DataFrame) -> DataFrame:
    """``AggDayDiff``: counter minus the previous day's, where both days exist."""
    by_meter = Window.partitionBy("sensor").orderBy("day_end")
    prev = counters.select(
        "sensor",
        "day_end",
        "counter",
        F.lag("day_end").over(by_meter).alias("prev_day"),
        F.lag("counter").over(by_meter).alias("prev_counter"),
    ).filter(F.col("prev_day") == F.col("day_end") - F.expr("INTERVAL 1 DAY"))
    return metric_rows(prev, DAY_DIFF, F.col("counter") - F.col("prev_counter"))


def residuals(diffs: DataFrame, stats: DataFrame) -> DataFrame:
    """``AggDayRest``: a meter's difference minus its sub-meters' daily sums.

    Sub-meters are interval sensors whose catalog ``parent`` names the meter.
    A missing sub-meter counts 0; a day without a difference gives no row.
    """
    children = (
        _per_day(stats)
        .filter((F.col("kind") == "interval") & F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("sensor"), "day_end")
        .agg(F.sum("total").alias("children"))
    )
    rest = diffs.select("sensor", "day_end", F.col("value").alias("diff")).join(
        children, ["sensor", "day_end"], "left"
    )
    return metric_rows(rest, DAY_REST, F.col("diff") - F.coalesce(F.col("children"), F.lit(0.0)))


def drop_warmup(metrics: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Drop metrics stamped at or before ``start``, except motion counts, and unlabelled rows."""
    keep = (F.col("day_end") > F.lit(start).cast("timestamp")) | (F.col("metric") == DAY_MOTION)
    return metrics.filter(keep & F.col("label").isNotNull() & (F.col("label") != ""))


def daily_and_diff(stats: DataFrame) -> DataFrame:
    """Every daily aggregate and meter difference, for all days, before residuals."""
    return (
        daily_means(stats)
        .unionByName(daily_sums(stats))
        .unionByName(motion_counts(stats))
        .unionByName(counter_diffs(meter_counters(stats)))
    )


def all_metrics(stats: DataFrame) -> DataFrame:
    """Every daily metric for all days: aggregates, differences and residuals."""
    diffs = counter_diffs(meter_counters(stats))
    return (
        daily_means(stats)
        .unionByName(daily_sums(stats))
        .unionByName(motion_counts(stats))
        .unionByName(diffs)
        .unionByName(residuals(diffs, stats))
    )


def meter_gap_days(counters: DataFrame) -> DataFrame:
    """Days strictly between a meter's first and last reading with no accepted reading."""
    bounds = counters.groupBy("sensor").agg(
        F.min("day_end").alias("first"), F.max("day_end").alias("last")
    )
    between = bounds.filter(F.col("last") > F.col("first") + F.expr("INTERVAL 1 DAY")).select(
        "sensor",
        F.explode(
            F.sequence(
                F.col("first") + F.expr("INTERVAL 1 DAY"),
                F.col("last") - F.expr("INTERVAL 1 DAY"),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("day_end"),
    )
    return between.join(counters.select("sensor", "day_end"), ["sensor", "day_end"], "left_anti")


# Aggregate per family for ``custom_daily``: metric name and a function from
# the value column to an aggregate column.
AggregateChoice = tuple[str, Callable[[Column], Column]]

DEFAULT_CHOICES: Mapping[str, AggregateChoice] = {
    "temperature": (DAY, F.avg),
    "energy": (DAY, F.sum),
    "water": (DAY, F.sum),
    "motion": (DAY_MOTION, F.sum),
}


def custom_daily(accepted: DataFrame, choices: Mapping[str, AggregateChoice] = DEFAULT_CHOICES) -> DataFrame:
    """Daily job with a caller-chosen aggregate per family.

    Each family's sensors (other than cumulative meters) get that family's
    aggregate per day, all in one hash aggregation of conditional
    aggregates.  Families without a choice get the mean of gauges and the sum
    of other sensors.  Meter differences are computed as usual, and a residual is
    produced only for meters that some sub-meter names as its parent, from
    the sub-meters' chosen aggregates.
    """
    families = sorted(choices)
    sub = accepted.filter(F.col("kind") != "cumulative")
    aggs = [
        choices[f][1](F.when(F.col("family") == f, F.col("value"))).alias(f"_v{i}")
        for i, f in enumerate(families)
    ]
    other = F.when(~F.coalesce(F.col("family").isin(families), F.lit(False)), F.col("value"))
    aggs += [F.avg(other).alias("_mean"), F.sum(other).alias("_sum")]
    grouped = sub.groupBy("sensor", "day_end", "family", "kind", "parent").agg(*aggs)
    default = F.when(F.col("kind") == "gauge", F.col("_mean")).otherwise(F.col("_sum"))
    value = F.coalesce(*[F.when(F.col("family") == f, F.col(f"_v{i}")) for i, f in enumerate(families)], default)
    default_metric = F.when(F.col("kind") == "event", DAY_MOTION).otherwise(DAY)
    metric = F.coalesce(*[F.when(F.col("family") == f, F.lit(choices[f][0])) for f in families], default_metric)
    per_family = grouped.withColumn("_value", value).withColumn("_metric", metric)
    stats = daily_stats(accepted.filter(F.col("kind") == "cumulative"))
    diffs = counter_diffs(meter_counters(stats))
    children = (
        per_family.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("sensor"), "day_end")
        .agg(F.sum("_value").alias("children"))
    )
    parents = per_family.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("sensor")).distinct()
    rest = (
        diffs.join(parents, "sensor", "left_semi")
        .select("sensor", "day_end", F.col("value").alias("diff"))
        .join(children, ["sensor", "day_end"], "left")
    )
    return (
        metric_rows(per_family, F.col("_metric"), F.col("_value"))
        .unionByName(diffs)
        .unionByName(metric_rows(rest, DAY_REST, F.col("diff") - F.coalesce(F.col("children"), F.lit(0.0))))
    )
