"""Readings far from what their sensor usually reports at that hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize_small, stage_table

HOUR = ["sensor", "hour"]


def _median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("n"))


def unusual_readings(readings: DataFrame, spreads: float = 8.0) -> DataFrame:
    """Readings further than ``spreads`` times the usual spread from the usual value.

    ``usual`` is the median of a sensor's values at that hour of the day, on all
    days together, and ``spread`` the median distance from it.  Neither is
    moved by the faults that are looked for, as a mean would be.

    Equal values are counted before they are shuffled, so the medians take
    memory by the distinct values of a sensor and hour, not by its readings.
    """
    hourly = readings.withColumn("hour", F.hour("ts"))
    counts = stage_table(hourly.groupBy(*HOUR, "value").agg(F.count(F.lit(1)).alias("n")), "hourly_values")
    usual = materialize_small(counts.groupBy(HOUR).agg(_median(F.col("value")).alias("usual")))
    distance = F.abs(F.col("value") - F.col("usual"))
    spread = counts.join(usual, HOUR).groupBy(*HOUR, "usual").agg(_median(distance).alias("spread"))
    return hourly.join(materialize_small(spread), HOUR).filter(distance > spreads * F.col("spread")).drop("hour")
