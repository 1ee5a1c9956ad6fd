"""Periods in which a sensor sent nothing for longer than its reporting interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import small_side


def _minutes(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MINUTE, {start}, {end})")


def sensor_silences(readings: DataFrame, catalog: DataFrame, family_progress: DataFrame) -> DataFrame:
    """One row per silence: ``sensor``, ``last_ts``, ``next_ts`` and its length in ``minutes``.

    A sensor that stopped has no ``next_ts``; its silence runs to the latest
    reading of its family.  One that never reported has nulls.  Sensors
    without a reporting interval are left out.

    Minutes are compared within each day, and days by their first and last
    minute, so that no task holds the whole history of a sensor.
    """
    regular = catalog.filter("cadence_min > 0").select("sensor", "family", "cadence_min")
    minutes = readings.join(small_side(regular.select("sensor")), "sensor", "semi").select("sensor", "ts", F.to_date("ts").alias("day")).distinct()
    in_day = Window.partitionBy("sensor", "day").orderBy("ts")
    within = minutes.select("sensor", F.col("ts").alias("last_ts"), F.lead("ts").over(in_day).alias("next_ts")).filter("next_ts is not null")
    days = minutes.groupBy("sensor", "day").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    next_day = F.lead("first_ts").over(Window.partitionBy("sensor").orderBy("day"))
    between = days.select("sensor", "last_ts", next_day.alias("next_ts"))
    silent = (
        within.unionByName(between)
        .join(small_side(regular), "sensor")
        .join(small_side(family_progress), "family")
        .withColumn("minutes", _minutes("last_ts", "coalesce(next_ts, max_ts)"))
        .filter("minutes > cadence_min")
        .select("sensor", "last_ts", "next_ts", "minutes")
    )
    never = regular.join(days, "sensor", "anti").selectExpr("sensor", "null as last_ts", "null as next_ts", "null as minutes")
    return silent.unionByName(never)
