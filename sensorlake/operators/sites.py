"""Comparing buildings by their daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import daily
from sensorlake.operators.routing import catalog_side
from sensorlake.session import small_side


def site_daily_profile(metrics: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site and day with its temperature, consumption and motion.

    What a site has no metric for is null.  Consumption is the change of the
    site's meters, and the unmetered part what their sub-meters do not explain.
    """

    def of(metric: str, family: str) -> Column:
        return F.when((F.col("metric") == metric) & (F.col("family") == family), F.col("value"))

    temperature = F.when(F.col("kind") == "gauge", of(daily.DAY, "temperature"))
    profile = (
        metrics.join(catalog_side(catalog, ["sensor", "site_id", "family", "kind"]), "sensor")
        .groupBy("site_id", "day_end")
        .agg(
            F.avg(temperature).alias("mean_temperature"),
            F.sum(of(daily.DAY_DIFF, "energy")).alias("energy"),
            F.sum(of(daily.DAY_REST, "energy")).alias("energy_unmetered"),
            F.sum(of(daily.DAY_DIFF, "water")).alias("water"),
            F.sum(of(daily.DAY_REST, "water")).alias("water_unmetered"),
            F.sum(F.when(F.col("metric") == daily.DAY_MOTION, F.col("value"))).alias("motion"),
        )
    )
    area = F.when(F.col("floor_area_m2") > 0, F.col("floor_area_m2"))
    return profile.join(small_side(sites.select("site_id", "site_name", "floor_area_m2")), "site_id", "left").select(
        "site_id",
        "day_end",
        "site_name",
        "mean_temperature",
        "energy",
        "energy_unmetered",
        "water",
        "water_unmetered",
        "motion",
        (F.col("energy") / area).alias("energy_per_m2"),
    )
