"""Consumption of every meter and day without holes, as bills need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def billable_consumption(counters: DataFrame) -> DataFrame:
    """Daily ``consumption`` of each meter from its first counter to its last.

    ``counters`` has ``sensor``, ``day_end`` and ``counter``.  What a meter counted
    over days without readings is spread evenly over them.  A counter that fell
    has restarted from zero.  In both cases the consumption is ``estimated``.
    """
    by_meter = Window.partitionBy("sensor").orderBy("day_end")
    periods = counters.select(
        "sensor",
        "day_end",
        "counter",
        F.lead("day_end").over(by_meter).alias("next_day"),
        F.lead("counter").over(by_meter).alias("next_counter"),
    ).filter("next_day is not null")
    restarted = F.col("next_counter") < F.col("counter")
    used = F.when(restarted, F.col("next_counter")).otherwise(F.col("next_counter") - F.col("counter"))
    one_day = F.expr("INTERVAL 1 DAY")
    days = F.sequence(F.col("day_end") + one_day, F.col("next_day"), one_day)
    spread = periods.select("sensor", days.alias("days"), used.alias("used"), restarted.alias("restarted"))
    return spread.select(
        "sensor",
        F.explode("days").alias("day_end"),
        (F.col("used") / F.size("days")).alias("consumption"),
        (F.col("restarted") | (F.size("days") > 1)).alias("estimated"),
    )
