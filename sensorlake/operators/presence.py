"""Energy that buildings use while nobody moves in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import small_side


def energy_without_presence(energy: DataFrame, motion: DataFrame, minutes: int = 60) -> DataFrame:
    """Per site and day: the ``energy`` used, and how much of it ``unattended``.

    ``energy`` has ``site_id``, ``ts``, ``day_end`` and ``value``; ``motion`` has
    ``site_id`` and ``ts``.  Energy is unattended if its site had no motion in
    the ``minutes`` up to its time, at most a day.  Sites without any motion are
    left out, as they may have no detectors.

    Readings are summed by site and minute before they meet the motion, which
    happens within each day, so a busy site is never in one task as a whole.
    """
    minute = F.floor(F.unix_seconds("ts") / 60)
    day = F.floor(F.col("minute") / 1440).alias("day")
    moved = motion.select("site_id", minute.alias("minute")).distinct()
    # Motion late in the evening also counts after midnight.
    reach = F.array_distinct(F.array(day, F.floor((F.col("minute") + minutes - 1) / 1440)))
    used = energy.groupBy("site_id", "day_end", minute.alias("minute")).agg(F.sum("value").alias("value"))
    both = used.select("site_id", day, "minute", "day_end", "value").unionByName(
        moved.select("site_id", F.explode(reach).alias("day"), "minute", F.lit(True).alias("moved")), allowMissingColumns=True
    )
    lately = Window.partitionBy("site_id", "day").orderBy("minute").rangeBetween(1 - minutes, 0)
    unattended = F.when(F.col("attended").isNull(), F.col("value")).otherwise(0.0)
    return (
        both.withColumn("attended", F.max("moved").over(lately))
        .filter("day_end is not null")
        .groupBy("site_id", "day_end")
        .agg(F.sum("value").alias("energy"), F.sum(unattended).alias("unattended"))
        .join(small_side(motion.select("site_id").distinct()), "site_id", "semi")
        .withColumn("unattended_share", F.when(F.col("energy") != 0, F.col("unattended") / F.col("energy")))
    )
