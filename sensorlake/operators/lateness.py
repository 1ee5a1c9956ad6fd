"""Deciding which readings arrive too late to count.

Each family of sensors has one watermark: the greatest event time it has
seen, minus the allowed delay.  Day ``D`` of a family closes at the first
arrival of a reading of that family with ``ts >= D + delay + 1 minute``; a
reading of day ``D`` that arrives after that record is late.

Instead of a running maximum over each family in arrival order, which would
send a whole family through one task, a small *closing table* is built: per
family and day, the earliest arrival position of its readings, then a
suffix minimum over the days at least ``delay + 1 day`` later.  Its size is
families times calendar days, whatever the number of readings, and it is
joined back to the readings by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import day_end
from sensorlake.operators.records import arrival_position, position_arrival
from sensorlake.session import materialize_small, small_side

DEFAULT_DELAY_DAYS = 2
SECONDS_PER_DAY = 86_400


def closing_table(readings: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Per ``(family, day_end)``: when the day closed and the family's progress.

    ``readings`` are catalogued readings with ``family``, ``ts`` and the
    record's arrival columns; copies of a record may be present, since they
    do not change a minimum.  Columns: ``family``, ``day_end``,
    ``first_position`` (earliest arrival among the day's readings),
    ``max_ts`` (latest event time of the day), ``close_position`` (arrival
    position of the record that closed the day, null while it is open).

    A reading with ``ts >= D + delay + 1 minute`` has a day end at least
    ``D + delay + 1 day``, so the closing record of ``D`` is the earliest
    arrival over those days.
    """
    per_day = (
        readings.withColumn("day_end", day_end("ts"))
        .groupBy("family", "day_end")
        .agg(F.min(arrival_position()).alias("first_position"), F.max("ts").alias("max_ts"))
    )
    return per_day.withColumn("close_position", _close_position(delay_days))


def _close_position(delay_days: int) -> Column:
    """Earliest arrival over the days whose readings close a day."""
    later_days = (
        Window.partitionBy("family")
        .orderBy(F.unix_seconds("day_end"))
        .rangeBetween((delay_days + 1) * SECONDS_PER_DAY, Window.unboundedFollowing)
    )
    return F.min("first_position").over(later_days)


def classify_late(readings: DataFrame, closing: DataFrame) -> DataFrame:
    """Add ``day_end`` and ``is_late`` to catalogued readings.

    ``closing`` is the output of ``closing_table`` over the same readings,
    ideally broadcast.  A reading is late when its arrival position comes
    after the record that closed its family's day.  Their times tell that for all
    but the readings of the same millisecond, so positions are packed only for these.
    """
    closed = F.unix_millis(position_arrival(F.col("close_position"))).alias("_closed")
    close = closing.select("family", "day_end", "close_position", closed)
    arrived = F.unix_millis("arrival")
    is_late = (
        F.when(F.col("_closed").isNull(), False)
        .when(arrived != F.col("_closed"), arrived > F.col("_closed"))
        .otherwise(arrival_position() > F.col("close_position"))
    )
    return (
        readings.withColumn("day_end", day_end("ts"))
        .join(close, ["family", "day_end"], "left")
        .withColumn("is_late", is_late)
        .drop("close_position", "_closed")
    )


def family_progress(closing: DataFrame) -> DataFrame:
    """Latest event time each family has seen: ``family``, ``max_ts``."""
    return closing.groupBy("family").agg(F.max("max_ts").alias("max_ts"))


def close_arrivals(closing: DataFrame) -> DataFrame:
    """When each closed day of a family closed: ``family``, ``day_end``, ``close_arrival``."""
    rows = closing.filter(F.col("close_position").isNotNull())
    return rows.select("family", "day_end", position_arrival(F.col("close_position")).alias("close_arrival"))


def is_day_closed(day: str, family_max_ts: str, delay_days: int = DEFAULT_DELAY_DAYS):
    """Whether a family that has seen ``family_max_ts`` has closed day ``day``."""
    return F.col(family_max_ts) >= F.col(day) + F.expr(f"INTERVAL {delay_days} DAYS 1 MINUTES")


def closed_days(
    readings: DataFrame, records: DataFrame, closing: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS
) -> DataFrame:
    """Per family and day with readings: how many, and which record closed it.

    ``readings`` are distinct catalogued readings, ``records`` all distinct
    records, each with their arrival columns.  ``close_seq`` is the rank in
    arrival order of the reading that closed the day: the first of the family at the
    day's close position and at least ``delay + 1 minute`` past it.
    """
    counts = readings.groupBy("family", day_end("ts").alias("day_end")).agg(F.count(F.lit(1)).alias("readings"))
    closed = small_side(closing.select("family", "day_end", "close_position").filter(F.col("close_position").isNotNull()))
    open_until = F.expr(f"INTERVAL {delay_days} DAYS 1 MINUTES")
    closers = (
        readings.select("family", arrival_position().alias("close_position"), F.col("ts").alias("close_ts"), "topic", "arrival")
        .join(closed, ["family", "close_position"])
        .filter(F.col("close_ts") >= F.col("day_end") + open_until)
        .groupBy("family", "day_end", "close_position")
        .agg(F.min("topic").alias("close_topic"), F.min("arrival").alias("close_arrival"))
    )
    ranked = arrival_ranks(records, materialize_small(closers))
    return counts.join(ranked, ["family", "day_end"], "left").select(
        "family",
        "day_end",
        "readings",
        F.col("close_seq").isNotNull().alias("closed"),
        "close_seq",
        "close_arrival",
    )


def arrival_ranks(records: DataFrame, closers: DataFrame) -> DataFrame:
    """Add ``close_seq``, the rank in arrival order of each day's closing record among ``records``.

    Only the few closing records are ranked: the records of all earlier hours are
    counted by hour, and those of its own hour one by one.
    """
    hour = F.date_trunc("hour", "arrival")
    hours = records.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("hour", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("earlier"))
    closers = closers.withColumn("hour", F.date_trunc("hour", "close_arrival"))
    same_hour = records.select(hour.alias("hour"), arrival_position().alias("position"), "topic").join(closers, "hour")
    before = (F.col("position") < F.col("close_position")) | (
        (F.col("position") == F.col("close_position")) & (F.col("topic") <= F.col("close_topic"))
    )
    ranks = same_hour.filter(before).groupBy("family", "day_end", "close_arrival", "hour").agg(F.count(F.lit(1)).alias("own"))
    return ranks.join(small_side(earlier), "hour").select("family", "day_end", "close_arrival", (F.col("earlier") + F.col("own")).alias("close_seq"))


def late_summary(classified: DataFrame) -> DataFrame:
    """Accepted and rejected readings per family and day."""
    late = F.col("is_late")
    return classified.groupBy("family", "day_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~late, F.lit(1))).alias("accepted"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.coalesce(F.sum(F.when(late, F.col("value"))), F.lit(0.0)).alias("late_value_sum"),
    )


def late_summary_by_site(classified: DataFrame, outages: DataFrame) -> DataFrame:
    """Late readings per site and day, and those that a gateway outage held back.

    A reading was held back if its minute lies in an outage of its site whose
    backlog was still being sent when it arrived.  Outages are gathered per
    site and calendar day, so each reading meets only the few of its own day.
    """
    days = F.explode(F.sequence(F.to_date("down_from"), F.to_date("down_until"))).alias("day")
    per_day = (
        outages.select("site_id", days, F.struct("down_from", "down_until", "drained").alias("outage"))
        .groupBy("site_id", "day")
        .agg(F.collect_list("outage").alias("outages"))
    )
    held = F.exists(
        "outages",
        lambda o: (o["down_from"] <= F.col("ts")) & (F.col("ts") < o["down_until"]) & (o["drained"] >= F.col("arrival")),
    )
    rows = classified.withColumn("day", F.to_date("ts")).join(small_side(per_day), ["site_id", "day"], "left")
    counts = rows.withColumn("held", F.coalesce(held, F.lit(False))).groupBy("site_id", "day_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("is_late").alias("late"),
        F.count_if("held").alias("held_back"),
        F.count_if(F.col("held") & F.col("is_late")).alias("late_held_back"),
    )
    share = (F.col("late") / F.col("readings")).alias("late_share")
    return counts.select("site_id", "day_end", "readings", "late", share, "held_back", "late_held_back")


def late_by_allowed_delay(readings: DataFrame, closing: DataFrame, longest_days: int = 14) -> DataFrame:
    """How many readings of each family would be late if days stayed open 0 to ``longest_days`` days.

    One pass over the readings counts all delays: ``closing`` (see
    ``closing_table``) tells when each day would have closed under each.
    """
    delays = range(longest_days + 1)
    closes = closing.select("family", "day_end", *[_close_position(d).alias(f"close_{d}") for d in delays])
    counts = (
        readings.select("family", day_end("ts").alias("day_end"), arrival_position().alias("position"))
        .join(small_side(closes), ["family", "day_end"])
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("readings"), *[F.count_if(F.col("position") > F.col(f"close_{d}")).alias(f"late_{d}") for d in delays])
    )
    by_delay = F.array(*[F.struct(F.lit(d).alias("delay_days"), F.col(f"late_{d}").alias("late")) for d in delays])
    return counts.select("family", "readings", F.inline(by_delay)).select(
        "family", "delay_days", "readings", "late", (F.col("late") / F.col("readings")).alias("late_share")
    )
