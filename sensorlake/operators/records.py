"""Broker records: identity, arrival order and the global arrival rank.

A record is identified by ``(topic, partition_id, record_offset)``; a record
delivered twice arrives as two identical rows.  Arrival order is by
``arrival``, then ``partition_id``, then ``record_offset`` (``topic`` breaks
the remaining ties so the order is total).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import stage_table

RECORD_KEY = ["topic", "partition_id", "record_offset"]
ARRIVAL_ORDER = ["arrival", "partition_id", "record_offset", "topic"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Redelivered copies are identical rows.  They are rare, so rows are dealt out by
    their record and sorted, which brings copies together: merging them by hashing
    would keep every row in memory twice, and what is computed from a merged row
    would be computed anew for each use.
    """
    # The offset comes first, as it alone tells most rows apart.
    columns = ["record_offset", *[c for c in df.columns if c != "record_offset"]]
    copies = Window.partitionBy(*columns).orderBy("record_offset")
    # A row is the first of its copies if none comes before it.  Asking for that, unlike for
    # the row with number 1, goes through the sorted rows only once.
    marked = df.repartition(*RECORD_KEY).withColumn("_copy", F.lag(F.lit(True)).over(copies))
    return marked.filter(F.col("_copy").isNull()).drop("_copy")


# Row numbers within a task take the lower bits of Spark's increasing ids.
ROW_BITS = 33


def with_arrival_seq(records: DataFrame) -> DataFrame:
    """Add ``seq``: the 1-based rank of each record in arrival order.

    Records are dealt to tasks by ranges of their arrival order, sorted there
    and written once with their row number; the rows of earlier ranges are then
    added to it.  Ranges split evenly whatever the arrival times, so records that
    all arrived at once are spread like any others.  Input rows must already be
    distinct records.
    """
    in_order = records.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    placed = stage_table(in_order.withColumn("_place", F.monotonically_increasing_id()), "arrivals")
    task = F.shiftright("_place", ROW_BITS)
    row = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # One row per task that wrote records.
    tasks = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(before), "_task")
        .withColumn("seq", F.col("_before") + row + 1)
        .drop("_task", "_place", "_before")
    )


# Largest record offset the packed arrival position can hold.
MAX_PACKED_OFFSET = 10**15


def arrival_position() -> Column:
    """Arrival order packed into one ``decimal(38,0)``.

    Digits hold the arrival in epoch milliseconds (broker timestamps are
    milliseconds), then ``partition_id`` in ten digits, then
    ``record_offset`` in fifteen.  Comparing two positions compares
    ``(arrival, partition_id, record_offset)``; unlike a struct, min and max
    of a decimal run in Spark's hash aggregate.  An offset outside the
    packed range fails the job rather than misorder records.
    """
    packed = F.expr(
        "CAST(unix_millis(arrival) AS DECIMAL(38,0)) * CAST(1e25 AS DECIMAL(38,0))"
        " + CAST(partition_id AS DECIMAL(38,0)) * CAST(1e15 AS DECIMAL(38,0))"
        " + CAST(record_offset AS DECIMAL(38,0))"
    ).cast("decimal(38,0)")
    in_range = (
        (F.col("record_offset") >= 0)
        & (F.col("record_offset") < F.lit(MAX_PACKED_OFFSET))
        & (F.col("partition_id") >= 0)
    )
    return F.when(in_range, packed).otherwise(
        F.raise_error(F.lit("record_offset or partition_id outside the packed arrival range"))
    )


def position_arrival(position: Column) -> Column:
    """The arrival of the record at a packed position."""
    millis = F.floor(position / F.expr("CAST(1e25 AS DECIMAL(26,0))"))
    return F.timestamp_millis(millis.cast("long"))
