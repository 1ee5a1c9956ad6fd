"""Which records of each broker partition were read, as intervals of their offsets.

A partition numbers its records in order, so the offsets read so far are few
intervals however many records there are: one, plus one for each gap.  That is
all that has to be kept to recognise a record that is delivered again, and to
tell how far every partition has been read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.records import distinct_records
from sensorlake.session import small_side, work_dir

PARTITION = ["topic", "partition_id"]
INTERVALS_SCHEMA = "topic string, partition_id int, first_offset bigint, last_offset bigint, newest timestamp"
INTERVAL_COLUMNS = [*PARTITION, "first_offset", "last_offset", "newest"]
# Offsets of a partition that are looked at together; a large partition is spread over tasks.
BLOCK_OFFSETS = 10_000


def _joined(rows: DataFrame, keys: list[str], run: Column) -> DataFrame:
    merged = rows.groupBy(*keys, run.alias("_run")).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.max("newest").alias("newest")
    )
    return merged.select(INTERVAL_COLUMNS)


def join_intervals(intervals: DataFrame) -> DataFrame:
    """Join intervals of a partition that touch or overlap; ``newest`` is their latest arrival."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = intervals.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(upto))
    return _joined(rows, PARTITION, F.col("_run"))


def read_intervals(records: DataFrame) -> DataFrame:
    """The intervals of offsets that distinct records cover.

    A block with as many records as offsets from its first to its last has no
    gap, which counting tells.  Only the records of the others are put in order.
    """
    offset, block = F.col("record_offset"), [*PARTITION, "_block"]
    rows = records.select(
        *PARTITION,
        F.floor(offset / BLOCK_OFFSETS).alias("_block"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.col("arrival").alias("newest"),
    )
    ends = [F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.max("newest").alias("newest")]
    work_dir(records.sparkSession)
    blocks = rows.groupBy(*block).agg(*ends, F.count(F.lit(1)).alias("_records")).checkpoint()
    whole = F.col("_records") == F.col("last_offset") - F.col("first_offset") + 1
    intervals, broken = blocks.filter(whole).select(INTERVAL_COLUMNS), blocks.filter(~whole).select(*block)
    if broken.isEmpty():
        return join_intervals(intervals)
    # Offsets without a gap between them differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("first_offset"))
    ranked = rows.join(small_side(broken), block, "left_semi").withColumn("_rank", rank)
    return join_intervals(intervals.unionByName(_joined(ranked, block, F.col("first_offset") - F.col("_rank"))))


def unread_records(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row of each record whose offset lies in none of the intervals read before."""
    records, seen = distinct_records(records).alias("r"), small_side(intervals).alias("s")
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in PARTITION]
    inside = F.col("r.record_offset").between(F.col("s.first_offset"), F.col("s.last_offset"))
    return records.join(seen, [*same, inside], "left_anti")


def newest_arrivals(intervals: DataFrame) -> list[int]:
    """Arrival of the newest record read from each partition, in microseconds."""
    newest = F.unix_micros(F.max("newest")).alias("newest")
    return [row.newest for row in intervals.groupBy(*PARTITION).agg(newest).collect()]


def read_until(newest: list[int], oldest: int | None, before: int | None, longest_lag: dt.timedelta) -> int | None:
    """Up to which arrival all partitions were read, or null while that cannot be told.

    Records of a partition arrive in the order of their offsets, so one that
    was read up to some arrival (see ``newest_arrivals``) has no earlier record
    left.  A partition more than ``longest_lag`` behind the newest record of all is
    idle and holds nothing back.  For as long after the ``oldest`` arrival,
    partitions may still show up.  The result never falls behind ``before``.
    """
    lag = longest_lag // dt.timedelta(microseconds=1)
    if oldest is None or not newest or max(newest) < oldest + lag:
        return before
    until = min(n for n in newest if n >= max(newest) - lag)
    return until if before is None else max(until, before)
