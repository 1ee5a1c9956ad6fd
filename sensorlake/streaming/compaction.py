"""Few large files in place of the many small ones that the continuous job leaves behind.

The job adds files to its stored log with every batch, and streams follow them.
So the log itself stays as it is; its rows are gathered beside it, in one or few
files per store and day, and readers of the whole log take these and only the
newest batches from the log.  Batches that were compacted can be deleted once all streams
have passed them and no reader is left that started before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.published import PartedTable, numbered_folders
from sensorlake.streaming.ingest import LOG_SCHEMA, StreamLayout

ROWS_SCHEMA = LOG_SCHEMA.removesuffix(", batch_id bigint")


def part() -> Column:
    """Rows are gathered by store and day."""
    return F.concat_ws("_", "store", "day").alias("part")


class CompactLog:
    """The stored log of a continuous job, with its older batches in few files."""

    def __init__(self, spark: SparkSession, layout: StreamLayout):
        self.spark, self.layout = spark, layout
        self.table = PartedTable(spark, layout.table("compacted"), ROWS_SCHEMA)

    def _newer(self) -> tuple[DataFrame | None, int]:
        """Rows of the batches that were not compacted yet, and the last of these batches."""
        done = self.table.read("upto", "batch_id bigint", self.table.numbers()[-1:]).first()
        batches = [n for n in numbered_folders(self.spark, self.layout.log, "batch_id") if done is None or n > done.batch_id]
        if not batches:
            return None, -1
        reader = self.spark.read.schema(LOG_SCHEMA).option("basePath", self.layout.log)
        return reader.parquet(*[f"{self.layout.log}/batch_id={n}" for n in batches]).drop("batch_id"), batches[-1]

    def rows(self) -> DataFrame:
        """Every row of the log once: from the compacted files, and from the log for newer batches."""
        newer, _ = self._newer()
        return self.table.rows() if newer is None else self.table.rows().unionByName(newer)

    def compact(self) -> None:
        """Take in the batches since the last time; only stores and days with new rows are written anew.

        The new files and the last batch they hold appear together, so a run that stops
        midway changes nothing.
        """
        newer, last = self._newer()
        if newer is None:
            return
        # One row per store and day, whatever the number of rows.
        touched = [row.part for row in newer.select(part()).distinct().collect()]
        rows = self.table.rows(touched).unionByName(newer).withColumn("part", part())
        self.table.replace(rows, touched, {"upto": (self.spark.createDataFrame([(last,)], "batch_id bigint"), [])})


def files_by_day(rows: DataFrame) -> DataFrame:
    """How many data files hold the rows of each store and day."""
    return rows.groupBy("store", "day").agg(F.count_distinct("_metadata.file_path").alias("files"))


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, keys and values of each store and day after compaction, and its files before and after."""
    rows = after.groupBy("store", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("row_key").alias("row_keys"), F.sum("value").alias("value_sum")
    )
    files = [files_by_day(table).withColumnRenamed("files", name) for table, name in ((before, "files_before"), (after, "files_after"))]
    return rows.join(files[0], ["store", "day"]).join(files[1], ["store", "day"])
