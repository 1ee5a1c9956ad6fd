"""The continuous job: parse, quarantine, flag late rows, and emit each closed day.

Partitions of a broker are not read at the same pace, so a micro-batch can
hold readings that arrived hours after others still to come.  Whether a
reading is late depends on what arrived before it, so readings are held until
every partition has been read past their arrival.  Each micro-batch:

1. drops the records that were read before, however long ago, by the
   intervals of offsets read from each partition;
2. parses the others and writes them once, as the records of the step: unusable
   lines are set aside from there, and its readings are held there;
3. releases the held readings that arrived before the point that all
   partitions have passed: they are flagged late by what arrived before them,
   and written to the raw and late tables;
4. computes the days that closed from their accepted raw rows (and those of
   the day before, for meter differences) and writes them to the aggregated
   table, once.

``finish`` releases what is still held when the input has ended.

The job's work is numbered in steps: batch ``n`` is step ``2n``, and finishing
after it is the next one.  Every table gets a step's rows at once and only once,
and each step reads only the state that earlier steps saved, so a batch
replayed after a failure writes what was still missing and nothing else.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import day_end, minute_key
from sensorlake.operators import daily, lateness, offsets
from sensorlake.operators.parse import QUARANTINED, parse_lines, quarantined, usable
from sensorlake.operators.records import ARRIVAL_ORDER, RECORD_KEY
from sensorlake.operators.routing import with_catalog
from sensorlake.operators.storage import AGGREGATED, LATE, LATE_TABLE_FAMILIES, RAW
from sensorlake.plans.readings import READING_COLUMNS
from sensorlake.session import small_side
from sensorlake.sources.published import exists, publish, staging_folder

RAW_COLUMNS = [
    "row_key",
    "sensor",
    "ts",
    "value",
    "is_late",
    "topic",
    "partition_id",
    "record_offset",
    "arrival",
    "family",
    "kind",
    "parent",
    "day_end",
]


# Schema of the raw table the continuous job writes, partition columns last.
RAW_SCHEMA = (
    "row_key string, sensor string, ts timestamp, value double, is_late boolean, topic string, "
    "partition_id int, record_offset bigint, arrival timestamp, family string, kind string, "
    "parent string, day_end timestamp, day date, batch_id bigint"
)
LOG_SCHEMA = (
    "store string, row_key string, sensor string, ts timestamp, value double, version bigint, "
    "arrival timestamp, day date, batch_id bigint"
)
# Every record of a step; those of uncatalogued sensors have no family, and only lines set aside are kept as text.
HELD_SCHEMA = (
    "topic string, partition_id int, record_offset bigint, arrival timestamp, sensor string, ts timestamp, "
    "value double, error string, family string, kind string, parent string, msg_key string, line string, batch_id bigint"
)
PROGRESS_SCHEMA = "family string, max_ts timestamp"
# Up to which arrival readings were released, the first arrival of all (both in microseconds), and the first
# step with readings still held.
RELEASED_SCHEMA = "until bigint, oldest bigint, held_from bigint"
METRICS_SCHEMA = "metric string, sensor string, label string, day_end timestamp, value double"


# Tables the job writes besides the raw and quarantine tables.
LOG, COUNTS = "log", "counts"
SIDE_TABLES = (LATE, AGGREGATED, LOG, COUNTS)


class StreamLayout:
    """Folders of the continuous job's tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def raw(self) -> str:
        return self.table("raw")

    @property
    def late(self) -> str:
        return self.table("late")

    @property
    def aggregated(self) -> str:
        return self.table("aggregated")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")

    @property
    def counts(self) -> str:
        return self.table("counts")

    @property
    def log(self) -> str:
        return self.table("log")

    @property
    def progress(self) -> str:
        return self.table("progress")

    @property
    def held(self) -> str:
        return self.table("held")

    @property
    def offsets(self) -> str:
        return self.table("offsets")

    @property
    def released(self) -> str:
        return self.table("released")

    def checkpoint(self, name: str) -> str:
        return self.table(f"_checkpoints/{name}")


HELD_COLUMNS = [*READING_COLUMNS, "family", "kind", "parent"]


def _in_late_table() -> Column:
    """Late readings that have a table of their own: those of energy and water sub-meters."""
    return F.col("is_late") & (F.col("kind") == "interval") & F.col("family").isin(LATE_TABLE_FAMILIES)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str], file_format: str = "parquet") -> None:
    """Publish one batch's rows as partition ``batch_id`` of a table, all at once."""
    write_batch_parts(df.sparkSession, {"": df}, path, batch_id, partitions, file_format)


def write_batch_parts(
    spark: SparkSession, parts: Mapping[str, DataFrame], path: str, batch_id: int, partitions: list[str], file_format: str = "parquet"
) -> None:
    """Publish one batch's rows, each part in its own folder of partition ``batch_id``, all at once.

    The rows are written beside the tables and moved in with one rename, so
    streams over the table see whole batches.  A batch that was published
    before a failure is left as it is: its replay has the same rows, and new
    files would be read a second time.
    """
    published = f"{path}/batch_id={batch_id}"
    if not exists(spark, published):
        staged = staging_folder(path)
        for folder, df in parts.items():
            df.write.format(file_format).partitionBy(*partitions).save(f"{staged}/{folder}".rstrip("/"))
        publish(spark, staged, published)


class IngestStream:
    """Continuous daily job over a stream of broker records.

    ``longest_lag`` is how far apart in arrival the job lets partitions be.
    One that falls back further is taken to be idle, and its readings are then
    judged when they come.  For as long after the first arrival, nothing is
    released, since partitions may still show up.  ``side_tables`` names the tables to
    write besides the raw and quarantine tables; the log and the counts need the
    aggregated table.  ``metrics`` turns the accepted readings of some days into their
    metrics, if other ones than the standard are wanted (see ``aggregates``).
    """

    def __init__(
        self,
        catalog: DataFrame,
        layout: StreamLayout,
        start: str = daily.DEFAULT_START,
        delay_days: int = lateness.DEFAULT_DELAY_DAYS,
        longest_lag: dt.timedelta = dt.timedelta(days=1),
        side_tables: Collection[str] = SIDE_TABLES,
        metrics: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.catalog = catalog
        self.layout = layout
        self.start = start
        self.delay_days = delay_days
        self.longest_lag = longest_lag
        self.side_tables = side_tables
        self.metrics = metrics

    # State saved by earlier steps --------------------------------------------

    def _saved(self, spark: SparkSession, path: str, schema: str, step: int) -> DataFrame:
        """What the last step before ``step`` saved; only that step's folder is read."""
        for earlier in (step - 1, step - 2):
            if exists(spark, f"{path}/batch_id={earlier}"):
                return spark.read.schema(schema).parquet(f"{path}/batch_id={earlier}")
        return spark.createDataFrame([], schema)

    def _written(self, spark: SparkSession, path: str, schema: str, step: int) -> DataFrame:
        """The rows that a step wrote to a table."""
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id={step}")

    def _accepted_log(self, spark: SparkSession, days: list, step: int) -> DataFrame:
        return (
            spark.read.schema(RAW_SCHEMA)
            .parquet(self.layout.raw)
            .filter(F.col("day").isin(days) & (F.col("batch_id") <= step) & ~F.col("is_late"))
        )

    # One micro-batch --------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of records, and release the readings that all partitions have passed."""
        spark, step = batch.sparkSession, 2 * batch_id
        read_before = self._saved(spark, self.layout.offsets, offsets.INTERVALS_SCHEMA, step)
        parsed = with_catalog(parse_lines(offsets.unread_records(batch, read_before)), self.catalog, "left")
        aside = [F.when(F.col("error").isin(QUARANTINED), F.col(c)).alias(c) for c in ("msg_key", "line")]
        # Parsed and written once: the quarantine, the held readings and the offsets all need it.
        write_batch(parsed.select(*HELD_COLUMNS, *aside), self.layout.held, step, [])
        records = self._written(spark, self.layout.held, HELD_SCHEMA, step)
        bad = quarantined(records).select(*RECORD_KEY, "arrival", "msg_key", "line", "error")
        write_batch(bad, self.layout.quarantine, step, [])
        intervals = read_before.unionByName(offsets.read_intervals(records))
        write_batch(offsets.join_intervals(intervals).coalesce(1), self.layout.offsets, step, [])
        self._release(spark, step, ended=False)

    def finish(self, spark: SparkSession) -> None:
        """Release the readings still held, after the last batch of an input that has ended."""
        if exists(spark, self.layout.released):
            steps = spark.read.schema(RELEASED_SCHEMA + ", batch_id bigint").parquet(self.layout.released)
            last = steps.agg(F.max("batch_id")).first()[0]
            if last % 2 == 0:
                self._release(spark, last + 1, ended=True)

    def _release(self, spark: SparkSession, step: int, ended: bool) -> None:
        """Flag and store the held readings that arrived before all partitions' progress, or all once the input has ended."""
        before = self._saved(spark, self.layout.released, RELEASED_SCHEMA, step).first() or Row(until=None, oldest=None, held_from=0)
        folders = [f"{self.layout.held}/batch_id={s}" for s in range(before.held_from, step + 1, 2)]
        records = spark.read.schema(HELD_SCHEMA).option("basePath", self.layout.held).parquet(*folders)
        held = usable(records).filter(F.col("family").isNotNull())
        arrived = F.unix_micros("arrival")
        # Readings of earlier steps that arrived before the last release went out with it.
        waiting = held if before.until is None else held.filter((F.col("batch_id") == step) | (arrived >= before.until))

        partitions = spark.read.schema(offsets.INTERVALS_SCHEMA).parquet(f"{self.layout.offsets}/batch_id={step - step % 2}")
        newest = offsets.newest_arrivals(partitions)
        oldest = before.oldest if before.oldest is not None or not newest else held.agg(F.min(arrived)).first()[0]
        until = offsets.read_until(newest, oldest, before.until, self.longest_lag)
        held_from = before.held_from
        if ended:
            self._store(spark, waiting, step)
            until, held_from = max(newest, default=until), step + 1
        elif until is None:
            write_batch(self._saved(spark, self.layout.progress, PROGRESS_SCHEMA, step), self.layout.progress, step, [])
        else:
            self._store(spark, waiting.filter(arrived < until), step)
            left = waiting.filter(arrived >= until).agg(F.min("batch_id")).first()[0]
            held_from = step + 2 if left is None else left
        released = spark.createDataFrame([(until, oldest, held_from)], RELEASED_SCHEMA)
        write_batch(released.coalesce(1), self.layout.released, step, [])

    def _store(self, spark: SparkSession, readings: DataFrame, step: int) -> None:
        """Flag readings, which follow all stored ones in arrival, and write them and the days they close."""
        closing = lateness.closing_table(readings, self.delay_days).persist()
        prior = self._saved(spark, self.layout.progress, PROGRESS_SCHEMA, step).withColumnRenamed("max_ts", "prior_max_ts")
        open_until = F.expr(f"INTERVAL {self.delay_days} DAYS 1 MINUTES")
        classified = (
            lateness.classify_late(readings, small_side(closing))
            .join(small_side(prior), "family", "left")
            .withColumn(
                "is_late",
                F.col("is_late") | F.coalesce(F.col("prior_max_ts") >= F.col("day_end") + open_until, F.lit(False)),
            )
            .withColumn("row_key", minute_key(F.col("ts"), F.col("sensor")))
            .select(*RAW_COLUMNS, F.to_date("day_end").alias("day"))
        )
        try:
            write_batch(classified, self.layout.raw, step, ["day"])
            # What follows reads the few columns it needs from the rows as written.
            classified = self._written(spark, self.layout.raw, RAW_SCHEMA, step).drop("batch_id")
            if LATE in self.side_tables:
                write_batch(classified.filter(_in_late_table()), self.layout.late, step, ["day"])
            progress = (
                closing.groupBy("family")
                .agg(F.max("max_ts").alias("batch_max_ts"))
                .join(prior, "family", "full")
                .select("family", F.greatest("batch_max_ts", "prior_max_ts").alias("max_ts"), "prior_max_ts")
            )
            if AGGREGATED in self.side_tables:
                metrics = self._emit_closed(spark, self._closing_days(progress, classified), step)
                if LOG in self.side_tables:
                    self._write_log(spark, classified, metrics, step)
                if COUNTS in self.side_tables:
                    self._write_counts(classified, metrics, step)
            write_batch(progress.select("family", "max_ts").coalesce(1), self.layout.progress, step, [])
        finally:
            closing.unpersist()

    def _write_counts(self, classified: DataFrame, metrics: DataFrame, batch_id: int) -> None:
        """Records this batch stored per table; summed over batches they are the running counts."""
        readings = classified.agg(
            F.count(F.lit(1)).alias(RAW), F.count_if(_in_late_table()).alias(LATE)
        ).select(F.expr(f"stack(2, '{RAW}', {RAW}, '{LATE}', {LATE}) AS (store, records)"))
        closed = metrics.agg(F.count(F.lit(1)).alias("records")).select(F.lit(AGGREGATED).alias("store"), "records")
        write_batch(readings.unionByName(closed), self.layout.counts, batch_id, [])

    def _closing_days(self, progress: DataFrame, classified: DataFrame) -> DataFrame:
        """Days each family closes in this batch: ``family``, ``day_end``.

        Day ``D`` is closed once the family has seen ``D + delay + 1 minute``.
        A day closing now either has readings in this batch, or had them in
        an earlier batch and was still open: such days lie right behind the
        earlier progress (at most ``delay + 2`` of them), so candidates never
        span more than the days that actually have readings.
        """
        shift = F.expr(f"INTERVAL {self.delay_days} DAYS 1 MINUTES")
        one_day = F.expr("INTERVAL 1 DAY")
        still_open = (
            progress.filter(F.col("prior_max_ts").isNotNull())
            .select(
                "family",
                F.explode(
                    F.sequence(
                        F.date_trunc("day", F.col("prior_max_ts") - shift) + one_day,
                        day_end(F.col("prior_max_ts")),
                        one_day,
                    )
                ).alias("day_end"),
            )
        )
        candidates = classified.select("family", "day_end").unionByName(still_open).distinct()
        return candidates.join(progress, "family").filter(
            lateness.is_day_closed("day_end", "max_ts", self.delay_days)
            & ~F.coalesce(lateness.is_day_closed("day_end", "prior_max_ts", self.delay_days), F.lit(False))
        ).select("family", "day_end")

    def _emit_closed(self, spark: SparkSession, closing_days: DataFrame, batch_id: int) -> DataFrame:
        """Write the metrics of the days that closed in this batch, and return them as written."""
        closing_days = closing_days.select("family", "day_end").persist()
        try:
            # Readings of a closing day may have come in any earlier batch; the
            # day before is read too, for meter differences.
            days = [
                r["day"]
                for r in closing_days.select(F.to_date("day_end").alias("day"))
                .unionByName(closing_days.select(F.to_date(F.col("day_end") - F.expr("INTERVAL 1 DAY")).alias("day")))
                .distinct()
                .collect()
            ]
            if days:
                accepted = self._accepted_log(spark, days, batch_id).select(*RAW_COLUMNS)
                # One row per sensor and day: kept for the metric branches to share.
                stats = (self.metrics or daily.daily_stats)(accepted).persist()
                metrics = daily.drop_warmup(stats if self.metrics else daily.all_metrics(stats), self.start)
                sensor_family = small_side(self.catalog.select("sensor", "family"))
                metrics = (
                    metrics.join(sensor_family, "sensor")
                    .join(small_side(closing_days), ["family", "day_end"], "left_semi")
                    .select(*daily.METRIC_COLUMNS)
                )
            else:
                metrics = spark.createDataFrame([], METRICS_SCHEMA)
            write_batch(metrics, self.layout.aggregated, batch_id, [])
            if days:
                stats.unpersist()
        finally:
            closing_days.unpersist()
        if not exists(spark, self.layout.aggregated):
            return spark.createDataFrame([], METRICS_SCHEMA)
        written = spark.read.schema(METRICS_SCHEMA + ", batch_id bigint").parquet(self.layout.aggregated)
        return written.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def _write_log(self, spark: SparkSession, classified: DataFrame, metrics: DataFrame, batch_id: int) -> None:
        """Append this batch's rows to the versioned stored log.

        A row key written again is a new version: earlier versions are
        counted from the log partitions of the same days written by earlier
        batches, and this batch's rows follow them in arrival order.
        """
        parts = {}
        for store, rows in ((RAW, classified), (LATE, classified.filter(_in_late_table()))):
            rows = rows.select("sensor", "ts", "value", *ARRIVAL_ORDER, F.to_date("ts").alias("day"))
            # A key is a minute and a sensor.  Rows are put in order by these, as minutes are quick to compare.
            rows = rows.withColumn("version", F.row_number().over(Window.partitionBy("ts", "sensor").orderBy(*ARRIVAL_ORDER)).cast("long"))
            if exists(spark, self.layout.log):
                days = [r["day"] for r in rows.select("day").distinct().collect()]
                earlier = (
                    spark.read.schema(LOG_SCHEMA)
                    .parquet(self.layout.log)
                    .filter((F.col("store") == store) & F.col("day").isin(days) & (F.col("batch_id") < batch_id))
                    .groupBy("ts", "sensor")
                    .agg(F.max("version").alias("prior"))
                )
                rows = rows.join(earlier, ["ts", "sensor"], "left").withColumn("version", F.col("version") + F.coalesce("prior", F.lit(0)))
            row_key = minute_key(F.col("ts"), F.col("sensor")).alias("row_key")
            parts[f"store={store}"] = rows.select(row_key, "sensor", "ts", "value", "version", "arrival", "day")
        batch_arrival = classified.agg(F.max("arrival")).first()[0]
        closed = metrics.select(
            minute_key(F.col("day_end"), F.col("label")).alias("row_key"),
            F.col("label").alias("sensor"),
            F.col("day_end").alias("ts"),
            "value",
            F.lit(1).cast("long").alias("version"),
            F.lit(batch_arrival).cast("timestamp").alias("arrival"),
            F.to_date("day_end").alias("day"),
        )
        write_batch_parts(spark, parts | {f"store={AGGREGATED}": closed}, self.layout.log, batch_id, ["day"])

    # Running the stream -----------------------------------------------------------------

    def launch(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the job over a stream of broker records (see ``sources``)."""
        writer = (
            records.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.layout.checkpoint("ingest"))
            .queryName(f"ingest_{os.path.basename(self.layout.root)}")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run(self, records: DataFrame) -> None:
        """Run the job over a stream until its input is exhausted, and finish it."""
        self.launch(records).awaitTermination()
        self.finish(records.sparkSession)


def stored_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Records stored per table so far: the sum of the per-batch counts."""
    counts = spark.read.schema("store string, records bigint, batch_id bigint").parquet(layout.counts)
    return counts.groupBy("store").agg(F.sum("records").alias("records"))


def aggregated_output(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Everything the continuous job has written to the aggregated table."""
    if not exists(spark, layout.aggregated):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA + ", batch_id bigint").parquet(layout.aggregated).select(
        *daily.METRIC_COLUMNS
    )
