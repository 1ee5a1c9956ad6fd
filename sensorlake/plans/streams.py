"""Streaming jobs over a folder of input tables, run until the input is exhausted.

Each function replays the broker records of ``tables_dir`` as a file stream
with Structured Streaming, lets the continuous job write its tables under a
fresh folder of the session's checkpoint directory, and returns what the
stream wrote.  On a cluster the same classes run over a broker stream with
a processing-time trigger instead (see ``sensorlake.streaming``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import daily
from sensorlake.operators.aggregates import Median, Total, TrimmedMean, metrics_with
from sensorlake.session import ensure_session, work_dir
from sensorlake.sources import read_table, table_path
from sensorlake.streaming import windows
from sensorlake.streaming.compaction import CompactLog, compaction_report
from sensorlake.streaming.feed import FeedSender, feed_stream
from sensorlake.streaming.ingest import (
    LOG_SCHEMA,
    METRICS_SCHEMA,
    RAW_SCHEMA,
    SIDE_TABLES,
    IngestStream,
    StreamLayout,
    aggregated_output,
)
from sensorlake.streaming.sinks import topic_records
from sensorlake.streaming.sources import file_stream


OWN_AGGREGATES = {"temperature": TrimmedMean(), "energy": Median(), "water": Total(), "motion": Total()}


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    side_tables: Collection[str] = SIDE_TABLES,
    metrics: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamLayout:
    """Run the continuous job over the broker records of ``tables_dir`` to their end."""
    ensure_session(spark)
    layout = StreamLayout(f"{work_dir(spark)}/streams/{uuid.uuid4().hex}")
    job = IngestStream(read_table(spark, tables_dir, "meter_catalog"), layout, side_tables=side_tables, metrics=metrics)
    # A file stream takes patterns; this one matches the table's own path only.
    job.run(file_stream(spark, table_path(tables_dir, "wire_messages")[:-1] + "[t]"))
    return layout


def continuous_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics the continuous job emitted, each once, when its day closed."""
    return aggregated_output(spark, run_ingest(spark, tables_dir, side_tables=("late", "aggregated")))


def own_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous job with a trimmed mean of temperatures and the median of energy readings."""
    layout = run_ingest(spark, tables_dir, ("aggregated",), lambda accepted: metrics_with(accepted, OWN_AGGREGATES))
    return aggregated_output(spark, layout)


def compacted_log(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Files and rows per store and day, after compacting a log that was written in several batches."""
    ensure_session(spark)
    layout = StreamLayout(f"{work_dir(spark)}/streams/{uuid.uuid4().hex}")
    job = IngestStream(read_table(spark, tables_dir, "meter_catalog"), layout, longest_lag=dt.timedelta(hours=1))
    records = read_table(spark, tables_dir, "wire_messages").withColumn("_at", F.unix_micros("arrival"))
    cuts = records.approxQuantile("_at", [i / batches for i in range(1, batches)], 0.01)
    batch = sum(((F.col("_at") >= int(cut)).cast("int") for cut in cuts), F.lit(0))
    for number in range(batches):
        job.process(records.filter(batch == number).drop("_at"), number)
        if number == batches // 2:
            CompactLog(spark, layout).compact()
    job.finish(spark)
    log = CompactLog(spark, layout)
    log.compact()
    return compaction_report(spark.read.schema(LOG_SCHEMA).parquet(layout.log), log.rows())


def _families(spark: SparkSession, tables_dir: str) -> list[str]:
    # One query per family: the list is as long as the catalog's families.
    cat = read_table(spark, tables_dir, "meter_catalog")
    return sorted(r["family"] for r in cat.select("family").distinct().collect() if r["family"])


def _run_windows(spark: SparkSession, tables_dir: str, build, name: str) -> DataFrame:
    layout = run_ingest(spark, tables_dir, side_tables=())
    queries = {}
    for family in _families(spark, tables_dir):
        stream = build(windows.accepted_stream(spark, layout.raw, RAW_SCHEMA), family)
        queries[layout.table(f"{name}/{family}")] = (stream, layout.checkpoint(f"{name}_{family}"))
    windows.run_all_to_end(queries)
    outputs = [spark.read.schema(METRICS_SCHEMA).parquet(path) for path in queries]
    result = outputs[0]
    for more in outputs[1:]:
        result = result.unionByName(more)
    return result


def native_daily_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means, sums and motion counts from native one-day windows, per closed day."""
    return daily.drop_warmup(_run_windows(spark, tables_dir, windows.daily_window, "daily_windows"))


def _after_start(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("day_end") > F.lit(daily.DEFAULT_START).cast("timestamp"))


def native_counter_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter differences from native two-day sliding windows, per closed day."""
    return _after_start(_run_windows(spark, tables_dir, windows.counter_diff_window, "diff_windows"))


def native_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmetered residuals from a second daily window over sums and differences."""
    return _after_start(_run_windows(spark, tables_dir, windows.residual_window, "residual_windows"))


def _feed_rows(spark: SparkSession, tables_dir: str, layout: StreamLayout) -> DataFrame:
    routes, catalog = read_table(spark, tables_dir, "feed_routes"), read_table(spark, tables_dir, "meter_catalog")
    return feed_stream(spark, layout.log, LOG_SCHEMA, routes, catalog)


def continuous_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every stored row each feed carries, delivered by following arrival."""
    layout = run_ingest(spark, tables_dir)
    path = layout.table("feeds")
    windows.run_to_end(_feed_rows(spark, tables_dir, layout), path, layout.checkpoint("feeds"))
    return spark.read.schema(
        "route string, row_key string, version bigint, measurement string, ts timestamp, value double"
    ).parquet(path)


def continuous_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same deliveries as the JSON messages that dashboard clients receive, in one folder of texts per route."""
    layout = run_ingest(spark, tables_dir)
    sender = FeedSender(layout, read_table(spark, tables_dir, "feed_routes"), read_table(spark, tables_dir, "meter_catalog"))
    for query in sender.launch(spark, keep_looking=False):
        query.awaitTermination()
    return sender.sent(spark)


def published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows as keyless text records of the topics raw, aggregated and late, in one folder per topic."""
    layout = run_ingest(spark, tables_dir)
    path = layout.table("published")
    windows.run_to_end(topic_records(spark, layout), path, layout.checkpoint("published"), "out_topic")
    sent = spark.read.schema("out_key string, out_line string, name string, ts timestamp, value double, out_topic string").parquet(path)
    return sent.select("out_topic", "out_key", "out_line", "name", "ts", "value")
