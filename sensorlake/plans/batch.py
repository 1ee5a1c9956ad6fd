"""The batch job's outputs written as tables.

``write_outputs`` runs the daily job over one input folder and writes every
table it produces under ``out_dir``: readings and metrics partitioned by
day, feeds by route, routed records by family topic.  Each table is written
in overwrite mode into its own folder, so rerunning the job replaces its
previous output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import cells, feeds, routing, storage
from sensorlake.operators.parse import encode_line
from sensorlake.plans import jobs
from sensorlake.sources import read_table


def _write(df: DataFrame, path: str, *partitions: str, text: bool = False) -> None:
    writer = df.write.mode("overwrite")
    if partitions:
        writer = writer.partitionBy(*partitions)
    if text:
        writer.text(path)
    else:
        writer.parquet(path)


def write_outputs(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> None:
    """Write raw, late, aggregated, quarantine and versioned tables, feeds and exports.

    Each table gets a partition ``run=run_id``.  Runs on other input keep what
    earlier ones wrote, and repeating a run replaces only its own partition.
    """
    out = out_dir.rstrip("/")
    job = jobs.readings_job(spark, tables_dir)
    raw = storage.raw_rows(job.classified)
    late = storage.late_rows(job.classified)
    closed = job.report_closed()
    aggregated = storage.aggregated_rows(closed)

    _write(storage.with_day(raw), f"{out}/raw/run={run_id}", "day")
    _write(storage.with_day(late), f"{out}/late/run={run_id}", "day")
    _write(storage.with_day(aggregated, "day_end"), f"{out}/aggregated/run={run_id}", "day")
    _write(job.quarantine.select(*jobs.KEY, "arrival", "msg_key", "line", "error"), f"{out}/quarantine/run={run_id}")
    storage.write_log(storage.versioned_log(raw, aggregated, late), f"{out}/log/run={run_id}", mode="overwrite")
    _write(storage.with_day(storage.latest_versions(raw)), f"{out}/raw_latest/run={run_id}", "day")
    _write(storage.with_day(storage.newest_versions(raw)), f"{out}/raw_snapshot/run={run_id}", "day")

    routed = routing.route_by_family(job.readings, job.catalog)
    _write(routed.select("out_topic", "out_key", "out_value"), f"{out}/routed/run={run_id}", "out_topic")
    metric_lines = job.report().select(encode_line(F.col("label"), F.col("day_end"), F.col("value")).alias("value"))
    _write(metric_lines, f"{out}/aggregated_topic/run={run_id}", text=True)

    stored = feeds.stored_tables(storage.latest_versions(raw), aggregated, storage.latest_versions(late))
    feed_rows = feeds.route_feeds(stored, read_table(spark, tables_dir, "feed_routes"), job.catalog)
    feeds.write_feed_json(feeds.feed_messages_json(feed_rows), f"{out}/feeds/run={run_id}")


def import_cells(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Import the older store's cell export as a table partitioned by store."""
    rows = cells.cells_to_rows(read_table(spark, tables_dir, "store_cells"))
    _write(rows, f"{out_dir.rstrip('/')}/imported", "store")


def merge_stores(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the older store's versions and the new ones as one table partitioned by store."""
    _write(jobs.merged_store(spark, tables_dir), f"{out_dir.rstrip('/')}/merged", "store")
