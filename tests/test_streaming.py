"""The continuous job equals the batch job, however the input is cut and restarted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import catalog
from sensorlake.operators import daily
from sensorlake.plans.readings import ReadingsJob
from sensorlake.sources import WIRE_MESSAGES_SCHEMA
from sensorlake.streaming import windows
from sensorlake.operators import storage
from sensorlake.streaming.ingest import RAW_SCHEMA, IngestStream, StreamLayout, aggregated_output, stored_counts
from sensorlake.streaming.sources import file_stream
from test_lateness import MIXED, MIXED_LINES, WATER, WATER_LINES

CATALOG = WATER + MIXED

# Made-up dirty lines mixed into the clean ones: a bad time, a missing
# field, a non-numeric value, an unknown sensor and a null line.
DIRTY = ["W1 | 2020-01-02 25:00 | 1", "TH1 | 2020-01-02 00:15", "HVAC1 | 2020-01-02 00:30 | n/a", "ZZ9 | 2020-01-02 00:30 | 4", None]


def _records(spark):
    lines = []
    for i, text in enumerate(WATER_LINES):
        lines.append(text)
        if i < len(MIXED_LINES):
            lines.append(MIXED_LINES[i])
        if i < len(DIRTY):
            lines.append(DIRTY[i])
    base = dt.datetime(2020, 1, 1)
    rows = [("water", i % 3, i, base + dt.timedelta(seconds=i), None, text) for i, text in enumerate(lines)]
    # A redelivered record: an identical copy of record 4.
    rows.append(rows[4])
    return rows


def _write_files(spark, rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // parts)
    for p in range(parts):
        chunk = rows[p * size : (p + 1) * size]
        spark.createDataFrame(chunk, WIRE_MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
        # File streams take files in order of modification time.
        stamp = 1_600_000_000 + p * 10
        for root, _, files in os.walk(f"{folder}/part-{p:03d}"):
            for name in files:
                os.utime(os.path.join(root, name), (stamp, stamp))


def _as_set(df):
    return {(r["label"], r["day_end"], round(r["value"], 9)) for r in df.collect()}


def _expected(spark, rows):
    job = ReadingsJob(spark.createDataFrame(rows, WIRE_MESSAGES_SCHEMA), catalog(spark, CATALOG))
    return job


def test_stream_in_batches_equals_batch_job(spark, tmp_path):
    rows = _records(spark)
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 4)
    layout = StreamLayout(str(tmp_path / "out"))
    job = IngestStream(catalog(spark, CATALOG), layout)
    job.run(file_stream(spark, f"{source}/*", files_per_batch=1))
    expected = _expected(spark, rows)
    assert _as_set(aggregated_output(spark, layout)) == _as_set(expected.report_closed())
    raw = spark.read.parquet(layout.raw)
    assert raw.count() == expected.classified.count()
    assert raw.filter("is_late").count() == expected.classified.filter("is_late").count()
    quarantine = spark.read.parquet(layout.quarantine)
    assert quarantine.count() == expected.quarantine.count()
    counts = {r["store"]: r["records"] for r in stored_counts(spark, layout).collect()}
    assert counts == {
        "raw": expected.classified.count(),
        "late": storage.late_rows(expected.classified).count(),
        "aggregated": expected.report_closed().count(),
    }


def test_restart_and_replay_change_nothing(spark, tmp_path):
    rows = _records(spark)
    source = str(tmp_path / "source")
    half = len(rows) // 2
    _write_files(spark, rows[:half], source + "/a", 2)
    layout = StreamLayout(str(tmp_path / "out"))
    job = IngestStream(catalog(spark, CATALOG), layout)
    job.launch(file_stream(spark, f"{source}/*/*", files_per_batch=1)).awaitTermination()
    _write_files(spark, rows[half:], source + "/b", 2)
    job.run(file_stream(spark, f"{source}/*/*", files_per_batch=1))
    first = _as_set(aggregated_output(spark, layout))
    assert first == _as_set(_expected(spark, rows).report_closed())

    # Replaying the last batch (the last file) writes no new file, which streams over the table would read again.
    second = rows[half:]
    last_file = second[-(-len(second) // 2) :]
    last = spark.read.parquet(layout.offsets).agg(F.max("batch_id")).first()[0] // 2
    files = {table: set(spark.read.parquet(table).inputFiles()) for table in (layout.raw, layout.log, layout.aggregated)}
    job.process(spark.createDataFrame(last_file, WIRE_MESSAGES_SCHEMA), last)
    job.finish(spark)
    assert _as_set(aggregated_output(spark, layout)) == first
    assert all(set(spark.read.parquet(table).inputFiles()) == before for table, before in files.items())


def test_native_windows_equal_closed_report(spark, tmp_path):
    rows = _records(spark)
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 3)
    layout = StreamLayout(str(tmp_path / "out"))
    IngestStream(catalog(spark, CATALOG), layout, side_tables=()).run(file_stream(spark, f"{source}/*", files_per_batch=1))
    assert not os.path.exists(layout.late)
    got = set()
    for name, build in [
        ("daily", windows.daily_window),
        ("diff", windows.counter_diff_window),
        ("rest", windows.residual_window),
    ]:
        for family in ["energy", "motion", "temperature", "water"]:
            path = layout.table(f"{name}/{family}")
            windows.run_to_end(
                build(windows.accepted_stream(spark, layout.raw, RAW_SCHEMA), family),
                path,
                layout.checkpoint(f"{name}_{family}"),
            )
            got |= _as_set(daily.drop_warmup(spark.read.parquet(path)))
    assert got == _as_set(_expected(spark, rows).report_closed())


def test_windows_of_all_families_run_at_the_same_time(monkeypatch):
    events = []

    class Query:
        def awaitTermination(self):
            events.append("wait")

        def stop(self):
            events.append("stop")

    monkeypatch.setattr(windows, "start_to_end", lambda *_: events.append("start") or Query())
    windows.run_all_to_end({"water": (None, "a"), "energy": (None, "b")})
    assert events == ["start", "start", "wait", "wait", "stop", "stop"]
