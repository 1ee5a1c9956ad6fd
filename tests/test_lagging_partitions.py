"""Partitions read at different paces, and records delivered again, change no result of the continuous job."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import catalog, line
from sensorlake.operators import offsets
from sensorlake.plans.readings import ReadingsJob
from sensorlake.sources import WIRE_MESSAGES_SCHEMA
from sensorlake.streaming.ingest import IngestStream, StreamLayout, aggregated_output

CATALOG = [("W1", "water", "interval", "Wtot"), ("Wtot", "water", "cumulative", None), ("TH1", "temperature", "gauge", None)]
START = dt.datetime(2020, 1, 2)


def records():
    """Two weeks of made-up readings dealt to three partitions, some days late."""
    rng, rows, offset = random.Random(9), [], [0, 0, 0]
    for hour in range(0, 14 * 24, 3):
        now = START + dt.timedelta(hours=hour)
        for sensor in ["W1", "TH1"] + ["Wtot"] * (hour % 24 == 0):
            dated = now - dt.timedelta(days=rng.choice([0, 0, 0, 1, 2, 5]))
            p = rng.randrange(3)
            text = line(sensor, dated.strftime("%Y-%m-%d %H:%M"), rng.randrange(100) if sensor != "Wtot" else hour * 10)
            rows.append(("all", p, offset[p], now + dt.timedelta(milliseconds=len(rows)), None, text))
            offset[p] += 1
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, WIRE_MESSAGES_SCHEMA)


def stored(df):
    return sorted((r.sensor, r.ts, r.value, r.is_late, r.record_offset) for r in df.collect())


@pytest.mark.parametrize("lag_days", [3, 30])
def test_partition_that_lags_behind_gives_the_rows_of_the_batch_job(spark, tmp_path, lag_days):
    rows = records()
    job = IngestStream(catalog(spark, CATALOG), StreamLayout(str(tmp_path)), longest_lag=dt.timedelta(days=lag_days))
    # Partition 1 is read two days later than the others, and every batch repeats records of the one before.
    read_at = {r: r[3] + dt.timedelta(days=2 * (r[1] == 1)) for r in rows}
    batches = [[r for r in rows if 4 * b <= (read_at[r] - START).days < 4 * b + 4] for b in range(4)]
    released = []
    for number, batch in enumerate(batches):
        again = batches[number - 1][::5] if number else []
        job.process(frame(spark, batch + again + batch[:3]), number)
        released.append(spark.read.parquet(job.layout.released).agg(F.max("until")).first()[0])
    job.finish(spark)
    expected = ReadingsJob(frame(spark, rows), catalog(spark, CATALOG))
    metrics = {(r.label, r.day_end, r.value) for r in expected.report_closed().collect()}
    got = aggregated_output(spark, job.layout).collect()
    assert {(r.label, r.day_end, r.value) for r in got} == metrics and len(got) == len(metrics) > 20
    raw = spark.read.parquet(job.layout.raw)
    assert stored(raw) == stored(expected.classified)
    assert raw.filter("is_late").count() > 5
    # With the shorter lag most readings did not wait for the end.
    assert (released[-1] is None) == (lag_days == 30)
    assert raw.filter("batch_id < 7").count() > len(rows) / 2 or lag_days == 30


def test_what_is_kept_of_read_records_does_not_grow_with_them(spark, tmp_path):
    job = IngestStream(catalog(spark, CATALOG), StreamLayout(str(tmp_path)), side_tables=())
    text = line("W1", "2020-01-05 00:00", 1)
    sizes = []
    for number in range(12):
        rows = [("all", p, 100 * number + i, START + dt.timedelta(hours=number), None, text) for p in range(2) for i in range(100) if i != 50 or number]
        first = [("all", 0, 7, START, None, text)]
        job.process(frame(spark, rows + first * (number >= 10)), number)
        sizes.append(spark.read.parquet(f"{job.layout.offsets}/batch_id={2 * number}").count())
    job.finish(spark)
    assert sizes == [4] * 12
    assert spark.read.parquet(job.layout.raw).count() == 12 * 200 - 2


def test_intervals_hold_exactly_the_offsets_read(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 7)
    rng = random.Random(1)
    keys = [(t, p, o) for t in "ab" for p in range(2) for o in range(60) if rng.random() < 0.8]
    rng.shuffle(keys)
    seen = spark.createDataFrame([], offsets.INTERVALS_SCHEMA)
    for part in (keys[:40], keys[40:90], keys[90:]):
        new = offsets.read_intervals(frame(spark, [(*k, START, None, None) for k in part]))
        seen = offsets.join_intervals(seen.unionByName(new))
    intervals = seen.collect()
    assert sorted((r.topic, r.partition_id, o) for r in intervals for o in range(r.first_offset, r.last_offset + 1)) == sorted(keys)
    gaps = sum((t, p, o) in keys and (t, p, o + 1) not in keys for t in "ab" for p in range(2) for o in range(60))
    assert len(intervals) == gaps
    every = [(t, p, o, START, None, None) for t in "ab" for p in range(2) for o in range(61)]
    unread = offsets.unread_records(frame(spark, every * 2), seen).collect()
    assert sorted(r[:3] for r in unread) == sorted(set(r[:3] for r in every) - set(keys))


def test_idle_and_new_partitions():
    hour = 3_600_000_000
    lag = dt.timedelta(hours=5)
    assert offsets.read_until([], None, None, lag) is None
    assert offsets.read_until([4 * hour], 0, None, lag) is None
    assert offsets.read_until([6 * hour, 9 * hour], 0, None, lag) == 6 * hour
    assert offsets.read_until([1 * hour, 9 * hour, 8 * hour], 0, None, lag) == 8 * hour
    assert offsets.read_until([6 * hour, 9 * hour], 0, 7 * hour, lag) == 7 * hour
