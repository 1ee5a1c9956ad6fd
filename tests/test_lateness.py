"""Day boundaries, lateness, differences and residuals on hand-made readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import catalog, line, wire
from sensorlake.plans.readings import ReadingsJob

WATER = [
    ("Wtot", "water", "cumulative", None),
    ("W1", "water", "interval", "Wtot"),
]

# Water readings in arrival order: boundaries, 2-day and 10-day resends, a gap.
WATER_LINES = [
    line("Wtot", "2020-01-01 00:00", 1000),
    line("W1", "2020-01-01 00:00", 0.5),
    line("W1", "2020-01-01 00:15", 10),
    line("W1", "2020-01-01 23:45", 20),
    line("Wtot", "2020-01-02 00:00", 1110),
    line("W1", "2020-01-02 00:00", 5),
    line("W1", "2020-01-02 00:15", 40),
    line("Wtot", "2020-01-03 00:00", 1215),
    line("W1", "2020-01-03 00:15", 7),
    line("W1", "2020-01-01 00:15", 2),
    line("Wtot", "2020-01-04 00:00", 1330),
    line("W1", "2020-01-01 06:00", 1),
    line("W1", "2020-01-04 00:15", 3),
    line("W1", "2020-01-01 23:45", 100),
    line("W1", "2020-01-12 00:15", 4),
    line("W1", "2020-01-02 00:15", 9),
]


def _job(spark, lines, cat):
    return ReadingsJob(wire(spark, lines), catalog(spark, cat))


def _metrics(df):
    return {(r["label"], r["day_end"].date().isoformat()): r["value"] for r in df.collect()}


def test_late_rows_are_those_arriving_after_their_day_closed(spark):
    job = _job(spark, WATER_LINES, WATER)
    late = sorted(r["record_offset"] for r in job.classified.filter("is_late").collect())
    assert late == [14, 16]


def test_offsets_decide_between_readings_of_the_same_millisecond(spark):
    days = ["2020-01-01 12:00", "2020-01-04 00:01", "2020-01-01 13:00"]
    records = wire(spark, [line("W1", ts, 1) for ts in days]).withColumn("arrival", F.lit(dt.datetime(2020, 1, 4)))
    job = ReadingsJob(records, catalog(spark, [("W1", "water", "interval", None)]))
    late = {r.record_offset: r.is_late for r in job.classified.collect()}
    assert late == {1: False, 2: False, 3: True}


def test_water_metrics(spark):
    job = _job(spark, WATER_LINES, WATER)
    got = _metrics(job.report())
    assert got == {
        ("AggDay[W1]", "2020-01-02"): 38.0,
        ("AggDay[W1]", "2020-01-03"): 40.0,
        ("AggDay[W1]", "2020-01-04"): 7.0,
        ("AggDay[W1]", "2020-01-05"): 3.0,
        ("AggDay[W1]", "2020-01-13"): 4.0,
        ("AggDayDiff[Wtot]", "2020-01-02"): 110.0,
        ("AggDayDiff[Wtot]", "2020-01-03"): 105.0,
        ("AggDayDiff[Wtot]", "2020-01-04"): 115.0,
        ("AggDayRest[Wtot]", "2020-01-02"): 72.0,
        ("AggDayRest[Wtot]", "2020-01-03"): 65.0,
        ("AggDayRest[Wtot]", "2020-01-04"): 108.0,
    }
    closed = _metrics(job.report_closed())
    assert ("AggDay[W1]", "2020-01-13") not in closed
    assert len(closed) == len(got) - 1


def test_closing_records(spark):
    job = _job(spark, WATER_LINES, WATER)
    closing = {r["day_end"].date().isoformat(): r["close_seq"] for r in job.closed_days().collect()}
    assert closing == {
        "2020-01-01": 9,
        "2020-01-02": 13,
        "2020-01-03": 15,
        "2020-01-04": 15,
        "2020-01-05": 15,
        "2020-01-13": None,
    }


MIXED = [
    ("TH1", "temperature", "gauge", None),
    ("TH2", "temperature", "gauge", None),
    ("Etot", "energy", "cumulative", None),
    ("HVAC1", "energy", "interval", "Etot"),
    ("HVAC2", "energy", "interval", "Etot"),
    ("MiAC1", "energy", "interval", "Etot"),
    ("MiAC2", "energy", "interval", "Etot"),
    ("Mov1", "motion", "event", None),
]

MIXED_LINES = [
    line("TH1", "2020-01-01 00:00", 99),
    line("Etot", "2020-01-01 00:00", 62000),
    line("Mov1", "2020-01-01 00:00", 1),
    line("TH1", "2020-01-01 00:15", 10),
    line("Mov1", "2020-01-01 08:07", 1),
    line("Mov1", "2020-01-01 08:07", 1),
    line("TH1", "2020-01-01 12:00", 20),
    line("TH2", "2020-01-01 12:00", 15),
    line("Mov1", "2020-01-01 23:59", 1),
    line("TH1", "2020-01-02 00:00", 12),
    line("HVAC1", "2020-01-02 00:00", 100),
    line("HVAC2", "2020-01-02 00:00", 200),
    line("MiAC1", "2020-01-02 00:00", 150),
    line("MiAC2", "2020-01-02 00:00", 50),
    line("Etot", "2020-01-02 00:00", 124500),
    line("Mov1", "2020-01-02 00:00", 1),
    line("Mov1", "2020-01-02 00:01", 1),
]


def test_temperature_energy_and_motion(spark):
    got = _metrics(_job(spark, MIXED_LINES, MIXED).report())
    assert got == {
        ("AggDayMov[Mov1]", "2020-01-01"): 1.0,
        ("AggDay[TH1]", "2020-01-02"): 14.0,
        ("AggDay[TH2]", "2020-01-02"): 15.0,
        ("AggDay[HVAC1]", "2020-01-02"): 100.0,
        ("AggDay[HVAC2]", "2020-01-02"): 200.0,
        ("AggDay[MiAC1]", "2020-01-02"): 150.0,
        ("AggDay[MiAC2]", "2020-01-02"): 50.0,
        ("AggDayDiff[Etot]", "2020-01-02"): 62500.0,
        ("AggDayRest[Etot]", "2020-01-02"): 62000.0,
        ("AggDayMov[Mov1]", "2020-01-02"): 4.0,
        ("AggDayMov[Mov1]", "2020-01-03"): 1.0,
    }


def test_meter_gap_gives_no_difference(spark):
    lines = [
        line("Wtot", "2020-01-01 00:00", 1000),
        line("Wtot", "2020-01-02 00:00", 1110),
        line("Wtot", "2020-01-04 00:00", 1330),
        line("Wtot", "2020-01-05 00:00", 1440),
    ]
    job = _job(spark, lines, WATER)
    diffs = _metrics(job.diffs())
    assert diffs == {("AggDayDiff[Wtot]", "2020-01-02"): 110.0, ("AggDayDiff[Wtot]", "2020-01-05"): 110.0}
    from sensorlake.operators.daily import meter_gap_days

    gaps = [r["day_end"].date().isoformat() for r in meter_gap_days(job.counters()).collect()]
    assert gaps == ["2020-01-03"]


def test_copies_count_once_and_repeated_lines_twice(spark):
    records = wire(spark, [line("W1", "2020-01-02 00:15", 5), line("W1", "2020-01-02 00:15", 5)])
    doubled = records.unionByName(records.filter(F.col("record_offset") == 1))
    job = ReadingsJob(doubled, catalog(spark, WATER))
    assert _metrics(job.report()) == {("AggDay[W1]", "2020-01-03"): 10.0}


def test_result_does_not_depend_on_partitioning(spark):
    records = wire(spark, WATER_LINES)
    a = _metrics(ReadingsJob(records.repartition(1), catalog(spark, WATER)).report())
    b = _metrics(ReadingsJob(records.repartition(7, "line"), catalog(spark, WATER)).report())
    assert a == b
    assert dt.date(2020, 1, 2)
