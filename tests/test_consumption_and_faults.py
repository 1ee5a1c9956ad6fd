"""Small cases of billed consumption, unattended energy, unusual readings and repaired lines."""

from __future__ import annotations

import datetime as dt

from sensorlake.operators.billing import billable_consumption
from sensorlake.operators.presence import energy_without_presence
from sensorlake.operators.repairs import repair_readings
from sensorlake.operators.unusual import unusual_readings


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_consumption_covers_gaps_and_restarts(spark):
    days = [("a", "2020-02-27", 10.0), ("a", "2020-02-28", 14.0), ("a", "2020-03-02", 20.0), ("a", "2020-03-03", 5.0), ("b", "2020-01-01", 1.0)]
    counters = spark.createDataFrame([(s, at(d), c) for s, d, c in days], "sensor string, day_end timestamp, counter double")
    rows = {(r.sensor, r.day_end): (r.consumption, r.estimated) for r in billable_consumption(counters).collect()}
    shares = {"2020-02-28": (4.0, False), "2020-02-29": (2.0, True), "2020-03-01": (2.0, True), "2020-03-02": (2.0, True), "2020-03-03": (5.0, True)}
    assert rows == {("a", at(d)): share for d, share in shares.items()}


def test_motion_counts_for_an_hour_also_after_midnight(spark):
    motion = [(1, at("2020-01-04 23:30")), (1, at("2020-01-04 23:30")), (1, at("2020-01-05 09:00"))]
    energy = [("2020-01-05 00:29", 1.0), ("2020-01-05 00:30", 2.0), ("2020-01-05 08:59", 4.0), ("2020-01-05 09:00", 8.0), ("2020-01-05 09:59", 16.0)]
    used = [(site, at(ts), at("2020-01-06"), value) for site in (1, 2) for ts, value in energy] + [(1, at("2020-01-07"), at("2020-01-07"), 0.0)]
    found = energy_without_presence(
        spark.createDataFrame(used, "site_id long, ts timestamp, day_end timestamp, value double"), spark.createDataFrame(motion, "site_id long, ts timestamp")
    )
    assert sorted(tuple(r) for r in found.collect()) == [(1, at("2020-01-06"), 31.0, 6.0, 6 / 31), (1, at("2020-01-07"), 0.0, 0.0, None)]


def test_a_shift_of_all_values_lists_the_same_readings(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 40.0]
    rows = [(i + shift, f"s{shift}", at(f"2020-01-0{i + 1} 10:15"), v + shift) for shift in (0, 100) for i, v in enumerate(values)]
    rows += [(500 + i, "still", at("2020-01-01 11:00"), v) for i, v in enumerate([7.0, 7.0, 7.0, 7.5])]
    found = unusual_readings(spark.createDataFrame(rows, "id long, sensor string, ts timestamp, value double"))
    assert {(r.id, r.usual, r.spread) for r in found.collect()} == {(5, 3.5, 1.5), (105, 103.5, 1.5), (503, 7.0, 0.0)}


def test_each_repair_is_told(spark):
    # Deliberately faulty lines, made up for this test.
    lines = [
        "B1.TH1 | 2020-01-01 10:00 | 1.5",
        "b1.th1 | 2020-01-01 10:00 | 1.5",
        "B1.TH1 | 2020-01-01T10:00 | 1.5",
        "B1.TH1 | 31/01/2020 10:00 | 1,5",
        "B1.TH1 | 31/01/2020T10:00 | 1.5",
        "B1.TH1 | 2020-01-01 10:00 | 1,000,5",
        "twice | 2020-01-01 10:00 | 1.5",
        "Twice | 2020-01-01 10:00 | ,5",
        "B1.TH1 | 2020-02-30T10:00 | 1.5",
        "B1.TH1 | 2020-01-01T10:00",
        None,
    ]
    records = [("t", 0, i, line) for i, line in enumerate(lines)]
    wire = spark.createDataFrame(records + records[:4], "topic string, partition_id int, record_offset long, line string")
    catalog = spark.createDataFrame([("B1.TH1",), ("Twice",), ("TWICE",)], "sensor string")
    found = {r.record_offset: tuple(r)[3:] for r in repair_readings(wire, catalog).collect()}
    assert repair_readings(wire, catalog).count() == len(found)
    assert found == {
        1: ("B1.TH1", at("2020-01-01 10:00"), 1.5, True, False, False),
        2: ("B1.TH1", at("2020-01-01 10:00"), 1.5, False, True, False),
        3: ("B1.TH1", at("2020-01-31 10:00"), 1.5, False, True, True),
        7: ("Twice", at("2020-01-01 10:00"), 0.5, False, False, True),
    }
