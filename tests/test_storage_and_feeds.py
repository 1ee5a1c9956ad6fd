"""Versions, cell import, cursors and feed messages on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from conftest import catalog, line, wire
from sensorlake.operators import cells, feeds, storage
from sensorlake.plans.readings import ReadingsJob
from sensorlake.sources import FEED_MESSAGES_SCHEMA, FEED_ROUTES_SCHEMA, STORE_CELLS_SCHEMA

KEY = "2020-01-01 00:15-TH1"


def _versions(spark):
    lines = [line("TH1", "2020-01-01 00:15", v) for v in (25, 35, 40, 45, 50)]
    job = ReadingsJob(wire(spark, lines, topic="temperature"), catalog(spark, [("TH1", "temperature", "gauge", None)]))
    return storage.raw_rows(job.classified)


def test_latest_version_wins_and_four_are_kept(spark):
    raw = _versions(spark)
    latest = storage.latest_versions(raw).collect()
    assert [(r["row_key"], r["value"], r["versions"]) for r in latest] == [(KEY, 50.0, 5)]
    kept = storage.newest_versions(raw).orderBy("version_rank").collect()
    assert [(r["version_rank"], r["value"]) for r in kept] == [(1, 50.0), (2, 45.0), (3, 40.0), (4, 35.0)]


def test_cells_fold_into_one_record(spark):
    rows = []
    for version, value in enumerate((25, 35, 40, 45, 50), start=1):
        rows += [
            ("rawData", KEY, "cf:sensor", "TH1", version),
            ("rawData", KEY, "cf:value", f" {value}", version),
            ("rawData", KEY, "cf:datetime", "2020-01-01 00:15", version),
        ]
    rows.append(("rawData", KEY, "cf:unit", "C", 9))
    df = spark.createDataFrame(rows, STORE_CELLS_SCHEMA)
    [record] = cells.cells_to_rows(df).collect()
    assert (record["measurement"], record["value"], record["ts"], record["versions"]) == (
        "TH1",
        50.0,
        dt.datetime(2020, 1, 1, 0, 15),
        6,
    )
    latest = {r["store"]: r["latest"] for r in cells.latest_datetimes(df).collect()}
    assert latest == {"rawData": "2020-01-01 00:15", "aggregatedData": "1000-01-01 00:00", "lateData": "1000-01-01 00:00"}


def _stored(spark, keys):
    rows = [("raw", k, k.split("-", 3)[-1], dt.datetime(2020, 1, 1), 1.0) for k in keys]
    return spark.createDataFrame(rows, "store string, row_key string, measurement string, ts timestamp, value double")


def test_cursor_moves_past_the_last_scanned_key(spark):
    cat = catalog(
        spark,
        [("TH1", "temperature", "gauge", None), ("TH10", "temperature", "gauge", None), ("TH2", "temperature", "gauge", None),
         ("HVAC1", "energy", "interval", None), ("W1", "water", "interval", None), ("Mov1", "motion", "event", None)],
    )
    routes = spark.createDataFrame(
        [
            ("/raw/temperature", "raw", ["TH1", "TH2"], "2020-01-01 00:15-TH10", 1000),
            ("/raw/energy/HVAC", "raw", ["HVAC1"], "2020-01-01 00:15-TH10", 1000),
            ("/raw/water", "raw", ["W1"], "2020-01-01 00:15-TH10", 1000),
        ],
        FEED_ROUTES_SCHEMA,
    )
    stored = _stored(spark, ["2020-01-01 00:15-TH2", "2020-01-01 00:15-HVAC1", "2019-12-30 00:15-W1", "2020-01-01 00:20-Mov1"])
    scanned = {(r["route"], r["row_key"]) for r in feeds.scan_since(stored, routes).collect()}
    assert ("/raw/temperature", "2020-01-01 00:15-TH2") in scanned
    assert not any(k.endswith("HVAC1") or k.endswith("W1") for _, k in scanned)
    cursors = {r["route"]: r for r in feeds.feed_cursors(stored, routes, cat).collect()}
    assert cursors["/raw/temperature"]["new_cursor"] == "2020-01-01 00:20-Mov10"
    assert cursors["/raw/temperature"]["delivered"] == 1
    assert cursors["/raw/energy/HVAC"]["delivered"] == 0
    assert cursors["/raw/energy/HVAC"]["scanned"] == 2


def test_feed_json_is_typed_and_keeps_text(spark):
    rows = spark.createDataFrame(
        [("/agg", "k", "AggDay[B1.TH1]", dt.datetime(2020, 1, 2), 12.5), ("/agg", "k2", "Zürich·TH1", dt.datetime(2020, 1, 2), -0.25)],
        "route string, row_key string, measurement string, ts timestamp, value double",
    )
    messages = [json.loads(r["message"]) for r in feeds.feed_messages_json(rows).orderBy("row_key").collect()]
    assert messages == [
        {"measurement": "AggDay[B1.TH1]", "value": 12.5, "timestamp": "2020-01-02 00:00"},
        {"measurement": "Zürich·TH1", "value": -0.25, "timestamp": "2020-01-02 00:00"},
    ]


def test_read_feed_json_handles_broken_messages(spark):
    # Made-up messages: truncated, empty, numeric value, text value, seconds, padding.
    payloads = [
        '{"measurement":"B1.TH1","value":" 12.5","timestamp":"2020-01-01 00:15"}',
        '{"measurement":" B1.TH1 ","value":7,"timestamp":"2020-01-01 00:15:30"}',
        '{"measurement":"B1.TH1","value":"n/a"}',
        '{"measurement":"B1.TH1","val',
        "",
        '{"measurement":3,"value":"1e2","timestamp":"2020-01-01 24:00"}',
    ]
    df = spark.createDataFrame([("r", dt.datetime(2020, 1, 1), p) for p in payloads], FEED_MESSAGES_SCHEMA)
    got = [(r["measurement"], r["value"], r["ts"], r["parsed"]) for r in feeds.read_feed_json(df).collect()]
    t = dt.datetime(2020, 1, 1, 0, 15)
    assert got == [
        ("B1.TH1", 12.5, t, True),
        ("B1.TH1", 7.0, t, True),
        ("B1.TH1", None, None, True),
        (None, None, None, False),
        (None, None, None, False),
        (None, 100.0, None, True),
    ]
