"""Parsing wire lines: golden cases, dirty lines and the encode round trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import wire
from sensorlake.operators.parse import encode_line, parse_lines


def _parse(spark, lines):
    rows = parse_lines(wire(spark, lines)).orderBy("record_offset").collect()
    return [(r["sensor"], r["ts"], r["value"], r["error"]) for r in rows]


def test_malformed_lines(spark):
    got = _parse(
        spark,
        [
            "TH1 | 2020-01-01 00:15 | abc",
            "TH1 | junk | 1",
            "TH1|2020-01-01 00:15|1",
            "TH1 | 2020-01-01 00:15",
            "TH1 | 2020-01-01 00:15 | 1 | extra",
            "TH1 | 2020-01-32 00:00 | 1",
            "TH1 | 2020-01-01 00:15:30 | 1",
            "TH1 | 2020-01-01 00:15 | 1.248E7",
            "X9 | 2020-01-01 00:15 | 1",
            None,
            " | 2020-01-01 00:15 | 1",
            "\tTH1\t |  2020-01-01 00:15  | 24.5\r",
            "TH1 | 2020-01-01 00:15 | 0x1F",
            "TH1 | 2020-01-01 00:15 | 1,5",
            "TH1 | 2020-01-01 00:15 | ",
            "TH1 | 2020-01-01T00:15 | 1",
            "TH1 | 2019-02-29 00:15 | 1",
            "TH1 | 2020-01-01 24:00 | 1",
            "TH1 | 2020-01-01 00:15 | -.5e-1",
        ],
    )
    t = dt.datetime(2020, 1, 1, 0, 15)
    assert got == [
        ("TH1", t, 0.0, "bad_value"),
        ("TH1", None, None, "bad_time"),
        ("TH1", t, 1.0, None),
        ("TH1", None, None, "missing_field"),
        ("TH1", t, 1.0, None),
        ("TH1", None, None, "bad_time"),
        ("TH1", t, 1.0, None),
        ("TH1", t, 12_480_000.0, None),
        ("X9", t, 1.0, None),
        (None, None, None, "missing_field"),
        ("", None, None, "missing_field"),
        ("TH1", t, 24.5, None),
        ("TH1", t, 0.0, "bad_value"),
        ("TH1", t, 0.0, "bad_value"),
        ("TH1", t, 0.0, "bad_value"),
        ("TH1", None, None, "bad_time"),
        ("TH1", None, None, "bad_time"),
        ("TH1", None, None, "bad_time"),
        ("TH1", t, -0.05, None),
    ]


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=20, deadline=None)
@given(values=st.lists(finite, min_size=1, max_size=30))
def test_encode_then_parse_is_identity(spark, values):
    lines = [f"B1.TH1 | 2020-01-0{1 + i % 9} 0{i % 10}:15 | {v!r}" for i, v in enumerate(values)]
    parsed = parse_lines(wire(spark, lines)).filter(F.col("error").isNull())
    encoded = parsed.select(
        "record_offset", "sensor", "ts", "value", encode_line(F.col("sensor"), F.col("ts"), F.col("value")).alias("line")
    )
    again = parse_lines(encoded.withColumnRenamed("sensor", "s0").withColumnRenamed("ts", "t0").withColumnRenamed("value", "v0"))
    rows = again.collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r["error"] is None
        assert (r["sensor"], r["ts"], r["value"]) == (r["s0"], r["t0"], r["v0"])
