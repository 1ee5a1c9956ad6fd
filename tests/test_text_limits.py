"""Texts at the edge of what counts as a number, a minute or one JSON object."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.functions.text import number_text, parse_minute, parse_number
from sensorlake.operators.feeds import read_feed_json


def test_numbers_beyond_doubles_read_back(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("0.1",)], "t string")
    value = parse_number(F.col("t"))
    back = df.select(value.alias("a"), parse_number(number_text(value)).alias("b")).collect()
    assert [r.a for r in back] == [r.b for r in back] == [float("inf"), float("-inf"), 0.1]


def test_nothing_may_follow_a_minute_or_number(spark):
    df = spark.createDataFrame([("2020-01-01 00:00\u2028", "1\u2028")], "t string, n string")
    assert df.select(parse_minute(F.col("t")), parse_number(F.col("n"))).first() == (None, None)


def test_only_one_whole_object_is_parsed(spark):
    # Made-up messages.
    good = '{"measurement":"a","value":1}'
    payloads = [good, good + " trailing", f"{good},{good}", good + "]", "", "[1]", None]
    df = spark.createDataFrame([("r", p) for p in payloads], "route string, payload string").withColumn("received", F.lit(None).cast("timestamp"))
    assert [(r.parsed, r.value) for r in read_feed_json(df).collect()] == [(True, 1.0)] + [(False, None)] * 6
