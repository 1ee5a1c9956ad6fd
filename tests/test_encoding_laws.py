"""Lines and messages the jobs render parse back to the values they came from."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.operators.parse import parse_lines
from sensorlake.plans import jobs


def test_metric_lines_parse_back(spark):
    tables = data_dir("odd")
    encoded = jobs.encoded_metrics(spark, tables)
    parsed = parse_lines(encoded.withColumnRenamed("out_line", "line"), "line")
    bad = parsed.filter(
        F.col("error").isNotNull()
        | (F.col("sensor") != F.col("label"))
        | (F.col("ts") != F.col("day_end"))
        | F.col("out_key").isNotNull()
    )
    assert encoded.count() == jobs.daily_report(spark, tables).count()
    assert bad.count() == 0
    report = jobs.daily_report(spark, tables).select("label", "day_end", F.col("value").alias("report_value"))
    values = parsed.join(report, ["label", "day_end"])
    assert values.filter(F.col("value") != F.col("report_value")).count() == 0


def test_routed_lines_parse_back(spark):
    tables = data_dir("odd")
    routed = jobs.family_routes(spark, tables)
    readings = jobs.readings_job(spark, tables).readings.select("topic", "partition_id", "record_offset", "sensor", "ts", "value")
    again = parse_lines(routed.withColumnRenamed("out_value", "line"), "line").select(
        "topic", "partition_id", "record_offset", F.col("sensor").alias("s2"), F.col("ts").alias("t2"), F.col("value").alias("v2"), "error", "out_key"
    )
    joined = readings.join(again, ["topic", "partition_id", "record_offset"])
    assert joined.count() == readings.count() == routed.count()
    bad = joined.filter(
        F.col("error").isNotNull()
        | (F.col("s2") != F.col("sensor"))
        | (F.col("t2") != F.col("ts"))
        | (F.col("v2") != F.col("value"))
        | (F.col("out_key") != F.col("sensor"))
    )
    assert bad.count() == 0


def test_feed_messages_are_json_of_the_row(spark):
    tables = data_dir("sf0.001")
    messages = jobs.feed_json(spark, tables).collect()
    rows = {(r["route"], r["row_key"]): r for r in jobs.feed_rows(spark, tables).collect()}
    assert len(messages) == len(rows)
    for m in messages:
        doc = json.loads(m["message"])
        row = rows[(m["route"], m["row_key"])]
        assert set(doc) == {"measurement", "value", "timestamp"}
        assert doc["measurement"] == row["measurement"]
        assert doc["value"] == row["value"]
        assert doc["timestamp"] == row["ts"].strftime("%Y-%m-%d %H:%M")
