"""The continuous feeds deliver every stored row once, as messages that parse back to it."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import catalog
from oracle import assert_same_rows, data_dir
from sensorlake.operators.parse import parse_lines
from sensorlake.plans import reference_sql, streams
from sensorlake.streaming.feed import FeedSender
from sensorlake.streaming.ingest import StreamLayout, write_batch


def test_messages_carry_every_stored_row(spark):
    tables = data_dir("sf0.001")
    message = F.from_json("message", "measurement string, value double, timestamp string").alias("m")
    sent = streams.continuous_feed_messages(spark, tables).select("route", "row_key", "version", message)
    rows = sent.select(
        "route", "row_key", "version", "m.measurement", F.to_timestamp("m.timestamp", "yyyy-MM-dd HH:mm").alias("ts"), "m.value"
    )
    assert assert_same_rows(rows, reference_sql.CONTINUOUS_FEEDS_SQL, tables) > 0


def test_messages_are_sent_once_however_often_it_starts(spark, tmp_path):
    # Made-up stored rows, written in two batches with a restart between them.
    layout, start = StreamLayout(str(tmp_path)), dt.datetime(2020, 1, 5)
    routes = spark.createDataFrame(
        [("live/water", "raw", ["W1"], None, 50), ("late/all", "late", None, None, 20)],
        "route string, store string, local_names array<string>, cursor string, poll_ms int",
    )
    sensors = catalog(spark, [("A.W1", "water", "interval", None), ("Ä.TH1", "temperature", "gauge", None)])
    sender = FeedSender(layout, routes, sensors)
    for number in range(2):
        rows = [(store, f"k{number}", sensor, start, 1.5, number + 1, start, start.date()) for store in ("raw", "late") for sensor in ("A.W1", "Ä.TH1")]
        log = spark.createDataFrame(rows, "store string, row_key string, sensor string, ts timestamp, value double, version bigint, arrival timestamp, day date")
        write_batch(log, layout.log, number, ["store", "day"])
        queries = sender.launch(spark)
        for query in queries:
            query.processAllAvailable()
            query.stop()
    sent = sorted((r.route, r.row_key, r.version, json.loads(r.message)["measurement"]) for r in sender.sent(spark).collect())
    late = [("late/all", f"k{n}", n + 1, sensor) for n in range(2) for sensor in ("A.W1", "Ä.TH1")]
    assert sent == late + [("live/water", f"k{n}", n + 1, "A.W1") for n in range(2)]
    texts = spark.read.text(sender.folder("messages", "live/water"), recursiveFileLookup=True).collect()
    assert [json.loads(r.value) for r in texts] == [{"measurement": "A.W1", "value": 1.5, "timestamp": "2020-01-05 00:00"}] * 2
    # A batch that is repeated after a failure is not sent again.
    sender.send(spark.createDataFrame([("late/all", "k0", 1, "A.W1", start, 1.5)], "route string, row_key string, version bigint, measurement string, ts timestamp, value double"), 0, "late/all")
    assert sender.sent(spark).count() == len(sent)


def test_published_records_parse_back_to_every_stored_row(spark):
    tables = data_dir("sf0.001")
    sent = streams.published_records(spark, tables).cache()
    stored = f"SELECT store, sensor, ts, value FROM ({reference_sql.STORED_LOG_SQL})"
    assert assert_same_rows(sent.select(F.col("out_topic").alias("store"), F.col("name").alias("sensor"), "ts", "value"), stored, tables) > 0
    parsed = parse_lines(sent.select("name", F.col("ts").alias("sent_ts"), F.col("value").alias("sent"), F.col("out_line").alias("line")))
    wrong = parsed.filter("error is not null or not (sensor <=> name and ts <=> sent_ts and value <=> sent)")
    assert wrong.count() == 0
