"""Compaction changes files and no rows, and its readers and streams see every row once."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same_rows, data_dir
from sensorlake.plans import streams
from sensorlake.plans.reference_sql import STORED_LOG_SQL
from sensorlake.streaming.compaction import CompactLog, files_by_day
from sensorlake.streaming.ingest import LOG_SCHEMA, StreamLayout, write_batch

REPORT_SQL = f"""SELECT store, CAST(ts AS DATE) AS day, count(*) AS records, count(DISTINCT row_key) AS row_keys, sum(value) AS value_sum
FROM ({STORED_LOG_SQL}) GROUP BY ALL"""


def test_compacted_log_holds_the_stored_rows(spark):
    report = streams.compacted_log(spark, data_dir("sf0.001")).cache()
    assert assert_same_rows(report.drop("files_before", "files_after"), REPORT_SQL, data_dir("sf0.001")) > 30
    assert report.filter("files_after > files_before OR files_after != 1").count() == 0
    assert report.filter("files_before > 2").count() > 0


def test_readers_and_streams_see_every_row_once(spark, tmp_path):
    layout, start = StreamLayout(str(tmp_path)), dt.datetime(2020, 1, 5)
    log, earlier = CompactLog(spark, layout), None

    def followed():
        stream = spark.readStream.schema(LOG_SCHEMA).parquet(layout.log)
        streams.windows.run_to_end(stream, layout.table("copy"), layout.checkpoint("copy"))
        return spark.read.parquet(layout.table("copy")).count()

    for number in range(6):
        # Made-up rows of one old day and of a new day in each batch.
        days = [start, start + dt.timedelta(days=1 + number)]
        rows = [("raw", f"{day}-{i}", "W1", day, 1.0, number + 1, start, day.date()) for day in days for i in range(5)]
        batch = spark.createDataFrame(rows, LOG_SCHEMA.removesuffix(", batch_id bigint")).repartition(4)
        write_batch(batch, layout.log, 2 * number, ["store", "day"])
        assert log.rows().count() == log.rows().distinct().count() == 10 * (number + 1)
        if number % 2:
            before = log.table.parts()
            earlier = log.rows()
            log.compact()
            log.compact()
            assert len(log.table.numbers()) == number // 2 + 1
            # Days without new rows stay where they are.
            assert sum(log.table.parts()[part] != run for part, run in before.items()) == min(number // 2, 1)
            assert earlier.count() == log.rows().count() == followed() == 10 * (number + 1)
    assert {row.files for row in files_by_day(log.rows()).collect()} == {1}
