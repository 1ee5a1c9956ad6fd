"""Plan checks: no Python in the hot path, hash aggregates, pushed filters, broadcast joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.operators import polls, storage
from sensorlake.operators.offsets import INTERVALS_SCHEMA, read_intervals, unread_records
from sensorlake.operators.records import distinct_records, with_arrival_seq
from sensorlake.plans import jobs
from sensorlake.sources import WIRE_MESSAGES_SCHEMA
from sensorlake.sources.published import SavedRuns


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def job(spark):
    return jobs.readings_job(spark, data_dir("sf0.001"))


def test_no_python_evaluation(job, capsys):
    for df in [job.parsed, job.classified, job.report(), job.closed_days()]:
        plan = _plan(df, capsys)
        assert "EvalPython" not in plan
        assert "PythonUDF" not in plan


def test_daily_aggregate_is_a_hash_aggregate(job, capsys):
    from sensorlake.operators import daily

    plan = _plan(daily.daily_stats(job.accepted), capsys)
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_closing_table_is_broadcast(job, capsys):
    plan = _plan(job.classified, capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_error_filter_reaches_the_scan(job, capsys):
    plan = _plan(job.readings, capsys)
    assert "PushedFilters" in plan and "error" in plan.split("PushedFilters")[1].split("\n")[0]


def test_arrival_rank_has_no_unpartitioned_window_over_rows(job, capsys):
    plan = _plan(job.parsed_with_seq, capsys)
    # The only window without partition keys runs over the row counts of tasks.
    assert "row_number()" not in plan
    assert plan.count("SinglePartition") <= 1


def test_records_that_arrived_at_once_are_ranked_in_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("energy", p, o, dt.datetime(2020, 1, 1), None, None) for p in range(4) for o in range(1000)]
        ranked = with_arrival_seq(spark.createDataFrame(rows, WIRE_MESSAGES_SCHEMA).repartition(3))
        # Each task wrote a file of its own.
        assert len(ranked.inputFiles()) == 8
        assert [(r.partition_id, r.record_offset) for r in ranked.orderBy("seq").collect()] == [r[1:3] for r in rows]
        assert ranked.agg(F.min("seq"), F.max("seq")).first()[:] == (1, 4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_records_are_dealt_out_before_copies_are_merged(spark, capsys):
    wire = spark.createDataFrame([], WIRE_MESSAGES_SCHEMA)
    plan = _plan(distinct_records(wire), capsys)
    # The plan lists what runs last first.
    assert plan.index("Window") < plan.index("Exchange")
    assert "Aggregate" not in plan[plan.index("Exchange") : plan.index("(1) ")]


def test_copies_are_found_without_keeping_all_records_in_a_hash_table(spark, capsys):
    start = dt.datetime(2020, 1, 1)
    rows = [("energy", 0, 1, start, None, "a"), ("energy", 0, None, start, None, "a"), ("energy", 0, None, start, None, "b")]
    distinct = distinct_records(spark.createDataFrame(rows * 2, WIRE_MESSAGES_SCHEMA))
    assert "HashAggregate" not in _plan(distinct, capsys)
    assert sorted(map(str, distinct.collect())) == sorted(map(str, spark.createDataFrame(rows, WIRE_MESSAGES_SCHEMA).collect()))


def test_copies_are_found_in_one_pass_over_the_sorted_rows(spark, capsys):
    plan = _plan(distinct_records(spark.createDataFrame([], WIRE_MESSAGES_SCHEMA)), capsys)
    assert "Window" in plan
    assert "WindowGroupLimit" not in plan


def test_stored_versions_are_grouped_without_the_text_of_their_key(spark, job, capsys, tmp_path):
    view = _plan(storage.latest_versions(storage.raw_rows(job.classified)), capsys)
    visits = polls.Visits(SavedRuns(spark, str(tmp_path)), jobs.NIGHTS)
    schema = "store string, row_key string, sensor string, ts timestamp, value double, written timestamp, version bigint"
    nightly = _plan(visits.values(spark.createDataFrame([], schema)), capsys)
    for plan in (view, nightly):
        keys = [line for line in plan.splitlines() if line.startswith("Keys")]
        assert any("sensor" in line for line in keys)
        assert not any("row_key" in line for line in keys)


def test_first_seen_versions_are_dealt_out_once(spark, capsys, tmp_path):
    visits = polls.Visits(SavedRuns(spark, str(tmp_path)), jobs.NIGHTS)
    schema = "store string, row_key string, sensor string, ts timestamp, value double, written timestamp, version bigint"
    plan = _plan(visits.first_values(spark.createDataFrame([], schema)), capsys)
    assert plan.count("hashpartitioning") == 1


def test_offsets_without_gaps_are_not_put_in_order(spark, capsys):
    start = dt.datetime(2020, 1, 1)
    rows = spark.range(5, 25_000).selectExpr("'energy' AS topic", "0 AS partition_id", "id AS record_offset")
    rows = rows.withColumn("arrival", F.lit(start))
    whole = read_intervals(rows)
    assert "row_number" not in _plan(whole, capsys)
    assert [r[:4] for r in whole.collect()] == [("energy", 0, 5, 24_999)]
    gaps = read_intervals(rows.filter("record_offset NOT IN (7, 9999, 10000, 20001)"))
    found = sorted((r.first_offset, r.last_offset) for r in gaps.collect())
    assert found == [(5, 6), (8, 9998), (10_001, 20_000), (20_002, 24_999)]


def test_new_records_of_a_stream_are_found_without_sorting_lines(spark, capsys):
    wire = spark.createDataFrame([], WIRE_MESSAGES_SCHEMA)
    plan = _plan(unread_records(wire, spark.createDataFrame([], INTERVALS_SCHEMA)), capsys)
    assert "SortAggregate" not in plan


def test_storage_texts_merge_copies_after_dealing_out_records(spark, capsys):
    plan = _plan(jobs.storage_texts(spark, data_dir("sf0.001")), capsys)
    assert "Aggregate" not in plan[plan.index("Exchange") : plan.index("(1) ")]
