"""The daily job with caller-chosen aggregates."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.operators import daily
from sensorlake.plans import jobs


def _rows(df):
    return {(r["metric"], r["sensor"], r["day_end"]): round(r["value"], 6) for r in df.collect()}


def test_default_choices_reproduce_the_report(spark):
    tables = data_dir("odd")
    job = jobs.readings_job(spark, tables)
    custom = _rows(daily.drop_warmup(daily.custom_daily(job.accepted), job.start))
    parents = {r["parent"] for r in job.catalog.select("parent").distinct().collect() if r["parent"]}
    report = job.report().filter((F.col("metric") != daily.DAY_REST) | F.col("sensor").isin(list(parents)))
    assert custom == _rows(report)


def test_other_choice_changes_only_its_family(spark):
    tables = data_dir("odd")
    job = jobs.readings_job(spark, tables)
    choices = dict(daily.DEFAULT_CHOICES)
    choices["temperature"] = ("AggDayMax", F.max)
    custom = daily.custom_daily(job.accepted, choices)
    temperature = custom.filter(F.col("metric") == "AggDayMax")
    expected = job.accepted.filter(F.col("family") == "temperature").groupBy("sensor", "day_end").agg(F.max("value").alias("value"))
    got = {(r["sensor"], r["day_end"]): r["value"] for r in temperature.collect()}
    assert got == {(r["sensor"], r["day_end"]): r["value"] for r in expected.collect()}


def test_families_without_a_choice_keep_their_metrics(spark):
    job = jobs.readings_job(spark, data_dir("odd"))
    assert _rows(daily.custom_daily(job.accepted, {"temperature": (daily.DAY, F.avg)})) == _rows(daily.custom_daily(job.accepted))
