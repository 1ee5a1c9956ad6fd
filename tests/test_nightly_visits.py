"""Polls and nightly updates that stop and go on give what one run over all nights gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.operators.polls import FeedPolls, LatestView
from sensorlake.plans import jobs
from sensorlake.session import stage_table
from sensorlake.sources import read_table

PARTS = (jobs.NIGHTS[:5], jobs.NIGHTS[:12], jobs.NIGHTS[12:13], jobs.NIGHTS)


@pytest.fixture(scope="module")
def versions(spark):
    return stage_table(jobs.readings_job(spark, data_dir("odd")).written_versions(), "versions")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_polls_go_on_from_the_saved_cursors(spark, versions, tmp_path):
    tables = data_dir("odd")
    routes, catalog = read_table(spark, tables, "feed_routes"), read_table(spark, tables, "meter_catalog")
    once = FeedPolls(spark, str(tmp_path / "once"), routes, catalog)
    once.poll(versions, jobs.NIGHTS)
    for times in PARTS:
        polls = FeedPolls(spark, str(tmp_path / "parts"), routes, catalog)
        polls.poll(versions, times)
    assert len(polls.runs.numbers()) == 4
    assert rows(polls.deliveries()) == rows(once.deliveries())
    assert polls.cursors() == once.cursors()
    assert polls.deliveries().groupBy("route", "row_key").count().filter("count > 1").count() == 0
    polls.poll(versions, jobs.NIGHTS)
    assert len(polls.runs.numbers()) == 4


def test_the_view_is_updated_in_the_parts_a_night_touches(spark, versions, tmp_path):
    once = LatestView(spark, str(tmp_path / "once"))
    once.update(versions, jobs.NIGHTS)
    untouched = []
    for times in PARTS:
        view = LatestView(spark, str(tmp_path / "parts"))
        before = view.runs.parts()
        view.update(versions, times)
        after = view.runs.parts()
        untouched.append(sum(after[p] == run for p, run in before.items()))
    assert rows(view.changes()) == rows(once.changes())
    assert rows(view.rows()) == rows(once.rows())
    # One more night leaves most days of the view where they are.
    assert untouched[2] > 20
    latest = jobs.latest_raw(spark, data_dir("odd")).select("row_key", "value")
    assert rows(view.rows().filter("store = 'raw'").select("row_key", "value")) == rows(latest)
    # Applying all changes in order gives the view.
    applied = view.changes().groupBy("store", "row_key").agg(F.max_by("new_value", "night").alias("value"))
    assert rows(applied) == rows(view.rows().select("store", "row_key", "value"))
    view.update(versions, jobs.NIGHTS)
    assert len(view.runs.numbers()) == 4
