"""Aggregates that callers write give the same results in batch and in the stream."""

from __future__ import annotations

import numpy as np
import pytest

from oracle import assert_same_rows, data_dir
from sensorlake.operators import aggregates, daily
from sensorlake.plans import jobs, streams
from sensorlake.plans.reference_sql import DAILY_REPORT_CLOSED_SQL, OWN_AGGREGATES_SQL


@pytest.mark.parametrize("held", [100_000, 10])
def test_batch_job(spark, monkeypatch, held):
    monkeypatch.setattr(aggregates, "HELD_STATES", held)
    job = jobs.readings_job(spark, data_dir("odd"))
    metrics = aggregates.metrics_with(job.accepted.repartition(5), streams.OWN_AGGREGATES)
    assert assert_same_rows(job.closed_only(daily.drop_warmup(metrics)), OWN_AGGREGATES_SQL, data_dir("odd")) > 0


def test_families_without_an_aggregate_keep_their_metrics(spark):
    job = jobs.readings_job(spark, data_dir("odd"))
    metrics = aggregates.metrics_with(job.accepted, {"water": aggregates.Total()})
    assert assert_same_rows(job.closed_only(daily.drop_warmup(metrics)), DAILY_REPORT_CLOSED_SQL, data_dir("odd")) > 0


def test_stream(spark):
    assert assert_same_rows(streams.own_aggregates(spark, data_dir("odd")), OWN_AGGREGATES_SQL, data_dir("odd")) > 0


@pytest.mark.parametrize("aggregate", streams.OWN_AGGREGATES.values())
def test_merging_does_not_depend_on_the_grouping(aggregate):
    values = np.random.default_rng(1).integers(0, 9, 47).astype(float)
    whole = aggregate.add(aggregate.start(), values)
    parts = [aggregate.add(aggregate.start(), part) for part in (values[30:], values[:0], values[:30])]
    merged = aggregate.merge(parts[0], aggregate.merge(parts[1], parts[2]))
    assert aggregate.result(merged) == pytest.approx(aggregate.result(whole))
