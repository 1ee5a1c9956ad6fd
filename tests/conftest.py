"""Shared Spark session and helpers for building small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import SparkSession

from sensorlake.sources import METER_CATALOG_SCHEMA, WIRE_MESSAGES_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sensorlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


BASE_ARRIVAL = dt.datetime(2020, 1, 1, 0, 0, 0)


def wire(spark, lines, topic="water", start=BASE_ARRIVAL):
    """Broker records for ``lines``, one second apart in the given order."""
    rows = []
    for i, line in enumerate(lines, start=1):
        rows.append((topic, 0, i, start + dt.timedelta(seconds=i), None, line))
    return spark.createDataFrame(rows, WIRE_MESSAGES_SCHEMA)


def catalog(spark, rows):
    """Catalog rows from ``(sensor, family, kind, parent)`` tuples."""
    full = [
        (sensor, 1, sensor.split(".")[-1], family, kind, parent, None, None, dt.datetime(2019, 1, 1))
        for sensor, family, kind, parent in rows
    ]
    return spark.createDataFrame(full, METER_CATALOG_SCHEMA)


def line(sensor, ts, value):
    return f"{sensor} | {ts} | {value}"
