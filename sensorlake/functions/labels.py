"""Metric labels such as ``AggDay[B000017.TH1]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(metric: Column | str, sensor: Column | str) -> Column:
    """``metric[sensor]``."""
    metric = F.col(metric) if isinstance(metric, str) else metric
    sensor = F.col(sensor) if isinstance(sensor, str) else sensor
    return F.concat(metric, F.lit("["), sensor, F.lit("]"))


def label_sensor(text: Column) -> Column:
    """The sensor inside a label's brackets, or null when there are none."""
    return F.nullif(F.regexp_extract(text, r"\[(.*)\]$", 1), F.lit(""))
