"""Day arithmetic on wall-clock minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.text import format_minute


def day_end(ts: Column | str) -> Column:
    """Midnight that ends the day holding ``ts``.

    A day is closed on the right: the day stamped ``D`` covers the minutes
    after ``D - 1 day`` up to and including ``D``, so a reading at 00:00
    belongs to the day that ends then.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("day", ts - F.expr("INTERVAL 1 MINUTE")) + F.expr("INTERVAL 1 DAY")


def minute_key(ts: Column, name: Column) -> Column:
    """Row key of a stored reading or metric: ``yyyy-MM-dd HH:mm-NAME``."""
    return F.concat(format_minute(ts), F.lit("-"), name)
