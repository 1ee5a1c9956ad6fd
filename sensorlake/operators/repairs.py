"""Repair lines whose reading would be set aside, lost or counted as 0."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import parse_minute, parse_number
from sensorlake.operators.parse import line_fields
from sensorlake.operators.records import RECORD_KEY
from sensorlake.session import small_side


def _folded(name: str) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def _respelled_time(text: Column) -> Column:
    """A time with a ``T`` before the hour, or with a date as dd/MM/yyyy, in the usual form."""
    spaced = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T(?=[0-9])", "$1 ")
    turned = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?= )", "$3-$2-$1")
    return F.when(text.contains("/"), turned).otherwise(spaced)


def repair_readings(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings that lines give only once repaired, and which repairs they needed.

    ``renamed``: the sensor is in the catalog under one name that differs in the
    case of A to Z only.  ``redated``: the time has a ``T`` before the hour, or
    the date is dd/MM/yyyy.  ``revalued``: the value has a decimal comma.

    Copies of a record are removed last, when only repaired rows are left to shuffle.
    """
    n, sensor, time, value = line_fields(F.col("line"))
    fielded = records.filter(n >= 3).select(*RECORD_KEY, sensor.alias("sent"), time.alias("time"), value.alias("number"))
    names = catalog.filter("sensor is not null").groupBy(_folded("sensor").alias("folded")).agg(F.collect_set("sensor").alias("names"))
    known = F.array_contains("names", F.col("sent"))
    comma = F.when(F.length("number") - F.length(F.translate("number", ",", "")) == 1, F.translate("number", ",", "."))
    read = (
        fielded.withColumn("folded", _folded("sent"))
        .join(small_side(names), "folded")
        .filter(known | (F.size("names") == 1))
        .withColumns({"right_ts": parse_minute(F.col("time")), "right_value": parse_number(F.col("number"))})
    )
    repaired = read.select(
        *RECORD_KEY,
        F.when(known, F.col("sent")).otherwise(F.get("names", F.lit(0))).alias("sensor"),
        F.coalesce("right_ts", parse_minute(_respelled_time(F.col("time")))).alias("ts"),
        F.coalesce("right_value", parse_number(comma)).alias("value"),
        (~known).alias("renamed"),
        F.col("right_ts").isNull().alias("redated"),
        F.col("right_value").isNull().alias("revalued"),
    )
    return repaired.filter("(renamed or redated or revalued) and ts is not null and value is not null").distinct()
