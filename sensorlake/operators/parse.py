"""Parsing wire lines into readings, and rendering readings back into lines.

A line is ``SENSOR | yyyy-MM-dd HH:mm | VALUE``.  Fields are split at every
``|`` and stripped of white space; fields after the third are ignored.
Every step is a built-in expression, so parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import (
    format_minute,
    number_text,
    parse_minute,
    parse_number,
    strip_ws,
)

# Error codes, from worst to mildest.  A ``bad_value`` line is still a
# reading (its value counts as 0); the other two are quarantined.
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"
BAD_VALUE = "bad_value"
QUARANTINED = [MISSING_FIELD, BAD_TIME]


def line_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """Number of fields of a line, and the first three, stripped."""
    parts = F.split(line, r"\|", -1)
    return (
        F.size(parts),
        strip_ws(F.get(parts, 0)),
        strip_ws(F.get(parts, 1)),
        strip_ws(F.get(parts, 2)),
    )


def parse_lines(records: DataFrame, line: str = "line") -> DataFrame:
    """Add ``sensor``, ``ts``, ``value`` and ``error`` parsed from column ``line``.

    ``error`` is ``missing_field`` for a null line, fewer than three fields or
    an empty sensor; else ``bad_time`` when the time is not an existing
    minute; else ``bad_value`` when the value is not a decimal number, and
    then ``value`` is 0; else null.  ``sensor`` is the first field as sent.
    ``ts`` and ``value`` are null for the two quarantined errors.

    Each field is split, stripped and converted once; the intermediate
    columns keep Catalyst from repeating the conversions per output column.
    """
    n, f_sensor, f_time, f_value = line_fields(F.col(line))
    fielded = records.withColumns(
        {"_n": n, "sensor": f_sensor, "_minute": parse_minute(f_time), "_number": parse_number(f_value)}
    )
    error = (
        F.when(F.col(line).isNull() | (F.col("_n") < 3) | (F.col("sensor") == ""), F.lit(MISSING_FIELD))
        .when(F.col("_minute").isNull(), F.lit(BAD_TIME))
        .when(F.col("_number").isNull(), F.lit(BAD_VALUE))
    )
    usable_row = error.isNull() | (error == BAD_VALUE)
    return fielded.withColumns(
        {
            "error": error,
            "ts": F.when(usable_row, F.col("_minute")),
            "value": F.when(error.isNull(), F.col("_number")).when(error == BAD_VALUE, F.lit(0.0)),
        }
    ).drop("_n", "_minute", "_number")


def reading_part(line: Column) -> Column:
    """The first three fields of a line, which are all that parsing reads."""
    return F.substring_index(line, "|", 3)


def usable(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` that are readings: no error, or only a bad value."""
    return parsed.filter(F.col("error").isNull() | (F.col("error") == BAD_VALUE))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` set aside: a missing field or an unusable time."""
    return parsed.filter(F.col("error").isin(QUARANTINED))


def encode_line(sensor: Column, ts: Column, value: Column) -> Column:
    """Wire line ``SENSOR | yyyy-MM-dd HH:mm | VALUE`` that parses back exactly."""
    return F.concat_ws(" | ", sensor, format_minute(ts), number_text(value))


def storage_fields(records: DataFrame, line: str = "line") -> DataFrame:
    """Shape lines into stored-row texts without checking them.

    Lines with fewer than three fields give no row.  ``row_key`` is the
    datetime text, ``-``, then the sensor text, so keys sort by time first.
    """
    n, f_sensor, f_time, f_value = line_fields(F.col(line))
    return (
        records.filter(F.col(line).isNotNull() & (n >= 3))
        .withColumn("sensor_text", f_sensor)
        .withColumn("datetime_text", f_time)
        .withColumn("value_text", f_value)
        .withColumn("row_key", F.concat(F.col("datetime_text"), F.lit("-"), F.col("sensor_text")))
    )

