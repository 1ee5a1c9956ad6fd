"""Column expressions shared by the operators; all are built-in Spark functions."""

from sensorlake.functions.text import (
    NUMBER_PATTERN,
    TIME_PATTERN,
    WHITE_SPACE,
    format_minute,
    number_text,
    parse_minute,
    parse_number,
    strip_ws,
)
from sensorlake.functions.time import day_end, minute_key
from sensorlake.functions.labels import label, label_sensor

__all__ = [
    "NUMBER_PATTERN",
    "TIME_PATTERN",
    "WHITE_SPACE",
    "day_end",
    "format_minute",
    "label",
    "label_sensor",
    "minute_key",
    "number_text",
    "parse_minute",
    "parse_number",
    "strip_ws",
]
