"""Text handling for wire lines, stored cells and feed messages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every field: space, tab, CR, LF and
# the no-break space.
WHITE_SPACE = " \t\r\n\u00a0"

# A decimal number: optional sign, digits with an optional point, optional
# exponent with an optional sign.  Anything else (hex, commas, words) is not.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A wall-clock minute, optionally followed by two-digit seconds that are ignored.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def strip_ws(c: Column | str) -> Column:
    """Remove white space (see ``WHITE_SPACE``) from both ends of a string.

    Most fields are padded by spaces at most, which are removed much faster when they
    are the only character to look for.
    """
    text = F.col(c) if isinstance(c, str) else c
    unspaced = F.trim(text)
    padded = reduce(or_, [unspaced.startswith(w) | unspaced.endswith(w) for w in WHITE_SPACE.strip(" ")])
    return F.when(padded, F.trim(text, F.lit(WHITE_SPACE))).otherwise(unspaced)


def parse_number(text: Column) -> Column:
    """Read stripped text as a double; null unless it is a plain decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_minute(text: Column) -> Column:
    """Read stripped text as a wall-clock minute; null unless the date and time exist.

    The pattern fixes the form, so the text can be cast, which is much faster
    than reading it by a format.
    """
    return F.when(text.rlike(TIME_PATTERN), F.substring(text, 1, 16).try_cast("timestamp"))


def format_minute(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.date_format(ts, MINUTE_FORMAT)


def number_text(value: Column) -> Column:
    """Render a double so that reading it back gives exactly the same double.

    Spark prints the shortest digits that identify the double, in plain or
    exponent notation, both of which ``parse_number`` accepts.  Numbers beyond
    the range of doubles are read as infinite and written as one such number.
    """
    infinite = F.abs(value) == float("inf")
    return F.when(infinite, F.when(value > 0, "1e999").otherwise("-1e999")).otherwise(value.cast("string"))
