"""Column expressions for subscriber trajectory lines ``imsi|date slot|place``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first 13 characters of a visit time: ``yyyy-MM-dd HH``.
_SLOT_START = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])\z"


def pipe_fields(line: Column) -> Column:
    """The fields of a pipe-delimited line, with no quoting or escaping."""
    return F.split(line, r"\|")


def nonempty(value: Column) -> Column:
    """The value, or null when it is missing or empty."""
    return F.when(value != "", value)


# Characters that would end a field or a line, and the escape character itself.
_ESCAPES = (("%", "%25"), ("|", "%7C"), ("\n", "%0A"), ("\r", "%0D"))
_EMPTY = "%"


def escape_field(value: Column) -> Column:
    """Text that can stand in one field of a trajectory line; an empty text becomes ``%``."""
    for plain, escaped in _ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return F.when(value == "", _EMPTY).otherwise(value)


def unescape_field(value: Column) -> Column:
    """The text given to ``escape_field``."""
    text = value
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return F.when(value == _EMPTY, "").otherwise(text)


def slot_start(time: Column) -> Column:
    """Start of the visit slot: the first 13 characters read as ``yyyy-MM-dd HH``.

    Null for a null or shorter time, a date that does not exist, or an hour
    outside 00-23.  The end hour of the slot label is ignored.
    """
    head = F.substring(time, 1, 13)
    day = F.substring(time, 1, 10).try_cast("date")
    hour = F.substring(time, 12, 2).try_cast("int")
    valid = head.rlike(_SLOT_START) & day.isNotNull()
    return F.when(valid, F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz")))
