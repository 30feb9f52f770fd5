"""Arithmetic on wall-clock times, which have no zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from the start of 1970 to a TIMESTAMP_NTZ, every day having 86,400.

    Spark's own differences of such times go through the session's time zone, where
    a change to summer time would add or lose an hour.
    """
    days = F.date_diff(ts.cast("date"), F.lit(dt.date(1970, 1, 1))).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
