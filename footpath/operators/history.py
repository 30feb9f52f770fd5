"""Long histories in bounded pieces.

One subscriber or address can own a tenth of all rows, so its history cannot be
sorted in one task.  The operators here cut each history by clock hour, work on
each hour by itself, and then join the few results at the borders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footpath.functions.clock import wall_seconds


def _number_sessions(rows: DataFrame, keys: list[str], max_gap_seconds: int) -> DataFrame:
    """Number the runs of rows whose start lies at most ``max_gap_seconds`` after the end before it."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    gap = wall_seconds(F.col("session_start")) - wall_seconds(F.lag("session_end").over(w))
    return rows.withColumn("_new", (gap > max_gap_seconds).cast("int")).withColumn("_session", F.sum(F.coalesce("_new", F.lit(0))).over(w))


def gap_sessions(events: DataFrame, keys: list[str], max_gap_seconds: int, gather: Mapping[str, Column], merge: Mapping[str, Column]) -> DataFrame:
    """Sessions of events that follow each other within ``max_gap_seconds``.

    ``events`` has one row for each ``ts`` of a key.  ``gather`` aggregates the events of a
    session within one hour, and ``merge`` the parts of a session, each with
    ``session_start``, ``session_end`` and the columns of ``gather``.  Returns the keys,
    ``session_start``, ``session_end`` and the columns of ``merge``.

    No window holds more than an hour's seconds of a key, or its parts of sessions.
    """
    pieces = [*keys, "_day", "_hour"]
    timed = events.withColumns({"_day": F.col("ts").cast("date"), "_hour": F.hour("ts"), "session_start": F.col("ts"), "session_end": F.col("ts")})
    borders = [F.min("session_start").alias("_start"), F.max("session_end").alias("_end")]
    parts = _number_sessions(timed, pieces, max_gap_seconds).groupBy(*pieces, "_session").agg(*borders, *[c.alias(name) for name, c in gather.items()])
    parts = parts.select(*keys, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), *gather)
    whole = _number_sessions(parts, keys, max_gap_seconds).groupBy(*keys, "_session").agg(*borders, *[c.alias(name) for name, c in merge.items()])
    return whole.select(*keys, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), *merge)


def peak_load(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The greatest running total of ``change`` and the earliest ``second`` that reaches it: (keys, peak, second).

    ``changes`` has ``second`` (from 0) and ``change``.  Changes of one second count
    together.  Each hour is summed up by itself; the total at its start is added
    afterwards, from one row for each hour.
    """
    hour = F.floor(F.col("second") / 3600).alias("_hour")
    per_second = changes.groupBy(*keys, hour, "second").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(*keys, "_hour").orderBy("second"))
    # The negative second makes the earliest moment the greatest.
    hours = per_second.withColumn("load", running).groupBy(*keys, "_hour").agg(
        F.sum("change").alias("change"), F.max(F.struct("load", (-F.col("second")).alias("before"))).alias("top")
    )
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    load = F.col("top.load") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    best = hours.select(*keys, F.struct(load.alias("load"), F.col("top.before")).alias("top")).groupBy(*keys).agg(F.max("top").alias("top"))
    return best.select(*keys, F.col("top.load").alias("peak"), (-F.col("top.before")).alias("second"))
