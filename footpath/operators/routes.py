"""The routes that most subscribers travel, from their trajectories.

A journey is a run of visits less than twelve hours apart.  Visits in a row at one place
are one stop.  A route is a few stops in direct succession.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footpath.functions.clock import wall_seconds
from footpath.operators.transitions import DEFAULT_MAX_GAP_HOURS


def _stops(visits: DataFrame, max_gap_hours: int) -> DataFrame:
    """The new stops of each hour of a subscriber: (imsi, ts, starts, stops).

    ``starts`` marks the first hour of a journey.  A visit without a place ends its
    journey.  It comes last in its hour, as in the next-place model.  Hours in which a
    subscriber only stays where they were have no row.
    """
    hours = visits.groupBy("imsi", "ts").agg(F.sort_array(F.collect_set("loc")).alias("places"), F.max(F.col("loc").isNull()).alias("ends"))
    before = F.lag(F.struct("ts", "places", "ends")).over(Window.partitionBy("imsi").orderBy("ts"))
    linked = hours.withColumn("before", before).where(F.size("places") > 0)
    near = wall_seconds(F.col("ts")) - wall_seconds(F.col("before.ts")) < max_gap_hours * 3600
    continues = F.coalesce(near & ~F.col("before.ends"), F.lit(False))
    stays = continues & (F.element_at("places", 1) == F.try_element_at("before.places", F.lit(-1)))
    stops = F.when(stays, F.slice("places", 2, F.size("places"))).otherwise(F.col("places"))
    return linked.select("imsi", "ts", (~continues).alias("starts"), stops.alias("stops")).where(F.size("stops") > 0)


def frequent_routes(visits: DataFrame, lengths: Sequence[int] = (3, 4, 5), k: int = 100, max_gap_hours: int = DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """For each number of stops, the ``k`` routes with the most subscribers, ties to the route first in byte order.

    ``visits`` has (imsi, ts, loc), with ``ts`` at whole hours.  Every row of new stops
    looks ahead only as far as the longest route reaches, so no window holds more
    than one row an hour of a subscriber.
    """
    stops = _stops(visits, max_gap_hours)
    order = Window.partitionBy("imsi").orderBy("ts")
    ahead: Column = F.array().cast("array<string>")
    for step in range(max(lengths) - 1, 0, -1):
        later = F.col(f"later{step}")
        ahead = F.when(later.isNull() | later["starts"], F.array().cast("array<string>")).otherwise(F.concat(later["stops"], ahead))
    leads = {f"later{step}": F.lead(F.struct("starts", "stops"), step).over(order) for step in range(1, max(lengths))}
    chains = stops.withColumns(leads).select("imsi", F.size("stops").alias("own"), F.concat("stops", F.slice(ahead, 1, max(lengths) - 1)).alias("chain"))
    first = chains.select("imsi", "chain", F.explode(F.sequence(F.lit(1), F.col("own"))).alias("first"))
    sized = first.select("imsi", "chain", "first", F.explode(F.array(*map(F.lit, lengths))).alias("stops")).where("first + stops - 1 <= size(chain)")
    travelled = sized.select("imsi", "stops", F.slice("chain", F.col("first"), F.col("stops")).alias("route")).distinct()
    counts = travelled.groupBy("stops", "route").agg(F.count("*").alias("subscribers"))
    best = Window.partitionBy("stops").orderBy(F.desc("subscribers"), "route")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("stops", "rank", "route", "subscribers")
