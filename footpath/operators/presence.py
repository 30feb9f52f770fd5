"""Where subscribers are: sessions, loads, commutes and trajectories from cell-network feeds.

All operators take accepted pings of any number of days (``imsi, cgi, ts, slot``),
as ``accepted_pings`` returns them, or what other operators made of these.  The
placeholder subscriber is an ordinary one here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footpath.functions import trajectory as tf
from footpath.functions.clock import wall_seconds
from footpath.functions.evaluate import evaluate_once
from footpath.functions.weblog import referrer_host
from footpath.operators import dwell as dw
from footpath.operators import transitions as tr
from footpath.operators.history import gap_sessions, peak_load

HOME_SLOT, WORK_SLOT = "00-07", "09-17"


def dwell_sessions(accepted: DataFrame, max_gap_seconds: int = dw.DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Unbroken stretches of presence per subscriber and day, with the cells in order of first appearance.

    A ping at most ``max_gap_seconds`` after the one before it continues the
    session.  Midnight ends a session; slot borders do not.
    """
    pings = dw.dedupe_pings(accepted).withColumn("day", F.col("ts").cast("date"))

    def in_order(values: Column, name: str) -> Column:
        return F.transform(F.sort_array(values), lambda x: x[name])

    gather = {"cells": F.array_distinct(in_order(F.collect_list(F.struct("ts", "cgi")), "cgi"))}
    merge = {"cells": F.array_distinct(F.flatten(in_order(F.collect_list(F.struct("session_start", "cells")), "cells")))}
    return gap_sessions(pings, ["imsi", "day"], max_gap_seconds, gather, merge)


def peak_cell_load(accepted: DataFrame, max_gap_seconds: int = dw.DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """The greatest number of subscribers at each cell at one moment of each day, and the earliest such moment.

    A subscriber is at a cell from a ping up to, but not including, the next one or the
    slot's end.  A subscriber is never at two cells at once, so arrivals less
    departures count distinct subscribers.
    """
    stays = dw.filter_dwell_gaps(dw.ping_intervals(dw.dedupe_pings(accepted), by_day=True), max_gap_seconds)
    start = wall_seconds(F.col("ts")) % 86400
    moves = F.array(F.struct(start.alias("second"), F.lit(1).alias("change")), F.struct((start + F.col("gap_seconds")).alias("second"), F.lit(-1).alias("change")))
    peaks = peak_load(stays.select("day", "cgi", F.inline(moves)), ["day", "cgi"])
    peak_start = F.timestamp_add("SECOND", F.col("second"), F.col("day").cast("timestamp_ntz"))
    return peaks.select("day", "cgi", F.col("peak").alias("peak_subscribers"), peak_start.alias("peak_start"))


def handover_flips(accepted: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Pairs of cells between which phones flip from one to the other and back within ``max_seconds``.

    The time runs from the last ping at the first cell to the first ping back there,
    with no third cell in between.  Each history is cut into pieces of ``max_seconds``.
    A piece also sees the pings of the one before it and counts the flips that end in
    it, so a window holds at most two pieces' seconds.
    """
    pings = dw.dedupe_pings(accepted).select("imsi", "ts", "cgi", wall_seconds(F.col("ts")).alias("second"))
    own = F.floor(F.col("second") / max_seconds)
    seen = pings.select("imsi", "cgi", "second", own.alias("own"), F.explode(F.array(own, own + 1)).alias("piece"))
    order = tr.Window.partitionBy("imsi", "piece").orderBy("second")
    steps = seen.withColumns({"left": F.lag("cgi").over(order), "left_at": F.lag("second").over(order)}).where("left != cgi")
    before = steps.withColumns({"first": F.lag("left").over(order), "first_at": F.lag("left_at").over(order)})
    flips = before.where((F.col("own") == F.col("piece")) & (F.col("first") == F.col("cgi")) & (F.col("second") - F.col("first_at") <= max_seconds))
    pair = F.least("left", "cgi").alias("cgi_1"), F.greatest("left", "cgi").alias("cgi_2")
    per_subscriber = flips.groupBy(*pair, "imsi").agg(F.count("*").alias("flips"))
    return per_subscriber.groupBy("cgi_1", "cgi_2").agg(F.sum("flips").alias("flips"), F.count("*").alias("subscribers"))


def _strongest(when: Column | None = None) -> Column:
    """The cell with the most stay time, ties to the greatest cell in byte order."""
    stay = F.struct("stay_seconds", "cgi")
    return F.max(stay if when is None else F.when(when, stay))["cgi"]


def commute_flows(stays: DataFrame, home_slot: str = HOME_SLOT, work_slot: str = WORK_SLOT) -> DataFrame:
    """Subscribers per pair of home cell and work cell.

    ``stays`` has (day, imsi, cgi, slot, stay_seconds).  Home is where a subscriber
    spends the most time in ``home_slot`` over all days, work likewise; who has no
    time in one of them is left out.
    """
    total = stays.where(F.col("slot").isin(home_slot, work_slot)).groupBy("imsi", "slot", "cgi").agg(F.sum("stay_seconds").alias("stay_seconds"))
    cells = total.groupBy("imsi").agg(_strongest(F.col("slot") == home_slot).alias("home_cgi"), _strongest(F.col("slot") == work_slot).alias("work_cgi"))
    return cells.dropna().groupBy("home_cgi", "work_cgi").agg(F.count("*").alias("subscribers"))


def trajectory_lines(stays: DataFrame) -> DataFrame:
    """One line ``imsi|date slot|cgi`` for each subscriber, day and slot, with the cell of the longest stay.

    Lines have the form that the next-location model reads.  Pipes and line
    ends within a field, and empty fields, are escaped (``escape_field``).
    """
    visits = stays.groupBy("imsi", "day", "slot").agg(_strongest().alias("cgi"))
    time = F.concat_ws(" ", F.col("day").cast("string"), "slot")
    return visits.select(F.concat_ws("|", tf.escape_field(F.col("imsi")), time, tf.escape_field(F.col("cgi"))).alias("line"))


def next_cells(lines: DataFrame, k: int = tr.DEFAULT_K) -> DataFrame:
    """The ``k`` likeliest next cells for each cell, learned from lines of ``trajectory_lines``."""
    moves = tr.transition_counts(tr.kept_pairs(lines))
    moves = moves.select(tf.unescape_field(F.col("loc")).alias("loc"), tf.unescape_field(F.col("next_loc")).alias("next_loc"), "cnt")
    best = tr.top_k_per_location(tr.probabilities_from_counts(moves), k)
    return best.select(F.col("loc").alias("cgi"), F.col("next_loc").alias("next_cgi"), "probability")


def with_site(tagged: DataFrame) -> DataFrame:
    """Add ``site``: the host of the sixth field of a browsing record, null where there is none."""
    url = F.get(F.split(F.regexp_replace("line", r"\t+\z", ""), "\t"), 5)
    found = evaluate_once(tagged, ["line_id", "source", "line"], {"url": F.when(F.col("source") == "NET", url)})
    return found.withColumn("site", F.when(~F.col("url").isin("", "-"), referrer_host(F.col("url")))).drop("url")


def cell_top_sites(browsed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sites that the most subscribers browse at each cell, ties by site.

    ``browsed`` has (imsi, cgi, site).
    """
    readers = browsed.where("site is not null").distinct().groupBy("cgi", "site").agg(F.count("*").alias("subscribers"))
    order = tr.Window.partitionBy("cgi").orderBy(F.desc("subscribers"), "site")
    return readers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("cgi", "rank", "site", "subscribers")
