"""What visitors of a web site do over time: visits, returns, dead links and answered ads.

All operators take the parsed access log.  Times are those written in the log, with the
offset ignored; a visitor is an address as written, ``-`` included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footpath.functions import weblog as wf
from footpath.functions.clock import wall_seconds
from footpath.functions.evaluate import evaluate_once
from footpath.operators import weblog as wl
from footpath.operators.history import gap_sessions

SESSION_GAP_SECONDS = AD_SECONDS = 30 * 60
_PIECE_SECONDS = 300
_SKETCH_BITS = 13


def _timed(log: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with a real time, as ``ts``."""
    timed = evaluate_once(log, [*keep, "time_local"], {"day": wf.log_day(F.col("time_local"))})
    return timed.where("day is not null").select(*keep, wf.log_time(F.col("day"), F.col("time_local")).alias("ts"))


def web_sessions(log: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Page views grouped into visits, with their length and their first and last page.

    Page views of one address more than ``max_gap_seconds`` apart belong to different
    visits.  Views of one second are in the order of ``line_id``.  They are counted
    together before the rows are dealt by address, so a busy address costs at
    most one row a second.
    """
    views = _timed(log.where(wl.page_view_condition()), ["ip", "line_id", "request"])
    view = F.struct("line_id", wf.request_page(F.col("request")).alias("page"))
    seconds = views.groupBy("ip", "ts").agg(F.count("*").alias("page_views"), F.min(view).alias("entry"), F.max(view).alias("exit"))
    gather = {"page_views": F.sum("page_views"), "entry": F.min_by("entry", "ts"), "exit": F.max_by("exit", "ts")}
    merge = {"page_views": F.sum("page_views"), "entry": F.min_by("entry", "session_start"), "exit": F.max_by("exit", "session_start")}
    return gap_sessions(seconds, ["ip"], max_gap_seconds, gather, merge).select(
        "ip", "session_start", "session_end", "page_views", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page")
    )


def visitor_retention(log: DataFrame) -> DataFrame:
    """How many of the visitors first seen on each day come back on each later day.

    Every address is reduced to its set of days, so the log is read once.
    ``share`` is relative to all visitors with the same first day.
    """
    days = wl.drop_robots(log).select("ip", wf.log_day(F.col("time_local")).alias("day")).where("day is not null").distinct()
    visits = days.groupBy("ip").agg(F.collect_list("day").alias("days"))
    returns = visits.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = returns.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count("*").alias("visitors"))
    group = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / group)


def broken_links(log: DataFrame, status: int = 404) -> DataFrame:
    """Requests that were not found, by page and whole referrer; an absent referrer is ''."""
    referrer = F.when(F.col("referrer") == "-", "").otherwise(F.coalesce("referrer", F.lit("")))
    missing = log.where(F.col("status") == status).select(wf.request_page(F.col("request")).alias("page"), referrer.alias("referrer"))
    return missing.groupBy("page", "referrer").agg(F.count("*").alias("hits"))


def ad_call_attribution(log: DataFrame, max_seconds: int = AD_SECONDS) -> DataFrame:
    """The latest ad call of the same address in the ``max_seconds`` before each page view.

    An address's history is cut into pieces of five minutes.  The last ad call
    of a piece is handed on to the pieces it can still count in, so each piece finds
    its answers by itself.
    """
    marked = wf.has_ad_marker(F.col("request"))
    timed = _timed(log.where(~wf.is_robot_agent(F.col("user_agent")) & (marked | wl.page_view_condition())), ["ip", "line_id", "request"])
    piece = F.floor(wall_seconds(F.col("ts")) / _PIECE_SECONDS)
    events = timed.select("ip", piece.alias("piece"), "ts", "line_id", marked.alias("is_ad"))
    last = events.where("is_ad").groupBy("ip", "piece").agg(F.max(F.struct("ts", "line_id")).alias("ad"))
    reach = -(-max_seconds // _PIECE_SECONDS)
    later = F.explode(F.sequence(F.col("piece") + 1, F.col("piece") + reach))
    earlier = last.select("ip", later.alias("piece"), "ad.ts", "ad.line_id", F.lit(True).alias("is_ad"))
    order = Window.partitionBy("ip", "piece").orderBy("ts", "line_id")
    ad = F.last(F.when(F.col("is_ad"), F.struct("ts", "line_id")), ignorenulls=True).over(order)
    found = events.unionByName(earlier).withColumn("ad", ad).where(~F.col("is_ad"))
    seconds = wall_seconds(F.col("ts")) - wall_seconds(F.col("ad.ts"))
    near = seconds <= max_seconds
    return found.select("line_id", F.when(near, F.col("ad.line_id")).alias("ad_line_id"), F.when(near, seconds).alias("seconds_since_ad"))


def write_daily_visitors(log: DataFrame, path: str) -> None:
    """Store one mergeable summary of the visitors of each day: (day, visitors)."""
    visitor = F.when(~wf.is_robot_agent(F.col("user_agent")), F.col("ip"))
    days = log.select(wf.log_day(F.col("time_local")).alias("day"), visitor.alias("ip")).where("day is not null")
    days.groupBy("day").agg(F.hll_sketch_agg("ip", F.lit(_SKETCH_BITS)).alias("visitors")).write.parquet(path)


def weekly_unique_ips(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Estimated visitors over the ``days`` days up to each stored day, from the summaries alone.

    The standard error is about 1 %.  Days without a summary have no row and add nothing.
    """
    stored = spark.read.parquet(path)
    counted = stored.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "visitors", F.col("day").alias("own"))
    weeks = counted.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("weekly_unique_ips"), F.max("own").alias("last"))
    return weeks.where("last = day").select("day", "weekly_unique_ips")
