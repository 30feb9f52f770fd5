"""Named queries over a dataset folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables described in ``footpath.sources.tables``.
The dwell queries use the day 2026-05-06 and cuts 07-09-17-24 of
``DWELL_DATE`` and ``DWELL_CUTS``; the operators themselves take any day
and cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footpath.operators import dwell as dw
from footpath.operators import presence, rhythms, routes, visitors
from footpath.operators import transitions as tr
from footpath.operators import weblog as wl
from footpath.session import new_work_folder, work_dir
from footpath.sources import sinks, tables, text

DWELL_DATE = "2026-05-06"
DWELL_CUTS = (7, 9, 17, 24)
BACKTEST_CUTOFF = "2026-02-01 00:00:00"


# Web access log -------------------------------------------------------------


_ALL = ("ip", "ident", "remote_user", "time_local", "request", "status", "bytes", "referrer", "user_agent")
_KPI = ("ip", "request", "status", "bytes", "referrer", "user_agent")


def _parsed_log(spark: SparkSession, folder: str, fields: tuple[str, ...] = _ALL) -> DataFrame:
    """The parsed access log with only ``fields`` extracted."""
    return wl.parse_access_log(tables.access_log(spark, folder), fields)


def scan_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every access-log line with its file, as read for the KPI jobs."""
    return tables.access_log(spark, folder)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed_log(spark, folder)


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return wl.malformed_log_lines(tables.access_log(spark, folder))


def exclude_requests(spark: SparkSession, folder: str) -> DataFrame:
    return wl.exclude_requests(_parsed_log(spark, folder, ("request",))).select("line_id", "request")


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    return wl.filter_status(_parsed_log(spark, folder, ("status",))).select("line_id", "status")


def drop_robots(spark: SparkSession, folder: str) -> DataFrame:
    return wl.drop_robots(_parsed_log(spark, folder, ("user_agent",))).select("line_id", "user_agent")


def drop_listed_robots(spark: SparkSession, folder: str) -> DataFrame:
    log = _parsed_log(spark, folder, ("user_agent",))
    return wl.drop_listed_robots(log, tables.robot_agents(spark, folder)).select("line_id", "user_agent")


def referrer_host(spark: SparkSession, folder: str) -> DataFrame:
    return wl.referrer_hosts(_parsed_log(spark, folder, ("referrer",)))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return wl.page_views(_parsed_log(spark, folder, ("request", "status", "user_agent")))


def unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    return wl.unique_ips(_parsed_log(spark, folder, ("ip", "user_agent")))


def approx_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    return wl.approx_unique_ips(_parsed_log(spark, folder, ("ip", "user_agent")))


def bytes_served(spark: SparkSession, folder: str) -> DataFrame:
    return wl.bytes_served(_parsed_log(spark, folder, ("bytes",)))


def referrer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wl.referrer_counts(_parsed_log(spark, folder, ("request", "referrer")))


def referrer_counts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return wl.referrer_counts(_parsed_log(spark, folder, ("request", "referrer")), legacy_trim=True)


def top_referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return wl.top_referrer_hosts(wl.referrer_counts(_parsed_log(spark, folder, ("request", "referrer"))), k=20)


def web_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return wl.web_kpi_summary(_parsed_log(spark, folder, _KPI))


def web_kpi_text(spark: SparkSession, folder: str) -> DataFrame:
    return wl.web_kpi_text(_parsed_log(spark, folder, _KPI))


def daily_web_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return wl.daily_web_kpis(_parsed_log(spark, folder, _KPI + ("time_local",)))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return wl.top_pages(_parsed_log(spark, folder, ("request", "status", "user_agent")), k=20)


def ua_robot_classification(spark: SparkSession, folder: str) -> DataFrame:
    log = _parsed_log(spark, folder, ("request", "status", "user_agent"))
    return wl.ua_robot_classification(log, tables.robot_agents(spark, folder))


def robot_hits_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return wl.robot_hits_by_kind(_parsed_log(spark, folder, ("ip", "user_agent")), tables.robot_agents(spark, folder))


_VIEW = ("ip", "time_local", "request", "status", "user_agent")


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.web_sessions(_parsed_log(spark, folder, _VIEW))


def ad_call_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.ad_call_attribution(_parsed_log(spark, folder, _VIEW))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.visitor_retention(_parsed_log(spark, folder, ("ip", "time_local", "user_agent")))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.broken_links(_parsed_log(spark, folder, ("request", "status", "referrer")))


def weekly_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Store each day's visitor summary, then answer every week from the summaries."""
    path = new_work_folder(spark, "daily-visitors")
    visitors.write_daily_visitors(_parsed_log(spark, folder, ("ip", "time_local", "user_agent")), path)
    return visitors.weekly_unique_ips(spark, path)


# Cell dwell time ------------------------------------------------------------


def scan_station_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return dw.scan_station_feeds(tables.feed_lines(spark, folder))


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return dw.scan_station_feeds(tables.feed_lines(spark, folder))


def decode_pings(spark: SparkSession, folder: str) -> DataFrame:
    return dw.decode_pings(_tagged(spark, folder))


def filter_day(spark: SparkSession, folder: str) -> DataFrame:
    return dw.filter_day(dw.decode_pings(_tagged(spark, folder)), DWELL_DATE)


def parse_ping_time(spark: SparkSession, folder: str) -> DataFrame:
    return dw.parse_ping_time(dw.filter_day(dw.decode_pings(_tagged(spark, folder)), DWELL_DATE))


def assign_slot(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_ping_time(spark, folder)
    return dw.assign_slot(parsed, DWELL_CUTS).select("line_id", "imsi", "cgi", "ts", "slot", "slot_end_hour")


def classify_pings(spark: SparkSession, folder: str) -> DataFrame:
    return dw.classify_pings(_tagged(spark, folder), DWELL_DATE, DWELL_CUTS)


def dedupe_pings(spark: SparkSession, folder: str) -> DataFrame:
    accepted = dw.accepted_pings_for_day(_tagged(spark, folder), DWELL_DATE, DWELL_CUTS)
    return dw.dedupe_pings(accepted).select("imsi", "slot", "ts", "cgi")


def ping_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return dw.ping_intervals(dedupe_pings(spark, folder))


def filter_dwell_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return dw.filter_dwell_gaps(ping_intervals(spark, folder))


def dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return dw.dwell_time(_tagged(spark, folder), DWELL_DATE, DWELL_CUTS)


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dw.reject_counts(classify_pings(spark, folder))


def dwell_text(spark: SparkSession, folder: str) -> DataFrame:
    return dw.dwell_text(dwell_time(spark, folder))


def dwell_time_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return dw.dwell_time_all_days(_tagged(spark, folder), DWELL_CUTS)


def reject_counts_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return dw.reject_counts(dw.classify_pings(_tagged(spark, folder), None, DWELL_CUTS))


def cell_dwell_totals(spark: SparkSession, folder: str) -> DataFrame:
    return dw.cell_dwell_totals(dwell_time(spark, folder))


def approx_cell_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return dw.approx_cell_subscribers(dwell_time(spark, folder))


def dwell_by_subscriber_slot(spark: SparkSession, folder: str) -> DataFrame:
    return dw.dwell_by_subscriber_slot(dwell_time(spark, folder))


def cell_hourly_footfall(spark: SparkSession, folder: str) -> DataFrame:
    accepted = dw.accepted_pings_for_day(_tagged(spark, folder), DWELL_DATE, DWELL_CUTS)
    return dw.cell_hourly_footfall(accepted.withColumn("reason", F.lit(None).cast("string")))


def rejected_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dw.rejected_feed_lines(tables.feed_lines(spark, folder), DWELL_DATE, DWELL_CUTS)


# Presence over all days -----------------------------------------------------


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pings of every day in the feeds."""
    return dw.accepted_pings(dw.classify_pings(_tagged(spark, folder), None, DWELL_CUTS))


def peak_cell_load(spark: SparkSession, folder: str) -> DataFrame:
    return presence.peak_cell_load(_accepted(spark, folder))


def dwell_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return presence.dwell_sessions(_accepted(spark, folder))


def handover_flips(spark: SparkSession, folder: str) -> DataFrame:
    return presence.handover_flips(_accepted(spark, folder))


def commute_flows(spark: SparkSession, folder: str) -> DataFrame:
    return presence.commute_flows(dw.daily_stays(_accepted(spark, folder)))


def next_cell_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trajectories that the feeds hold as text, and learn the next-location model from them."""
    path = new_work_folder(spark, "trajectories")
    sinks.write_lines(presence.trajectory_lines(dw.daily_stays(_accepted(spark, folder))), path)
    return presence.next_cells(text.read_trajectory_lines(spark, path))


def cell_top_sites(spark: SparkSession, folder: str) -> DataFrame:
    browsed = dw.classify_pings(presence.with_site(_tagged(spark, folder)), None, DWELL_CUTS, carry=("site",))
    return presence.cell_top_sites(browsed.where("reason is null").select("imsi", "cgi", "site"))


def cell_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Four groups of cells by the hours at which people are there; the profiles are stored, as grouping reads them often."""
    path = new_work_folder(spark, "cell-profiles")
    rhythms.cell_profiles(_accepted(spark, folder)).write.parquet(path)
    return rhythms.group_profiles(spark.read.parquet(path)).select("cgi", "subscriber_hours", "cell_group", "distance")


# Next location --------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.visit_lines(spark, folder)


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return tr.slot_start_time(tr.scan_trajectory(_lines(spark, folder)))


def scan_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return tr.scan_trajectory(_lines(spark, folder))


def slot_start_time(spark: SparkSession, folder: str) -> DataFrame:
    return _timed(spark, folder)


def trajectory_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trajectory_rejects(_timed(spark, folder))


def rejected_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tr.rejected_visit_lines(_lines(spark, folder))


def _weighted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tr.weighted_pairs(tr.valid_visits(_timed(spark, folder)))


def consecutive_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tr.expand_pairs(_weighted_pairs(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return tr.kept_pairs(_lines(spark, folder))


def filter_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return tr.expand_pairs(_kept(spark, folder))


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tr.transition_counts(_kept(spark, folder))


def origin_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tr.origin_totals(_kept(spark, folder))


def join_origin_totals(spark: SparkSession, folder: str) -> DataFrame:
    counts = tr.transition_counts(_kept(spark, folder))
    return tr.join_origin_totals(counts, tr.origin_totals_from_counts(counts))


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return tr.transition_probabilities(join_origin_totals(spark, folder))


def top_k_per_location(spark: SparkSession, folder: str) -> DataFrame:
    return tr.top_k_per_location(transition_probabilities(spark, folder), k=3)


def next_location(spark: SparkSession, folder: str) -> DataFrame:
    return tr.next_location(_lines(spark, folder))


def two_step_transitions(spark: SparkSession, folder: str) -> DataFrame:
    probs = tr.probabilities_from_counts(tr.transition_counts(_kept(spark, folder)))
    return tr.two_step_transitions(probs)


def location_rank(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    probs = tr.probabilities_from_counts(tr.transition_counts(_kept(spark, folder)))
    return tr.location_rank(probs)


def predict_next_location(spark: SparkSession, folder: str) -> DataFrame:
    return tr.predict_from_groups(tr.visit_groups(tr.valid_visits(_timed(spark, folder))))


def next_location_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return tr.next_location_backtest(_kept(spark, folder), BACKTEST_CUTOFF)


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.frequent_routes(tr.valid_visits(_timed(spark, folder)))
