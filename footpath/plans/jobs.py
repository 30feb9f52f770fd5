"""End-to-end batch jobs: read raw text inputs, compute, write outputs.

Each job refuses to overwrite an existing output path: every write uses
Spark's ``errorifexists`` mode, which checks the path before running the
job.  Run from a shell::

    python -m footpath.plans.jobs web-kpis <log path> <output folder>
    python -m footpath.plans.jobs daily-web-kpis <log path> <output folder>
    python -m footpath.plans.jobs dwell <feed folder> <output path> <yyyy-MM-dd> <cuts, e.g. 07-09-17-24>
    python -m footpath.plans.jobs dwell-all-days <feed folder> <output folder> <cuts>
    python -m footpath.plans.jobs trajectories <feed folder> <output path> <cuts>
    python -m footpath.plans.jobs next-location <trajectory path> [quarantine folder]
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footpath.functions import feeds as ff
from footpath.operators import dwell as dw
from footpath.operators import presence
from footpath.operators import transitions as tr
from footpath.operators import weblog as wl
from footpath.sources import sinks, text


def run_web_kpis(spark: SparkSession, log_path: str, out_dir: str, quarantine: bool = True) -> None:
    """Write the four web KPIs, each to its own folder under ``out_dir``.

    ``page_views``, ``unique_ips`` and ``bytes_served`` are one line
    ``<TAB>value``; ``referrer_counts`` is one file of ``host<TAB>hits`` lines
    in byte order of host.  The log is read twice: once for the three scalar
    figures together, once for the referrer counts.  With ``quarantine`` the
    lines that do not parse go to ``malformed_lines`` as Parquet.
    """
    names = ["page_views", "unique_ips", "bytes_served", "referrer_counts"] + ["malformed_lines"] * bool(quarantine)
    sinks.require_absent(spark, [os.path.join(out_dir, name) for name in names])
    lines = text.read_log_lines(spark, log_path)
    log = wl.parse_access_log(lines)
    # One pass computes the three scalar figures, each with its own filters.
    summary = wl.web_kpi_summary(log).first()
    for name, value in (
        ("page_views", summary.page_views),
        ("unique_ips", summary.unique_ips),
        ("bytes_served", summary.total_bytes),
    ):
        one_line = spark.createDataFrame([(f"\t{value}",)], "value string")
        sinks.write_lines(one_line, os.path.join(out_dir, name))
    sinks.write_keyed_kpi(wl.referrer_counts(log), os.path.join(out_dir, "referrer_counts"), "referrer_host", "hits")
    if quarantine:
        sinks.write_quarantine(wl.malformed_log_lines(lines), os.path.join(out_dir, "malformed_lines"))


def run_daily_web_kpis(spark: SparkSession, log_path: str, out_dir: str) -> None:
    """Write page views, unique addresses and bytes per day, one folder per day."""
    log = wl.parse_access_log(text.read_log_lines(spark, log_path))
    sinks.write_by_day(wl.daily_web_kpis(log), out_dir)


def _reject_metrics(classified: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    reason = F.col("reason")
    observed = classified.observe(observation, *[F.count_if(reason == r).alias(r) for r in ff.REJECT_REASONS])
    return observed, observation


def run_dwell(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    date: str,
    cuts: Sequence[int] | str = dw.DEFAULT_CUTS,
    quarantine_path: str | None = None,
) -> dict[str, int]:
    """Write ``imsi|cgi|slot|minutes`` lines for one day; return reject counts by reason.

    The date and cuts are checked before any Spark job; a feed file named
    neither ``POS*`` nor ``NET*`` fails the job.  Reject counts are gathered
    while the dwell output is written (an observation on the classified
    lines), so the feed is read once.  With ``quarantine_path`` the rejected
    lines are also written there, with their reason.
    """
    cuts = ff.validate_cuts(cuts)
    ff.validate_date(date)
    feeds = text.read_station_feeds(spark, feed_path)
    classified, observation = _reject_metrics(dw.classify_pings(dw.scan_station_feeds(feeds), date, cuts), "rejects")
    sinks.write_dwell_text(dw.dwell_from_classified(classified), out_path)
    counts = {r: int(observation.get.get(r, 0) or 0) for r in ff.REJECT_REASONS}
    if quarantine_path:
        sinks.write_quarantine(dw.rejected_feed_lines(feeds, date, cuts), quarantine_path)
    return counts


def run_dwell_all_days(
    spark: SparkSession, feed_path: str, out_dir: str, cuts: Sequence[int] | str = dw.DEFAULT_CUTS
) -> dict[str, int]:
    """Write dwell rows for every day in the feeds, one Parquet folder per day; return reject counts."""
    cuts = ff.validate_cuts(cuts)
    feeds = text.read_station_feeds(spark, feed_path)
    all_days = dw.classify_pings(dw.scan_station_feeds(feeds), None, cuts)
    classified, observation = _reject_metrics(all_days, "rejects_all")
    dwell = dw.dwell_from_classified(classified, by_day=True).select("day", "imsi", "cgi", "slot", "stay_minutes")
    sinks.write_by_day(dwell, out_dir)
    return {r: int(observation.get.get(r, 0) or 0) for r in ff.REJECT_REASONS}


def run_trajectories(spark: SparkSession, feed_path: str, out_path: str, cuts: Sequence[int] | str = dw.DEFAULT_CUTS) -> None:
    """Write each subscriber's main cell per day and slot as lines that ``run_next_location`` reads."""
    feeds = dw.scan_station_feeds(text.read_station_feeds(spark, feed_path))
    accepted = dw.accepted_pings(dw.classify_pings(feeds, None, ff.validate_cuts(cuts)))
    sinks.write_lines(presence.trajectory_lines(dw.daily_stays(accepted)), out_path)


def run_next_location(
    spark: SparkSession, path: str, show: bool = True, quarantine_path: str | None = None
) -> DataFrame:
    """Read trajectory files with a declared schema and return the model, printing every row of it.

    With ``quarantine_path`` the lines that cannot become visits (no
    subscriber, unreadable time) are written there as Parquet, with their
    reason.
    """
    if quarantine_path:
        rejected = tr.rejected_visit_lines(text.read_trajectory_lines(spark, path))
        sinks.write_quarantine(rejected, quarantine_path)
    visits = text.read_trajectory(spark, path)
    timed = tr.slot_start_time(visits.select("line_id", "imsi", "time", "loc"))
    model = tr.next_location_from_pairs(tr.filter_transitions(tr.weighted_pairs(tr.valid_visits(timed))))
    if show:
        for row in model.orderBy("loc", F.col("probability").desc(), "next_loc").toLocalIterator():
            print(f"{row.loc}\t{'' if row.next_loc is None else row.next_loc}\t{row.probability}")
    return model


def main(argv: list[str]) -> int:
    if not argv:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"footpath-{argv[0]}").getOrCreate()
    command, args = argv[0], argv[1:]
    if command == "web-kpis" and len(args) == 2:
        run_web_kpis(spark, *args)
    elif command == "daily-web-kpis" and len(args) == 2:
        run_daily_web_kpis(spark, *args)
    elif command == "dwell" and len(args) == 4:
        counts = run_dwell(spark, args[0], args[1], args[2], args[3])
        for reason, n in counts.items():
            print(f"{reason}\t{n}")
    elif command == "dwell-all-days" and len(args) == 3:
        counts = run_dwell_all_days(spark, *args)
        for reason, n in counts.items():
            print(f"{reason}\t{n}")
    elif command == "trajectories" and len(args) == 3:
        run_trajectories(spark, *args)
    elif command == "next-location" and len(args) in (1, 2):
        run_next_location(spark, args[0], quarantine_path=args[1] if len(args) == 2 else None)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
