"""Cell dwell time from location-update (``POS``) and browsing (``NET``) feeds.

Pipeline for one day and a set of slot cut points::

    feed lines -> tag source -> decode -> classify (reject reason | ts, slot)
               -> dedupe per (imsi, slot, second) -> intervals to the next ping
               -> keep intervals <= 60 min -> minutes per (imsi, cgi, slot)

Plan shape.  Equal pings collapse in a hash aggregate with a step before the
exchange.  Then only the greatest cell of each second is kept, so the
interval window over ``(imsi, slot)`` sorts at most 86,400 rows per group
and day, whatever the skew of the raw feed.  The final sum groups by
``(imsi, cgi, slot)``, which the window's ``(imsi, slot)`` partitioning
already satisfies, so it adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footpath.functions import feeds as ff
from footpath.functions.clock import wall_seconds
from footpath.functions.evaluate import evaluate_once

DEFAULT_CUTS = (7, 9, 17, 24)
DEFAULT_MAX_GAP_SECONDS = 3600


class FeedNameError(ValueError):
    """A feed file whose name starts with neither ``POS`` nor ``NET`` (raised by text readers)."""


def scan_station_feeds(feeds: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tag each feed line by the case-sensitive prefix of its file name.

    ``feeds`` has ``line_id``, ``file_name`` and ``line``.  A file named
    neither ``POS*`` nor ``NET*`` fails the job with an error naming the
    file: the tag is a ``raise_error`` for such a name, so the check costs no
    pass of its own and works on streams as well.  ``carry`` names further
    input columns passed through (such as ``file_name``).
    """
    name = F.col("file_name")
    source = (
        F.when(name.startswith(ff.POS), F.lit(ff.POS))
        .when(name.startswith(ff.NET), F.lit(ff.NET))
        .otherwise(F.raise_error(F.concat(F.lit("feed file "), name, F.lit(" is neither a POS nor a NET feed"))))
    )
    return feeds.select("line_id", source.alias("source"), "line", *[c for c in carry if c != "line"])


def _split(tagged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tagged lines with ``parts``: the fields after trailing tabs are removed, split once."""
    keep = ["line_id", "source", *carry]
    return evaluate_once(tagged, keep, {"parts": F.split(ff.strip_trailing_tabs(F.col("line")), "\t")})


def _fields(source: Column, parts: Column) -> tuple[Column, Column, Column, Column]:
    """``(field count, imsi, cgi, time)`` of a split feed line under its layout."""
    pos_need, pos_imsi, pos_cgi, pos_time = ff.FEED_LAYOUTS[ff.POS]
    net_need, net_imsi, net_cgi, net_time = ff.FEED_LAYOUTS[ff.NET]
    is_pos = source == ff.POS
    enough = F.size(parts) >= F.when(is_pos, F.lit(pos_need)).otherwise(F.lit(net_need))
    imsi = F.get(parts, F.when(is_pos, F.lit(pos_imsi)).otherwise(F.lit(net_imsi)))
    cgi = F.get(parts, F.when(is_pos, F.lit(pos_cgi)).otherwise(F.lit(net_cgi)))
    time = F.get(parts, F.when(is_pos, F.lit(pos_time)).otherwise(F.lit(net_time)))
    return enough, imsi, cgi, time


def decode_pings(tagged: DataFrame) -> DataFrame:
    """Project both layouts onto ``(line_id, source, imsi, cgi, time)``; short lines vanish.

    Trailing tabs are removed before splitting on tabs.  Values stay as text.
    """
    enough, imsi, cgi, time = _fields(F.col("source"), F.col("parts"))
    return _split(tagged).filter(enough).select(
        "line_id", "source", imsi.alias("imsi"), cgi.alias("cgi"), time.alias("time")
    )


def filter_day(decoded: DataFrame, date: str) -> DataFrame:
    """Keep decoded pings whose time text starts with ``date`` (compared as text)."""
    ff.validate_date(date)
    return decoded.filter(ff.has_date_prefix(F.col("time"), date))


def _day_start(time: Column) -> Column:
    return ff.real_date_prefix(time).cast("timestamp_ntz")


def parse_ping_time(day_pings: DataFrame) -> DataFrame:
    """Parse the time text to a TIMESTAMP_NTZ at whole seconds, dropping unreadable times."""
    clocked = evaluate_once(day_pings, ["line_id", "imsi", "cgi", "time"], {"clock": ff.clock_text(F.col("time"))})
    ts = ff.add_seconds(_day_start(F.col("time")), ff.clock_text_seconds(F.col("clock")))
    return clocked.select("line_id", "imsi", "cgi", ts.alias("ts")).filter(F.col("ts").isNotNull())


def assign_slot(parsed: DataFrame, cuts: Sequence[int] = DEFAULT_CUTS) -> DataFrame:
    """Add ``slot`` (``lo-hi``) and ``slot_end_hour``; hours at or past the last cut drop out."""
    cuts = ff.validate_cuts(cuts)
    hour = F.hour("ts")
    return (
        parsed.withColumn("slot", ff.slot_label(hour, cuts))
        .withColumn("slot_end_hour", ff.slot_end_hour(hour, cuts))
        .filter(F.col("slot").isNotNull())
    )


def classify_pings(
    tagged: DataFrame, date: str | None, cuts: Sequence[int] = DEFAULT_CUTS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every feed line with its reject reason, or, when accepted, its ts and slot.

    Checks run in order and the first failure names the reason: too few
    fields ``LINESKIP``; time not starting with ``date`` ``OUTOFTIMESKIP``;
    unreadable clock ``TIMESKIP``; hour at or past the last cut
    ``OUTOFTIMESKIP``.  With ``date=None`` every real ``yyyy-MM-dd`` prefix
    passes the date check, which processes all days in one run.

    ``tagged`` has ``line_id``, ``source`` and ``line``.  Output columns:
    ``line_id, reason, imsi, cgi, ts, slot``, then the ``carry`` columns.
    """
    cuts = ff.validate_cuts(cuts)
    if date is not None:
        ff.validate_date(date)
    enough, imsi, cgi, time = _fields(F.col("source"), F.col("parts"))
    once = {"enough": enough, "imsi": imsi, "cgi": cgi, "time": time, "clock": ff.clock_text(time)}
    if date is None:
        once["day_start"] = _day_start(time)
    fields = evaluate_once(_split(tagged, carry), ["line_id", *carry], once)
    enough, imsi, cgi, time = F.col("enough"), F.col("imsi"), F.col("cgi"), F.col("time")
    if date is None:
        day_start = F.col("day_start")
        date_ok = day_start.isNotNull()
    else:
        day_start = F.lit(date).cast("date").cast("timestamp_ntz")
        date_ok = ff.has_date_prefix(time, date)
    secs = ff.clock_text_seconds(F.col("clock"))
    hour = F.floor(secs / 3600).cast("int")
    slot = ff.slot_label(hour, cuts)
    reason = (
        F.when(~enough, F.lit(ff.LINESKIP))
        .when(~date_ok, F.lit(ff.OUTOFTIMESKIP))
        .when(secs.isNull(), F.lit(ff.TIMESKIP))
        .when(slot.isNull(), F.lit(ff.OUTOFTIMESKIP))
    )
    accepted = reason.isNull()
    return fields.select(
        "line_id",
        reason.alias("reason"),
        F.when(accepted, imsi).alias("imsi"),
        F.when(accepted, cgi).alias("cgi"),
        F.when(accepted, ff.add_seconds(day_start, secs)).alias("ts"),
        F.when(accepted, slot).alias("slot"),
        *carry,
    )


def accepted_pings_for_day(tagged: DataFrame, date: str, cuts: Sequence[int] = DEFAULT_CUTS) -> DataFrame:
    """Accepted pings of ``date`` (``imsi, cgi, ts, slot``), skipping other days' lines early.

    A line can only be accepted when its time starts with the date, so its
    text must contain the date.  That plain substring test runs before the
    split and the clock expression and drops the other days' lines (most of
    a multi-day feed) at the cost of one scan of each line.  Reject counts
    still need ``classify_pings`` over every line.
    """
    ff.validate_date(date)
    # The source test keeps the file-name check on every line: for a lawful
    # name it is false, for any other name evaluating it fails the job.
    candidates = tagged.filter(F.col("line").contains(date) | F.col("source").isNull())
    return accepted_pings(classify_pings(candidates, date, cuts))


def accepted_pings(classified: DataFrame) -> DataFrame:
    """Accepted rows of ``classify_pings``: ``imsi, cgi, ts, slot``."""
    return classified.filter(F.col("reason").isNull()).select("imsi", "cgi", "ts", "slot")


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One ping per (imsi, slot, second); the greatest cell (byte order) wins a tie.

    Equal pings are dropped by hashing first, so the sort that finds the greatest
    text runs over distinct pings only.  The explicit exchange between the two
    keeps the optimizer from merging them into one sorting aggregate over raw pings.
    """
    distinct = pings.select("imsi", "slot", "ts", "cgi").distinct().repartition("imsi", "slot", "ts")
    return distinct.groupBy("imsi", "slot", "ts").agg(F.max("cgi").alias("cgi"))


def ping_intervals(pings: DataFrame, by_day: bool = False) -> DataFrame:
    """Credit each ping with the seconds until the next ping in its slot, or the slot end.

    ``pings`` has one row for each second of a subscriber and slot (``dedupe_pings``).
    The slot ends at its end hour on the ping's date; 24 is the next midnight.
    With ``by_day`` the window also splits by date, for runs over many days,
    and the output keeps a ``day`` column.
    """
    day = F.col("ts").cast("date")
    keys = ["imsi", "day", "slot"] if by_day else ["imsi", "slot"]
    w = Window.partitionBy(*keys).orderBy("ts")
    slot_end = F.timestamp_add("HOUR", ff.slot_end_of_label(F.col("slot")), F.col("day").cast("timestamp_ntz"))
    out = (
        pings.withColumn("day", day)
        .withColumn("next_ts", F.coalesce(F.lead("ts").over(w), slot_end))
        .withColumn("gap_seconds", wall_seconds(F.col("next_ts")) - wall_seconds(F.col("ts")))
    )
    cols = ["imsi", "slot", "ts", "cgi", "next_ts", "gap_seconds"]
    return out.select(*(["day"] + cols if by_day else cols))


def filter_dwell_gaps(intervals: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Keep intervals of at most ``max_gap_seconds``; longer ones mean the phone was off."""
    return intervals.filter(F.col("gap_seconds") <= max_gap_seconds)


def sum_stays(kept: DataFrame, by_day: bool = False) -> DataFrame:
    """Whole seconds per (imsi, cgi, slot)."""
    keys = ["day", "imsi", "cgi", "slot"] if by_day else ["imsi", "cgi", "slot"]
    return kept.groupBy(*keys).agg(F.sum("gap_seconds").alias("stay_seconds"))


def sum_dwell(kept: DataFrame, by_day: bool = False) -> DataFrame:
    """Minutes per (imsi, cgi, slot), summing whole seconds and dividing once."""
    stays = sum_stays(kept, by_day)
    return stays.withColumn("stay_minutes", F.col("stay_seconds") / F.lit(60.0)).drop("stay_seconds")


def dwell_from_classified(
    classified: DataFrame, by_day: bool = False, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS
) -> DataFrame:
    """Dwell rows from ``classify_pings`` output."""
    return dwell_from_accepted(accepted_pings(classified), by_day, max_gap_seconds)


def dwell_from_accepted(
    accepted: DataFrame, by_day: bool = False, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS
) -> DataFrame:
    """Dwell rows from accepted pings ``imsi, cgi, ts, slot``."""
    return sum_dwell(_kept_intervals(accepted, by_day, max_gap_seconds), by_day)


def _kept_intervals(accepted: DataFrame, by_day: bool, max_gap_seconds: int) -> DataFrame:
    return filter_dwell_gaps(ping_intervals(dedupe_pings(accepted), by_day), max_gap_seconds)


def daily_stays(accepted: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Whole seconds per (day, imsi, cgi, slot) from accepted pings of any number of days."""
    return sum_stays(_kept_intervals(accepted, True, max_gap_seconds), by_day=True)


def dwell_time(
    tagged: DataFrame,
    date: str,
    cuts: Sequence[int] = DEFAULT_CUTS,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
) -> DataFrame:
    """Minutes each subscriber stayed at each cell in each slot of ``date``."""
    return dwell_from_accepted(accepted_pings_for_day(tagged, date, cuts), max_gap_seconds=max_gap_seconds)


def dwell_time_all_days(
    tagged: DataFrame, cuts: Sequence[int] = DEFAULT_CUTS, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS
) -> DataFrame:
    """Dwell rows for every day present in the feeds, with a ``day`` column, in one run.

    A ping belongs to the date of its own time, whatever file it arrived in.
    """
    dwell = dwell_from_classified(classify_pings(tagged, None, cuts), by_day=True, max_gap_seconds=max_gap_seconds)
    return dwell.select("day", "imsi", "cgi", "slot", "stay_minutes")


def reject_counts(classified: DataFrame) -> DataFrame:
    """Exactly four rows ``(reason, n)``; ``USERSKIP`` is always 0.

    One global aggregate with conditional counts, then an unpivot of its
    single row, so the feed is scanned once and nothing is shuffled but
    partial counts.
    """
    reason = F.col("reason")
    counts = classified.agg(*[F.count_if(reason == r).alias(r) for r in ff.REJECT_REASONS])
    return counts.unpivot([], list(ff.REJECT_REASONS), "reason", "n").select(
        "reason", F.col("n").cast("bigint").alias("n")
    )


def rejected_feed_lines(
    feeds: DataFrame, date: str | None, cuts: Sequence[int] = DEFAULT_CUTS
) -> DataFrame:
    """Rejected feed lines with their reason, file name and text, for a quarantine output.

    The file name and the line ride along through classification, so the
    feed is read once and never joined back to itself.
    """
    carry = ("file_name", "line")
    classified = classify_pings(scan_station_feeds(feeds, carry=carry), date, cuts, carry=carry)
    return classified.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def cell_dwell_totals(dwell: DataFrame) -> DataFrame:
    """Per (cgi, slot): total dwell minutes and distinct subscribers.

    ``dwell`` has one row per (imsi, cgi, slot), so counting rows counts
    distinct subscribers exactly without a distinct aggregate.
    """
    return dwell.groupBy("cgi", "slot").agg(
        F.sum("stay_minutes").alias("total_minutes"), F.count(F.lit(1)).alias("subscribers")
    )


def approx_cell_subscribers(dwell: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (cgi, slot): HyperLogLog++ estimate of distinct subscribers."""
    return dwell.groupBy("cgi", "slot").agg(
        F.approx_count_distinct("imsi", rsd).cast("bigint").alias("approx_subscribers")
    )


def dwell_by_subscriber_slot(dwell: DataFrame) -> DataFrame:
    """Per (imsi, slot): total observed minutes and number of distinct cells."""
    return dwell.groupBy("imsi", "slot").agg(
        F.sum("stay_minutes").alias("total_minutes"), F.count(F.lit(1)).alias("cells")
    )


def dwell_text(dwell: DataFrame) -> DataFrame:
    """Lines ``imsi|cgi|slot|minutes`` as written by the dwell job."""
    return dwell.select(
        F.concat_ws("|", "imsi", "cgi", "slot", F.col("stay_minutes").cast("string")).alias("line")
    )


def cell_hourly_footfall(classified: DataFrame) -> DataFrame:
    """Distinct subscribers with an accepted ping per cell and clock hour.

    Output ``cgi, hour, subscribers``.  Distinct (cell, hour, subscriber)
    triples are formed first, a partial aggregate that collapses a chatty
    subscriber on the map side, and then counted per (cell, hour).
    """
    accepted = classified.filter(F.col("reason").isNull())
    triples = accepted.select("cgi", F.hour("ts").alias("hour"), "imsi").distinct()
    return triples.groupBy("cgi", "hour").agg(F.count(F.lit(1)).alias("subscribers"))
