"""Column expressions for cell-network feed records and slot cut points."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order the checks run.
LINESKIP = "LINESKIP"
OUTOFTIMESKIP = "OUTOFTIMESKIP"
TIMESKIP = "TIMESKIP"
USERSKIP = "USERSKIP"
REJECT_REASONS = (LINESKIP, OUTOFTIMESKIP, TIMESKIP, USERSKIP)

# Feed layouts by file-name prefix: (fields needed, imsi, cgi, time positions, zero-based).
POS = "POS"
NET = "NET"
FEED_LAYOUTS = {
    POS: (5, 0, 3, 4),
    NET: (4, 0, 2, 3),
}

# Date prefix, one space, then hour, minute and second of one or two digits.
_DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"\A.{10} ([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"


def validate_date(date: str) -> dt.date:
    """Parse an ISO ``yyyy-MM-dd`` day, raising ValueError for anything else."""
    if not isinstance(date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}")
    return dt.date.fromisoformat(date)


def validate_cuts(cuts: Sequence[int | str]) -> tuple[int, ...]:
    """Check slot cut points: integers strictly rising within 1..24.

    ``07-09-17-24`` style text is accepted as well as a sequence of numbers.
    """
    if isinstance(cuts, str):
        parts = cuts.split("-")
    else:
        parts = list(cuts)
    values = []
    for part in parts:
        if isinstance(part, str):
            if not re.fullmatch(r"[0-9]{1,2}", part):
                raise ValueError(f"slot cut {part!r} is not a number of hours")
            part = int(part)
        if isinstance(part, bool) or not isinstance(part, int):
            raise ValueError(f"slot cut {part!r} is not a number of hours")
        values.append(part)
    if not values:
        raise ValueError("at least one slot cut is needed")
    if any(v < 1 or v > 24 for v in values):
        raise ValueError(f"slot cuts must lie within 1..24, got {values}")
    if any(b <= a for a, b in zip(values, values[1:])):
        raise ValueError(f"slot cuts must rise strictly, got {values}")
    return tuple(values)


def slot_labels(cuts: Sequence[int]) -> list[tuple[int, int, str]]:
    """``(start, end, label)`` for every slot, e.g. ``(0, 7, '00-07')``."""
    out = []
    lo = 0
    for hi in cuts:
        out.append((lo, hi, f"{lo:02d}-{hi:02d}"))
        lo = hi
    return out


def strip_trailing_tabs(line: Column) -> Column:
    return F.regexp_replace(line, r"\t+\z", "")


def has_date_prefix(time: Column, date: str) -> Column:
    """Time text starts with the given ten-character date (plain text comparison)."""
    return F.coalesce(time.startswith(date), F.lit(False))


def real_date_prefix(time: Column) -> Column:
    """The leading ``yyyy-MM-dd`` of the text as a DATE, null unless it is a real date."""
    head = F.substring(time, 1, 10)
    return F.when(time.rlike(_DATE_PREFIX), head.try_cast("date"))


def clock_text(time: Column) -> Column:
    """The ``H:M:S`` after the ten-character date and one space; '' when absent.

    Hour, minute and second take one or two digits each; anything after the
    seconds is ignored.  One regular-expression search per value.
    """
    return F.regexp_extract(time, _CLOCK, 1)


def clock_text_seconds(clock: Column) -> Column:
    """Seconds after midnight of an ``H:M:S`` text; null unless a real time of day."""
    hms = F.split(clock, ":")
    h = F.get(hms, 0).try_cast("int")
    m = F.get(hms, 1).try_cast("int")
    s = F.get(hms, 2).try_cast("int")
    ok = (clock != "") & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def slot_end_hour(hour: Column, cuts: Sequence[int]) -> Column:
    """First cut above the hour; null when the hour is at or past the last cut."""
    expr = F.lit(None).cast("int")
    for hi in reversed(cuts):
        expr = F.when(hour < hi, F.lit(hi)).otherwise(expr)
    return expr


def slot_label(hour: Column, cuts: Sequence[int]) -> Column:
    """Slot label ``lo-hi`` for the hour, null when past the last cut."""
    expr = F.lit(None).cast("string")
    for _, hi, label in reversed(slot_labels(cuts)):
        expr = F.when(hour < hi, F.lit(label)).otherwise(expr)
    return expr


def slot_end_of_label(slot: Column) -> Column:
    """End hour of a ``lo-hi`` slot label."""
    return F.substring(slot, 4, 2).cast("int")


def add_seconds(day_start: Column, seconds: Column) -> Column:
    """A TIMESTAMP_NTZ ``seconds`` after the start of the day."""
    return F.timestamp_add("SECOND", seconds, day_start)
