"""Dwell-time operators on small hand-made feeds with known answers."""

from __future__ import annotations

import os

import pytest

from footpath.functions import feeds as ff
from footpath.operators import dwell as dw
from footpath.sources import sinks, text

# Made-up feed records for the tests: short subscriber ids and cell names.
POS_1 = [
    "u1\ti\t1\tA\t2012-09-12 08:00:00",
    "u1\ti\t1\tA\t2012-09-12 08:45:30",
    "u1\ti\t1\tA\t2012-09-12 09:00:00",
    "u1\ti\t1\tB\t2012-09-12 10:00:00",
    "u2\ti\t1\tD\t2012-09-12 06:59:00.5",
    "u3\ti\t1\tE\t2012-09-12 12:00:00",
    "u4\ti\t1\tF\t2012-09-12 16:50:00",
    "u5\ti\t1\tA\t2012-09-13 08:00:00",
    "u5\ti\t1\tA\tgarbage",
    "u5\ti\t1\tA\t2012-09-12 xx:00:00",
    "u5\ti",
    "u5\ti\t1\tA\t",
]
NET_1 = [
    "u1\ti\tB\t2012-09-12 08:30:00\tB\thttp://example.com/",
    "u1\ti\tC\t2012-09-12 11:00:01\tC\thttp://example.com/",
    "u2\ti\tD\t2012-09-12 23:30:00\tD\thttp://example.com/",
    "u4\ti\tG\t2012-09-12 16:50:00\tG\thttp://example.com/",
    "u5\ti\tA\t\tA\thttp://example.com/",
]
DATE = "2012-09-12"
CUTS = (7, 9, 17, 24)


def feeds_df(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        for line in lines:
            rows.append((len(rows) + 1, name, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def f3(spark):
    return feeds_df(spark, {"POS_1": POS_1, "NET_1": NET_1})


def test_dwell_on_f3(spark):
    tagged = dw.scan_station_feeds(f3(spark))
    got = {(r.imsi, r.cgi, r.slot): r.stay_minutes for r in dw.dwell_time(tagged, DATE, CUTS).collect()}
    assert got == {
        ("u1", "A", "07-09"): 44.5,
        ("u1", "B", "07-09"): 15.5,
        ("u1", "A", "09-17"): 60.0,
        ("u2", "D", "00-07"): 1.0,
        ("u2", "D", "17-24"): 30.0,
        ("u4", "G", "09-17"): 10.0,
    }


def test_reject_counts_on_f3(spark):
    classified = dw.classify_pings(dw.scan_station_feeds(f3(spark)), DATE, CUTS)
    counts = {r.reason: r.n for r in dw.reject_counts(classified).collect()}
    assert counts == {"OUTOFTIMESKIP": 3, "LINESKIP": 2, "TIMESKIP": 1, "USERSKIP": 0}
    accepted = classified.filter("reason IS NULL").count()
    assert accepted + sum(counts.values()) == len(POS_1) + len(NET_1) == 17


def test_misnamed_feed_file_fails(spark):
    feeds = feeds_df(spark, {"POS_1": POS_1[:1], "OTHER": ["x"]})
    with pytest.raises(Exception, match="OTHER"):
        dw.scan_station_feeds(feeds).collect()
    with pytest.raises(Exception, match="OTHER"):
        dw.dwell_time(dw.scan_station_feeds(feeds), DATE, CUTS).collect()
    # also when no line of the misnamed file holds the requested day
    other_day = feeds_df(spark, {"POS_1": POS_1[:1], "OTHER": ["u\ti\t1\tA\t2001-01-01 08:00:00"]})
    with pytest.raises(Exception, match="OTHER"):
        dw.dwell_time(dw.scan_station_feeds(other_day), DATE, CUTS).collect()


@pytest.mark.parametrize(
    "time, reason, ts",
    [
        ("2012-09-12 08:75:00", "TIMESKIP", None),
        ("2012-09-12 24:00:00", "TIMESKIP", None),
        ("2012-09-12  08:00:00", "TIMESKIP", None),
        ("2012-09-12 8:5:0", None, "2012-09-12 08:05:00"),
        ("2012-09-12 08:05:07.999 CST", None, "2012-09-12 08:05:07"),
        ("2012-09", "OUTOFTIMESKIP", None),
        ("2012-09-12 18:00:00", "OUTOFTIMESKIP", None),
    ],
)
def test_time_edge_cases(spark, time, reason, ts):
    feeds = feeds_df(spark, {"POS_x": [f"u\ti\t1\tA|1\t{time}"]})
    row = dw.classify_pings(dw.scan_station_feeds(feeds), DATE, (9, 17)).collect()[0]
    assert row.reason == reason
    assert (None if row.ts is None else str(row.ts)) == ts
    if reason is None:
        assert row.cgi == "A|1"


@pytest.mark.parametrize("date, cuts", [("2012-09", CUTS), (DATE, (17, 9)), (DATE, (0, 9)), (DATE, (9, 25))])
def test_bad_parameters_fail_before_any_job(spark, date, cuts):
    with pytest.raises(ValueError):
        dw.classify_pings(None, date, cuts)


def test_cut_text_is_accepted():
    assert ff.validate_cuts("07-09-17-24") == (7, 9, 17, 24)
    assert [lbl for _, _, lbl in ff.slot_labels((7, 9, 17, 24))] == ["00-07", "07-09", "09-17", "17-24"]


def test_all_days_matches_single_days(spark):
    tagged = dw.scan_station_feeds(f3(spark))
    all_days = dw.dwell_time_all_days(tagged, CUTS)
    one = {(r.imsi, r.cgi, r.slot, r.stay_minutes) for r in dw.dwell_time(tagged, DATE, CUTS).collect()}
    got = {(r.imsi, r.cgi, r.slot, r.stay_minutes) for r in all_days.filter(f"day = DATE '{DATE}'").collect()}
    assert got == one
    # u5's 2012-09-13 ping opens a day of its own
    assert all_days.filter("day = DATE '2012-09-13'").count() == 1


def test_slot_length_law(spark):
    tagged = dw.scan_station_feeds(f3(spark))
    per = dw.dwell_by_subscriber_slot(dw.dwell_time(tagged, DATE, CUTS)).collect()
    length = {lbl: (hi - lo) * 60 for lo, hi, lbl in ff.slot_labels(CUTS)}
    assert all(r.total_minutes <= length[r.slot] for r in per)


def test_feed_text_round_trip(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feeds")
    os.makedirs(src)
    for name, lines in {"POS_1": POS_1, "NET_1": NET_1}.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    feeds = text.read_station_feeds(spark, src)
    dwell = dw.dwell_time(dw.scan_station_feeds(feeds), DATE, CUTS)
    out = os.path.join(scratch_dir, "dwell")
    sinks.write_dwell_text(dwell, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    parsed = {tuple(line.split("|")[:3]): float(line.split("|")[3]) for line in lines}
    assert parsed[("u1", "A", "07-09")] == pytest.approx(44.5, rel=1e-6)
    assert len(parsed) == 6
    with pytest.raises(Exception):
        sinks.write_dwell_text(dwell, out)
    with open(os.path.join(src, "OTHER"), "w", encoding="utf-8") as fh:
        fh.write("x\n")
    with pytest.raises(dw.FeedNameError, match="OTHER"):
        text.read_station_feeds(spark, src)
