"""Feed classification against a plain-Python reading of the rules, on random lines."""

from __future__ import annotations

import datetime as dt
import random
import re

from footpath.operators import dwell as dw

DATE = "2026-05-06"
CUTS = (7, 9, 17, 24)


def classify(source: str, line: str):
    """(reason, imsi, cgi, ts, slot) by the rules, in the order they apply."""
    fields = line.rstrip("\t").split("\t") if line.rstrip("\t") else [""]
    need, i_imsi, i_cgi, i_time = (5, 0, 3, 4) if source == "POS" else (4, 0, 2, 3)
    if len(fields) < need:
        return ("LINESKIP", None, None, None, None)
    imsi, cgi, time = fields[i_imsi], fields[i_cgi], fields[i_time]
    if not time.startswith(DATE):
        return ("OUTOFTIMESKIP", None, None, None, None)
    m = re.match(r"(?s).{10} ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", time)
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59 or int(m.group(3)) > 59:
        return ("TIMESKIP", None, None, None, None)
    h, mi, s = (int(g) for g in m.groups())
    if h >= CUTS[-1]:
        return ("OUTOFTIMESKIP", None, None, None, None)
    lo = 0
    for hi in CUTS:
        if h < hi:
            slot = f"{lo:02d}-{hi:02d}"
            break
        lo = hi
    ts = dt.datetime.fromisoformat(DATE) + dt.timedelta(hours=h, minutes=mi, seconds=s)
    return (None, imsi, cgi, ts, slot)


def random_time(rng: random.Random) -> str:
    day = rng.choice([DATE, DATE, DATE, "2026-05-05", "2026-05", "", "garbage"])
    clock = rng.choice(
        ["08:05:07", "8:5:0", "23:59:59", "24:00:00", "08:60:00", "08:00:75", "xx:00:00", "08:00", "",
         "06:59:00.5", "12:00:00 CST", "7:08:09", "000:1:2"]
    )
    sep = rng.choice([" ", " ", "  ", "T", ""])
    return day + sep + clock if day else clock


def random_line(rng: random.Random, source: str) -> str:
    imsi = rng.choice(["460070000000001", "000000000000000", "", "u1"])
    cgi = rng.choice(["460-00-1-2", "460-00-1-2|1", "A", ""])
    time = random_time(rng)
    if source == "POS":
        fields = [imsi, "imei", "1", cgi, time]
    else:
        fields = [imsi, "imei", cgi, time, cgi, "http://example.com/"]
    cut = rng.choice([len(fields)] * 4 + list(range(1, len(fields))))
    line = "\t".join(fields[:cut])
    return line + rng.choice(["", "", "\t", "\t\t", "\tpayload"])


def test_classification_matches_plain_python(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        source = rng.choice(["POS", "NET"])
        rows.append((i, f"{source}_{i % 7}", random_line(rng, source)))
    feeds = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    got = {r.line_id: (r.reason, r.imsi, r.cgi, r.ts, r.slot)
           for r in dw.classify_pings(dw.scan_station_feeds(feeds), DATE, CUTS).collect()}
    assert len(got) == len(rows)
    for line_id, name, line in rows:
        assert got[line_id] == classify(name[:3], line), line
    reasons = {v[0] for v in got.values()}
    assert reasons == {None, "LINESKIP", "OUTOFTIMESKIP", "TIMESKIP"}
