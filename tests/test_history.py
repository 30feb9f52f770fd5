"""Operators that cut long histories into pieces, against plain Python over whole histories.

All addresses, subscribers and log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footpath.functions.trajectory import escape_field, unescape_field
from footpath.operators import dwell as dw
from footpath.operators import history, presence, routes, visitors
from footpath.operators import transitions as tr
from footpath.plans import queries

START = dt.datetime(2026, 3, 7, 22)
PINGS = "imsi string, cgi string, ts timestamp_ntz, slot string"


def _slot(ts: dt.datetime) -> str:
    return next(label for low, high, label in ((0, 7, "00-07"), (7, 9, "07-09"), (9, 17, "09-17"), (17, 24, "17-24")) if low <= ts.hour < high)


@pytest.fixture(scope="module")
def pings():
    """A busy placeholder subscriber, others with long gaps, ties within a second and repeated pings."""
    rng = random.Random(4)
    rows = []
    for imsi, n in (("000000000000000", 900), ("1", 120), ("2", 60), ("", 40)):
        for _ in range(n):
            ts = START + dt.timedelta(seconds=rng.choice([1, 60, 900]) * rng.randrange(0, 150))
            rows.append((imsi, rng.choice(["A", "B", "b", "C|1", ""]), ts, _slot(ts)))
    return rows + rows[::7]


def _one_a_second(pings):
    best: dict = {}
    for imsi, cgi, ts, slot in pings:
        best[imsi, ts] = max(best.get((imsi, ts), ""), cgi)
    return sorted((imsi, ts, cgi) for (imsi, ts), cgi in best.items())


def _stays(pings):
    """(imsi, cgi, start, end) of at most an hour, each up to the next ping of the slot or the slot's end."""
    rows = _one_a_second(pings)
    for (imsi, ts, cgi), following in zip(rows, [*rows[1:], ("￿", None, None)]):
        end = dt.datetime.combine(ts.date(), dt.time()) + dt.timedelta(hours=int(_slot(ts)[3:]))
        if following[0] == imsi and following[1] < end:
            end = following[1]
        if (end - ts).total_seconds() <= 3600:
            yield imsi, cgi, ts, end


def test_dwell_sessions(spark, pings):
    expected, before = [], None
    for imsi, ts, cgi in _one_a_second(pings):
        if before is None or before[0] != imsi or before[1].date() != ts.date() or (ts - before[1]).total_seconds() > 3600:
            expected.append([imsi, ts.date(), ts, ts, []])
        before = imsi, ts
        expected[-1][3] = ts
        if cgi not in expected[-1][4]:
            expected[-1][4].append(cgi)
    found = presence.dwell_sessions(spark.createDataFrame(pings, PINGS)).collect()
    assert sorted([list(r) for r in found]) == sorted(expected)
    assert len(expected) > 8


def test_peak_cell_load(spark, pings):
    stays = list(_stays(pings))
    expected = {}
    for _, cgi, start, _ in stays:
        load = len({i for i, c, s, e in stays if c == cgi and s <= start < e})
        key = start.date(), cgi
        expected[key] = max(expected.get(key, (0, 0)), (load, -start.timestamp()))
    found = presence.peak_cell_load(spark.createDataFrame(pings, PINGS)).collect()
    assert {(r.day, r.cgi): (r.peak_subscribers, -r.peak_start.timestamp()) for r in found} == expected


def test_peak_of_a_crowded_cell_spans_hours(spark):
    """The greatest load is built up over hours, and departures count before arrivals of the same second."""
    changes = [("c", 3600 * h + 60 * m, 1) for h in range(5) for m in range(60)] + [("c", 3600 * 5, -1)] * 10 + [("c", 3600 * 5, 1)] * 10 + [("c", 3600 * 6, -300)]
    found = history.peak_load(spark.createDataFrame(changes, "cgi string, second long, change int"), ["cgi"]).collect()
    assert [tuple(r) for r in found] == [("c", 300, 4 * 3600 + 59 * 60)]


@pytest.mark.parametrize("operator", ["sessions", "peak", "pairs", "dwell"])
def test_no_window_holds_a_whole_history(spark, pings, operator):
    """Raw events meet only windows of one hour, or of one row for each hour or second."""
    accepted = spark.createDataFrame(pings, PINGS)
    visits = accepted.select("imsi", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("ts"), F.col("cgi").alias("loc"))
    built = {
        "sessions": lambda: presence.dwell_sessions(accepted),
        "peak": lambda: presence.peak_cell_load(accepted),
        "pairs": lambda: tr.weighted_pairs(visits),
        "dwell": lambda: dw.dwell_from_accepted(accepted, by_day=True),
    }[operator]()
    if operator in ("sessions", "peak"):
        plan = built._jdf.queryExecution().optimizedPlan().toString()
        keys = [line.split("], [")[1] for line in plan.splitlines() if "Window [" in line and "stay" not in line]
        # The plan reads from the result down, so the hours come after the whole keys.
        assert "_hour" not in keys[0] and any("_hour" in k for k in keys[1:])
    if operator == "pairs":
        ends = tr.link_places(tr.visit_groups(visits)).where("following is null")
        assert ends.groupBy("imsi", "ts").count().where("count > 1").isEmpty()
    if operator == "dwell":
        assert dw.dedupe_pings(accepted).groupBy("imsi", "slot", "ts").count().where("count > 1").isEmpty()


def test_trajectories_feed_the_next_cell_model(spark, pings, scratch_dir):
    seconds: Counter = Counter()
    for imsi, cgi, start, end in _stays(pings):
        seconds[imsi, start.date(), _slot(start), cgi] += int((end - start).total_seconds())
    best: dict = {}
    for (imsi, day, slot, cgi), n in seconds.items():
        best[imsi, day, slot] = max(best.get((imsi, day, slot), (0, "")), (n, cgi))
    visits = sorted((imsi, dt.datetime.combine(day, dt.time(int(slot[:2]))), cgi) for (imsi, day, slot), (_, cgi) in best.items())
    moves = defaultdict(Counter)
    for (a, ts, cgi), (b, next_ts, next_cgi) in zip(visits, visits[1:]):
        if a == b and next_ts - ts < dt.timedelta(hours=12):
            moves[cgi][next_cgi] += 1
    expected = {(c, n): k / to.total() for c, to in moves.items() for n, k in sorted(to.items(), key=lambda x: (-x[1], x[0]))[:3]}
    lines = presence.trajectory_lines(dw.daily_stays(spark.createDataFrame(pings, PINGS)))
    path = os.path.join(scratch_dir, "trajectories")
    lines.write.text(path)
    read = spark.read.text(path).select(F.lit(1).alias("line_id"), F.col("value").alias("line"))
    assert {(r.cgi, r.next_cgi): r.probability for r in presence.next_cells(read).collect()} == pytest.approx(expected)
    assert read.count() == len(visits)


def test_fields_survive_escaping(spark):
    texts = ["", "%", "%7C", "a|b", "x\ny\r", "%25|", "中|文", "plain"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape_field(F.col("t")).alias("e"))
    found = rows.select("t", "e", unescape_field(F.col("e")).alias("back")).collect()
    assert all(r.back == r.t and r.e and not set(r.e) & set("|\r\n") for r in found)


VIEW = "line_id long, ip string, time_local string, request string, status int, user_agent string"


def _log(spark, n: int = 700):
    rng = random.Random(9)
    rows = []
    for k in range(n):
        ts = START + dt.timedelta(seconds=rng.choice([1, 1, 30, 600]) * rng.randrange(0, 300))
        request = rng.choice(["GET /a?x=1 HTTP/1.1", "GET /b", "-", "GET /popwin_js HTTP/1.1", "GET /ctp080113?u", "HEAD  HTTP"])
        rows.append((k, rng.choice(["100.64.7.9"] * 6 + ["-", "::1"]), ts.strftime("[%d/%b/%Y:%H:%M:%S +0800]"), request, rng.choice([200, 200, None, 404]), rng.choice(["Firefox", "Firefox", "Googlebot"])))
    rows.append((n, "::1", "-", "GET / HTTP/1.1", 200, "Firefox"))
    return rows, spark.createDataFrame(rows, VIEW)


def _events(rows, ad: bool):
    for line_id, ip, time, request, status, agent in rows:
        marked = "popwin_js" in request or "ctp080113" in request
        if time != "-" and agent == "Firefox" and marked == ad and (ad or status in (200, None)):
            yield ip, dt.datetime.strptime(time[1:21], "%d/%b/%Y:%H:%M:%S"), line_id, request


def test_web_sessions(spark):
    rows, log = _log(spark)
    expected, before = [], None
    for ip, ts, _, request in sorted(_events(rows, ad=False)):
        page = request.split(" ")[1].split("?")[0] if " " in request else None
        if before is None or before[0] != ip or ts - before[1] > dt.timedelta(minutes=30):
            expected.append([ip, ts, ts, 0, page, page])
        before = ip, ts
        expected[-1][2:] = [ts, expected[-1][3] + 1, expected[-1][4], page]
    found = [list(r) for r in visitors.web_sessions(log).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len(expected) > 5


@pytest.mark.parametrize("max_seconds", [1800, 100])
def test_ad_calls(spark, max_seconds):
    rows, log = _log(spark)
    ads = list(_events(rows, ad=True))
    expected = {}
    for ip, ts, line_id, _ in _events(rows, ad=False):
        near = [(t, i) for a, t, i, _ in ads if a == ip and (t, i) < (ts, line_id) and (ts - t).total_seconds() <= max_seconds]
        expected[line_id] = (max(near)[1], int((ts - max(near)[0]).total_seconds())) if near else (None, None)
    found = visitors.ad_call_attribution(log, max_seconds).collect()
    assert {r.line_id: (r.ad_line_id, r.seconds_since_ad) for r in found} == expected
    assert len(found) == len(expected)


def test_summer_time_of_the_session_does_not_matter(spark):
    """An hour that some zone skips or repeats is an ordinary hour of the log."""
    rows, log = _log(spark)
    before = visitors.web_sessions(log).collect(), visitors.ad_call_attribution(log).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = visitors.web_sessions(log).collect(), visitors.ad_call_attribution(log).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [sorted(x, key=repr) for x in before] == [sorted(x, key=repr) for x in after]


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_weekly_visitors_within_tolerance(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    log = queries._parsed_log(spark, folder, ("ip", "time_local", "user_agent"))
    rows = log.select("ip", visitors.wf.log_day(F.col("time_local")).alias("day"), visitors.wf.is_robot_agent(F.col("user_agent")).alias("robot")).distinct().collect()
    found = {r.day: r.weekly_unique_ips for r in queries.weekly_unique_ips(spark, folder).collect()}
    assert found.keys() == {r.day for r in rows} - {None}
    for day, estimate in found.items():
        exact = len({r.ip for r in rows if r.day and not r.robot and 0 <= (day - r.day).days < 7})
        assert abs(estimate - exact) <= max(1, 0.05 * exact) and (exact or not estimate)


def test_empty_inputs(spark):
    pings, log = spark.createDataFrame([], PINGS), spark.createDataFrame([], VIEW + ", referrer string")
    stays = dw.daily_stays(pings)
    results = [presence.dwell_sessions(pings), presence.peak_cell_load(pings), presence.commute_flows(stays), presence.trajectory_lines(stays)]
    results += [f(log) for f in (visitors.web_sessions, visitors.ad_call_attribution, visitors.visitor_retention, visitors.broken_links)]
    assert all(r.isEmpty() for r in results)


def test_frequent_routes(spark):
    """Random made-up visits, several in one hour, without a place, repeated, and at places visited again."""
    rng = random.Random(11)
    rows = [(str(rng.randrange(12)), START.replace(minute=0) + dt.timedelta(hours=rng.randrange(0, 90)), rng.choice(["A", "B", "C", "b", None])) for _ in range(500)]
    rows += rows[:50]
    by_subscriber = defaultdict(set)
    for imsi, ts, loc in rows:
        by_subscriber[imsi].add((ts, loc is None, loc or ""))
    travelled = defaultdict(set)
    for imsi, visits in by_subscriber.items():
        journeys, last = [[]], None
        for ts, missing, loc in sorted(visits):
            if missing or last is None or ts - last >= dt.timedelta(hours=12):
                journeys.append([])
            last = None if missing else ts
            if not missing and journeys[-1][-1:] != [loc]:
                journeys[-1].append(loc)
        for stops in journeys:
            for n in (3, 4, 5):
                for k in range(len(stops) - n + 1):
                    travelled[tuple(stops[k : k + n])].add(imsi)
    expected = []
    for n in (3, 4, 5):
        best = sorted((-len(who), route) for route, who in travelled.items() if len(route) == n)[:20]
        expected += [(n, rank, list(route), -count) for rank, (count, route) in enumerate(best, 1)]
    found = routes.frequent_routes(spark.createDataFrame(rows, "imsi string, ts timestamp_ntz, loc string"), k=20).collect()
    assert sorted(tuple(r) for r in found) == expected
