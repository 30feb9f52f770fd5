"""Web-log operators on small hand-made logs with known answers."""

from __future__ import annotations

import os

import pytest

from footpath.operators import weblog as wl
from footpath.sources import sinks, text

# Made-up log lines for the tests: private addresses, example hosts.
F1 = [
    '10.0.0.1 - - [04/Jan/2012:10:00:00 +0800] "GET /a HTTP/1.1" 200 100 "http://a.example.com/p" "Mozilla/5.0"',
    '10.0.0.1 - - [04/Jan/2012:10:00:00 +0800] "GET /b HTTP/1.1" 200 200 "-" "Mozilla/5.0"',
    '10.0.0.2 - - [04/Jan/2012:10:00:00 +0800] "GET /ctp080113.php HTTP/1.1" 200 10 "http://a.example.com/" "Mozilla/5.0"',
    '10.0.0.3 - - [04/Jan/2012:10:00:00 +0800] "GET /api?x=popwin_js HTTP/1.1" 200 20 "http://a.example.com/" "Mozilla/5.0"',
    '10.0.0.4 - - [04/Jan/2012:10:00:00 +0800] "GET /c HTTP/1.1" 404 30 "https://u@B.example.com:8443/q" "Mozilla/5.0"',
    '10.0.0.5 - - [04/Jan/2012:10:00:00 +0800] "GET /d HTTP/1.1" 200 40 "http://a.example.com/" "Googlebot/2.1"',
    '10.0.0.6 - - [04/Jan/2012:10:00:00 +0800] "GET /e HTTP/1.1" - 50 "http://c.example.com" "Mozilla/5.0"',
    '10.0.0.7 - - [04/Jan/2012:10:00:00 +0800] "GET /f HTTP/1.1" 0200 60 "android-app://com.example.app/" "Mozilla/5.0"',
    '10.0.0.8 - - [04/Jan/2012:10:00:00 +0800] "GET /g HTTP/1.1" 200 70 "http://my_host.example.com/a b|c" "Mozilla/5.0"',
    '10.0.0.9 - - [04/Jan/2012:10:00:00 +0800] "GET /h HTTP/1.1" 200 80',
    '10.0.0.9 - - [04/Jan/2012:10:00:00 +0800] "GET /i HTTP/1.1" 200 90 "-" "Mozilla/5.0" "10.1.1.1"',
    '10.0.0.9 - - [04/Jan/2012:10:00:00 +0800] "GET /j HTTP/1.1" 200 95 "-" "odd \\"agent\\""',
]

F2 = [
    '10.0.0.10 - - [04/Jan/2012:10:00:00 +0800] "GET /k HTTP/1.1" 304 - "-" "Mozilla/5.0"',
    '10.0.0.11 - - [04/Jan/2012:10:00:00 +0800] "GET /l HTTP/1.1" 200 3000000000 "-" "Mozilla/5.0"',
    '10.0.0.12 - - [04/Jan/2012:10:00:00 +0800] "GET /m HTTP/1.1" 200 1 "" "Mozilla/5.0"',
    '10.0.0.13 - - [04/Jan/2012:10:00:00 +0800] "GET /n HTTP/1.1" 200 2 - "Mozilla/5.0"',
]


def lines_df(spark, lines):
    rows = [(i, "access-test.log", line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "line_id bigint, log_file string, line string")


def scalar(df):
    return df.collect()[0][0]


def test_parse_keeps_nine_field_lines(spark):
    parsed = wl.parse_access_log(lines_df(spark, F1))
    assert parsed.count() == 9
    first = parsed.filter("line_id = 1").collect()[0]
    assert first.request == "GET /a HTTP/1.1"
    assert first.referrer == "http://a.example.com/p"
    assert first.status == 200 and first.bytes == 100
    assert first.time_local == "[04/Jan/2012:10:00:00 +0800]"
    odd = parsed.filter("line_id in (7, 8)").orderBy("line_id").collect()
    assert odd[0].status is None and odd[1].status == 200


def test_kpis_on_f1(spark):
    log = wl.parse_access_log(lines_df(spark, F1))
    assert scalar(wl.page_views(log)) == 5
    assert scalar(wl.unique_ips(log)) == 7
    assert scalar(wl.bytes_served(log)) == 580


def test_referrer_hosts_on_f1(spark):
    log = wl.parse_access_log(lines_df(spark, F1))
    current = {r.referrer_host: r.hits for r in wl.referrer_counts(log).collect()}
    assert current == {
        "": 1,
        "B.example.com": 1,
        "a.example.com": 2,
        "android-app://com.example.app/": 1,
        "c.example.com": 1,
        "my_host.example.com": 1,
    }
    legacy = {r.referrer_host: r.hits for r in wl.referrer_counts(log, legacy_trim=True).collect()}
    assert legacy == {
        "": 1,
        "B.example.com": 1,
        "a.example.com": 2,
        "android-app://com.example.app": 1,
        "c.example.co": 1,
        "my_host.example.com": 1,
    }


def test_lines_that_would_crash_older_jobs(spark):
    log = wl.parse_access_log(lines_df(spark, F1 + F2))
    assert log.count() == 13
    assert scalar(wl.page_views(log)) == 8
    assert scalar(wl.unique_ips(log)) == 11
    assert scalar(wl.bytes_served(log)) == 3000000583
    hosts = {r.referrer_host: r.hits for r in wl.referrer_counts(log).collect()}
    assert hosts[""] == 5


def test_empty_log_gives_zero_rows_of_kpis(spark):
    log = wl.parse_access_log(lines_df(spark, []))
    assert scalar(wl.page_views(log)) == 0
    assert scalar(wl.unique_ips(log)) == 0
    assert scalar(wl.bytes_served(log)) == 0
    assert scalar(wl.approx_unique_ips(log)) == 0
    assert wl.referrer_counts(log).count() == 0
    summary = wl.web_kpi_summary(log).collect()[0]
    assert tuple(summary) == (0, 0, 0, 0, 0)


def test_malformed_plus_parsed_is_everything(spark):
    odd = F1 + F2 + ["", " ", "﻿" + F1[0], F1[0] + " ", F1[0].replace(" ", "\t", 1), F1[0] + "\n"]
    lines = lines_df(spark, odd)
    parsed = wl.parse_access_log(lines).count()
    bad = wl.malformed_log_lines(lines).collect()
    assert parsed + len(bad) == len(odd)
    bad_text = {r.line for r in bad}
    assert "" in bad_text and F1[0] + " " in bad_text and F1[0] + "\n" in bad_text
    # a leading byte-order mark and a tab inside the first field still parse
    ips = {r.ip for r in wl.parse_access_log(lines).collect()}
    assert "﻿10.0.0.1" in ips


def test_robot_rules(spark):
    agents = ["feedBOT/1", "NorthCrawler", "Robotics", "Slurp", "spider-x", "Mozilla/5.0", "-", "", "curl/8"]
    rows = [f'10.0.0.{i} - - [04/Jan/2012:10:00:00 +0800] "GET / HTTP/1.1" 200 1 "-" "{a}"' for i, a in enumerate(agents)]
    log = wl.parse_access_log(lines_df(spark, rows))
    kept = sorted(r.user_agent for r in wl.drop_robots(log).collect())
    assert kept == sorted(["Mozilla/5.0", "-", "", "curl/8"])
    listed = spark.createDataFrame([("curl/8", "tool"), ("Wget/1", "tool")], "agent string, kind string")
    kept_listed = sorted(r.user_agent for r in wl.drop_listed_robots(log, listed).collect())
    assert "curl/8" not in kept_listed and "NorthCrawler" in kept_listed
    by_kind = {r.kind: (r.hits, r.unique_ips) for r in wl.robot_hits_by_kind(log, listed).collect()}
    assert by_kind == {"tool": (1, 1)}


def test_exclude_requests_is_case_sensitive(spark):
    reqs = ["GET /CTP080113 HTTP/1.1", "GET /x?ctp080113 HTTP/1.1", "popwin_js /a HTTP/1.1", "-"]
    rows = [f'10.0.0.1 - - [04/Jan/2012:10:00:00 +0800] "{r}" 200 1 "-" "M"' for r in reqs]
    log = wl.parse_access_log(lines_df(spark, rows))
    kept = sorted(r.request for r in wl.exclude_requests(log).collect())
    assert kept == sorted(["GET /CTP080113 HTTP/1.1", "-"])


def test_daily_kpis_use_written_day(spark):
    rows = [
        '10.0.0.1 - - [31/Mar/2026:23:59:59 +0800] "GET / HTTP/1.1" 200 5 "-" "M"',
        '10.0.0.2 - - [01/Apr/2026:00:00:01 +0800] "GET / HTTP/1.1" 404 7 "-" "M"',
        '10.0.0.3 - - - "GET / HTTP/1.1" 200 9 "-" "M"',
        '10.0.0.4 - - [31/Feb/2026:10:00:00 +0800] "GET / HTTP/1.1" 200 11 "-" "bot"',
    ]
    log = wl.parse_access_log(lines_df(spark, rows))
    got = {str(r.day): (r.page_views, r.unique_ips, r.total_bytes) for r in wl.daily_web_kpis(log).collect()}
    assert got == {"2026-03-31": (1, 1, 5), "2026-04-01": (0, 1, 7), "None": (1, 1, 20)}


def test_top_referrer_hosts_ranks_ties_by_host(spark):
    counts = spark.createDataFrame(
        [("b", 5), ("a", 5), ("", 9)] + [(f"h{i:02d}", 1) for i in range(30)], "referrer_host string, hits bigint"
    )
    top = wl.top_referrer_hosts(counts, k=20).orderBy("rank").collect()
    assert [r.referrer_host for r in top[:4]] == ["", "a", "b", "h00"]
    assert [r.rank for r in top] == list(range(1, 21))


def test_text_round_trip(spark, scratch_dir):
    src = os.path.join(scratch_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "access-web01-20120104.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(F1 + F2) + "\n")
    lines = text.read_log_lines(spark, src)
    assert {r.log_file for r in lines.select("log_file").distinct().collect()} == {"access-web01-20120104.log"}
    log = wl.parse_access_log(lines)
    out = os.path.join(scratch_dir, "out")
    sinks.write_scalar_kpi(wl.page_views(log), os.path.join(out, "page_views"))
    sinks.write_keyed_kpi(wl.referrer_counts(log), os.path.join(out, "referrers"), "referrer_host", "hits")
    written = spark.read.text(os.path.join(out, "page_views")).collect()
    assert [r.value for r in written] == ["\t8"]
    referrer_files = [f for f in os.listdir(os.path.join(out, "referrers")) if f.startswith("part-")]
    assert len(referrer_files) == 1
    with open(os.path.join(out, "referrers", referrer_files[0]), encoding="utf-8") as fh:
        got = fh.read().splitlines()
    assert got == sorted(got, key=lambda s: s.split("\t")[0].encode())
    assert got[0] == "\t5"
    with pytest.raises(Exception):
        sinks.write_scalar_kpi(wl.page_views(log), os.path.join(out, "page_views"))


def test_agent_classification_report(spark):
    agents = ["Mozilla/5.0", "Googlebot/2.1", "curl/8", "Mozilla/5.0"]
    rows = [f'10.0.0.{i} - - [04/Jan/2012:10:00:00 +0800] "GET /p HTTP/1.1" 200 1 "-" "{a}"' for i, a in enumerate(agents)]
    rows.append('10.0.0.9 - - [04/Jan/2012:10:00:00 +0800] "GET /ctp080113 HTTP/1.1" 200 1 "-" "Mozilla/5.0"')
    log = wl.parse_access_log(lines_df(spark, rows))
    listed = spark.createDataFrame([("curl/8", "tool")], "agent string, kind string")
    report = wl.ua_robot_classification(log, listed)
    assert report.columns == ["user_agent", "is_robot", "requests", "page_views"]
    assert {tuple(r) for r in report.collect()} == {("Mozilla/5.0", False, 3, 2), ("Googlebot/2.1", True, 1, 0), ("curl/8", True, 1, 0)}
