"""Streaming jobs: files land in several batches, the job stops and restarts, and the
final answer equals the batch answer over all lines."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from compare import normalize
from footpath.operators import dwell as dw
from footpath.operators import transitions as tr
from footpath.operators import weblog as wl
from footpath.sources import tables
from footpath.streaming import jobs
from test_dwell import NET_1, POS_1
from test_transitions import F4, F5
from test_weblog import F1, F2


def land(spark, rows, schema, folder, name):
    """Write one more input file into the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_web_kpi_streams_resume_without_double_counting(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    schema = "line_id bigint, log_file string, line string"
    rows = [(i, "access-1.log", line) for i, line in enumerate(F1 + F2 + F1[:3], start=1)]
    land(spark, rows[:6], schema, src, "part1")
    land(spark, rows[6:10], schema, src, "part2")
    states = {k: os.path.join(scratch_dir, k) for k in ("pv", "ips", "bytes", "refs")}
    glob = os.path.join(src, "*")
    for _ in range(2):
        jobs.run_page_views_stream(spark, glob, states["pv"], max_files_per_trigger=1)
        jobs.run_unique_ips_stream(spark, glob, states["ips"], max_files_per_trigger=1)
        jobs.run_bytes_served_stream(spark, glob, states["bytes"], max_files_per_trigger=1)
        jobs.run_referrer_counts_stream(spark, glob, states["refs"], max_files_per_trigger=1)
        if not os.path.exists(os.path.join(src, "part3")):
            land(spark, rows[10:], schema, src, "part3")
    log = wl.parse_access_log(spark.createDataFrame(rows, schema))
    assert jobs._scalar_result(spark, os.path.join(states["pv"], "result"), "page_views").collect()[0][0] == \
        wl.page_views(log).collect()[0][0]
    assert jobs._scalar_result(spark, os.path.join(states["ips"], "result"), "unique_ips").collect()[0][0] == \
        wl.unique_ips(log).collect()[0][0]
    assert jobs._scalar_result(spark, os.path.join(states["bytes"], "result"), "total_bytes").collect()[0][0] == \
        wl.bytes_served(log).collect()[0][0]
    refs = jobs._latest_version(spark, os.path.join(states["refs"], "result"), jobs.REFERRER_HITS)
    assert normalize(refs.collect()) == normalize(wl.referrer_counts(log).collect())


def test_dwell_stream_with_late_lines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feeds")
    schema = "line_id bigint, file_name string, line string"
    rows = [(i, "POS_1", line) for i, line in enumerate(POS_1, start=1)]
    rows += [(100 + i, "NET_1", line) for i, line in enumerate(NET_1, start=1)]
    # the NET lines arrive first, the location updates later (late arrivals)
    land(spark, rows[len(POS_1):], schema, src, "part1")
    land(spark, rows[: len(POS_1) // 2], schema, src, "part2")
    state = os.path.join(scratch_dir, "dwell_state")
    glob = os.path.join(src, "*")
    jobs.run_dwell_time_stream(spark, glob, state, "2012-09-12", (7, 9, 17, 24), max_files_per_trigger=1)
    land(spark, rows[len(POS_1) // 2 : len(POS_1)], schema, src, "part3")
    jobs.run_dwell_time_stream(spark, glob, state, "2012-09-12", (7, 9, 17, 24), max_files_per_trigger=1)
    tagged = dw.scan_station_feeds(spark.createDataFrame(rows, schema))
    expected = dw.dwell_time(tagged, "2012-09-12", (7, 9, 17, 24))
    assert normalize(jobs.current_dwell(spark, state).collect()) == normalize(expected.collect())
    counts = {r.reason: r.n for r in jobs.current_reject_counts(spark, state).collect()}
    assert counts == {"OUTOFTIMESKIP": 3, "LINESKIP": 2, "TIMESKIP": 1, "USERSKIP": 0}


def test_next_location_stream_out_of_order(spark, scratch_dir):
    src = os.path.join(scratch_dir, "visits")
    schema = "line_id bigint, line string"
    lines = list(enumerate(F5 + F4, start=1))
    # later visits first: a late visit must split pairs formed earlier
    land(spark, lines[::2], schema, src, "part1")
    state = os.path.join(scratch_dir, "nl_state")
    glob = os.path.join(src, "*")
    jobs.run_next_location_stream(spark, glob, state, max_files_per_trigger=1)
    land(spark, lines[1::2], schema, src, "part2")
    jobs.run_next_location_stream(spark, glob, state, max_files_per_trigger=1)
    expected = tr.next_location(spark.createDataFrame(lines, schema))
    assert normalize(jobs.current_model(spark, state).collect()) == normalize(expected.collect())


def test_stream_queries_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from footpath.plans import queries as q

    assert normalize(jobs.page_views_stream(spark, folder).collect()) == normalize(q.page_views(spark, folder).collect())
    assert normalize(jobs.dwell_time_stream(spark, folder).collect()) == normalize(q.dwell_time(spark, folder).collect())
    assert normalize(jobs.next_location_stream(spark, folder).collect()) == normalize(
        q.next_location(spark, folder).collect()
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_next_location_stream_in_four_batches_with_a_restart(spark, data_root, scratch_dir, dataset):
    lines = tables.visit_lines(spark, os.path.join(data_root, dataset))
    src, state = os.path.join(scratch_dir, "visits"), os.path.join(scratch_dir, "state")
    for part in range(4):
        lines.where(f"line_id % 4 = {part}").coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
        if part % 2:
            jobs.run_next_location_stream(spark, os.path.join(src, "*"), state, max_files_per_trigger=1)
    assert normalize(jobs.current_model(spark, state).collect()) == normalize(tr.next_location(lines).collect())


def test_hot_referrers_within_the_stated_error(spark, scratch_dir):
    """Made-up referrers in three batches with a restart: few frequent ones among many rare ones."""
    rng = random.Random(3)
    names = ["http://hot.example/a"] * 300 + ["http://warm.example/"] * 120 + [f"http://rare{rng.randrange(500)}.example/" for _ in range(700)] + ["-"] * 50
    rng.shuffle(names)
    rows = [(k, "a.log", f'10.0.0.1 - - [04/Jan/2012:10:00:00 +0800] "GET /p HTTP/1.1" 200 1 "{name}" "x"') for k, name in enumerate(names)]
    src, state, schema = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "state"), "line_id bigint, log_file string, line string"
    counters, share = 40, 0.1
    for part in range(3):
        land(spark, rows[part::3], schema, src, f"part{part}")
        if part:
            result = jobs.run_hot_referrers_stream(spark, os.path.join(src, "*"), state, counters, max_files_per_trigger=1)
    exact = Counter(n for n in names if n != "-")
    total = exact.total()
    found = {r.referrer: r.hits for r in jobs.hot_referrers(spark, result, share, counters).collect()}
    assert found.keys() == {n for n, k in exact.items() if k >= share * total}
    assert all(0 <= exact[n] - hits <= total / (counters + 1) for n, hits in found.items())
    assert jobs._latest_version(spark, result, jobs._SUMMARY).count() <= counters + 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hot_referrers_of_the_log(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    log = wl.exclude_requests(wl.parse_access_log(tables.access_log(spark, folder))).where("referrer not in ('-', '')")
    exact = {r.referrer: r["count"] for r in log.groupBy("referrer").count().collect()}
    total = sum(exact.values())
    found = {r.referrer: r.hits for r in jobs.hot_referrers_stream(spark, folder).collect()}
    assert {n for n, k in exact.items() if k >= total / 1000} <= found.keys() <= {n for n, k in exact.items() if k >= total / 2000}
    assert all(abs(exact[n] - hits) <= total / 2000 for n, hits in found.items())
