"""End-to-end jobs over text files written by the tests."""

from __future__ import annotations

import os

import pytest

from footpath.plans import jobs
from test_dwell import NET_1, POS_1
from test_transitions import F4, F5
from test_weblog import F1, F2


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_web_kpi_job(spark, scratch_dir):
    write(os.path.join(scratch_dir, "logs", "a.log"), F1)
    write(os.path.join(scratch_dir, "logs", "b.log"), F2)
    out = os.path.join(scratch_dir, "kpis")
    jobs.run_web_kpis(spark, os.path.join(scratch_dir, "logs"), out)
    assert read_lines(os.path.join(out, "page_views")) == ["\t8"]
    assert read_lines(os.path.join(out, "unique_ips")) == ["\t11"]
    assert read_lines(os.path.join(out, "bytes_served")) == ["\t3000000583"]
    refs = read_lines(os.path.join(out, "referrer_counts"))
    assert refs[0] == "\t5" and "B.example.com\t1" in refs
    assert spark.read.parquet(os.path.join(out, "malformed_lines")).count() == 3
    with pytest.raises(Exception):
        jobs.run_web_kpis(spark, os.path.join(scratch_dir, "logs"), out)


def test_daily_job_writes_a_folder_per_day(spark, scratch_dir):
    write(os.path.join(scratch_dir, "logs", "a.log"), F1 + [F1[0].replace("04/Jan", "05/Jan")])
    out = os.path.join(scratch_dir, "daily")
    jobs.run_daily_web_kpis(spark, os.path.join(scratch_dir, "logs"), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == ["day=2012-01-04", "day=2012-01-05"]


def test_dwell_job_counts_rejects_while_writing(spark, scratch_dir):
    write(os.path.join(scratch_dir, "feeds", "POS_1"), POS_1)
    write(os.path.join(scratch_dir, "feeds", "NET_1"), NET_1)
    out = os.path.join(scratch_dir, "dwell")
    quarantine = os.path.join(scratch_dir, "rejected")
    counts = jobs.run_dwell(spark, os.path.join(scratch_dir, "feeds"), out, "2012-09-12", "07-09-17-24", quarantine)
    assert counts == {"LINESKIP": 2, "OUTOFTIMESKIP": 3, "TIMESKIP": 1, "USERSKIP": 0}
    lines = read_lines(out)
    assert len(lines) == 6 and any(line.startswith("u1|A|07-09|44.5") for line in lines)
    assert spark.read.parquet(quarantine).count() == 6
    with pytest.raises(ValueError):
        jobs.run_dwell(spark, os.path.join(scratch_dir, "feeds"), out + "2", "2012-09", "07-09-17-24")
    with pytest.raises(Exception):
        jobs.run_dwell(spark, os.path.join(scratch_dir, "feeds"), out, "2012-09-12", "07-09-17-24")


def test_dwell_all_days_job(spark, scratch_dir):
    write(os.path.join(scratch_dir, "feeds", "POS_1"), POS_1)
    write(os.path.join(scratch_dir, "feeds", "NET_1"), NET_1)
    out = os.path.join(scratch_dir, "dwell_days")
    counts = jobs.run_dwell_all_days(spark, os.path.join(scratch_dir, "feeds"), out, (7, 9, 17, 24))
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == ["day=2012-09-12", "day=2012-09-13"]
    assert counts["LINESKIP"] == 2 and counts["USERSKIP"] == 0


def test_next_location_job(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lbs.data")
    write(path, F4 + F5 + ["|2020-01-01 00-09|H", "z|2020/01/01 00-09|H"])
    quarantine = os.path.join(scratch_dir, "rejected_visits")
    model = jobs.run_next_location(spark, path, show=False, quarantine_path=quarantine)
    got = {(r.loc, r.next_loc): round(r.probability, 12) for r in model.collect()}
    assert sorted(r.reason for r in spark.read.parquet(quarantine).collect()) == ["BAD_TIME", "NO_IMSI"]
    assert got[("H", "W")] == 0.4 and got[("W", "H")] == 1.0
    assert got[("中山大学", "广州信息港")] == 0.6


def test_feeds_become_trajectories_for_the_model(spark, scratch_dir):
    write(os.path.join(scratch_dir, "feeds", "POS_1"), POS_1)
    write(os.path.join(scratch_dir, "feeds", "NET_1"), NET_1)
    out = os.path.join(scratch_dir, "trajectories")
    jobs.run_trajectories(spark, os.path.join(scratch_dir, "feeds"), out, "07-09-17-24")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert "u1|2012-09-12 07-09|A" in lines and "u1|2012-09-12 09-17|A" in lines
    assert ("A", "A") in {(r.loc, r.next_loc) for r in jobs.run_next_location(spark, out, show=False).collect()}


def test_trajectory_text_path_matches_table_path(spark, scratch_dir, data_root):
    from collections import Counter

    from footpath.operators import transitions as tr
    from footpath.sources import tables, text

    lines = [r.line for r in tables.visit_lines(spark, os.path.join(data_root, "odd")).collect()]
    path = os.path.join(scratch_dir, "visits.txt")
    write(path, lines)
    by_csv = Counter((r.imsi, r.time, r.loc) for r in text.read_trajectory(spark, path).collect())
    by_split = Counter((r.imsi, r.time, r.loc) for r in tr.scan_trajectory(text.read_trajectory_lines(spark, path)).collect())
    assert by_csv == by_split
    from_text = {(r.loc, r.next_loc): round(r.probability, 12) for r in jobs.run_next_location(spark, path, show=False).collect()}
    from_table = {(r.loc, r.next_loc): round(r.probability, 12)
                  for r in tr.next_location(tables.visit_lines(spark, os.path.join(data_root, "odd"))).collect()}
    assert from_text == from_table


def test_command_line_usage(spark, capsys):
    assert jobs.main([]) == 2
    assert jobs.main(["dwell", "too", "few"]) == 2
    assert "python -m footpath.plans.jobs" in capsys.readouterr().out


def test_work_dir_uses_the_session_checkpoint_setting(spark):
    from footpath.session import new_work_folder, work_dir

    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured
    first, second = new_work_folder(spark, "job"), new_work_folder(spark, "job")
    assert first != second and first.startswith(configured)
