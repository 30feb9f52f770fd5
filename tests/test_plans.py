"""Physical-plan checks: built-in expressions only, partitioned windows, single scans."""

from __future__ import annotations

import os
import re

import pytest

from footpath.plans import queries

BATCH_QUERIES = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
    and name != "location_rank"
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation_and_partitioned_windows(spark, folder, name):
    plan = executed_plan(getattr(queries, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
    # A window without keys names only its order, after the function: only bounded top-k reports may have one.
    for spec in re.findall(r"windowspecdefinition\(([^)]*), specifiedwindowframe", plan):
        if re.fullmatch(r"\S+ (ASC|DESC)", " ".join(spec.split(",")[0].split()[:2])):
            assert name in ("top_referrer_hosts", "top_pages") and re.search("WindowGroupLimit|TakeOrderedAndProject", plan)


@pytest.mark.parametrize(
    "name, table",
    [
        ("page_views", "access_log"),
        ("unique_ips", "access_log"),
        ("web_kpi_summary", "access_log"),
        ("dwell_time", "feed_lines"),
        ("dwell_time_all_days", "feed_lines"),
        ("reject_counts", "feed_lines"),
        ("next_location", "visit_lines"),
        ("transition_probabilities", "visit_lines"),
        ("predict_next_location", "visit_lines"),
    ],
)
def test_input_is_scanned_once(spark, folder, name, table):
    df = getattr(queries, name)(spark, folder)
    df.collect()  # adaptive execution settles exchange reuse while running
    final = executed_plan(df).split("== Initial Plan ==")[0]
    assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", final)) == 1


def test_scan_reads_only_the_line(spark, folder):
    plan = executed_plan(queries.page_views(spark, folder))
    assert "ReadSchema: struct<line:string>" in plan


def test_log_regex_runs_once_per_field(spark, folder):
    plan = executed_plan(queries.page_views(spark, folder))
    # rlike once, plus one packing pass for request, status and user agent
    assert plan.count("regexp_replace(line") == 1


def test_dwell_sum_reuses_window_partitioning(spark, folder):
    plan = executed_plan(queries.dwell_time(spark, folder))
    keys = [re.sub(r"#\d+|, \d+$", "", e) for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]
    # Distinct pings, then one ping a second, then the window, whose partitioning the sum reuses.
    assert keys == ["imsi, slot", "imsi, slot, ts", "imsi, slot, ts, cgi"]
