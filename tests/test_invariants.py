"""Results do not depend on the session time zone, the input order or the partitioning."""

from __future__ import annotations

import random

from compare import normalize
from footpath.operators import dwell as dw
from footpath.operators import transitions as tr
from footpath.operators import weblog as wl
from test_dwell import NET_1, POS_1
from test_transitions import F4, F5
from test_weblog import F1, F2


def _feeds(spark, order_seed=None, partitions=1):
    rows = [(i, "POS_1", line) for i, line in enumerate(POS_1, start=1)]
    rows += [(100 + i, "NET_1", line) for i, line in enumerate(NET_1, start=1)]
    if order_seed is not None:
        random.Random(order_seed).shuffle(rows)
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string").repartition(partitions)


def _results(spark, order_seed=None, partitions=1):
    feeds = dw.scan_station_feeds(_feeds(spark, order_seed, partitions))
    visits = [(i, line) for i, line in enumerate(F4 + F5, start=1)]
    logs = [(i, "a.log", line) for i, line in enumerate(F1 + F2, start=1)]
    if order_seed is not None:
        random.Random(order_seed).shuffle(visits)
        random.Random(order_seed).shuffle(logs)
    lines = spark.createDataFrame(visits, "line_id bigint, line string").repartition(partitions)
    log = wl.parse_access_log(spark.createDataFrame(logs, "line_id bigint, log_file string, line string").repartition(partitions))
    return {
        "dwell": normalize(dw.dwell_time(feeds, "2012-09-12", (7, 9, 17, 24)).collect()),
        "days": normalize(dw.dwell_time_all_days(feeds, (7, 9, 17, 24)).collect()),
        "next": normalize(tr.next_location(lines).collect()),
        "pairs": normalize(tr.expand_pairs(tr.weighted_pairs(tr.valid_visits(tr.slot_start_time(tr.scan_trajectory(lines))))).collect()),
        "daily": normalize(wl.daily_web_kpis(log).collect()),
    }


def test_time_zone_does_not_matter(spark):
    base = _results(spark)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _results(spark) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_order_and_partitioning_do_not_matter(spark):
    base = _results(spark)
    for seed, parts in ((1, 3), (2, 7), (3, 16)):
        assert _results(spark, seed, parts) == base
