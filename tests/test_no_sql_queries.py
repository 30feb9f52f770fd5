"""Queries without reference SQL, checked against exact or brute-force results on the tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from footpath.operators import transitions as tr
from footpath.plans import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_unique_ips_within_tolerance(spark, folder):
    exact = queries.unique_ips(spark, folder).collect()[0][0]
    approx = queries.approx_unique_ips(spark, folder).collect()[0][0]
    assert abs(approx - exact) <= 0.15 * exact


def test_approx_cell_subscribers_within_tolerance(spark, folder):
    exact = {(r.cgi, r.slot): r.subscribers for r in queries.cell_dwell_totals(spark, folder).collect()}
    approx = {(r.cgi, r.slot): r.approx_subscribers for r in queries.approx_cell_subscribers(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - n) <= 0.15 * n
        if n == 1:
            assert approx[key] == 1


def test_dwell_text_round_trips_the_minutes(spark, folder):
    rows = {(r.imsi, r.cgi, r.slot): r.stay_minutes for r in queries.dwell_time(spark, folder).collect()}
    lines = [r.line for r in queries.dwell_text(spark, folder).collect()]
    assert len(lines) == len(rows)
    for line in lines:
        imsi, rest = line.split("|", 1)
        slot_and_minutes = rest.rsplit("|", 2)
        cgi, slot, minutes = slot_and_minutes[0], slot_and_minutes[1], float(slot_and_minutes[2])
        assert minutes == pytest.approx(rows[(imsi, cgi, slot)], rel=1e-6)


def test_location_rank_fixed_point_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    probs = tr.probabilities_from_counts(tr.transition_counts(queries._kept(spark, folder)))
    ranks = {r.loc: r.rank for r in queries.location_rank(spark, folder).collect()}
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for r in probs.collect():
        if r.loc is not None and r.next_loc is not None:
            m[idx[r.loc], idx[r.next_loc]] += r.probability
    n = len(nodes)
    leak = 1.0 - m.sum(axis=1)
    exact = np.linalg.solve(np.eye(n) - 0.85 * (m.T + np.outer(np.ones(n), leak) / n), np.full(n, 0.15 / n))
    assert np.allclose([ranks[x] for x in nodes], exact, rtol=1e-6, atol=0)
