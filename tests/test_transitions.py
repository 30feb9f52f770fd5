"""Next-location operators on small trajectories, against hand answers and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest

from footpath.operators import transitions as tr
from footpath.sources import text

A, B, C, D = "中山大学", "珠江新城", "广州信息港", "体育中心"

# A small made-up trajectory sample with Chinese place names.
F4 = [
    f"001|2013-09-12 00-09|{A}",
    f"001|2013-09-12 09-17|{C}",
    f"001|2013-10-10 00-09|{A}",
    f"001|2013-10-10 09-17|{B}",
    f"002|2013-09-10 00-09|{A}",
    f"002|2013-09-10 09-17|{B}",
    f"002|2013-09-13 00-09|{A}",
    f"002|2013-09-13 09-17|{C}",
    f"003|2013-09-14 00-09|{A}",
    f"003|2013-09-14 09-17|{C}",
    f"003|2013-09-14 17-24|{D}",
]

F5 = [
    "a|2020-01-01 00-09|H",
    "a|2020-01-01 09-17|W",
    "a|2020-01-01 17-24|H",
    "a|2020-01-02 00-09|H",
    "a|2020-01-02 09-17|W",
    "b|2020-01-01 00-09|H",
    "b|2020-01-01 11-12|G",
    "b|2020-01-01 23-24|H",
    "c|2020-01-01 00-09|H",
    "c|2020-01-01 09-17|S",
    "d|2020-01-01 00-09|H",
]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id bigint, line string")


def as_dict(df):
    return {(r.loc, r.next_loc): round(r.probability, 12) for r in df.collect()}


def test_f4(spark):
    assert as_dict(tr.next_location(lines_df(spark, F4))) == {(A, C): 0.6, (A, B): 0.4, (C, D): 1.0}


def test_f5_boundaries_and_ties(spark):
    got = as_dict(tr.next_location(lines_df(spark, F5)))
    assert got == {("H", "W"): 0.4, ("H", "G"): 0.2, ("H", "H"): 0.2, ("W", "H"): 1.0}


def test_null_place_rules(spark):
    lines = ["s|2020-01-01 00-09|X", "s|2020-01-01 01-02|", "s|2020-01-01 02-03|Y"]
    assert as_dict(tr.next_location(lines_df(spark, lines))) == {("X", None): 1.0}


def test_rejects_and_scan(spark):
    lines = ["|2020-01-01 00-09|X", "s|2020-01-3x 00-09|X", "s|2020/01/05 00-09|X", "s|2020-01-05 9-10|X",
             "s|2020-01-05 24-25|X", "s", "s|2020-01-05 00-09|Elm Park |extra", "s|2020-01-05 00-09|"]
    df = lines_df(spark, lines)
    scanned = {r.line_id: r for r in tr.scan_trajectory(df).collect()}
    assert scanned[6].time is None and scanned[6].loc is None
    assert scanned[7].loc == "Elm Park " and scanned[8].loc is None
    counts = {r.reason: r.n for r in tr.trajectory_rejects(tr.slot_start_time(tr.scan_trajectory(df))).collect()}
    assert counts == {"KEPT": 2, "NO_IMSI": 1, "BAD_TIME": 5}
    assert tr.rejected_visit_lines(df).count() == 6


def brute_pairs(rows):
    """Pairs by sorting each subscriber's visits in Python."""
    by = {}
    for imsi, ts, loc in rows:
        by.setdefault(imsi, []).append((ts, loc))
    out = Counter()
    for imsi, visits in by.items():
        visits.sort(key=lambda v: (v[0], v[1] is None, v[1] or ""))
        for (t0, l0), (t1, l1) in zip(visits, visits[1:]):
            out[(imsi, t0, t1, l0, l1)] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_weighted_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    places = ["P", "Q", "R", None, "p", "P "]
    rows = []
    for _ in range(400):
        imsi = rng.choice(["000000000000000"] * 5 + ["1", "2", "3"])
        ts = base + dt.timedelta(hours=rng.randrange(0, 60))
        rows.append((imsi, ts, rng.choice(places)))
    visits = spark.createDataFrame(rows, "imsi string, ts timestamp_ntz, loc string")
    weighted = tr.weighted_pairs(visits)
    got = Counter()
    for r in tr.expand_pairs(weighted).collect():
        got[(r.imsi, r.ts, r.next_ts, r.loc, r.next_loc)] += 1
    assert got == brute_pairs(rows)
    assert sum(got.values()) == len(rows) - len({r[0] for r in rows})
    counts = {(r.loc, r.next_loc): r.cnt for r in tr.transition_counts(weighted).collect()}
    brute = Counter()
    for (imsi, t0, t1, l0, l1), n in brute_pairs(rows).items():
        brute[(l0, l1)] += n
    assert counts == dict(brute)


def test_expand_pairs_large_weight(spark):
    weighted = spark.createDataFrame(
        [("s", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), "X", "X", 10000)],
        "imsi string, ts timestamp_ntz, next_ts timestamp_ntz, loc string, next_loc string, n bigint",
    )
    assert tr.expand_pairs(weighted).count() == 10000


def test_probability_laws(spark):
    probs = tr.probabilities_from_counts(tr.transition_counts(tr.kept_pairs(lines_df(spark, F5 + F4))))
    sums = {}
    for r in probs.collect():
        assert 0 < r.probability <= 1
        sums[r.loc] = sums.get(r.loc, 0.0) + r.probability
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())
    joined = tr.transition_probabilities(
        tr.join_origin_totals(tr.transition_counts(tr.kept_pairs(lines_df(spark, F5 + F4))),
                              tr.origin_totals(tr.kept_pairs(lines_df(spark, F5 + F4))))
    )
    assert as_dict(joined) == as_dict(probs)


def test_two_step(spark):
    probs = tr.probabilities_from_counts(tr.transition_counts(tr.kept_pairs(lines_df(spark, F5))))
    p = as_dict(probs)
    expected = {}
    for (a, b), pab in p.items():
        for (b2, c), pbc in p.items():
            if b2 == b and c is not None:
                expected[(a, c)] = expected.get((a, c), 0.0) + pab * pbc
    got = as_dict(tr.two_step_transitions(probs))
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_location_rank_is_the_fixed_point(spark):
    lines = F4 + F5 + ["z|2020-01-01 00-09|X", "z|2020-01-01 01-02|", "z|2020-01-01 02-03|Y"]
    probs = tr.probabilities_from_counts(tr.transition_counts(tr.kept_pairs(lines_df(spark, lines))))
    ranks = {r.loc: r.rank for r in tr.location_rank(probs).collect()}
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in probs.collect():
        if r.loc is not None and r.next_loc is not None:
            m[idx[r.loc], idx[r.next_loc]] += r.probability
    leak = 1.0 - m.sum(axis=1)
    # rank = 0.15/N + 0.85 (M^T rank + (leak . rank)/N), solved exactly
    a = np.eye(n) - 0.85 * (m.T + np.outer(np.ones(n), leak) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = np.array([ranks[x] for x in nodes])
    assert np.allclose(got, exact, rtol=1e-6, atol=0)
    assert abs(got.sum() - 1.0) < 1e-9


def test_predict_and_backtest(spark):
    lines = lines_df(spark, F5)
    timed = tr.slot_start_time(tr.scan_trajectory(lines))
    pred = {r.imsi: (r.last_loc, r.predicted_loc) for r in
            tr.predict_next_location(tr.valid_visits(timed), tr.next_location(lines)).collect()}
    assert pred == {"a": ("W", "H"), "b": ("H", "W"), "c": ("S", None), "d": ("H", "W")}
    bt = tr.next_location_backtest(tr.kept_pairs(lines), "2020-01-01 12:00:00").collect()[0]
    # test pairs: a W@09->H@17 is train? no: ts 09 < cutoff, so unused; a H@17->H@00, H@00->W@09; b G@11->H@23 dropped (12 h)
    assert (bt.test_pairs, bt.covered) == (2, 2)
    # The model knows G, S and W after H, equally likely: H -> W is its third guess, H -> H none.
    assert (bt.hits_at_1, bt.hits_at_3, bt.hit_rate_at_3) == (0, 1, 0.5)


def test_trajectory_text_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lbs.data")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(F4 + ["x|2013-09-14 00-09", "y||Z|extra", '"q"|2013-09-14 00-09|"quoted"']) + "\n")
    read = {(r.imsi, r.time, r.loc) for r in text.read_trajectory(spark, path).collect()}
    by_lines = {(r.imsi, r.time, r.loc) for r in tr.scan_trajectory(text.read_trajectory_lines(spark, path)).collect()}
    assert read == by_lines
    assert ("x", "2013-09-14 00-09", None) in read and ("y", None, "Z") in read
    assert ('"q"', "2013-09-14 00-09", '"quoted"') in read
