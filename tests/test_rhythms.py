"""Daily rhythms of cells, against plain Python and the definition of a settled division."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from footpath.operators import rhythms
from footpath.plans import queries

PINGS = "imsi string, cgi string, ts timestamp_ntz"


def test_profiles_count_each_subscriber_once_an_hour(spark):
    """Random made-up pings, with repeated ones."""
    rng = random.Random(5)
    start = dt.datetime(2026, 5, 4)
    rows = [(str(rng.randrange(5)), rng.choice("ABC"), start + dt.timedelta(minutes=rng.randrange(4000))) for _ in range(600)]
    seen = defaultdict(set)
    for imsi, cgi, ts in rows:
        seen[cgi].add((imsi, ts.date(), ts.hour))
    found = rhythms.cell_profiles(spark.createDataFrame(rows + rows[:100], PINGS)).collect()
    assert {r.cgi for r in found} == seen.keys()
    for r in found:
        assert r.subscriber_hours == len(seen[r.cgi])
        assert r.profile == [sum(hour == h for _, _, hour in seen[r.cgi]) / len(seen[r.cgi]) for h in range(24)]


@pytest.mark.parametrize("kinds", [0, 1, 3, 4])
def test_few_profiles_are_their_own_groups(spark, kinds):
    rows = [(f"{hour}-{n}", 7, [float(h == hour) for h in range(24)]) for hour in range(kinds) for n in range(3)]
    found = rhythms.group_profiles(spark.createDataFrame(rows, "cgi string, subscriber_hours long, profile array<double>")).collect()
    assert len(found) == len(rows)
    assert len({r.cell_group for r in found}) == kinds == len({(r.cell_group, tuple(r.profile)) for r in found})
    assert all(r.distance == 0 for r in found)


def _settled(points: np.ndarray, rng: np.random.Generator) -> float:
    """The sum of squares of one division by k-means in plain numpy."""
    means = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(200):
        own = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([points[own == g].mean(axis=0) if (own == g).any() else means[g] for g in range(4)])
    return float(((points - means[own]) ** 2).sum())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_division_is_settled_and_good(spark, data_root, name):
    folder = os.path.join(data_root, name)
    profiles = {r.cgi: r.profile for r in rhythms.cell_profiles(queries._accepted(spark, folder)).collect()}
    found = queries.cell_rhythms(spark, folder).collect()
    assert sorted(r.cgi for r in found) == sorted(profiles)
    points, own = np.array([profiles[r.cgi] for r in found]), np.array([r.cell_group for r in found])
    assert set(own.tolist()) == {0, 1, 2, 3}
    means = np.array([points[own == g].mean(axis=0) for g in range(4)])
    distances = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    mine = distances[np.arange(len(own)), own]
    assert np.allclose(mine, [r.distance for r in found], atol=1e-9)
    assert (mine <= distances.min(axis=1) + 1e-6).all()
    rng = np.random.default_rng(3)
    assert (mine**2).sum() <= 1.1 * min(_settled(points, rng) for _ in range(40))
