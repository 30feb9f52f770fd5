"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from footpath.llm import hard_negatives
from footpath.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows(n: int, dimensions: int = 8) -> list[tuple]:
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(4, dimensions))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 4] + rng.normal(size=dimensions) / 2], int(rng.integers(0, 3)), "clash") for k in range(n)]
    rows += [(n + k, rows[5][1], 1, None) for k in range(60)]
    bad = [float("nan"), float("inf"), None]
    rows += [(n + 100 + k, [x, *rows[0][1][1:]], 1, None) for k, x in enumerate(bad)]
    rows += [(n + 110, None, 1, None), (n + 111, rows[0][1], None, None), (None, rows[0][1], 1, None), (n + 112, [], 1, None), (n + 113, [1.0], 1, None)]
    return [*rows, (20, [0.0] * dimensions, 2, None), rows[40], rows[41]]


def _expected(rows: list[tuple], is_anchor, k: int) -> list[tuple]:
    usable: dict[int, tuple] = {}
    for i, vector, label, _ in rows:
        if i is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for anchor in filter(is_anchor, usable):
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, lab == label) for i, (lab, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:k]:
            near = [(s, i) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score][:k]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 19, 800])
def test_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", cells)
    rows = _rows(400)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, lambda i: i % 10 == 0, 5)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").collect() == []


def test_search_stops_at_the_threshold():
    """An anchor along one axis ends after the first rows of that axis's list."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 5, (5000, 4))
    vectors[:50, 0] = 1000 - np.arange(50)
    lists = SortedLists(np.arange(5000), np.zeros(5000, int), vectors)
    scored = []
    merge = lists._merge
    lists._merge = lambda kept, new, *rest: scored.append(len(new)) or merge(kept, new, *rest)
    ((places, scores),) = lists.search(np.array([3, 0, 0, 0]), np.ones(5000, bool), [(-(1 << 62), 1 << 62)], 5)
    assert places.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [3000, 2997, 2994, 2991, 2988]
    assert sum(scored) == 16
