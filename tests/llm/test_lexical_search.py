"""Ranked search against a plain-Python version, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from footpath.llm import lexical_search
from footpath.llm.lexical_search import BallTree, Best, Documents, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LAST = 1 << 63


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    asked: dict[int, set] = {}
    for i, text in queries:
        if i is not None:
            asked.setdefault(i, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scored = []
        for i, c in counts:
            m = 10 + (90 * c.total() * n_docs // n_terms if n_terms else 0)
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), LAST if i is None else i))
        best = [s for s in sorted(scored) if s[0] < 0][:k]
        out += [(item, rank, None if i == LAST else i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


def _rows(seed: int, n: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(120)] + ["Été", "中文", "x\x7fy", "A_b", "don't"]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.choice([1, 5, 30, 200]))) for _ in range(n)]
    docs = list(enumerate(texts)) + [(n + k, texts[3]) for k in range(40)]
    docs += [(None, texts[3]), (None, None), (-5, "W1 w2."), (n + 90, None), (n + 91, ""), (n + 92, "?!"), (3, texts[4]), (n + 93, "w1 " * 30000)]
    queries = [(k, " ".join(rng.choices(words, k=12))) for k in range(12)] + [(20, texts[3]), (20, "w7"), (21, None), (22, ""), (23, "unseen"), (None, "w1"), (24, "w0 W0 w0")]
    return docs, queries


def _search(spark, docs, queries, k):
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), k)
    return sorted([tuple(r) for r in found.collect()], key=repr)


def test_equals_brute_force(spark, monkeypatch):
    docs, queries = _rows(1, 700)
    expected = _ranked(docs, queries, 10)
    assert _search(spark, docs, queries, 10) == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)
    assert _search(spark, docs, queries, 10) == expected


def test_empty_tables(spark):
    docs, queries = [(1, "a b")], [(1, "a")]
    assert _search(spark, [], queries, 3) == _search(spark, docs, [], 3) == _search(spark, [(1, None)], queries, 3) == []


def test_distant_subtrees_are_pruned():
    """Two groups of documents without a common term: a query for one never reads leaves that hold only the other."""
    rng = np.random.default_rng(5)
    n = 2000
    terms = np.sort(np.argsort(rng.random((n, 20)), axis=1)[:, :6], axis=1) + 20 * (np.arange(n) % 2)[:, None]
    values = np.full(6 * n, 1000) + rng.integers(0, 50, 6 * n)
    values[: 6 * 40 : 6] += 9000
    docs = Documents(np.arange(n), np.arange(0, 6 * n + 1, 6), terms.reshape(-1), values)
    tree, query, best = BallTree(docs, 40), np.arange(20), Best(5)
    read = tree.search(query, best)
    scores = np.where(np.isin(docs.terms, query), docs.values, 0).reshape(-1, 6).sum(axis=1)
    assert best.ids.tolist() == np.lexsort((docs.ids, -scores))[:5].tolist()
    matching = sum(bool((leaf.ids % 2 == 0).any()) for leaf in tree.leaves.values())
    assert 0 < read <= matching < len(tree.leaves)
