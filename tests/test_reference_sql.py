"""Every named query agrees with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_connection
from footpath.plans import history_sql, queries, reference_sql

BY_QUERY = reference_sql.BY_QUERY | history_sql.BY_QUERY
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    ok, message = compare(getattr(queries, name)(spark, folder), con, BY_QUERY[name])
    assert ok, message
