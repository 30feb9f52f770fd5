"""Run a named query in Spark and its reference SQL in DuckDB, and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("access_log", "feed_lines", "visit_lines", "robot_agents")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if value is None:
        return ("null",)
    return ("v", value)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def close(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va == vb:
                continue
            if va[0] == "f" and vb[0] == "f" and math.isclose(va[1], vb[1], rel_tol=rel, abs_tol=1e-12):
                continue
            return False
    return True


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when the multisets of rows agree (floats to ~1e-9) and the column names match."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_rows = rel.fetchall()
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {duck_cols}"
    a, b = normalize(spark_rows), normalize(duck_rows)
    if close(a, b):
        return True, f"{len(a)} rows agree"
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
