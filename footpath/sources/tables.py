"""Readers for the raw-line tables the jobs consume, stored as Parquet.

A *dataset folder* holds one Parquet table per input: ``access_log``
(``line_id, log_file, line``), ``feed_lines`` (``line_id, file_name, line``),
``visit_lines`` (``line_id, line``) and ``robot_agents`` (``agent, kind``).
Only the named columns are selected, so the scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
FEED_LINES = "feed_lines"
VISIT_LINES = "visit_lines"
ROBOT_AGENTS = "robot_agents"

TABLE_COLUMNS = {
    ACCESS_LOG: ("line_id", "log_file", "line"),
    FEED_LINES: ("line_id", "file_name", "line"),
    VISIT_LINES: ("line_id", "line"),
    ROBOT_AGENTS: ("agent", "kind"),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a dataset folder with its known columns."""
    return spark.read.parquet(table_path(folder, name)).select(*TABLE_COLUMNS[name])


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCESS_LOG)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VISIT_LINES)


def robot_agents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROBOT_AGENTS)
