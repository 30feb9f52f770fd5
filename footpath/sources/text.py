"""Readers for the same inputs as plain text files, as the source systems write them.

Each reader returns the frame shape the operators take, so a job runs the
same way over text files and over the Parquet tables of ``tables.py``.
Text files carry no line numbers; ``line_id`` is a unique (not consecutive)
id made by Spark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footpath.functions import feeds as ff
from footpath.operators.dwell import FeedNameError

TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("imsi", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField("loc", T.StringType(), True),
    ]
)


def read_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the access-log files under ``path`` (file, folder or glob).

    Output ``line_id, log_file, line``; ``log_file`` is the file's base name.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("log_file"),
        F.col("value").alias("line"),
    )


def check_feed_names(paths: list[str]) -> None:
    """Fail naming the first file whose base name starts with neither POS nor NET."""
    for path in paths:
        name = os.path.basename(path.rstrip("/"))
        if not (name.startswith(ff.POS) or name.startswith(ff.NET)):
            raise FeedNameError(f"feed file {name!r} is neither a POS nor a NET feed")


def read_station_feeds(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of a folder of feed files: ``line_id, file_name, line``.

    The file list is checked before any data is read: a file named neither
    ``POS*`` nor ``NET*`` fails the job with an error naming it.
    """
    df = spark.read.text(path)
    check_feed_names(df.inputFiles())
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_trajectory(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Pipe-delimited ``imsi|time|loc`` files read with a declared schema.

    No header, quoting or escaping; missing or empty fields are null and
    fields after the third are ignored.  Blank lines give no row (they hold
    no visit).  Output ``line_id, imsi, time, loc``.
    """
    df = (
        spark.read.schema(TRAJECTORY_SCHEMA)
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(F.monotonically_increasing_id().alias("line_id"), "imsi", "time", "loc")


def read_trajectory_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Trajectory files as raw lines ``line_id, line``, for the line-based operators."""
    df = spark.read.text(path)
    return df.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
