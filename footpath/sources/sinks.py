"""Writers for the jobs' outputs.  Every writer fails when its output path exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footpath.operators.dwell import dwell_text


def write_lines(lines: DataFrame, path: str, single_sorted_file: bool = False) -> None:
    """Write a one-column frame of text lines to a new folder.

    With ``single_sorted_file`` one task sorts all lines and writes them to
    one file in byte order, so it suits results, not raw data.
    """
    col = lines.columns[0]
    out = lines.select(F.col(col).alias("value"))
    if single_sorted_file:
        out = out.repartition(1).sortWithinPartitions("value")
    out.write.mode("errorifexists").text(path)


def require_absent(spark: SparkSession, paths: list[str]) -> None:
    """Fail before any work is done when one of a job's output paths exists."""
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            raise FileExistsError(f"{name} exists already")


def kpi_line(key, value) -> F.Column:
    """``key<TAB>value``; scalar KPIs use an empty key, so the line starts with a tab."""
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), value.cast("string"))


def write_scalar_kpi(result: DataFrame, path: str) -> None:
    """Write a one-row, one-column KPI as a single line ``<TAB>value``."""
    col = result.columns[0]
    write_lines(result.select(kpi_line(F.lit(""), F.col(col)).alias("value")).coalesce(1), path)


def write_keyed_kpi(result: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines as one file in byte order of the key."""
    lines = result.select(kpi_line(F.col(key), F.col(value)).alias("value"), F.col(key).alias("_k"))
    lines.repartition(1).sortWithinPartitions("_k").select("value").write.mode("errorifexists").text(path)


def write_dwell_text(dwell: DataFrame, path: str) -> None:
    """Write dwell rows as ``imsi|cgi|slot|minutes`` lines with no key or header."""
    write_lines(dwell_text(dwell), path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected input rows, unchanged and with their reason, as Parquet."""
    rejected.write.mode("errorifexists").parquet(path)


def write_by_day(df: DataFrame, path: str, day: str = "day") -> None:
    """Write one Parquet sub-folder per day (``day=yyyy-MM-dd``).

    Rows are clustered by day before the write so each task writes few
    day folders instead of one small file per day per task.  Adaptive
    execution splits a large day over several tasks.
    """
    df.hint("rebalance", day).write.mode("errorifexists").partitionBy(day).parquet(path)
