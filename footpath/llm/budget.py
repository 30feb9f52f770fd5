"""Keeping what every worker holds within a largest number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 8


def least_count(table: DataFrame, count: str, most: int) -> float:
    """A count that at most ``most`` rows of ``table`` reach; 0 when all rows fit.

    Counts are read off a histogram with eight steps for each doubling.
    """
    steps = table.groupBy(F.floor(F.log2(count) * _STEPS).alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    total = 0
    for row in steps:
        total += row.rows
        if total > most:
            return 2 ** ((row.step + 1) / _STEPS)
    return 0
