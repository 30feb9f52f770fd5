"""Groups of cells with the same daily rhythm: homes, offices, night spots."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 24


def cell_profiles(accepted: DataFrame) -> DataFrame:
    """(cgi, subscriber_hours, profile): when in the day people are at each cell.

    ``accepted`` has (imsi, cgi, ts).  A subscriber counts once for each clock hour of
    each date at a cell, however often the phone pings.  ``profile`` is the share of
    the hours 0 to 23.
    """
    present = accepted.select("cgi", "imsi", F.date_trunc("hour", "ts").alias("hour")).distinct()
    counts = present.groupBy("cgi").agg(
        F.count("*").alias("subscriber_hours"),
        F.array(*(F.count_if(F.hour("hour") == h) for h in range(HOURS))).alias("by_hour"),
    )
    return counts.select("cgi", "subscriber_hours", F.transform("by_hour", lambda n: n / F.col("subscriber_hours")).alias("profile"))


def group_profiles(profiles: DataFrame, groups: int = 4, starts: int = 10) -> DataFrame:
    """Add ``cell_group`` and ``distance``, dividing the cells into groups of similar profiles.

    K-means runs from ``starts`` different seeds and the division with the smallest sum
    of squared distances stays.  ``distance`` is a profile's distance from the mean of
    its group.  With no more than ``groups`` distinct profiles, each is a group.  The
    table is read once for every step, so pass a stored one.
    """
    distinct = [r.profile for r in profiles.select("profile").distinct().limit(groups + 1).collect()]
    if len(distinct) <= groups:
        number = F.array_position(F.lit(sorted(distinct)) if distinct else F.array().cast("array<array<double>>"), F.col("profile"))
        return profiles.withColumns({"cell_group": (number - 1).cast("int"), "distance": F.lit(0.0)})

    points = profiles.withColumn("point", array_to_vector("profile"))
    models = [KMeans(k=groups, seed=seed, tol=1e-9, maxIter=300, featuresCol="point", predictionCol="cell_group").fit(points) for seed in range(starts)]
    whole = [model for model in models if all(model.summary.clusterSizes) and len(model.summary.clusterSizes) == groups]
    best = min(whole or models, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(points)
    means = grouped.groupBy("cell_group").agg(vector_to_array(Summarizer.mean(F.col("point"))).alias("mean"))
    squares = F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return grouped.join(means, "cell_group").select(*profiles.columns, "cell_group", distance.alias("distance"))
