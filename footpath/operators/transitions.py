"""Next-location model: first-order transition frequencies between places.

Pipeline::

    trajectory lines -> (imsi, time, loc) -> slot start ts -> consecutive pairs
    -> pairs < 12 h apart -> counts per (loc, next_loc) -> probabilities
    -> top k per origin

Skew.  Pairing needs each subscriber's visits in order, and one placeholder
subscriber may own a large share of all lines.  Visits are first counted per
``(imsi, ts, loc)``, a hash aggregate whose map-side partial step collapses
repeats before any exchange.  After it a subscriber holds at most one row
per (hour, place).  Places are linked within each hour by themselves, and then
one row per hour is linked to the next, so no window grows with the number of
lines of a subscriber.  A group of ``c`` identical visits yields ``c - 1``
self pairs plus one pair to the next group, so pairs travel as *weighted*
rows ``(..., n)``; counts sum ``n`` and only the operators whose output is
one row per pair expand them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footpath.functions import trajectory as tf
from footpath.functions.evaluate import evaluate_once
from footpath.session import new_work_folder

DEFAULT_MAX_GAP_HOURS = 12
DEFAULT_K = 3

KEPT = "KEPT"
NO_IMSI = "NO_IMSI"
BAD_TIME = "BAD_TIME"
VISIT_REASONS = (KEPT, NO_IMSI, BAD_TIME)


def scan_trajectory(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Split ``imsi|time|loc`` lines; missing or empty fields are null, extra ones ignored.

    ``carry`` names input columns (such as ``line``) passed through unchanged.
    """
    split = evaluate_once(lines, ["line_id", *carry], {"parts": tf.pipe_fields(F.col("line"))})
    parts = F.col("parts")
    return split.select(
        "line_id",
        tf.nonempty(F.get(parts, 0)).alias("imsi"),
        tf.nonempty(F.get(parts, 1)).alias("time"),
        tf.nonempty(F.get(parts, 2)).alias("loc"),
        *carry,
    )


def slot_start_time(visits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ts``: the slot start read from the first 13 characters of ``time``."""
    return evaluate_once(visits, ["line_id", "imsi", "loc", *carry], {"ts": tf.slot_start(F.col("time"))})


def _visit_reason() -> Column:
    return (
        F.when(F.col("imsi").isNull(), F.lit(NO_IMSI))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
        .otherwise(F.lit(KEPT))
    )


def trajectory_rejects(timed: DataFrame) -> DataFrame:
    """Exactly three rows ``(reason, n)``: KEPT, NO_IMSI and BAD_TIME line counts."""
    reason = _visit_reason()
    counts = timed.agg(*[F.count_if(reason == r).alias(r) for r in VISIT_REASONS])
    return counts.unpivot([], list(VISIT_REASONS), "reason", "n").select(
        "reason", F.col("n").cast("bigint").alias("n")
    )


def rejected_visit_lines(lines: DataFrame) -> DataFrame:
    """Trajectory lines that cannot become visits, with reason NO_IMSI or BAD_TIME."""
    timed = slot_start_time(scan_trajectory(lines, carry=("line",)), carry=("line",))
    judged = timed.select("line_id", "line", _visit_reason().alias("reason"))
    return judged.filter(F.col("reason") != KEPT)


def valid_visits(timed: DataFrame) -> DataFrame:
    """Visits with a subscriber and a readable time: ``imsi, ts, loc``."""
    return timed.filter(F.col("imsi").isNotNull() & F.col("ts").isNotNull()).select("imsi", "ts", "loc")


def weighted_pairs(visits: DataFrame) -> DataFrame:
    """Consecutive visit pairs per subscriber as weighted rows.

    Output ``imsi, ts, next_ts, loc, next_loc, n``: ``n`` identical pairs.
    Visits order by ``ts``, then ``loc`` ascending with null last; ``n``
    visits of a subscriber give ``n - 1`` pairs in total.
    """
    return pairs_from_groups(visit_groups(visits))


def link_places(groups: DataFrame) -> DataFrame:
    """Each visit group with the subscriber's next group of the same hour.

    Adds ``following`` (the number of visits in it, null for the last group of an hour),
    ``following_loc``, and ``first_loc``, the place of the hour's first group.  ``c`` is part of the
    ordering, a no-op because (imsi, ts, loc) is unique, so every consumer of these
    links needs the same exchange of the groups and adaptive execution can reuse it.
    """
    w = Window.partitionBy("imsi", "ts").orderBy(F.col("loc").asc_nulls_last(), "c")
    return groups.select("imsi", "ts", "loc", "c", F.lead("c").over(w).alias("following"), F.lead("loc").over(w).alias("following_loc"), F.first("loc").over(w).alias("first_loc"))


def link_hours(linked: DataFrame) -> DataFrame:
    """The last group of each hour of a subscriber with the first one of the next hour that has any.

    Returns ``imsi, ts, loc, next_ts, next_loc``; the last two are null for the last visit.
    """
    w = Window.partitionBy("imsi").orderBy("ts")
    ends = linked.where(F.col("following").isNull())
    return ends.select("imsi", "ts", "loc", F.lead("ts").over(w).alias("next_ts"), F.lead("first_loc").over(w).alias("next_loc"))


def visit_groups(visits: DataFrame) -> DataFrame:
    """Visits counted per ``(imsi, ts, loc)`` as ``c``, with a map-side partial count."""
    return visits.groupBy("imsi", "ts", "loc").agg(F.count(F.lit(1)).alias("c"))


def pairs_from_groups(groups: DataFrame) -> DataFrame:
    """Weighted consecutive pairs from visit groups ``imsi, ts, loc, c`` (``c`` equal visits).

    ``(imsi, ts, loc)`` must be unique in ``groups``.  Groups are linked in (ts, loc
    nulls last) order, first within each hour and then from hour to hour, so no
    window holds more than one hour's places or one row an hour of a subscriber.
    A group of ``c`` visits also pairs with itself ``c - 1`` times.
    """
    linked = link_places(groups)
    # The time is part of the generated pair, so a filter on it stays above and both branches share one exchange.
    same_hour = F.col("ts").alias("next_ts")
    repeat = F.when(F.col("c") > 1, F.struct(same_hour, F.col("loc").alias("next_loc"), (F.col("c") - 1).alias("n")))
    onward = F.when(F.col("following").isNotNull(), F.struct(same_hour, F.col("following_loc").alias("next_loc"), F.lit(1).cast("bigint").alias("n")))
    pair = F.explode(F.filter(F.array(repeat, onward), lambda x: x.isNotNull()))
    within = linked.select("imsi", "ts", "loc", pair.alias("pair")).select("imsi", "ts", "pair.next_ts", "loc", "pair.next_loc", "pair.n")
    across = link_hours(linked).where(F.col("next_ts").isNotNull()).withColumn("n", F.lit(1).cast("bigint"))
    return within.unionByName(across)


_EXPAND_CHUNK = 4096


def expand_pairs(weighted: DataFrame) -> DataFrame:
    """One row per pair from weighted rows (``n`` copies of each).

    The copies are generated in two levels, chunks of at most 4096 and then
    rows within a chunk, so no single array grows with ``n``.
    """
    chunks = weighted.select(
        "imsi",
        "ts",
        "next_ts",
        "loc",
        "next_loc",
        "n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / _EXPAND_CHUNK))).alias("_chunk"),
    )
    size = F.least(F.lit(_EXPAND_CHUNK).cast("bigint"), F.col("n") - F.col("_chunk") * _EXPAND_CHUNK)
    return chunks.select(
        "imsi",
        "ts",
        "next_ts",
        "loc",
        "next_loc",
        F.explode(F.array_repeat(F.lit(True), size.cast("int"))).alias("_one"),
    ).drop("_one")


def filter_transitions(pairs: DataFrame, max_gap_hours: int = DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """Keep pairs strictly less than ``max_gap_hours`` apart (exactly that is dropped)."""
    limit = F.timestamp_add("HOUR", F.lit(max_gap_hours), F.col("ts"))
    return pairs.filter(F.col("next_ts") < limit)


def _weight(df: DataFrame) -> Column:
    return F.col("n") if "n" in df.columns else F.lit(1)


def transition_counts(pairs: DataFrame) -> DataFrame:
    """Kept transitions per (loc, next_loc); null is a value of its own on either side."""
    return pairs.groupBy("loc", "next_loc").agg(F.sum(_weight(pairs)).cast("bigint").alias("cnt"))


def origin_totals(pairs: DataFrame) -> DataFrame:
    """Kept transitions leaving each origin; null origin forms its own row."""
    return pairs.groupBy("loc").agg(F.sum(_weight(pairs)).cast("bigint").alias("total"))


def origin_totals_from_counts(counts: DataFrame) -> DataFrame:
    """Origin totals as the sum of ``cnt`` per origin of ``transition_counts``.

    Equal to ``origin_totals`` over the same pairs; reading the counts lets
    a join of counts and totals share one exchange of the pairs.
    """
    return counts.groupBy("loc").agg(F.sum("cnt").cast("bigint").alias("total"))


def join_origin_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach each origin's total to its transition counts; a null origin matches nothing.

    Both sides are aggregates whose size is the number of distinct places;
    adaptive execution turns the join into a broadcast when the totals
    measure small at run time and keeps a shuffled join otherwise.
    """
    return counts.join(totals, on="loc", how="inner").select("loc", "next_loc", "cnt", "total")


def transition_probabilities(joined: DataFrame) -> DataFrame:
    """``probability = cnt / total`` as a double."""
    return joined.select(
        "loc", "next_loc", (F.col("cnt").cast("double") / F.col("total").cast("double")).alias("probability")
    )


def probabilities_from_counts(counts: DataFrame) -> DataFrame:
    """Probabilities with the origin total taken as a window sum over the counts.

    Equivalent to ``join_origin_totals`` + ``transition_probabilities`` but
    without the join: the counts are exchanged once by origin and the top-k
    window that usually follows reuses that partitioning.
    """
    w = Window.partitionBy("loc")
    return counts.filter(F.col("loc").isNotNull()).select(
        "loc",
        "next_loc",
        (F.col("cnt").cast("double") / F.sum("cnt").over(w).cast("double")).alias("probability"),
    )


def top_k_per_location(probs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per origin the ``k`` most likely destinations, ties by next_loc (nulls last)."""
    w = Window.partitionBy("loc").orderBy(F.col("probability").desc(), F.col("next_loc").asc_nulls_last())
    return probs.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def kept_pairs(lines: DataFrame, max_gap_hours: int = DEFAULT_MAX_GAP_HOURS) -> DataFrame:
    """Weighted kept pairs from raw trajectory lines."""
    visits = lines.transform(scan_trajectory).transform(slot_start_time).transform(valid_visits)
    return filter_transitions(weighted_pairs(visits), max_gap_hours)


def next_location_from_pairs(pairs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-``k`` next places per origin from (weighted) kept pairs."""
    return top_k_per_location(probabilities_from_counts(transition_counts(pairs)), k)


def next_location(lines: DataFrame, max_gap_hours: int = DEFAULT_MAX_GAP_HOURS, k: int = DEFAULT_K) -> DataFrame:
    """Three likeliest next places per place from raw ``imsi|time|loc`` lines."""
    return next_location_from_pairs(kept_pairs(lines, max_gap_hours), k)


def two_step_transitions(probs: DataFrame) -> DataFrame:
    """Probability of reaching ``c`` two moves after leaving ``a``: sum_b p(a,b) p(b,c).

    The join is on the middle place, so its size is bounded by the number of
    places squared, not by the number of visits.
    """
    first = probs.filter(F.col("next_loc").isNotNull()).select(
        F.col("loc").alias("a"), F.col("next_loc").alias("b"), F.col("probability").alias("p1")
    )
    second = probs.filter(F.col("next_loc").isNotNull()).select(
        F.col("loc").alias("b"), F.col("next_loc").alias("c"), F.col("probability").alias("p2")
    )
    return (
        first.join(second, on="b")
        .groupBy("a", "c")
        .agg(F.sum(F.col("p1") * F.col("p2")).alias("probability"))
        .filter(F.col("probability") > 0)
        .select(F.col("a").alias("loc"), F.col("c").alias("next_loc"), "probability")
    )


def last_visits(visits: DataFrame) -> DataFrame:
    """Each subscriber's final visit in (ts, loc nulls last) order: ``imsi, last_ts, last_loc``.

    A max over a struct is an ordinary aggregate with a map-side partial
    step, so a subscriber with a huge history costs no skewed sort.
    """
    key = F.struct(F.col("ts"), F.col("loc").isNull().alias("null_loc"), F.col("loc"))
    return visits.groupBy("imsi").agg(F.max(key).alias("last")).select(
        "imsi", F.col("last.ts").alias("last_ts"), F.col("last.loc").alias("last_loc")
    )


def predict_from_groups(
    groups: DataFrame, max_gap_hours: int = DEFAULT_MAX_GAP_HOURS, k: int = DEFAULT_K
) -> DataFrame:
    """Predictions and the model they use from one set of visit groups.

    The subscriber's last group is the one with no following hour, and the
    model is learned from the same links, so the visits are read once.
    """
    last = link_hours(link_places(groups)).filter(F.col("next_ts").isNull()).select(
        "imsi", F.col("ts").alias("last_ts"), F.col("loc").alias("last_loc")
    )
    model = next_location_from_pairs(filter_transitions(pairs_from_groups(groups), max_gap_hours), k)
    return _join_prediction(last, model)


def _join_prediction(last: DataFrame, model: DataFrame) -> DataFrame:
    w = Window.partitionBy("loc").orderBy(F.col("probability").desc(), F.col("next_loc").asc_nulls_last())
    best = (
        model.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(F.col("loc").alias("last_loc"), F.col("next_loc").alias("predicted_loc"), "probability")
    )
    return last.join(best, on="last_loc", how="left").select(
        "imsi", "last_ts", "last_loc", "predicted_loc", "probability"
    )


def predict_next_location(visits: DataFrame, model: DataFrame) -> DataFrame:
    """Likeliest next place after each subscriber's latest visit, by ``model``.

    ``model`` is the output of ``next_location``; its first row per origin
    (highest probability, ties by next_loc nulls last) is the prediction.
    """
    return _join_prediction(last_visits(visits), model)


def next_location_backtest(pairs: DataFrame, cutoff: str, k: int = DEFAULT_K) -> DataFrame:
    """Train on pairs ending before ``cutoff``, test on pairs starting at or after it.

    ``pairs`` are kept (weighted) pairs.  One row: ``test_pairs``,
    ``covered`` (origin known to the model), ``hits_at_1``, ``hits_at_3``
    (destination among the model's kept rows; null matches null) and
    ``hit_rate_at_3``.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    weight = _weight(pairs)
    train = pairs.filter(F.col("next_ts") < cut)
    test = (
        pairs.filter((F.col("ts") >= cut) & F.col("loc").isNotNull())
        .groupBy("loc", "next_loc")
        .agg(F.sum(weight).cast("bigint").alias("n"))
    )
    model = next_location_from_pairs(train, k)
    w = Window.partitionBy("loc").orderBy(F.col("probability").desc(), F.col("next_loc").asc_nulls_last())
    ranked = model.withColumn("model_rank", F.row_number().over(w))
    origins = ranked.select("loc").distinct().withColumn("covered", F.lit(True))
    hits = ranked.select(F.col("loc").alias("h_loc"), F.col("next_loc").alias("h_next"), "model_rank")
    scored = (
        test.join(origins, on="loc", how="left")
        .join(
            hits,
            (F.col("loc") == F.col("h_loc")) & F.col("next_loc").eqNullSafe(F.col("h_next")),
            how="left",
        )
    )
    summary = scored.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_pairs"),
        F.coalesce(F.sum(F.when(F.col("covered"), F.col("n"))), F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("model_rank") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("hits_at_1"),
        F.coalesce(F.sum(F.when(F.col("model_rank").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("hits_at_3"),
    )
    return summary.withColumn(
        "hit_rate_at_3",
        F.when(F.col("test_pairs") > 0, F.col("hits_at_3").cast("double") / F.col("test_pairs").cast("double")),
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back: a cut in the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def location_rank(
    probs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
    steps_per_write: int = 10,
    work_folder: str | None = None,
) -> DataFrame:
    """Long-run share of time per place on the transition graph, with random restarts.

    A walker follows the probabilities, or with probability ``1 - damping``
    (and whenever it leaves for no named place) restarts anywhere.  Restarts
    reach every place alike, so they only scale the answer: the ranks are
    ``y(b) = 1 + damping * sum_a y(a) p(a, b)`` divided by their sum.

    ``steps_per_write`` steps chain in one plan; then the values are written
    as a Parquet table under ``work_folder``, which cuts the lineage, and the
    largest relative change of the last step is held against ``tolerance``.
    Ranks that have not settled after ``max_iterations`` steps are an error.
    """
    spark = probs.sparkSession
    folder = work_folder or new_work_folder(spark, "location-rank")
    edges = probs.filter(F.col("loc").isNotNull() & F.col("next_loc").isNotNull()).select(
        F.col("loc").alias("src"), F.col("next_loc").alias("dst"), F.col("probability").alias("p")
    )
    places = probs.select(F.col("loc").alias("node")).unionByName(probs.select(F.col("next_loc").alias("node")))
    places = _materialize(places.filter(F.col("node").isNotNull()).distinct(), f"{folder}/places")
    # An edge without a probability leads each place to itself: one join then reads the last values once.
    itself = places.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("p"))
    graph = _materialize(edges.unionByName(itself), f"{folder}/graph")
    value = places.withColumn("y", F.lit(1.0))
    for done in range(steps_per_write, max_iterations + 1, steps_per_write):
        for _ in range(steps_per_write):
            flows = value.join(graph, value.node == graph.src).select(
                F.col("dst").alias("node"), (F.col("y") * F.col("p")).alias("inflow"), F.when(F.col("p").isNull(), F.col("y")).alias("old")
            )
            value = flows.groupBy("node").agg(
                (F.lit(1.0) + F.lit(damping) * F.coalesce(F.sum("inflow"), F.lit(0.0))).alias("y"), F.max("old").alias("old")
            )
        value = _materialize(value, f"{folder}/values-{done}")
        change, total = value.agg(F.max(F.abs(F.col("y") - F.col("old")) / F.col("y")), F.sum("y")).first()
        if change is None or change < tolerance:
            return value.select(F.col("node").alias("loc"), (F.col("y") / F.lit(total)).alias("rank"))
        value = value.select("node", "y")
    raise RuntimeError(f"the ranks have not settled after {max_iterations} steps")
