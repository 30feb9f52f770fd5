"""Structured Streaming versions of the KPIs, dwell time and the next-location model.

Every job reads its input table as a file stream (new Parquet files landing
in a folder), keeps its progress and operator state in checkpoints under
``state_dir``, and after each micro-batch rewrites a result table.  A
stopped job restarted on the same ``state_dir`` resumes after the last
committed batch, so no line is lost or counted twice.  Late lines are never
dropped: nothing here uses a watermark.

* Web KPIs keep Spark's own streaming state (counts, sums, distinct
  addresses, counts per host) and write the complete answer after each batch.
* The hottest referrers are kept in a bounded number of counters with a stated error.
* Dwell time and the next-location model depend on the order of each
  subscriber's history, which a late line can change anywhere.  A stateful
  operator (``applyInPandasWithState``) keyed by (imsi, slot), or by imsi,
  keeps that key's history: one cell per second, or visits counted per
  (hour, place).  Each batch loads only the keys it touches.  The dwell
  operator emits the touched keys' complete rows; the next-place operator
  emits the change in the subscriber's transition counts.

Results live in two alternating versioned folders, so a replayed batch rebuilds its
version from the same base, and a reader always finds a complete one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footpath.functions import feeds as ff
from footpath.operators import dwell as dw
from footpath.operators import transitions as tr
from footpath.operators import weblog as wl
from footpath.session import new_work_folder
from footpath.sources import tables

DWELL_DATE = "2026-05-06"
DWELL_CUTS = (7, 9, 17, 24)

_SCHEMAS = {
    tables.ACCESS_LOG: "line_id bigint, log_file string, line string",
    tables.FEED_LINES: "line_id bigint, file_name string, line string",
    tables.VISIT_LINES: "line_id bigint, line string",
}


def table_stream_path(folder: str, name: str) -> str:
    """Stream path of a table in a dataset folder; matches a single file or a folder of files."""
    return os.path.join(folder, f"{name}.parquet*")


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one input table's Parquet files, with its declared schema."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream: DataFrame, state_dir: str, mode: str, on_batch: Callable[[DataFrame, int], None], once: bool) -> None:
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(on_batch)
    )
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Web KPIs -------------------------------------------------------------------

REFERRER_HITS = "referrer_host string, hits bigint"


def _kpi_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    build: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None,
    once: bool,
) -> str:
    result = os.path.join(state_dir, "result")
    stream = build(wl.parse_access_log(read_stream(spark, source, tables.ACCESS_LOG, max_files_per_trigger)))

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in stream.schema)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        _update_versioned(spark, result, batch_id, schema, lambda _: df)

    _run(stream, state_dir, "complete", on_batch, once)
    return result


def _scalar_result(spark: SparkSession, result: str, column: str) -> DataFrame:
    """The one-row result table, or a row of 0 while no batch has written it."""
    current = _latest_version(spark, result, f"{column} bigint")
    zero = spark.range(1).select(F.lit(0).cast("bigint").alias(column))
    return current.unionByName(zero).agg(F.max(column).alias(column))


def run_page_views_stream(spark, source, state_dir, max_files_per_trigger=None, once=True) -> str:
    return _kpi_stream(spark, source, state_dir, wl.page_views, max_files_per_trigger, once)


def run_bytes_served_stream(spark, source, state_dir, max_files_per_trigger=None, once=True) -> str:
    return _kpi_stream(spark, source, state_dir, wl.bytes_served, max_files_per_trigger, once)


def run_unique_ips_stream(spark, source, state_dir, max_files_per_trigger=None, once=True) -> str:
    """Distinct addresses kept in the streaming deduplication state; one count per batch."""

    def build(log: DataFrame) -> DataFrame:
        ips = wl.drop_robots(log).select("ip").dropDuplicates(["ip"])
        return ips.agg(F.count(F.lit(1)).alias("unique_ips"))

    return _kpi_stream(spark, source, state_dir, build, max_files_per_trigger, once)


def run_referrer_counts_stream(spark, source, state_dir, max_files_per_trigger=None, once=True) -> str:
    return _kpi_stream(spark, source, state_dir, wl.referrer_counts, max_files_per_trigger, once)


def page_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "page_views_stream")
    result = run_page_views_stream(spark, table_stream_path(folder, tables.ACCESS_LOG), state)
    return _scalar_result(spark, result, "page_views")


def bytes_served_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "bytes_served_stream")
    result = run_bytes_served_stream(spark, table_stream_path(folder, tables.ACCESS_LOG), state)
    return _scalar_result(spark, result, "total_bytes")


def unique_ips_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "unique_ips_stream")
    result = run_unique_ips_stream(spark, table_stream_path(folder, tables.ACCESS_LOG), state)
    return _scalar_result(spark, result, "unique_ips")


def referrer_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "referrer_counts_stream")
    result = run_referrer_counts_stream(spark, table_stream_path(folder, tables.ACCESS_LOG), state)
    return _latest_version(spark, result, REFERRER_HITS)


# Heavy referrers --------------------------------------------------------------

_SUMMARY = "referrer string, hits bigint"
HOT_SHARE, HOT_COUNTERS = 1 / 1000, 8000


def run_hot_referrers_stream(
    spark: SparkSession, source: str, state_dir: str, counters: int = HOT_COUNTERS, max_files_per_trigger: int | None = None, once: bool = True
) -> str:
    """Keep the whole referrers that send the most requests, in at most ``counters`` counters.

    Each batch is counted exactly and added to the stored counters.  When there are
    more than ``counters``, all are lowered by the largest count beyond them and those
    at 0 go.  A lowering by c takes c from more than ``counters`` referrers, so over N
    requests no count is more than N / (counters + 1) too low, and none is too high.
    """
    result = os.path.join(state_dir, "result")
    log = wl.parse_access_log(read_stream(spark, source, tables.ACCESS_LOG, max_files_per_trigger), ("request", "referrer"))
    stream = wl.exclude_requests(log).where(~F.col("referrer").isin("-", "")).select("referrer")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # The row without a referrer counts all requests.
        batch = df.rollup("referrer").agg(F.count("*").alias("hits"))

        def build(base: DataFrame) -> DataFrame:
            path = os.path.join(state_dir, "merged", str(batch_id))
            base.unionByName(batch).groupBy("referrer").agg(F.sum("hits").alias("hits")).write.mode("overwrite").parquet(path)
            merged = spark.read.parquet(path)
            beyond = merged.where("referrer is not null").orderBy(F.desc("hits")).offset(counters).select("hits").first()
            lowered = F.when(F.col("referrer").isNull(), F.col("hits")).otherwise(F.col("hits") - (beyond.hits if beyond else 0))
            return merged.select("referrer", lowered.alias("hits")).where("hits > 0")

        _update_versioned(spark, result, batch_id, _SUMMARY, build)

    _run(stream, state_dir, "append", on_batch, once)
    return result


def hot_referrers(spark: SparkSession, result: str, share: float = HOT_SHARE, counters: int = HOT_COUNTERS) -> DataFrame:
    """Referrers with at least ``share`` of all requests so far, and some that lack little of it."""
    summary = _latest_version(spark, result, _SUMMARY)
    total = summary.where("referrer is null").agg(F.coalesce(F.max("hits"), F.lit(0)).alias("total"))
    least = F.col("total") * share - F.col("total") / (counters + 1)
    return summary.where("referrer is not null").join(F.broadcast(total)).where(F.col("hits") >= least).select("referrer", "hits")


def hot_referrers_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "hot_referrers_stream")
    return hot_referrers(spark, run_hot_referrers_stream(spark, table_stream_path(folder, tables.ACCESS_LOG), state))


# Versioned result tables ---------------------------------------------------
#
# A result that a batch changes in place (dwell rows, transition counts) is
# kept as two alternating folders, each holding one complete version tagged
# with the batch id that wrote it plus a marker row.  Batch N builds on the
# newest version older than N and writes the other folder, so a replayed
# batch rebuilds the same version from the same base.


def _version_id(spark: SparkSession, path: str, schema: str) -> int | None:
    row = _read_or_empty(spark, path, schema).filter(F.col("_marker")).select("batch_id").limit(1).first()
    return None if row is None else row[0]


def _update_versioned(
    spark: SparkSession,
    root: str,
    batch_id: int,
    schema: str,
    build: Callable[[DataFrame], DataFrame],
) -> None:
    """Write version ``batch_id`` = ``build(previous version)`` into the free folder."""
    full = f"{schema}, batch_id bigint, _marker boolean"
    ids = {name: _version_id(spark, os.path.join(root, name), full) for name in ("a", "b")}
    older = {name: i for name, i in ids.items() if i is not None and i < batch_id}
    base_name = max(older, key=older.get) if older else None
    if base_name is None:
        base = spark.createDataFrame([], schema)
    else:
        base = _read_or_empty(spark, os.path.join(root, base_name), full).filter(~F.col("_marker"))
        base = base.drop("batch_id", "_marker")
    target = "b" if base_name == "a" else "a"
    rows = build(base).withColumn("_marker", F.lit(False))
    marker = spark.createDataFrame([], schema).unionByName(
        spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in _fields(schema)])
    ).withColumn("_marker", F.lit(True))
    out = rows.unionByName(marker).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    out.write.mode("overwrite").parquet(os.path.join(root, target))


def _latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    full = f"{schema}, batch_id bigint, _marker boolean"
    ids = {name: _version_id(spark, os.path.join(root, name), full) for name in ("a", "b")}
    present = {name: i for name, i in ids.items() if i is not None}
    if not present:
        return spark.createDataFrame([], schema)
    newest = max(present, key=present.get)
    rows = _read_or_empty(spark, os.path.join(root, newest), full).filter(~F.col("_marker"))
    return rows.drop("batch_id", "_marker")


def _fields(schema: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in schema.split(",")]


# Dwell time -----------------------------------------------------------------

_DWELL = "imsi string, slot string, cgi string, stay_minutes double"
_PING_INPUT = "imsi string, slot string, sec int, cgi string"
_PING_STATE = "secs array<int>, cgis array<string>"


def _dwell_state_function(max_gap_seconds: int):
    """Per (imsi, slot): merge new pings into the per-second state and recompute its rows.

    The state holds one cell per second (the greatest), at most 86,400
    entries.  The output is every dwell row of the key, plus a row with a
    null cell marking that the key was recomputed (its old rows are replaced).
    """
    import pandas as pd

    def update(key, batches, state):
        imsi, slot = key
        frames = [pdf[["sec", "cgi"]] for pdf in batches]
        if state.exists:
            secs, cgis = state.get
            frames.append(pd.DataFrame({"sec": list(secs), "cgi": list(cgis)}))
        pings = pd.concat(frames, ignore_index=True).groupby("sec", as_index=False)["cgi"].max()
        pings = pings.sort_values("sec", ignore_index=True)
        state.update((pings["sec"].astype("int64").tolist(), pings["cgi"].tolist()))
        slot_end = int(slot[3:5]) * 3600
        following = pings["sec"].shift(-1).fillna(slot_end).astype("int64")
        gap = following - pings["sec"].astype("int64")
        kept = pings.assign(gap=gap)[gap <= max_gap_seconds]
        minutes = kept.groupby("cgi", as_index=False)["gap"].sum()
        rows = pd.DataFrame(
            {
                "imsi": imsi,
                "slot": slot,
                "cgi": list(minutes["cgi"]) + [None],
                "stay_minutes": list(minutes["gap"] / 60.0) + [None],
            }
        )
        yield rows

    return update


def run_dwell_time_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    date: str = DWELL_DATE,
    cuts: Sequence[int] = DWELL_CUTS,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    max_gap_seconds: int = dw.DEFAULT_MAX_GAP_SECONDS,
) -> str:
    """Keep dwell rows for ``date`` up to date as feed files arrive, late lines included.

    Two streaming queries read the feed folder.  One classifies lines and
    keeps reject counts per reason (a streaming aggregate).  The other sends
    accepted pings to a stateful operator keyed by (imsi, slot) whose state
    is that key's pings, one per second; each batch recomputes the touched
    keys only, and their rows replace the old ones in the result table.
    """
    cuts = ff.validate_cuts(cuts)
    ff.validate_date(date)
    day_start = F.lit(date).cast("date").cast("timestamp_ntz")

    def classified_stream() -> DataFrame:
        feeds = read_stream(spark, source, tables.FEED_LINES, max_files_per_trigger)
        return dw.classify_pings(dw.scan_station_feeds(feeds), date, cuts)

    rejects = classified_stream().filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    rejects_path = os.path.join(state_dir, "rejects")

    def write_rejects(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(rejects_path)

    feeds = read_stream(spark, source, tables.FEED_LINES, max_files_per_trigger)
    pings = dw.accepted_pings_for_day(dw.scan_station_feeds(feeds), date, cuts).select(
        "imsi", "slot", F.timestamp_diff("SECOND", day_start, F.col("ts")).cast("int").alias("sec"), "cgi"
    )
    dwell = pings.groupBy("imsi", "slot").applyInPandasWithState(
        _dwell_state_function(max_gap_seconds), _DWELL, _PING_STATE, "update", "NoTimeout"
    )
    dwell_root = os.path.join(state_dir, "dwell")

    def merge_dwell(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        changed = df.persist()
        if changed.isEmpty():
            # Nothing of the day changed; the newest version stays current.
            changed.unpersist()
            return
        try:
            touched = changed.select("imsi", "slot").distinct()
            fresh = changed.filter(F.col("cgi").isNotNull())

            def build(current: DataFrame) -> DataFrame:
                return current.join(touched, on=["imsi", "slot"], how="left_anti").unionByName(fresh)

            _update_versioned(session, dwell_root, batch_id, _DWELL, build)
        finally:
            changed.unpersist()

    _run(rejects, os.path.join(state_dir, "rejects-query"), "complete", write_rejects, once)
    _run(dwell, os.path.join(state_dir, "dwell-query"), "update", merge_dwell, once)
    return state_dir


def current_dwell(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current dwell rows of a dwell stream's state folder."""
    return _latest_version(spark, os.path.join(state_dir, "dwell"), _DWELL).select(
        "imsi", "cgi", "slot", "stay_minutes"
    )


def current_reject_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Reject counts by reason over all committed batches (four rows)."""
    counts = _read_or_empty(spark, os.path.join(state_dir, "rejects"), "reason string, n bigint")
    reasons = spark.createDataFrame([(r,) for r in ff.REJECT_REASONS], "reason string")
    return reasons.join(counts, on="reason", how="left").select(
        "reason", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def dwell_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "dwell_time_stream")
    run_dwell_time_stream(spark, table_stream_path(folder, tables.FEED_LINES), state)
    return current_dwell(spark, state)


# Next location --------------------------------------------------------------

_VISIT_INPUT = "imsi string, hour long, loc string"
_DELTA = "loc string, next_loc string, cnt long"
_VISIT_STATE = "hours array<long>, locs array<string>, counts array<long>, " \
    "pair_locs array<string>, pair_next array<string>, pair_counts array<long>"
_COUNTS = "loc string, next_loc string, cnt bigint"


def _pairs_state_function(max_gap_hours: int):
    """Per subscriber: merge new visits into its visit groups and emit the change in its
    kept transition counts.

    The state holds the subscriber's visits counted per (hour, place) and the
    transition counts it contributed so far; the output is the difference,
    so summing all outputs gives the transition counts of all subscribers.
    """
    import pandas as pd

    def texts(column):
        # pandas holds a missing place as NaN, which the state would keep as text.
        return [None if pd.isna(value) else value for value in column]

    def update(key, batches, state):
        frames = [pdf[["hour", "loc"]].assign(c=1) for pdf in batches]
        old_pairs = pd.DataFrame({"loc": [], "next_loc": [], "cnt": []})
        if state.exists:
            hours, locs, counts, p_loc, p_next, p_cnt = state.get
            frames.append(pd.DataFrame({"hour": list(hours), "loc": list(locs), "c": list(counts)}))
            old_pairs = pd.DataFrame({"loc": list(p_loc), "next_loc": list(p_next), "cnt": list(p_cnt)})
        visits = pd.concat(frames, ignore_index=True)
        groups = visits.groupby(["hour", "loc"], dropna=False, as_index=False)["c"].sum()
        groups = groups.sort_values(["hour", "loc"], na_position="last", ignore_index=True)
        nxt_hour = groups["hour"].shift(-1)
        nxt_loc = groups["loc"].shift(-1)
        repeats = groups[groups["c"] > 1]
        repeat_pairs = pd.DataFrame({"loc": repeats["loc"], "next_loc": repeats["loc"], "cnt": repeats["c"] - 1})
        onward = nxt_hour.notna() & (nxt_hour - groups["hour"] < max_gap_hours)
        onward_pairs = pd.DataFrame({"loc": groups["loc"][onward], "next_loc": nxt_loc[onward], "cnt": 1})
        pairs = pd.concat([repeat_pairs, onward_pairs], ignore_index=True)
        pairs = pairs.groupby(["loc", "next_loc"], dropna=False, as_index=False)["cnt"].sum()
        state.update(
            (
                groups["hour"].astype("int64").tolist(),
                texts(groups["loc"]),
                groups["c"].astype("int64").tolist(),
                texts(pairs["loc"]),
                texts(pairs["next_loc"]),
                pairs["cnt"].astype("int64").tolist(),
            )
        )
        delta = pd.concat([pairs, old_pairs.assign(cnt=-old_pairs["cnt"])], ignore_index=True)
        delta = delta.groupby(["loc", "next_loc"], dropna=False, as_index=False)["cnt"].sum()
        delta = delta[delta["cnt"] != 0]
        yield pd.DataFrame(
            {"loc": pd.Series(texts(delta["loc"]), dtype=object), "next_loc": pd.Series(texts(delta["next_loc"]), dtype=object),
             "cnt": pd.Series(delta["cnt"].to_numpy(), dtype="int64")}
        )

    return update


def run_next_location_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    max_gap_hours: int = tr.DEFAULT_MAX_GAP_HOURS,
    k: int = tr.DEFAULT_K,
) -> str:
    """Keep the next-location model up to date as trajectory files arrive, in any order.

    Valid visits go to a stateful operator keyed by subscriber whose state is
    that subscriber's visits counted per (hour, place); a late visit re-pairs
    the subscriber's history and the operator emits the change in its
    transition counts.  Each batch adds those changes to the transition-count
    table and rewrites the model (top ``k`` places per origin).
    """
    visits = tr.valid_visits(
        tr.slot_start_time(tr.scan_trajectory(read_stream(spark, source, tables.VISIT_LINES, max_files_per_trigger)))
    )
    hours = visits.select(
        "imsi",
        F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")).alias("hour"),
        "loc",
    )
    deltas = hours.groupBy("imsi").applyInPandasWithState(
        _pairs_state_function(max_gap_hours), _DELTA, _VISIT_STATE, "update", "NoTimeout"
    )
    counts_root = os.path.join(state_dir, "counts")
    model_path = os.path.join(state_dir, "model")

    def merge_counts(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        change = df.select("loc", "next_loc", F.col("cnt").cast("bigint").alias("cnt")).persist()
        if change.isEmpty():
            change.unpersist()
            return

        def build(current: DataFrame) -> DataFrame:
            summed = (
                current.unionByName(change)
                .groupBy("loc", "next_loc")
                .agg(F.sum("cnt").cast("bigint").alias("cnt"))
            )
            return summed.filter(F.col("cnt") != 0)

        _update_versioned(session, counts_root, batch_id, _COUNTS, build)
        counts = _latest_version(session, counts_root, _COUNTS)
        tr.top_k_per_location(tr.probabilities_from_counts(counts), k).write.mode("overwrite").parquet(model_path)
        change.unpersist()

    _run(deltas, os.path.join(state_dir, "pairs-query"), "update", merge_counts, once)
    return model_path


def current_model(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_or_empty(spark, os.path.join(state_dir, "model"), "loc string, next_loc string, probability double")


def next_location_stream(spark: SparkSession, folder: str) -> DataFrame:
    state = new_work_folder(spark, "next_location_stream")
    run_next_location_stream(spark, table_stream_path(folder, tables.VISIT_LINES), state)
    return current_model(spark, state)
