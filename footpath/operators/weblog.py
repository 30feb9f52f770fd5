"""Web access-log operators: parsing, filters and the web KPIs.

Each operator is a ``DataFrame -> DataFrame`` function over a frame of raw
lines (``line_id``, ``line``; ``log_file`` where present) or over the parsed
log.  The four KPIs filter differently on purpose, so none of them shares a
pre-cleaned log with another:

=============== ========= ======== ============= ===========
KPI             malformed markers  status filter robots
=============== ========= ======== ============= ===========
page_views      dropped   dropped  200 or null   dropped
unique_ips      dropped   kept     none          dropped
bytes_served    dropped   kept     none          kept
referrer_counts dropped   dropped  none          kept
=============== ========= ======== ============= ===========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footpath.functions import weblog as wf
from footpath.functions.evaluate import evaluate_once


_TYPED = {
    "ip": lambda c: c,
    "ident": lambda c: c,
    "remote_user": lambda c: c,
    "time_local": lambda c: c,
    "request": wf.unquote,
    "status": lambda c: c.try_cast("int"),
    "bytes": lambda c: c.try_cast("bigint"),
    "referrer": wf.unquote,
    "user_agent": wf.unquote,
}


def parse_access_log(lines: DataFrame, fields: tuple[str, ...] = wf.LOG_FIELDS) -> DataFrame:
    """Parse raw combined-format lines into nine typed fields, dropping lines that do not fit.

    Quoted fields lose their quotes, ``time_local`` stays as written, and
    ``status`` (INT) and ``bytes`` (BIGINT) are null for ``-``, empty or
    out-of-range text.  ``fields`` limits the extraction to the fields a
    caller reads; each is extracted once per line (see ``evaluate_once``).
    """
    line = F.col("line")
    matched = lines.filter(wf.log_line_matches(line))
    # One match packs every wanted field; a line containing the packing
    # separator falls back to one extraction per field.
    rare = wf.has_pack_separator(line)
    exprs = {"_packed": wf.log_fields_packed(line, tuple(fields))}
    exprs.update({f"_{name}": F.when(rare, wf.log_field(line, name)) for name in fields})
    raw = evaluate_once(matched, ["line_id"], exprs)
    text = {name: F.coalesce(F.get(F.col("_packed"), i), F.col(f"_{name}")) for i, name in enumerate(fields)}
    return raw.select("line_id", *[_TYPED[name](text[name]).alias(name) for name in fields])


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """The lines ``parse_access_log`` rejects, unchanged, for a quarantine output."""
    return lines.filter(~wf.log_line_matches(F.col("line"))).select("line_id", "log_file", "line")


def exclude_requests(log: DataFrame, markers: tuple[str, ...] = wf.AD_MARKERS) -> DataFrame:
    """Drop rows whose request contains an ad marker (case-sensitive)."""
    return log.filter(~wf.has_ad_marker(F.col("request"), markers))


def filter_status(log: DataFrame, ok: int = 200) -> DataFrame:
    """Keep rows with status ``ok`` or a status that could not be read."""
    return log.filter(wf.status_is_view(F.col("status"), ok))


def drop_robots(log: DataFrame, words: tuple[str, ...] = wf.ROBOT_WORDS) -> DataFrame:
    """Drop rows whose user agent names itself a robot (bot, spider, crawl, slurp).

    This is a word rule, not an agent database: robots that name no such word
    pass, and any agent containing one of the words (``Robotics``) is dropped.
    Use ``drop_listed_robots`` to remove a known list of agents as well.
    """
    return log.filter(~wf.is_robot_agent(F.col("user_agent"), words))


def drop_listed_robots(log: DataFrame, robot_agents: DataFrame) -> DataFrame:
    """Drop rows whose user agent equals, exactly, an agent of the robot list.

    Spark broadcasts the list when its size in bytes allows, and shuffles otherwise.
    """
    agents = robot_agents.select(F.col("agent").alias("user_agent")).distinct()
    return log.join(agents, on="user_agent", how="left_anti")


def with_referrer_host(log: DataFrame, legacy_trim: bool = False, name: str = "referrer_host") -> DataFrame:
    """Add the referrer host; see ``footpath.functions.weblog.referrer_host``."""
    return log.withColumn(name, wf.referrer_host(F.col("referrer"), legacy_trim))


def referrer_hosts(log: DataFrame) -> DataFrame:
    """``line_id`` with the referrer host under the current and the legacy trim rules."""
    referrer = F.col("referrer")
    return log.select(
        "line_id",
        wf.referrer_host(referrer).alias("referrer_host"),
        wf.referrer_host(referrer, legacy_trim=True).alias("referrer_host_legacy"),
    )


def page_views(log: DataFrame) -> DataFrame:
    """One row: non-marker, status 200 or unreadable, non-robot requests."""
    return log.filter(page_view_condition()).agg(F.count(F.lit(1)).alias("page_views"))


def unique_ips(log: DataFrame) -> DataFrame:
    """One row: exact number of distinct ip strings among non-robot requests.

    The distinct aggregate is planned as a partial distinct per partition, an
    exchange on ``ip`` and a final count, so a hot address costs one row per
    map task rather than a skewed reducer.
    """
    return drop_robots(log).agg(F.count_distinct("ip").alias("unique_ips"))


def approx_unique_ips(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row: HyperLogLog++ estimate of ``unique_ips`` (relative std. error ``rsd``)."""
    est = F.approx_count_distinct("ip", rsd)
    return drop_robots(log).agg(F.coalesce(est, F.lit(0)).cast("bigint").alias("approx_unique_ips"))


def bytes_served(log: DataFrame) -> DataFrame:
    """One row: total response bytes over every parsed line; null bytes add nothing."""
    return log.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def referrer_counts(log: DataFrame, legacy_trim: bool = False) -> DataFrame:
    """Non-marker requests per referrer host; non-URL referrers are their own host."""
    return (
        exclude_requests(log)
        .transform(lambda df: with_referrer_host(df, legacy_trim))
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_referrer_hosts(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most hits, ties by host in byte order, ranked from 1.

    ``row_number`` with a ``rank <= k`` filter is planned as a per-partition
    group limit before the single-partition window, so at most ``k`` rows per
    partition ever move.
    """
    w = Window.orderBy(F.col("hits").desc(), F.col("referrer_host").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "referrer_host", "hits")
    )


def page_view_condition() -> Column:
    """True for the requests that count as page views."""
    return (
        ~wf.has_ad_marker(F.col("request"))
        & wf.status_is_view(F.col("status"))
        & ~wf.is_robot_agent(F.col("user_agent"))
    )


def web_kpi_summary(log: DataFrame) -> DataFrame:
    """All web KPIs in one row, each with its own filters, from one scan of the log.

    Conditional aggregates keep the filters separate while the log is read
    once; the two distinct counts share one expand and partial aggregate.
    """
    not_robot = ~wf.is_robot_agent(F.col("user_agent"))
    no_marker = ~wf.has_ad_marker(F.col("request"))
    host = wf.referrer_host(F.col("referrer"))
    return log.agg(
        F.count_if(page_view_condition()).alias("page_views"),
        F.count_distinct(F.when(not_robot, F.col("ip"))).alias("unique_ips"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_distinct(F.when(no_marker, host)).alias("referrer_hosts"),
        F.count_if(no_marker).alias("referrer_hits"),
    )


def web_kpi_text(log: DataFrame) -> DataFrame:
    """The text lines of the four KPI reports as ``(kpi, line)``.

    Scalar KPIs print an empty key, so their line is a tab and the value;
    referrer lines are host, tab, hits.
    """
    summary = web_kpi_summary(log)
    scalars = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("page_views").alias("kpi"), F.col("page_views").alias("value")),
                F.struct(F.lit("unique_ips").alias("kpi"), F.col("unique_ips").alias("value")),
                F.struct(F.lit("bytes_served").alias("kpi"), F.col("total_bytes").alias("value")),
            )
        ).alias("kv")
    ).select(
        F.col("kv.kpi").alias("kpi"),
        F.concat(F.lit("\t"), F.col("kv.value").cast("string")).alias("line"),
    )
    hosts = referrer_counts(log).select(
        F.lit("referrer_counts").alias("kpi"),
        F.concat(F.col("referrer_host"), F.lit("\t"), F.col("hits").cast("string")).alias("line"),
    )
    return scalars.unionByName(hosts)


def daily_web_kpis(log: DataFrame) -> DataFrame:
    """Page views, unique addresses and bytes per calendar day written in ``time_local``.

    The day is taken as written, without applying the offset; unreadable
    times form their own null day.  One aggregation pass grouped by day.
    """
    not_robot = ~wf.is_robot_agent(F.col("user_agent"))
    return (
        log.withColumn("day", wf.log_day(F.col("time_local")))
        .groupBy("day")
        .agg(
            F.count_if(page_view_condition()).alias("page_views"),
            F.count_distinct(F.when(not_robot, F.col("ip"))).alias("unique_ips"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def robot_hits_by_kind(log: DataFrame, robot_agents: DataFrame) -> DataFrame:
    """Requests and distinct addresses per kind of listed robot; unmatched kinds show 0.

    Spark broadcasts the robot list when its size allows; the per-kind aggregate is
    then joined back onto the (small) list of kinds to fill zero rows.
    """
    agents = robot_agents.select(F.col("agent").alias("user_agent"), "kind")
    hits = (
        log.select("user_agent", "ip")
        .join(agents, on="user_agent", how="inner")
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("unique_ips"))
    )
    kinds = robot_agents.select("kind").distinct()
    return kinds.join(hits, on="kind", how="left").select(
        "kind",
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.col("unique_ips"), F.lit(0)).cast("bigint").alias("unique_ips"),
    )


def request_path(request: Column) -> Column:
    """The target of a ``METHOD target PROTOCOL`` request without its query string.

    Null when the request is not three space-separated parts (``-``, empty,
    truncated requests).
    """
    target = F.regexp_extract(request, r"\A[^ ]+ ([^ ]+) [^ ]+\z", 1)
    return F.when(target != "", F.substring_index(target, "?", 1))


def top_pages(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` request paths with the most page views, ranked from 1, ties by path.

    Page views follow the rules of ``page_views``; requests without a readable
    path are left out.  The ranking is a group-limited ``row_number``.
    """
    views = (
        log.filter(page_view_condition())
        .select(request_path(F.col("request")).alias("path"))
        .filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.orderBy(F.col("views").desc(), F.col("path").asc())
    return (
        views.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "path", "views")
    )


def ua_robot_classification(log: DataFrame, robot_agents: DataFrame) -> DataFrame:
    """Per distinct user agent: whether it is a robot, its requests and its page views.

    An agent is a robot when the known-robot list has it or when it names itself one
    (bot, spider, crawl, slurp, ASCII case ignored).  ``page_views`` counts the
    requests that pass the ad-marker and status rules of ``page_views`` and come from
    an agent that is no robot by either rule.  Requests are first aggregated per
    agent, so the robot list joins the distinct agents only.
    """
    per_agent = log.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~wf.has_ad_marker(F.col("request")) & wf.status_is_view(F.col("status"))).alias("views_if_human"),
    )
    listed = robot_agents.select(F.col("agent").alias("user_agent"), F.lit(True).alias("listed")).distinct()
    judged = per_agent.join(listed, on="user_agent", how="left")
    is_robot = F.coalesce("listed", F.lit(False)) | wf.is_robot_agent(F.col("user_agent"))
    return judged.select("user_agent", is_robot.alias("is_robot"), "requests", F.when(is_robot, 0).otherwise(F.col("views_if_human")).alias("page_views"))
