"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is one statement over views named after the input tables
(``access_log``, ``feed_lines``, ``visit_lines``, ``robot_agents``).  They
are written as plain, brute-force SQL (one window over each subscriber's
whole history, no weighting tricks) so that they check the Spark plans
independently.  Tests run them in DuckDB and compare results.
"""

from __future__ import annotations

from footpath.functions.weblog import COMBINED_LOG_PATTERN, REFERRER_URL_PATTERN

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


_LOG = _q(COMBINED_LOG_PATTERN)
_URL = _q(REFERRER_URL_PATTERN)


def _unquote(tok: str) -> str:
    return f"CASE WHEN starts_with({tok}, '\"') THEN substr({tok}, 2, length({tok}) - 2) ELSE {tok} END"


def host_sql(ref: str) -> str:
    return (
        f"CASE WHEN {ref} IS NULL OR {ref} IN ('-', '') THEN '' "
        f"WHEN regexp_matches({ref}, '{_URL}') THEN regexp_extract({ref}, '{_URL}', 1) ELSE {ref} END"
    )


_LEGACY_REF = "CASE WHEN referrer IN ('-', '') THEN '' ELSE substr(referrer, 1, length(referrer) - 1) END"

PARSED_LOG = f"""
SELECT line_id,
       f.ip AS ip, f.ident AS ident, f.remote_user AS remote_user, f.time_local AS time_local,
       {_unquote('f.request')} AS request,
       TRY_CAST(f.status AS INTEGER) AS status,
       TRY_CAST(f.bytes AS BIGINT) AS bytes,
       {_unquote('f.referrer')} AS referrer,
       {_unquote('f.user_agent')} AS user_agent
FROM (
  SELECT line_id,
         regexp_extract(line, '{_LOG}',
           ['ip', 'ident', 'remote_user', 'time_local', 'request', 'status', 'bytes', 'referrer', 'user_agent']) AS f
  FROM access_log
  WHERE regexp_matches(line, '{_LOG}')
) t
"""

IS_ROBOT = (
    f"regexp_matches(translate(user_agent, '{_UPPER}', '{_UPPER.lower()}'), 'bot|spider|crawl|slurp')"
)
HAS_MARKER = "(contains(request, 'ctp080113') OR contains(request, 'popwin_js'))"
IS_VIEW_STATUS = "(status IS NULL OR status = 200)"

SCAN_ACCESS_LOG = "SELECT line_id, log_file, line FROM access_log"

PARSE_ACCESS_LOG = PARSED_LOG

MALFORMED_LOG_LINES = f"""
SELECT line_id, log_file, line FROM access_log
WHERE NOT coalesce(regexp_matches(line, '{_LOG}'), false)
"""

EXCLUDE_REQUESTS = f"WITH p AS ({PARSED_LOG}) SELECT line_id, request FROM p WHERE NOT {HAS_MARKER}"

FILTER_STATUS = f"WITH p AS ({PARSED_LOG}) SELECT line_id, status FROM p WHERE {IS_VIEW_STATUS}"

DROP_ROBOTS = f"WITH p AS ({PARSED_LOG}) SELECT line_id, user_agent FROM p WHERE NOT {IS_ROBOT}"

DROP_LISTED_ROBOTS = f"""
WITH p AS ({PARSED_LOG})
SELECT line_id, user_agent FROM p
WHERE NOT EXISTS (SELECT 1 FROM robot_agents r WHERE r.agent = p.user_agent)
"""

REFERRER_HOST = f"""
WITH p AS ({PARSED_LOG})
SELECT line_id, {host_sql('referrer')} AS referrer_host,
       {host_sql(_LEGACY_REF)} AS referrer_host_legacy
FROM p
"""

PAGE_VIEWS = f"""
WITH p AS ({PARSED_LOG})
SELECT CAST(count(*) AS BIGINT) AS page_views FROM p
WHERE NOT {HAS_MARKER} AND {IS_VIEW_STATUS} AND NOT {IS_ROBOT}
"""

UNIQUE_IPS = f"""
WITH p AS ({PARSED_LOG})
SELECT CAST(count(DISTINCT ip) AS BIGINT) AS unique_ips FROM p WHERE NOT {IS_ROBOT}
"""

BYTES_SERVED = f"""
WITH p AS ({PARSED_LOG})
SELECT CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM p
"""

REFERRER_COUNTS = f"""
WITH p AS ({PARSED_LOG})
SELECT {host_sql('referrer')} AS referrer_host, CAST(count(*) AS BIGINT) AS hits
FROM p WHERE NOT {HAS_MARKER} GROUP BY 1
"""

REFERRER_COUNTS_LEGACY = f"""
WITH p AS ({PARSED_LOG})
SELECT {host_sql(_LEGACY_REF)} AS referrer_host, CAST(count(*) AS BIGINT) AS hits
FROM p WHERE NOT {HAS_MARKER} GROUP BY 1
"""

TOP_REFERRER_HOSTS = f"""
WITH c AS ({REFERRER_COUNTS})
SELECT CAST(rank AS INTEGER) AS rank, referrer_host, hits FROM (
  SELECT row_number() OVER (ORDER BY hits DESC, referrer_host ASC) AS rank, referrer_host, hits FROM c
) WHERE rank <= 20
"""

WEB_KPI_SUMMARY = f"""
SELECT (SELECT page_views FROM ({PAGE_VIEWS})) AS page_views,
       (SELECT unique_ips FROM ({UNIQUE_IPS})) AS unique_ips,
       (SELECT total_bytes FROM ({BYTES_SERVED})) AS total_bytes,
       (SELECT CAST(count(*) AS BIGINT) FROM ({REFERRER_COUNTS})) AS referrer_hosts,
       (SELECT CAST(coalesce(sum(hits), 0) AS BIGINT) FROM ({REFERRER_COUNTS})) AS referrer_hits
"""

WEB_KPI_TEXT = f"""
SELECT 'page_views' AS kpi, chr(9) || CAST(page_views AS VARCHAR) AS line FROM ({PAGE_VIEWS})
UNION ALL
SELECT 'unique_ips', chr(9) || CAST(unique_ips AS VARCHAR) FROM ({UNIQUE_IPS})
UNION ALL
SELECT 'bytes_served', chr(9) || CAST(total_bytes AS VARCHAR) FROM ({BYTES_SERVED})
UNION ALL
SELECT 'referrer_counts', referrer_host || chr(9) || CAST(hits AS VARCHAR) FROM ({REFERRER_COUNTS})
"""

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_TIME_LOCAL = r"^\[([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\]$"
_MONTH_CASE = (
    "CASE regexp_extract(time_local, '" + _q(_TIME_LOCAL) + "', 2) "
    + " ".join(f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(_MONTHS, start=1))
    + " END"
)
LOG_DAY = (
    f"CASE WHEN regexp_matches(time_local, '{_q(_TIME_LOCAL)}') THEN TRY_CAST("
    f"regexp_extract(time_local, '{_q(_TIME_LOCAL)}', 3) || '-' || {_MONTH_CASE} || '-' || "
    f"regexp_extract(time_local, '{_q(_TIME_LOCAL)}', 1) AS DATE) END"
)

DAILY_WEB_KPIS = f"""
WITH p AS (SELECT *, {LOG_DAY} AS day FROM ({PARSED_LOG}))
SELECT day,
       CAST(count(*) FILTER (WHERE NOT {HAS_MARKER} AND {IS_VIEW_STATUS} AND NOT {IS_ROBOT}) AS BIGINT) AS page_views,
       CAST(count(DISTINCT CASE WHEN NOT {IS_ROBOT} THEN ip END) AS BIGINT) AS unique_ips,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM p GROUP BY day
"""

ROBOT_HITS_BY_KIND = f"""
WITH p AS ({PARSED_LOG}),
kinds AS (SELECT DISTINCT kind FROM robot_agents),
hits AS (
  SELECT r.kind, count(*) AS hits, count(DISTINCT p.ip) AS unique_ips
  FROM p JOIN robot_agents r ON p.user_agent = r.agent GROUP BY r.kind
)
SELECT k.kind, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits, CAST(coalesce(h.unique_ips, 0) AS BIGINT) AS unique_ips
FROM kinds k LEFT JOIN hits h ON k.kind = h.kind
"""

TOP_PAGES = f"""
WITH p AS ({PARSED_LOG}),
views AS (
  SELECT split_part(regexp_extract(request, '^[^ ]+ ([^ ]+) [^ ]+$', 1), '?', 1) AS path, count(*) AS views
  FROM p
  WHERE NOT {HAS_MARKER} AND {IS_VIEW_STATUS} AND NOT {IS_ROBOT}
    AND regexp_extract(request, '^[^ ]+ ([^ ]+) [^ ]+$', 1) <> ''
  GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, path, CAST(views AS BIGINT) AS views FROM (
  SELECT row_number() OVER (ORDER BY views DESC, path ASC) AS rank, path, views FROM views
) WHERE rank <= 20
"""

UA_ROBOT_CLASSIFICATION = f"""
WITH p AS ({PARSED_LOG}),
per_agent AS (
  SELECT user_agent, count(*) AS hits,
         count(*) FILTER (WHERE NOT {HAS_MARKER} AND {IS_VIEW_STATUS}) AS views_if_human
  FROM p GROUP BY user_agent
),
judged AS (
  SELECT a.user_agent, r.kind, a.hits, a.views_if_human,
         CASE WHEN r.kind IS NOT NULL THEN 'list'
              WHEN regexp_matches(translate(a.user_agent, '{_UPPER}', '{_UPPER.lower()}'), 'bot|spider|crawl|slurp')
              THEN 'name' END AS robot_by
  FROM per_agent a LEFT JOIN robot_agents r ON a.user_agent = r.agent
)
SELECT user_agent, robot_by IS NOT NULL AS is_robot, CAST(hits AS BIGINT) AS requests,
       CAST(CASE WHEN robot_by IS NULL THEN views_if_human ELSE 0 END AS BIGINT) AS page_views
FROM judged
"""

# Cell dwell time --------------------------------------------------------------

DWELL_DATE = "2026-05-06"
_CUTS = (7, 9, 17, 24)
_CLOCK = r"^.{10} ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def _slot_case(h: str) -> str:
    lo = 0
    parts = []
    for hi in _CUTS:
        parts.append(f"WHEN {h} < {hi} THEN '{lo:02d}-{hi:02d}'")
        lo = hi
    return "CASE " + " ".join(parts) + " END"


def classified_steps(date: str | None) -> str:
    if date is None:
        date_ok = (
            "(coalesce(regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) "
            "AND TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL)"
        )
        day = "CAST(TRY_CAST(substr(time, 1, 10) AS DATE) AS TIMESTAMP)"
    else:
        date_ok = f"coalesce(starts_with(time, '{date}'), false)"
        day = f"CAST(DATE '{date}' AS TIMESTAMP)"
    return f"""
tagged AS (
  SELECT line_id, file_name, line,
         CASE WHEN starts_with(file_name, 'POS') THEN 'POS' ELSE 'NET' END AS source
  FROM feed_lines
),
split AS (
  SELECT line_id, source, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS parts FROM tagged
),
decoded AS (
  SELECT line_id, source,
         len(parts) >= CASE WHEN source = 'POS' THEN 5 ELSE 4 END AS enough,
         parts[1] AS imsi,
         CASE WHEN source = 'POS' THEN parts[4] ELSE parts[3] END AS cgi,
         CASE WHEN source = 'POS' THEN parts[5] ELSE parts[4] END AS time
  FROM split
),
clock AS (
  SELECT *,
         coalesce(regexp_matches(time, '{_CLOCK}'), false) AS clock_match,
         TRY_CAST(regexp_extract(time, '{_CLOCK}', 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(time, '{_CLOCK}', 2) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(time, '{_CLOCK}', 3) AS INTEGER) AS s
  FROM decoded
),
judged AS (
  SELECT *,
    CASE WHEN NOT enough THEN 'LINESKIP'
         WHEN NOT {date_ok} THEN 'OUTOFTIMESKIP'
         WHEN NOT (clock_match AND h < 24 AND m < 60 AND s < 60) THEN 'TIMESKIP'
         WHEN h >= {_CUTS[-1]} THEN 'OUTOFTIMESKIP'
    END AS reason
  FROM clock
),
classified AS (
  SELECT line_id, reason,
         CASE WHEN reason IS NULL THEN imsi END AS imsi,
         CASE WHEN reason IS NULL THEN cgi END AS cgi,
         CASE WHEN reason IS NULL THEN {day} + to_seconds(h * 3600 + m * 60 + s) END AS ts,
         CASE WHEN reason IS NULL THEN {_slot_case('h')} END AS slot
  FROM judged
)"""


def dwell_steps(date: str | None) -> str:
    by_day = date is None
    day_key = "CAST(ts AS DATE)" if by_day else "NULL"
    return f"""
{classified_steps(date)},
deduped AS (
  SELECT imsi, slot, ts, max(cgi) AS cgi FROM classified WHERE reason IS NULL GROUP BY imsi, slot, ts
),
intervals AS (
  SELECT imsi, slot, ts, cgi, {day_key} AS day,
         coalesce(lead(ts) OVER (PARTITION BY imsi, {day_key}, slot ORDER BY ts),
                  CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_hours(CAST(substr(slot, 4, 2) AS INTEGER))) AS next_ts
  FROM deduped
),
gaps AS (
  SELECT *, CAST(epoch(next_ts) - epoch(ts) AS BIGINT) AS gap_seconds FROM intervals
)"""


CLASSIFY_PINGS = f"WITH {classified_steps(DWELL_DATE)} SELECT * FROM classified"

SCAN_STATION_FEEDS = """
SELECT line_id, CASE WHEN starts_with(file_name, 'POS') THEN 'POS' ELSE 'NET' END AS source, line
FROM feed_lines
"""

DECODE_PINGS = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT line_id, source, imsi, cgi, time FROM decoded WHERE enough
"""

FILTER_DAY = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT line_id, source, imsi, cgi, time FROM decoded WHERE enough AND starts_with(time, '{DWELL_DATE}')
"""

PARSE_PING_TIME = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT line_id, imsi, cgi, CAST(DATE '{DWELL_DATE}' AS TIMESTAMP) + to_seconds(h * 3600 + m * 60 + s) AS ts
FROM clock WHERE enough AND starts_with(time, '{DWELL_DATE}') AND clock_match AND h < 24 AND m < 60 AND s < 60
"""

ASSIGN_SLOT = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT line_id, imsi, cgi, ts, slot, CAST(substr(slot, 4, 2) AS INTEGER) AS slot_end_hour
FROM classified WHERE reason IS NULL
"""

DEDUPE_PINGS = f"WITH {dwell_steps(DWELL_DATE)} SELECT imsi, slot, ts, cgi FROM deduped"

PING_INTERVALS = f"WITH {dwell_steps(DWELL_DATE)} SELECT imsi, slot, ts, cgi, next_ts, gap_seconds FROM gaps"

FILTER_DWELL_GAPS = f"""
WITH {dwell_steps(DWELL_DATE)}
SELECT imsi, slot, ts, cgi, next_ts, gap_seconds FROM gaps WHERE gap_seconds <= 3600
"""

DWELL_TIME = f"""
WITH {dwell_steps(DWELL_DATE)}
SELECT imsi, cgi, slot, CAST(sum(gap_seconds) AS DOUBLE) / 60.0 AS stay_minutes
FROM gaps WHERE gap_seconds <= 3600 GROUP BY imsi, cgi, slot
"""

DWELL_TIME_ALL_DAYS = f"""
WITH {dwell_steps(None)}
SELECT day, imsi, cgi, slot, CAST(sum(gap_seconds) AS DOUBLE) / 60.0 AS stay_minutes
FROM gaps WHERE gap_seconds <= 3600 GROUP BY day, imsi, cgi, slot
"""


def _reject_counts(date: str | None) -> str:
    return f"""
WITH {classified_steps(date)},
reasons(reason) AS (VALUES ('LINESKIP'), ('OUTOFTIMESKIP'), ('TIMESKIP'), ('USERSKIP'))
SELECT r.reason, CAST(count(c.line_id) AS BIGINT) AS n
FROM reasons r LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason
"""


REJECT_COUNTS = _reject_counts(DWELL_DATE)
REJECT_COUNTS_ALL_DAYS = _reject_counts(None)

DWELL_TEXT_VALUES = f"""
SELECT imsi, cgi, slot, stay_minutes FROM ({DWELL_TIME})
"""

CELL_DWELL_TOTALS = f"""
SELECT cgi, slot, sum(stay_minutes) AS total_minutes, CAST(count(DISTINCT imsi) AS BIGINT) AS subscribers
FROM ({DWELL_TIME}) GROUP BY cgi, slot
"""

DWELL_BY_SUBSCRIBER_SLOT = f"""
SELECT imsi, slot, sum(stay_minutes) AS total_minutes, CAST(count(DISTINCT cgi) AS BIGINT) AS cells
FROM ({DWELL_TIME}) GROUP BY imsi, slot
"""

CELL_HOURLY_FOOTFALL = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT cgi, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(DISTINCT imsi) AS BIGINT) AS subscribers
FROM classified WHERE reason IS NULL GROUP BY cgi, hour(ts)
"""

REJECTED_FEED_LINES = f"""
WITH {classified_steps(DWELL_DATE)}
SELECT c.line_id, f.file_name, f.line, c.reason
FROM classified c JOIN feed_lines f ON c.line_id = f.line_id WHERE c.reason IS NOT NULL
"""

# Next location ----------------------------------------------------------------

_SLOT_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])$"

VISITS = f"""
scanned AS (
  SELECT line_id,
         NULLIF(split_part(line, '|', 1), '') AS imsi,
         NULLIF(split_part(line, '|', 2), '') AS time,
         NULLIF(split_part(line, '|', 3), '') AS loc
  FROM visit_lines
),
timed AS (
  SELECT line_id, imsi, loc,
         CASE WHEN coalesce(regexp_matches(substr(time, 1, 13), '{_SLOT_START}'), false)
                   AND TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(TRY_CAST(substr(time, 1, 10) AS DATE) AS TIMESTAMP)
                   + to_hours(CAST(substr(time, 12, 2) AS INTEGER)) END AS ts
  FROM scanned
),
visits AS (SELECT imsi, ts, loc FROM timed WHERE imsi IS NOT NULL AND ts IS NOT NULL),
pairs AS (
  SELECT * FROM (
    SELECT imsi, ts, lead(ts) OVER w AS next_ts, loc, lead(loc) OVER w AS next_loc
    FROM visits WINDOW w AS (PARTITION BY imsi ORDER BY ts, loc NULLS LAST)
  ) WHERE next_ts IS NOT NULL
),
kept AS (SELECT * FROM pairs WHERE next_ts < ts + INTERVAL 12 HOUR),
counts AS (SELECT loc, next_loc, CAST(count(*) AS BIGINT) AS cnt FROM kept GROUP BY loc, next_loc),
totals AS (SELECT loc, CAST(count(*) AS BIGINT) AS total FROM kept GROUP BY loc),
probs AS (
  SELECT c.loc, c.next_loc, CAST(c.cnt AS DOUBLE) / CAST(t.total AS DOUBLE) AS probability
  FROM counts c JOIN totals t ON c.loc = t.loc
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loc ORDER BY probability DESC, next_loc ASC NULLS LAST) AS rk
  FROM probs
),
top3 AS (SELECT loc, next_loc, probability FROM ranked WHERE rk <= 3)"""

SCAN_TRAJECTORY = f"WITH {VISITS} SELECT line_id, imsi, time, loc FROM scanned"
SLOT_START_TIME = f"WITH {VISITS} SELECT line_id, imsi, loc, ts FROM timed"
CONSECUTIVE_PAIRS = f"WITH {VISITS} SELECT imsi, ts, next_ts, loc, next_loc FROM pairs"
FILTER_TRANSITIONS = f"WITH {VISITS} SELECT imsi, ts, next_ts, loc, next_loc FROM kept"
TRANSITION_COUNTS = f"WITH {VISITS} SELECT loc, next_loc, cnt FROM counts"
ORIGIN_TOTALS = f"WITH {VISITS} SELECT loc, total FROM totals"
JOIN_ORIGIN_TOTALS = f"""
WITH {VISITS}
SELECT c.loc, c.next_loc, c.cnt, t.total FROM counts c JOIN totals t ON c.loc = t.loc
"""
TRANSITION_PROBABILITIES = f"WITH {VISITS} SELECT loc, next_loc, probability FROM probs"
TOP_K_PER_LOCATION = f"WITH {VISITS} SELECT loc, next_loc, probability FROM top3"
NEXT_LOCATION = TOP_K_PER_LOCATION

TRAJECTORY_REJECTS = f"""
WITH {VISITS},
reasons(reason) AS (VALUES ('KEPT'), ('NO_IMSI'), ('BAD_TIME')),
judged AS (
  SELECT CASE WHEN imsi IS NULL THEN 'NO_IMSI' WHEN ts IS NULL THEN 'BAD_TIME' ELSE 'KEPT' END AS reason FROM timed
)
SELECT r.reason, CAST(count(j.reason) AS BIGINT) AS n FROM reasons r LEFT JOIN judged j ON j.reason = r.reason
GROUP BY r.reason
"""

REJECTED_VISIT_LINES = f"""
WITH {VISITS}
SELECT t.line_id, v.line, CASE WHEN t.imsi IS NULL THEN 'NO_IMSI' ELSE 'BAD_TIME' END AS reason
FROM timed t JOIN visit_lines v ON t.line_id = v.line_id
WHERE t.imsi IS NULL OR t.ts IS NULL
"""

TWO_STEP_TRANSITIONS = f"""
WITH {VISITS}
SELECT a.loc, b.next_loc, sum(a.probability * b.probability) AS probability
FROM probs a JOIN probs b ON a.next_loc = b.loc
WHERE b.next_loc IS NOT NULL
GROUP BY a.loc, b.next_loc
HAVING sum(a.probability * b.probability) > 0
"""

PREDICT_NEXT_LOCATION = f"""
WITH {VISITS},
last AS (
  SELECT imsi, ts AS last_ts, loc AS last_loc FROM (
    SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY ts DESC, loc DESC NULLS FIRST) AS rn FROM visits
  ) WHERE rn = 1
),
best AS (
  SELECT loc, next_loc, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY loc ORDER BY probability DESC, next_loc ASC NULLS LAST) AS rn FROM top3
  ) WHERE rn = 1
)
SELECT l.imsi, l.last_ts, l.last_loc, b.next_loc AS predicted_loc, b.probability
FROM last l LEFT JOIN best b ON l.last_loc = b.loc
"""

BACKTEST_CUTOFF = "2026-02-01 00:00:00"

NEXT_LOCATION_BACKTEST = f"""
WITH {VISITS},
train AS (SELECT * FROM kept WHERE next_ts < TIMESTAMP '{BACKTEST_CUTOFF}'),
test AS (SELECT * FROM kept WHERE ts >= TIMESTAMP '{BACKTEST_CUTOFF}' AND loc IS NOT NULL),
m_counts AS (SELECT loc, next_loc, count(*) AS cnt FROM train GROUP BY loc, next_loc),
m_totals AS (SELECT loc, count(*) AS total FROM train GROUP BY loc),
m_probs AS (
  SELECT c.loc, c.next_loc, CAST(c.cnt AS DOUBLE) / CAST(t.total AS DOUBLE) AS probability
  FROM m_counts c JOIN m_totals t ON c.loc = t.loc
),
model AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loc ORDER BY probability DESC, next_loc ASC NULLS LAST) AS rk
    FROM m_probs
  ) WHERE rk <= 3
),
scored AS (
  SELECT t.*,
         EXISTS (SELECT 1 FROM model m WHERE m.loc = t.loc) AS covered,
         EXISTS (SELECT 1 FROM model m WHERE m.loc = t.loc AND m.rk = 1
                 AND m.next_loc IS NOT DISTINCT FROM t.next_loc) AS hit1,
         EXISTS (SELECT 1 FROM model m WHERE m.loc = t.loc
                 AND m.next_loc IS NOT DISTINCT FROM t.next_loc) AS hit3
  FROM test t
)
SELECT CAST(count(*) AS BIGINT) AS test_pairs,
       CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered,
       CAST(count(*) FILTER (WHERE hit1) AS BIGINT) AS hits_at_1,
       CAST(count(*) FILTER (WHERE hit3) AS BIGINT) AS hits_at_3,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE hit3) AS DOUBLE) / count(*) END AS hit_rate_at_3
FROM scored
"""

# What each named query returns, for the queries that have an exact answer.
BY_QUERY = {
    "scan_access_log": SCAN_ACCESS_LOG,
    "parse_access_log": PARSE_ACCESS_LOG,
    "malformed_log_lines": MALFORMED_LOG_LINES,
    "exclude_requests": EXCLUDE_REQUESTS,
    "filter_status": FILTER_STATUS,
    "drop_robots": DROP_ROBOTS,
    "drop_listed_robots": DROP_LISTED_ROBOTS,
    "referrer_host": REFERRER_HOST,
    "page_views": PAGE_VIEWS,
    "unique_ips": UNIQUE_IPS,
    "bytes_served": BYTES_SERVED,
    "referrer_counts": REFERRER_COUNTS,
    "referrer_counts_legacy": REFERRER_COUNTS_LEGACY,
    "top_referrer_hosts": TOP_REFERRER_HOSTS,
    "web_kpi_summary": WEB_KPI_SUMMARY,
    "web_kpi_text": WEB_KPI_TEXT,
    "daily_web_kpis": DAILY_WEB_KPIS,
    "robot_hits_by_kind": ROBOT_HITS_BY_KIND,
    "top_pages": TOP_PAGES,
    "ua_robot_classification": UA_ROBOT_CLASSIFICATION,
    "scan_station_feeds": SCAN_STATION_FEEDS,
    "decode_pings": DECODE_PINGS,
    "classify_pings": CLASSIFY_PINGS,
    "filter_day": FILTER_DAY,
    "parse_ping_time": PARSE_PING_TIME,
    "assign_slot": ASSIGN_SLOT,
    "dedupe_pings": DEDUPE_PINGS,
    "ping_intervals": PING_INTERVALS,
    "filter_dwell_gaps": FILTER_DWELL_GAPS,
    "dwell_time": DWELL_TIME,
    "reject_counts": REJECT_COUNTS,
    "dwell_time_all_days": DWELL_TIME_ALL_DAYS,
    "reject_counts_all_days": REJECT_COUNTS_ALL_DAYS,
    "cell_dwell_totals": CELL_DWELL_TOTALS,
    "dwell_by_subscriber_slot": DWELL_BY_SUBSCRIBER_SLOT,
    "rejected_feed_lines": REJECTED_FEED_LINES,
    "cell_hourly_footfall": CELL_HOURLY_FOOTFALL,
    "scan_trajectory": SCAN_TRAJECTORY,
    "slot_start_time": SLOT_START_TIME,
    "consecutive_pairs": CONSECUTIVE_PAIRS,
    "filter_transitions": FILTER_TRANSITIONS,
    "transition_counts": TRANSITION_COUNTS,
    "origin_totals": ORIGIN_TOTALS,
    "join_origin_totals": JOIN_ORIGIN_TOTALS,
    "transition_probabilities": TRANSITION_PROBABILITIES,
    "top_k_per_location": TOP_K_PER_LOCATION,
    "next_location": NEXT_LOCATION,
    "trajectory_rejects": TRAJECTORY_REJECTS,
    "rejected_visit_lines": REJECTED_VISIT_LINES,
    "two_step_transitions": TWO_STEP_TRANSITIONS,
    "predict_next_location": PREDICT_NEXT_LOCATION,
    "next_location_backtest": NEXT_LOCATION_BACKTEST,
}
