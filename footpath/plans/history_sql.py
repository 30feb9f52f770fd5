"""Reference SQL (DuckDB dialect) of the queries that follow visitors and subscribers over time.

Plain statements over the whole history of each visitor or subscriber, against which
tests check the Spark plans that cut histories into pieces.
"""

from __future__ import annotations

from footpath.plans import reference_sql as base

_PAGE = "CASE WHEN contains(request, ' ') THEN split_part(split_part(request, ' ', 2), '?', 1) END"
_SECONDS = "CAST(substr(time_local, 14, 2) AS INTEGER) * 3600 + CAST(substr(time_local, 17, 2) AS INTEGER) * 60 + CAST(substr(time_local, 20, 2) AS INTEGER)"
_IS_VIEW = f"(NOT {base.HAS_MARKER} AND {base.IS_VIEW_STATUS} AND NOT {base.IS_ROBOT})"

_TIMED_LOG = f"""
dated AS (SELECT *, {base.LOG_DAY} AS day FROM ({base.PARSED_LOG})),
timed AS (
  SELECT *, CAST(day AS TIMESTAMP) + to_seconds({_SECONDS}) AS ts, {_PAGE} AS page FROM dated WHERE day IS NOT NULL
)"""

WEB_SESSIONS = f"""
WITH {_TIMED_LOG},
steps AS (
  SELECT ip, ts, line_id, page, lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) AS before FROM timed WHERE {_IS_VIEW}
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY ts, line_id) AS session
  FROM steps
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ip, session ORDER BY ts, line_id) AS first,
            row_number() OVER (PARTITION BY ip, session ORDER BY ts DESC, line_id DESC) AS last
  FROM numbered
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS page_views,
       max(CASE WHEN first = 1 THEN page END) AS entry_page, max(CASE WHEN last = 1 THEN page END) AS exit_page
FROM placed GROUP BY ip, session
"""

AD_CALL_ATTRIBUTION = f"""
WITH {_TIMED_LOG},
pairs AS (
  SELECT v.line_id, a.line_id AS ad_line_id, CAST(epoch(v.ts) - epoch(a.ts) AS BIGINT) AS seconds_since_ad,
         row_number() OVER (PARTITION BY v.line_id ORDER BY a.ts DESC NULLS LAST, a.line_id DESC) AS place
  FROM (SELECT * FROM timed WHERE {_IS_VIEW}) v
  LEFT JOIN (SELECT ip, ts, line_id FROM timed WHERE {base.HAS_MARKER} AND NOT {base.IS_ROBOT}) a
    ON a.ip = v.ip AND a.ts >= v.ts - INTERVAL 30 MINUTE AND (a.ts < v.ts OR (a.ts = v.ts AND a.line_id < v.line_id))
)
SELECT line_id, ad_line_id, seconds_since_ad FROM pairs WHERE place = 1
"""

VISITOR_RETENTION = f"""
WITH {_TIMED_LOG},
days AS (SELECT DISTINCT ip, day FROM timed WHERE NOT {base.IS_ROBOT}),
firsts AS (SELECT ip, min(day) AS first_day FROM days GROUP BY ip),
counts AS (
  SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, CAST(count(*) AS BIGINT) AS visitors
  FROM days JOIN firsts ON days.ip = firsts.ip GROUP BY 1, 2
)
SELECT c.first_day, c.days_after, c.visitors, CAST(c.visitors AS DOUBLE) / f.visitors AS share
FROM counts c JOIN counts f ON c.first_day = f.first_day AND f.days_after = 0
"""

BROKEN_LINKS = f"""
SELECT {_PAGE} AS page, CASE WHEN referrer = '-' THEN '' ELSE referrer END AS referrer, CAST(count(*) AS BIGINT) AS hits
FROM ({base.PARSED_LOG}) WHERE status = 404 GROUP BY 1, 2
"""

_ALL_DAYS = base.dwell_steps(None)

PEAK_CELL_LOAD = f"""
WITH {_ALL_DAYS},
stays AS (SELECT * FROM gaps WHERE gap_seconds <= 3600),
loads AS (
  SELECT a.day, a.cgi, a.ts, count(DISTINCT b.imsi) AS subscribers
  FROM (SELECT DISTINCT day, cgi, ts FROM stays) a
  JOIN stays b ON a.day = b.day AND a.cgi = b.cgi AND b.ts <= a.ts AND a.ts < b.next_ts
  GROUP BY a.day, a.cgi, a.ts
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, cgi ORDER BY subscribers DESC, ts) AS place FROM loads)
SELECT day, cgi, CAST(subscribers AS BIGINT) AS peak_subscribers, ts AS peak_start FROM ranked WHERE place = 1
"""

_STAYS = f"""{_ALL_DAYS},
stays AS (SELECT day, imsi, cgi, slot, sum(gap_seconds) AS seconds FROM gaps WHERE gap_seconds <= 3600 GROUP BY day, imsi, cgi, slot)"""

NEXT_CELL_FROM_FEEDS = f"""
WITH {_STAYS},
visits AS (
  SELECT imsi, cgi, CAST(day AS TIMESTAMP) + to_hours(CAST(substr(slot, 1, 2) AS INTEGER)) AS ts FROM (
    SELECT *, row_number() OVER (PARTITION BY imsi, day, slot ORDER BY seconds DESC, cgi DESC) AS place FROM stays
  ) WHERE place = 1
),
pairs AS (
  SELECT cgi, ts, lead(cgi) OVER (PARTITION BY imsi ORDER BY ts) AS next_cgi, lead(ts) OVER (PARTITION BY imsi ORDER BY ts) AS next_ts FROM visits
),
counts AS (SELECT cgi, next_cgi, count(*) AS n FROM pairs WHERE next_ts < ts + INTERVAL 12 HOUR GROUP BY cgi, next_cgi),
probabilities AS (SELECT cgi, next_cgi, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY cgi) AS probability FROM counts)
SELECT cgi, next_cgi, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY cgi ORDER BY probability DESC, next_cgi) AS place FROM probabilities
) WHERE place <= 3
"""

COMMUTE_FLOWS = f"""
WITH {_STAYS},
totals AS (SELECT imsi, slot, cgi, sum(seconds) AS seconds FROM stays GROUP BY imsi, slot, cgi),
best AS (
  SELECT imsi, slot, cgi FROM (
    SELECT *, row_number() OVER (PARTITION BY imsi, slot ORDER BY seconds DESC, cgi DESC) AS place FROM totals
  ) WHERE place = 1
)
SELECT h.cgi AS home_cgi, w.cgi AS work_cgi, CAST(count(*) AS BIGINT) AS subscribers
FROM best h JOIN best w ON h.imsi = w.imsi WHERE h.slot = '00-07' AND w.slot = '09-17' GROUP BY 1, 2
"""

DWELL_SESSIONS = f"""
WITH {_ALL_DAYS},
steps AS (
  SELECT imsi, CAST(ts AS DATE) AS day, ts, cgi, lag(ts) OVER (PARTITION BY imsi, CAST(ts AS DATE) ORDER BY ts) AS before FROM deduped
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR epoch(ts) - epoch(before) > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY imsi, day ORDER BY ts) AS session
  FROM steps
),
sessions AS (SELECT imsi, day, session, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY imsi, day, session),
firsts AS (SELECT imsi, day, session, cgi, min(ts) AS ts FROM numbered GROUP BY imsi, day, session, cgi),
lists AS (SELECT imsi, day, session, list(cgi ORDER BY ts) AS cells FROM firsts GROUP BY imsi, day, session)
SELECT s.imsi, s.day, s.session_start, s.session_end, l.cells
FROM sessions s JOIN lists l ON s.imsi = l.imsi AND s.day = l.day AND s.session = l.session
"""

HANDOVER_FLIPS = f"""
WITH {_ALL_DAYS},
steps AS (
  SELECT imsi, cgi, ts, lag(cgi) OVER w AS left_cgi, lag(ts) OVER w AS left_at FROM deduped WINDOW w AS (PARTITION BY imsi ORDER BY ts)
),
stays AS (SELECT * FROM steps WHERE left_cgi <> cgi),
flips AS (
  SELECT *, lag(left_cgi) OVER w AS first_cgi, lag(left_at) OVER w AS first_at FROM stays WINDOW w AS (PARTITION BY imsi ORDER BY ts)
)
SELECT least(left_cgi, cgi) AS cgi_1, greatest(left_cgi, cgi) AS cgi_2, CAST(count(*) AS BIGINT) AS flips, CAST(count(DISTINCT imsi) AS BIGINT) AS subscribers
FROM flips WHERE first_cgi = cgi AND epoch(ts) - epoch(first_at) <= 300 GROUP BY 1, 2
"""

CELL_TOP_SITES = f"""
WITH {base.classified_steps(None)},
urls AS (
  SELECT c.imsi, c.cgi, string_split(regexp_replace(f.line, '\\t+$', ''), chr(9))[6] AS url
  FROM classified c JOIN feed_lines f ON c.line_id = f.line_id WHERE c.reason IS NULL AND starts_with(f.file_name, 'NET')
),
sites AS (SELECT imsi, cgi, {base.host_sql('url')} AS site FROM urls WHERE url IS NOT NULL AND url NOT IN ('', '-')),
counts AS (SELECT cgi, site, count(DISTINCT imsi) AS subscribers FROM sites GROUP BY cgi, site)
SELECT cgi, CAST(place AS INTEGER) AS rank, site, CAST(subscribers AS BIGINT) AS subscribers FROM (
  SELECT *, row_number() OVER (PARTITION BY cgi ORDER BY subscribers DESC, site) AS place FROM counts
) WHERE place <= 3
"""

FREQUENT_ROUTES = f"""
WITH {base.VISITS},
steps AS (SELECT *, lag(ts) OVER w AS before_ts, lag(loc) OVER w AS before, row_number() OVER w AS place
          FROM visits WINDOW w AS (PARTITION BY imsi ORDER BY ts, loc NULLS LAST)),
journeys AS (
  SELECT *, sum(CASE WHEN loc IS NULL OR before IS NULL OR ts >= before_ts + INTERVAL 12 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY imsi ORDER BY place) AS journey
  FROM steps
),
named AS (SELECT *, lag(loc) OVER (PARTITION BY imsi, journey ORDER BY place) AS earlier FROM journeys WHERE loc IS NOT NULL),
stops AS (SELECT * FROM named WHERE earlier IS NULL OR earlier <> loc),
chains AS (
  SELECT imsi, loc AS a, lead(loc, 1) OVER w AS b, lead(loc, 2) OVER w AS c, lead(loc, 3) OVER w AS d, lead(loc, 4) OVER w AS e
  FROM stops WINDOW w AS (PARTITION BY imsi, journey ORDER BY place)
),
routes AS (
  SELECT imsi, 3 AS stops, [a, b, c] AS route FROM chains WHERE c IS NOT NULL
  UNION ALL SELECT imsi, 4, [a, b, c, d] FROM chains WHERE d IS NOT NULL
  UNION ALL SELECT imsi, 5, [a, b, c, d, e] FROM chains WHERE e IS NOT NULL
),
travelled AS (SELECT stops, route, CAST(count(DISTINCT imsi) AS BIGINT) AS subscribers FROM routes GROUP BY stops, route)
SELECT CAST(stops AS INTEGER) AS stops, CAST(rank AS INTEGER) AS rank, route, subscribers FROM (
  SELECT *, row_number() OVER (PARTITION BY stops ORDER BY subscribers DESC, route) AS rank FROM travelled
) WHERE rank <= 100
"""

BY_QUERY = {
    "frequent_routes": FREQUENT_ROUTES,
    "web_sessions": WEB_SESSIONS,
    "ad_call_attribution": AD_CALL_ATTRIBUTION,
    "visitor_retention": VISITOR_RETENTION,
    "broken_links": BROKEN_LINKS,
    "peak_cell_load": PEAK_CELL_LOAD,
    "next_cell_from_feeds": NEXT_CELL_FROM_FEEDS,
    "commute_flows": COMMUTE_FLOWS,
    "dwell_sessions": DWELL_SESSIONS,
    "handover_flips": HANDOVER_FLIPS,
    "cell_top_sites": CELL_TOP_SITES,
}
