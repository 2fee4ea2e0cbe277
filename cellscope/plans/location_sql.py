"""DuckDB reference SQL for the location queries (see ``sql_parts``)."""

from cellscope.plans.sql_parts import (DWELL, NIGHT, OFFICE, PRESENCE, PRESENCE_DAILY, REGIONS,
                                       SIGNALS, STATIONS, dir_day, dominant, dwell_in, with_)

_SIG = (STATIONS, SIGNALS)

GRID_PRESENCE_SQL = with_(*_SIG, PRESENCE) + "SELECT phone, x, y, slot FROM presence"

GRID_PRESENCE_DAILY_SQL = (with_(*_SIG, PRESENCE_DAILY)
                           + "SELECT phone, day, x, y, slot FROM presence_daily")

SIGNAL_REJECT_REPORT_SQL = with_(*_SIG) + """
SELECT reason, count(*) AS n FROM sg_tag WHERE reason IS NOT NULL GROUP BY reason"""

UNMATCHED_STATIONS_SQL = with_(*_SIG) + """
SELECT lac, ci, count(*) AS n FROM sg_tag WHERE reason = 'NOT_FOUND_LAC' GROUP BY lac, ci"""

SILENT_STATIONS_SQL = with_(*_SIG) + """
SELECT s.lac, s.ci, s.x, s.y FROM stations s
WHERE s.key NOT IN (SELECT lac || '_' || ci FROM sg_tag WHERE width = 9 AND lac IS NOT NULL AND ci IS NOT NULL)"""

CLEAN_SIGNALS_SQL = with_(*_SIG) + """
SELECT file, pos, CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss) AS event_time,
       day, slot, phone, lac, ci, x, y
FROM sg_tag WHERE reason_daily IS NULL"""

SEGMENT_DWELL_SQL = with_(*_SIG, PRESENCE_DAILY, dwell_in("dwell", NIGHT)) + "SELECT * FROM dwell"

MERGE_DWELL_SQL = with_(DWELL) + """
SELECT phone, x, y, CAST(sum(n) AS BIGINT) AS n FROM dw_tag WHERE reason IS NULL GROUP BY phone, x, y"""

DWELL_REJECT_REPORT_SQL = with_(DWELL) + """
SELECT reason, count(*) AS n FROM dw_tag WHERE reason IS NOT NULL GROUP BY reason"""

TOP_GRIDS_SQL = with_(DWELL) + """
SELECT phone, CAST(rk AS INTEGER) AS rank, x, y, n FROM (
  SELECT phone, x, y, n, row_number() OVER (PARTITION BY phone ORDER BY n DESC, x, y) AS rk
  FROM dw_tag WHERE reason IS NULL AND n > 0) WHERE rk <= 2"""

DOMINANT_GRID_SQL = with_(DWELL, """
dwl AS (SELECT phone, x, y, n FROM dw_tag WHERE reason IS NULL)""", dominant("dom", "dwl")) + """
SELECT phone, x, y, n FROM dom"""

MERGED_DOMINANT_GRID_SQL = with_(DWELL, """
dwm AS (SELECT phone, x, y, CAST(sum(n) AS BIGINT) AS n FROM dw_tag WHERE reason IS NULL
        GROUP BY phone, x, y)""", dominant("dom", "dwm")) + "SELECT phone, x, y, n FROM dom"

_NIGHT = (*_SIG, PRESENCE_DAILY, dwell_in("night_dwell", NIGHT), dominant("night", "night_dwell"))
_WORK = (dwell_in("work_dwell", OFFICE), dominant("work", "work_dwell"))

NIGHT_ANCHOR_SQL = with_(*_NIGHT) + "SELECT phone, x, y, n FROM night"

WORK_ANCHOR_SQL = with_(*_SIG, PRESENCE_DAILY, *_WORK) + "SELECT phone, x, y, n FROM work"

HOME_WORK_PARTS = (*_NIGHT, *_WORK)

HOME_WORK_FLOWS_SQL = with_(*HOME_WORK_PARTS) + """
SELECT h.x AS home_x, h.y AS home_y, w.x AS work_x, w.y AS work_y, count(*) AS subscribers
FROM night h JOIN work w ON h.phone = w.phone GROUP BY ALL"""

NIGHT_POPULATION_BY_GRID_SQL = with_(*_NIGHT) + """
SELECT x, y, count(*) AS subscribers FROM night GROUP BY x, y"""

GRID_SLOT_DENSITY_SQL = with_(*_SIG, PRESENCE) + """
SELECT x, y, slot, count(DISTINCT phone) AS subscribers FROM presence GROUP BY x, y, slot"""

STATION_SLOT_LOAD_SQL = with_(*_SIG) + """
SELECT lac, ci, slot, count(*) AS n FROM sg_tag WHERE reason IS NULL GROUP BY lac, ci, slot"""

GRID_TRANSITIONS_SQL = with_(*_SIG, PRESENCE_DAILY) + """
SELECT a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y, count(*) AS n
FROM presence_daily a JOIN presence_daily b
  ON a.phone = b.phone AND a.day = b.day AND b.slot = a.slot + 1
WHERE a.x <> b.x OR a.y <> b.y
GROUP BY ALL"""

ANCHOR_STABILITY_SQL = with_(*_NIGHT) + f"""
SELECT a.phone, a.x, a.y,
       count(DISTINCT CASE WHEN p.x = a.x AND p.y = a.y THEN p.day END) AS anchor_days,
       count(DISTINCT p.day) AS night_days
FROM night a JOIN presence_daily p ON p.phone = a.phone AND {NIGHT.replace('slot', 'p.slot')}
GROUP BY a.phone, a.x, a.y"""

SUBSCRIBER_FIRST_LAST_SEEN_SQL = with_(*_SIG) + """
SELECT phone,
       min(CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss)) AS first_seen,
       max(CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss)) AS last_seen,
       count(*) AS signals
FROM sg_tag
WHERE width = 9 AND length(phone) = 11 AND regexp_full_match(phone, '[0-9]{11}')
  AND slot IS NOT NULL AND day IS NOT NULL
GROUP BY phone"""

DAILY_SIGNAL_VOLUME_SQL = with_(*_SIG) + f"""
SELECT {dir_day()} AS day, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(DISTINCT CASE WHEN reason IS NULL THEN phone END) AS subscribers
FROM sg_tag GROUP BY 1"""

LATE_SIGNAL_REPORT_SQL = with_(*_SIG) + f"""
SELECT {dir_day()} AS dir_day, day AS event_day, count(*) AS n
FROM sg_tag WHERE width = 9 AND day IS NOT NULL AND {dir_day()} <> day
GROUP BY 1, 2"""

DUPLICATE_SIGNAL_LINES_SQL = """
SELECT line, count(*) AS copies FROM signal_log GROUP BY line HAVING count(*) >= 2"""


VISITOR_REGIONS_SQL = with_(*_SIG, REGIONS) + """
SELECT coalesce(r.region, '未知') AS region, count(DISTINCT s.phone) AS subscribers, count(*) AS signals
FROM sg_tag s LEFT JOIN regions r
  ON length(s.phone) >= 7 AND length(r.prefix) = 7 AND substr(s.phone, 1, 7) = r.prefix
WHERE s.reason IS NULL GROUP BY 1"""

DWELL_REDUCER_REPORT_SQL = with_(DWELL) + """
SELECT phone, count(*) AS lines, max(n) AS best_n FROM dw_tag WHERE reason IS NULL
GROUP BY phone HAVING max(n) <= 0"""

STATION_DAY_LOAD_SQL = with_(*_SIG) + """
SELECT day, lac, ci, count(*) AS n FROM sg_tag WHERE reason_daily IS NULL GROUP BY day, lac, ci"""
