"""DuckDB reference SQL for the queries in time order and over several feeds (see ``sql_parts``)."""

from cellscope.plans.location_sql import HOME_WORK_PARTS
from cellscope.plans.sql_parts import (DWELL, LABELS, NIGHT, ONLINE, PRESENCE_DAILY, REGIONS, SIGNALS, STATIONS, USAGE,
                                       dir_day, dominant, dwell_in, pipe_split, tab_split, with_)

CLEAN = """
clean AS (
  SELECT phone, lac, ci, x, y, CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss) AS event_time
  FROM sg_tag WHERE reason_daily IS NULL)"""

_CLEAN = (STATIONS, SIGNALS, CLEAN)

STAYS = """
seen AS (SELECT phone, event_time, x, y, count(*) AS signals FROM clean GROUP BY ALL),
marked AS (
  SELECT *, (x, y) IS DISTINCT FROM lag((x, y)) OVER (PARTITION BY phone ORDER BY event_time, x, y) AS moved FROM seen),
numbered AS (
  SELECT *, sum(moved::INT) OVER (PARTITION BY phone ORDER BY event_time, x, y) AS stay FROM marked),
stays AS (
  SELECT phone, min(event_time) AS arrived, any_value(x) AS x, any_value(y) AS y, max(event_time) AS last_seen,
         CAST(sum(signals) AS BIGINT) AS signals
  FROM numbered GROUP BY phone, stay)"""

SILENCES = """
heard AS (SELECT DISTINCT lac, ci, x, y, event_time FROM clean),
gaps AS (SELECT *, lag(event_time) OVER (PARTITION BY lac, ci ORDER BY event_time) AS before FROM heard),
ranked AS (
  SELECT *, max(event_time) OVER (PARTITION BY lac, ci) AS last_seen,
         row_number() OVER (PARTITION BY lac, ci ORDER BY event_time - before DESC NULLS LAST, event_time) AS rank
  FROM gaps),
silences AS (
  SELECT lac, ci, x, y, last_seen, before AS silent_from, CASE WHEN before IS NOT NULL THEN event_time END AS silent_to
  FROM ranked WHERE rank = 1)"""

# Every unplaced signal is compared with all sightings of its phone.
PLACE_UNMATCHED_STATIONS_SQL = with_(*_CLEAN, """
unplaced AS (
  SELECT DISTINCT phone, lac, ci, CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss) AS t
  FROM sg_tag WHERE reason = 'NOT_FOUND_LAC' AND slot IS NOT NULL AND day IS NOT NULL)""", """
near AS (
  SELECT u.*, c.x, c.y, row_number() OVER (
    PARTITION BY u.phone, u.lac, u.ci, u.t ORDER BY abs(date_diff('second', u.t, c.event_time)), c.event_time, c.x, c.y) AS rank
  FROM unplaced u LEFT JOIN clean c ON u.phone = c.phone AND abs(date_diff('second', u.t, c.event_time)) <= 1800)""", """
votes AS (
  SELECT lac, ci, x, y, count(DISTINCT phone) AS votes FROM near WHERE rank = 1 AND x IS NOT NULL GROUP BY ALL)""", """
best AS (SELECT *, row_number() OVER (PARTITION BY lac, ci ORDER BY votes DESC, x, y) AS rank FROM votes)""") + """
SELECT u.lac, u.ci, any_value(b.x) AS x, any_value(b.y) AS y, coalesce(any_value(b.votes), 0) AS votes, count(DISTINCT phone) AS phones
FROM unplaced u LEFT JOIN best b ON u.lac = b.lac AND u.ci = b.ci AND b.rank = 1 GROUP BY u.lac, u.ci"""

LONG_TERM_ANCHOR_SQL = with_(STATIONS, SIGNALS, PRESENCE_DAILY, dwell_in("night_dwell", NIGHT), DWELL, """
runs AS (
  SELECT phone, x, y, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT phone, x, y, n FROM night_dwell UNION ALL SELECT phone, x, y, n FROM dw_tag WHERE reason IS NULL)
  GROUP BY phone, x, y)""", dominant("anchor", "runs")) + "SELECT phone, x, y, n FROM anchor"

SUBSCRIBER_STAYS_SQL = with_(*_CLEAN, STAYS) + "SELECT * FROM stays"

STATION_SILENCES_SQL = with_(*_CLEAN, SILENCES) + """
SELECT lac, ci, last_seen, silent_from, silent_to, date_diff('second', silent_from, silent_to) AS silent_seconds
FROM silences"""

OUTAGE_IMPACT_SQL = with_(*_CLEAN, STAYS, SILENCES) + """
SELECT o.lac, o.ci, o.silent_from, o.silent_to, count(DISTINCT s.phone) AS subscribers,
       CAST(coalesce(sum(CASE WHEN s.phone IS NOT NULL THEN date_diff(
              'second', greatest(s.arrived, o.silent_from), least(s.last_seen, o.silent_to)) END), 0) AS BIGINT) AS subscriber_seconds
FROM silences o LEFT JOIN stays s
  ON s.x = o.x AND s.y = o.y AND s.arrived < o.silent_to AND s.last_seen > o.silent_from
WHERE o.silent_from IS NOT NULL
GROUP BY o.lac, o.ci, o.silent_from, o.silent_to"""

# Location updates in the columns of the signalling lines; both have time, phone and station in fields 1 to 4.
UPDATES = SIGNALS.replace("signal_log", "online_log").replace("sg", "up").replace("width <> 9", "width <> 5")

UPDATE_GRIDS_SQL = with_(*_CLEAN, UPDATES) + """,
updates AS (
  SELECT file, pos, phone, CAST(day AS TIMESTAMP) + to_seconds(hh * 3600 + mm * 60 + ss) AS event_time
  FROM up WHERE width = 5 AND regexp_full_match(phone, '[0-9]{11}') AND slot IS NOT NULL AND day IS NOT NULL),
grids AS (SELECT phone, event_time, max((x, y)) AS grid FROM clean GROUP BY ALL)
SELECT u.file, u.pos, u.phone, u.event_time, g.event_time AS seen_at, g.grid[1] AS x, g.grid[2] AS y
FROM updates u ASOF LEFT JOIN grids g ON u.phone = g.phone AND u.event_time > g.event_time"""

SAVED_PRESENCE_DWELL_SQL = with_(STATIONS, SIGNALS, UPDATES) + f"""
SELECT phone, x, y, count(*) AS n FROM (
  SELECT DISTINCT 'signal' AS feed, phone, day, x, y, slot FROM sg_tag WHERE reason_daily IS NULL
  UNION ALL
  SELECT DISTINCT 'online' AS feed, phone, day, x, y, slot FROM up_tag WHERE reason_daily IS NULL)
WHERE {NIGHT} GROUP BY phone, x, y"""

# The exact counts that the estimates of subscriber reach come close to.
SUBSCRIBER_REACH_EXACT_SQL = with_(STATIONS, SIGNALS) + f""",
filed AS (SELECT DISTINCT {dir_day()} AS day, phone FROM sg_tag WHERE reason IS NULL),
days AS (SELECT DISTINCT day FROM filed WHERE day IS NOT NULL)
SELECT a.day AS from_day, b.day AS to_day, count(DISTINCT f.phone) AS subscribers
FROM days a JOIN days b ON a.day <= b.day JOIN filed f ON f.day BETWEEN a.day AND b.day
GROUP BY a.day, b.day"""

STATION_NEIGHBOURS_SQL = f"""
WITH fields AS (SELECT lineno, {tab_split()} AS f FROM station_wide),
coordinates AS (
  SELECT lineno, f[3] AS lac, f[4] AS ci, trim(f[8], ' ') AS a, trim(f[9], ' ') AS b FROM fields WHERE len(f) = 23),
usable AS (
  SELECT lineno, lac, ci, CAST(a AS DOUBLE) AS lat, CAST(b AS DOUBLE) AS lon FROM coordinates
  WHERE regexp_full_match(a, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND regexp_full_match(b, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
    AND abs(TRY_CAST(a AS DOUBLE)) <= 90 AND abs(TRY_CAST(b AS DOUBLE)) <= 180),
stations AS (SELECT lac, ci, arg_max(lat, lineno) AS lat, arg_max(lon, lineno) AS lon FROM usable GROUP BY lac, ci),
pairs AS (
  SELECT a.lac, a.ci, b.lac AS near_lac, b.ci AS near_ci,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM stations a JOIN stations b ON a.lac <> b.lac OR a.ci <> b.ci)
SELECT lac, ci, CAST(row_number() OVER near AS INT) AS rank, near_lac, near_ci, distance_m
FROM pairs WINDOW near AS (PARTITION BY lac, ci ORDER BY distance_m, near_lac, near_ci) QUALIFY rank <= 5"""

SUBSCRIBER_PROFILE_SQL = with_(*HOME_WORK_PARTS, ONLINE, USAGE, LABELS, REGIONS) + """,
updates AS (SELECT phone, count(*) AS updates FROM on_tag WHERE reason IS NULL GROUP BY phone),
used AS (SELECT phone, sum(times) AS times, sum(flows) AS flows, max(day) AS last_day FROM merged GROUP BY phone),
labels AS (SELECT c0 AS phone, c3, sum(c6) AS visits, sum(c7) AS bytes FROM lb_tag WHERE reason IS NULL GROUP BY ALL),
traffic AS (
  SELECT phone, sum(visits) AS visits, sum(bytes) AS bytes, first(c3 ORDER BY bytes DESC, c3) AS top_label
  FROM labels GROUP BY phone),
phones AS (
  SELECT phone FROM night UNION SELECT phone FROM work UNION SELECT phone FROM updates
  UNION SELECT phone FROM used UNION SELECT phone FROM traffic)
SELECT phone, coalesce(r.region, '未知') AS region, h.x AS home_x, h.y AS home_y, w.x AS work_x, w.y AS work_y,
       coalesce(updates, 0) AS updates, coalesce(times, 0)::BIGINT AS times, coalesce(flows, 0)::BIGINT AS flows, last_day,
       coalesce(visits, 0)::BIGINT AS visits, coalesce(bytes, 0)::BIGINT AS bytes, top_label
FROM phones LEFT JOIN night h USING (phone) LEFT JOIN work w USING (phone) LEFT JOIN updates USING (phone)
LEFT JOIN used USING (phone) LEFT JOIN traffic USING (phone) LEFT JOIN regions r ON r.prefix = substr(phone, 1, 7)
WHERE regexp_full_match(phone, '[0-9]{11}')"""
