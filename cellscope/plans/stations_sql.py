"""DuckDB reference SQL for the station dictionary and export queries."""

from cellscope.plans.sql_parts import REGIONS, STATIONS, tab_split, with_

STATION_DICTIONARY_SQL = with_(STATIONS) + "SELECT lac, ci, x, y, lineno FROM stations"

STATION_DICTIONARY_REJECTS_SQL = with_(STATIONS) + """
SELECT lineno, line, reason FROM st_lines WHERE reason IS NOT NULL"""

STATION_KEY_CONFLICTS_SQL = with_(STATIONS) + """
SELECT split_part(key, '_', 1) AS lac, substr(key, strpos(key, '_') + 1) AS ci,
       count(*) AS lines, count(DISTINCT (x, y)) AS grids,
       arg_max(x, lineno) AS final_x, arg_max(y, lineno) AS final_y
FROM st_lines WHERE reason IS NULL GROUP BY key HAVING count(DISTINCT (x, y)) >= 2"""

REGION_DICTIONARY_SQL = with_(REGIONS) + "SELECT prefix, region, lineno FROM regions"

REGION_DICTIONARY_CONFLICTS_SQL = with_(REGIONS) + """
SELECT prefix, count(DISTINCT region) AS regions, arg_max(region, lineno) AS final_region
FROM rg_lines GROUP BY prefix HAVING count(DISTINCT region) >= 2"""

STATION_COORDINATES_SQL = f"""
SELECT f[9] AS lon, f[8] AS lat FROM (SELECT {tab_split()} AS f FROM station_wide) WHERE len(f) = 23"""

STATION_GEO_JSON_SQL = f"""
SELECT '{{"name":' || to_json(f[3] || '-' || f[4]) || ',"geoCoord":[' || to_json(f[6]) || ','
       || to_json(f[7]) || ']}}' AS json
FROM (SELECT {tab_split()} AS f FROM station_list) WHERE len(f) = 9"""

STATION_GEO_JSON_LEGACY_SQL = f"""
SELECT '{{"name":' || to_json(f[3] || '-' || f[4]) || ',"geoCoord":[' || to_json(f[6]) || ','
       || to_json(f[7]) || ']}},' AS line
FROM (SELECT {tab_split()} AS f FROM station_list) WHERE len(f) = 9"""

STATION_DICTIONARY_GAPS_SQL = with_(STATIONS) + f"""
, keys AS (
  SELECT lac, ci, 1 AS src FROM stations
  UNION ALL
  SELECT f[3], f[4], 2 FROM (SELECT {tab_split()} AS f FROM station_wide) WHERE len(f) = 23
  UNION ALL
  SELECT f[3], f[4], 4 FROM (SELECT {tab_split()} AS f FROM station_list) WHERE len(f) = 9)
SELECT lac, ci, bool_or(src = 1) AS in_grid, bool_or(src = 2) AS in_wide, bool_or(src = 4) AS in_list
FROM keys GROUP BY lac, ci
HAVING NOT (bool_or(src = 1) AND bool_or(src = 2) AND bool_or(src = 4))"""
