"""DuckDB reference SQL for the generic aggregation and activity queries."""

from cellscope.plans.sql_parts import LABELS, ONLINE, REGIONS, pipe_split, tab_split, with_

COUNT_BY_COLUMNS_SQL = f"""
SELECT f[4] AS k1, f[5] AS k2, count(*) AS n
FROM (SELECT {pipe_split()} AS f FROM signal_log) WHERE len(f) = 9 GROUP BY 1, 2"""

COUNT_LABEL_BRAND_SQL = f"""
SELECT f[4] AS k1, f[9] AS k2, count(*) AS n
FROM (SELECT {tab_split()} AS f FROM internet_label) WHERE len(f) = 10 GROUP BY 1, 2"""

SUM_BY_COLUMNS_SQL = with_(LABELS) + """
SELECT c0, m.k.c1 AS c1, m.k.c2 AS c2, c3, m.k.c4 AS c4, m.k.c5 AS c5, c6, c7,
       m.k.c8 AS c8, m.k.c9 AS c9
FROM (
  SELECT c0, c3, CAST(sum(c6) AS BIGINT) AS c6, CAST(sum(c7) AS BIGINT) AS c7,
         max(struct_pack(c1 := c1, c2 := c2, c4 := c4, c5 := c5, c8 := c8, c9 := c9)) AS k
  FROM lb_tag WHERE reason IS NULL GROUP BY c0, c3) m"""

LABEL_TRAFFIC_BY_REGION_SQL = with_(LABELS, REGIONS) + """
SELECT coalesce(r.region, '未知') AS region, c3 AS label, CAST(sum(c6) AS BIGINT) AS visits,
       CAST(sum(c7) AS BIGINT) AS bytes, count(DISTINCT c0) AS subscribers
FROM lb_tag l LEFT JOIN regions r
  ON length(l.c0) >= 7 AND length(r.prefix) = 7 AND substr(l.c0, 1, 7) = r.prefix
WHERE reason IS NULL GROUP BY 1, 2"""

TOP_APPS_BY_BYTES_SQL = with_(LABELS) + """
SELECT label, CAST(rk AS INTEGER) AS rank, app, bytes FROM (
  SELECT label, app, bytes, row_number() OVER (PARTITION BY label ORDER BY bytes DESC, app ASC) AS rk
  FROM (SELECT c3 AS label, c4 AS app, CAST(sum(c7) AS BIGINT) AS bytes FROM lb_tag
        WHERE reason IS NULL GROUP BY 1, 2)) WHERE rk <= 5"""

SUBSCRIBER_ACTIVITY_SQL = with_(ONLINE) + """
SELECT phone, count(*) AS n FROM on_tag WHERE reason IS NULL GROUP BY phone"""

SUBSCRIBER_ACTIVITY_DAILY_SQL = with_(ONLINE) + """
SELECT phone, day, count(*) AS n FROM on_tag WHERE reason IS NULL GROUP BY phone, day"""

ONLINE_REJECT_REPORT_SQL = with_(ONLINE) + """
SELECT reason, count(*) AS n FROM on_tag WHERE reason IS NOT NULL GROUP BY reason"""

TRAFFIC_ROLLUP_SQL = with_(LABELS, REGIONS) + """
SELECT region, label, brand, CAST(sum(c6) AS BIGINT) AS visits, CAST(sum(c7) AS BIGINT) AS bytes, count(DISTINCT c0) AS subscribers
FROM (SELECT coalesce(r.region, '未知') AS region, c3 AS label, c8 AS brand, c0, c6, c7
      FROM lb_tag LEFT JOIN regions r ON length(c0) >= 7 AND length(r.prefix) = 7 AND substr(c0, 1, 7) = r.prefix
      WHERE reason IS NULL)
GROUP BY CUBE (region, label, brand) HAVING count(*) > 0"""
