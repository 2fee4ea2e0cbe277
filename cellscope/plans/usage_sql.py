"""DuckDB reference SQL for the usage queries (see ``sql_parts``)."""

from cellscope.plans.sql_parts import AS_OF, PROFILE, REGIONS, USAGE, with_

MERGE_USAGE_SQL = with_(USAGE) + "SELECT phone, day, category, times, flows, attrs FROM merged"

USAGE_PROFILE_SQL = with_(USAGE, REGIONS, PROFILE) + "SELECT * FROM profile"

USAGE_REJECT_REPORT_SQL = with_(USAGE) + """
SELECT source, reason, count(*) AS n FROM (
  SELECT source, reason FROM uh UNION ALL SELECT source, reason FROM ud)
WHERE reason IS NOT NULL GROUP BY source, reason"""

DORMANT_SUBSCRIBERS_SQL = with_(USAGE) + f"""
SELECT phone, max(day) AS last_day, CAST(date_diff('day', max(day), {AS_OF}) AS INTEGER) AS idle_days,
       count(*) AS categories
FROM merged GROUP BY phone HAVING date_diff('day', max(day), {AS_OF}) >= 7"""

USAGE_CATEGORY_TOTALS_SQL = with_(USAGE) + """
SELECT category, count(DISTINCT phone) AS subscribers, CAST(sum(times) AS BIGINT) AS times,
       CAST(sum(flows) AS BIGINT) AS flows
FROM merged GROUP BY category"""

REGION_USAGE_SUMMARY_SQL = with_(USAGE, REGIONS, PROFILE) + """
SELECT region, category, count(*) AS subscribers, CAST(sum(times) AS BIGINT) AS times,
       CAST(sum(flows) AS BIGINT) AS flows, avg(idle_days) AS mean_idle_days
FROM profile GROUP BY region, category"""

IDLE_DAYS_HISTOGRAM_SQL = with_(USAGE) + f"""
SELECT CAST(date_diff('day', day, {AS_OF}) AS INTEGER) AS idle_days, count(*) AS pairs
FROM merged GROUP BY 1"""

UNKNOWN_PREFIX_REPORT_SQL = with_(USAGE, REGIONS) + """
SELECT CASE WHEN length(phone) >= 7 THEN substr(phone, 1, 7) ELSE phone END AS prefix,
       count(DISTINCT phone) AS subscribers
FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE length(m.phone) >= 7 AND length(r.prefix) = 7
                  AND substr(m.phone, 1, 7) = r.prefix)
GROUP BY 1"""

TOP_FLOW_SUBSCRIBERS_SQL = with_(USAGE) + """
SELECT category, CAST(rk AS INTEGER) AS rank, phone, flows FROM (
  SELECT category, phone, flows,
         row_number() OVER (PARTITION BY category ORDER BY flows DESC, phone ASC) AS rk
  FROM merged) WHERE rk <= 10"""
