"""Shared pieces of the DuckDB reference SQL used to test the queries.

The reference SQL states what each query returns over the same line tables
(registered as views under their table names).  It is written independently
of the Spark code: fields come from DuckDB's ``string_split`` and clocks from
splitting on ``:``, rather than the regular expressions the Spark side uses.
"""

from __future__ import annotations

TAB_RE = r"\t"
PIPE_RE = r"\|"


def java_split(col: str, sep_re: str, sep_chr: str) -> str:
    """Fields of a Java ``String.split``: trailing empty pieces dropped."""
    trimmed = f"regexp_replace({col}, '(?:{sep_re})+$', '')"
    return (f"CASE WHEN {col} = '' THEN [''] "
            f"WHEN {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({trimmed}, {sep_chr}) END")


def tab_split(col: str = "line") -> str:
    return java_split(col, TAB_RE, "chr(9)")


def pipe_split(col: str = "line") -> str:
    return java_split(col, PIPE_RE, "'|'")


def strict_bigint(expr: str, plus: bool = False) -> str:
    sign = "[+-]?" if plus else "-?"
    return f"CASE WHEN regexp_full_match({expr}, '{sign}[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def strict_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def dir_day(col: str = "file") -> str:
    return (f"try_strptime(regexp_extract({col}, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/[^/]*$', 1), "
            f"'%Y/%m/%d')::DATE")


# Station dictionary: usable lines and the winning line per key.
STATIONS = f"""
st_f AS (SELECT lineno, line, {tab_split()} AS f FROM station_grid),
st_t AS (
  SELECT lineno, line, len(f) AS width, f[1] AS key,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+_[+-]?[0-9]+')
              THEN try_cast(split_part(f[2], '_', 1) AS INTEGER) END AS x,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+_[+-]?[0-9]+')
              THEN try_cast(split_part(f[2], '_', 2) AS INTEGER) END AS y
  FROM st_f),
st_lines AS (
  SELECT *, CASE WHEN width < 2 THEN 'COL_COUNT_ERROR'
                 WHEN strpos(key, '_') = 0 THEN 'KEY_FORMAT_ERROR'
                 WHEN x IS NULL OR y IS NULL THEN 'GRID_FORMAT_ERROR' END AS reason
  FROM st_t),
stations AS (
  SELECT key, arg_max(x, lineno) AS x, arg_max(y, lineno) AS y, max(lineno) AS lineno,
         split_part(key, '_', 1) AS lac, substr(key, strpos(key, '_') + 1) AS ci
  FROM st_lines WHERE reason IS NULL GROUP BY key)"""

# Signalling lines with fields, clock, event day, grid and first failing check.
SIGNALS = f"""
sg_f AS (SELECT file, pos, line, {pipe_split()} AS f FROM signal_log),
sg_p AS (
  SELECT file, pos, line, len(f) AS width, f[2] AS t, f[3] AS phone, f[4] AS lac, f[5] AS ci,
         string_split(CASE WHEN strpos(f[2], ' ') > 0 THEN substr(f[2], strpos(f[2], ' ') + 1) END, ':') AS clk,
         regexp_extract(f[2], '^[^0-9]*([^ ]*)', 1) AS dtxt
  FROM sg_f),
sg_c AS (
  SELECT *,
         CASE WHEN regexp_full_match(clk[1], '[0-9]+') THEN try_cast(clk[1] AS BIGINT) END AS hh,
         CASE WHEN regexp_full_match(clk[2], '[0-9]+') THEN try_cast(clk[2] AS BIGINT) END AS mm,
         CASE WHEN regexp_full_match(clk[3], '[0-9]+') THEN try_cast(clk[3] AS BIGINT) ELSE 0 END AS ss,
         CASE WHEN regexp_full_match(dtxt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(dtxt, '%Y-%m-%d')::DATE END AS day
  FROM sg_p),
sg AS (
  SELECT c.*, s.x, s.y, s.key AS skey,
         CASE WHEN hh BETWEEN 0 AND 23 AND mm BETWEEN 0 AND 59
              THEN CAST(hh * 2 + mm // 30 AS INTEGER) END AS slot
  FROM sg_c c LEFT JOIN stations s ON s.key = c.lac || '_' || c.ci),
sg_tag AS (
  SELECT *,
         CASE WHEN width <> 9 THEN 'COL_COUNT_ERROR'
              WHEN length(phone) <> 11 THEN 'CELL_LEN_ERROR'
              WHEN NOT regexp_full_match(phone, '[0-9]{{11}}') THEN 'CELL_FORMAT_ERROR'
              WHEN skey IS NULL THEN 'NOT_FOUND_LAC'
              WHEN slot IS NULL THEN 'TIME_FORMAT_ERROR' END AS reason,
         CASE WHEN width <> 9 THEN 'COL_COUNT_ERROR'
              WHEN length(phone) <> 11 THEN 'CELL_LEN_ERROR'
              WHEN NOT regexp_full_match(phone, '[0-9]{{11}}') THEN 'CELL_FORMAT_ERROR'
              WHEN skey IS NULL THEN 'NOT_FOUND_LAC'
              WHEN slot IS NULL OR day IS NULL THEN 'TIME_FORMAT_ERROR' END AS reason_daily
  FROM sg)"""

PRESENCE = """
presence AS (SELECT DISTINCT phone, x, y, slot FROM sg_tag WHERE reason IS NULL)"""

PRESENCE_DAILY = """
presence_daily AS (SELECT DISTINCT phone, day, x, y, slot FROM sg_tag WHERE reason_daily IS NULL)"""


def dwell_in(name: str, slots: str) -> str:
    return f"""
{name} AS (SELECT phone, x, y, count(*) AS n FROM presence_daily
           WHERE {slots} GROUP BY phone, x, y)"""


def dominant(name: str, source: str) -> str:
    """Busiest grid per phone with an adjacent runner-up folded in."""
    return f"""
{name}_r AS (
  SELECT phone, x, y, n,
         row_number() OVER (PARTITION BY phone ORDER BY n DESC, x ASC, y ASC) AS rk
  FROM {source} WHERE n > 0),
{name} AS (
  SELECT a.phone, a.x, a.y,
         CASE WHEN b.phone IS NOT NULL AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
              THEN a.n + b.n ELSE a.n END AS n
  FROM {name}_r a LEFT JOIN {name}_r b ON a.phone = b.phone AND b.rk = 2
  WHERE a.rk = 1)"""


NIGHT = "(slot BETWEEN 0 AND 13 OR slot BETWEEN 42 AND 47)"
OFFICE = "(slot BETWEEN 18 AND 35)"

# Dwell archive lines in both layouts with their first failing check.
DWELL = f"""
dw_f AS (SELECT file, pos, line, {tab_split()} AS f FROM dwell_archive),
dw_s AS (
  SELECT *, len(f) AS width, string_split(f[1], '_') AS k FROM dw_f),
dw_p AS (
  SELECT *,
    CASE WHEN width = 4 THEN f[1] WHEN width = 2 AND len(k) = 3 THEN k[1] END AS phone,
    CASE WHEN width = 4 THEN f[2] WHEN width = 2 AND len(k) = 3 THEN k[2] END AS xt,
    CASE WHEN width = 4 THEN f[3] WHEN width = 2 AND len(k) = 3 THEN k[3] END AS yt,
    CASE WHEN width = 4 THEN f[4] WHEN width = 2 AND len(k) = 3 THEN f[2] END AS nt
  FROM dw_s),
dw AS (
  SELECT phone, {strict_int('xt')} AS x, {strict_int('yt')} AS y, {strict_bigint('nt', plus=True)} AS n,
         (width = 4 OR (width = 2 AND len(k) = 3)) AS shape_ok
  FROM dw_p),
dw_tag AS (
  SELECT *, CASE WHEN NOT shape_ok THEN 'COL_COUNT_ERROR'
                 WHEN x IS NULL OR y IS NULL OR n IS NULL THEN 'NUMBER_FORMAT_ERROR' END AS reason
  FROM dw)"""

# Region dictionary: lines with at least four fields, the later line winning.
REGIONS = f"""
rg_f AS (SELECT lineno, {tab_split()} AS f FROM prefix_region),
rg_lines AS (SELECT f[4] AS prefix, f[2] AS region, lineno FROM rg_f WHERE len(f) >= 4),
regions AS (SELECT prefix, arg_max(region, lineno) AS region, max(lineno) AS lineno
            FROM rg_lines GROUP BY prefix)"""


def usage_lines(table: str, alias: str) -> str:
    return f"""
{alias}_f AS (SELECT {tab_split()} AS f FROM {table}),
{alias}_p AS (
  SELECT len(f) AS width, f[1] AS phone, f[3] AS category,
         {strict_bigint('f[4]')} AS times, {strict_bigint('f[5]')} AS flows,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{8}}') THEN try_strptime(f[2], '%Y%m%d')::DATE END AS day,
         list_slice(f, 6, len(f)) AS attrs
  FROM {alias}_f),
{alias} AS (
  SELECT *, '{table}' AS source,
         CASE WHEN width < 5 THEN 'COL_COUNT_ERROR'
              WHEN times IS NULL OR flows IS NULL THEN 'NUMBER_FORMAT_ERROR'
              WHEN day IS NULL THEN 'DATE_FORMAT_ERROR' END AS reason
  FROM {alias}_p)"""


USAGE = usage_lines("usage_history", "uh") + "," + usage_lines("usage_delta", "ud") + """,
usage_ok AS (
  SELECT phone, day, category, times, flows, attrs FROM uh WHERE reason IS NULL
  UNION ALL
  SELECT phone, day, category, times, flows, attrs FROM ud WHERE reason IS NULL),
merged AS (
  SELECT phone, max(struct_pack(d := day, a := attrs)).d AS day, category,
         CAST(sum(times) AS BIGINT) AS times, CAST(sum(flows) AS BIGINT) AS flows,
         max(struct_pack(d := day, a := attrs)).a AS attrs
  FROM usage_ok GROUP BY phone, category)"""

AS_OF = "DATE '2024-03-18'"

PROFILE = """
profile AS (
  SELECT m.phone, m.day, m.category, m.times, m.flows,
         CAST(date_diff('day', m.day, """ + AS_OF + """) AS INTEGER) AS idle_days, m.attrs,
         coalesce(r.region, '未知') AS region
  FROM merged m LEFT JOIN regions r
    ON length(m.phone) >= 7 AND length(r.prefix) = 7 AND substr(m.phone, 1, 7) = r.prefix)"""

# Labelled traffic in the generic-sum layout.
LABELS = f"""
lb_f AS (SELECT {tab_split()} AS f FROM internet_label),
lb AS (
  SELECT len(f) AS width, f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4, f[6] AS c5,
         {strict_bigint('f[7]')} AS c6, {strict_bigint('f[8]')} AS c7, f[9] AS c8, f[10] AS c9
  FROM lb_f),
lb_tag AS (
  SELECT *, CASE WHEN width <> 10 THEN 'FIELDS_COUNT_ERROR'
                 WHEN c6 IS NULL OR c7 IS NULL THEN 'NUMBER_FORMAT_ERROR' END AS reason
  FROM lb)"""

# Location updates of the day range with their first failing check.
ONLINE = f"""
on_f AS (SELECT {dir_day()} AS day, {pipe_split()} AS f FROM online_log),
on_tag AS (
  SELECT day, f[3] AS phone,
         CASE WHEN len(f) <> 5 THEN 'LOC_FILE_ERROR'
              WHEN length(f[3]) <> 11 THEN 'TEL_LEN_ERROR' END AS reason
  FROM on_f WHERE day BETWEEN DATE '2024-03-04' AND DATE '2024-03-17')"""


def with_(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"
