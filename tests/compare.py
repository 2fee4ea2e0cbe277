"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["signal_log", "online_log", "usage_delta", "usage_history", "internet_label",
          "dwell_archive", "station_grid", "prefix_region", "station_wide", "station_list"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the line tables of ``root`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    """Empty when equal, else a short description of the differences."""
    if spark_rows == sql_rows:
        return ""
    only_spark = list((spark_rows - sql_rows).items())[:limit]
    only_sql = list((sql_rows - spark_rows).items())[:limit]
    return (f"spark {sum(spark_rows.values())} rows, sql {sum(sql_rows.values())} rows; "
            f"only in spark: {only_spark}; only in sql: {only_sql}")
