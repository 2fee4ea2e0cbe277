"""DuckDB reference SQL for the raw-feed quality queries."""

from cellscope.plans.location_sql import DUPLICATE_SIGNAL_LINES_SQL
from cellscope.plans.sql_parts import pipe_split, tab_split

_TABLES = [("signal_log", "pipe"), ("online_log", "pipe"), ("usage_delta", "tab"),
           ("usage_history", "tab"), ("internet_label", "tab"), ("dwell_archive", "tab"),
           ("station_grid", "tab"), ("prefix_region", "tab"), ("station_wide", "tab"),
           ("station_list", "tab")]

WIDTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(len({pipe_split() if sep == 'pipe' else tab_split()}) AS INTEGER)"
    f" AS width, count(*) AS n FROM {name} GROUP BY 2" for name, sep in _TABLES)

__all__ = ["DUPLICATE_SIGNAL_LINES_SQL", "WIDTH_PROFILE_SQL"]
