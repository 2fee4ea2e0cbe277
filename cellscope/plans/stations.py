"""Station dictionary and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.operators import stations as st
from cellscope.sources import dictionaries as dicts
from cellscope.sources.tables import LineTables


def station_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per station, the later dictionary line winning."""
    return dicts.station_dictionary(LineTables(spark, root).station_grid).select(
        "lac", "ci", "x", "y", "lineno")


def station_dictionary_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unusable station dictionary lines with their reason."""
    return dicts.station_dictionary_rejects(LineTables(spark, root).station_grid)


def station_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stations listed with different grids, and the grid that wins."""
    return dicts.station_key_conflicts(LineTables(spark, root).station_grid)


def region_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One row per number prefix, the later line winning."""
    return dicts.region_dictionary(LineTables(spark, root).prefix_region)


def region_dictionary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes listed with more than one region, and the region that wins."""
    return dicts.region_dictionary_conflicts(LineTables(spark, root).prefix_region)


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude of every 23-field station register line."""
    return st.station_coordinates(LineTables(spark, root).station_wide)


def station_geo_json(spark: SparkSession, root: str) -> DataFrame:
    """Every 9-field station list line as a JSON object."""
    return st.station_geo_json(LineTables(spark, root).station_list)


def station_geo_json_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The station JSON objects in the old comma-terminated format."""
    return st.station_geo_json_legacy(LineTables(spark, root).station_list)


def station_dictionary_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stations missing from at least one of the three station files."""
    t = LineTables(spark, root)
    return st.station_dictionary_gaps(t.station_grid, t.station_wide, t.station_list)
