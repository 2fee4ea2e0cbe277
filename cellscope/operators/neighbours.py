"""Nearest stations on the globe.

Stations are placed in cubic cells by their position in space, which has no
seam at the 180th meridian or the poles.  A search looks at a station's own
and the 26 surrounding cells; stations that have too few neighbours within
reach are searched again with larger cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.fields import TAB, field_of, java_width
from cellscope.operators.stations import STATION_WIDE_WIDTH
from cellscope.session import checkpoint_root
from cellscope.sources.dictionaries import resolve_lookup

EARTH_RADIUS = 6371000
REGISTER_REASONS = ("COL_COUNT_ERROR", "COORDINATE_ERROR")

# Edge of the first search's cells in metres, and the factor to the next.
FIRST_CELL = 1000
GROWTH = 4


def _degrees(text: str, limit: int) -> Column:
    """A plain decimal number within ``limit`` of zero, spaces around it ignored, else null."""
    plain = F.regexp_extract(text, r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\z", 1).try_cast("double")
    return F.when(F.abs(plain) <= limit, plain)


def register_lines(station_wide: DataFrame) -> DataFrame:
    """Station register lines with their coordinates in degrees and the first failing check."""
    fields = {"lac": 2, "ci": 3, "lat": 7, "lon": 8}
    texts = station_wide.select("lineno", java_width("line", TAB).alias("width"),
                                *[field_of("line", TAB, i).alias(name) for name, i in fields.items()])
    placed = texts.select("lineno", "width", "lac", "ci", _degrees("lat", 90).alias("lat"), _degrees("lon", 180).alias("lon"))
    return placed.withColumn("reason", F.when(F.col("width") != STATION_WIDE_WIDTH, REGISTER_REASONS[0])
                             .when(F.col("lat").isNull() | F.col("lon").isNull(), REGISTER_REASONS[1]))


def register_positions(lines: DataFrame) -> DataFrame:
    """``lac, ci, lat, lon`` of each station's last usable register line."""
    usable = lines.filter("reason IS NULL").withColumn("key", F.struct("lac", "ci"))
    return resolve_lookup(usable, "key", ["lat", "lon"]).select("key.*", "lat", "lon")


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in whole metres (haversine formula)."""
    rise, turn = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lon2) - F.col(lon1))
    part = F.pow(F.sin(rise / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(turn / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))).cast("bigint")


def _cells(stations: DataFrame, lat: str, lon: str, size: int) -> DataFrame:
    """Add the cubic cell of ``size`` metres (``i, j, k``) that each position lies in."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = {"i": F.cos(lat) * F.cos(lon), "j": F.cos(lat) * F.sin(lon), "k": F.sin(lat)}
    return stations.withColumns({name: F.floor(axis * EARTH_RADIUS / size) for name, axis in axes.items()})


def nearest_stations(stations: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other stations of each, ranked by distance, then lac and ci.

    ``stations`` has one row per ``lac, ci`` with ``lat, lon``.  All stations
    within the edge of a cell lie in the cells searched, so a station is done
    once its last neighbour is nearer than that; after a few rounds the cells
    hold the whole globe.
    """
    checkpoint_root(stations.sparkSession)
    searched = stations = stations.checkpoint()
    near = stations.select(*[F.col(c).alias(f"near_{c}") for c in ("lac", "ci")], F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    order = Window.partitionBy("lac", "ci").orderBy("distance_m", "near_lac", "near_ci")
    size, found = FIRST_CELL, []
    while True:
        around = _cells(searched, "lat", "lon", size)
        for axis in "ijk":
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        pairs = (around.join(_cells(near, "lat2", "lon2", size), ["i", "j", "k"])
                 .filter("lac <> near_lac OR ci <> near_ci")
                 .select("lac", "ci", "near_lac", "near_ci", _distance("lat", "lon", "lat2", "lon2").alias("distance_m")))
        ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        if size < 2 * EARTH_RADIUS:  # else the cells searched hold all stations
            # One metre less than the cell's edge, because distances are rounded.
            station = Window.partitionBy("lac", "ci")
            ranked = ranked.withColumn("complete", (F.count("*").over(station) == count)
                                       & (F.max("distance_m").over(station) < size - 1)).filter("complete")
        found.append(ranked.select("lac", "ci", "rank", "near_lac", "near_ci", "distance_m").checkpoint())
        searched = searched.join(found[-1].select("lac", "ci").distinct(), ["lac", "ci"], "left_anti")
        if size >= 2 * EARTH_RADIUS or searched.isEmpty():
            break
        size *= GROWTH
    return reduce(DataFrame.unionByName, found)
