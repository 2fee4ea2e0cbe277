"""Station exports: coordinates as CSV pairs and stations as JSON objects.

Both are row-wise projections of the station files: no shuffle, one output
line per qualifying input line, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.fields import TAB, field, field_of, java_width
from cellscope.sources.dictionaries import station_dictionary

STATION_WIDE_WIDTH = 23
STATION_LIST_WIDTH = 9


def _fields(lines: DataFrame, expected: int, upto: int) -> DataFrame:
    """Lines of exactly ``expected`` fields, with fields ``0..upto`` as array ``f``."""
    line = "line"
    df = lines.select(java_width(line, TAB).alias("width"),
                      F.array(*[field_of(line, TAB, i) for i in range(upto + 1)]).alias("f"))
    return df.filter(F.col("width") == expected)


def station_coordinates(station_wide: DataFrame) -> DataFrame:
    """``lon, lat`` (fields 8 and 7, exact text) of every 23-field register line."""
    return _fields(station_wide, STATION_WIDE_WIDTH, 8).select(
        field("f", 8).alias("lon"), field("f", 7).alias("lat"))


def station_geo_json(station_list: DataFrame) -> DataFrame:
    """``{"name":"lac-ci","geoCoord":["lon","lat"]}`` for every 9-field list line.

    ``to_json`` writes keys in struct order with no spaces, escapes quotes,
    backslashes and control characters, and leaves ``<``, ``>``, ``&`` and
    non-ASCII text as it is.
    """
    obj = F.struct(F.concat(field("f", 2), F.lit("-"), field("f", 3)).alias("name"),
                   F.array(field("f", 5), field("f", 6)).alias("geoCoord"))
    return _fields(station_list, STATION_LIST_WIDTH, 6).select(F.to_json(obj).alias("json"))


def station_geo_json_legacy(station_list: DataFrame) -> DataFrame:
    """The JSON objects each followed by a comma (the old export format)."""
    return station_geo_json(station_list).select(F.concat("json", F.lit(",")).alias("line"))


def station_dictionary_gaps(station_grid: DataFrame, station_wide: DataFrame,
                            station_list: DataFrame) -> DataFrame:
    """Stations (lac, ci) present in some of the three station files but not all."""
    grid = station_dictionary(station_grid).select("lac", "ci", F.lit(1).alias("src"))
    wide = _fields(station_wide, STATION_WIDE_WIDTH, 8).select(
        field("f", 2).alias("lac"), field("f", 3).alias("ci"), F.lit(2).alias("src"))
    lst = _fields(station_list, STATION_LIST_WIDTH, 6).select(
        field("f", 2).alias("lac"), field("f", 3).alias("ci"), F.lit(4).alias("src"))
    found = grid.unionByName(wide).unionByName(lst).groupBy("lac", "ci").agg(
        F.bit_or("src").alias("mask"))
    return found.filter(F.col("mask") != 7).select(
        "lac", "ci",
        (F.col("mask").bitwiseAND(1) != 0).alias("in_grid"),
        (F.col("mask").bitwiseAND(2) != 0).alias("in_wide"),
        (F.col("mask").bitwiseAND(4) != 0).alias("in_list"))
