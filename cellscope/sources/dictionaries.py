"""Dictionary files: station to grid, and number prefix to home region.

Dictionaries are single text files where a later line overrides an earlier
one for the same key.  Resolution keeps, per key, the usable line with the
highest line number; it is a ``groupBy`` with ``max_by``, so no line order
has to survive a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.fields import TAB, field_of, java_width, split_first, strict_int

# Reasons a station dictionary line cannot be used, in the order checked.
STATION_REASONS = ("COL_COUNT_ERROR", "KEY_FORMAT_ERROR", "GRID_FORMAT_ERROR")

# Region given to numbers whose prefix the dictionary does not know ("unknown").
UNKNOWN_REGION = "未知"


def station_lines(station_grid: DataFrame) -> DataFrame:
    """Every station dictionary line with its key, grid and rejection reason.

    A usable line has at least two tab-separated fields, a key ``f0``
    containing ``_`` and a grid ``f1`` of the form ``x_y`` with two 32-bit
    integers; further fields are ignored.  ``reason`` is null when usable.
    """
    line = "line"
    df = station_grid.select("lineno", "line", java_width(line, TAB).alias("width"),
                             field_of(line, TAB, 0).alias("key"), field_of(line, TAB, 1).alias("g1"))
    grid = F.regexp_extract(F.col("g1"), r"^([+-]?[0-9]+)_([+-]?[0-9]+)\z", 0)
    df = df.select("lineno", "line", "width", "key", grid.alias("g"))
    df = df.select("lineno", "line", "width", "key",
                   strict_int(F.substring_index("g", "_", 1)).alias("x"),
                   strict_int(F.substring_index("g", "_", -1)).alias("y"))
    reason = (F.when(F.col("width") < 2, STATION_REASONS[0])
              .when(~F.col("key").contains("_"), STATION_REASONS[1])
              .when(F.col("x").isNull() | F.col("y").isNull(), STATION_REASONS[2]))
    return df.withColumn("reason", reason)


def station_dictionary(station_grid: DataFrame) -> DataFrame:
    """One row per station key: ``key, lac, ci, x, y, lineno`` of the winning line."""
    usable = station_lines(station_grid).filter(F.col("reason").isNull())
    best = F.max_by(F.struct("x", "y", "lineno"), F.col("lineno"))
    resolved = usable.groupBy("key").agg(best.alias("w"))
    lac, ci = split_first(F.col("key"), "_")
    return resolved.select("key", lac.alias("lac"), ci.alias("ci"),
                           F.col("w.x").alias("x"), F.col("w.y").alias("y"),
                           F.col("w.lineno").alias("lineno"))


def station_dictionary_rejects(station_grid: DataFrame) -> DataFrame:
    """Unusable dictionary lines: ``lineno, line, reason``."""
    return (station_lines(station_grid).filter(F.col("reason").isNotNull())
            .select("lineno", "line", "reason"))


def station_key_conflicts(station_grid: DataFrame) -> DataFrame:
    """Keys whose usable lines name at least two different grids, and the winner."""
    usable = station_lines(station_grid).filter(F.col("reason").isNull())
    agg = usable.groupBy("key").agg(
        F.count("*").alias("lines"),
        F.count_distinct("x", "y").alias("grids"),
        F.max_by(F.struct("x", "y"), F.col("lineno")).alias("w"))
    lac, ci = split_first(F.col("key"), "_")
    return (agg.filter(F.col("grids") >= 2)
            .select(lac.alias("lac"), ci.alias("ci"), "lines", "grids",
                    F.col("w.x").alias("final_x"), F.col("w.y").alias("final_y")))


def lookup_lines(lines: DataFrame, sep: str, fields: dict[str, int], min_width: int) -> DataFrame:
    """Dictionary lines of at least ``min_width`` fields, with the named fields and ``lineno``."""
    line = "line"
    df = lines.select("lineno", "line", java_width(line, sep).alias("width"))
    return (df.filter(F.col("width") >= min_width)
            .select(*[field_of(line, sep, i).alias(name) for name, i in fields.items()], "lineno"))


def resolve_lookup(lines: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key`` with the ``values`` and ``lineno`` of its last line.

    A ``groupBy`` with ``max_by(lineno)``: no line order has to survive a
    shuffle, and the map side keeps one candidate per key.
    """
    best = F.max_by(F.struct(*values, "lineno"), F.col("lineno"))
    return (lines.groupBy(key).agg(best.alias("w"))
            .select(key, *[F.col(f"w.{v}").alias(v) for v in values], F.col("w.lineno").alias("lineno")))


def read_lookup(lines: DataFrame, sep: str, key_field: int, value_fields: dict[str, int],
                min_width: int, key: str = "key") -> DataFrame:
    """Resolve a delimited dictionary file: the last line wins for a repeated key."""
    usable = lookup_lines(lines, sep, {key: key_field, **value_fields}, min_width)
    return resolve_lookup(usable, key, list(value_fields))


def region_lines(prefix_region: DataFrame) -> DataFrame:
    """Region dictionary lines with at least four fields: ``prefix, region, lineno``."""
    return lookup_lines(prefix_region, TAB, {"prefix": 3, "region": 1}, 4)


def region_dictionary(prefix_region: DataFrame) -> DataFrame:
    """One row per prefix with the region of its highest-numbered line."""
    return resolve_lookup(region_lines(prefix_region), "prefix", ["region"])


def region_dictionary_skipped(prefix_region: DataFrame) -> DataFrame:
    """Region dictionary lines skipped for having fewer than four fields."""
    return (prefix_region.select("lineno", "line", java_width("line", TAB).alias("width"))
            .filter(F.col("width") < 4))


def region_dictionary_conflicts(prefix_region: DataFrame) -> DataFrame:
    """Prefixes listed with at least two different regions, and the winner."""
    agg = region_lines(prefix_region).groupBy("prefix").agg(
        F.count_distinct("region").alias("regions"),
        F.max_by(F.col("region"), F.col("lineno")).alias("final_region"))
    return agg.filter(F.col("regions") >= 2)
