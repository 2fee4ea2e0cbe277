"""Data-quality profiles of raw line tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.fields import java_width


def width_profile(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per (table_name, width) over several line tables.

    ``tables`` maps a name to ``(lines, separator regex)``.  Each table is
    counted on its own (with a map-side partial count) and the small results
    are unioned.
    """
    out = None
    for name, (lines, sep) in tables.items():
        counts = (lines.select(java_width("line", sep).alias("width"))
                  .groupBy("width").agg(F.count("*").alias("n"))
                  .select(F.lit(name).alias("table_name"), "width", "n"))
        out = counts if out is None else out.unionByName(counts)
    return out


def duplicate_lines(lines: DataFrame, min_copies: int = 2) -> DataFrame:
    """Line texts held by at least ``min_copies`` rows, with their number of copies.

    Copies are counted before the shuffle, so a line that repeats within a
    task moves once.
    """
    return lines.groupBy("line").agg(F.count("*").alias("copies")).filter(F.col("copies") >= min_copies)
