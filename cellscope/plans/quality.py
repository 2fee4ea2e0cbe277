"""Raw-feed quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.operators import quality
from cellscope.sources.tables import SEPARATORS, LineTables


def width_profile(spark: SparkSession, root: str) -> DataFrame:
    """Field-count profile of every raw table."""
    t = LineTables(spark, root)
    return quality.width_profile({name: (getattr(t, name), sep) for name, sep in SEPARATORS.items()})


def duplicate_signal_lines(spark: SparkSession, root: str) -> DataFrame:
    """Signalling line texts that occur more than once, with their copies."""
    return quality.duplicate_lines(LineTables(spark, root).signal_log)
