"""Mobility analytics on top of presence and anchors.

All of these are aggregations over presence rows (already one row per
subscriber, day, grid and slot) or over anchors (one row per subscriber), so
their inputs are reduced before any of them shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.location import NIGHT_RANGES, in_ranges
from cellscope.operators.usage import UNKNOWN_REGION, attach_region


def grid_slot_density(presence: DataFrame) -> DataFrame:
    """Distinct subscribers per (x, y, slot) from date-free presence rows."""
    return presence.groupBy("x", "y", "slot").agg(F.count("*").alias("subscribers"))


def station_slot_load(accepted_signals: DataFrame) -> DataFrame:
    """Accepted signalling lines per station (lac, ci) and slot."""
    return accepted_signals.groupBy("lac", "ci", "slot").agg(F.count("*").alias("n"))


def grid_transitions(presence_daily: DataFrame) -> DataFrame:
    """Moves between different grids in consecutive slots of the same day.

    A phone's half hours in a grid become the bits of one number per day, so
    two grids of a phone and day are compared once, however many half hours
    they share: the bits of the first, moved on by one, that the second has
    too are its moves.  A phone seen everywhere all day thus costs at most the
    square of the number of grids a day, not that in every half hour.
    """
    seen = presence_daily.groupBy("phone", "day", "x", "y").agg(F.expr("bit_or(shiftleft(1L, slot))").alias("slots"))
    a = seen.select("phone", "day", F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.shiftleft("slots", 1).alias("next_slots"))
    b = seen.select("phone", "day", F.col("x").alias("to_x"), F.col("y").alias("to_y"), "slots")
    moves = a.join(b, on=["phone", "day"], how="inner").filter(
        "(from_x <> to_x OR from_y <> to_y) AND (next_slots & slots) <> 0")
    return moves.groupBy("from_x", "from_y", "to_x", "to_y").agg(F.sum(F.expr("bit_count(next_slots & slots)")).alias("n"))


def anchor_stability(presence_daily: DataFrame, anchors: DataFrame,
                     ranges: Sequence[tuple[int, int]] = NIGHT_RANGES) -> DataFrame:
    """Days seen at the anchor grid against days seen anywhere, within ``ranges``."""
    nights = (presence_daily.filter(in_ranges(F.col("slot"), ranges))
              .select("phone", "day", "x", "y").distinct())
    a = anchors.select("phone", F.col("x").alias("ax"), F.col("y").alias("ay"))
    joined = nights.join(a, on="phone", how="inner")
    at_anchor = ((F.col("x") == F.col("ax")) & (F.col("y") == F.col("ay"))).cast("int")
    per_day = joined.groupBy("phone", "ax", "ay", "day").agg(F.max(at_anchor).alias("hit"))
    return per_day.groupBy("phone", F.col("ax").alias("x"), F.col("ay").alias("y")).agg(
        F.sum("hit").cast("bigint").alias("anchor_days"),
        F.count("*").alias("night_days"))


def anchor_flows(anchors: DataFrame) -> DataFrame:
    """Subscribers per pair of home grid and work grid, from ``anchor_grids`` named home and work."""
    return (anchors.filter("home IS NOT NULL AND work IS NOT NULL")
            .groupBy(F.col("home.x").alias("home_x"), F.col("home.y").alias("home_y"),
                     F.col("work.x").alias("work_x"), F.col("work.y").alias("work_y"))
            .agg(F.count("*").alias("subscribers")))


def population_by_grid(anchors: DataFrame) -> DataFrame:
    """Subscribers whose anchor is each grid."""
    return anchors.groupBy("x", "y").agg(F.count("*").alias("subscribers"))


def region_flows(home: DataFrame, work: DataFrame, regions: DataFrame) -> DataFrame:
    """Subscribers per ``home_region, work_region`` of their anchor grids.

    A grid belongs to the region of most numbers that live in it, ties going
    to the first region by name; a grid without such a number is unknown.
    """
    living = (attach_region(home, regions, default=None).filter("region IS NOT NULL")
              .groupBy("x", "y", "region").agg(F.count("*").alias("n")))
    # min_by over (-n, region): the largest count, then the first name.
    of_grid = living.groupBy("x", "y").agg(F.min_by("region", F.struct(-F.col("n"), "region")).alias("region"))

    def named(anchors: DataFrame, name: str) -> DataFrame:
        return (anchors.join(of_grid, ["x", "y"], "left")
                .select("phone", F.coalesce("region", F.lit(UNKNOWN_REGION)).alias(name)))

    return (named(home, "home_region").join(named(work, "work_region"), "phone")
            .groupBy("home_region", "work_region").agg(F.count("*").alias("subscribers")))
