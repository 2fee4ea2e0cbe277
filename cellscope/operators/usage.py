"""Usage roll-ups: daily usage records merged into per-subscriber profiles.

A usage line is ``phone, day (yyyyMMdd), category, times, flows, attrs...``.
Merging is additive: the totals of history and delta are summed, the latest
day wins, and the attributes come from the row with the latest day (ties
going to the greatest attribute list), so the result can serve as the next
run's history.  The group-by on (phone, category) pre-aggregates map-side,
so repeated keys and busy subscribers shrink before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.fields import TAB, field_of, java_width, split_all, strict_date, strict_int
from cellscope.operators.relational import union_inputs
from cellscope.sources.dictionaries import UNKNOWN_REGION

# Reasons a usage line is rejected, in the order the checks run.
USAGE_REASONS = ("COL_COUNT_ERROR", "NUMBER_FORMAT_ERROR", "DATE_FORMAT_ERROR")
USAGE_MIN_WIDTH = 5
USAGE_COLUMNS = ["phone", "day", "category", "times", "flows", "attrs"]
PREFIX_LENGTH = 7


def parse_usage(lines: DataFrame, source: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Type usage lines and tag each with its first failing check.

    Times and flows are 64-bit integers of an optional ``-`` and ASCII
    digits; the day is a real calendar date written as ``yyyyMMdd``; the
    attributes are fields 5 onward (an empty array when there are none).
    ``keep`` names input columns carried through unchanged.
    """
    line = "line"
    df = lines.select(*keep, "line", java_width(line, TAB).alias("width"))
    df = df.select(
        *keep, "width",
        field_of(line, TAB, 0).alias("phone"),
        strict_date(field_of(line, TAB, 1), "yyyyMMdd").alias("day"),
        field_of(line, TAB, 2).alias("category"),
        strict_int(field_of(line, TAB, 3), bits=64, plus_sign=False).alias("times"),
        strict_int(field_of(line, TAB, 4), bits=64, plus_sign=False).alias("flows"),
        F.expr(f"CASE WHEN width > {USAGE_MIN_WIDTH} THEN slice(split(line, '\\t', -1), "
               f"{USAGE_MIN_WIDTH + 1}, width - {USAGE_MIN_WIDTH}) "
               f"WHEN width = {USAGE_MIN_WIDTH} THEN CAST(array() AS ARRAY<STRING>) END").alias("attrs"))
    reason = F.expr(f"CASE WHEN width < {USAGE_MIN_WIDTH} THEN '{USAGE_REASONS[0]}' "
                    f"WHEN times IS NULL OR flows IS NULL THEN '{USAGE_REASONS[1]}' "
                    f"WHEN day IS NULL THEN '{USAGE_REASONS[2]}' END")
    df = df.withColumn("reason", reason)
    if source is not None:
        df = df.withColumn("source", F.lit(source))
    return df


def accepted_usage(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*USAGE_COLUMNS)


def merge_usage(*usage: DataFrame) -> DataFrame:
    """One row per (phone, category) over typed usage tables.

    ``times`` and ``flows`` are summed (negative values and repeats
    included); ``day`` is the latest day; ``attrs`` come from the row with
    the latest day, ties going to the greatest list (element by element, a
    proper prefix smaller).
    """
    rows = union_inputs(*[u.select(*USAGE_COLUMNS) for u in usage])
    agg = rows.groupBy("phone", "category").agg(
        F.sum("times").alias("times"), F.sum("flows").alias("flows"),
        F.max(F.struct("day", "attrs")).alias("last"))
    return agg.select("phone", F.col("last.day").alias("day"), "category", "times", "flows",
                      F.col("last.attrs").alias("attrs"))


def with_idle_days(df: DataFrame, as_of: dt.date | str | None = None, day_col: str = "day") -> DataFrame:
    """Add ``idle_days``: calendar days from ``day_col`` to ``as_of`` (default today)."""
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return df.withColumn("idle_days", F.datediff(ref, F.col(day_col)))


def phone_prefix(phone: str = "phone") -> F.Column:
    """First seven characters of the number, null when it is shorter."""
    return F.when(F.length(phone) >= PREFIX_LENGTH, F.substring(phone, 1, PREFIX_LENGTH))


def attach_region(df: DataFrame, regions: DataFrame, default: str = UNKNOWN_REGION) -> DataFrame:
    """Add the home ``region`` of each phone's seven-digit prefix, else ``default``.

    A prefix of another length can never match.
    """
    dim = regions.filter(F.length("prefix") == PREFIX_LENGTH).select(
        F.col("prefix").alias("__prefix"), F.col("region").alias("__region"))
    joined = df.withColumn("__p", phone_prefix("phone")).join(
        dim, F.col("__p") == F.col("__prefix"), "left")
    return (joined.withColumn("region", F.coalesce(F.col("__region"), F.lit(default)))
            .drop("__p", "__prefix", "__region"))


def usage_profile(merged: DataFrame, regions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Merged usage with ``idle_days`` and ``region`` (joined after aggregation)."""
    df = attach_region(with_idle_days(merged, as_of), regions)
    return df.select("phone", "day", "category", "times", "flows", "idle_days", "attrs", "region")


def dormant_subscribers(merged: DataFrame, as_of: dt.date | str, min_idle_days: int = 7) -> DataFrame:
    """Phones whose latest use in any category is at least ``min_idle_days`` old."""
    per_phone = merged.groupBy("phone").agg(F.max("day").alias("last_day"),
                                            F.count("*").alias("categories"))
    df = with_idle_days(per_phone, as_of, "last_day")
    return (df.filter(F.col("idle_days") >= min_idle_days)
            .select("phone", "last_day", "idle_days", "categories"))


def category_totals(merged: DataFrame) -> DataFrame:
    """Subscribers, use count and traffic per category."""
    return merged.groupBy("category").agg(F.count("*").alias("subscribers"),
                                          F.sum("times").alias("times"),
                                          F.sum("flows").alias("flows"))


def region_summary(profile: DataFrame) -> DataFrame:
    """Usage per region and category with the mean days since last use."""
    return profile.groupBy("region", "category").agg(
        F.count("*").alias("subscribers"), F.sum("times").alias("times"),
        F.sum("flows").alias("flows"), F.avg("idle_days").alias("mean_idle_days"))


def idle_days_histogram(merged: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Number of (phone, category) rows per ``idle_days`` value."""
    return (with_idle_days(merged, as_of).groupBy("idle_days")
            .agg(F.count("*").alias("pairs")))


def unknown_prefixes(merged: DataFrame, regions: DataFrame) -> DataFrame:
    """Prefixes of active numbers that the region dictionary does not know.

    Phones are reduced to distinct numbers before the dictionary lookup.
    """
    phones = merged.select("phone").distinct()
    dim = regions.filter(F.length("prefix") == PREFIX_LENGTH).select(F.col("prefix").alias("known"))
    keyed = phones.select(F.coalesce(phone_prefix("phone"), F.col("phone")).alias("prefix"),
                          phone_prefix("phone").alias("match_key"))
    missing = keyed.join(dim,
                         on=F.col("match_key") == F.col("known"), how="left_anti")
    return missing.groupBy("prefix").agg(F.count("*").alias("subscribers"))


def top_by_category(merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most traffic per category (ties by phone)."""
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy(F.desc("flows"), F.asc("phone"))
    ranked = merged.select("category", "phone", "flows").withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int").alias("rank"), "phone", "flows")


def usage_reject_report(parsed: Sequence[DataFrame]) -> DataFrame:
    """Rejected usage lines per source table and reason."""
    rows = None
    for p in parsed:
        r = p.filter(F.col("reason").isNotNull()).select("source", "reason")
        rows = r if rows is None else rows.unionByName(r)
    return rows.groupBy("source", "reason").agg(F.count("*").alias("n"))
