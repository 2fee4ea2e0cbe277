"""Generic building blocks over delimited records and typed tables.

These are the reusable steps the jobs are made of, usable on their own over
any log: keep records of a width, pick and type fields, check phone numbers,
bucket times into half hours, look up grids, count, sum, carry columns of one
row per group, and union inputs.  All are single DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.fields import (field_of, is_ascii_digits, java_width, join_key,
                                        split_all, strict_int)
from cellscope.functions.timeparts import time_slot


def with_fields(lines: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Add ``width`` (Java split semantics) and ``fields`` (the split array)."""
    line = line_col
    return lines.withColumn("width", java_width(line, sep)).withColumn(
        "fields", F.slice(split_all(line, sep), 1, F.col("width")))


def filter_field_count(df: DataFrame, exactly: int | None = None,
                       at_least: int | None = None) -> DataFrame:
    """Keep records whose ``width`` is exactly ``exactly`` or at least ``at_least``."""
    if (exactly is None) == (at_least is None):
        raise ValueError("give exactly one of exactly= or at_least=")
    cond = F.col("width") == exactly if exactly is not None else F.col("width") >= at_least
    return df.filter(cond)


def project_fields(lines: DataFrame, sep: str, schema: Mapping[str, tuple[int, str]],
                   tail_from: int | None = None, tail_name: str = "tail",
                   line_col: str = "line") -> DataFrame:
    """Pick, rename and type fields by 0-based position.

    ``schema`` maps an output name to ``(position, type)`` where type is
    ``string``, ``int`` or ``bigint``; integers must be an optional sign and
    ASCII digits, anything else becomes null.  ``tail_from`` packs the fields
    from that position on into an array column.
    """
    line = line_col
    cols = []
    for name, (pos, kind) in schema.items():
        text = field_of(line, sep, pos)
        if kind == "string":
            cols.append(F.when(java_width(line, sep) > pos, text).alias(name))
        elif kind in ("int", "bigint"):
            cols.append(F.when(java_width(line, sep) > pos,
                               strict_int(text, 64 if kind == "bigint" else 32)).alias(name))
        else:
            raise ValueError(f"unsupported type {kind}")
    if tail_from is not None:
        width = java_width(line, sep)
        cols.append(F.when(width >= tail_from,
                           F.slice(split_all(line, sep), tail_from + 1, width - tail_from))
                    .otherwise(F.array().cast("array<string>")).alias(tail_name))
    return lines.select("*", *cols)


def filter_valid_phone(df: DataFrame, col: str = "phone", length: int = 11,
                       numeric: bool = True) -> DataFrame:
    """Keep rows whose phone has ``length`` characters (and only ASCII digits)."""
    cond = F.length(col) == length
    if numeric:
        cond = cond & is_ascii_digits(col, length)
    return df.filter(cond)


def with_time_slot(df: DataFrame, col: str = "event_time", slot_col: str = "slot") -> DataFrame:
    """Add the half hour of the day read from raw event-time text (null if unreadable)."""
    return df.withColumn(slot_col, time_slot(col))


def attach_grid(df: DataFrame, stations: DataFrame, lac: str = "lac", ci: str = "ci",
                how: str = "inner") -> DataFrame:
    """Add ``x, y`` of the station ``lac_ci`` from a resolved station dictionary."""
    dim = stations.select(F.col("key").alias("__key"), "x", "y")
    keyed = df.withColumn("__key", join_key(lac, ci))
    return keyed.join(dim, on="__key", how=how).drop("__key")


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``keys`` (a map-side pre-aggregated DISTINCT)."""
    return df.select(*keys).distinct()


def count_rows(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """COUNT(*) per key."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """SUM of each measure per key (64-bit; overflow fails under ANSI mode)."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def latest_day(df: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """MAX of the date per key."""
    return df.groupBy(*keys).agg(F.max(day).alias(day))


def carry_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  order_by: Sequence[str] = ()) -> DataFrame:
    """The ``columns`` of one whole row per key: the row greatest by ``order_by`` then ``columns``."""
    best = F.max(F.struct(*order_by, *columns)).alias("__row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of inputs with the same columns, matched by name."""
    if not dfs:
        raise ValueError("no input")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out

