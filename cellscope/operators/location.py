"""Location operators: signalling events to grids, dwell counts and anchors.

The chain is

    signals --validate + station lookup--> accepted events
            --distinct--> presence (phone, [day,] x, y, slot)
            --slot ranges, count--> dwell (phone, x, y, n)
            --top two, fold adjacent--> anchor (phone, x, y, n)

Each arrow is one aggregation whose map side pre-aggregates before the
shuffle: repeated events collapse inside each task before presence rows are
exchanged, and dwell counts are partial sums.  A subscriber with a huge share
of the events (a probe SIM) is therefore spread over many tasks by day, grid
and slot instead of landing in one, and the final per-subscriber ranking sees
at most one row per grid the subscriber visited, with a map-side top-two
limit in front of its exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.fields import (PIPE, TAB, field_of, field_sql, is_ascii_digits,
                                        java_width, join_key, sql_literal, strict_int)
from cellscope.functions.timeparts import event_day, event_time, time_slot
from cellscope.operators.relational import count_rows, dedupe, sum_measures, union_inputs

# Reasons a signalling line is rejected, in the order the checks run.
SIGNAL_REASONS = ("COL_COUNT_ERROR", "CELL_LEN_ERROR", "CELL_FORMAT_ERROR",
                  "NOT_FOUND_LAC", "TIME_FORMAT_ERROR")
SIGNAL_WIDTH = 9
UPDATE_WIDTH = 5
PHONE_LENGTH = 11

# Reasons a saved presence line is rejected, in the order the checks run.
PRESENCE_REASONS = ("COL_COUNT_ERROR", "CELL_LENGTH_ERROR", "NUMBER_FORMAT_ERROR")

# Reasons a dwell line is rejected, and the reason for a subscriber whose
# dwell counts are all zero or negative.
DWELL_REASONS = ("COL_COUNT_ERROR", "NUMBER_FORMAT_ERROR")
NO_POSITIVE_DWELL = "REDUCER_ERROR"

# Slot ranges (inclusive half hours of the day) of the usual anchors.
NIGHT_RANGES = ((0, 13), (42, 47))
OFFICE_RANGES = ((18, 35),)


def parse_signals(signals: DataFrame) -> DataFrame:
    """Split raw signalling lines into ``width, time_text, phone, lac, ci``.

    ``width`` counts fields with trailing empty pieces dropped; each field is
    cut out of the line up to its position (all checks demand the full width
    first), so a multi-kilobyte tail is never split into pieces.
    """
    line = "line"
    return signals.select("file", "pos", "line", java_width(line, PIPE).alias("width"),
                          field_of(line, PIPE, 1).alias("time_text"),
                          field_of(line, PIPE, 2).alias("phone"),
                          field_of(line, PIPE, 3).alias("lac"), field_of(line, PIPE, 4).alias("ci"))


def phone_checks_sql(width_col: str = "width", phone: str = "phone",
                     expected_width: int = SIGNAL_WIDTH) -> str:
    """SQL CASE branches of the width and phone checks, in their order."""
    return (f"WHEN {width_col} <> {expected_width} THEN '{SIGNAL_REASONS[0]}' "
            f"WHEN length({phone}) <> {PHONE_LENGTH} THEN '{SIGNAL_REASONS[1]}' "
            f"WHEN NOT ({phone} RLIKE {sql_literal(f'^[0-9]{{{PHONE_LENGTH}}}' + chr(92) + 'z')}) "
            f"THEN '{SIGNAL_REASONS[2]}' ")


def phone_checks(width_col: Column | str, phone: Column | str,
                 expected_width: int = SIGNAL_WIDTH) -> Column:
    """Reason of the first failing width or phone check, null when both pass."""
    if isinstance(width_col, str) and isinstance(phone, str):
        return F.expr(f"CASE {phone_checks_sql(width_col, phone, expected_width)}END")
    width_col = F.col(width_col) if isinstance(width_col, str) else width_col
    phone = F.col(phone) if isinstance(phone, str) else phone
    return (F.when(width_col != expected_width, SIGNAL_REASONS[0])
            .when(F.length(phone) != PHONE_LENGTH, SIGNAL_REASONS[1])
            .when(~is_ascii_digits(phone, PHONE_LENGTH), SIGNAL_REASONS[2]))


def validate_signals(signals: DataFrame, stations: DataFrame, per_day: bool = False,
                     expected_width: int = SIGNAL_WIDTH) -> DataFrame:
    """Tag every signalling line with its grid, slot and first failing check.

    ``stations`` is the resolved station dictionary (``key, x, y``).  The
    result keeps all input rows; ``reason`` is null for accepted lines.
    ``expected_width`` is the field count of the feed; all feeds carry time,
    phone, lac and ci in fields 1 to 4.  With
    ``per_day`` the event date must also be a valid calendar date, and
    ``day`` is added.  The station lookup is a left join, so
    the station check can come before the time check as the rules require.
    """
    parsed = parse_signals(signals).withColumn("key", join_key("lac", "ci"))
    dim = stations.select("key", "x", "y")
    df = parsed.join(dim, on="key", how="left").withColumn("slot", time_slot("time_text"))
    time_bad = "slot IS NULL"
    if per_day:
        df = df.withColumn("day", event_day("time_text"))
        time_bad += " OR day IS NULL"
    reason = F.expr(f"CASE {phone_checks_sql(expected_width=expected_width)}WHEN x IS NULL THEN '{SIGNAL_REASONS[3]}' "
                    f"WHEN {time_bad} THEN '{SIGNAL_REASONS[4]}' END")
    return df.withColumn("reason", reason)


def validate_updates(updates: DataFrame) -> DataFrame:
    """Tag every location-update line with its first failing check of width, phone and time.

    The station of an update need not be known.
    """
    tagged = parse_signals(updates).withColumn("event_time", event_time("time_text"))
    return tagged.withColumn("reason", F.expr(f"CASE {phone_checks_sql(expected_width=UPDATE_WIDTH)}"
                                              f"WHEN event_time IS NULL THEN '{SIGNAL_REASONS[4]}' END"))


def accepted(tagged: DataFrame) -> DataFrame:
    """Rows that passed every check."""
    return tagged.filter(F.col("reason").isNull())


def reject_report(tagged: DataFrame, reason_col: str = "reason",
                  by: Sequence[str] = ()) -> DataFrame:
    """Rejected rows counted by (``by`` columns and) first failing reason."""
    return (tagged.filter(F.col(reason_col).isNotNull())
            .groupBy(*by, F.col(reason_col).alias("reason")).agg(F.count("*").alias("n")))


def grid_presence(signals: DataFrame, stations: DataFrame, per_day: bool = False) -> DataFrame:
    """One row per distinct (phone, [day,] x, y, slot) over accepted lines."""
    keys = ["phone", "day", "x", "y", "slot"] if per_day else ["phone", "x", "y", "slot"]
    tagged = validate_signals(signals, stations, per_day)
    return dedupe(accepted(tagged), keys)


def clean_signal_rows(tagged: DataFrame) -> DataFrame:
    """Typed accepted signals of a ``per_day`` validation."""
    return accepted(tagged).select(
        "file", "pos", event_time("time_text").alias("event_time"), "day", "slot",
        "phone", "lac", "ci", "x", "y")


def timed_signals(tagged: DataFrame) -> DataFrame:
    """Signals of a ``per_day`` validation that are right but for their station, which may be unknown.

    ``phone, event_time, lac, ci, x, y``; unknown stations have no grid.
    """
    right = accepted(tagged.withColumn("reason", F.when(F.col("reason") != SIGNAL_REASONS[3], F.col("reason"))))
    return (right.withColumn("event_time", event_time("time_text")).filter("event_time IS NOT NULL")
            .select("phone", "event_time", "lac", "ci", "x", "y"))


def check_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Validate inclusive slot ranges: at least one, each with start <= end."""
    ranges = [(int(a), int(b)) for a, b in ranges]
    if not ranges:
        raise ValueError("at least one slot range is required")
    for a, b in ranges:
        if a > b:
            raise ValueError(f"slot range start {a} exceeds its end {b}")
    return ranges


def in_ranges(slot: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """True when ``slot`` lies in any of the inclusive ranges.

    Written as one set membership test, so the slot expression is evaluated
    once per row even after Catalyst inlines it into a pushed-down filter.
    """
    values = sorted({v for a, b in check_ranges(ranges) for v in range(a, b + 1)})
    return slot.isin(values)


def segment_dwell(presence: DataFrame, ranges: Sequence[tuple[int, int]] = NIGHT_RANGES) -> DataFrame:
    """Presence rows per (phone, x, y) whose slot lies in any range."""
    return count_rows(presence.filter(in_ranges(F.col("slot"), ranges)), ["phone", "x", "y"])


def presence_lines(tagged: DataFrame) -> DataFrame:
    """Daily presence of a ``per_day`` validation as text: ``day, line`` of phone, x, y and slot."""
    rows = dedupe(accepted(tagged), ["phone", "day", "x", "y", "slot"])
    return rows.select("day", F.concat_ws("\t", "phone", "x", "y", "slot").alias("line"))


def parse_presence(lines: DataFrame) -> DataFrame:
    """Saved presence lines, typed and tagged with their first failing check.

    A line has exactly four fields: a phone of eleven characters, and x, y and
    slot as 32-bit integers.
    """
    texts = lines.select(java_width("line", TAB).alias("width"),
                         *[field_of("line", TAB, i).alias(name) for i, name in enumerate(("phone", "x", "y", "slot"))])
    typed = texts.select("width", "phone", *[strict_int(name).alias(name) for name in ("x", "y", "slot")])
    return typed.withColumn("reason", F.expr(
        f"CASE WHEN width <> 4 THEN '{PRESENCE_REASONS[0]}' "
        f"WHEN length(phone) <> {PHONE_LENGTH} THEN '{PRESENCE_REASONS[1]}' "
        f"WHEN x IS NULL OR y IS NULL OR slot IS NULL THEN '{PRESENCE_REASONS[2]}' END"))


def anchor_grids(presence: DataFrame, ranges: dict[str, Sequence[tuple[int, int]]]) -> DataFrame:
    """The busiest grid of each subscriber within several sets of slot ranges at once.

    One row per phone with a struct ``x, y`` per name in ``ranges``, null
    without presence in those slots.  All sets are counted in the same
    aggregation, so presence is read once; the grids are those of
    ``dominant_grid``.
    """
    counts = presence.groupBy("phone", "x", "y").agg(
        *[F.count_if(in_ranges(F.col("slot"), r)).alias(f"_{name}") for name, r in ranges.items()])

    def busiest(name: str) -> Column:
        n = F.col(f"_{name}")
        return F.min_by(F.struct("x", "y"), F.when(n > 0, F.struct(-n, "x", "y"))).alias(name)

    return counts.groupBy("phone").agg(*[busiest(name) for name in ranges])


def parse_dwell(dwell_lines: DataFrame) -> DataFrame:
    """Dwell archive lines in both layouts, typed and tagged with a reason.

    ``phone, x, y, n`` (4 fields) or packed ``phone_x_y, n`` (2 fields, the
    key splitting into exactly three pieces).  x and y are 32-bit and n a
    64-bit integer of an optional sign and ASCII digits.
    """
    f = [field_sql("line", TAB, i) for i in range(4)]
    width = java_width("line", TAB)
    df = dwell_lines.select("file", "pos", "line", width.alias("width"),
                            *[F.expr(x).alias(f"f{i}") for i, x in enumerate(f)])
    df = df.withColumn("k", F.expr("split(f0, '_', -1)"))
    shape = ("CASE WHEN width = 4 THEN 4 WHEN width = 2 AND size(k) = 3 THEN 2 END")
    df = df.withColumn("shape", F.expr(shape))
    pick = {"phone": ("f0", "k[0]"), "x_txt": ("f1", "k[1]"), "y_txt": ("f2", "k[2]"),
            "n_txt": ("f3", "f1")}
    df = df.select("file", "pos", "line", "shape", *[
        F.expr(f"CASE shape WHEN 4 THEN {a} WHEN 2 THEN {b} END").alias(name)
        for name, (a, b) in pick.items()])
    df = df.select("file", "pos", "line", "shape", "phone", strict_int("x_txt").alias("x"),
                   strict_int("y_txt").alias("y"), strict_int("n_txt", bits=64).alias("n"))
    reason = F.expr(f"CASE WHEN shape IS NULL THEN '{DWELL_REASONS[0]}' "
                    f"WHEN x IS NULL OR y IS NULL OR n IS NULL THEN '{DWELL_REASONS[1]}' END")
    return df.withColumn("reason", reason).drop("shape")


def merge_dwell(*dwell: DataFrame) -> DataFrame:
    """Sum dwell counts per (phone, x, y) over typed dwell tables.

    Additive: every row counts, zero and negative counts included, so merging
    the same run twice counts it twice.  Sums are 64-bit; with ANSI mode an
    overflow fails the job instead of wrapping.
    """
    rows = union_inputs(*[d.select("phone", "x", "y", "n") for d in dwell])
    return sum_measures(rows, ["phone", "x", "y"], ["n"])


def _ranking() -> Window:
    return Window.partitionBy("phone").orderBy(F.desc("n"), F.asc("x"), F.asc("y"))


def top_grids(dwell: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` highest positive dwell rows per subscriber, with their rank.

    Ties on ``n`` go to the smaller ``x``, then the smaller ``y``; identical
    rows take consecutive ranks.  The rank filter lets Spark insert a
    map-side top-k limit before the exchange, so a subscriber with very many
    rows sends at most ``k`` per task.
    """
    ranked = dwell.filter(F.col("n") > 0).withColumn("rank", F.row_number().over(_ranking()))
    return ranked.filter(F.col("rank") <= k).select(
        "phone", F.col("rank").cast("int").alias("rank"), "x", "y", "n")


def grid_distance(a: str, b: str) -> Column:
    """The greater coordinate difference of two grid structs, in 64 bits: coordinates may be any 32-bit numbers."""
    return F.greatest(*[F.abs(F.col(f"{a}.{c}").cast("bigint") - F.col(f"{b}.{c}").cast("bigint")) for c in "xy"])


def fold_adjacent(top: DataFrame) -> DataFrame:
    """Rank 1's grid with rank 2's count added when the two grids touch.

    Touching means the same grid or one of its eight neighbours.  The input is
    the output of ``top_grids`` (at most two rows per phone), so the group by
    phone reuses the window's partitioning and moves no data.
    """
    first = F.max(F.when(F.col("rank") == 1, F.struct("x", "y", "n")))
    second = F.max(F.when(F.col("rank") == 2, F.struct("x", "y", "n")))
    pair = top.groupBy("phone").agg(first.alias("a"), second.alias("b"))
    n = F.when(F.col("b").isNotNull() & (grid_distance("a", "b") <= 1), F.col("a.n") + F.col("b.n")).otherwise(F.col("a.n"))
    return pair.select("phone", F.col("a.x").alias("x"), F.col("a.y").alias("y"), n.alias("n"))


def runner_up(top: DataFrame) -> DataFrame:
    """Both grids of ``top_grids`` in one row, their distance, and whether they touch."""
    grids = [F.max(F.when(F.col("rank") == k, F.struct("x", "y", "n"))).alias(name) for k, name in ((1, "a"), (2, "b"))]
    # ``greatest`` skips nulls, but both differences are null where there is no second grid.
    pair = top.groupBy("phone").agg(*grids).withColumn("distance", grid_distance("a", "b"))
    return pair.select("phone", "a.x", "a.y", "a.n", F.col("b.x").alias("runner_x"), F.col("b.y").alias("runner_y"),
                       F.col("b.n").alias("runner_n"), "distance", F.coalesce(F.col("distance") <= 1, F.lit(False)).alias("folded"))


def dominant_grid(dwell: DataFrame) -> DataFrame:
    """Each subscriber's busiest grid, folding in an adjacent runner-up."""
    return fold_adjacent(top_grids(dwell, 2))


def phones_without_positive_dwell(dwell: DataFrame) -> DataFrame:
    """Subscribers none of whose dwell rows has a positive count."""
    return (dwell.groupBy("phone").agg(F.max("n").alias("best"))
            .filter(F.col("best") <= 0).select("phone"))


def anchor_location(signals: DataFrame, stations: DataFrame,
                    ranges: Sequence[tuple[int, int]] = NIGHT_RANGES) -> DataFrame:
    """Daily presence, dwell within ``ranges`` and the dominant grid in one plan."""
    presence = grid_presence(signals, stations, per_day=True)
    return dominant_grid(segment_dwell(presence, ranges))
