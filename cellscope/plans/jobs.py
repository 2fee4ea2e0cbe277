"""Batch jobs: read the line tables, write results as text, report rejected lines.

Each job writes its result to a new folder (an existing path is an error, so
no job can overwrite the input it reads) and returns the number of rejected
lines per reason.  Reject counts are collected with ``DataFrame.observe`` on
the tagged lines, so they come from the same pass over the input as the
result itself, not from a second scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import aggregate as agg
from cellscope.operators import location as loc
from cellscope.operators import stations as st
from cellscope.operators import usage as us
from cellscope.operators.neighbours import REGISTER_REASONS, nearest_stations, register_lines, register_positions
from cellscope.operators.placement import place_stations
from cellscope.operators.relational import union_inputs
from cellscope.operators.timelines import last_sightings
from cellscope.sources import sinks
from cellscope.sources.dictionaries import (region_dictionary, region_dictionary_skipped,
                                            station_dictionary, station_dictionary_rejects)
from cellscope.sources.runs import read_runs, save_run
from cellscope.sources.tables import LineTables, read_days, read_text_lines, within_days

# Feeds of signalling events with their field counts.
SIGNAL_FEEDS = {"signal_log": loc.SIGNAL_WIDTH, "online_log": loc.UPDATE_WIDTH}


def observe_reasons(tagged: DataFrame, reasons: Sequence[str], name: str,
                    column: str = "reason") -> tuple[DataFrame, Observation]:
    """Attach per-reason counts of ``tagged`` rows, filled in by the next action."""
    obs = Observation(name)
    metrics = [F.count_if(F.col(column) == r).alias(r) for r in reasons]
    return tagged.observe(obs, F.count(F.lit(1)).alias("lines"), *metrics), obs


def _counts(obs: Observation) -> dict[str, int]:
    return {k: int(v) for k, v in obs.get.items() if k == "lines" or v}


def _distinct_output(path: str, *inputs: str) -> None:
    norm = path.rstrip("/")
    if any(norm == i.rstrip("/") for i in inputs):
        raise ValueError(f"output {path} would overwrite an input")


def run_grid_presence(spark: SparkSession, root: str, out: str, per_day: bool = False) -> dict[str, int]:
    """Write presence rows as ``phone, [day,] x, y, slot`` text; return reject counts."""
    t = LineTables(spark, root)
    tagged = loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), per_day)
    tagged, obs = observe_reasons(tagged, loc.SIGNAL_REASONS, "signal_rejects")
    keys = ["phone", "day", "x", "y", "slot"] if per_day else ["phone", "x", "y", "slot"]
    sinks.write_delimited(loc.accepted(tagged).select(*keys).distinct(), out)
    return _counts(obs)


def run_anchor(spark: SparkSession, root: str, out: str,
               ranges: Sequence[tuple[int, int]] = loc.NIGHT_RANGES) -> dict[str, int]:
    """Write ``phone, x, y, n`` anchors for the slot ranges; return signal reject counts."""
    loc.check_ranges(ranges)
    t = LineTables(spark, root)
    tagged = loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), True)
    tagged, obs = observe_reasons(tagged, loc.SIGNAL_REASONS, "anchor_rejects")
    presence = loc.accepted(tagged).select("phone", "day", "x", "y", "slot").distinct()
    sinks.write_delimited(loc.dominant_grid(loc.segment_dwell(presence, ranges)), out)
    return _counts(obs)


def run_segment_dwell(spark: SparkSession, root: str, out: str,
                      ranges: Sequence[tuple[int, int]] = loc.NIGHT_RANGES) -> dict[str, int]:
    """Write ``phone, x, y, n`` dwell counts within the slot ranges."""
    loc.check_ranges(ranges)
    t = LineTables(spark, root)
    tagged = loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), True)
    tagged, obs = observe_reasons(tagged, loc.SIGNAL_REASONS, "dwell_signal_rejects")
    presence = loc.accepted(tagged).select("phone", "day", "x", "y", "slot").distinct()
    sinks.write_delimited(loc.segment_dwell(presence, ranges), out)
    return _counts(obs)


def run_save_presence(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Save the daily presence of all signal feeds as text; return reject counts by feed and reason.

    Lines hold phone, x, y and slot; each feed and event day has a folder
    ``feed=<feed>/day=<day>`` below ``out``.
    """
    t = LineTables(spark, root)
    stations = station_dictionary(t.station_grid)
    saved, observed = [], {}
    for feed, width in SIGNAL_FEEDS.items():
        tagged, observed[feed] = observe_reasons(loc.validate_signals(getattr(t, feed), stations, True, width),
                                                 loc.SIGNAL_REASONS, f"{feed}_rejects")
        saved.append(loc.presence_lines(tagged).select(F.lit(feed).alias("feed"), "day", "line"))
    # Rebalancing gives each folder as few files as its size needs.
    sinks.write_folders(union_inputs(*saved).hint("rebalance", "feed", "day"), out, ["feed", "day"])
    return {f"{feed}.{reason}": n for feed, obs in observed.items() for reason, n in _counts(obs).items()}


def run_presence_dwell(spark: SparkSession, folders: Sequence[str], out: str,
                       ranges: Sequence[tuple[int, int]] = loc.NIGHT_RANGES) -> dict[str, int]:
    """Write ``phone, x, y, n`` dwell counts of saved presence folders, read together."""
    loc.check_ranges(ranges)
    for folder in folders:
        _distinct_output(out, folder)
    parsed, obs = observe_reasons(loc.parse_presence(read_text_lines(spark, folders)), loc.PRESENCE_REASONS, "presence_rejects")
    sinks.write_delimited(loc.segment_dwell(loc.accepted(parsed), ranges), out)
    return _counts(obs)


def run_update_grids(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write where each subscriber was last seen before each location update, as a table."""
    t = LineTables(spark, root)
    updates, obs = observe_reasons(loc.validate_updates(t.online_log), loc.SIGNAL_REASONS, "update_rejects")
    signals = loc.clean_signal_rows(loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), True))
    seen = last_sightings(loc.accepted(updates).select("file", "pos", "phone", "event_time"), signals)
    seen.write.mode("errorifexists").parquet(out)
    return _counts(obs)


def run_station_neighbours(spark: SparkSession, root: str, out: str, count: int = 5) -> dict[str, int]:
    """Write the nearest stations of each station as text; return the register lines left out by reason."""
    lines, obs = observe_reasons(register_lines(LineTables(spark, root).station_wide), REGISTER_REASONS, "register_rejects")
    sinks.write_delimited(nearest_stations(register_positions(lines), count), out)
    return _counts(obs)


def run_merge_dwell(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write merged ``phone, x, y, n`` dwell counts of all archived runs."""
    parsed, obs = observe_reasons(loc.parse_dwell(LineTables(spark, root).dwell_archive),
                                  loc.DWELL_REASONS, "dwell_rejects")
    sinks.write_delimited(loc.merge_dwell(loc.accepted(parsed)), out)
    return _counts(obs)


def save_period_dwell(signals: DataFrame, stations: DataFrame, runs: str, period: str,
                      ranges: Sequence[tuple[int, int]] = loc.NIGHT_RANGES) -> dict[str, int]:
    """Save the dwell counts of one period's signals beside those of other periods below ``runs``."""
    tagged, obs = observe_reasons(loc.validate_signals(signals, stations, True), loc.SIGNAL_REASONS, "period_rejects")
    presence = loc.accepted(tagged).select("phone", "day", "x", "y", "slot").distinct()
    save_run(loc.segment_dwell(presence, ranges), runs, period)
    return _counts(obs)


def run_long_term_anchor(signals: DataFrame, stations: DataFrame, earlier: DataFrame, runs: str, period: str,
                         out: str) -> dict[str, int]:
    """Add a period to the saved runs and write the long-term anchors ``phone, x, y, n``; return reject counts by job and reason.

    ``signals`` are raw lines, for example of ``read_days``; ``earlier`` are
    dwell lines from before the runs below ``runs``.  A period that is run
    again replaces its earlier run.
    """
    rejects = {f"segment_dwell.{k}": n for k, n in save_period_dwell(signals, stations, runs, period).items()}
    lines = union_inputs(earlier.select("file", "pos", "line"), read_runs(signals.sparkSession, runs))
    parsed, obs = observe_reasons(loc.parse_dwell(lines), loc.DWELL_REASONS, "all_dwell_rejects")
    sinks.write_delimited(loc.dominant_grid(loc.merge_dwell(loc.accepted(parsed))), out)
    return rejects | {f"merge_dwell.{k}": n for k, n in _counts(obs).items()}


def run_place_stations(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write estimated grids of unlisted stations in the dictionary's layout; return reject counts.

    They go to a folder of their own, so that surveyed and estimated places stay apart.
    """
    t = LineTables(spark, root)
    tagged, obs = observe_reasons(loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), True),
                                  loc.SIGNAL_REASONS, "placement_rejects")
    found = place_stations(loc.timed_signals(tagged)).filter("x IS NOT NULL")
    sinks.write_delimited(found.select(F.concat_ws("_", "lac", "ci").alias("station"), F.concat_ws("_", "x", "y").alias("grid")), out)
    return _counts(obs)


def run_dominant_grid(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the busiest grid per phone from single dwell lines.

    Phones without any positive count are reported as ``REDUCER_ERROR``.
    """
    lines = loc.accepted(loc.parse_dwell(LineTables(spark, root).dwell_archive))
    sinks.write_delimited(loc.dominant_grid(lines), out)
    return {loc.NO_POSITIVE_DWELL: loc.phones_without_positive_dwell(lines).count()}


def run_clean_signals(spark: SparkSession, root: str, accepted_out: str,
                      quarantine_out: str) -> dict[str, int]:
    """Write typed accepted signals partitioned by event day, and the quarantine.

    Both outputs are replaced on a rerun, so running the job twice never
    appends the same lines twice.  The tagged lines are checkpointed once to
    the session's checkpoint folder so the two outputs do not parse the
    input twice.
    """
    t = LineTables(spark, root)
    tagged = loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), True)
    tagged, obs = observe_reasons(tagged, loc.SIGNAL_REASONS, "clean_rejects")
    tagged = tagged.checkpoint()
    sinks.replace_table(loc.clean_signal_rows(tagged), accepted_out, ["day"])
    sinks.replace_table(tagged.filter(F.col("reason").isNotNull())
                        .select("file", "pos", "line", "reason"), quarantine_out)
    return _counts(obs)


def run_subscriber_activity(spark: SparkSession, root: str, out: str,
                            start: dt.date, end: dt.date) -> dict[str, int]:
    """Write ``phone, n`` location-update counts over a day-directory range."""
    online = within_days(LineTables(spark, root).online_log, start, end)
    parsed, obs = observe_reasons(agg.parse_activity(online, start, end),
                                  agg.ACTIVITY_REASONS, "online_rejects")
    sinks.write_delimited(agg.subscriber_activity(parsed), out)
    return _counts(obs)


def run_subscriber_activity_text(spark: SparkSession, online_root: str, out: str,
                                 start: dt.date, end: dt.date) -> dict[str, int]:
    """The same counts over raw text files below ``online_root/yyyy/MM/dd``.

    Only the day directories of the range are listed and read.
    """
    parsed, obs = observe_reasons(agg.parse_activity(read_days(spark, online_root, start, end),
                                                     start, end),
                                  agg.ACTIVITY_REASONS, "online_text_rejects")
    sinks.write_delimited(agg.subscriber_activity(parsed), out)
    return _counts(obs)


def run_count_by_columns(lines: DataFrame, out: str, sep: str, width: int,
                         keys: Sequence[int]) -> dict[str, int]:
    """Write ``key1,key2,...`` and the count as tab-separated text (keys 1-based).

    Lines of another width are counted as ``LINE_COL_NUM_ERROR``.
    """
    agg.check_positions(keys, width, 1)
    lines, obs = observe_reasons(
        lines.withColumn("reason", F.when(agg.java_width("line", sep) != width,
                                          agg.COUNT_WIDTH_REASON)),
        [agg.COUNT_WIDTH_REASON], "count_rejects")
    counts, _ = agg.count_by_columns(lines, sep, width, keys)
    k = [c for c in counts.columns if c != "n"]
    text = counts.select(F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in k]).alias("key"), "n")
    sinks.write_delimited(text, out)
    return _counts(obs)


def run_sum_by_columns(lines: DataFrame, out: str, width: int, keys: Sequence[int],
                       measures: Sequence[int]) -> dict[str, int]:
    """Write rows in the input layout with the measures summed per key."""
    parsed, obs = observe_reasons(agg.parse_for_sum(lines, width, measures), agg.SUM_REASONS,
                                  "sum_rejects")
    sinks.write_delimited(agg.sum_by_columns(parsed, width, keys, measures), out)
    return _counts(obs)


def run_merge_usage(history: DataFrame, delta: DataFrame, out: str,
                    history_path: str | None = None) -> dict[str, int]:
    """Write merged usage in the usage layout, usable as the next run's history."""
    if history_path:
        _distinct_output(out, history_path)
    h, hobs = observe_reasons(us.parse_usage(history, "usage_history"), us.USAGE_REASONS, "history_rejects")
    d, dobs = observe_reasons(us.parse_usage(delta, "usage_delta"), us.USAGE_REASONS, "delta_rejects")
    merged = us.merge_usage(us.accepted_usage(h), us.accepted_usage(d))
    sinks.write_delimited(merged.select("phone", F.date_format("day", "yyyyMMdd").alias("day"),
                                        "category", "times", "flows", "attrs"), out)
    return {**{f"usage_history.{k}": v for k, v in _counts(hobs).items()},
            **{f"usage_delta.{k}": v for k, v in _counts(dobs).items()}}


def run_usage_profile(spark: SparkSession, root: str, out: str,
                      as_of: dt.date | None = None) -> None:
    """Write the usage profile (``as_of`` defaults to today)."""
    t = LineTables(spark, root)
    h = us.accepted_usage(us.parse_usage(t.usage_history))
    d = us.accepted_usage(us.parse_usage(t.usage_delta))
    prof = us.usage_profile(us.merge_usage(h, d), region_dictionary(t.prefix_region), as_of)
    sinks.write_delimited(prof.withColumn("day", F.date_format("day", "yyyyMMdd")), out)


def run_station_exports(spark: SparkSession, root: str, coordinates_out: str | None = None,
                        json_out: str | None = None, legacy_out: str | None = None) -> None:
    """Write station coordinates (CRLF CSV), JSON Lines and the legacy JSON file."""
    t = LineTables(spark, root)
    if coordinates_out:
        sinks.write_coordinates(st.station_coordinates(t.station_wide), coordinates_out)
    if json_out:
        sinks.write_json_lines(st.station_geo_json(t.station_list), json_out)
    if legacy_out:
        sinks.write_lines(st.station_geo_json_legacy(t.station_list), legacy_out, "line", "\r\n")


def dictionary_report(spark: SparkSession, root: str) -> dict[str, int]:
    """Counts of unusable station dictionary lines and skipped region lines."""
    t = LineTables(spark, root)
    out = {f"station_grid.{r.reason}": r.n for r in
           station_dictionary_rejects(t.station_grid).groupBy("reason").count()
           .withColumnRenamed("count", "n").collect()}
    out["prefix_region.SHORT_LINE"] = region_dictionary_skipped(t.prefix_region).count()
    return out

