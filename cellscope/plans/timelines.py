"""Queries over the signalling feed in time order, and over several feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import location as loc
from cellscope.operators import neighbours, profiles, reach, timelines
from cellscope.operators import usage as us
from cellscope.operators.placement import place_stations
from cellscope.operators.relational import attach_grid, union_inputs
from cellscope.plans import jobs
from cellscope.plans.generic import activity_lines, label_lines
from cellscope.plans.location import clean_signals, home_and_work, validated_signals
from cellscope.plans.usage import parsed_usage
from cellscope.session import scratch_path, stored
from cellscope.sources.dictionaries import region_dictionary, station_dictionary
from cellscope.sources.runs import read_runs
from cellscope.sources.tables import LineTables, read_text_lines


def subscriber_stays(spark: SparkSession, root: str) -> DataFrame:
    """Where each subscriber stayed, from when until when."""
    return timelines.subscriber_stays(clean_signals(spark, root))


def station_silences(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest silence and when it was last heard."""
    return timelines.station_silences(clean_signals(spark, root))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers near each station during its longest silence, and for how long."""
    stations = station_dictionary(LineTables(spark, root).station_grid)
    silences = station_silences(spark, root).filter("silent_from IS NOT NULL")
    # Read back, the few silences are known to be small: stays meet them without being shuffled or sorted by grid.
    return timelines.outage_impact(stored(attach_grid(silences, stations), "silences"), subscriber_stays(spark, root))


def update_grids(spark: SparkSession, root: str) -> DataFrame:
    """Where each subscriber was last seen before each location update."""
    updates = loc.accepted(loc.validate_updates(LineTables(spark, root).online_log))
    return timelines.last_sightings(updates.select("file", "pos", "phone", "event_time"), clean_signals(spark, root))


def place_unmatched_stations(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest grid of each station missing from the dictionary, from where its subscribers were seen."""
    return place_stations(loc.timed_signals(validated_signals(spark, root, per_day=True)))


def long_term_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's night grid over this period and all earlier runs."""
    t, runs = LineTables(spark, root), scratch_path(spark, "dwell-runs")
    jobs.save_period_dwell(t.signal_log, station_dictionary(t.station_grid), runs, "this period")
    lines = union_inputs(t.dwell_archive.select("file", "pos", "line"), read_runs(spark, runs))
    return loc.dominant_grid(loc.merge_dwell(loc.accepted(loc.parse_dwell(lines))))


def saved_presence_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Night dwell per subscriber and grid from the saved presence of both signal feeds."""
    saved = scratch_path(spark, "presence")
    jobs.run_save_presence(spark, root, saved)
    lines = read_text_lines(spark, [f"{saved}/feed={feed}" for feed in jobs.SIGNAL_FEEDS])
    return loc.segment_dwell(loc.accepted(loc.parse_presence(lines)))


def subscriber_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscribers over every range of days, from stored daily summaries."""
    path = scratch_path(spark, "reach")
    reach.store_summaries(reach.daily_summaries(validated_signals(spark, root)), path)
    return reach.subscriber_reach(reach.stored_summaries(spark, path))


def station_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest stations of each station in the register."""
    lines = neighbours.register_lines(LineTables(spark, root).station_wide)
    return neighbours.nearest_stations(neighbours.register_positions(lines))


def subscriber_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per subscriber: grids, region, location updates, usage and web traffic."""
    usage_lines = [us.accepted_usage(parsed) for parsed in parsed_usage(spark, root)]
    traffic = label_lines(spark, root).filter("reason IS NULL").select(
        F.col("c0").alias("phone"), F.col("c3").alias("label"), F.col("c6").alias("visits"), F.col("c7").alias("bytes"))
    return profiles.subscriber_profile(
        home_and_work(spark, root), activity_lines(spark, root).filter("reason IS NULL"),
        union_inputs(*usage_lines).select("phone", "times", "flows", "day"), traffic,
        region_dictionary(LineTables(spark, root).prefix_region))
