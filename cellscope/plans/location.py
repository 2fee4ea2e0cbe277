"""Location queries over the signalling feed and the dwell archive.

Each function takes a session and the folder holding the line tables and
returns a lazy DataFrame; nothing runs until an action or a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.fields import directory_day
from cellscope.functions.timeparts import event_day
from cellscope.operators import location as loc
from cellscope.operators import basins, mobility
from cellscope.operators.components import grid_regions
from cellscope.operators.usage import attach_region
from cellscope.sources.dictionaries import region_dictionary, station_dictionary
from cellscope.session import checkpoint_root
from cellscope.sources.tables import LineTables

# Subscribers a night home grid needs to count as a hot spot.
HOTSPOT_MIN_SUBSCRIBERS = 3


def validated_signals(spark: SparkSession, root: str, per_day: bool = False) -> DataFrame:
    """Every signalling line of ``root`` tagged with grid, slot (and day) and reason."""
    t = LineTables(spark, root)
    return loc.validate_signals(t.signal_log, station_dictionary(t.station_grid), per_day)


def _shared(df: DataFrame) -> DataFrame:
    """Materialize a reduced table that one plan reads twice.

    A self-join reads presence on both sides; Catalyst pushes a different
    null filter into each side, so the two would parse the feed twice.  The
    presence rows (already one per subscriber, day, grid and slot) are
    written once to the session's checkpoint folder and read by both sides.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _presence(spark: SparkSession, root: str, per_day: bool) -> DataFrame:
    t = LineTables(spark, root)
    return loc.grid_presence(t.signal_log, station_dictionary(t.station_grid), per_day)


def grid_presence(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscriber, grid and half-hour slot, the date ignored."""
    return _presence(spark, root, per_day=False)


def grid_presence_daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscriber, event day, grid and half-hour slot."""
    return _presence(spark, root, per_day=True)


def signal_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected signalling lines by the first check they fail."""
    return loc.reject_report(validated_signals(spark, root))


def unmatched_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations named by otherwise valid lines but missing from the dictionary."""
    tagged = validated_signals(spark, root)
    return (tagged.filter(F.col("reason") == loc.SIGNAL_REASONS[3])
            .groupBy("lac", "ci").agg(F.count("*").alias("n")))


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary stations that no well-formed signalling line names."""
    t = LineTables(spark, root)
    parsed = loc.parse_signals(t.signal_log).filter(F.col("width") == loc.SIGNAL_WIDTH)
    named = parsed.select(F.concat("lac", F.lit("_"), "ci").alias("key")).distinct()
    dim = station_dictionary(t.station_grid)
    return dim.join(named, on="key", how="left_anti").select("lac", "ci", "x", "y")


def clean_signals(spark: SparkSession, root: str) -> DataFrame:
    """Typed accepted signalling rows (the quarantine is written by the job)."""
    return loc.clean_signal_rows(validated_signals(spark, root, per_day=True))


def segment_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Night dwell counts per subscriber and grid from daily presence."""
    return loc.segment_dwell(grid_presence_daily(spark, root), loc.NIGHT_RANGES)


def _dwell_lines(spark: SparkSession, root: str) -> DataFrame:
    return loc.parse_dwell(LineTables(spark, root).dwell_archive)


def merge_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Dwell counts of all earlier runs summed per subscriber and grid."""
    return loc.merge_dwell(loc.accepted(_dwell_lines(spark, root)))


def dwell_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected dwell archive lines by reason."""
    return loc.reject_report(_dwell_lines(spark, root))


def top_grids(spark: SparkSession, root: str) -> DataFrame:
    """The two highest positive dwell lines of each subscriber."""
    return loc.top_grids(loc.accepted(_dwell_lines(spark, root)), 2)


def dominant_grid(spark: SparkSession, root: str) -> DataFrame:
    """Busiest grid per subscriber from single dwell lines."""
    return loc.dominant_grid(loc.accepted(_dwell_lines(spark, root)))


def merged_dominant_grid(spark: SparkSession, root: str) -> DataFrame:
    """Busiest grid per subscriber after summing the dwell counts of all runs."""
    return loc.dominant_grid(merge_dwell(spark, root))


def night_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Night home grid of each subscriber straight from signalling lines."""
    t = LineTables(spark, root)
    return loc.anchor_location(t.signal_log, station_dictionary(t.station_grid), loc.NIGHT_RANGES)


def work_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Daytime work grid of each subscriber over office slots 18-35."""
    t = LineTables(spark, root)
    return loc.anchor_location(t.signal_log, station_dictionary(t.station_grid), loc.OFFICE_RANGES)


def home_and_work(spark: SparkSession, root: str) -> DataFrame:
    """Night home grid and office-hours work grid of each subscriber, from one pass over the feed."""
    return loc.anchor_grids(_presence(spark, root, per_day=True), {"home": loc.NIGHT_RANGES, "work": loc.OFFICE_RANGES})


def home_work_flows(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per pair of night home grid and work grid."""
    return mobility.anchor_flows(home_and_work(spark, root))


def commute_basins(spark: SparkSession, root: str) -> DataFrame:
    """Grids grouped by where following the strongest commuting flows leads."""
    return basins.commute_basins(home_work_flows(spark, root))


def anchor_runner_up(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's two busiest night grids, how far apart they are, and whether they count as one."""
    return loc.runner_up(loc.top_grids(segment_dwell(spark, root)))


def region_flows(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per pair of home region and work region."""
    t = LineTables(spark, root)
    presence = _shared(_presence(spark, root, per_day=True))
    home, work = (loc.dominant_grid(loc.segment_dwell(presence, r)) for r in (loc.NIGHT_RANGES, loc.OFFICE_RANGES))
    return mobility.region_flows(_shared(home), work, region_dictionary(t.prefix_region))


def night_population_by_grid(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose night home grid is each grid."""
    return mobility.population_by_grid(night_anchor(spark, root))


def hotspot_regions(spark: SparkSession, root: str) -> DataFrame:
    """Touching hot night-home grids grouped into regions."""
    pop = night_population_by_grid(spark, root)
    hot = pop.filter(F.col("subscribers") >= HOTSPOT_MIN_SUBSCRIBERS).select("x", "y")
    return grid_regions(hot)


def grid_slot_density(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscribers per grid and half hour over the whole period."""
    return mobility.grid_slot_density(grid_presence(spark, root))


def station_slot_load(spark: SparkSession, root: str) -> DataFrame:
    """Accepted signalling lines per station and half-hour slot."""
    return mobility.station_slot_load(loc.accepted(validated_signals(spark, root)))


def grid_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between grids in consecutive half hours of the same day."""
    return mobility.grid_transitions(_shared(grid_presence_daily(spark, root)))


def anchor_stability(spark: SparkSession, root: str) -> DataFrame:
    """Nights seen at the night home grid against all nights seen."""
    t = LineTables(spark, root)
    presence = _shared(loc.grid_presence(t.signal_log, station_dictionary(t.station_grid),
                                         per_day=True))
    anchors = loc.dominant_grid(loc.segment_dwell(presence, loc.NIGHT_RANGES))
    return mobility.anchor_stability(presence, anchors, loc.NIGHT_RANGES)


def subscriber_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last readable signalling time per subscriber."""
    tagged = validated_signals(spark, root, per_day=True)
    readable = tagged.filter(loc.phone_checks("width", "phone").isNull()
                             & F.col("slot").isNotNull() & F.col("day").isNotNull())
    rows = loc.clean_signal_rows(readable.withColumn("reason", F.lit(None)))
    return rows.groupBy("phone").agg(F.min("event_time").alias("first_seen"),
                                     F.max("event_time").alias("last_seen"),
                                     F.count("*").alias("signals"))


def daily_signal_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lines received, accepted and distinct accepted subscribers per day directory."""
    tagged = validated_signals(spark, root).withColumn("day", directory_day("file"))
    ok = F.col("reason").isNull()
    per_phone = tagged.groupBy("day", "phone").agg(
        F.count("*").alias("lines"), F.count_if(ok).alias("accepted"))
    return per_phone.groupBy("day").agg(
        F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted"),
        F.count_if(F.col("accepted") > 0).alias("subscribers"))


def late_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines filed under a day other than their event day."""
    parsed = loc.parse_signals(LineTables(spark, root).signal_log)
    rows = parsed.filter(F.col("width") == loc.SIGNAL_WIDTH).select(
        directory_day("file").alias("dir_day"),
        event_day(F.col("time_text")).alias("event_day"))
    return (rows.filter(F.col("event_day").isNotNull() & (F.col("dir_day") != F.col("event_day")))
            .groupBy("dir_day", "event_day").agg(F.count("*").alias("n")))


def visitor_regions(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers seen in the signalling feed and their accepted lines, per home region.

    Accepted lines are first counted per phone (a partial count per task, so
    a very busy number costs one row per task); the region lookup then runs
    on one row per phone.
    """
    t = LineTables(spark, root)
    per_phone = (loc.accepted(validated_signals(spark, root)).groupBy("phone")
                 .agg(F.count("*").alias("signals")))
    with_region = attach_region(per_phone, region_dictionary(t.prefix_region))
    return with_region.groupBy("region").agg(F.count("*").alias("subscribers"),
                                             F.sum("signals").alias("signals"))


def dwell_reducer_report(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers of the dwell archive whose counts are all zero or negative.

    These are the phones the busiest-grid job cannot rank (its
    ``REDUCER_ERROR``), with their number of accepted lines and best count.
    """
    lines = loc.accepted(_dwell_lines(spark, root))
    per_phone = lines.groupBy("phone").agg(F.count("*").alias("lines"), F.max("n").alias("best_n"))
    return per_phone.filter(F.col("best_n") <= 0)


def station_day_load(spark: SparkSession, root: str) -> DataFrame:
    """Accepted signalling lines per event day and station, late lines in their event day."""
    return (loc.accepted(validated_signals(spark, root, per_day=True))
            .groupBy("day", "lac", "ci").agg(F.count("*").alias("n")))
