"""Events in time order: stays, silences and the last sighting before an event.

All of these compare successive events of one subscriber or station.  A busy
one may hold a large share of all events, so no task sorts a whole timeline:
it is cut into hours, each hour is worked on by itself, and only a summary of
each hour is put in order afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.timeparts import epoch_hour, epoch_seconds
from cellscope.session import checkpoint_root


def _fold_runs(runs: DataFrame, part: list[str], order: list[str], continues: Column) -> DataFrame:
    """Merge successive runs of a partition where ``continues`` is true.

    ``continues`` compares a row with its predecessor, whose grid and hour are
    ``before.x``, ``before.y`` and ``before.hour``.  The results keep the columns
    of their first run; ``place`` counts the signals before them, and ``edge``
    marks the first and last of a partition.  A merged run ends where the next
    one starts, so all of this follows from one sort and no group is held in memory.
    """
    ordered = Window.partitionBy(*part).orderBy(*order)
    so_far, whole = (ordered.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, Window.unboundedFollowing))
    marked = runs.select(
        "*", F.lag(F.struct("x", "y", "hour", "last_seen")).over(ordered).alias("before"),
        (F.sum("signals").over(so_far) - F.col("signals")).alias("place"),
        F.struct(F.last("last_seen").over(whole).alias("last_seen"), F.sum("signals").over(whole).alias("place")).alias("end"))
    starts = marked.filter(~continues).withColumn("next", F.lead(F.struct("before.last_seen", "place")).over(ordered))
    stop = F.coalesce("next", "end")
    return starts.select(*dict.fromkeys([*part, "hour"]), "arrived", "x", "y", stop["last_seen"].alias("last_seen"),
                         (stop["place"] - F.col("place")).alias("signals"), "place",
                         (F.col("before").isNull() | F.col("next").isNull()).alias("edge"))


def subscriber_stays(signals: DataFrame) -> DataFrame:
    """Longest runs of successive signals in one grid, per phone.

    ``signals`` has ``phone, event_time, x, y``; signals of one moment are
    ordered by grid.  Runs are first found within each hour.  An hour's first
    and last run may go on in another hour, so these are compared along the
    whole timeline; all runs between them are complete.
    """
    same_grid = F.coalesce((F.col("before.x") == F.col("x")) & (F.col("before.y") == F.col("y")), F.lit(False))
    moments = signals.select("phone", epoch_hour("event_time").alias("hour"), F.col("event_time").alias("arrived"),
                             F.col("event_time").alias("last_seen"), "x", "y", F.lit(1).cast("bigint").alias("signals"))
    runs = _fold_runs(moments, ["phone", "hour"], ["arrived", "x", "y"], same_grid)
    runs = runs.withColumn("inner_hour", F.when(~F.col("edge"), F.col("hour")))
    stays = _fold_runs(runs.drop("edge").withColumnRenamed("place", "rank"), ["phone", "inner_hour"], ["hour", "rank"],
                       same_grid & (F.col("before.hour") != F.col("hour")))
    return stays.select("phone", "arrived", "x", "y", "last_seen", "signals")


def _silence(start: str, end: str) -> Column:
    """A silence that sorts by length, then by how early it starts; null without a start."""
    return F.when(F.col(start).isNotNull(), F.struct(
        (epoch_seconds(end) - epoch_seconds(start)).alias("seconds"), (-epoch_seconds(start)).alias("earliness"),
        F.col(start).alias("start"), F.col(end).alias("end")))


def station_silences(signals: DataFrame) -> DataFrame:
    """Longest time between successive signals of each station, and when it was last heard.

    ``signals`` has ``lac, ci, event_time``.  Each hour of a station becomes
    its first and last moment and its longest silence; the silences between
    hours follow from these.  Of equally long silences the earliest counts.
    """
    station = ["lac", "ci"]
    moments = signals.select(*station, "event_time").distinct().withColumn("hour", epoch_hour("event_time"))
    within = Window.partitionBy(*station, "hour").orderBy("event_time")
    hours = (moments.withColumn("before", F.lag("event_time").over(within)).groupBy(*station, "hour")
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                  F.max(_silence("before", "event_time")).alias("inner")))
    along = Window.partitionBy(*station).orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(along))
    longest = hours.groupBy(*station).agg(
        F.max("last").alias("last_seen"), F.max(F.greatest("inner", _silence("before", "first"))).alias("s"))
    return longest.select(*station, "last_seen", F.col("s.start").alias("silent_from"),
                          F.col("s.end").alias("silent_to"), F.col("s.seconds").alias("silent_seconds"))


def last_sightings(events: DataFrame, signals: DataFrame) -> DataFrame:
    """Add to each event where its phone was last seen strictly before it.

    ``events`` has ``phone, event_time`` and any other columns except
    ``seen_at, x, y``, which are added; ``signals`` has ``phone, event_time,
    x, y``.  Among sightings of one moment the greatest grid counts.  Both are
    checkpointed together once, because the hours' last sightings and the
    events are taken from the same rows.
    """
    checkpoint_root(events.sparkSession)
    own = F.struct(*[F.col(f"`{c}`") for c in events.columns]).alias("event")
    sightings = signals.groupBy("phone", "event_time").agg(F.max(F.struct("x", "y")).alias("grid"))
    rows = events.select("phone", "event_time", own).unionByName(
        sightings.select("phone", "event_time", F.struct(F.col("event_time").alias("seen_at"), "grid.x", "grid.y").alias("seen")),
        allowMissingColumns=True).withColumn("hour", epoch_hour("event_time")).checkpoint()
    # At equal times events (without a sighting) sort first, so they see strictly earlier ones only.
    within = Window.partitionBy("phone", "hour").orderBy("event_time", F.col("seen").asc_nulls_first())
    along = Window.partitionBy("phone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("seen", F.last("seen", ignorenulls=True).over(within)).filter("event IS NOT NULL")
    earlier = (rows.groupBy("phone", "hour").agg(F.max("seen").alias("seen"))
               .select("phone", "hour", F.max("seen").over(along).alias("earlier")))
    return (found.join(earlier, ["phone", "hour"], "left")
            .select("event.*", F.coalesce("seen", "earlier").alias("seen")).select(*events.columns, "seen.*"))


def outage_impact(silences: DataFrame, stays: DataFrame) -> DataFrame:
    """Subscribers whose stays overlap a station's silence, and the seconds they share with it.

    ``silences`` has one row per station with its grid (``lac, ci, x, y,
    silent_from, silent_to``), ``stays`` the result of ``subscriber_stays``.
    A grid holds few stations with one silence each, so the join on the grid
    pairs every stay with few silences; the seconds are added up per phone
    first, which makes counting phones a plain count.
    """
    station = ["lac", "ci", "silent_from", "silent_to"]
    affected = silences.select(*station, "x", "y").join(stays, ["x", "y"]).filter("arrived < silent_to AND last_seen > silent_from")
    affected = affected.withColumn("start", F.greatest("arrived", "silent_from")).withColumn("end", F.least("last_seen", "silent_to"))
    per_phone = affected.groupBy("lac", "ci", "phone").agg(F.sum(epoch_seconds("end") - epoch_seconds("start")).alias("seconds"))
    impact = per_phone.groupBy("lac", "ci").agg(F.count("*").alias("subscribers"), F.sum("seconds").alias("subscriber_seconds"))
    return (silences.select(*station).join(impact, ["lac", "ci"], "left")
            .select(*station, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("subscribers", "subscriber_seconds")]))
