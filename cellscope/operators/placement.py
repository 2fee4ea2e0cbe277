"""Places for stations that the dictionary lacks, from where their subscribers were seen around the same time.

A subscriber may hold a large share of all signals, so no task works on a whole
timeline: it is cut into pieces as long as the search reaches.  The nearest
sighting is then in the same piece, or it is the last one of the piece before
or the first one of the piece after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.timeparts import epoch_seconds
from cellscope.session import stored

#: Seconds between a signal and a sighting that may place it.
REACH = 1800


def _latest(second: str = "second") -> Column:
    """Sorts the latest sighting, and of that moment the smallest grid, as the greatest."""
    return F.when(F.col("x").isNotNull(), F.struct(F.col(second).alias("second"), (-F.col("x").cast("bigint")).alias("x"), (-F.col("y").cast("bigint")).alias("y")))


def _earliest() -> Column:
    return F.when(F.col("x").isNotNull(), F.struct("second", F.col("x").cast("bigint").alias("x"), F.col("y").cast("bigint").alias("y")))


def nearest_grids(signals: DataFrame, reach: int = REACH) -> DataFrame:
    """``phone, lac, ci, x, y``: the grid that each signal without one takes, null if none is near.

    ``signals`` has ``phone, event_time, lac, ci, x, y``.  The sighting nearest
    in time counts, at most ``reach`` seconds away; of equally near ones the
    earlier, then the smaller x and y.  Signals that are equal in all columns
    give one row.
    """
    placed = F.col("x").isNotNull()
    rows = signals.select("phone", epoch_seconds("event_time").alias("second"), F.when(~placed, F.col("lac")).alias("lac"),
                          F.when(~placed, F.col("ci")).alias("ci"), "x", "y").distinct()
    # Stored once, since both the pieces' ends and the signals in them are taken from these rows.
    rows = stored(rows.withColumn("piece", F.floor(F.col("second") / reach)), "sightings")
    part = Window.partitionBy("phone", "piece")
    inside = (rows.withColumn("before", F.max(_latest()).over(part.orderBy("second").rangeBetween(Window.unboundedPreceding, 0)))
              .withColumn("after", F.min(_earliest()).over(part.orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, 0)))
              .filter("x IS NULL").drop("x", "y"))
    ends = rows.filter(placed).groupBy("phone", "piece").agg(F.max(_latest()).alias("last"), F.min(_earliest()).alias("first"))
    around = (ends.select("phone", F.explode(F.array(
        F.struct((F.col("piece") + 1).alias("piece"), F.col("last").alias("earlier"), F.lit(None).cast(ends.schema["first"].dataType).alias("later")),
        F.struct((F.col("piece") - 1).alias("piece"), F.lit(None).cast(ends.schema["last"].dataType).alias("earlier"), F.col("first").alias("later")))).alias("e"))
              .select("phone", "e.*").groupBy("phone", "piece").agg(F.max("earlier").alias("earlier"), F.min("later").alias("later")))

    def choice(name: str, sign: int) -> Column:
        away = F.abs(F.col(f"{name}.second") - F.col("second"))
        return F.when(away <= reach, F.struct(away.alias("away"), F.col(f"{name}.second").alias("at"),
                                              (sign * F.col(f"{name}.x")).alias("x"), (sign * F.col(f"{name}.y")).alias("y")))

    best = F.least(choice("before", -1), choice("earlier", -1), choice("after", 1), choice("later", 1))
    return (inside.join(around, ["phone", "piece"], "left").withColumn("best", best)
            .select("phone", "lac", "ci", F.col("best.x").cast("int").alias("x"), F.col("best.y").cast("int").alias("y")))


def place_stations(signals: DataFrame, reach: int = REACH) -> DataFrame:
    """The likeliest grid of each station whose signals have none: ``lac, ci, x, y, votes, phones``.

    Every phone has one vote for each grid that a signal of its takes.  The
    grid with most votes wins, ties going to the smaller x, then y.  Stations
    without votes have no grid.
    """
    taken = nearest_grids(signals, reach).distinct()
    # One row of each phone and station is marked, so that adding up the marks counts phones.
    own = Window.partitionBy("lac", "ci", "phone").orderBy("x", "y")
    grids = (taken.withColumn("mark", (F.row_number().over(own) == 1).cast("int")).groupBy("lac", "ci", "x", "y")
             .agg(F.count("x").alias("votes"), F.sum("mark").alias("phones")))
    best = F.min(F.when(F.col("x").isNotNull(), F.struct((-F.col("votes")).alias("votes"), "x", "y"))).alias("best")
    return (grids.groupBy("lac", "ci").agg(best, F.sum("phones").alias("phones"))
            .select("lac", "ci", "best.x", "best.y", F.coalesce(-F.col("best.votes"), F.lit(0)).cast("bigint").alias("votes"), "phones"))
