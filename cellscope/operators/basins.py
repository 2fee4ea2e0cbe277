"""Basins of a graph in which every node points to at most one other.

Following the pointers from any node ends at a node without a target of its
own or in a loop.  Pointer doubling finds that end in as many rounds as the
longest path has binary digits: each round joins the pointers with themselves
and so doubles the number of steps that a pointer stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import checkpoint_root


def follow_targets(targets: DataFrame) -> DataFrame:
    """``node, centre`` for every node of ``targets`` (``node, target``; one row per node).

    A null target, or the node itself, is an end and its own centre; the
    centre of a loop is its smallest node.  Every target must also be a node.

    ``ahead`` is the node some number of steps on, ``lowest`` the smallest
    node on those steps.  The search is over once two things no longer change
    when the steps double: the number of different nodes ahead (then all of
    them lie in loops or are ends) and every ``lowest`` (then the steps go
    round each loop).
    """
    checkpoint_root(targets.sparkSession)
    steps = targets.select("node", F.coalesce("target", "node").alias("ahead"), F.col("node").alias("lowest"),
                           F.lit(True).alias("changed")).checkpoint()
    ends = None
    while True:
        nodes_ahead, changed = steps.agg(F.count_distinct("ahead"), F.count_if("changed")).first()
        if nodes_ahead == ends and not changed:
            break
        ends = nodes_ahead
        onward = _onward(steps)
        lowest = F.least("lowest", "next_lowest")
        steps = (steps.drop("changed").join(onward, "ahead")
                 .select("node", F.col("next").alias("ahead"), lowest.alias("lowest"),
                         (lowest != F.col("lowest")).alias("changed")).checkpoint())
    return steps.join(_onward(steps), "ahead").select("node", F.col("next_lowest").alias("centre"))


def _onward(steps: DataFrame) -> DataFrame:
    """The steps of each node, named for a join with the nodes that are ahead of others."""
    return steps.select(F.col("node").alias("ahead"), F.col("ahead").alias("next"), F.col("lowest").alias("next_lowest"))


def commute_basins(flows: DataFrame) -> DataFrame:
    """Group grids by where following the strongest commuting flow from each of them ends.

    ``flows`` has ``home_x, home_y, work_x, work_y, subscribers``.  Each grid
    points to the work grid of most of its residents, ties going to the
    smaller grid.
    """
    checkpoint_root(flows.sparkSession)
    flows = flows.select(F.struct(F.col("home_x").alias("x"), F.col("home_y").alias("y")).alias("home"),
                         F.struct(F.col("work_x").alias("x"), F.col("work_y").alias("y")).alias("work"),
                         "subscribers").checkpoint()
    strongest = F.min_by("work", F.struct(-F.col("subscribers"), "work"))
    homes = flows.groupBy(F.col("home").alias("node")).agg(strongest.alias("target"), F.sum("subscribers").alias("residents"))
    works = flows.select(F.col("work").alias("node")).distinct()
    grids = works.join(homes, "node", "full").select("node", "target", F.coalesce("residents", F.lit(0)).alias("residents")).checkpoint()
    placed = follow_targets(grids).join(grids.drop("target"), "node")
    basins = placed.groupBy("centre").agg(F.count("*").alias("basin_size"), F.sum("residents").alias("basin_subscribers"))
    return placed.join(basins, "centre").select(
        "node.x", "node.y", F.col("centre.x").alias("basin_x"), F.col("centre.y").alias("basin_y"),
        "basin_size", "basin_subscribers")
