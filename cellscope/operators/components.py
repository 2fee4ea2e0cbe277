"""Connected regions of touching grids.

Grids touch when both coordinates differ by at most one.  Regions are the
connected components of that graph, found with the alternating large-star /
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): every round is a few joins and group-bys, the number of
rounds grows with the logarithm of the component size, and the final edge
set is a star around each component's smallest grid.  The loop keeps its
lineage short with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cellscope.session import checkpoint_root

_SHIFT = 1 << 32
_OFFSET = 1 << 31


def grid_id(x, y):
    """A 64-bit id that orders grids by x, then y."""
    return F.col(x).cast("bigint") * F.lit(_SHIFT) + (F.col(y).cast("bigint") + F.lit(_OFFSET))


def grid_x(node):
    return F.floor(F.col(node) / F.lit(_SHIFT)).cast("int")


def grid_y(node):
    return (F.pmod(F.col(node), F.lit(_SHIFT)) - F.lit(_OFFSET)).cast("int")


def touching_edges(grids: DataFrame) -> DataFrame:
    """Undirected edges (both directions) between distinct touching grids.

    Each grid proposes its eight neighbours, which are then matched against
    the grid set with an equi-join on the neighbour id.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    nodes = grids.select("x", "y").distinct()
    proposals = nodes.select("x", "y", F.explode(offsets).alias("o")).select(
        grid_id("x", "y").alias("u"),
        (F.col("x").cast("bigint") + F.col("o.dx")).alias("nx"),
        (F.col("y").cast("bigint") + F.col("o.dy")).alias("ny"))
    proposals = proposals.select("u", grid_id("nx", "ny").alias("v"))
    ids = nodes.select(grid_id("x", "y").alias("v"))
    return proposals.join(ids, on="v", how="inner").select("u", "v")


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node links every larger neighbour to the smallest of its closed
    # neighbourhood.
    m = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (edges.join(m, on="u").filter(F.col("v") > F.col("u"))
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of
    # them; an edge to a larger neighbour is re-linked from that neighbour.
    low = edges.filter(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    out = (low.join(m, on="u").select(F.col("v").alias("u"), "m")
           .unionByName(m.select("u", "m")))
    return _symmetric(out.select("u", F.col("m").alias("v")))


def _symmetric(edges: DataFrame) -> DataFrame:
    e = edges.filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _materialize(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
    """Checkpoint a distinct edge set and fingerprint it in the same job.

    The fingerprint is the set's size and an XOR of 64-bit edge hashes,
    gathered with ``observe`` while the checkpoint is written.
    """
    obs = Observation(name)
    observed = edges.observe(obs, F.count(F.lit(1)).alias("n"),
                             F.bit_xor(F.xxhash64("u", "v")).alias("h"))
    done = observed.checkpoint()
    metrics = obs.get
    return done, (metrics["n"], metrics["h"])


def component_labels(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``node, label`` (smallest node of its component) for nodes with edges.

    Rounds stop when a round leaves the edge set unchanged, judged by its
    fingerprint, which costs nothing beyond the round's checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    current, sig = _materialize(_symmetric(edges), "edges-0")
    for i in range(max_rounds):
        current, nxt_sig = _materialize(_small_star(_large_star(current)), f"edges-{i + 1}")
        unchanged, sig = nxt_sig == sig, nxt_sig
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label"))
    return labels.withColumnRenamed("u", "node")


def grid_regions(grids: DataFrame) -> DataFrame:
    """Regions of touching grids: ``x, y, region_x, region_y, region_size``.

    A region is a largest set of grids linked by chains of touching pairs;
    it is named after its smallest grid (by x, then y).
    """
    checkpoint_root(grids.sparkSession)
    grids = grids.select("x", "y").distinct().checkpoint()
    nodes = grids.select(grid_id("x", "y").alias("node"))
    labels = component_labels(touching_edges(grids))
    full = nodes.join(labels, on="node", how="left").select(
        "node", F.coalesce("label", "node").alias("label"))
    sizes = full.groupBy("label").agg(F.count("*").alias("region_size"))
    return full.join(sizes, on="label").select(
        grid_x("node").alias("x"), grid_y("node").alias("y"),
        grid_x("label").alias("region_x"), grid_y("label").alias("region_y"), "region_size")
