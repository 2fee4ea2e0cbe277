"""Links among the members of hash buckets, found through star-shaped candidate edges.

All pairs of a bucket would grow with the square of its size.  Here every
bucket names a few centres and proposes only the edges from its members to
them.  Confirmed links merge members into components; buckets that still hold
several components name new centres, until a turn links no two of them.  What
is left of such buckets is then compared pair by pair, on sketches that rule
out most pairs and never a true link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.cells import cell_pairs, cells_of, whole_cells
from cellscope.operators.components import component_labels

#: Edges of two numbers each that may go to every executor.
BROADCAST_EDGES = 200_000
#: Members whose sketches are compared in one task.
CELL_MEMBERS = 4096


def _centres(members: DataFrame, turn: int) -> DataFrame:
    """``bucket, centres``: the members that all others of a bucket are compared with.

    One centre is the member with the largest company over all its buckets,
    which tends to be the text that the others were copied from.  The others,
    two more each turn, are drawn by a hash that differs from bucket to bucket and turn to
    turn, so that similar members meet in some bucket even if that one fails.
    """
    one = F.struct("node", "size", "label")
    drawn = [F.min_by(one, F.xxhash64("node", "bucket", F.lit(100 * turn + i))) for i in range(2 * turn + 2)]
    return members.groupBy("bucket").agg(F.array_distinct(F.array(F.max_by(one, F.struct("company", -F.col("node"))), *drawn)).alias("centres"))


def _star_edges(members: DataFrame, centres: DataFrame, alike: Column) -> DataFrame:
    """``a, b``: every member of a bucket with each of the bucket's centres in another component."""
    return (members.join(centres, "bucket")
            .select("node", F.col("size").alias("size_a"), "label", F.explode("centres").alias("c"))
            .filter("label <> c.label")
            .select("node", "size_a", F.col("c.node").alias("centre"), F.col("c.size").alias("size_b"))
            .filter(alike)
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def _of_edges(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """The texts at the ends of ``edges``; later turns have few, which spares a shuffle of all texts."""
    if edges.count() > BROADCAST_EDGES:
        return texts
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return texts.join(F.broadcast(ends), "node", "left_semi")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after further links, found on the components and not on all their nodes."""
    for end in ("u", "v"):
        named = labels.select(F.col("node").alias(end), "label")
        links = links.join(named, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    roots = component_labels(links).checkpoint()
    moved = (labels.join(roots.select(F.col("node").alias("label"), F.col("label").alias("root")), "label", "left")
             .select("node", F.coalesce("root", "label").alias("label")))
    return moved.unionByName(roots.join(labels, "node", "left_anti"))


def _close(most: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs in one cell, but not yet in one component, whose sketches differ in few enough bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, node, size, label = (batch.column(c).to_numpy() for c in ("cell", "node", "size", "label"))
            bits = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
            for i, j in cell_pairs(cell, np.unique(label, return_inverse=True)[1] + 1):
                limit = most(size[i] + size[j])
                ok = (label[i] != label[j]) & (np.abs(size[i] - size[j]) <= limit)
                i, j, limit = i[ok], j[ok], limit[ok]
                ok = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64) <= limit
                if ok.any():
                    a, b = node[i[ok]], node[j[ok]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return run


def _remaining_edges(members: DataFrame, texts: DataFrame, sketch: Callable, most: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``a, b``: all pairs of a bucket in different components that can be true links."""
    parts = members.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", F.when(F.col("n") <= CELL_MEMBERS, F.lit(1)).otherwise(F.ceil(2 * F.col("n") / CELL_MEMBERS)).cast("bigint").alias("parts"))
    sketches = texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text").mapInArrow(sketch, "node bigint, sketch binary")
    return (members.join(parts, "bucket").select(F.explode(cells_of("bucket", "node", "parts")).alias("cell"), "node", "size", "label")
            .join(sketches, "node").repartition("cell").sortWithinPartitions("cell").mapInArrow(_close(most), "a bigint, b bigint").distinct())


def linked_nodes(buckets: DataFrame, alike: Column, texts: Callable[[DataFrame], DataFrame], confirm: Callable,
                 sketch: Callable, most: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``node, label`` for every linked node; the label is the smallest node of its component.

    ``buckets`` has ``bucket, node, size``.  ``alike`` compares ``size_a`` with
    ``size_b`` and must hold for every true link.  ``texts`` gives ``node, text`` for a
    table of nodes, and may give others too; any text of a node stands for it.
    ``confirm`` maps Arrow batches of ``a, text_a, b, text_b`` to the linked ``a, b``.
    ``sketch`` maps those of ``node, text`` to ``node, sketch``, bits of which linked
    nodes differ in at most ``most`` of the sum of their sizes.
    """
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = buckets.join(shared, "bucket")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = members.drop("n").join(company, "node").withColumn("label", F.col("node")).checkpoint()
    wanted = members.select("node").distinct()
    texts = texts(wanted).join(wanted, "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    tested = labels = None

    def confirmed(edges: DataFrame) -> DataFrame:
        own = _of_edges(texts, edges)
        return (edges.join(own.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(own.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(confirm, "a bigint, b bigint").distinct().checkpoint())

    for turn in count():
        centres = _centres(members, turn).checkpoint()
        edges = _star_edges(members, centres, alike)
        if tested is not None:
            edges = edges.join(tested, ["a", "b"], "left_anti")
        edges = edges.checkpoint()
        new = confirmed(edges)
        tested = edges if tested is None else tested.unionByName(edges)
        if turn and new.isEmpty():
            rest = _remaining_edges(members, texts, sketch, most).join(tested, ["a", "b"], "left_anti").checkpoint()
            new = confirmed(rest)
            return labels if new.isEmpty() else _merged(labels, new.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
        links = new.select(F.col("a").alias("u"), F.col("b").alias("v"))
        labels = (component_labels(links) if labels is None else _merged(labels, links)).checkpoint()
        members = (members.drop("label").join(labels, "node", "left")
                   .withColumn("label", F.coalesce("label", "node")))
        # Centres have met all of their bucket, and a bucket whose members are all linked has nothing left to find.
        members = members.join(centres.select("bucket", F.explode("centres.node").alias("node")), ["bucket", "node"], "left_anti")
        open_ = members.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x <> y")
        members = members.join(open_, "bucket", "left_semi").checkpoint()
