"""Near-duplicate documents by one-permutation MinHash.

1. A document's set holds the hashes of its distinct 5-word shingles.  Equal
   sets collapse into one node, so a page copied a million times costs one.
2. One permutation gives every signature: the hash range is cut into bins and
   each keeps its smallest hash; empty bins borrow from a random full one
   (optimal densification, Shrivastava 2017).
3. Groups of bins form banded buckets.  A bucket proposes only the edges from
   its members to a few centres, so edges grow with the members and not with
   their square.
4. Every edge is confirmed on the full shingle sets.  Buckets whose members are
   not yet all linked try further centres until no new link turns up, and
   then compare all remaining pairs.
5. Connected components name each group after its smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.stars import linked_nodes
from cellscope.llm.words import mix, shingle_sets, small_batches, split_words
from cellscope.session import checkpoint_root

SHINGLE_WORDS = 5
#: 30 bands of 5 bins: a pair at similarity 0.8 misses every bucket once in 140,000 times.
BANDS, ROWS = 30, 5
#: Bits in the sketch of a set; each tells whether an odd number of shingles fall on it.
SKETCH_BITS = 4096

_BINS = BANDS * ROWS
_PROBES = np.random.default_rng(3).integers(0, _BINS, (96, _BINS))
_WEIGHTS = np.random.default_rng(4).integers(1, 1 << 63, _BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bin_minima(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash with optimal densification: one row of bins for each non-empty set."""
    out = np.zeros((len(sets), _BINS), dtype=np.uint64)
    full = np.zeros((len(sets), _BINS), dtype=bool)
    for row, s in enumerate(sets):
        # The hashes are sorted, and so are their bins: the first of a bin is its smallest.
        bins = ((s >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
        out[row, bins[first]] = s[first]
        full[row, bins[first]] = True
    row, col = np.nonzero(~full)
    for probe in _PROBES:
        if not len(row):
            return out
        source = probe[col]
        hit = full[row, source]
        out[row[hit], col[hit]] = out[row[hit], source[hit]]
        row, col = row[~hit], col[~hit]
    for r in np.unique(row):  # sets of very few shingles: the next full bin around the circle
        bins = np.flatnonzero(full[r])
        empty = col[row == r]
        out[r, empty] = out[r, bins[np.searchsorted(bins, empty) % len(bins)]]
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    parts = (minima * _WEIGHTS).reshape(len(minima), BANDS, ROWS).sum(axis=2, dtype=np.uint64)
    return mix(parts + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(split_words(batch.column("text")), SHINGLE_WORDS)
        some = np.array([len(s) > 0 for s in sets])
        keys = band_keys(bin_minima([s for s in sets if len(s)]))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(mix(s * np.uint64(2) + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
            pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(some * BANDS))).astype(np.int32), keys.ravel()),
        ], names=["doc_id", "n_shingles", "set_hash", "bands"])


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands``: set size, a hash of the whole set, and bucket keys."""
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_hash bigint, bands array<bigint>")


def _similar(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a", "text_b"):
            a, b = (shingle_sets(split_words(batch.column(c)), SHINGLE_WORDS) for c in ("text_a", "text_b"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
            union = np.array([len(x) + len(y) for x, y in zip(a, b)]) - both
            yield batch.select(["a", "b"]).filter(pa.array((100 * both >= percent * union) & (union > 0)))

    return confirm


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(split_words(batch.column("text")), SHINGLE_WORDS)
        bits = [np.packbits(np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1 > 0).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bits, pa.binary())], names=["node", "sketch"])


def _most_apart(percent: int, sizes: np.ndarray) -> np.ndarray:
    """Shingles that only one of two similar sets may have, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their shingle sets share at least
    ``percent`` of their union; ``component_id`` is the smallest id that links
    lead to.  Rows that repeat an id each go by their own text.  Null and empty texts have no shingles and no links.  A row without
    an id takes the component of documents with an equal set, or stands alone
    with a null component, and is then kept.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    marked = signatures(documents).checkpoint()
    nodes = (marked.filter("set_hash IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_hash")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
             .checkpoint())
    buckets = nodes.select(F.explode("bands").alias("bucket"), "node", "size")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    labels = linked_nodes(buckets, alike, lambda _: texts, _similar(percent), _sketches, partial(_most_apart, percent))
    named = (nodes.select("set_hash", "node").join(labels, "node", "left")
             .select("set_hash", F.coalesce("label", "node").alias("component")))
    component = F.when(F.col("set_hash").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return (marked.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def keep_one_of_each(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, with all their columns."""
    dropped = near_duplicates(documents, percent).filter("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
