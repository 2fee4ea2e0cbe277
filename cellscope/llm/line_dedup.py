"""Fuzzy removal of lines that repeat across documents.

1. Lines are normalised to lower-case words.  Equal ones collapse into one node.
2. ``k`` edits leave all but ``k`` words of a line in place, so two similar lines
   share one of the ``k + 1`` words that come first in any order common to all
   lines (prefix filtering).  Rare words come first, which keeps buckets small.
3. Lines that share a bucket are confirmed by edit similarity, and connected
   groups keep their first occurrence.  No similar pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cellscope.llm.bitmaps import bitmap, members
from cellscope.llm.cells import GATHERED, MEMBER, PACKED, linked_nodes, packed
from cellscope.llm.words import mix, small_batches, split_words
from cellscope.session import checkpoint_root, stored

#: Least share of the longer line's words that no edit touches.
SIMILARITY = 0.9
#: Word counts are kept in so many slots, and added up in blocks of them.
SLOTS, BLOCK = 1 << 20, 1 << 10
#: Words that occur more often may make buckets too large for one task.
FREQUENT = 1 << 17

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def most_edits(size: np.ndarray | int) -> np.ndarray | int:
    """Edits that a line of ``size`` words may have."""
    return np.floor((1 - SIMILARITY) * size + 1e-9).astype(int)


class Lines:
    """The lines of an Arrow column that have a word, with their words."""

    def __init__(self, column: pa.Array):
        texts = [text.split("\n") for text in column.fill_null("").to_pylist()]
        flat = [line for lines in texts for line in lines]
        self.words = split_words(pa.array(flat, pa.string()), breaks=_PUNCTUATION)
        size = np.diff(self.words.first)
        self.keep = np.flatnonzero(size > 0)
        self.size = size[self.keep]
        self.doc = np.repeat(np.arange(len(texts)), [len(lines) for lines in texts])[self.keep]
        start = np.cumsum([0] + [len(lines) for lines in texts])
        self.number = self.keep - start[self.doc]
        self.first = self.words.first[self.keep]
        self.texts, self.flat = texts, flat
        # A polynomial over the words of each line identifies it.
        place = np.arange(len(self.words.hashes)) - np.repeat(self.words.first[:-1], size)
        self.node = mix(self.sums(mix(self.words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))).view(np.int64)

    def bounds(self) -> np.ndarray:
        """Start and end of each kept line, as ``reduceat`` takes them."""
        return np.column_stack((self.first, self.first + self.size)).ravel()

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        if not len(self.keep):
            return np.zeros(0, dtype=values.dtype)
        return ufunc.reduceat(np.append(values, values[-1:]), self.bounds())[::2]

    def parities(self) -> tuple[np.ndarray, np.ndarray]:
        """128 bits, each telling whether an odd number of words fall on it; an edit changes two at most."""
        bit = np.uint64(1) << (self.words.hashes & np.uint64(63))
        high = (self.words.hashes >> np.uint64(6)) & np.uint64(1) > 0
        return tuple(self.reduce(np.bitwise_xor, np.where(half, bit, np.uint64(0))) for half in (high, ~high))

    def buckets(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rarest words of each different line, one more than it may have edits, without those that no other line has.

        Gives the lines' places and the words' hashes; none for lines that only equal ones are similar to.
        """
        some = np.unique(self.node, return_index=True)[1]
        some = some[most_edits(self.size[some] + 1) > 0]
        size = self.size[some]
        start = np.cumsum(size) - size
        line = np.repeat(np.arange(len(some), dtype=np.min_scalar_type(len(some))), size)
        place = np.arange(len(line)) - np.repeat(start, size)
        hashes = self.words.hashes[np.repeat(self.first[some], size) + place]
        often = counts[hashes & np.uint64(SLOTS - 1)]
        # Words in one order for all lines: by the leading bits of their counts, then by their hashes.
        rank = (often.astype(np.float32).view(np.uint32) >> np.uint32(17)).astype(np.uint64) << np.uint64(49) | hashes >> np.uint64(15)
        order = np.argsort(rank)
        order = order[np.argsort(line[order], kind="stable")]
        first = order[place <= np.repeat(most_edits(size), size)]
        first = first[often[first] > 1]
        line, hashes = line[first], hashes[first]
        new = np.ones(len(first), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
        return some[line[new]], hashes[new]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line stands, and the id of its content; at the end how often words occur, by the last bits of their hashes."""
    names = ["doc_id", "line", "node", "counts"]
    total = np.zeros(SLOTS, dtype=np.int64)
    for batch in small_batches(batches, "text"):
        lines = Lines(batch.column("text"))
        total += np.bincount((lines.words.hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(lines.doc)), pa.array(lines.number, pa.int32()), pa.array(lines.node),
                                          pa.nulls(len(lines.node), pa.binary())], names=names)
    blocks = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).reshape(-1, BLOCK)
    some = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.int32()), pa.array(some), pa.array([blocks[i].tobytes() for i in some], pa.binary())], names=names)


def line_places(documents: DataFrame) -> DataFrame:
    """``doc_id, line, node`` for every line with a word, and ``node, counts`` for the words in each block of slots.

    Both come from one pass over the texts; ``counts`` is null for lines.
    """
    return stored(documents.select(F.col("doc_id").cast("bigint"), "text")
                  .mapInArrow(_places, "doc_id bigint, line int, node bigint, counts binary"), "lines")


def word_counts(places: DataFrame) -> np.ndarray:
    """How often words occur in all documents, by the last bits of their hashes."""
    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own, np.int32).astype(np.int64) for own in rows["counts"].to_pylist())
        return pa.table({"node": rows["node"][:1], "counts": pa.array([np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).tobytes()], pa.binary())})

    rows = places.filter("counts IS NOT NULL").select("node", "counts").groupBy("node").applyInArrow(add, "node bigint, counts binary").toArrow()
    out = np.zeros((SLOTS // BLOCK, BLOCK), dtype=np.int32)
    for block, own in zip(rows["node"].to_pylist(), rows["counts"].to_pylist()):
        out[block] = np.frombuffer(own, np.int32)
    return out.ravel()


def _contents(counts: Broadcast, frequent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The buckets of each different line that unequal ones can be similar to, and what it is compared by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            members = np.concatenate(gathered)
            gathered.clear()
            return packed(members, counts.value[members["bucket"].view(np.uint64) & np.uint64(SLOTS - 1)] > frequent)

        gathered: list[np.ndarray] = []
        for batch in small_batches(batches, "text"):
            lines = Lines(batch.column("text"))
            line, words = lines.buckets(counts.value)
            members = np.empty(len(line), MEMBER)
            members["bucket"], members["node"], members["size"] = words.view(np.int64), lines.node[line], lines.size[line]
            members["odd"], members["odd2"] = (bits.view(np.int64)[line] for bits in lines.parities())
            gathered.append(members)
            if sum(map(len, gathered)) >= GATHERED:
                yield send()
        if gathered:
            yield send()

    return run


def line_words(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, words`` for the lines in ``nodes``: 32 bits of each word's hash, in order."""
    wanted = bitmap(nodes.select(F.col("node").alias("hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            lines = Lines(batch.column("text"))
            own, first = np.unique(lines.node, return_index=True)
            first = first[members(wanted, own)]
            hashes = lines.words.hashes.astype(np.uint32)
            words = [hashes[a:a + n].tobytes() for a, n in zip(lines.first[first], lines.size[first])]
            yield pa.RecordBatch.from_arrays([pa.array(lines.node[first]), pa.array(words, pa.binary())], names=["node", "words"])

    return (documents.select("text").mapInArrow(run, "node bigint, words binary")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def word_edits(a: list[int], b: list[int], most: float = math.inf) -> float:
    """Levenshtein distance between two word sequences, or infinity if it is above ``most``.

    For each number of edits it keeps how far into ``a`` they lead at every
    difference in position (Ukkonen 1985), so similar lines take few steps.
    """
    n, m = len(a), len(b)
    most = int(min(most, max(n, m)))
    reach: dict[int, int] = {}
    for edits in range(most + 1):
        further = {}
        # Both ends meet at the difference in position m - n, which must stay within reach.
        left = most - edits
        for shift in range(max(-edits, m - n - left), min(edits, m - n + left) + 1):
            i = max(reach.get(shift, -2) + 1, reach.get(shift - 1, -2), reach.get(shift + 1, -2) + 1) if edits else 0
            end = min(n, m - shift)
            i = min(i, end)
            if i < 0 or i + shift < 0:
                continue
            while i < end and a[i] == b[i + shift]:
                i += 1
            if i == n and shift == m - n:
                return edits
            further[shift] = i
        reach = further
    return math.inf


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether edits touch few enough words."""
    most = (1 - SIMILARITY) * max(len(a), len(b)) + 1e-9
    if abs(len(a) - len(b)) > most:
        return False
    # Replaced words alone bound the distance from above, and words that the other line lacks from below.
    if len(a) == len(b) and np.count_nonzero(a != b) <= most:
        return True
    a, b = a.tolist(), b.tolist()
    return max(len(set(a).difference(b)), len(set(b).difference(a))) <= most and word_edits(a, b, most) <= most


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, lines`` for documents with lines that an earlier document, or the same one, has already.

    ``lines`` holds the line numbers from 0 and the ids of their contents.
    """
    checkpoint_root(documents.sparkSession)
    places = line_places(documents)
    marks = places.filter("counts IS NULL")
    counts = documents.sparkSession.sparkContext.broadcast(word_counts(places))
    buckets = documents.select("text").mapInArrow(_contents(counts, FREQUENT), PACKED)
    labels = linked_nodes(buckets, partial(line_words, documents), similar, most_edits)
    counts.destroy()
    # Equal lines are counted before groups are, so that a line copied everywhere is one row here.
    lines = (marks.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
             .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    groups = lines.groupBy("label").agg(F.min("first").alias("first"), F.sum("n").alias("n")).filter("n > 1")
    first = lines.select("node", "label").join(groups, "label").select("node", "first")
    return (marks.select("doc_id", "line", "node").join(first, "node").filter("NOT (doc_id <=> first.doc_id AND line = first.line)")
            .groupBy("doc_id").agg(F.collect_set(F.struct("line", "node")).alias("lines")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        lines = Lines(batch.column("text"))
        gone = [{(x["line"], x["node"]) for x in own or ()} for own in batch.column("_lines").to_pylist()]
        drop: list[set[int]] = [set() for _ in gone]
        for doc, number, node in zip(lines.doc.tolist(), lines.number.tolist(), lines.node.tolist()):
            if (number, node) in gone[doc]:
                drop[doc].add(number)
        texts = [text if not out else "\n".join(line for i, line in enumerate(own) if i not in out)
                 for text, own, out in zip(batch.column("text").to_pylist(), lines.texts, drop)]
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_lines"}
        columns |= {"text": pa.array(texts, pa.string()), "removed_lines": pa.array([len(out) for out in drop], pa.int32())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _rows_in(ids: np.ndarray, inside: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows whose ``_id`` may be in the bitmap ``ids``, or all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("_id")
            found = members(ids, own.fill_null(0).to_numpy(zero_copy_only=False)) & own.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found == inside))

    return run


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and their number in ``removed_lines``.

    Of each group of lines linked by similarity, the one in the smallest
    document id, and there the first, stays.  Short lines are similar only if
    their words are equal, and lines without a word always stay.  Null and empty texts are unchanged.
    Documents without an id keep their lines.  Rows that repeat an id and a
    text count as one document.  All other columns are passed on.
    """
    found = stored(repeated_lines(documents).withColumnRenamed("doc_id", "_id").withColumnRenamed("lines", "_lines"), "repeated-lines")
    ids = bitmap(found.filter("_id IS NOT NULL").select(F.col("_id").alias("hash")))
    rows = documents.drop("removed_lines").withColumn("_id", F.col("doc_id").cast("bigint"))
    # Texts that stay as they are need not meet their lines.
    same = rows.mapInArrow(_rows_in(ids, False), rows.schema).drop("_id").withColumn("removed_lines", F.lit(0))
    joined = rows.mapInArrow(_rows_in(ids, True), rows.schema).join(found, "_id", "left").drop("_id")
    schema = StructType([f for f in joined.schema if f.name != "_lines"]).add("removed_lines", IntegerType())
    return same.unionByName(joined.mapInArrow(_without, schema))
