"""Documents that contain benchmark items, edited ones included.

1. A document is read in windows as long as the items.  Only windows with enough
   word pairs of the benchmark go on.  An edit changes two pairs at most, so a
   window without them can't be an item.
2. The CGK embedding maps such a window to a longer word sequence by a random
   walk over it, so that few edits become few differing positions.
3. Each of several walks samples some positions as a key.  Windows and items that
   share a key are candidates; the number of walks sets the recall.
4. Candidates are confirmed by the exact edit distance, in words.

What every task gets of the benchmark are two bitmaps of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.bitmaps import bitmap, members
from cellscope.llm.words import mix, small_batches, split_words

#: Items of fewer words are too short to tell a copy from common speech; they are left out.
LEAST_WORDS = 8
#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2
#: With 3 positions in each key, 16 walks find an item with a third of its embedding changed 99.6 % of the time.
WALKS, SAMPLED = 16, 3

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Window lengths, each about an eighth longer than the one before.
SIZES = np.unique((LEAST_WORDS * 1.125 ** np.arange(60)).astype(int))


def window_size(words: int) -> int:
    """The longest window that an item fills."""
    return int(SIZES[np.searchsorted(SIZES, words, side="right") - 1])


@lru_cache
def _walk(number: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng((7, number))
    return draw.integers(1, 1 << 63, 3 * int(SIZES[-1]), dtype=np.uint64) | np.uint64(1), np.sort(draw.random(SAMPLED))


def window_keys(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``WALKS`` keys for the window of ``size`` words at each start."""
    out = np.empty((len(starts), WALKS), dtype=np.uint64)
    for number in range(WALKS):
        factors, places = _walk(number)
        sampled = set((places * 1.6 * size).astype(int).tolist())
        at, key = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), number * 1000 + size, dtype=np.uint64)
        for step in range(max(sampled) + 1):
            word = hashes[starts + np.minimum(at, size - 1)]
            if step in sampled:
                key = mix(key ^ np.where(at < size, word, np.uint64(0)))
            at += ((word * factors[step]) >> np.uint64(63)).astype(np.int64)
        out[:, number] = key
    return out


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash for each word and the next one."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"), breaks=_PUNCTUATION)
        rows = []
        for item, a, b in zip(batch.column("item_id").to_pylist(), words.first.tolist(), words.first[1:].tolist()):
            if b - a >= LEAST_WORDS:
                size = window_size(b - a)
                keys = window_keys(words.hashes, np.array([a]), size)[0]
                rows.append((item, words.text(a, b), size, keys.view(np.int64).tolist(), word_pairs(words.hashes[a:b]).view(np.int64).tolist()))
        columns = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                                         names=["item_id", "item", "size", "keys", "pairs"])


def plain_words(text: str) -> list[str]:
    """The words of a lower-case text as they are compared, without ASCII punctuation."""
    return [word for word in text.encode().translate(_TABLE).decode().split(" ") if word]


_TABLE = bytes(32 if c in _PUNCTUATION or c in b"\t\n\r\x0b\x0c" else c for c in range(256))


def closest_passage(item: list[str], passage: list[str]) -> tuple[int, int]:
    """Fewest word edits that turn some stretch of ``passage`` into ``item``, and where that ends."""
    n = len(passage)
    codes: dict[str, int] = {}
    text = np.array([codes.setdefault(w, len(codes)) for w in passage], dtype=np.int64)
    steps, row = np.arange(n + 1), np.zeros(n + 1, dtype=np.int64)
    for word in item:
        new = np.empty(n + 1, dtype=np.int64)
        new[0] = row[0] + 1
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != codes.get(word, -1)))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(1 << 14)
    def edits(item: str, passage: str) -> tuple[int, int, int]:
        own = plain_words(item)
        return *closest_passage(own, plain_words(passage)), len(own)

    for batch in batches:
        found = [edits(*pair) for pair in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist())]
        near = pa.array([e <= EDITS * n for e, _, n in found], pa.bool_())
        start = [begin + max(0, end - n) for begin, (_, end, n) in zip(batch.column("begin").to_pylist(), found)]
        out = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(start, pa.int64()), pa.array([1 - e / n for e, _, n in found], pa.float64())],
                                         names=["doc_id", "item_id", "start", "similarity"])
        yield out.filter(near)


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start`` for every document and benchmark item in it.

    ``similarity`` is the share of the item's words that no edit touches, and
    ``start`` the number of words before its best place.  Case, punctuation
    and white space don't count.  Null and empty texts contain nothing, and
    items of fewer than ``LEAST_WORDS`` words are not searched for.  Rows that
    repeat an id give one result for both.
    """
    items = (benchmark.select(F.col("item_id").cast("bigint"), F.lower("text").alias("text"))
             .mapInArrow(_item_rows, "item_id bigint, item string, size int, keys array<bigint>, pairs array<bigint>").checkpoint())
    pairs = bitmap(items.select(F.explode("pairs").alias("hash")))
    wanted = bitmap(items.select(F.explode("keys").alias("hash")))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most one for each of SIZES

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), breaks=_PUNCTUATION)
            known = np.concatenate(([0], np.cumsum(members(pairs, word_pairs(words.hashes)), dtype=np.int32)))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            rows, places, keys = [], [], []
            for size in sizes:
                if len(owner) < size:
                    continue
                # All of an item's edits may lie in the part that the window covers.
                start = np.flatnonzero(known[size - 1:] - known[:-size + 1] >= size - 1 - 2 * EDITS * 1.125 * (size + 1))
                start = start[owner[start] == owner[start + size - 1]]
                own = window_keys(words.hashes, start, size)
                i, walk = np.nonzero(members(wanted, own))
                rows.append(start[i])
                keys.append(own[i, walk])
                places.append(np.full(len(i), size))
            start, size, key = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (rows, places, keys))
            first, last = words.first[owner[start]], words.first[owner[start] + 1]
            begin = np.maximum(first, start - 4)
            text = [words.text(a, b) for a, b in zip(begin, np.minimum(last, start + (1.4 * size).astype(np.int64) + 4))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[start])), pa.array(begin - first, pa.int64()), pa.array(key.astype(np.uint64).view(np.int64)), pa.array(text, pa.string())],
                names=["doc_id", "begin", "key", "passage"])

    found = documents.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text")).mapInArrow(windows, "doc_id bigint, begin bigint, key bigint, passage string")
    candidates = found.join(items.select("item_id", "item", F.explode("keys").alias("key")), "key").select("doc_id", "item_id", "begin", "item", "passage")
    return (candidates.mapInArrow(_confirm, "doc_id bigint, item_id bigint, start bigint, similarity double")
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start")))


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = find_items(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, F.col("doc_id") == F.col("_found"), "left_anti")
