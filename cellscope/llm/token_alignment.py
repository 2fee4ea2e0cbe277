"""How two tokenizers cut the same texts.

Tokens of both tokenizers are placed on the bytes of a text.  Where tokens of
both end, a group ends; tokens that share bytes are linked.  How often an id
pair is linked in the whole corpus tells which tokens correspond.

Equal texts are tokenized and aligned once: texts are shuffled whole, each
distinct one counts as often as it occurs, and its measures are joined back to
the documents.  Counts of frequent pairs, whose number has a fixed bound, are
sent to every task; links of all other pairs are joined with theirs.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.words import small_batches
from cellscope.session import stored

#: A pair with at least this share of all links is frequent, so there are at most so many of them.
FREQUENT_PAIRS = 1 << 20
#: Bytes of words and their ids that a Python worker remembers.
CACHE_BYTES = 3 << 26
#: Links that a task collects before it adds them up.
BUFFERED_LINKS = 1 << 22

#: A space that touches other white space or an end of the text.
_JOINED_SPACE = re.compile(r" \s|\s |\A | \Z")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def split_at_spaces(text: str) -> list[str]:
    """Cut a text at single spaces between other characters; an empty text has no parts.

    Tokens of either tokenizer hold such a space only at their start, so the
    parts, each with a space before it, have the same tokens as the whole.
    """
    return _SINGLE_SPACE.split(text) if _JOINED_SPACE.search(text) else text.split(" ") if text else []


def _byte_symbols() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes.

    Printable bytes stand for themselves; the others, in order, are the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """Measures and groups of several texts, and the links of text ``i`` in ``first[i]:first[i + 1]``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    first: np.ndarray
    pairs: np.ndarray  # different links of a text, as a * size_b + b for ids a and b
    counts: np.ndarray  # how often the text has them


class Aligner:
    """Two tokenizers with the bytes that their tokens stand for."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_file)
        size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        if size_a * self.size_b > 1 << 32:
            raise ValueError("the vocabularies have more than 2^32 pairs of ids")
        symbols = _byte_symbols()
        tokens = map(self.a.id_to_token, range(size_a))
        self.bytes_a = [bytes(symbols.get(c, 32) for c in token or "") for token in tokens]
        pieces = map(self.b.id_to_piece, range(self.size_b))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([*map(len, spelt)]) for spelt in (self.bytes_a, self.bytes_b))
        # Ids as they are written in groups: what follows depends on whether a group's half ends.
        self.written = [f"{i}{mark}".encode() for size, end in ((size_a, "|"), (self.size_b, ";")) for i in range(size) for mark in (",", end)]
        self.written_length = np.array([*map(len, self.written)])
        self._forget()

    def _forget(self) -> None:
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.misspelt: set[str] = set()
        self.remembered = 0

    def _learn(self, words: list[str]) -> None:
        encoded = self.a.encode_batch([" " + word for word in words], add_special_tokens=False)
        for word, a, b in zip(words, (e.ids for e in encoded), self.b.encode(words, num_threads=1)):
            if not b"".join(map(self.bytes_a.__getitem__, a)) == (" " + word).encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                self.misspelt.add(word)
            self.ids_a[word], self.ids_b[word] = array("I", a).tobytes(), array("I", b).tobytes()
            self.remembered += 300 + 2 * len(word) + 4 * (len(a) + len(b))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of both tokenizers for each text; none if they don't spell the text with a space before it."""
        if self.remembered > CACHE_BYTES:
            self._forget()
        split = [*map(split_at_spaces, texts)]
        if new := list({word for words in split for word in words if word not in self.ids_a}):
            self._learn(new)
        return [(b"", b"") if self.misspelt and not self.misspelt.isdisjoint(words) else
                (b"".join(map(self.ids_a.__getitem__, words)), b"".join(map(self.ids_b.__getitem__, words))) for words in split]

    def align(self, texts: list[str]) -> Alignment:
        """Align several texts at once, as if they were one."""
        packed = [*zip(*self.encode(texts))]
        a, b = (np.frombuffer(b"".join(ids), dtype=np.uint32).astype(np.int64) for ids in packed)
        first_a, first_b = (np.cumsum([0, *map(len, ids)]) // 4 for ids in packed)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        text_ends = np.append(0, ends_a)[first_a]

        ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        again = np.append(ends[1:] == ends[:-1], False)[:len(ends)]
        common, ends = ends[again], ends[~again]
        links = a[np.searchsorted(ends_a, ends)] * self.size_b + b[np.searchsorted(ends_b, ends)]
        first_link = np.searchsorted(ends, text_ends, side="right")
        owner = np.repeat(np.arange(len(texts)), np.diff(first_link))
        pairs, counts = np.unique((owner << 32 | links).astype(np.uint64), return_counts=True)

        first_group = np.searchsorted(common, text_ends, side="right")
        # A token is written behind its own side's earlier tokens and the other side's tokens of earlier groups;
        # second ids also follow the first ids of their own group.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[place_a] = 2 * a + np.append(group_a[1:] != group_a[:-1], True)[:len(a)]
        written[place_b] = 2 * (len(self.length_a) + b) + np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
        line = b"".join(map(self.written.__getitem__, written.tolist()))
        at = np.append(0, np.cumsum(self.written_length[written]))[first_a + first_b].tolist()
        return Alignment(np.diff(first_a), np.diff(first_b), np.diff(first_group), np.diff(first_link),
                         [line[x:max(x, y - 1)] for x, y in zip(at, at[1:])],
                         np.searchsorted(pairs >> np.uint64(32), np.arange(len(texts) + 1)), pairs.astype(np.uint32), counts.astype(np.uint32))


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """The tokenizers of a Python worker, loaded once for all its tasks."""
    return Aligner(byte_file, piece_file)


def _aligned_texts(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per text: its measures, and its different links with their numbers as packed integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in small_batches(batches, "text"):
            found = aligner.align(batch.column("text").to_pylist())
            digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in found.groups]
            ends = pa.array(4 * found.first, pa.int32()).buffers()[1]
            packed = [pa.Array.from_buffers(pa.binary(), len(digests), [None, ends, pa.py_buffer(column)]) for column in (found.pairs, found.counts)]
            columns = [pa.array(column, pa.int64()) for column in found[:4]] + [pa.array(digests, pa.string()), *packed]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("copies"), *columns],
                                             names=[column.split()[0] for column in schema.split(", ")])

    schema = ("digest string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "groups_sha256 string, pairs binary, counts binary")
    return texts.mapInArrow(run, schema)


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32)


def _add_up(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, dtype=int)
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many links of the corpus have each id pair, copies of a text included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, added = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64), 0
        for batch in small_batches(batches, "pairs"):
            lengths = [len(packed) // 4 for packed in batch.column("pairs").to_pylist()]
            more = _unpack(batch.column("counts")) * np.repeat(batch.column("copies").to_numpy(), lengths)
            pairs, counts = np.append(pairs, _unpack(batch.column("pairs"))), np.append(counts, more)
            if len(pairs) > 2 * added + BUFFERED_LINKS:
                pairs, counts = _add_up(pairs, counts)
                added = len(pairs)
        pairs, counts = _add_up(pairs, counts)
        for at in range(0, len(pairs), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[at:at + (1 << 16)].astype(np.int64)), pa.array(counts[at:at + (1 << 16)])], names=["pair", "n"])

    partial = aligned.select("copies", "pairs", "counts").mapInArrow(run, "pair bigint, n bigint")
    return partial.groupBy("pair").agg(F.sum("n").alias("n"))


def _measured_texts(spark: SparkSession, aligned: DataFrame, counted: DataFrame) -> DataFrame:
    """The texts with sums over the links of frequent pairs, and their other links as a list ``rare``."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    table = counted.filter(F.col("n") >= total / FREQUENT_PAIRS).orderBy("pair").toArrow()
    frequent = spark.sparkContext.broadcast([table.column(name).to_numpy() for name in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        known = known.astype(np.uint32)
        for batch in small_batches(batches, "pairs"):
            ends = np.cumsum([0] + [len(packed) // 4 for packed in batch.column("pairs").to_pylist()])
            pairs, counts = _unpack(batch.column("pairs")), _unpack(batch.column("counts")).astype(np.int64)
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            place = place[found]
            sums = []
            for value in (best, n):
                worth = np.zeros(len(pairs) + 1, dtype=np.int64)
                worth[1:][found] = value[place] * counts[found]
                sums.append(pa.array(np.diff(np.cumsum(worth)[ends])))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found].astype(np.int64)), pa.array(counts[~found])], names=["pair", "times"])
            ends = np.append(0, np.cumsum(~found))[ends]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in kept], *sums, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                names=[*kept, "n_best", "count_sum", "rare"])

    kept = ["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = ("digest string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: bigint>>")
    return aligned.select(*kept, "pairs", "counts").mapInArrow(run, schema)


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Measures of each document's alignment between a byte-level and a piece tokenizer.

    ``byte_file`` is read by tokenizers and gets each text with a space before
    it; ``piece_file`` is read by sentencepiece, which adds that space itself.
    Both must be readable on every executor.

    ``n_a, n_b`` count tokens, ``n_groups`` groups and ``n_links`` linked pairs
    of tokens; ``n_best`` counts the links whose id pair is the most frequent
    of its second id, ties included, and ``count_sum`` adds up the frequencies
    of all links' id pairs.  ``groups_sha256`` is a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or not spelt
    by their tokens have zeros and an empty digest.  Only ``doc_id`` and
    ``text`` are read, and every row counts, also those that repeat an id.
    """
    spark = documents.sparkSession
    texts = documents.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(_aligned_texts(texts.select("text", "copies", F.sha2("text", 256).alias("digest")), byte_file, piece_file), "aligned")
    counts = pair_counts(aligned).withColumn("id_b", F.col("pair") % _aligner(byte_file, piece_file).size_b).checkpoint()
    highest = counts.groupBy("id_b").agg(F.max("n").alias("highest"))
    counted = counts.join(highest, "id_b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint()
    measured = stored(_measured_texts(spark, aligned, counted), "measured")
    rare = measured.select("digest", F.inline("rare")).join(counted, "pair").groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    whole = measured.drop("rare").join(rare, "digest", "left").select(
        "digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum")).checkpoint()
    marked = documents.select(F.col("doc_id").cast("bigint"), F.sha2("text", 256).alias("digest"))
    return marked.join(whole, "digest", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
