"""Groups of documents with nearly equal SimHash fingerprints.

Two fingerprints that differ in at most four bits have a common variant within
two bits of each.  So every fingerprint stands for all its variants with up to
two flipped bits, and fingerprints that meet at a variant are linked.

Variants are dealt to cells by their leading bits.  A fingerprint is sent once
to each cell that holds some of its variants, and these are listed there; a
cell with too many is cut into finer ones.  This moves far fewer rows than one
for every variant, and a crowd of similar fingerprints spreads over many cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import small_batches, text_bytes
from cellscope.operators.components import component_labels
from cellscope.session import checkpoint_root

#: Flipped bits of a variant; fingerprints are linked at up to twice as many different bits.
FLIPS = 2
#: Bits by which a cell is cut, and the variants it may hold.
STEP = 8
CELL_VARIANTS = 1 << 22
#: Shingles that are hashed at once.
CHUNK = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, size: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text's shingles of ``size`` words, repeats included; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    A-Z count as a-z, and words are joined by one space.
    """
    data = np.frombuffer(b" " + text.translate(_LOWER), dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where(space, np.uint8(32), data)[~space | np.append(~space[1:], False)]  # one space before each word
    starts = np.flatnonzero(data == 32) + 1
    if not len(starts):
        return 0
    ends = np.append(starts[1:] - 1, len(data))
    shingles = max(1, len(starts) - size + 1)
    starts, ends = starts[:shingles], ends[-shingles:]
    view, ones = memoryview(data.tobytes()), np.zeros(64, dtype=np.int64)
    for at in range(0, shingles, CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(view[a:b], seed) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint's 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            raw, at = data.tobytes(), offsets.tolist()
            found = np.array([fingerprint(raw[a:b]) for a, b in zip(at, at[1:])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _finer(members: DataFrame, depth: int) -> DataFrame:
    """Deal cells of ``depth`` leading bits to cells with ``STEP`` more; ``spare`` flips are left to a member."""
    flips = [sum(1 << bit for bit in chosen) for n in range(FLIPS + 1) for chosen in combinations(range(STEP), n)]
    usable = {spare: [f for f in flips if f.bit_count() <= spare] for spare in range(FLIPS + 1)}
    flipped = reduce(lambda column, spare: column.when(F.col("spare") == spare, F.array(*map(F.lit, usable[spare]))), usable, F)
    own = F.expr(f"shiftrightunsigned(fingerprint, {64 - depth - STEP}) & {(1 << STEP) - 1}")
    dealt = members.select("fingerprint", "spare", "cell", F.explode(flipped).alias("flip"))
    return dealt.select("fingerprint", (F.col("spare") - F.bit_count("flip")).alias("spare"), F.lit(depth + STEP).alias("depth"),
                        (F.shiftleft("cell", STEP) + own.bitwiseXOR(F.col("flip"))).alias("cell"))


def _variants(depth: int) -> Column:
    """Variants of a member in its cell, by the flips it has left for the bits behind ``depth``."""
    bits = 64 - depth
    return F.expr(f"CASE spare WHEN 0 THEN 1 WHEN 1 THEN {1 + bits} ELSE {1 + bits + bits * (bits - 1) // 2} END")


def meeting_groups(members: np.ndarray, spare: np.ndarray, depth: int) -> np.ndarray:
    """The smallest index of each member's group, for members that meet at variants with equal leading bits."""
    bits = np.uint64(1) << np.arange(64 - depth, dtype=np.uint64)
    one, two = np.triu_indices(len(bits), 1)
    flips = [np.zeros(1, dtype=np.uint64), bits, bits[one] | bits[two]]
    low = members & np.uint64((1 << 64 - depth) - 1)
    able = [np.flatnonzero(spare >= n) for n in range(FLIPS + 1)]
    variants = np.concatenate([(low[who][:, None] ^ flip).ravel() for who, flip in zip(able, flips)])
    owners = np.concatenate([np.repeat(who, len(flip)) for who, flip in zip(able, flips)])
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    same = variants[1:] == variants[:-1]
    shared = np.append(same, False) | np.append(False, same)
    variants, owners = variants[shared], owners[shared]
    labels = np.arange(len(members))
    if not len(owners):
        return labels
    runs = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
    lengths = np.diff(np.append(runs, len(owners)))
    while True:
        before = labels.copy()
        np.minimum.at(labels, owners, np.repeat(np.minimum.reduceat(labels[owners], runs), lengths))
        labels = labels[labels]
        if (labels == before).all():
            return labels


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``u, v`` that connect all of the distinct fingerprints within twice ``FLIPS`` bits of each other."""
    members = distinct.select("fingerprint", F.lit(FLIPS).alias("spare"), F.lit(0).cast("bigint").alias("cell"))
    settled, depth = [], 0
    while True:
        members, depth = _finer(members, depth), depth + STEP
        if depth == 64:  # a single variant, which few fingerprints can share
            settled.append(members)
            break
        crowded = members.groupBy("cell").agg(F.sum(_variants(depth)).alias("n")).filter(F.col("n") > CELL_VARIANTS).select("cell").checkpoint()
        if crowded.isEmpty():
            settled.append(members)
            break
        settled.append(members.join(crowded, "cell", "left_anti"))
        members = members.join(crowded, "cell", "left_semi").drop("depth")

    def run(cell: pa.Table) -> pa.Table:
        found = cell.column("fingerprint").to_numpy().view(np.uint64)
        labels = meeting_groups(found, cell.column("spare").to_numpy(), cell.column("depth")[0].as_py())
        linked = labels != np.arange(len(labels))
        ends = [found[linked].view(np.int64), found[labels[linked]].view(np.int64)]
        return pa.table({name: pa.array(end) for name, end in zip("uv", ends)})

    cells = reduce(DataFrame.unionByName, settled)
    return cells.groupBy("depth", "cell").applyInArrow(run, "u bigint, v bigint").distinct()


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document, the fingerprint as 16 hexadecimal digits.

    ``component_id`` is the smallest id that is reached over fingerprints which
    differ in at most four bits.  Documents without words, null texts included,
    have fingerprint zero and are linked like any other.  Equal fingerprints
    are compared once.  Only ``doc_id`` and ``text`` are read; a missing id
    names no group.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = component_labels(close_fingerprints(classes.select("fingerprint")))
    labelled = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    # Written once more, so that the join below sees plain rows and Spark can split a frequent fingerprint.
    named = labelled.join(groups, "label").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
