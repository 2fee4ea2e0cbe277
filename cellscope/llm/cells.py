"""Links among the members of hash buckets, compared inside cells of bounded size.

Members travel packed, many in a row, to the part of the buckets that theirs is
in, and only those that can be similar to another one there go on.  A bucket of a
frequent word is spread over all parts and compared in cells instead: what fits into
one cell is compared as a whole.  The members of a larger bucket are cut into parts,
and every two parts meet in a cell of their own, so that all pairs are compared
and no task ever holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import mix
from cellscope.operators.components import component_labels
from cellscope.session import stored

#: Words in a cell, where a member counts as ``LEAST_WEIGHT`` words or more: 8,192 short members.
CELL_WORDS, LEAST_WEIGHT = 1 << 20, 128
#: Steps after which finished cells are left out.
STEPS = 16
#: More bits than the rows carry, to rule out pairs of long lines.
PARITY_BITS = 512
#: Parts that buckets are dealt to, and packed members that a task gathers before it sends them.
PARTS, GATHERED = 2048, 1 << 18
#: A member of a bucket: its size in words, and 128 bits of which an edit changes two at most.
MEMBER = np.dtype([("bucket", "i8"), ("node", "i8"), ("odd", "i8"), ("odd2", "i8"), ("size", "i4")])
PACKED = "part int, members binary"
Confirm = Callable[[np.ndarray, np.ndarray], bool]
Batches = Iterator[pa.RecordBatch]


def cells_of(bucket: str, node: str, parts: str) -> Column:
    """The cells in which a member meets all others of its bucket, which is cut into ``parts``."""
    own = F.pmod(F.xxhash64(node), F.col(parts))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1), lambda k: (k != own) | (F.col(parts) == 1))
    return F.transform(others, lambda k: F.xxhash64(F.col(bucket), F.least(k, own), F.greatest(k, own)))


def packed(members: np.ndarray, frequent: np.ndarray) -> pa.RecordBatch:
    """``members`` by the part of their buckets; those of ``frequent`` buckets are spread over parts from ``PARTS`` on."""
    spread = np.where(frequent, members["node"], members["bucket"]).view(np.uint64)
    part = (mix(spread) % np.uint64(PARTS)).astype(np.uint16) + (frequent * PARTS).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part = part[order]
    start = np.flatnonzero(np.concatenate((np.ones(min(1, len(part)), dtype=bool), part[1:] != part[:-1])))
    ends = np.append(start, len(part)).astype(np.int32) * MEMBER.itemsize
    rows = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(members[order].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(part[start].astype(np.int32)), rows], names=["part", "members"])


def whole_cells(batches: Batches) -> Batches:
    """The rows of sorted ``batches``, cut between cells only."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cells, cells[-1]))
        if cut or rest and rest[-1].column("cell")[0].as_py() != cells[-1]:
            yield pa.concat_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.concat_batches(rest)


def cell_pairs(cell: np.ndarray, state: np.ndarray, least: np.ndarray | None = None, size: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in the same cell, as arrays; a cell ends early once its ``state`` is the same everywhere and not 0.

    If cells are sorted by ``size``, a row meets only larger ones whose ``least`` size of a partner it has.
    """
    start = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    owner = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(cell))))
    end = np.append(start, len(cell))[owner + 1]
    if size is not None:
        end = np.searchsorted((owner << 32) + least, (owner << 32) + size, side="right")
    i, step = np.arange(len(cell)), 0
    while True:
        step += 1
        i = i[i + step < end[i]]
        if step % STEPS == 0:
            low, high = np.minimum.reduceat(state, start), np.maximum.reduceat(state, start)
            i = i[((low != high) | (low == 0))[owner[i]]]
        if not len(i):
            return
        yield i, i + step


def _near(size: np.ndarray, odd: list[np.ndarray], most_edits: Callable) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells which pairs of rows can be similar, by their sizes and the parities of their words."""
    most = most_edits(size)

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        k = np.maximum(most[i], most[j])
        changed = sum(np.bitwise_count(bits[i].view(np.uint64) ^ bits[j].view(np.uint64)) for bits in odd)
        return (np.abs(size[i] - size[j]) <= k) & (changed <= 2 * k)

    return near


def _company(cell: np.ndarray, size: np.ndarray, odd: list[np.ndarray], most_edits: Callable) -> np.ndarray:
    """Which rows can be similar to another one in their cell; cells are sorted by size."""
    near, found = _near(size, odd, most_edits), np.zeros(len(cell), dtype=np.int8)
    for i, j in cell_pairs(cell, found, size - most_edits(size), size):
        open_ = (found[i] & found[j]) == 0
        i, j = i[open_], j[open_]
        ok = near(i, j)
        found[i[ok]] = found[j[ok]] = 1
    return found > 0


def _same_sets(cell: np.ndarray, node: np.ndarray) -> np.ndarray:
    """A new number for each cell of sorted rows, the same for cells that hold the same nodes."""
    start = np.flatnonzero(np.concatenate((np.ones(min(1, len(cell)), dtype=bool), cell[1:] != cell[:-1])))
    if not len(start):
        return cell
    return np.repeat(np.add.reduceat(mix(node.view(np.uint64)), start), np.diff(np.append(start, len(cell)))).view(np.int64)


def _unpack(most_edits: Callable) -> Callable[[pa.Table], pa.Table]:
    """The members of a part that have company; all of them where buckets are spread."""
    def run(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), MEMBER) for x in table["members"]])
        spread = table["part"][0].as_py() >= PARTS
        if not spread:
            rows = rows[np.lexsort((rows["node"], rows["size"], rows["bucket"]))]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows["node"][1:] != rows["node"][:-1]) | (rows["bucket"][1:] != rows["bucket"][:-1])
            rows = rows[new]
            rows = rows[_company(rows["bucket"], rows["size"].astype(np.int64), [rows["odd"], rows["odd2"]], most_edits)]
        columns = {name: np.ascontiguousarray(rows[name]) for name in MEMBER.names}
        if not spread:
            columns["bucket"] = _same_sets(columns["bucket"], columns["node"])
        return pa.table({**columns, "spread": np.full(len(rows), spread)})

    return run


def _with_company(most_edits: Callable) -> Callable[[Batches], Batches]:
    """Only the rows that can be similar to another one in their cell."""
    def run(batches: Batches) -> Batches:
        for batch in whole_cells(batches):
            cell, size, odd, odd2 = (batch.column(c).to_numpy() for c in ("cell", "size", "odd", "odd2"))
            batch = batch.select(["cell", "node", "size"]).filter(pa.array(_company(cell, size.astype(np.int64), [odd, odd2], most_edits)))
            cell, node = (batch.column(c).to_numpy() for c in ("cell", "node"))
            yield pa.RecordBatch.from_arrays([pa.array(_same_sets(cell, node)), batch.column("node"), batch.column("size")], names=["bucket", "node", "size"])

    return run


def _parities(words: pa.Array, size: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` for each line, each telling whether an odd number of its words fall on it."""
    flat = np.frombuffer(b"".join(words.to_pylist()), np.uint32).astype(np.int64)
    place = np.repeat(np.arange(len(size)) * PARITY_BITS, size) + flat % PARITY_BITS
    odd = np.bincount(place, minlength=len(size) * PARITY_BITS) & 1 > 0
    return np.packbits(odd).view(np.uint64).reshape(len(size), -1)


def _compare(confirm: Confirm, most_edits: Callable) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in whole_cells(batches):
            cell, node = (batch.column(c).to_numpy() for c in ("cell", "node"))
            words = batch.column("words")
            size = np.array([len(w) // 4 for w in words.to_pylist()])
            bits = _parities(words, size)
            # Folded to 64 bits, the parities rule out most pairs at a glance.
            near, most = _near(size, [np.bitwise_xor.reduce(bits, axis=1)], most_edits), most_edits(size)
            start, end = np.searchsorted(cell, cell), np.searchsorted(cell, cell, side="right")
            label = np.arange(1, len(node) + 1)
            for i, j in cell_pairs(cell, label):
                other = label[i] != label[j]
                i, j = i[other], j[other]
                ok = near(i, j)
                i, j = i[ok], j[ok]
                ok = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1) <= 2 * np.maximum(most[i], most[j])
                for a, b in zip(i[ok].tolist(), j[ok].tolist()):
                    if label[a] != label[b] and confirm(*(np.frombuffer(words[k].as_buffer(), np.uint32) for k in (a, b))):
                        own = label[start[a]:end[a]]
                        own[(own == label[a]) | (own == label[b])] = min(label[a], label[b])
            # A star around one node of each component says as much as all its links.
            centre = node[label - 1]
            linked = centre != node
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(centre[linked])], names=["u", "v"])

    return run


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` of buckets in cells of bounded size."""
    weight = F.sum(F.greatest("size", F.lit(LEAST_WEIGHT)))
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n"), weight.alias("weight")).filter("n > 1")
              .select("bucket", F.when(F.col("weight") <= CELL_WORDS, F.lit(1)).otherwise(F.ceil(2 * F.col("weight") / CELL_WORDS)).cast("bigint").alias("parts")))
    return members.join(shared, "bucket").withColumn("cell", F.explode(cells_of("bucket", "node", "parts"))).drop("bucket", "parts")


def linked_nodes(buckets: DataFrame, words: Callable[[DataFrame], DataFrame], confirm: Confirm, most_edits: Callable) -> DataFrame:
    """``node, label`` for every linked node; the label is the smallest node of its component.

    ``buckets`` has the members of all buckets as ``packed`` makes them.  ``words`` gives ``node, words``
    for a table of nodes, with 32 bits for each word.  ``confirm`` compares two such
    arrays, and ``most_edits`` tells how many edits a size allows.
    """
    met = stored(buckets.groupBy("part").applyInArrow(_unpack(most_edits), "bucket bigint, node bigint, odd bigint, odd2 bigint, size int, spread boolean"), "bucket-members")
    spread = (_dealt(met.filter("spread").drop("spread").dropDuplicates(["bucket", "node"])).repartition("cell").sortWithinPartitions("cell", "size")
              .mapInArrow(_with_company(most_edits), "bucket bigint, node bigint, size int"))
    # Lines that share several words share as many buckets, most of them with the same members.
    near = met.filter("NOT spread").select("bucket", "node", "size").unionByName(spread).dropDuplicates(["bucket", "node"])
    members = stored(_dealt(near).select("cell", "node"), "cell-members")
    links = (members.join(words(members.select("node").distinct()), "node").repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_compare(confirm, most_edits), "u bigint, v bigint"))
    return component_labels(links.distinct().checkpoint())
